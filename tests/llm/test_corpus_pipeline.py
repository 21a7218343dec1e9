import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, tables_dir, texts, labels) -> str:
    rows = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def texts():
    """Input texts by document id. The toxic terms and the email address are synthetic."""
    rng = random.Random(1)
    single_line_text = random_text(rng, 300)
    multiline_text = "\n".join(random_text(rng, 8) for _ in range(20))
    return {
        **{
            doc_id: random_text(rng, 50) + " zorg wuzzle" * (doc_id % 2)
            for doc_id in range(100)
        },
        100: single_line_text,
        101: apply_random_edits(rng, single_line_text, 2),
        102: multiline_text,
        103: multiline_text,
        104: f"{random_text(rng, 200)}\n{multiline_text}",
        105: "Write to jo@example.org soon",
        106: random_text(rng, 3000),
        None: "no id",
        **dict(enumerate(EDGE_CASE_TEXTS, 200)),
    }


@pytest.fixture(scope="module")
def outputs(spark, texts, tmp_path_factory):
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    tables_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*texts.items(), (0, texts[0])],
        labels,
    )
    corpus_pipeline.run(spark, tables_dir, f"{tables_dir}/out")
    return {
        name: spark.read.parquet(f"{tables_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def collect_stage_texts(outputs, stage: str) -> dict:
    return dict(outputs[stage].select("doc_id", "text").collect())


def test_toxicity_drops_only_toxic_documents(outputs, texts):
    assert collect_stage_texts(outputs, "toxicity") == {
        doc_id: text for doc_id, text in texts.items() if "zorg" not in (text or "")
    }


def test_line_dedup_removes_repeated_lines_and_drops_emptied_documents(outputs):
    before = collect_stage_texts(outputs, "toxicity")
    after = collect_stage_texts(outputs, "line_dedup")

    assert set(before) - set(after) == {103}
    assert [doc_id for doc_id in after if after[doc_id] != before[doc_id]] == [104]


def test_near_dedup_keeps_one_document_per_group(outputs):
    before = collect_stage_texts(outputs, "line_dedup")

    assert collect_stage_texts(outputs, "near_dedup") == {
        doc_id: text for doc_id, text in before.items() if doc_id != 101
    }
    assert outputs["near_dedup"].count() == len(before) - 1


def test_pii_is_redacted(outputs):
    assert collect_stage_texts(outputs, "pii") == collect_stage_texts(
        outputs, "near_dedup"
    ) | {105: "Write to [EMAIL] soon"}
    assert outputs["pii"].where("NOT n_chars <=> length(text)").isEmpty()


def test_remaining_documents_are_packed_and_earlier_stages_preserve_schema(outputs):
    first_pieces = outputs["packing"].where("piece = 0").select("doc_id").collect()

    assert {doc_id for (doc_id,) in first_pieces} == set(
        collect_stage_texts(outputs, "pii")
    )
    assert (
        len({tuple(outputs[name].dtypes) for name, _ in corpus_pipeline.STAGES[:-1]})
        == 1
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
