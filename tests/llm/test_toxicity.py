import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    numbered,
    random_text,
    read_sample_column,
    with_conflicting_columns,
    words,
)
from tillstream.llm import queries
from tillstream.llm.ordinal import OrdinalModel, SparseMatrix
from tillstream.llm.toxicity import ToxicityModel, ToxicityTrainer, drop_toxic

# Nonsense words used as placeholders for real insults.
INSULTS = ["zorg", "wuzzle", "quvt", "ärxy"]


def make_toxic_text(rng: random.Random, n_insults: int) -> str:
    tokens = words(rng, 60) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    grades = [rng.choice([0, 0, 1, 2]) for _ in range(600)]
    docs = numbered(
        spark,
        [
            *(make_toxic_text(rng, [0, 3, 20][grade]) for grade in grades),
            *EDGE_CASE_TEXTS,
        ],
    )
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (1, None),
        (None, 2),
        (600, 0),
        (10**9, 2),
    ]
    return ToxicityTrainer().fit(
        with_conflicting_columns(docs),
        create_df(spark, labels, "doc_id bigint, level int"),
        "level",
    )


def score_texts(spark, model, texts):
    rows = (
        numbered(spark, texts)
        .select("doc_id", model.assess(F.col("text")).alias("it"))
        .collect()
    )
    return [row.it for row in sorted(rows)]


def test_ordinal_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    dense_features = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        [1.0, 2.5, 4.0],
        dense_features @ [3.0, 1.5, 0.0] + rng.logistic(size=len(dense_features)),
    )
    features = SparseMatrix(
        len(dense_features), *np.nonzero(dense_features), np.ones(dense_features.sum())
    )

    fitted_model = OrdinalModel.fit(features, 3, grades)

    assert fitted_model.weights == pytest.approx([3.0, 1.5, 0.0], abs=0.12)
    assert fitted_model.thresholds == pytest.approx([1.0, 2.5, 4.0], abs=0.12)
    assert fitted_model.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_predicts_grades_for_unseen_texts(spark, model):
    rng = random.Random(2)

    predictions = score_texts(
        spark, model, [make_toxic_text(rng, n_insults) for n_insults in [0, 3, 20] * 30]
    )

    assert [prediction.grade for prediction in predictions] == [0, 1, 2] * 30
    assert [
        prediction.expected_severity for prediction in predictions
    ] == pytest.approx([0, 1, 2] * 30, abs=0.3)


def test_detects_toxicity_in_mixed_case_and_at_end_of_long_text(spark, model):
    texts = [
        "“ZORG”, «Ärxy»—Wuzzle!",
        random_text(random.Random(3), 200_000) + " zorg quvt wuzzle",
    ]

    assert all(prediction.toxic for prediction in score_texts(spark, model, texts))


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (20, "fine"),
        (20, "fine"),
        (21, "zorg quvt wuzzle"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))

    assert_rows_equal(
        drop_toxic(docs, model), docs.where("NOT doc_id <=> 21").collect()
    )
    assert drop_toxic(create_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 0), (1, 1), (2, 0)]])
def test_uninformative_labels_yield_no_toxic_predictions(spark, labels):
    docs = numbered(spark, ["a", "zorg", None])
    fitted_model = ToxicityTrainer().fit(
        docs, create_df(spark, labels, "doc_id bigint, toxic int")
    )

    assert not any(
        prediction.toxic
        for prediction in score_texts(spark, fitted_model, ["zorg", None])
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")

    assert ToxicityModel.load(spark, f"{tmp_path}/model.json") == model


def test_recall_and_false_positive_rate_on_holdout_documents(spark, larger_archive):
    docs, labels = (
        queries.read_corpus_table(spark, larger_archive, table)
        for table in ("documents", "labels")
    )
    fitted_model = ToxicityTrainer().fit(docs, labels.where("doc_id % 4 != 0"))
    holdout_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")

    predictions = holdout_df.select(
        "toxic", fitted_model.assess(docs.text)["toxic"].cast("int").alias("flagged")
    )

    flag_rate_by_label = dict(predictions.groupBy("toxic").avg("flagged").collect())
    assert (
        fitted_model.grades == [0, 1, 2, 3]
        and flag_rate_by_label[1] > 0.9
        and flag_rate_by_label[0] < 0.01
    )


def test_query_grades_every_document(spark, sample_archive):
    predictions = dict(
        queries.toxicity_grades(spark, sample_archive)
        .select("doc_id", "toxic")
        .collect()
    )
    labels = read_sample_column(sample_archive, "labels", "doc_id", "toxic")

    assert len(predictions) == 1000
    assert sum(
        predictions[doc_id] == bool(toxic) for doc_id, toxic in labels.items()
    ) > 0.97 * len(labels)
