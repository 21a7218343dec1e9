import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    numbered,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
    words,
)
from tillstream.llm import near_duplicates, queries
from tillstream.llm.arrays import to_matrix
from tillstream.llm.minhash import MinHash
from tillstream.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillstream.session import session_settings


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_duplicate_groups(texts: dict, percent: int) -> list[tuple]:
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    components = {}
    inverted_index = defaultdict(set)
    for doc_id, doc_shingles in sorted(shingle_sets.items()):
        candidate_ids = set().union(
            *(inverted_index[shingle] for shingle in doc_shingles)
        )
        matched_labels = {
            components[other_id]
            for other_id in candidate_ids
            if 100 * len(doc_shingles & shingle_sets[other_id])
            >= percent * len(doc_shingles | shingle_sets[other_id])
        }
        components[doc_id] = min_label = min(matched_labels, default=doc_id)
        components.update(
            {
                member: min_label
                for member, label in components.items()
                if label in matched_labels
            }
        )
        for shingle in doc_shingles:
            inverted_index[shingle].add(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


@pytest.mark.parametrize(("percent", "block_documents"), [(85, 256), (80, 5)])
def test_groups_match_reference(spark, percent, block_documents):
    rng = random.Random(1)
    original = random_text(rng, 120)
    excluded_original = random_text(rng, 100)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(120)),
        *(apply_random_edits(rng, excluded_original, 1) for _ in range(40)),
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        *[
            "one two",
            "ONE\ttwo\n",
            "one two three",
            "two one",
            "É",
            "é",
            original.upper(),
            random_text(rng, 60_000),
        ],
    ]
    rng.shuffle(texts)

    groups = find_near_duplicate_groups(
        numbered(spark, texts), MinHash(percent), block_documents
    )

    assert_rows_equal(
        groups, reference_duplicate_groups(dict(enumerate(texts)), percent)
    )


def test_skips_pairwise_comparison_for_documents_sharing_only_a_template(
    spark, monkeypatch
):
    rng = random.Random(5)
    template = random_text(rng, 160)
    texts = [f"{template} {random_text(rng, 35)}" for _ in range(600)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:3]]
    tiled_doc_ids = []
    original_remaining_tiles = near_duplicates._remaining_tiles

    def spy_remaining_tiles(unresolved_df, block_documents):
        tiled_doc_ids.extend(unresolved_df.select("doc_id").distinct().collect())
        return original_remaining_tiles(unresolved_df, block_documents)

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", spy_remaining_tiles)

    assert_rows_equal(
        find_near_duplicate_groups(numbered(spark, texts), MinHash(85), 8),
        reference_duplicate_groups(dict(enumerate(texts)), 85),
    )
    assert len(tiled_doc_ids) < 60


def test_hub_document_fan_out_is_spread_across_partitions(spark, monkeypatch):
    rng = random.Random(6)
    original = random_text(rng, 300)
    texts = [original, *(apply_random_edits(rng, original, 1) for _ in range(300))]
    hub_row_counts = []
    original_map_groups = near_duplicates.map_groups

    def spy_map_groups(df, *args, **kwargs):
        if "text" in df.columns and not hub_row_counts:
            doc_partitions = df.select("doc_id", F.spark_partition_id()).collect()
            hub_row_counts.extend(
                Counter(
                    partition_id
                    for doc_id, partition_id in doc_partitions
                    if doc_id == 0
                ).values()
            )
        return original_map_groups(df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    monkeypatch.setattr(near_duplicates, "SEATS_PER_TASK", 4)
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_settings(spark, shuffle_conf):
        groups = find_near_duplicate_groups(numbered(spark, texts), MinHash(85), 3)
        assert_rows_equal(
            groups, reference_duplicate_groups(dict(enumerate(texts)), 85)
        )
    assert sum(hub_row_counts) > 50 and max(hub_row_counts) < sum(hub_row_counts) / 2


def test_similarity_threshold_is_exact(spark):
    rng = random.Random(2)
    at_threshold = words(rng, 104)
    below_threshold = words(rng, 104)
    texts = map(
        " ".join,
        [at_threshold, at_threshold[:89], below_threshold, below_threshold[:88]],
    )

    groups = find_near_duplicate_groups(numbered(spark, texts), MinHash(85))

    assert_rows_equal(
        groups,
        [(0, 100, 0, True), (1, 85, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_minhash_estimates_correct_for_random_collisions(bits):
    rng = random.Random(3)
    minhash = MinHash(bits=bits)
    originals = [random_text(rng, 200) for _ in range(200)]
    variants = [
        apply_random_edits(rng, text, num_edits)
        for num_edits, text in enumerate(originals)
    ]
    signatures = to_matrix(
        minhash.sign(
            pa.record_batch({"doc_id": range(400), "text": originals + variants})
        )[-1]
    )
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in zip(originals, variants)
    ]

    errors = minhash.estimate(signatures[:200], signatures[200:]) - exact_jaccard

    assert signatures[0].nbytes == 32 * bits
    assert abs(errors.mean()) < 0.015 and np.abs(errors).max() < 0.25


def test_rejects_unachievable_false_negative_rate():
    with pytest.raises(ValueError):
        MinHash(percent=1, minima=64)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(4)
    text = random_text(rng, 200)
    unrelated_text = random_text(rng, 50)
    rows = [
        (7, apply_random_edits(rng, text, 1)),
        (-3, text),
        (-3, text),
        (8, text),
        (None, text),
        (9, unrelated_text),
    ]
    docs = with_conflicting_columns(create_df(spark, [*rows, (1, None), (2, None)]))

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df,
        docs.where("doc_id IS NULL OR doc_id IN (-3, 9, 1, 2)").distinct().collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, [])).isEmpty()


def test_query_matches_reference(spark, sample_archive):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_archive),
        reference_duplicate_groups(read_sample_texts(sample_archive), 85),
    )
