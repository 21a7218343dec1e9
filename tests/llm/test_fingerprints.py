import hashlib
import random
import struct

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    numbered,
    with_conflicting_columns,
    words,
)
from tillstream.llm.fingerprints import (
    LANES,
    to_hex,
    aggregate_fingerprints,
    subtract_fingerprint,
    fingerprint,
    add_fingerprint,
    estimate_similarity,
)


def reference_fingerprint(text: str | None) -> list[int]:
    paragraphs = filter(None, (text or "").split("\n"))
    vectors = [
        struct.unpack(f"{LANES}b", hashlib.shake_128(paragraph.encode()).digest(LANES))
        for paragraph in paragraphs
    ]
    return [sum(2 * vector[lane] + 1 for vector in vectors) for lane in range(LANES)]


def test_fingerprints_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "\n".join(words(random.Random(1), 10_000))]
    rows = [*enumerate(texts), (None, "a"), (5, "a")]

    result_df = with_conflicting_columns(create_df(spark, rows)).select(
        "doc_id", fingerprint(F.col("text"))
    )

    assert_rows_equal(
        result_df, [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert create_df(spark, []).select(fingerprint(F.col("text"))).collect() == []


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    docs = numbered(spark, ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", "a\nbc", "a\nb\nC"])

    results = sorted(docs.select("doc_id", to_hex(fingerprint(docs.text))).collect())

    original, reordered, *others = (hex_digest for _, hex_digest in results)
    assert (
        original
        == reordered
        == struct.pack(f">{LANES}i", *reference_fingerprint("a\nb\nc")).hex()
    )
    assert len({original, *others}) == 4


def test_fingerprint_supports_incremental_inserts_and_deletes(spark):
    updated = subtract_fingerprint(
        add_fingerprint(fingerprint(F.lit("a\nb\nc")), fingerprint(F.lit("d\nb"))),
        fingerprint(F.lit("a")),
    )
    overflowed = add_fingerprint(F.lit([2**31 - 1, -(2**31)]), F.lit([1, -1]))

    assert_rows_equal(
        spark.range(1).select(updated, overflowed),
        [(reference_fingerprint("b\nb\nc\nd"), [-(2**31), 2**31 - 1])],
    )


def test_aggregated_fingerprint_covers_all_paragraphs_in_group(spark):
    docs = create_df(spark, [(1, "a\nb"), (1, "c"), (1, None), (None, "d")])
    docs = docs.withColumn("fingerprint", fingerprint(docs.text))

    assert_rows_equal(
        aggregate_fingerprints(docs, ["doc_id"]),
        [(1, reference_fingerprint("c\nb\na")), (None, reference_fingerprint("d"))],
    )


def test_similarity_approximates_paragraph_jaccard_index(spark):
    paragraphs = [f"paragraph {number}" for number in range(200)]
    texts = [
        "\n".join(paragraphs[offset : offset + 100]) for offset in (0, 10, 33, 66, 100)
    ]
    pairs = [(texts[0], text) for text in texts]
    rows = [
        (index, *pair) for index, pair in enumerate([*pairs, (None, ""), ("a", None)])
    ]
    pairs_df = create_df(spark, rows, "at int, one string, other string")

    results = sorted(
        pairs_df.select(
            "at",
            estimate_similarity(fingerprint(pairs_df.one), fingerprint(pairs_df.other)),
        ).collect()
    )

    assert [similarity for _, similarity in results] == pytest.approx(
        [1, 90 / 110, 67 / 133, 34 / 166, 0, 1, 0], abs=0.12
    )
    assert results[0][1] == 1
