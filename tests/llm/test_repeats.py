import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    numbered,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tillstream.llm import bwt, queries
from tillstream.llm.repeats import RepeatFinder, remove_repeats


def reference_substring_dedup(texts: list[str | None], length: int) -> list[tuple]:
    """Deduplicate substrings by brute force, returning each text's byte size, removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining,
            )
        )
    return results


def collect_results(df) -> list[tuple]:
    sorted_rows = sorted(df.collect(), key=lambda row: (row.doc_id or 0, row.n_bytes))
    return [
        (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in sorted_rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(10, 12), max_size=40), min_size=1, max_size=5),
    st.integers(1, 45),
)
def test_merged_bwt_order_matches_global_suffix_sort(shards, depth):
    shards = [
        np.array([*symbols, sentinel], np.uint8)
        for sentinel, symbols in enumerate(shards)
    ]
    transforms, suffix_arrays = zip(*map(bwt.transform, shards))
    suffixes = [
        shard[i:].tobytes()
        for shard, suffix_array in zip(shards, suffix_arrays)
        for i in suffix_array
    ]

    merged = bwt.merge_bwts(transforms, depth)

    prefixes = [suffixes[row][:depth] for row in merged.rows]
    assert sorted(merged.rows) == list(range(len(suffixes))) and prefixes == sorted(
        prefixes
    )
    for previous, prefix, lcp_bound in zip(prefixes, prefixes[1:], merged.common[1:]):
        exact_lcp = next(
            (i for i, pair in enumerate(zip(previous, prefix)) if len(set(pair)) > 1),
            depth,
        )
        assert lcp_bound <= exact_lcp <= 2 * lcp_bound and (lcp_bound == depth) == (
            exact_lcp == depth
        )


@pytest.mark.parametrize(
    "finder",
    [RepeatFinder(), RepeatFinder(length=13, merge_bytes=300, shard_bytes=100)],
)
def test_remove_repeats_matches_brute_force(spark, finder):
    rng, length = random.Random(1), finder.length
    passage = random_text(rng, length)
    original = random_text(rng, length)
    at_threshold, below_threshold, footer = (
        "".join(rng.choices("qrstuvw", k=size))
        for size in (length, length - 1, length - 2)
    )
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        "x" * 8 * length,
        "ab " * 3 * length,
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{passage}|{passage}",
        at_threshold[: length // 2],
        at_threshold[length // 2 :],
        f"é{passage[::-1]}é",
        f"ũ{passage[::-1]}è",
        *[original] * 3,
        *(apply_random_edits(rng, original, 3) for _ in range(5)),
        *(f"{random_text(rng, 3)}{footer}{random_text(rng, 3)}" for _ in range(60)),
        random_text(rng, 50 * length),
    ]

    assert collect_results(
        remove_repeats(numbered(spark, texts), finder)
    ) == reference_substring_dedup(texts, length)


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    rng = random.Random(2)
    texts = [random_text(rng, n_words) for n_words in (100, 200, 300)]
    rows = [
        (None, texts[0]),
        (None, texts[1]),
        (1, texts[0]),
        (2, texts[2]),
        (2, texts[2]),
    ]

    deduplicated_df = remove_repeats(with_conflicting_columns(create_df(spark, rows)))

    assert collect_results(deduplicated_df) == reference_substring_dedup(
        [text for _, text in rows], 400
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_archive):
    texts = read_sample_texts(sample_archive)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, spans, remaining) in zip(
            texts, reference_substring_dedup(list(texts.values()), 400)
        )
    ]

    assert_rows_equal(queries.deduplicated_substrings(spark, sample_archive), expected)


def test_deduplication_threshold_counts_bytes_not_words(spark, tmp_path):
    rng, texts, expected = random.Random(3), [], []
    # Embed each synthetic passage in two documents that have no other overlap.
    for n_words, size, n_removed in [
        (60, 399, 0),
        (60, 400, 400),
        (10, 400, 400),
        (300, 2000, 2000),
        (0, 0, 0),
    ]:
        passage = " ".join("".join(rng.choices("qrstuvw", k=5)) for _ in range(n_words))
        passage += "".join(rng.choices("qrstuvw", k=size - len(passage)))
        for opening, closing in ("<>", "[]"):
            prefix = random_text(rng, 80) + opening
            suffix = closing + random_text(rng, 80)
            text = prefix + passage + suffix
            digest = hashlib.sha256(
                (prefix + suffix if n_removed else text).encode()
            ).hexdigest()
            expected.append(
                (len(texts), len(text.encode()), n_removed, int(n_removed > 0), digest)
            )
            texts.append(text)
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    assert_rows_equal(queries.deduplicated_substrings(spark, str(tmp_path)), expected)
