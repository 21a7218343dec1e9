import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    numbered,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_by_dominance
from tillstream.llm.packing import assemble_sequences, tokenize_and_split, pack


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def expected_pieces(tokenizer, texts, capacity):
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            piece = token_ids[max(end - capacity, 0) : end]
            yield doc_id, piece_index, end - len(piece), len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, room: int = 0) -> int:
    bin_counts = (
        (item > room)
        + fewest_bins(
            items[:i] + items[i + 1 :],
            capacity,
            (capacity if item > room else room) - item,
        )
        for i, item in enumerate(items)
    )
    return min(bin_counts, default=0)


def reference_best_fit(items, capacity) -> list[int]:
    loads = []
    for item in sorted(items, reverse=True):
        load = max((load for load in loads if load + item <= capacity), default=0)
        if load:
            loads.remove(load)
        loads.append(load + item)
    return sorted(loads)


def get_bin_loads(patterns) -> list[int]:
    return sorted(
        sum(length * count for length, count in contents)
        for contents, num_bins in patterns
        for _ in range(num_bins)
    )


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and fits within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(4, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining_items = reduce_by_dominance(Counter(items), 30)

    remaining_bins = fewest_bins(tuple(sorted(remaining_items.elements())), 30)
    assert len(get_bin_loads(fixed_patterns)) + remaining_bins == fewest_bins(
        tuple(sorted(items)), 30
    )


def test_dominance_reduction_assigns_singletons_exact_pairs_and_dominant_triples():
    fixed_patterns, remaining_items = reduce_by_dominance(
        {95: 10**12, 70: 3, 30: 3, 60: 1, 20: 1, 15: 1}, 100
    )

    assert [(dict(contents), num_bins) for contents, num_bins in fixed_patterns] == [
        ({95: 1}, 10**12),
        ({70: 1, 30: 1}, 3),
        ({60: 1, 20: 1, 15: 1}, 1),
    ]
    assert not remaining_items


@given(st.lists(st.integers(1, 20), max_size=60))
def test_bulk_best_fit_matches_sequential_reference(items):
    assert get_bin_loads(best_fit_decreasing(Counter(items), 20)) == reference_best_fit(
        items, 20
    )


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12)))
def test_plan_assigns_every_item_exactly_once(histogram):
    assigned_counts = Counter()
    for contents, num_bins in plan_bins(histogram, 50):
        assert sum(length * count for length, count in contents) <= 50
        for length, count in contents:
            assigned_counts[length] += count * num_bins
    assert assigned_counts == histogram


@pytest.mark.parametrize("length", [0, 51, None])
def test_rejects_invalid_item_length(length):
    with pytest.raises(ValueError):
        plan_bins({length: 1}, 50)


def test_piece_token_ids_match_reference_tokenizer(spark, tokenizer):
    rng = random.Random(1)
    fragments = [
        *"ab1'.é語😀\n\t\u00a0\u2003\u3000\x85\x1c",
        " ",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5000),
        *("".join(rng.choices(fragments, k=40)) for _ in range(1000)),
    ]

    assert_rows_equal(
        tokenize_and_split(numbered(spark, texts), capacity=32),
        expected_pieces(tokenizer, enumerate(texts), 32),
    )


def test_packs_every_row_regardless_of_input_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, rng.choice([7, rng.randint(1, 64)]))
        for doc_id in [*range(600), None, None, 5, 5]
    ]
    pieces = with_conflicting_columns(
        create_df(spark, rows + rows[:9], "doc_id bigint, piece int, length bigint")
    )
    pieces = pieces.selectExpr("*", "'mine' AS rank", "'stale' AS offset")

    packed_df = pack(pieces, 64, pieces_per_block=20)

    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), pieces.drop("offset").collect()
    )
    assert count_sequences(packed_df.collect(), 64) <= len(
        reference_best_fit([row[2] for row in rows + rows[:9]], 64)
    )
    assert_rows_equal(
        pack(pieces.repartition(5), 64, pieces_per_block=20), packed_df.collect()
    )


def test_sequences_concatenate_pieces_in_offset_order(spark):
    packed_df = pack(
        tokenize_and_split(
            with_conflicting_columns(numbered(spark, EDGE_CASE_TEXTS[:9] * 2)),
            capacity=8,
        ),
        8,
    )
    expected = defaultdict(bytes)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        expected[row.sequence_id] += row.ids

    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert pack(tokenize_and_split(create_df(spark, []))).isEmpty()


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError):
        tokenize_and_split(
            create_df(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_query_packs_sample_near_optimally(spark, sample_archive, tokenizer):
    pieces = list(
        expected_pieces(tokenizer, read_sample_texts(sample_archive).items(), 2048)
    )

    packed_df = queries.packed_pieces(spark, sample_archive)

    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        count_sequences(packed_df.collect(), 2048)
        <= 1.005 * sum(piece[3] for piece in pieces) / 2048 + 1
    )
