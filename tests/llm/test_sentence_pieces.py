import os
import random
from functools import cache
from itertools import accumulate, count, cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tillstream.llm import queries
from tillstream.llm.sentence_pieces import SPACE_MARK, SentencePieceCodec, Vocabulary
from tillstream.llm.viterbi import UNKNOWN_PENALTY, Segmenter
from tillstream.llm.viterbi_lanes import LANE_CHARS, LaneSegmenter
from tillstream.llm.word_cache import WordCache, make_boundary_finder

SCORES = st.dictionaries(
    st.text("abc", min_size=1, max_size=4), st.integers(-40, -1).map(float), min_size=1
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec()


@given(SCORES, st.text("abcd", max_size=30))
def test_unigram_segmentation_maximizes_score(scores, text):
    all_scores = dict.fromkeys("abcd", min(scores.values()) - UNKNOWN_PENALTY) | scores

    @cache
    def best_score(suffix: str) -> float:
        return max(
            (
                score + best_score(suffix[len(piece) :])
                for piece, score in all_scores.items()
                if suffix.startswith(piece)
            ),
            default=0,
        )

    pieces = list(Segmenter(scores, by_merges=False).segment(text))

    assert "".join(pieces) == text and sum(map(all_scores.get, pieces)) == best_score(
        text
    )


@given(SCORES, st.text("abcd", max_size=30))
def test_bpe_segmentation_matches_naive_merging(scores, text):
    pieces = list(text)
    while candidates := [
        i for i in range(len(pieces) - 1) if pieces[i] + pieces[i + 1] in scores
    ]:
        merge_index = max(candidates, key=lambda i: scores[pieces[i] + pieces[i + 1]])
        pieces[merge_index : merge_index + 2] = [
            pieces[merge_index] + pieces[merge_index + 1]
        ]

    assert list(Segmenter(scores, by_merges=True).segment(text)) == pieces


@given(
    SCORES,
    st.booleans(),
    st.text("abcd", max_size=50),
    st.lists(st.tuples(st.integers(0, 50), st.text("abc"))),
)
def test_batched_segmentation_matches_sequential(
    scores, by_merges, base_text, suffixes
):
    segmenter, texts = Segmenter(scores, by_merges), [
        base_text[:size] + suffix for size, suffix in suffixes
    ]
    texts += [
        (base_text * 2 * LANE_CHARS)[: LANE_CHARS + offset] for offset in (-1, 0, 1)
    ]
    expected = [piece for text in texts for piece in segmenter.segment(text)]
    lane_segmenter = LaneSegmenter(segmenter)

    pieces_by_end = {
        end: lane_segmenter.prefixes[piece]
        for end, piece in enumerate(lane_segmenter.piece_ends(texts), 1)
        if piece
    }

    assert list(pieces_by_end) == list(accumulate(map(len, expected)))
    assert [piece for piece in pieces_by_end.values() if piece in scores] == [
        piece for piece in expected if piece in scores
    ]


def test_streams_infinite_unspaced_text_with_bounded_lookahead(library):
    read_counter, emitted_chars = count(), 0
    stream = (
        character
        for character, _ in zip(
            cycle("thequickbrownfoxjumpsoverthelazydog"), read_counter
        )
    )

    for piece in islice(
        Vocabulary(library.serialized_model_proto()).segmenter().segment(stream), 1000
    ):
        emitted_chars += len(piece)

    assert next(read_counter) - emitted_chars <= 16


def test_cache_overflow_does_not_change_results():
    def encode_lengths(words):
        return [len(word).to_bytes(4, "little") for word in words]

    small_cache = WordCache(encode_lengths, max_words=10)
    rng = random.Random(1)
    for _ in range(5):
        texts = pa.array([random_text(rng, 50), None, random_text(rng, 50)])
        assert [list(part) for part in small_cache.encode(texts)] == [
            list(part) for part in WordCache(encode_lengths).encode(texts)
        ]


@given(
    st.dictionaries(
        st.text("a é語😀", min_size=1, max_size=4), st.floats(-9, -1), min_size=1
    ),
    st.text("ab é語😀"),
)
def test_splitting_at_safe_boundaries_preserves_segmentation(scores, text):
    segmenter = Segmenter(scores, by_merges=True)

    def encode_piece_lengths(words):
        return [
            b"".join(
                len(piece).to_bytes(4, "little")
                for piece in segmenter.segment(word.decode())
            )
            for word in words
        ]

    lengths, _ = WordCache(encode_piece_lengths, make_boundary_finder(scores)).encode(
        pa.array([text])
    )

    assert list(lengths) == list(map(len, segmenter.segment(text)))


def test_unspaced_text_is_encoded_once_per_distinct_chunk():
    seen_chunks = []

    def spy_encoder(words):
        seen_chunks.extend(word.decode() for word in words)
        return [b""] * len(words)

    WordCache(spy_encoder, make_boundary_finder(["ab", "bc"])).encode(
        pa.array(["abc,語。ab\n" * 1000])
    )

    assert sorted(seen_chunks) == sorted(["abc", ",", "語", "。", "ab", "\n"])


def test_token_ids_match_sentencepiece_and_round_trip(spark, library, codec):
    rng = random.Random(2)
    fragments = [
        *"ab1.=é語😀𝔘\n\t\u00a0\ufeff\x00",
        " ",
        " ",
        "    ",
        "the",
        "<s>",
        "<0x41>",
        "ing",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 100,
        random_text(rng, 20_000),
        *("".join(rng.choices(fragments, k=40)) for _ in range(1000)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*enumerate(texts), (None, "a"), (5, "a")])
    )
    encoded_df = docs.select("text", codec.encode(docs.text).alias("ids"))

    rows = encoded_df.withColumn("decoded", codec.decode(encoded_df.ids)).collect()

    assert len(rows) == len(texts) + 2
    for text, ids, decoded in rows:
        assert decoded == (text or "")
        assert SPACE_MARK in decoded or ids == library.encode(decoded)


def test_invalid_utf8_bytes_round_trip(spark, codec):
    # Deliberately invalid UTF-8: truncated sequences, an unexpected continuation byte and an encoded surrogate.
    malformed_rows = [
        (b"caf\xc3 au \xe8\xaa lait",),
        (b"\xa9a\xff\xed\xa0\x80 \xc3\xa9",),
    ]
    df = create_df(spark, malformed_rows, "data binary")

    assert_rows_equal(
        df.select(codec.decode(codec.encode(df.data)).cast("binary") == df.data),
        [(True,), (True,)],
    )


def test_decode_skips_special_and_invalid_token_ids(spark, library, codec):
    df = create_df(
        spark,
        [([1, *library.encode("a b"), 2, None, -1, 10**6],), ([],), (None,)],
        "ids array<int>",
    )

    assert_rows_equal(df.select(codec.decode(df.ids)), [("a b",), ("",), (None,)])
    assert create_df(spark, []).select(codec.encode(F.col("text"))).collect() == []


def test_query_matches_sentencepiece_token_ids(spark, sample_archive, library):
    ids_by_doc = {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_texts(sample_archive).items()
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]

    assert_rows_equal(queries.sentence_piece_ids(spark, sample_archive), expected)
