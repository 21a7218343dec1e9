import random
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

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
from tillstream.llm.line_chunks import Chunking, remove_repeated_chunks


def lines(rng: random.Random, count: int) -> str:
    return "\n".join(random_text(rng, 6) for _ in range(count))


class ChunkOnlyChunking(Chunking):
    def _passages(self, hashes, before, after):
        chunk_starts = self._first_lines(hashes, before, after)
        return chunk_starts, np.diff(chunk_starts, append=len(hashes))


def split_into_chunks(text: str, **settings) -> list[tuple[int, bytes]]:
    data = f"{text}\n".encode()
    _, starts, ends, *_ = ChunkOnlyChunking(**settings).cut(
        pa.record_batch({"key": [0], "lines": [data]})
    )
    return [(start, data[start:end]) for start, end in zip(starts, ends)]


def reference_line_dedup(texts: dict) -> list[tuple]:
    """Deduplicate in one pass in id order, tracking every pair of consecutive non-blank lines in memory."""
    seen, results = {}, []
    for doc_id, text in sorted(texts.items()):
        doc_lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [
            index for index, line in enumerate(doc_lines) if max(line, default="") > " "
        ]
        boundaries = [0, *non_blank_indices[1:], len(doc_lines)]
        for pair_index, pair in enumerate(
            pairwise(doc_lines[index] for index in non_blank_indices)
        ):
            positions = {
                (doc_id, index)
                for index in range(boundaries[pair_index], boundaries[pair_index + 2])
            }
            removed_indices.update(
                index for _, index in positions - seen.setdefault(pair, positions)
            )
        results.append(
            (
                doc_id,
                text
                and "\n".join(
                    line
                    for index, line in enumerate(doc_lines)
                    if index not in removed_indices
                ),
            )
        )
    return results


def test_chunk_boundaries_are_content_defined():
    rng = random.Random(1)
    passage = lines(rng, 300)
    original, shifted = (
        {chunk for _, chunk in split_into_chunks(text)}
        for text in (passage, f"{lines(rng, 1)}\n{passage}")
    )

    assert len(original) > 70 and len(original - shifted) <= 2


def test_chunks_cover_text_and_respect_size_limits():
    text = lines(random.Random(2), 500)
    chunks = [chunk for _, chunk in split_into_chunks(text, min_lines=3, max_lines=100)]

    assert b"".join(chunks) == f"{text}\n".encode()
    assert min(chunk.count(b"\n") for chunk in chunks) == 3
    assert (
        max(chunk.count(b"\n") for _, chunk in split_into_chunks("again\n" * 100)) == 16
    )


def test_keeps_only_first_occurrence_of_duplicate_chunks(spark):
    rng = random.Random(3)
    passage = lines(rng, 30)
    embedded_copies = [
        f"{lines(rng, count)}\n{passage}\n{lines(rng, 3)}" for count in range(1, 30)
    ]
    texts = [
        passage,
        *embedded_copies,
        passage,
        f"{passage}\n",
        "again\n" * 100,
        lines(rng, 30_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = reference_line_dedup(dict(enumerate(texts)))

    assert_rows_equal(remove_repeated_chunks(numbered(spark, texts)), expected)
    assert expected[0][1] == passage and expected[30][1] == ""
    assert all(
        len(text) < len(original) - len(passage) / 2
        for (_, text), original in zip(expected[1:], embedded_copies)
    )


def test_removes_entire_duplicate_passage_regardless_of_context(spark):
    rng, texts, expected = random.Random(4), [], []
    for size in [2, 3, 4, 5, 6, 40]:
        passage = lines(rng, size)
        for copy_index in range(8):
            prefix = lines(rng, 1 + copy_index)
            suffix = lines(rng, 8 - copy_index)
            texts.append(f"{prefix}\n{passage}\n{suffix}")
            expected.append(f"{prefix}\n{suffix}" if copy_index else texts[-1])

    assert_rows_equal(
        remove_repeated_chunks(numbered(spark, texts)), list(enumerate(expected))
    )


def test_drops_duplicate_documents_with_blank_lines_between_paragraphs(spark):
    rng = random.Random(5)
    spaced_texts = [
        lines(rng, count).replace("\n", separator)
        for count in (2, 3, 30)
        for separator in ("\n\n", "\r\n \t\r\n\n")
    ]
    texts = [*spaced_texts, f"\n \n{lines(rng, 1)}\n\n{lines(rng, 1)}\n\n\n"]

    assert_rows_equal(
        remove_repeated_chunks(numbered(spark, texts * 2), drop_emptied=True),
        list(enumerate(texts)),
    )


def test_passage_matching_ignores_blank_lines(spark):
    texts = ["a\nb", "x\n\na\n \nb\n\ny", "a\n\n", "a\n\n", "a\n b"]
    blank_texts = ["", "\n\n", "\n\n", " "]

    assert_rows_equal(
        remove_repeated_chunks(numbered(spark, texts)),
        list(enumerate(["a\nb", "x\n\ny", *texts[2:]])),
    )
    assert_rows_equal(
        remove_repeated_chunks(numbered(spark, blank_texts)),
        list(enumerate(blank_texts)),
    )


def test_keeps_only_first_two_of_consecutive_identical_lines(spark):
    rng, texts, expected = random.Random(6), [], []
    for count in [2, 3, 4, 5, 6, 7, 17, 30, 47, 20_001]:
        line = f"{lines(rng, 1)}\n"
        for expected_count in (2, 0):
            prefix, suffix = lines(rng, 3), lines(rng, 3)
            texts.append(f"{prefix}\n{line * count}{suffix}")
            expected.append(f"{prefix}\n{line * expected_count}{suffix}")

    assert_rows_equal(
        remove_repeated_chunks(numbered(spark, texts)), list(enumerate(expected))
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark):
    @dataclass(frozen=True)
    class ConstantHashChunking(Chunking):
        def cut(self, batch):
            *positions, digests = super().cut(batch)
            return *positions, digests * 0

    docs = numbered(spark, ["a\nb", "a\nc", "a\nc", "A\nb"])

    assert_rows_equal(
        remove_repeated_chunks(docs, ConstantHashChunking()),
        [(0, "a\nb"), (1, "a\nc"), (2, ""), (3, "A\nb")],
    )


def test_preserves_edge_case_rows_and_input_columns(spark):
    rows = [
        (None, "a\nb"),
        (1, "a\nb"),
        (2, "c\nd"),
        (2, "c\nd"),
        (2, "a\nb"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))

    deduplicated_df = remove_repeated_chunks(docs, drop_emptied=True)

    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df, docs.where("doc_id IS NULL OR NOT text <=> 'a\nb'").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_df(spark, [])).isEmpty()


def test_query_matches_reference(spark, sample_archive):
    texts = read_sample_texts(sample_archive)
    expected = [
        (doc_id, text, len(texts[doc_id].encode()) - len(text.encode()))
        for doc_id, text in reference_line_dedup(texts)
    ]

    assert_rows_equal(
        queries.deduplicated_lines(spark, sample_archive).drop("n_spans"), expected
    )
