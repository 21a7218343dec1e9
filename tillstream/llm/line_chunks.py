"""Line deduplication using content-defined chunking.

A rolling hash is computed over a text's line hashes, and each local minimum ends a chunk. Boundaries
therefore depend on nearby lines rather than position, so a passage splits into the same chunks in every
document that contains it, except at its two edges. To cover those edges and passages shorter than a chunk,
a sliding window of the minimum removable length is also hashed at every line. Hashes are counted across
the corpus, and only the bytes of passages with a duplicate hash are compared or shuffled.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    GOLDEN_RATIO,
    flatten_to_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    hash_spans,
)
from tillstream.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_texts,
    unique_column_name,
    with_collected_list,
)
from tillstream.llm.spans import remove_byte_ranges, merged, span
from tillstream.llm.tasks import map_batches
from tillstream.operators.skew import join_lookup
from tillstream.storage import materialize_to_parquet

_BLANK_LINES = re.compile(rb"\n[\x00-\x20]*\n")
_LOCATION_SCHEMA = f"key {KEY_TYPE}, start int, end int, cut int"


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking parameters. Chunks average ``2 * min_lines - 1`` lines.

    ``window`` is the rolling hash window size in lines. ``min_lines`` is the minimum number of lines
    between two boundaries and in a removable passage. A region with no local minimum, such as a run of
    identical lines, is split every ``max_lines`` lines. Blank lines are neither hashed nor counted:
    they attach to the previous line, or to the next line at the start of a text.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def _first_lines(
        self, hashes: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
    ) -> np.ndarray:
        """Return each chunk's first line index, given the number of lines before and after each line in its text."""
        rolling = np.zeros_like(hashes)
        for lag in reversed(range(self.window)):
            rolling = rolling * GOLDEN_RATIO + np.roll(hashes, lag) * (n_before >= lag)
        rolling = mix64(rolling)
        is_chunk_end = (n_before >= self.min_lines - 1) & (n_after >= self.min_lines)
        for distance in range(1, self.min_lines):
            is_chunk_end &= (rolling < np.roll(rolling, distance)) & (
                rolling < np.roll(rolling, -distance)
            )
        boundaries = np.flatnonzero((n_before == 0) | np.roll(is_chunk_end, 1))
        return np.flatnonzero(
            concat_ranges(0, np.diff(boundaries, append=len(hashes))) % self.max_lines
            == 0
        )

    def _passages(
        self, hashes: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first line index and line count of every ``min_lines``-line window and every longer chunk."""
        chunk_starts = self._first_lines(hashes, n_before, n_after)
        sizes = np.diff(chunk_starts, append=len(hashes))
        is_long = sizes > self.min_lines
        windows = np.flatnonzero(n_after >= self.min_lines - 1)
        return np.append(windows, chunk_starts[is_long]), np.append(
            np.full(len(windows), self.min_lines), sizes[is_long]
        )

    def cut(self, batch: pa.RecordBatch) -> tuple:
        """Split texts into passages and return each one's key, byte range, removal start offset and hash.

        In a run of identical lines, each passage overlaps an identical previous one. Its removal range then
        covers only its last line, so the first occurrence stays intact. Every text must end with a line feed.
        """
        data, offsets = flatten_to_bytes(batch["lines"])
        ends = np.flatnonzero(data == ord("\n")) + 1
        starts = np.concatenate([[0], ends[:-1]])
        is_non_blank = np.maximum.reduceat(data, starts) > ord(" ")
        starts = starts[is_non_blank]
        ends = ends[is_non_blank]
        hashes = hash_spans(data, starts, ends)
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        line_counts = np.bincount(doc_indices)
        n_before = concat_ranges(0, line_counts)
        n_after = line_counts[doc_indices] - n_before - 1
        starts = np.where(n_before == 0, 0, starts - offsets[doc_indices])
        ends = np.where(
            n_after == 0, np.diff(offsets)[doc_indices], np.roll(starts, -1)
        )

        first_lines, sizes = self._passages(hashes, n_before, n_after)
        positional_hashes = mix64(
            hashes[concat_ranges(first_lines, sizes)]
            + concat_ranges(0, sizes).view(np.uint64)
        )
        digests = np.add.reduceat(positional_hashes, sizes_to_offsets(sizes)[:-1]).view(
            np.int64
        )
        last_lines = first_lines + sizes - 1
        in_run = (digests == np.roll(digests, 1)) & (
            first_lines == np.roll(first_lines, 1) + 1
        )
        cuts = starts[np.where(in_run, last_lines, first_lines)]
        return (
            batch["key"].take(doc_indices[first_lines]),
            starts[first_lines],
            ends[last_lines],
            cuts,
            digests,
        )

    def contents(self, batch: pa.RecordBatch) -> tuple:
        """Like :meth:`cut`, but return bytes instead of hashes, for passages within the sorted ``stretches`` spans."""
        rows, starts, ends, cuts, _ = self.cut(
            pa.record_batch({"key": np.arange(len(batch)), "lines": batch["lines"]})
        )
        (data, offsets), rows = flatten_to_bytes(batch["lines"]), rows.to_numpy()
        doc_offsets = np.repeat(
            offsets[:-1], batch["stretches"].value_lengths().to_numpy()
        )
        span_starts, span_ends = (
            doc_offsets + bounds.to_numpy()
            for bounds in batch["stretches"].flatten().flatten()
        )
        abs_starts = offsets[rows] + starts
        abs_ends = offsets[rows] + ends
        span_indices = np.searchsorted(span_starts, abs_starts, "right") - 1
        in_span = (span_indices >= 0) & (abs_ends <= span_ends[span_indices])
        passages = (
            data[start:end].tobytes()
            for start, end in zip(abs_starts[in_span], abs_ends[in_span])
        )
        normalized = [_BLANK_LINES.sub(b"\n", b"\n" + passage) for passage in passages]
        return (
            batch["key"].take(rows[in_span]),
            starts[in_span],
            ends[in_span],
            cuts[in_span],
            normalized,
        )


def _newline_terminated_bytes() -> Column:
    """Return ``text`` as bytes with a line feed appended, so the last line compares like any other."""
    return F.concat(F.col("text").cast("string"), F.lit("\n")).cast("binary")


def find_duplicate_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return the document ``key`` and byte range to remove for each duplicate of an earlier passage.

    Non-blank lines are compared byte for byte, and ranges may overlap. Copies are only combined by
    aggregation, so even a passage found in a third of all documents costs one row per task.
    """
    texts = (
        select_texts(docs)
        .dropna(subset="text")
        .select(document_key().alias("key"), _newline_terminated_bytes().alias("lines"))
    )
    item = F.struct("start", "end", "cut").alias("item")
    passages = materialize_to_parquet(
        map_batches(texts, chunking.cut, f"{_LOCATION_SCHEMA}, digest bigint")
    )
    duplicate_digests = (
        passages.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = join_lookup(passages, duplicate_digests, ["digest"]).select(
        "key", item
    )

    # Candidates overlap heavily, so join only their merged spans to the texts and chunk the texts again.
    with_spans = with_collected_list(
        texts, texts.key, candidates, "stretches", "inner", summary=merged
    )
    contents = map_batches(
        with_spans, chunking.contents, f"{_LOCATION_SCHEMA}, content binary"
    ).select("key", item, "content")
    first_occurrences = (
        contents.groupBy("content")
        .agg(F.min(F.struct("key", "item")).alias("first"))
        .select("first.*")
    )
    duplicates = candidates.join(first_occurrences, ["key", "item"], "left_anti")
    return duplicates.select("key", F.col("item.cut").alias("start"), "item.end")


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: Chunking = Chunking(),
    *,
    spans_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove duplicate multi-line passages from ``text``, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the text. Lines are split on
    line feeds and compared exactly, except blank lines, which are kept or removed with the previous line.
    Null, empty and single-line texts are unchanged, as are all other columns. Rows with the same id and text
    count as one document and get the same result. A run of identical lines keeps at most ``min_lines`` copies.

    ``spans_as`` names an output column for the removed byte ranges, which treat the last line as ending in
    a line feed. If ``drop_emptied`` is set, documents whose entire text is removed are dropped.
    """
    spans_col = unique_column_name(docs, "_runs")
    duplicates = find_duplicate_chunks(docs, chunking).select(
        "key", F.struct("start", "end").alias("item")
    )
    with_spans = with_collected_list(
        docs, document_key(), duplicates, spans_col, summary=merged
    )
    if drop_emptied:
        full_span = F.array(span(F.lit(0), F.octet_length("text") + 1))
        with_spans = with_spans.where(~F.col(spans_col).eqNullSafe(full_span))
    deduped = F.regexp_replace(
        remove_byte_ranges(_newline_terminated_bytes(), F.col(spans_col)).cast(
            "string"
        ),
        r"\n\z",
        "",
    )
    column_updates = {
        "text": F.when(F.isnull(spans_col), F.col("text")).otherwise(deduped)
    }
    if spans_as:
        column_updates[spans_as] = F.coalesce(spans_col, F.array())
    return with_spans.withColumns(column_updates).drop(spans_col)
