"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

Repeats are detected from merged Burrows-Wheeler transforms (:mod:`tillstream.llm.bwt`). To avoid merging the
whole corpus in one task, substrings are first partitioned so that identical ones are co-located:

1. Each substring is keyed by its anchor (minimizer): the shorter, fixed-length n-gram with the lowest hash.
   Identical substrings share an anchor. Adjacent ones usually do too, and are grouped into one segment.
2. A segment whose anchor occurs once in the corpus cannot contain a repeat, so its bytes are never shuffled.
3. Identical segments are deduplicated by a 128-bit SHA-256 prefix and shuffled once with a copy count.
4. Each task takes a batch of anchors, builds a BWT for each shard of their segments, and merges the BWTs.

A hot anchor with too many distinct segments, such as one inside a footer, is not truncated. Its segments
are processed recursively with longer anchors, up to the full substring length.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import bwt
from tillstream.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    flatten_to_bytes,
    to_list_array,
    find_marked_runs,
    mix64,
    find_run_starts,
)
from tillstream.llm.corpus import (
    document_key,
    filter_by_keys,
    select_texts,
    with_collected_list,
)
from tillstream.llm.spans import slice_bytes, remove_byte_ranges, merged, span
from tillstream.llm.tasks import map_batches, map_groups
from tillstream.operators.aggregates import aggregate
from tillstream.operators.skew import join_lookup
from tillstream.storage import checkpoint_dataframe, materialize_to_parquet

# _STRIDE is the number of substrings anchored per pass, sized for the CPU cache. _SEGMENT_STRINGS splits periodic text.
_STRIDE = 1 << 15
_SEGMENT_STRINGS = 1 << 10


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by iteratively combining the hashes of its halves."""
    covered = min(size, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - covered + 1] << 8 * (8 - covered)
        ^ GOLDEN_RATIO
    )
    while covered < size:
        step = min(covered, size - covered)
        left = hashes[:-step]
        hashes = (left ^ left >> 29) * GOLDEN_RATIO + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, choosing the leftmost on ties."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        packed = np.minimum(packed[:-step], packed[step:])
        covered = covered + step
    return packed.astype(np.uint32)


def _iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_size: int
) -> Iterator[np.ndarray]:
    """Yield five rows per stride: each segment's text index, start, end, anchor and anchor occurrence count."""
    for base in range(0, len(data) - length + 1, _STRIDE):
        hashes = _substring_hashes(
            data[base : base + _STRIDE + length - 1], anchor_size
        )
        positions = _sliding_window_argmin(hashes, length - anchor_size + 1)
        text_starts = offsets[
            slice(*np.searchsorted(offsets, [base, base + len(positions)]))
        ]
        starts = np.union1d(find_run_starts(positions) + base, text_starts)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], base + len(positions)) + length - 1,
            offsets[text_idx + 1],
        )
        text_idx, starts, ends = np.array([text_idx, starts, ends])[
            :, ends - starts >= length
        ]
        anchors = hashes[positions[starts - base]].view(np.int64)
        run_starts = find_run_starts(
            text_idx, anchors, (starts - offsets[text_idx]) // _SEGMENT_STRINGS
        )
        hits = np.diff(run_starts, append=len(starts))
        yield np.array(
            [
                text_idx[run_starts],
                starts[run_starts],
                ends[run_starts + hits - 1],
                anchors[run_starts],
                hits,
            ]
        )


def _split_segments(length: int, anchor_size: int, batch: pa.RecordBatch) -> tuple:
    data, offsets = flatten_to_bytes(batch["data"])
    segments = [
        np.empty((5, 0), np.int64),
        *_iter_anchored_segments(data, offsets, length, anchor_size),
    ]
    text_idx, starts, ends, anchors, hits = np.hstack(segments)
    view = data.data
    copies = batch["copies"].to_numpy()[text_idx]
    text_starts = offsets[text_idx]
    digests = [
        hashlib.sha256(view[start:end]).digest()[:16]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        batch["key"].take(text_idx),
        starts - text_starts,
        ends - text_starts,
        anchors,
        digests,
        copies,
        hits * copies,
    )


@dataclass(frozen=True)
class RepeatFinder:
    """Finds the byte ranges covered by repeated substrings of ``length`` bytes.

    Each merge processes about ``merge_bytes`` of segments, in shards of about ``shard_bytes``. Anchors
    whose segments exceed ``merge_bytes`` are split further. Neither setting affects the result.
    """

    length: int = 400
    merge_bytes: int = 1 << 17
    shard_bytes: int = 1 << 15

    def _merge_segments(self, batch: pa.RecordBatch) -> tuple:
        """Return the ``key`` of each segment that contains a repeat, and the spans its repeats cover."""
        data, offsets = flatten_to_bytes(batch["data"])
        repeat_mask = bwt.mark_repeat_starts(
            data, offsets, batch["copies"].to_numpy(), self.length, self.shard_bytes
        )
        starts, ends = find_marked_runs(repeat_mask, offsets)
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        run_starts = find_run_starts(segment_idx)
        bounds = np.append(run_starts, len(segment_idx))
        starts = starts - offsets[segment_idx]
        ends = ends + self.length - 1 - offsets[segment_idx]
        return (
            batch["key"].take(segment_idx[run_starts]),
            to_list_array(starts, bounds),
            to_list_array(ends, bounds),
        )

    def _suspects(self, texts: DataFrame, anchor_size: int) -> DataFrame:
        """Return the locations of candidate segments: those whose anchor occurs more than once."""
        schema = f"key {texts.schema['key'].dataType.simpleString()}, start int, end int, anchor bigint, "
        schema += "digest binary, copies bigint, hits bigint"
        segments = materialize_to_parquet(
            map_batches(
                texts, partial(_split_segments, self.length, anchor_size), schema
            )
        )
        repeated_anchors = (
            aggregate(segments, ["anchor"], hits=F.sum("hits"), places=F.count("*"))
            .where("hits > 1")
            .drop("hits")
        )
        candidates = join_lookup(
            segments.drop("hits"),
            repeated_anchors,
            ["anchor"],
            max_broadcast_rows=0,
            counted_in="places",
        )
        return materialize_to_parquet(candidates.drop("places"))

    def covered_spans(
        self, texts: DataFrame, anchor_size: int | None = None
    ) -> DataFrame:
        """Return one row per repeated span, with the text's ``key`` and the span as ``item``. Spans may overlap.

        ``texts`` needs a ``key``, binary ``data`` and a ``copies`` count. Segment tables grow with the corpus,
        so they always use shuffle joins, with hot keys salted.
        """
        anchor_size = anchor_size or -(-self.length * 8 // 25)
        candidates = self._suspects(texts, anchor_size)
        distinct = aggregate(
            candidates,
            ["anchor", "digest"],
            at=F.min(F.struct("key", "start", "end")),
            copies=F.sum("copies"),
        )
        distinct = materialize_to_parquet(
            distinct.select("at.*", "anchor", "digest", "copies")
        )
        bytes_per_anchor = aggregate(
            distinct, ["anchor"], load=F.sum(F.col("end") - F.col("start"))
        )
        can_split = F.lit(anchor_size < self.length)
        hot_anchors = checkpoint_dataframe(
            bytes_per_anchor.where(
                can_split & (F.col("load") > self.merge_bytes)
            ).select("anchor")
        )

        regular_segments = _extract_segment_texts(
            texts, filter_by_keys(distinct, F.col("anchor"), hot_anchors, "left_anti")
        )
        schema = "digest binary, starts array<int>, ends array<int>"
        repeats = map_groups(
            regular_segments, "anchor", self._merge_segments, schema, self.merge_bytes
        )
        repeats = repeats.select(
            "digest", merged(F.zip_with("starts", "ends", span)).alias("spans")
        )
        if not hot_anchors.isEmpty():
            hot_segments = materialize_to_parquet(
                _extract_segment_texts(
                    texts, filter_by_keys(distinct, F.col("anchor"), hot_anchors)
                ).drop("anchor")
            )
            hot_spans = self.covered_spans(
                hot_segments, self.length - (self.length - anchor_size) // 4
            )
            repeats = repeats.union(
                hot_spans.groupBy("key").agg(merged(F.collect_set("item")))
            )

        spans = join_lookup(
            candidates.select("key", "start", "digest"),
            repeats,
            ["digest"],
            max_broadcast_rows=0,
        )
        spans = spans.select("key", "start", F.explode("spans").alias("at"))
        return spans.select(
            "key",
            span(spans.start + spans.at.start, spans.start + spans.at.end).alias(
                "item"
            ),
        )


def _extract_segment_texts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Slice segments from their source texts, returning one text row per segment, keyed by its digest."""
    segments_by_key = aggregate(
        segments,
        ["key"],
        wanted=F.collect_list(F.struct("start", "end", "anchor", "digest", "copies")),
    )
    contents = F.transform(
        "wanted",
        lambda seg: F.struct(
            seg.digest,
            slice_bytes(F.col("data"), seg.start, seg.end),
            seg.copies,
            seg.anchor,
        ),
    )
    source_texts = filter_by_keys(
        texts.select("key", "data"), F.col("key"), segments.select("key")
    ).join(segments_by_key, "key")
    return source_texts.select(
        F.inline(contents).alias("key", "data", "copies", "anchor")
    )


def remove_repeats(docs: DataFrame, finder: RepeatFinder = RepeatFinder()) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring that is repeated within or across documents.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges) and ``kept`` (the remaining
    bytes, which may begin or end mid-character) for each row. All occurrences are removed, including the first,
    and matches never cross document boundaries. Null text is treated as empty. Every row is a document, even
    without an id, so duplicate rows count as repeats of each other. Other columns are ignored.
    """
    data = F.coalesce("text", F.lit("")).cast("binary").alias("data")
    texts = select_texts(docs).select(document_key().alias("key"), data)
    repeat_spans = finder.covered_spans(
        texts.withColumn("copies", F.lit(1).cast("bigint"))
    )
    texts_with_spans = with_collected_list(
        texts, F.col("key"), repeat_spans, "spans", summary=merged
    )
    spans = F.coalesce("spans", F.array())
    return texts_with_spans.select(
        "key.doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        remove_byte_ranges(F.col("data"), spans).alias("kept"),
    )
