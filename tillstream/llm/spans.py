"""Column expressions over arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column], block: int = 256
) -> Column:
    """Compute an inclusive prefix scan of an integer array. ``combine`` must be associative with identity 0.

    Appending to an array copies it, so blocks are scanned independently and then combined using their totals.
    """

    def scan(items: Column) -> Column:
        """Return 0 followed by the running result after each item."""
        zero = F.array(F.lit(0))
        return F.aggregate(
            items,
            zero,
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(block)
        )
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start, block))
        )

    def apply_offsets(blocks: Column, offsets: Column) -> Column:
        def offset_block(block_scan: Column, i: Column) -> Column:
            return F.transform(
                F.slice(block_scan, 2, block),
                lambda result: combine(offsets[i], result),
            )

        return F.flatten(F.transform(blocks, offset_block))

    def merge_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block_scan: F.element_at(block_scan, -1))
        return let(scan(totals), lambda offsets: apply_offsets(blocks, offsets))

    return let(let(values, scan_blocks), merge_blocks)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    Starts and ends are sorted independently; a merged span ends wherever the next start exceeds the current end.
    """

    def merge_intervals(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, merge_intervals)


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Remove the given byte ranges from ``data``. The ranges must be sorted and disjoint."""

    def slice_gaps(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ranges["end"])
        ends = F.concat(ranges["start"], F.array(F.length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: slice_bytes(data, start, end).cast("string"),
        )

    # array_join only accepts strings. The casts preserve every byte, even when a multi-byte character is split.
    return F.array_join(let(data, slice_gaps), "").cast("binary")
