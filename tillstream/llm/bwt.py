"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

Each shard's suffixes are sorted once, independently. The merge never compares suffixes or reads the texts:
it refines the interleave of the shards' rows using only the BWTs, following Holt and McMillan, "Merging
of multi-string BWTs with applications" (2014). As in Egidi and Manzini, "Lightweight BWT and LCP merging
via the Gap algorithm" (2017), the depth at which a block splits gives the longest common prefix (LCP), and
resolved rows are skipped. Unlike in either paper, a pass can double the depth, so 400 symbols take ten passes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import sizes_to_offsets, find_run_starts

MAX_SHARD_SYMBOLS = 1 << 21


class MergeResult(NamedTuple):
    """The rows of all shards, sorted by their first ``depth`` symbols.

    ``rows`` holds global row indices across shards. ``common`` is a lower bound on each row's LCP with
    the previous row: the last depth at which they were in the same block. It equals ``depth`` if and only
    if they share at least that many symbols.
    """

    rows: np.ndarray
    common: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by generalized prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    if max(size - 1, symbols.max()) >= MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard can hold at most {MAX_SHARD_SYMBOLS} symbols")
    position_bits = max(size - 1, 1).bit_length()
    ranks = symbols.astype(np.uint64)
    positions = np.arange(size, dtype=np.uint64)
    depth = 1
    while True:
        # Pack as many ranks as fit above the position bits, so a plain integer sort orders the prefixes.
        rank_bits = max(int(ranks.max()), 1).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * depth)
        keys = np.sort(keys << position_bits | positions)
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        prefixes = keys >> position_bits
        is_new_prefix = prefixes[1:] != prefixes[:-1]
        if is_new_prefix.all():
            return order
        ranks[order] = sizes_to_offsets(is_new_prefix).view(np.uint64)
        depth *= ranks_per_key


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and suffix array."""
    suffix_array = build_suffix_array(symbols)
    return symbols[suffix_array - 1], suffix_array


def _doubling_depths(target: int) -> Iterator[int]:
    """Yield depths from 2 up to ``target``, each doubling or incrementing the previous one."""
    if target > 1:
        yield from _doubling_depths(target - 1 if target % 2 else target // 2)
        yield target


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> MergeResult:
    """Interleave the rows of several BWTs. Each string must end with a unique sentinel.

    Rows that match up to the current depth form a block, identified by its start position in the merged
    order. Each pass sorts every block by the symbols that follow. Rows are already sorted within a shard,
    so a pass only has to merge one ascending run per shard.
    """
    orders = [np.argsort(bwt, kind="stable") for bwt in bwts]
    shard_offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    # The first column, and the inverse of the last-to-first mapping: the row that starts one symbol later.
    first_column = np.concatenate(
        [bwt[order] for bwt, order in zip(bwts, orders)]
    ).astype(np.int64)
    successor = np.concatenate(
        [order + offset for order, offset in zip(orders, shard_offsets)]
    )

    size = len(first_column)
    rows = np.empty(size, np.int64)
    lcp_bounds = np.full(size, depth)
    block_ids = np.zeros(size, np.int64)
    active_rows = np.arange(size)
    active_positions = np.arange(size)
    is_active = np.ones(size, bool)
    lookahead, current_depth = np.arange(size), 0
    for next_depth in (1, *_doubling_depths(depth)):
        next_keys, jump = (
            (first_column, successor)
            if next_depth == current_depth + 1
            else (block_ids, lookahead)
        )
        keys = block_ids[active_rows] << 32 | next_keys[lookahead[active_rows]]
        interleave = np.argsort(keys, kind="stable")
        sorted_rows = active_rows[interleave]
        splits = find_run_starts(keys[interleave])
        block_starts = active_positions[splits]
        block_sizes = np.diff(splits, append=len(sorted_rows))
        rows[active_positions], block_ids[sorted_rows] = sorted_rows, np.repeat(
            block_starts, block_sizes
        )
        lcp_bounds[block_starts] = np.minimum(lcp_bounds[block_starts], current_depth)

        is_tied = np.repeat(block_sizes > 1, block_sizes)
        is_active[sorted_rows] = is_tied
        active_rows = active_rows[is_active[active_rows]]
        active_positions = active_positions[is_tied]
        lookahead[active_rows], current_depth = jump[lookahead[active_rows]], next_depth
    return MergeResult(rows, lcp_bounds)


def mark_repeat_starts(
    data: np.ndarray,
    offsets: np.ndarray,
    copy_counts: np.ndarray,
    length: int,
    shard_symbols: int,
) -> np.ndarray:
    """Return a mask of the positions that start a ``length``-byte substring occurring more than once.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and represents ``copy_counts[i]`` identical texts.
    """
    n_texts = len(copy_counts)
    sizes = np.diff(offsets) + 1
    bounds = sizes_to_offsets(sizes)
    symbols = np.insert(
        data.astype(np.min_scalar_type(n_texts + 255)) + n_texts,
        offsets[1:],
        np.arange(n_texts),
    )
    shard_offsets = bounds[find_run_starts(bounds[:-1] // shard_symbols)]
    bwts, suffix_arrays = zip(*map(transform, np.split(symbols, shard_offsets[1:])))

    merged = merge_bwts(bwts, length)
    positions = np.concatenate(
        [sa + offset for sa, offset in zip(suffix_arrays, shard_offsets)]
    )[merged.rows]
    interval_starts = np.flatnonzero(merged.common < length)
    occurrences = np.add.reduceat(
        np.repeat(copy_counts, sizes)[positions], interval_starts
    )
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[positions] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(symbols))
    )
    is_repeat &= np.repeat(bounds[1:], sizes) - np.arange(len(symbols)) > length
    return np.delete(is_repeat, bounds[1:] - 1)
