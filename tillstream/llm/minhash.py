"""Word shingling and b-bit MinHash signatures, based on Li and König, "b-Bit Minwise Hashing" (2010)."""

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import (
    GOLDEN_RATIO,
    flatten_to_bytes,
    to_list_array,
    find_marked_runs,
    mix64,
    sizes_to_offsets,
    hash_spans,
)

SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>, signature array<bigint>"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width``
    words produces a single shingle, and a text that is null or has no words produces none.
    """
    data, offsets = flatten_to_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends = find_marked_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so shingles never cross into the next one and short texts still fill one shingle.
    word_offsets = sizes_to_offsets(counts + width)
    words = np.zeros(word_offsets[-1], np.uint64)
    words[
        np.arange(len(starts)) + np.repeat(np.arange(len(counts)) * width, counts)
    ] = hash_spans(data, starts, ends)
    shingles = np.zeros(len(words) - width, np.uint64)
    for i in range(width):
        shingles = shingles * GOLDEN_RATIO + words[i : i - width]
    shingles = mix64(shingles)

    sets = []
    for offset, count in zip(word_offsets.tolist(), counts.tolist()):
        doc_shingles = np.sort(
            shingles[offset : offset + max(count - width + 1, min(count, 1))]
        )
        is_duplicate = doc_shingles[1:] == doc_shingles[:-1]
        sets.append(
            np.delete(doc_shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else doc_shingles
        )
    return sets


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding sets of ``words``-word shingles with a Jaccard similarity of at least ``percent``.

    A signature keeps the lowest ``bits`` bits of each of ``minima`` MinHash values. The band layout and the
    cutoff on estimated similarity are both derived from ``miss_rate``, which bounds the false negative rate
    of each step for a pair exactly at the threshold. More similar pairs are missed far less often.
    """

    percent: int = 80
    words: int = 5
    minima: int = 256
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.minima % 64
            or self._bands_needed(1) > self.minima
        ):
            raise ValueError(
                "percent must be from 1 to 100, and minima a multiple of 64 that reaches the miss rate"
            )

    def _bands_needed(self, band_size: int) -> int:
        collision_prob = (self.percent / 100) ** band_size
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    @cached_property
    def band_shape(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band. Uses the largest feasible bands to minimize false positives."""
        band_size = max(
            band_size
            for band_size in range(1, 33)
            if band_size * self._bands_needed(band_size) <= self.minima
        )
        return self._bands_needed(band_size), band_size

    def _corrected(self, matches):
        """Convert a count of matching MinHash values to a similarity, correcting for chance low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (matches / self.minima - collision_prob) / (1 - collision_prob)

    @cached_property
    def least_estimate(self) -> float:
        """The cutoff on estimated similarity: the binomial ``miss_rate`` quantile for a pair at the threshold."""
        match_prob = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        cdf = 0.0
        for matches in range(self.minima):
            cdf += (
                math.comb(self.minima, matches)
                * match_prob**matches
                * (1 - match_prob) ** (self.minima - matches)
            )
            if cdf > self.miss_rate:
                return self._corrected(matches)
        return 1.0

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each pair of packed signatures using XOR and popcount."""
        bit_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.minima // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.minima - mismatches)

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def _minima(self, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under each permutation, rehashed so the low bits are uniform."""
        values = np.concatenate(sets).astype(np.uint32)
        set_starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        permutation_minima = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), set_starts)
            for factor in seeds.astype(np.uint32) | 1
        ]
        minima = np.zeros((len(sets), self.minima), np.uint64)
        minima[sizes > 0] = np.transpose(permutation_minima)
        return mix64(minima + seeds)

    def sign(self, batch: pa.RecordBatch) -> tuple:
        """Return each document's id, shingle count, shingle set digest, LSH bucket per band and packed signature."""
        sets = shingle_sets(batch["text"], self.words)
        sizes = np.array([len(shingles) for shingles in sets])
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        minima, (num_bands, band_size) = self._minima(sets, sizes), self.band_shape
        buckets = (
            minima[:, : num_bands * band_size]
            .reshape(-1, num_bands, band_size)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_planes = np.hstack(
            [minima.astype(np.uint8) >> bit & 1 for bit in range(self.bits)]
        )
        signatures = np.packbits(bit_planes, axis=1).view(np.int64)
        return (
            batch["doc_id"],
            sizes,
            digests,
            to_list_array(buckets),
            to_list_array(signatures),
        )
