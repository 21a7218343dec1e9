"""Homomorphic fingerprints of texts as multisets of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these vectors
modulo 2**32, following Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). A
fingerprint depends on paragraph counts but not order, and can be updated after an insertion or deletion
without reading the rest of the text. Summing document fingerprints gives the fingerprint of a whole source.

Paragraph vectors contain small odd integers centred on zero, so the sums rarely overflow and also act as
a random projection of the multiset, which can be used to estimate text similarity. The risk of accidental
collisions is negligible, but the fingerprint is not designed to resist collision attacks.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    flatten_to_bytes,
    to_list_array,
    find_marked_runs,
    find_run_starts,
)
from tillstream.llm.spans import let
from tillstream.llm.tasks import map_column

LANES = 128
_PARAGRAPH_BATCH_SIZE = 4096


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    paragraphs = np.transpose(find_marked_runs(data != ord("\n"), offsets))
    view = data.data
    sums = np.zeros((len(texts), LANES), np.int32)
    for batch_start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
        batch = paragraphs[batch_start : batch_start + _PARAGRAPH_BATCH_SIZE]
        digests = b"".join(
            hashlib.shake_128(view[start:end]).digest(LANES)
            for start, end in batch.tolist()
        )
        vectors = (
            np.frombuffer(digests, np.int8).reshape(-1, LANES).astype(np.int32) * 2 + 1
        )
        doc_indices = np.searchsorted(offsets, batch[:, 0], "right") - 1
        run_starts = find_run_starts(doc_indices)
        sums[doc_indices[run_starts]] += np.add.reduceat(
            vectors, run_starts, dtype=np.int32
        )
    return to_list_array(sums)


def fingerprint(text: Column) -> Column:
    """Hash a text to an array of ``LANES`` integers. Paragraphs are non-empty lines; null or empty text gives zeros."""
    return map_column(text.cast("string"), _compute_fingerprints, "array<int>")


def _wrap_to_int32(lane: Column) -> Column:
    """Wrap a 64-bit integer to a signed 32-bit integer, modulo 2**32."""
    return F.shiftright(F.shiftleft(lane, 32), 32).cast("int")


def add_fingerprint(base: Column, added: Column) -> Column:
    """Return ``base`` updated for the insertion, at any position, of paragraphs with fingerprint ``added``."""
    return F.zip_with(
        base, added, lambda lane, delta: _wrap_to_int32(lane.cast("bigint") + delta)
    )


def subtract_fingerprint(base: Column, removed: Column) -> Column:
    """Return ``base`` updated for the deletion of paragraphs with fingerprint ``removed``."""
    return F.zip_with(
        base, removed, lambda lane, delta: _wrap_to_int32(lane.cast("bigint") - delta)
    )


def aggregate_fingerprints(
    df: DataFrame, keys: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """Sum fingerprints per key. Lanes are partially aggregated before the shuffle, so hot keys are safe."""
    lanes = (
        _wrap_to_int32(F.zeroifnull(F.sum(F.col(column)[lane])))
        for lane in range(LANES)
    )
    return df.groupBy(*keys).agg(F.array(*lanes).alias(column))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs, with an error of about 0.05.

    Uses the Tanimoto coefficient of the fingerprints, which is 1 if and only if they are equal.
    """

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    dot_product = F.greatest(
        sum_array(F.zip_with(left, right, lambda a, b: a.cast("double") * b)),
        F.lit(0.0),
    )
    sq_dist = sum_array(
        F.zip_with(
            left, right, lambda a, b: (a.cast("double") - b) * (a.cast("double") - b)
        )
    )
    sums = F.struct(dot_product.alias("shared"), sq_dist.alias("apart"))
    return let(
        sums,
        lambda s: F.when(s.apart == 0, 1.0).otherwise(s.shared / (s.shared + s.apart)),
    )


def to_hex(lanes: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    # Set bit 32 to preserve leading zeros; the substring drops it again.
    digits = F.transform(
        lanes,
        lambda lane: F.substring(F.hex(lane.cast("bigint").bitwiseOR(1 << 32)), -8, 8),
    )
    return F.lower(F.array_join(digits, ""))
