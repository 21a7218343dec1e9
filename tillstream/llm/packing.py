"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

The bin-packing plan is computed for the whole corpus from the histogram of piece lengths, whose size is bounded
by the sequence length (see :mod:`tillstream.llm.bin_plans`). Each piece is then assigned a position from its
rank among pieces of the same length. The result is independent of the input partitioning.
"""

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstream.llm import word_cache
from tillstream.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from tillstream.llm.bin_plans import BinPattern, plan_bins
from tillstream.llm.corpus import select_texts, unique_column_name
from tillstream.llm.tasks import map_batches
from tillstream.operators.skew import with_preceding_aggregates
from tillstream.storage import materialize_to_parquet

SEQUENCE_TOKENS = 2048
PIECES_PER_BLOCK = 128
# Capped because a single task sums the sizes of all blocks for a given length.
_MAX_BLOCKS = 4_000_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_FIELDS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def _read_tokenizer_definition(tokenizer_file: str | None) -> str:
    definition = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that splits words and leaves the text unchanged"
        )
    return definition


@lru_cache(maxsize=1)
def _get_tokenizer(definition: str) -> word_cache.WordCache:
    """Return the worker's tokenizer, which is reused across tasks along with its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(token.content.encode())

    def encode_words(words: list[bytes]) -> list[bytes]:
        # Call overhead exceeds the cost of encoding a word, so concatenate words where no token can span the boundary.
        boundaries = [
            index
            for index, word in enumerate(words)
            if index % 64 == 0
            or word[0] != ord(" ")
            or not ord(" ") < words[index - 1][-1] < 0x80
        ]
        texts = [
            b"".join(words[start:end]).decode()
            for start, end in pairwise([*boundaries, len(words)])
        ]
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        ids = np.fromiter(chain.from_iterable(encodings), "<i4")
        offsets = np.searchsorted(
            sizes_to_offsets(token_bytes[ids]), sizes_to_offsets(list(map(len, words)))
        )
        return to_binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()

    return word_cache.WordCache(encode_words)


def _tokenize_and_split_batch(
    definition: str, capacity: int, end_id: int, batch: pa.RecordBatch
) -> tuple:
    ids, offsets = _get_tokenizer(definition).encode(batch["text"])
    token_counts = np.diff(offsets) + 1
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (token_counts - (piece_counts - 1) * capacity)[
        doc_indices
    ] + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    piece_tokens = to_binary_array(
        np.insert(ids, offsets[1:], end_id), sizes_to_offsets(lengths)
    )
    return (
        batch["doc_id"].take(doc_indices),
        piece_indices,
        ends - lengths,
        lengths,
        piece_tokens,
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into ``capacity``-token pieces; only the first may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit integers). A null or empty text yields only ``end_id``. All rows are processed, including
    duplicates and rows with a null id. The tokenizer file is read on the driver and shipped with the tasks;
    it defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    tokenize_batch = partial(
        _tokenize_and_split_batch,
        _read_tokenizer_definition(tokenizer_file),
        capacity,
        end_id,
    )
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_batches(texts, tokenize_batch, PIECE_SCHEMA, word_cache.BATCH_BYTES)


def _iter_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position of the pieces assigned to each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for contents, n_bins in patterns:
        offset = 0
        for length, per_bin in contents:
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * per_bin, per_bin, sequence_id, offset
            next_rank[length] += n_bins * per_bin
            offset += length * per_bin
        sequence_id += n_bins


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_block: int = PIECES_PER_BLOCK,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length is an
    error. Input columns are preserved, except that the two output columns are overwritten. Pieces of equal length
    are ranked in blocks of about ``pieces_per_block`` to spread skewed lengths over many tasks. Ties are broken
    by a hash of ``doc_id`` and ``piece``, and duplicate rows each get their own position.
    """
    pieces = materialize_to_parquet(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").agg(F.count("*")).collect())
    # Table size is bounded by capacity: a few patterns per distinct length, each of distinct lengths that fit one bin.
    slots = np.array(
        list(_iter_slots(plan_bins(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_FIELDS))
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), names=_SLOT_FIELDS)
    )

    block_counts = [
        min(histogram.get(length, 0) // pieces_per_block + 1, _MAX_BLOCKS)
        for length in range(capacity + 1)
    ]
    row_col = unique_column_name(pieces, "row")
    keyed = pieces.select("length", "doc_id", "piece", F.struct("*").alias(row_col))
    block = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.from_json(F.lit(json.dumps(block_counts)), "array<int>")[keyed.length],
    )
    ranked = with_preceding_aggregates(
        keyed,
        ["length"],
        ["doc_id", "piece", F.xxhash64(row_col)],
        block,
        sums={"rank": F.lit(1)},
    )
    assigned = ranked.join(
        F.broadcast(slots),
        F.expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned.selectExpr(
        f"{row_col}.*",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", "doc_id", F.col("ids").cast("string").alias("ids"))
        )
    )
    return packed.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
        F.array_join(pieces["ids"], "").cast("binary").alias("ids"),
    )
