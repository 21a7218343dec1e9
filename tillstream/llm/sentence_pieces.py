"""SentencePiece encoding (using streaming Viterbi) and decoding.

Token ids match the SentencePiece library, which is used only to read the model file. There is one
deliberate difference: a literal U+2581, which the library treats as a space, is encoded with byte
fallback so that text always round-trips.
"""

import base64
import json
import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstream.llm import word_cache
from tillstream.llm.arrays import to_binary_array, to_list_array, sizes_to_offsets
from tillstream.llm.spans import let
from tillstream.llm.tasks import map_column
from tillstream.llm.viterbi import Segmenter
from tillstream.llm.viterbi_lanes import LaneSegmenter, code_points

SPACE_MARK = "\u2581"


class Vocabulary:
    """A model's pieces, with U+2581 mapped to a space. The model must have byte fallback and no normalization."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.surfaces = [b""] * len(processor)
        self.ids, self.scores, self.byte_ids = {}, {}, {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                self.surfaces[piece_id] = bytes.fromhex(piece[3:5])
                self.byte_ids[self.surfaces[piece_id][0]] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                self.surfaces[piece_id] = piece.encode()
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )

        probe = "ﬁ  A "
        normalized = processor.normalize(probe).replace(SPACE_MARK, " ")
        self.prefix = normalized.removesuffix(probe)
        if self.prefix not in ("", " ") or len(self.byte_ids) < 256:
            raise ValueError("the model must have byte fallback and no normalization")

    def segmenter(self) -> Segmenter:
        """Build a segmenter, treating the model as BPE if all its scores are integers (merge ranks)."""
        return Segmenter(
            self.scores,
            by_merges=all(score.is_integer() for score in self.scores.values()),
        )


def _utf8_sizes(codepoints: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point. A surrogate represents one invalid UTF-8 byte."""
    return np.array([1, 2, 3, 1, 3, 4])[
        np.searchsorted([0x80, 0x800, 0xD800, 0xE000, 0x10000], codepoints, "right")
    ]


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> word_cache.WordCache:
    """Return the per-worker encoder. Viterbi paths converge at boundaries no piece spans, so words can be cached."""
    vocabulary = Vocabulary(model)
    segmenter = LaneSegmenter(vocabulary.segmenter())
    piece_ids = np.array(
        [vocabulary.ids.get(prefix, -1) for prefix in segmenter.prefixes], "<i4"
    )
    byte_ids = np.array([vocabulary.byte_ids[byte] for byte in range(256)], "<i4")

    def encode_words(words: list[bytes]) -> list[bytes]:
        """Emit one id per piece at its last character, and one id per byte for out-of-vocabulary characters."""
        texts = [word.decode(errors="surrogateescape") for word in words]
        pieces = segmenter.piece_ends(texts)
        sizes = _utf8_sizes(code_points(texts))
        ids = np.repeat(piece_ids[pieces], sizes)
        data = np.frombuffer(b"".join(words), np.uint8)
        emit_mask = np.repeat(pieces > 0, sizes) & (ids < 0)
        emit_mask[sizes_to_offsets(sizes)[:-1]] = pieces > 0
        offsets = sizes_to_offsets(emit_mask)[sizes_to_offsets(list(map(len, words)))]
        encoded = to_binary_array(
            np.where(ids < 0, byte_ids[data], ids)[emit_mask], offsets
        )
        return encoded.to_numpy(zero_copy_only=False).tolist()

    return word_cache.WordCache(
        encode_words, word_cache.make_boundary_finder(vocabulary.ids)
    )


def _encode(model: bytes, texts: pa.Array) -> pa.Array:
    return to_list_array(*_get_encoder(model).encode(texts))


class SentencePieceCodec:
    """Encoding and decoding column expressions for a model file, read on the driver and shipped with the tasks.

    The file defaults to ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory. Encoding and
    decoding are row-level operations and need no shuffle.
    """

    def __init__(self, model_file: str | None = None):
        self._model = Path(
            model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        ).read_bytes()
        self._vocabulary = Vocabulary(self._model)

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without control ids. Null or empty text produces no ids."""
        text = text.cast("string")
        prefixed = F.when(
            text != "", F.concat(F.lit(self._vocabulary.prefix), text)
        ).cast("binary")
        return map_column(
            prefixed,
            partial(_encode, self._model),
            "array<int>",
            word_cache.BATCH_BYTES,
        )

    def decode(self, ids: Column) -> Column:
        """Decode ids to text, skipping control, null and out-of-vocabulary ids. A null array returns null."""
        surfaces_json = json.dumps(
            [
                base64.b64encode(surface).decode()
                for surface in self._vocabulary.surfaces
            ]
        )
        surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast(
            "array<string>"
        )
        joined = F.array_join(
            F.transform(ids, lambda piece_id: F.get(surfaces, piece_id)), ""
        )
        if not self._vocabulary.prefix:
            return joined
        return let(
            joined,
            lambda text: F.when(
                text.startswith(" "), F.substr(text, F.lit(2))
            ).otherwise(text),
        )
