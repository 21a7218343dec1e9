"""Cache token ids so each distinct word is tokenized once. Words are delimited by boundaries no token can cross."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import to_binary_array, flatten_to_bytes

# Larger batches contain more duplicate words and amortize the per-batch scan of the cache.
BATCH_BYTES = 1 << 21
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 48

BoundaryFinder = Callable[[np.ndarray], np.ndarray]
"""Maps UTF-8 bytes to a boolean mask of word starts, with one extra entry for the end of the text."""


def before_spaces(data: np.ndarray) -> np.ndarray:
    """Mark a word boundary before each space that follows a character known not to be whitespace."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    lead = data[spaces - 3]
    maybe_whitespace = (
        (data[spaces - 1] <= ord(" "))
        | (data[spaces - 2] == 0xC2)
        | (lead >= 0xE1) & (lead <= 0xE3)
    )
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[spaces[~maybe_whitespace]] = True
    return boundaries


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def make_boundary_finder(pieces: Iterable[str]) -> BoundaryFinder:
    """Build a finder that splits between characters whose adjacent byte pair occurs in none of the pieces."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    can_split = can_split.ravel()
    # FF never occurs in UTF-8, so using it as a separator prevents spurious byte pairs across pieces.
    can_split[
        _byte_pairs(
            np.frombuffer(b"\xff".join(piece.encode() for piece in pieces), np.uint8)
        )
    ] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[1:-1] = can_split[_byte_pairs(data)]
        return boundaries

    return find_boundaries


class WordCache:
    """Encodes texts, caching the output of ``encode_words``, which maps UTF-8 words to little-endian 32-bit ids.

    Words end at the boundaries found by ``cuts`` and at the end of each text. The cache limits both word
    count and bytes per word, and uses Arrow arrays, which take a quarter of the memory of a dict. When it
    is full, the newer half is evicted, since frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Sequence[bytes]],
        cuts: BoundaryFinder = before_spaces,
        max_words: int = MAX_CACHED_WORDS,
    ):
        self._encode_words = encode_words
        self._cuts = cuts
        self._max_words = max_words
        self._words = self._ids = pa.array([], pa.binary())

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses. ``words`` must be distinct."""
        indices = pc.index_in(self._words, words)
        hits = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hits] = False
        new_words = words.filter(is_miss)
        new_ids = pa.array(
            self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        encoded = pa.concat_arrays([self._ids.filter(indices.is_valid()), new_ids])

        num_retained = (
            len(self._words)
            if len(self._words) < self._max_words
            else self._max_words // 2
        )
        is_cacheable = pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
        self._words = pa.concat_arrays(
            [self._words[:num_retained], new_words.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:num_retained], new_ids.filter(is_cacheable)]
        )
        return encoded.take(np.argsort(np.append(hits, np.flatnonzero(is_miss))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = self._cuts(data)
        boundaries[text_offsets] = True
        word_offsets = np.flatnonzero(boundaries)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._look_up(words.dictionary.cast(pa.binary())).take(words.indices)
        )
        return (
            ids.view("<i4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )
