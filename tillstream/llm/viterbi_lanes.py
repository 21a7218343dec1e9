"""Vectorized version of :mod:`tillstream.llm.viterbi` that segments many short texts at once, one per lane.

All lanes advance one character per step, so a step takes a few array operations regardless of the lane count.
A path is a bitmask with a bit set at the last character of each piece. The bits shared by all surviving paths
in a lane cover the pieces up to their convergence point, which are emitted and cleared from the masks.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

from tillstream.llm.arrays import GOLDEN_RATIO, sizes_to_offsets
from tillstream.llm.viterbi import Segmenter

LANE_CHARS = 64
_SLOT_BITS = 20
# Reserved ids for the empty prefix and for out-of-vocabulary characters (represented by a lone surrogate).
_EMPTY, _UNKNOWN = 0, 1
_PLACEHOLDERS = ["", "\ud800"]


def code_points(texts: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")


class _Window(NamedTuple):
    """Active boundaries whose prefix can still be extended, oldest first, each with the best path to it."""

    lanes: np.ndarray
    growing: np.ndarray
    last_pieces: np.ndarray
    scores: np.ndarray
    paths: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return _Window(*(column[indices] for column in self))

    def where(self, mask: np.ndarray) -> Self:
        return self.take(np.flatnonzero(mask))


def _iter_set_bits(masks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over set bits, lowest first, yielding the indices of masks with a bit left and that bit's position."""
    while len(indices := np.flatnonzero(masks)):
        yield indices, np.bitwise_count(~masks[indices] & masks[indices] - 1)
        masks = masks & masks - 1


class LaneSegmenter:
    """Vectorized segmenter with the same output as ``segmenter``. Piece ids are indices into ``prefixes``."""

    def __init__(self, segmenter: Segmenter):
        self._segmenter = segmenter
        characters = set("".join(segmenter.scores))
        self.prefixes = _PLACEHOLDERS + sorted(
            characters.union(segmenter.prefixes, segmenter.scores)
        )
        self._numbers = ids = {
            prefix: index for index, prefix in enumerate(self.prefixes)
        }
        self._is_piece = np.array(
            [len(prefix) == 1 or prefix in segmenter.scores for prefix in self.prefixes]
        )
        self._can_grow = np.array(
            [prefix in segmenter.prefixes for prefix in self.prefixes]
        )
        self._characters = np.full(0x110000, _UNKNOWN, np.int32)
        self._characters[list(map(ord, characters))] = [
            ids[character] for character in characters
        ]

        edges = (
            (self._pair(ids[prefix[:-1]], ids[prefix[-1]]), ids[prefix])
            for prefix in self.prefixes[1:]
        )
        self._edges, self._children = np.array(sorted(edges)).T.copy()
        self._slot_pairs = np.full(1 << _SLOT_BITS, -1)
        self._slot_scores = np.zeros(1 << _SLOT_BITS)

    def _pair(self, first, second):
        return first * len(self.prefixes) + second

    def _grown(self, window: _Window, char_ids: np.ndarray) -> _Window:
        """Extend each lane's prefixes with its next character, keeping those still in the vocabulary trie."""
        edges = self._pair(window.growing, char_ids[window.lanes])
        indices = np.searchsorted(self._edges[:-1], edges)
        return window._replace(growing=self._children[indices]).where(
            self._edges[indices] == edges
        )

    def _step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the segmenter's transition scores via a fixed-size, direct-mapped cache that evicts on collision."""
        pairs, inverse = np.unique(self._pair(previous, pieces), return_inverse=True)
        slots = (pairs.view(np.uint64) * GOLDEN_RATIO >> 64 - _SLOT_BITS).view(np.int64)
        scores = self._slot_scores[slots]
        misses = np.flatnonzero(self._slot_pairs[slots] != pairs)
        step_args = (
            [self.prefixes[i] for i in ids.tolist()]
            for ids in divmod(pairs[misses], len(self.prefixes))
        )
        scores[misses] = list(map(self._segmenter.step, *step_args))
        to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
        self._slot_pairs[slots[to_cache]], self._slot_scores[slots[to_cache]] = (
            pairs[to_cache],
            scores[to_cache],
        )
        return scores[inverse]

    def _newest(self, window: _Window, num_lanes: int, position: int) -> _Window:
        """Build each lane's boundary after ``position`` from the best piece ending there. Ties go to the longest."""
        candidates = window.where(self._is_piece[window.growing])
        scores = candidates.scores + self._step_scores(
            candidates.last_pieces, candidates.growing
        )
        best_scores = np.full(num_lanes, -np.inf)
        argmax = np.full(num_lanes, len(scores))
        np.maximum.at(best_scores, candidates.lanes, scores)
        ties = np.flatnonzero(scores == best_scores[candidates.lanes])
        np.minimum.at(argmax, candidates.lanes[ties], ties)
        paths = candidates.paths[argmax] | 1 << position
        return _Window(
            np.arange(num_lanes),
            np.full(num_lanes, _EMPTY),
            candidates.growing[argmax],
            best_scores,
            paths,
        )

    def _search(
        self, char_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the last-character positions and ids of pieces as they are committed. ``sizes`` must be descending."""
        num_lanes, empty = len(sizes), np.full(len(sizes), _EMPTY)
        window = _Window(
            np.arange(num_lanes),
            empty,
            empty,
            np.zeros(num_lanes),
            np.zeros(num_lanes, np.uint64),
        )
        best_pieces = np.zeros(len(char_ids), np.int32)
        for position in range(sizes.max(initial=0)):
            window = self._grown(window, char_ids[starts[:num_lanes] + position])
            current = self._newest(window, num_lanes, position)
            best_pieces[starts[:num_lanes] + position] = current.last_pieces

            num_lanes = np.count_nonzero(sizes > position + 1)
            window = window.where(
                self._can_grow[window.growing] & (window.lanes < num_lanes)
            )
            converged = current.paths.copy()
            np.bitwise_and.at(converged, window.lanes, window.paths)
            for lane_indices, ends in _iter_set_bits(converged):
                yield starts[lane_indices] + ends, best_pieces[
                    starts[lane_indices] + ends
                ]

            window = _Window(
                *(np.append(old, new[:num_lanes]) for old, new in zip(window, current))
            )
            window = window._replace(paths=window.paths ^ converged[window.lanes])

    def piece_ends(self, texts: Sequence[str]) -> np.ndarray:
        """Return the id of the piece ending at each character of ``texts``, or 0 where no piece ends.

        Texts longer than ``LANE_CHARS`` fall back to the streaming segmenter, one at a time.
        """
        sizes = np.fromiter(map(len, texts), np.int64)
        starts = sizes_to_offsets(sizes)
        char_ids = self._characters[code_points(texts)]
        result = np.zeros(len(char_ids), np.int32)
        short_indices = np.flatnonzero((sizes > 0) & (sizes <= LANE_CHARS))
        short_indices = short_indices[np.argsort(-sizes[short_indices])]
        for positions, pieces in self._search(
            char_ids, starts[short_indices], sizes[short_indices]
        ):
            result[positions] = pieces
        for long_index in np.flatnonzero(sizes > LANE_CHARS):
            end = int(starts[long_index])
            for piece in self._segmenter.segment(texts[long_index]):
                end += len(piece)
                result[end - 1] = self._numbers.get(piece, _UNKNOWN)
        return result
