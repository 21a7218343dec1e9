"""Segment a character stream into vocabulary pieces with online Viterbi decoding.

Only boundaries whose prefix can still be extended are retained, so the window never exceeds the longest
piece. Once the best paths to all of them converge on one boundary, the pieces before it cannot be changed
by later input, so they are emitted and released.

With a unigram vocabulary, the transition score is the piece's log-probability. A BPE vocabulary has merge
ranks instead, and summing them does not reproduce the tokens a model was trained on. However, a sequence
of pieces is the BPE encoding if and only if every adjacent pair, encoded in isolation, yields the same pair
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A transition therefore scores 0 if this
holds and negative infinity otherwise, and the only surviving path is the BPE encoding.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf

# SentencePiece scores an out-of-vocabulary character this far below the rarest piece.
UNKNOWN_PENALTY = 10.0
_CACHED_PAIRS = 1 << 18


@dataclass(slots=True, eq=False)
class _Boundary:
    """Lattice node between two characters, storing the last of the ``count`` pieces on the best path to it."""

    count: int
    score: float
    piece: str
    previous: "_Boundary | None"

    def pieces_since(self, ancestor: "_Boundary") -> list[str]:
        pieces, boundary = [], self
        while boundary is not ancestor:
            pieces.append(boundary.piece)
            boundary = boundary.previous
        return pieces[::-1]


class Segmenter:
    """Viterbi segmenter. ``scores`` maps each piece to its log-probability, or its merge priority if ``by_merges``."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self.scores = dict(scores)
        self.prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.step = (
            lru_cache(_CACHED_PAIRS)(self._merge_step)
            if by_merges
            else self._unigram_step
        )

    def _unigram_step(self, _previous: str, piece: str) -> float:
        return self.scores.get(piece, self._unknown_score)

    def _merge_step(self, previous: str, piece: str) -> float:
        """Return 0 if BPE merges (highest priority first, leftmost on ties) reproduce the pair, else ``-inf``."""
        parts = list(previous + piece)
        get_score = self.scores.get
        priorities = [get_score(left + right, -inf) for left, right in pairwise(parts)]
        while priorities and (max_priority := max(priorities)) > -inf:
            merge_index = priorities.index(max_priority)
            parts[merge_index] += parts.pop(merge_index + 1)
            del priorities[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(priorities))
            ):
                priorities[i] = get_score(parts[i] + parts[i + 1], -inf)
        return 0.0 if parts[-1] == piece else -inf

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path. Each out-of-vocabulary character becomes its own piece."""
        scores = self.scores
        prefixes = self.prefixes
        step = self.step
        current = committed = _Boundary(0, 0.0, "", None)
        # Active (start boundary, prefix) pairs that can still be extended into a piece.
        window = [(current, "")]
        for character in characters:
            active, best_score = [], -inf
            for origin, prefix in window:
                piece = prefix + character
                if best_score < origin.score and (piece in scores or not prefix):
                    score = origin.score + step(origin.piece, piece)
                    if score > best_score:
                        best_score = score
                        current = _Boundary(origin.count + 1, score, piece, origin)
                if piece in prefixes:
                    active.append((origin, piece))

            common_ancestor = current
            for boundary, _ in active:
                while boundary is not common_ancestor:
                    if boundary.count > common_ancestor.count:
                        boundary = boundary.previous
                    else:
                        common_ancestor = common_ancestor.previous
                if common_ancestor is committed:
                    break
            else:
                yield from common_ancestor.pieces_since(committed)
                committed, common_ancestor.previous = common_ancestor, None

            window = [*active, (current, "")]
        yield from current.pieces_since(committed)
