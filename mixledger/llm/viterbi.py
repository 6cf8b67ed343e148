"""Streaming Viterbi segmentation of text into vocabulary pieces.

The search reads one character at a time. A boundary stays active while the text after it is still a
prefix of some piece, so all active boundaries lie within one maximum piece length. Each holds a
backpointer path, and when all paths converge on one boundary, the pieces before it are emitted.

Unigram vocabularies choose the path with the highest total score. BPE vocabularies have merge
priorities instead of probabilities, so their paths are scored on transitions: a segmentation
matches the BPE output if and only if every adjacent pair of pieces is the BPE output for its own
concatenated text. One such path ends at each boundary, and the same search finds it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

_UNKNOWN_PENALTY = 10.0
_RESULT_CACHE_SIZE = 500_000

Arc = tuple[str, tuple[tuple[int, str, dict[str, bool]], ...]]
"""The result of reading a character: the text since the oldest active boundary, and the
multi-character pieces that end here, each with its offset and a cache of predecessor validity.
"""


class Segmenter:
    """Splits text into pieces. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = scores
        self._by_merges = by_merges
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        prefixes = {"", *(piece[:end] for piece in scores for end in range(len(piece)))}
        self._arcs: dict[str, dict[str, Arc]] = {
            sys.intern(prefix): {} for prefix in prefixes
        }
        self._predecessors: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._remembered = 0

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of a text incrementally as it is read.

        For each boundary since the last emitted piece, the window holds the last piece of its best
        path and that path's score. Convergence is checked whenever the window exceeds its limit,
        which is at least the maximum piece length.
        """
        arcs, by_merges = self._arcs, self._by_merges
        backpointers = [""]
        path_scores = [0.0]
        suffix = ""
        window_limit = self._longest
        for last_piece in characters:
            suffix, candidates = arcs[suffix].get(last_piece) or self._new_arc(
                suffix, last_piece
            )
            if by_merges:
                for offset, piece, predecessors in candidates:
                    is_valid = predecessors.get(backpointers[offset])
                    if is_valid or (
                        is_valid is None
                        and self._new_transition(backpointers[offset], piece)
                    ):
                        last_piece = piece
                        break
            else:
                best_score = path_scores[-1] + self._scores.get(
                    last_piece, self._unknown_score
                )
                for offset, piece, _ in reversed(candidates):
                    if path_scores[offset] + self._scores[piece] >= best_score:
                        best_score = path_scores[offset] + self._scores[piece]
                        last_piece = piece
                path_scores.append(best_score)
            backpointers.append(last_piece)
            if len(backpointers) > window_limit:
                boundary = self._convergence(backpointers, suffix)
                yield from _path(backpointers, boundary)
                del backpointers[:boundary], path_scores[:boundary]
                # Back off exponentially while paths fail to converge, to keep the runtime linear.
                window_limit = max(self._longest, 2 * len(backpointers))
        yield from _path(backpointers, len(backpointers) - 1)

    def _convergence(self, backpointers: list[str], suffix: str) -> int:
        """Return the latest boundary shared by the paths of all active boundaries."""
        start = len(backpointers) - 1 - len(suffix)
        boundaries = {
            start + i for i in range(len(suffix) + 1) if suffix[i:] in self._arcs
        }
        while len(boundaries) > 1:
            latest = max(boundaries)
            boundaries.remove(latest)
            boundaries.add(latest - len(backpointers[latest]))
        return boundaries.pop()

    def _new_arc(self, prefix: str, character: str) -> Arc:
        self._make_room()
        suffixes = [
            sys.intern((prefix + character)[start:]) for start in range(len(prefix) + 2)
        ]
        pieces = (suffix for suffix in suffixes[:-2] if suffix in self._scores)
        self._arcs[prefix][character] = arc = (
            next(suffix for suffix in suffixes if suffix in self._arcs),
            tuple((-len(piece), piece, self._predecessors[piece]) for piece in pieces),
        )
        return arc

    def _new_transition(self, left: str, right: str) -> bool:
        self._make_room()
        self._predecessors[right][left] = is_valid = (
            _apply_bpe_merges(left + right, self._scores)[-1] == right
        )
        return is_valid

    def _make_room(self) -> None:
        """Count a new cache entry, and clear the lazily built arc and transition caches if full."""
        self._remembered += 1
        if self._remembered > _RESULT_CACHE_SIZE:
            self._remembered = 0
            for cache in (*self._arcs.values(), *self._predecessors.values()):
                cache.clear()


def _path(backpointers: list[str], boundary: int) -> Iterator[str]:
    pieces = []
    while boundary:
        pieces.append(piece := backpointers[boundary])
        boundary -= len(piece)
    return reversed(pieces)


def _apply_bpe_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Split text into characters and repeatedly merge the highest-priority adjacent pair."""
    parts, get_priority = list(text), scores.get
    priorities = [
        get_priority(left + right, -math.inf) for left, right in pairwise(parts)
    ]
    while priorities and (max_priority := max(priorities)) > -math.inf:
        i = priorities.index(max_priority)
        parts[i] += parts.pop(i + 1)
        del priorities[i]
        if i > 0:
            priorities[i - 1] = get_priority(parts[i - 1] + parts[i], -math.inf)
        if i < len(priorities):
            priorities[i] = get_priority(parts[i] + parts[i + 1], -math.inf)
    return parts
