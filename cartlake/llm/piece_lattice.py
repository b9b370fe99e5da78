"""Tokenization as a path search over the lattice of all pieces that occur in a text.

A unigram model selects the path with the highest total score (Viterbi). BPE needs a different rule: a sequence of
pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that encoding the pair
in isolation yields the same two pieces. This holds because the first merge across any boundary would also occur in the
isolated pair. For BPE, an edge is therefore relaxed if it is compatible with the last piece of the preceding encoding,
which is true of exactly one edge into each position.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cartlake.llm.arrays import HashTable, mix64
from cartlake.llm.suffix_array import Patterns

# Relaxation is vectorized for edges ending at most this far into a segment; the few deeper ones run sequentially.
MAX_VECTORIZED_DEPTH = 128
MAX_CACHED_PAIRS = 1 << 20
# In a unigram model, an out-of-vocabulary character scores this much less than the lowest-scoring piece.
UNKNOWN_PENALTY = 10

_NO_MERGE_RANK = np.iinfo(np.int32).max
_FITS, _CLASHES = 1, 2


class _Edges(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray

    def take(self, selection: np.ndarray) -> "_Edges":
        return _Edges(*(values[selection] for values in self))

    def by_position(self) -> "_Edges":
        return self.take(np.lexsort([self.starts, self.ends]))

    def by_depth(self, is_boundary: np.ndarray) -> tuple[Iterator["_Edges"], "_Edges"]:
        """Group edges by depth, the offset of their end within their segment.

        Returns the groups up to `MAX_VECTORIZED_DEPTH` in ascending order, and the deeper edges sorted by position.
        """
        positions = np.arange(len(is_boundary))
        depths = positions[1:] - np.maximum.accumulate(positions * is_boundary)[:-1]
        levels = np.minimum(depths, MAX_VECTORIZED_DEPTH + 1).astype(np.uint8)[
            self.ends - 1
        ]
        order = np.argsort(levels, kind="stable")
        *shallow, deep = np.split(
            order,
            np.searchsorted(
                levels[order], np.arange(MAX_VECTORIZED_DEPTH) + 1, "right"
            ),
        )
        return map(self.take, filter(len, shallow)), self.take(deep).by_position()


class PieceLattice(ABC):
    """Base lattice that finds edges for the pieces in ``ids``. Subclasses define the edge relaxation rule."""

    def __init__(self, ids: dict[str, int]) -> None:
        self.pieces = ids.keys()
        char_to_symbol = {
            character: symbol
            for symbol, character in enumerate(sorted(set("".join(ids))), 1)
        }
        self._symbols = np.zeros(0x110000, np.uint16)
        self._symbols[list(map(ord, char_to_symbol))] = list(char_to_symbol.values())
        self._patterns = Patterns(
            [[char_to_symbol[character] for character in piece] for piece in ids]
        )
        self._ids = np.array(list(ids.values()), np.int32)
        # The last entry is for id -1, which marks an out-of-vocabulary character.
        self._lengths = np.ones(max(ids.values()) + 2, np.int32)
        self._lengths[self._ids] = list(map(len, ids))

    def encode(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and id of each encoded piece, in order. Out-of-vocabulary characters get id -1."""
        starts, patterns = self._patterns.occurrences(self._symbols[code_points])
        pieces = self._ids[patterns]
        ends = starts + self._lengths[pieces]
        size = len(code_points) + 1
        # Positions that no edge crosses split the text into segments that are encoded independently.
        is_boundary = (
            np.cumsum(
                np.bincount(starts + 1, minlength=size)
                - np.bincount(ends, minlength=size)
            )
            == 0
        )
        return self._walk_back(
            self._relax(_Edges(starts, ends, pieces), is_boundary), is_boundary
        )

    @abstractmethod
    def _relax(self, edges: _Edges, is_boundary: np.ndarray) -> np.ndarray:
        """Return, for each position, the last piece in the encoding of the segment prefix ending there."""

    def _walk_back(
        self, last_piece: np.ndarray, is_boundary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        on_path = is_boundary.copy()
        frontier = np.flatnonzero(is_boundary)[1:]
        while len(frontier):
            frontier = frontier - self._lengths[last_piece[frontier]]
            frontier = frontier[~is_boundary[frontier]]
            on_path[frontier] = True
        bounds = np.flatnonzero(on_path)
        return bounds[:-1], last_piece[bounds[1:]]


class UnigramLattice(PieceLattice):
    """Unigram lattice over the log-probabilities in ``scores``. Ties go to the path with the longer last piece."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int]) -> None:
        super().__init__(ids)
        self._scores = np.full(
            len(self._lengths), min(scores.values()) - UNKNOWN_PENALTY
        )
        self._scores[self._ids] = [scores[piece] for piece in ids]

    def _relax(self, edges: _Edges, is_boundary: np.ndarray) -> np.ndarray:
        unknown = np.delete(
            np.arange(len(is_boundary) - 1),
            edges.starts[edges.ends - edges.starts == 1],
        )
        edges = _Edges(
            *map(
                np.append,
                edges,
                (unknown, unknown + 1, np.full(len(unknown), -1, np.int32)),
            )
        )
        last_piece = np.full(len(is_boundary), -1, np.int32)
        best_score = np.full(len(is_boundary), -np.inf)
        shallow, deep = edges.by_depth(is_boundary)
        for starts, ends, pieces in shallow:
            path_scores = (
                np.where(is_boundary[starts], 0, best_score[starts])
                + self._scores[pieces]
            )
            order = np.lexsort([starts, -path_scores, ends])
            best_edges = order[np.diff(ends[order], prepend=0) > 0]
            last_piece[ends[best_edges]], best_score[ends[best_edges]] = (
                pieces[best_edges],
                path_scores[best_edges],
            )
        for start, end, piece in zip(*(values.data for values in deep)):
            path_score = (
                0 if is_boundary[start] else best_score[start]
            ) + self._scores[piece]
            if path_score > best_score[end]:
                last_piece[end], best_score[end] = piece, path_score
        return last_piece


class MergeLattice(PieceLattice):
    """BPE lattice. ``scores`` maps mergeable pieces to their priority (highest first), and ``ids`` to their ids."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int]) -> None:
        self._merges = _MergeHistory(scores, ids)
        super().__init__({piece: ids[piece] for piece in self._merges.reachable})

    def _relax(self, edges: _Edges, is_boundary: np.ndarray) -> np.ndarray:
        last_piece = np.full(len(is_boundary), -1, np.int32)
        initial_edges = edges.take(is_boundary[edges.starts])
        last_piece[initial_edges.ends] = initial_edges.pieces
        shallow, deep = edges.take(last_piece[edges.ends] < 0).by_depth(is_boundary)
        for starts, ends, pieces in shallow:
            compatible_mask = self._merges.fit(last_piece[starts], pieces)
            last_piece[ends[compatible_mask]] = pieces[compatible_mask]
        is_compatible = cache(
            lambda left, right: self._merges.fit(np.array([left]), np.array([right]))[0]
        )
        last_piece_view = last_piece.data
        for start, end, piece in zip(*(values.data for values in deep)):
            if last_piece_view[end] < 0 and is_compatible(
                last_piece_view[start], piece
            ):
                last_piece_view[end] = piece
        return last_piece


class _MergeHistory:
    """The merge sequence that builds each piece, used to check whether adjacent pieces are compatible."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int]) -> None:
        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True), 1)
        }
        ranks = {piece: score_to_rank[score] for piece, score in scores.items()}
        # A piece's state before each merge and after the last one: next merge rank, first part id and last part id.
        self._steps = np.full(
            (3, max(ids.values()) + 1, max(map(len, ranks))), _NO_MERGE_RANK, np.int32
        )
        self.reachable = [piece for piece in ranks if self._trace(piece, ranks, ids)]
        merges = [
            (ids[piece[:split]], ids[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ranks and piece[split:] in ranks
        ]
        left, right, merge_ranks = np.array(merges, np.int32).reshape(-1, 3).T
        self._join_ranks = HashTable.of(_hash_pairs(left, right), merge_ranks, room=2)
        self._known = HashTable(MAX_CACHED_PAIRS, np.uint8)

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = _hash_pairs(left, right)
        results = self._known.get(hashes)
        misses = np.flatnonzero(results == 0)
        if len(misses):
            new_hashes, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            computed = self._replay(
                left[misses[first_indices]], right[misses[first_indices]]
            )
            results[misses] = computed[inverse]
            self._known.remember(new_hashes, computed)
        return results == _FITS

    def _trace(self, piece: str, ranks: dict[str, int], ids: dict[str, int]) -> bool:
        """Record a piece's merge steps and return whether merging its characters produces the piece."""
        parts = list(piece)
        if not all(part in ranks for part in parts):
            raise ValueError(
                f"The piece {piece!r} has a character that is no piece itself."
            )
        for step in range(len(piece)):
            merges = (
                (ranks.get(left + right, _NO_MERGE_RANK), pos)
                for pos, (left, right) in enumerate(pairwise(parts))
            )
            rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
            self._steps[:, ids[piece], step] = rank, ids[parts[0]], ids[parts[-1]]
            if rank == _NO_MERGE_RANK:
                break
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return len(parts) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by rank, leftmost first. A merge across the boundary makes it incompatible."""
        next_rank, first_part, last_part = self._steps
        results = np.full(len(left), _FITS, np.uint8)
        pairs = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pairs):
            left_rank = next_rank[left[pairs], left_step]
            right_rank = next_rank[right[pairs], right_step]
            boundary_hashes = _hash_pairs(
                last_part[left[pairs], left_step], first_part[right[pairs], right_step]
            )
            boundary_rank = self._join_ranks.get(boundary_hashes)
            has_conflict = (
                (boundary_rank > 0)
                & (boundary_rank < left_rank)
                & (boundary_rank <= right_rank)
            )
            results[pairs[has_conflict]] = _CLASHES
            is_active = ~has_conflict & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left_first = left_rank <= right_rank
            left_step = (left_step + left_first)[is_active]
            right_step = (right_step + ~left_first)[is_active]
            pairs = pairs[is_active]
        return results


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.uint64) << 32 | right.astype(np.uint64))
