"""Prefix-based set similarity join within one cell, using the PPJoin+ filters (Xiao, Wang, Lin and Yu, 2008)."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from cartlake.llm.arrays import lengths_to_offsets, ranges, offsets_to_run_ids, run_sums

SUFFIX_PARTS = 4

type Links = Iterator[tuple[int, np.ndarray, np.ndarray]]


def ceil_fraction(sizes: np.ndarray | int, ratio: Fraction) -> np.ndarray | int:
    """Return the ceiling of ``sizes * ratio`` using exact integer arithmetic."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum fraction of a set that a similar set of equal or greater size must contain.

    Smaller sets can be ignored because they never look it up in the index.
    """
    return 2 * threshold / (1 + threshold)


class Cell:
    """One partition of the similarity join, with sets in ascending order of ``sizes``.

    Set ``i`` has the keys ``keys[offsets[i]:offsets[i + 1]]``, rarest first. Its remaining elements are unique to it
    and implicitly sort before these keys. Similar sets have a known minimum overlap, so both must have at least that
    many elements from their first shared element onward. The elements early enough to satisfy this form a set's
    prefix.
    """

    def __init__(
        self,
        keys: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ) -> None:
        distinct_keys, self._ranks = np.unique(keys, return_inverse=True)
        self._offsets = offsets
        self._sizes = sizes
        self._threshold = threshold
        self._holders = offsets_to_run_ids(offsets)
        self._marked = np.zeros(len(distinct_keys), bool)

    def links(
        self, probes: np.ndarray, side_labels: Sequence[np.ndarray] = ()
    ) -> Links:
        """Yield ``(set id, matching set ids, overlap sizes)`` for each set that is similar to earlier sets.

        ``probes`` holds the ascending positions in ``keys`` of the prefix elements assigned to this cell. Each pair
        is verified only once, in the cell that owns its first shared element. Two sets are paired only if their
        labels differ in every array of ``side_labels``.
        """
        for set_id, candidate_pos in self._candidates(probes, side_labels):
            matching_ids, overlaps = self._verify(set_id, candidate_pos)
            if len(matching_ids):
                yield set_id, matching_ids, overlaps

    def trees(
        self, probes: np.ndarray, side_labels: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Return each set's connected component label in the graph defined by `links`.

        One edge is enough to join a component, so one candidate per component is verified before the rest.
        """
        components = np.arange(len(self._sizes))
        for set_id, candidate_pos in self._candidates(probes, side_labels):
            _, first_indices = np.unique(
                components[self._holders[candidate_pos]], return_index=True
            )
            for batch in (
                candidate_pos[first_indices],
                np.delete(candidate_pos, first_indices),
            ):
                if len(
                    unconnected := batch[components[self._holders[batch]] != set_id]
                ):
                    should_merge = np.zeros(len(components), bool)
                    should_merge[components[self._verify(set_id, unconnected)[0]]] = (
                        True
                    )
                    components[should_merge[components]] = set_id
        return components

    def _candidates(
        self, probes: np.ndarray, side_labels: Sequence[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's id with the first-match positions of the earlier sets that pass all filters."""
        index, starts, counts = self._postings(probes)
        probes, starts, counts = (
            values[counts > 0] for values in (probes, starts, counts)
        )
        bounds = np.searchsorted(probes, self._offsets)
        for set_id in np.flatnonzero(np.diff(bounds)):
            probe_slice = slice(bounds[set_id], bounds[set_id + 1])
            matches = index[ranges(starts[probe_slice], counts[probe_slice])]
            first_match = np.full(set_id, len(matches))
            np.minimum.at(first_match, self._holders[matches], np.arange(len(matches)))
            eligible = first_match < len(matches)
            for labels in side_labels:
                eligible &= labels[:set_id] != labels[set_id]
            probe_pos = np.repeat(probes[probe_slice], counts[probe_slice])[
                first_match[eligible]
            ]
            candidate_pos = matches[first_match[eligible]]
            for overlap_bound in (self._positional_bound, self._suffix_bound):
                passes_filter = overlap_bound(
                    set_id, probe_pos, candidate_pos
                ) >= self._needed_overlap(set_id, candidate_pos)
                probe_pos = probe_pos[passes_filter]
                candidate_pos = candidate_pos[passes_filter]
            if len(candidate_pos):
                yield set_id, candidate_pos

    def _postings(
        self, probes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inverted index and the start and length of each probe's posting range.

        Each range covers the earlier sets that pass the length filter.
        """
        set_ids = self._holders[probes]
        n_sets = len(self._sizes)
        sizes = self._sizes[set_ids]
        posting_bases = self._ranks[probes] * n_sets
        is_indexed = self._ends(probes) - probes >= ceil_fraction(
            sizes, min_overlap_ratio(self._threshold)
        )
        entries = (posting_bases + set_ids)[is_indexed]
        order = np.argsort(entries)
        min_set_ids = np.searchsorted(
            self._sizes, ceil_fraction(sizes, self._threshold)
        )
        starts, stops = np.searchsorted(
            entries[order], [posting_bases + min_set_ids, posting_bases + set_ids]
        )
        return probes[is_indexed][order], starts, stops - starts

    def _ends(self, positions: np.ndarray) -> np.ndarray:
        return self._offsets[self._holders[positions] + 1]

    def _needed_overlap(self, set_id: int, candidate_pos: np.ndarray) -> np.ndarray:
        combined_sizes = self._sizes[set_id] + self._sizes[self._holders[candidate_pos]]
        return ceil_fraction(combined_sizes, self._threshold / (1 + self._threshold))

    def _positional_bound(
        self, set_id: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the overlap: the length of the shorter suffix starting at the first match."""
        return np.minimum(
            self._offsets[set_id + 1] - probe_pos,
            self._ends(candidate_pos) - candidate_pos,
        )

    def _suffix_bound(
        self, set_id: int, probe_pos: np.ndarray, candidate_pos: np.ndarray
    ) -> np.ndarray:
        """Bound the overlap by splitting both suffixes at the same pivots and summing each part's shorter length."""
        start, end = self._offsets[set_id : set_id + 2]
        candidate_splits = (
            candidate_pos
            + (self._ends(candidate_pos) - candidate_pos)
            * np.arange(SUFFIX_PARTS + 1)[:, None]
            // SUFFIX_PARTS
        )
        pivots = start + np.searchsorted(
            self._ranks[start:end], self._ranks[candidate_splits[1:-1]]
        )
        probe_splits = np.vstack([probe_pos, pivots, np.full(len(probe_pos), end)])
        return np.minimum(
            np.diff(probe_splits, axis=0), np.diff(candidate_splits, axis=0)
        ).sum(axis=0)

    def _verify(
        self, set_id: int, candidate_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        set_ranks = self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]
        self._marked[set_ranks] = True
        candidate_pos = candidate_pos[
            self._count_marked(
                self._offsets[self._holders[candidate_pos]], candidate_pos
            )
            == 0
        ]
        overlaps = self._count_marked(candidate_pos, self._ends(candidate_pos))
        self._marked[set_ranks] = False
        is_similar = overlaps >= self._needed_overlap(set_id, candidate_pos)
        return self._holders[candidate_pos[is_similar]], overlaps[is_similar]

    def _count_marked(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return run_sums(
            self._marked[self._ranks[ranges(starts, ends - starts)]],
            lengths_to_offsets(ends - starts),
        )
