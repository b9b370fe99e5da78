"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cartlake.llm.arrays import lengths_to_offsets


class _OpenSegment(NamedTuple):
    """A candidate segment that may still be extended.

    ``lower`` is the index of the nearest preceding segment with a smaller ``sum_before``, or -1 if there is none.
    """

    first: int
    stop: int
    sum_before: int
    sum_after: int
    lower: int


def maximal_segments(
    scores: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the run id and ``first, stop, score`` rows for each run of integer scores that has a positive score.

    The maximal segments are the run's highest-scoring segment and, recursively, those to its left and right. Only
    positive scores are visited; prefix sums account for the gaps between them.
    """
    prefix_sums = lengths_to_offsets(scores)
    positive_indices = np.flatnonzero(scores > 0)
    steps = list(
        zip(
            positive_indices.tolist(),
            prefix_sums[positive_indices].tolist(),
            prefix_sums[positive_indices + 1].tolist(),
        )
    )
    bounds = np.searchsorted(positive_indices, offsets)
    for run_id in np.flatnonzero(np.diff(bounds)).tolist():
        segments: list[_OpenSegment] = []
        for position, sum_before, sum_after in steps[
            bounds[run_id] : bounds[run_id + 1]
        ]:
            start, prev_index = position, len(segments) - 1
            while prev_index >= 0 and (
                segments[prev_index].sum_before >= sum_before
                or segments[prev_index].sum_after < sum_after
            ):
                prev_segment = segments[prev_index]
                if prev_segment.sum_before < sum_before:
                    start = prev_segment.first
                    sum_before = prev_segment.sum_before
                    del segments[prev_index:]
                prev_index = prev_segment.lower
            segments.append(
                _OpenSegment(start, position + 1, sum_before, sum_after, prev_index)
            )
        yield run_id, np.array(
            [
                (segment.first, segment.stop, segment.sum_after - segment.sum_before)
                for segment in segments
            ]
        )
