"""Find all occurrences of many short patterns in a sequence using a suffix array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartlake.llm.arrays import ranges

_SYMBOL = np.dtype(">u2")
MAX_SYMBOL = np.iinfo(_SYMBOL).max - 1


class Patterns:
    """A set of search patterns, each a sequence of symbols from 1 to `MAX_SYMBOL`."""

    def __init__(self, patterns: list[list[int]]) -> None:
        self._depth = max(map(len, patterns))
        lower_bounds, upper_bounds = (
            _to_byte_strings(
                np.array(
                    [
                        pattern + [pad_value] * (self._depth - len(pattern))
                        for pattern in patterns
                    ],
                    _SYMBOL,
                )
            )
            for pad_value in (0, MAX_SYMBOL + 1)
        )
        self._numbers = np.argsort(lower_bounds)
        self._lowest, self._highest = (
            lower_bounds[self._numbers],
            upper_bounds[self._numbers],
        )

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position and pattern index. A pattern's matches are contiguous in the suffix array."""
        suffixes = suffix_array(symbols, self._depth)
        padded = np.pad(symbols, (0, self._depth)).astype(_SYMBOL)
        prefixes = _to_byte_strings(sliding_window_view(padded, self._depth)[suffixes])
        starts = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._highest, side="right") - starts
        return suffixes[ranges(starts, counts)], np.repeat(self._numbers, counts)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling. Order is guaranteed only for the first ``depth`` symbols."""
    keys, prefix_length = symbols.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max(initial=0) >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        next_keys = keys * (keys.max(initial=0) + 1)
        next_keys[:-prefix_length] += keys[prefix_length:]
        keys, prefix_length = next_keys, 2 * prefix_length
    return np.argsort(keys)


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert rows of big-endian symbols to byte strings with the same sort order."""
    return (
        np.ascontiguousarray(rows).view(f"S{rows.shape[1] * _SYMBOL.itemsize}").ravel()
    )
