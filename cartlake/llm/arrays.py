"""NumPy utilities for use inside Spark tasks: ragged arrays, hashing and a vectorized hash table."""

import numpy as np
import pyarrow as pa
import xxhash

# Input to `hash_spans` must end with this padding, so that an 8-byte read from any span position stays in bounds.
PADDING = b" " * 8

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers or booleans. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run as one binary value, which Spark transfers much faster than a numeric array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by `pack` into its values and offsets."""
    runs = column.to_pylist()
    return (
        np.frombuffer(b"".join(runs), dtype),
        lengths_to_offsets([len(run) for run in runs]) // np.dtype(dtype).itemsize,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Short spans are hashed in vectorized 8-byte steps."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in long_spans),
        np.uint64,
    )
    return hashes


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the ``values`` present in an ascending array. Fastest when ``values`` is also sorted."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class HashTable:
    """Vectorized linear-probing hash table from well-mixed 64-bit hashes to numbers. Missing keys return 0."""

    def __init__(self, capacity: int, dtype) -> None:
        bits = max(4, (2 * capacity - 1).bit_length())
        self.capacity, self.size = capacity, 0
        self._shift = 64 - bits
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros(1 << bits, dtype)

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray, room: int = 1) -> "HashTable":
        """Build a table from distinct hashes. A larger ``room`` lowers the load factor, speeding up lookup misses."""
        table = cls(room * len(hashes), values.dtype)
        table.put(hashes, values)
        return table

    def get(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[self._slots(hashes | 1)]

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. The hashes must be distinct and not already in the table."""
        if self.size + len(hashes) > self.capacity:
            raise OverflowError(f"The table holds {self.capacity} keys at most.")
        self.size += len(hashes)
        keys = hashes | 1
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]

    def remember(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Cache up to ``capacity`` entries with `put`, clearing the table first if it would overflow."""
        if self.size + len(hashes) > self.capacity:
            self.clear()
        self.put(hashes[: self.capacity], values[: self.capacity])

    def clear(self) -> None:
        self._keys[:], self._values[:], self.size = 0, 0, 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or its insertion slot if it is missing. Keys are odd, so 0 marks an empty slot."""
        slots = (keys >> self._shift).view(np.int64)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & (len(self._keys) - 1)
            stored_keys = self._keys[next_slots]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != 0)]
        return slots
