"""Pre-tokenization and per-worker caching of pre-token encodings.

A pre-token is a span whose boundaries no token crosses: here, a word with its leading spaces. Pre-tokens repeat
heavily in a corpus, so the tokenizer only needs to run on cache misses. The cache key is a 63-bit hash, and a new
pre-token collides with a cached one with probability 2e-13.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from cartlake.llm.arrays import (
    PADDING,
    HashTable,
    hash_spans,
    lengths_to_offsets,
    ranges,
)

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# All characters that a tokenizer may treat as whitespace.
SPACES = frozenset(
    [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        SPACE_MARK,
    ]
)

MAX_CACHED_PRETOKENS = 1 << 21
MAX_CACHED_IDS = 1 << 23
ENCODE_BATCH_SIZE = 1 << 15

# Returns the flattened token ids and the number of ids per pre-token.
type Encode = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def _build_space_suffix_table() -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it ends in one of `SPACES`."""
    table = np.zeros((256, 256), bool)
    for space in SPACES:
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


_ENDS_IN_SPACE = _build_space_suffix_table()


@dataclass(frozen=True)
class Pretokens:
    """Pre-tokens stored as byte spans of ``data``, with their hashes."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def __getitem__(self, selection: np.ndarray | slice) -> "Pretokens":
        return Pretokens(
            self.data,
            self.starts[selection],
            self.ends[selection],
            self.hashes[selection],
        )

    def spelled(self) -> list[bytes]:
        return [
            self.data[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]

    def in_parts(self, batch_size: int) -> Iterator["Pretokens"]:
        return (
            self[start : start + batch_size]
            for start in range(0, len(self.hashes), batch_size)
        )


def cut(texts: list[bytes], at_spaces: bool = True) -> tuple[Pretokens, np.ndarray]:
    """Split texts into pre-tokens and return them with each text's offsets into them.

    Splits before every space that follows a non-whitespace character. Set ``at_spaces`` to false to keep each text
    whole, for tokenizers that operate across spaces.
    """
    data = b"".join([*texts, PADDING])
    bounds = lengths_to_offsets([len(text) for text in texts])
    is_split = np.zeros(bounds[-1] + 1, bool)
    if at_spaces:
        byte_values = np.frombuffer(data, np.uint8)
        is_space = byte_values[1 : len(is_split)] == ord(" ")
        prev_bytes = byte_values[: bounds[-1]]
        is_split[1:] = is_space & (prev_bytes.view(np.int8) > ord(" "))
        ambiguous = np.flatnonzero(is_space & ~is_split[1:])
        is_split[ambiguous + 1] = ~_ENDS_IN_SPACE[
            byte_values[ambiguous - 1], byte_values[ambiguous]
        ]
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    return Pretokens(
        data, splits[:-1], splits[1:], hash_spans(data, splits[:-1], splits[1:])
    ), np.searchsorted(splits, bounds)


class PretokenCache:
    """Cache of one positive number per pre-token. All entries are evicted when it is full."""

    def __init__(self, dtype, capacity: int = MAX_CACHED_PRETOKENS) -> None:
        self._table = HashTable(capacity, dtype)

    def get(
        self, pretokens: Pretokens, compute: Callable[[list[bytes]], np.ndarray]
    ) -> np.ndarray:
        """Return each pre-token's value, passing each distinct cache miss to ``compute`` once."""
        values = self._table.get(pretokens.hashes)
        misses = np.flatnonzero(values == 0)
        if len(misses):
            hashes, first_indices, inverse = np.unique(
                pretokens.hashes[misses], return_index=True, return_inverse=True
            )
            batches = pretokens[misses[first_indices]].in_parts(ENCODE_BATCH_SIZE)
            computed = np.concatenate([compute(batch.spelled()) for batch in batches])
            values[misses] = computed[inverse]
            self._table.remember(hashes, computed)
        return values

    def clear(self) -> None:
        self._table.clear()


class CachedEncoder:
    """Encoder that caches the token ids of each pre-token."""

    def __init__(
        self,
        encode: Encode,
        dtype,
        capacity: int = MAX_CACHED_PRETOKENS,
        most_ids: int = MAX_CACHED_IDS,
    ) -> None:
        self._encode = encode
        self._dtype = np.dtype(dtype)
        self._most_ids = most_ids
        self._places = PretokenCache(np.int64, capacity)
        self._ids = bytearray()

    def __call__(
        self, pretokens: Pretokens, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the output of `cut`, returning the flattened token ids and each text's offsets into them."""
        if len(self._ids) > self._most_ids * self._dtype.itemsize:
            self._places.clear()
            self._ids = bytearray()
        packed_spans = self._places.get(pretokens, self._store)
        starts = (packed_spans >> 32) - 1
        lengths = packed_spans & 0xFFFFFFFF
        return (
            np.frombuffer(self._ids, self._dtype)[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[offsets],
        )

    def _store(self, pretokens: list[bytes]) -> np.ndarray:
        ids, lengths = self._encode(pretokens)
        starts = (
            len(self._ids) // self._dtype.itemsize + lengths_to_offsets(lengths)[:-1]
        )
        self._ids += ids.astype(self._dtype).tobytes()
        return (starts + 1) << 32 | lengths
