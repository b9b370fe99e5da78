"""Split a chunk of texts into words and hash them in a few vectorized passes over its bytes."""

from functools import cached_property

import numpy as np

from cartlake.llm.arrays import (
    GOLDEN_RATIO_64,
    PADDING,
    hash_spans,
    mix64,
    lengths_to_offsets,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
# Length of a UTF-8 sequence in bytes, indexed by its leading byte.
_UTF8_WIDTHS = np.searchsorted([0, 0xC0, 0xE0, 0xF0], np.arange(256), side="right")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Byte translation tables that lowercase A-Z and replace word separators with spaces.
WHITE_SPACE_TRANSLATION = _build_translation_table(WHITE_SPACE)
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class Words:
    """Word spans and hashes, indexed across the chunk: text ``i`` covers words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: list[bytes], translation_table: bytes) -> None:
        self.data = b" ".join([b"", *texts, PADDING]).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def phrase_hashes(
        self, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        """Return a rolling hash of each word range ``[start, stop)``, in constant time per phrase."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def stem_hashes(self, stem_length: int) -> np.ndarray:
        """Hash each word's first ``stem_length`` code points. A stem hashes differently from an identical word."""
        byte_values = np.frombuffer(self.data, np.uint8)
        ends = self.starts
        for _ in range(stem_length):
            ends = np.minimum(ends + _UTF8_WIDTHS[byte_values[ends]], self.ends)
        return mix64(hash_spans(self.data, self.starts, ends))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and stops of all sliding windows of ``width`` words, and each text's offsets into them.

        A shorter text yields one window, and a text without words yields none.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            self.offsets[:-1] - offsets[:-1], counts
        )
        return (
            starts,
            starts + np.repeat(np.minimum(self.counts, width), counts),
            offsets,
        )

    def phrase(self, start: int, stop: int) -> bytes:
        """Return the normalized words in ``[start, stop)``, joined by single spaces."""
        return b" ".join(self.data[self.starts[start] : self.ends[stop - 1]].split())

    def code_point_spans(
        self, text_index: int, starts: np.ndarray, stops: np.ndarray
    ) -> list[tuple[int, int]]:
        """Convert word ranges to start and end code point offsets within their text."""
        begin, end = self._text_starts[text_index : text_index + 2]
        offsets = lengths_to_offsets(
            np.frombuffer(self.data, np.uint8)[begin:end] & 0xC0 != 0x80
        )
        return list(
            zip(
                offsets[self.starts[starts] - begin].tolist(),
                offsets[self.ends[stops - 1] - begin].tolist(),
            )
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.hashes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(num_words, _GOLDEN_RATIO_INVERSE))
