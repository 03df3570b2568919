"""Rank and select over the lines, words or characters of UTF-8 texts, eight bytes at a time.

Uses SWAR (SIMD within a register): the bytes are viewed as little-endian 64-bit words, and integer
arithmetic sets the top bit of each byte that ends a unit. No operation carries between bytes.
"""

from collections.abc import Callable

import numpy as np

from stemwood.llm.arrays import counts_to_offsets

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_LOW_BITS = _BYTE_LSB_MASK * np.uint64(0x7F)
_TOP_BITS = ~_LOW_BITS


def as_words(data: np.ndarray) -> np.ndarray:
    """Return the bytes as 64-bit words, padded with at least one zero byte."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def _mark_less_than(words: np.ndarray, limit: int) -> np.ndarray:
    """Mark the bytes that are less than an ASCII ``limit``."""
    return (
        ~(((words & _LOW_BITS) + _BYTE_LSB_MASK * (0x80 - limit)) | words) & _TOP_BITS
    )


def _mark_equal(words: np.ndarray, character: str) -> np.ndarray:
    return _mark_less_than(words ^ (_BYTE_LSB_MASK * ord(character)), 1)


def _mark_preceding(marks: np.ndarray) -> np.ndarray:
    """Mark the byte preceding each marked byte."""
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted


def _mark_line_ends(words: np.ndarray) -> np.ndarray:
    return _mark_equal(words, "\n")


def _mark_word_ends(words: np.ndarray) -> np.ndarray:
    spaces = _mark_equal(words, " ") | (
        _mark_less_than(words, 0x0E) & ~_mark_less_than(words, 0x09)
    )
    return spaces & ~_mark_preceding(spaces)


def _mark_char_ends(words: np.ndarray) -> np.ndarray:
    """Mark each code point's last byte, i.e. any not followed by a continuation byte (10xxxxxx)."""
    return _mark_preceding((~words | (words << 1)) & _TOP_BITS)


# A line includes its line feed, and a word includes its trailing ASCII whitespace.
UNIT_ENDS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "line": _mark_line_ends,
    "word": _mark_word_ends,
    "char": _mark_char_ends,
}


class TextUnits:
    """A rank/select index over the units of concatenated texts.

    Units are numbered consecutively across texts. The last byte of a text always ends a unit.
    """

    def __init__(self, words: np.ndarray, text_offsets: np.ndarray, unit: str):
        self._marks = UNIT_ENDS[unit](words)
        self._marks.view(np.uint8)[text_offsets[text_offsets > 0] - 1] = 0x80
        self._earlier = counts_to_offsets(np.bitwise_count(self._marks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the units that end before each byte position."""
        word = positions >> 3
        n_bits = (positions & 7).astype(np.uint64) << 3
        return self._earlier[word] + np.bitwise_count(
            self._marks[word] & ((1 << n_bits) - 1)
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte position just past the first ``counts`` units."""
        word = np.maximum(np.searchsorted(self._earlier, counts) - 1, 0)
        target_counts = (counts - self._earlier[word]).astype(
            np.uint64
        ) * _BYTE_LSB_MASK
        running_counts = (self._marks[word] >> 7) * _BYTE_LSB_MASK
        reached = ((running_counts | _TOP_BITS) - target_counts) & _TOP_BITS
        return np.where(counts > 0, 8 * word + 9 - np.bitwise_count(reached), 0)
