"""Vectorized tokenization and hashing of words and word shingles for a chunk of texts.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Lowercases A-Z and maps every delimiter byte to zero.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SHINGLE_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class Words:
    """The flattened words of a chunk of texts. The words of text ``i`` start at ``offsets[i]``."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self._data = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE) + bytes(8), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._data != 0, prepend=False))
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, byte_offsets)
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self._heads = sliding_uint64_view(self._data)[self._starts]
        self.hashes = self._whole_hashes()

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` bytes of each word. ``n_bytes`` must be at most 8."""
        return mix64(self._heads & _LOW_BYTE_MASKS[np.minimum(self.lengths, n_bytes)])

    def _whole_hashes(self) -> np.ndarray:
        hashes = self.prefix_hashes(8)
        long_words = np.flatnonzero(self.lengths > 8)
        n_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_blocks)
        block_offsets = 8 * concat_ranges(1, n_blocks)
        blocks = sliding_uint64_view(self._data)[self._starts[word_idx] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - block_offsets, 8)]
        np.add.at(
            hashes, word_idx, mix64(mix64(blocks) + block_offsets.view(np.uint64))
        )
        return hashes

    def run_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the ``width`` consecutive words beginning at each index in ``starts``."""
        hashes = self.hashes[starts]
        for shift in range(1, width):
            hashes *= _SHINGLE_HASH_MULTIPLIER
            hashes += self.hashes[shift:][starts]
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word shingle within each text."""
        starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return starts, self.run_hashes(starts, width)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self.lengths[indices]
        data = self._data[concat_ranges(self._starts[indices], lengths)]
        return to_binary_array(data, counts_to_offsets(lengths)).cast(pa.string())


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """
    words = Words(texts)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    widths = np.minimum(words.counts, width)
    hashes = np.empty(len(starts), np.uint64)
    for length in np.unique(widths[widths > 0]):
        mask = np.repeat(widths == length, counts)
        hashes[mask] = words.run_hashes(starts[mask], length)
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes) + 1, bool)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    return hashes[is_distinct[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_distinct), offsets
    )


def split_words(text: str) -> list[str]:
    """Tokenize a single short text, such as a template or a word list."""
    words = Words(pa.array([text]))
    return words.spelled(np.arange(words.counts[0])).to_pylist()


def word_array(text: Column) -> Column:
    """Tokenize a text column into a Spark array, using the same rules as `Words`."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
