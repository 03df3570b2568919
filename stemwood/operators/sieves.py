"""Bloom filters that identify, at scan time, the few rows that need a shuffle.

A filter is stored as a table of 64-bit words. It has no false negatives but some false positives,
so an exact check must follow. Only non-zero words are stored and broadcast, and their number is
capped: beyond a few million keys the false positive rate rises until every row matches. If
broadcasts are disabled in the session, every row always matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.frames import join_on
from stemwood.session import get_broadcast_threshold
from stemwood.workspace import materialize

_STORED_BYTES_PER_WORD = 16
# Allow 10 MB even with a lower broadcast threshold: a saturated filter causes a full-table shuffle.
_MIN_WORDS = (10 << 20) // _STORED_BYTES_PER_WORD
_MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on ``keys``. Probed columns must have the types it was built with."""

    keys: Sequence[str]
    n_words: int
    words: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Eagerly build a filter from the rows of ``keys_df``. Null is treated as a value."""
        threshold = get_broadcast_threshold(keys_df.sparkSession)
        if threshold <= 0:
            return cls(keys_df.columns, 0, None)
        n_words = min(max(threshold // _STORED_BYTES_PER_WORD, _MIN_WORDS), _MAX_WORDS)
        index, mask = _word_index_and_mask_sql(keys_df.columns, n_words)
        words = keys_df.groupBy(F.expr(f"{index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        return cls(keys_df.columns, n_words, materialize(words))

    @classmethod
    def of_repeated(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter of the duplicate keys in ``rows``. Only the keys are shuffled."""
        return cls.of(rows.groupBy(*keys).count().filter("count > 1").select(*keys))

    @classmethod
    def of_shared(
        cls, rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
    ) -> Self:
        """Build a filter of the keys present in both tables. Only the keys are shuffled."""
        left_keys = rows.select(*keys)
        right_keys = other_rows.select(*keys)
        return cls.of(
            join_on(left_keys, right_keys, keys, "left_semi", nulls_match=True)
        )

    def caught(self, rows: DataFrame, besides: str = "false") -> DataFrame:
        """Return rows whose key may be in the filter or that meet the SQL predicate ``besides``."""
        return (
            self._marked(rows).filter(f"_caught OR ({besides})").select(*rows.columns)
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely not in the filter (the complement of `caught`)."""
        return self._marked(rows).filter("NOT _caught").select(*rows.columns)

    def _marked(self, rows: DataFrame) -> DataFrame:
        if self.words is None:
            return rows.withColumn("_caught", F.lit(True))
        index, mask = _word_index_and_mask_sql(self.keys, self.n_words)
        joined = rows.join(F.broadcast(self.words), F.expr(f"{index} = _word"), "left")
        return joined.withColumn(
            "_caught", F.expr(f"({mask} & ~coalesce(_bits, 0L)) = 0")
        )


def _word_index_and_mask_sql(keys: Sequence[str], n_words: int) -> tuple[str, str]:
    """Return SQL for a key's word index and for the mask of its four bits in that word."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return f"int(pmod({key_hash}, {n_words}))", f"({' | '.join(bits)})"
