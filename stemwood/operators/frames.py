"""DataFrame helpers that keep query plans efficient and resistant to skew."""

import zlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns."""
    return [F.expr(expression) for expression in expressions]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of downstream use.

    Spark copies a column's expression into every filter and join condition that it pushes down.
    It cannot do so through a generator, so the columns are produced by a one-row ``inline``.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def sort_for_shuffle_compression(df: DataFrame, *keys: str) -> DataFrame:
    """Sort within partitions by the keys to improve compression in the next shuffle.

    Shuffle data is compressed in small blocks, and the larger the table, the less likely similar
    rows are to share one. Spark eliminates a sort that only feeds a join, unless the sort is below
    a generator.
    """
    sorted_df = df.sortWithinPartitions(*keys)
    return with_columns_evaluated_once(sorted_df, {"_ordered": F.lit(True)}).drop(
        "_ordered"
    )


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so small, compute-heavy partitions are not coalesced."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a table with one row per key as the build side of a shuffle hash join.

    Each of its partitions is hashed, so the much larger side is streamed without sorting or
    spilling. It is never broadcast, so the cost per row does not jump when the table grows.
    """
    return df.hint("shuffle_hash")


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    condition: str = "true",
) -> DataFrame:
    """Equi-join so that Spark can split skewed keys in ``rows``, preserving its column order.

    Adaptive execution splits a skewed partition only if both sides are shuffled for the join and
    nothing downstream relies on that partitioning. An aggregation or another join on the same keys
    would prevent it, so each join also matches on a hash of the keys with its own seed. The hash
    also sorts faster than strings with a common prefix.
    """
    dtypes = dict(rows.dtypes)
    seed = zlib.crc32(" ".join([*dtypes, *other.columns]).encode())
    key_aliases = {key: f"_other_{key}" for key in keys}
    other_keys = ", ".join(
        f"try_cast({key_aliases[key]} AS {dtypes[key]})" for key in keys
    )
    predicates = [
        f"xxhash64({seed}, {', '.join(keys)}) = xxhash64({seed}, {other_keys})",
        *(f"{key} {'<=>' if nulls_match else '='} {key_aliases[key]}" for key in keys),
        f"({condition})",
    ]
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop(*key_aliases.values())
