"""Checks for primary and foreign key constraints, which Parquet tables cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.operators.frames import join_on, union_all, filter_not_null


def find_primary_key_violations(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return null or duplicate keys with their ``violation``, ``n_rows`` and any aggregates."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), *aggregates)
        .filter(f"{has_null} OR n_rows > 1")
        .selectExpr("*", f"IF({has_null}, 'null_key', 'duplicate_key') AS violation")
    )


def find_foreign_key_violations(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return non-null fact keys missing from the dimension, with ``n_rows`` and any aggregates."""
    fact_keys = (
        filter_not_null(facts, *keys)
        .groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), *aggregates)
    )
    return join_on(fact_keys, dimension.select(*keys).distinct(), keys, "left_anti")


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``n_rows``) for each ``table_name``."""
    return union_all(
        table.select(F.lit(name).alias("table_name"), F.expr("count(*) AS n_rows"))
        for name, table in tables.items()
    )
