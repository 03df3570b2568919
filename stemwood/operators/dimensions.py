"""Build the catalog's two dimension tables from the keys and labels in its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.keys import find_primary_key_violations
from stemwood.schemas import DIMENSIONS, LEVEL_COLUMNS, SOURCE_COLUMNS


def build_level_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct (level, description) pairs, including those with nulls."""
    return df.select(*LEVEL_COLUMNS).distinct()


def build_source_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct (source key, citation) pairs, including those with nulls."""
    return df.select(*SOURCE_COLUMNS).distinct()


def build_published_dimensions(df: DataFrame) -> dict[str, DataFrame]:
    """Return both published dimensions by table name, excluding null keys."""
    return {
        table: df.select(key, label).filter(f"{key} IS NOT NULL").distinct()
        for table, (key, label) in DIMENSIONS.items()
    }


def sort_levels(levels: DataFrame) -> DataFrame:
    """Sort ascending by level, then description, with nulls last."""
    return levels.orderBy(*map(F.asc_nulls_last, LEVEL_COLUMNS))


def sort_sources(sources: DataFrame) -> DataFrame:
    """Sort ascending by key, then citation, in code point order with nulls last."""
    return sources.orderBy(*map(F.asc_nulls_last, SOURCE_COLUMNS))


def find_dimension_key_violations(df: DataFrame) -> DataFrame:
    """Find primary key violations in the dimensions: null keys and keys with multiple labels."""
    stack_args = ", ".join(
        f"'{t}', string({key}), {label}" for t, (key, label) in DIMENSIONS.items()
    )
    label_counts = (
        df.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (table_name, key_value, label)"
        )
        .groupBy("table_name", "key_value", "label")
        .count()
    )
    return find_primary_key_violations(
        label_counts, ["table_name", "key_value"], F.expr("sum(count) AS n_records")
    ).selectExpr(
        "table_name", "key_value", "violation", "n_rows AS n_labels", "n_records"
    )
