"""Data integrity checks within and across the four catalog tables.

Each audit takes a mapping of table names to DataFrames. Each result row contains the ``violation``
type, the ``table_name``, the ``key_value`` identifying the invalid rows, and the count ``n_rows``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.cleaning import (
    add_range_bounds,
    derive_equation_columns,
    squish_strings,
)
from stemwood.operators.frames import join_on, union_all, filter_not_null
from stemwood.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from stemwood.schemas import (
    APPLICATION_ID,
    BOUNDS,
    DIMENSIONS,
    FACT_TABLE,
    META_TABLE,
    PRIMARY_KEYS,
    ROW_COUNT_KEY,
)

Tables = Mapping[str, DataFrame]

VIOLATION_COLUMNS = ["table_name", "violation", "key_value"]

_ORPHAN_CHECKS = {
    "orphan_level": "assignment_level",
    "orphan_source": "source_reference",
}
_RAW_TEXT_COLUMNS = ["ecuacion_raw", "dbh_range_cm_raw", "height_range_m_raw"]
_DERIVED_COLUMN_CHECKS = {
    "stale_formula": ["ecuacion_normalizada"],
    "stale_bounds": BOUNDS,
}


def audit_primary_keys(tables: Tables) -> DataFrame:
    """Report each table's ``null_key`` and ``duplicate_key`` violations, with ``column_name``."""
    return union_all(
        _label_column_violations(
            find_primary_key_violations(tables[table], [key]), table, key
        )
        for table, key in PRIMARY_KEYS.items()
    )


def audit_keys(tables: Tables) -> DataFrame:
    """Run `audit_primary_keys` and report an ``orphan_key`` for each unmatched level or source."""
    violations = [audit_primary_keys(tables)]
    for table, (key, _) in DIMENSIONS.items():
        orphans = find_foreign_key_violations(tables[FACT_TABLE], tables[table], [key])
        orphans = orphans.withColumn("violation", F.lit("orphan_key"))
        violations.append(_label_column_violations(orphans, FACT_TABLE, key))
    return union_all(violations)


def audit_facts(tables: Tables) -> DataFrame:
    """Report the IDs of fact rows with an orphaned level or source key, or stale derived columns.

    The canonical formula and bounds are recomputed with the ingestion logic and compared exactly.
    This runs during the scan, so the joins process only IDs, two foreign keys and two flags.
    """
    stored_structs = (
        f"struct({', '.join(columns)}) AS {name}"
        for name, columns in _DERIVED_COLUMN_CHECKS.items()
    )
    keys = [APPLICATION_ID, *(PRIMARY_KEYS[table] for table in _ORPHAN_CHECKS.values())]
    facts = squish_strings(
        tables[FACT_TABLE].selectExpr(*keys, *_RAW_TEXT_COLUMNS, *stored_structs),
        _RAW_TEXT_COLUMNS,
    )
    stale_flags = (
        f"NOT ({' AND '.join(f'{name}.{column} <=> {column}' for column in columns)}) AS {name}"
        for name, columns in _DERIVED_COLUMN_CHECKS.items()
    )
    flagged_df = add_range_bounds(derive_equation_columns(facts)).selectExpr(
        *keys, *stale_flags
    )
    for name, table in _ORPHAN_CHECKS.items():
        key = PRIMARY_KEYS[table]
        dimension_keys = (
            filter_not_null(tables[table], key)
            .selectExpr(key, f"false AS {name}")
            .distinct()
        )
        flagged_df = join_on(flagged_df, dimension_keys, [key], "left")
        flagged_df = flagged_df.withColumn(
            name, F.expr(f"coalesce({name}, {key} IS NOT NULL)")
        )
    violations_sql = ", ".join(
        f"IF({name}, '{name}', NULL)"
        for name in (*_ORPHAN_CHECKS, *_DERIVED_COLUMN_CHECKS)
    )
    return _count_violations(
        flagged_df.selectExpr(
            f"'{FACT_TABLE}' AS table_name",
            f"explode(array({violations_sql})) AS violation",
            f"string({APPLICATION_ID}) AS key_value",
        ).filter("violation IS NOT NULL")
    )


def audit_row_count(tables: Tables) -> DataFrame:
    """Report ``wrong_count`` if the row count in the metadata differs from the fact table's."""
    actual_count = tables[FACT_TABLE].selectExpr("string(count(*))").scalar()
    expected_df = tables[META_TABLE].filter(F.col("key") == ROW_COUNT_KEY)
    mismatches = expected_df.filter(
        ~F.col("value").cast("string").eqNullSafe(actual_count)
    )
    return _count_violations(
        mismatches.selectExpr(f"'{META_TABLE}'", "'wrong_count'", "key").toDF(
            *VIOLATION_COLUMNS
        )
    )


def audit_tables(tables: Tables) -> DataFrame:
    """Run the primary key, fact and row count audits. The result is empty for a valid catalog."""
    audits = (audit_primary_keys, audit_facts, audit_row_count)
    return union_all(
        audit(tables).select(*VIOLATION_COLUMNS, "n_rows") for audit in audits
    )


def _label_column_violations(
    violations: DataFrame, table: str, column: str
) -> DataFrame:
    return violations.selectExpr(
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"string({column}) AS key_value",
        "violation",
        "n_rows",
    )


def _count_violations(violations: DataFrame) -> DataFrame:
    return violations.groupBy(*VIOLATION_COLUMNS).agg(F.expr("count(*) AS n_rows"))
