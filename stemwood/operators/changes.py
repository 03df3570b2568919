"""Resolve curators' upserts and deletes and build the catalog's version history.

A change takes effect at ``changed_at``, with ties broken by the highest ``change_id``. Arrival
order and duplicate delivery do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.cleaning import (
    add_range_bounds,
    add_derived_columns,
    project_equations,
)
from stemwood.operators.ordering import OrderedGroups
from stemwood.schemas import APPLICATION_ID, BOUNDS, SHEET_COLUMNS

_IS_KNOWN_KIND = "change_kind IN ('upsert', 'delete')"
_CHANGE_COLUMNS = ["changed_at", "change_id", "change_kind", *SHEET_COLUMNS]


def unknown_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that are ignored because they are neither upserts nor deletes."""
    return changes.filter(f"({_IS_KNOWN_KIND}) IS NOT TRUE").distinct()


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each application."""
    return (
        changes.filter(_IS_KNOWN_KIND)
        .groupBy(APPLICATION_ID)
        .agg(F.max(F.struct(*_CHANGE_COLUMNS)).alias("latest"))
        .select(APPLICATION_ID, "latest.*")
    )


def build_upsert_rows(latest_changes: DataFrame) -> DataFrame:
    """Build catalog rows from the latest upserts, applying the same cleaning as for sheet rows."""
    return add_derived_columns(
        project_equations(latest_changes.filter("change_kind = 'upsert'"))
    )


def build_before_after_catalog(
    applications: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the catalog before and after the changes, flagged by ``in_before`` and ``in_after``.

    An unchanged row appears once with both flags set, so it is evaluated only once per tree.
    """
    columns = [APPLICATION_ID, *SHEET_COLUMNS, *BOUNDS]
    changed_ids = (
        changes.filter(_IS_KNOWN_KIND)
        .selectExpr(APPLICATION_ID, "true AS touched")
        .distinct()
    )
    stored_rows = applications.join(changed_ids, APPLICATION_ID, "left")
    return stored_rows.selectExpr(
        *columns, "true AS in_before", "touched IS NULL AS in_after"
    ).union(
        build_upsert_rows(get_latest_changes(changes)).selectExpr(
            *columns, "false", "true"
        )
    )


def equation_history(applications: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each application with its bounds and validity period (SCD Type 2).

    The stored row is version 1 and has a null ``valid_from``. Each change closes the current
    version, and each upsert opens a new one.
    """
    events = (
        changes.filter(_IS_KNOWN_KIND)
        .select(APPLICATION_ID, *_CHANGE_COLUMNS)
        .distinct()
    )
    timeline = OrderedGroups.of(events, [APPLICATION_ID], ["changed_at", "change_id"])
    first_changes = timeline.rows.groupBy(APPLICATION_ID).agg(
        F.expr("min(changed_at) valid_to")
    )
    stored_versions = applications.join(
        first_changes, APPLICATION_ID, "left"
    ).selectExpr(
        APPLICATION_ID,
        "1 AS version_no",
        "bigint(NULL) AS change_id",
        "timestamp(NULL) AS valid_from",
        "valid_to",
        *SHEET_COLUMNS,
        *BOUNDS,
    )
    upserts = timeline.running(
        before={"n_earlier": ("sum", "int(change_kind = 'upsert')")},
        after={"valid_to": ("min", "changed_at")},
    ).rows.filter("change_kind = 'upsert'")
    stored_ids = applications.selectExpr(APPLICATION_ID, "1 AS n_stored")
    upsert_versions = add_range_bounds(
        project_equations(upserts.join(stored_ids, APPLICATION_ID, "left"))
    ).selectExpr(
        "*",
        "int(coalesce(n_stored, 0) + n_earlier + 1) AS version_no",
        "changed_at AS valid_from",
    )
    return stored_versions.union(upsert_versions.select(*stored_versions.columns))
