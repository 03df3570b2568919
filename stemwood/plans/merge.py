"""Merge curators' corrections into a published catalog, writing only the changed rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.changes import (
    unknown_changes,
    build_upsert_rows,
    get_latest_changes,
)
from stemwood.operators.frames import join_on
from stemwood.operators.keys import find_foreign_key_violations
from stemwood.plans.build import get_reports_dir
from stemwood.schemas import DIMENSIONS, FACT_TABLE
from stemwood.sources.catalog import LAST_CHANGE_ID, Catalog
from stemwood.sources.outputs import write_output
from stemwood.workspace import checkpoint, run_concurrently


def apply_latest_changes(
    catalog: Catalog, latest_changes: DataFrame, built_at: datetime | None = None
) -> None:
    """Apply upserts and deletes, given at most one change per id.

    Labels for upserted rows are looked up in the dimension tables. Missing dimension keys are
    inserted with a null label to preserve referential integrity.
    """
    upserts = labelled = build_upsert_rows(latest_changes).withColumnRenamed(
        "change_id", LAST_CHANGE_ID
    )
    new_keys = {}
    for name, (key, label) in DIMENSIONS.items():
        dimension = catalog.table(name)
        labels = dimension.groupBy(key).agg(F.min(label).alias(label))
        labelled = join_on(labelled, labels, [key], "left")
        new_keys[name] = find_foreign_key_violations(upserts, dimension, [key])
    deletes = latest_changes.filter("change_kind = 'delete'")
    catalog.patch({FACT_TABLE: labelled, **new_keys}, deletes, built_at)


def merge_changes(
    catalog: Catalog, changes: DataFrame, built_at: datetime | None = None
) -> None:
    """Apply the latest upsert or delete for each id, and report unknown change kinds.

    The merge is atomic, and reapplying the same changes leaves all rows unchanged.
    Incoming changes always overwrite existing rows. If changes can arrive out of order across
    calls, use `stemwood.streaming.changes.ChangeStream`, which tracks the changes already applied.
    """
    run_concurrently(
        catalog.spark,
        lambda: apply_latest_changes(
            catalog, checkpoint(get_latest_changes(changes)), built_at
        ),
        lambda: write_output(
            unknown_changes(changes), get_reports_dir(catalog), "unknown_changes"
        ),
    )
