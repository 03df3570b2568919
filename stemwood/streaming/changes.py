"""Update a published catalog from the change feed of curator corrections."""

from pyspark.sql import DataFrame

from stemwood.operators.changes import unknown_changes, get_latest_changes
from stemwood.plans.merge import apply_latest_changes
from stemwood.plans.reclaim import reclaim_space
from stemwood.schemas import APPLICATION_ID
from stemwood.sources.catalog import Catalog
from stemwood.sources.ownership import OwnFiles
from stemwood.sources.tables import TABLE_SCHEMAS
from stemwood.streaming.job import StreamJob
from stemwood.workspace import materialize, run_concurrently


class ChangeStream(StreamJob):
    """Applies catalog corrections, handling late, duplicate and out-of-order events.

    ``applied`` tracks the latest change per ID, including deletes, so a stale upsert cannot
    restore a deleted row and a stale delete cannot remove a newer row.
    """

    def __init__(self, catalog: Catalog, output_dir: str):
        super().__init__(catalog.spark, output_dir)
        self.catalog = catalog
        self.applied = self._table(
            "applied",
            f"{APPLICATION_ID} long, changed_at timestamp, change_id long",
            keys=[APPLICATION_ID],
        )
        self.unknown = self._table(
            "unknown_changes", TABLE_SCHEMAS["equation_changes"], keys=["change_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.remember(self.correct_catalog(batch_df, batch_id), batch_id)

    def correct_catalog(self, changes_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Apply and return changes newer than those in ``applied``, or None if there are none."""
        sequence_expr = "struct(changed_at, change_id)"
        applied_df = self.applied.read().selectExpr(
            APPLICATION_ID, f"{sequence_expr} AS applied"
        )
        latest_df = get_latest_changes(changes_df).join(
            applied_df, APPLICATION_ID, "left"
        )
        new_changes_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(
                latest_df.filter(f"applied IS NULL OR {sequence_expr} > applied")
            ),
            lambda: self.unknown.upsert(unknown_changes(changes_df), batch_id),
        )
        if new_changes_df.isEmpty():
            return None
        apply_latest_changes(self.catalog, new_changes_df)
        return new_changes_df

    def remember(self, corrections_df: DataFrame | None, batch_id: int) -> None:
        """Record the applied changes. Runs last, so an interrupted batch reapplies them on replay."""
        if corrections_df is not None:
            self.applied.upsert(corrections_df, batch_id)

    def free_space(self, owned_files: OwnFiles) -> None:
        super().free_space(owned_files)
        reclaim_space(self.catalog, owned_files)
