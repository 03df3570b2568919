"""Incrementally update the yearly tree inventory from field measurements and catalog corrections.

A single streaming query consumes both feeds, so there is one writer and one checkpoint, and
measurements are never evaluated against a partially updated catalog. Each micro-batch applies its
catalog corrections first, recomputes only the trees that have new measurements or may be affected
by the corrections, and upserts the changed rows. Finding those trees scans the stored inventory,
but for unaffected trees little more than the keys is shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.changes import build_upsert_rows
from stemwood.operators.evaluation import FormulaEvaluator
from stemwood.operators.frames import join_on, union_all, filter_not_null
from stemwood.operators.inventory import TREE_AND_YEAR, latest_per, latest_sound
from stemwood.operators.measurements import get_rejected_measurements
from stemwood.operators.sieves import BloomFilter
from stemwood.operators.volumes import SITE_KEY, CompiledEquations
from stemwood.schemas import APPLICATION_ID, PLACE_AND_TAXON
from stemwood.sources.catalog import LAST_CHANGE_ID, Catalog
from stemwood.sources.tables import TABLE_SCHEMAS
from stemwood.streaming.changes import ChangeStream
from stemwood.workspace import materialize, run_concurrently

_VOLUME_COLUMNS = [APPLICATION_ID, "volume_m3", "in_range", LAST_CHANGE_ID]


def union_feeds(measurements: DataFrame, changes: DataFrame) -> DataFrame:
    """Union both feeds so that each row holds either a ``measurement`` or a ``change`` struct."""
    return measurements.selectExpr("struct(*) AS measurement").unionByName(
        changes.selectExpr("struct(*) AS change"), allowMissingColumns=True
    )


class InventoryStream(ChangeStream):
    """Incrementally maintains a catalog and its inventory, matching the result of a full rebuild.

    Start it on the output of `union_feeds`. Late data is never dropped, and the result is
    independent of batch boundaries, arrival order, duplicates and restarts. No other job may write
    to the catalog while the stream is running.
    """

    def __init__(self, catalog: Catalog, plots: DataFrame, output_dir: str):
        super().__init__(catalog, output_dir)
        self.plots = plots
        self.evaluator = FormulaEvaluator.tuned_for(catalog.facts())
        self.trees = self._table(
            "inventory",
            f"""tree_id long, survey_year int, measurement_id long, measured_at timestamp,
                plot_id long, estado string, clave_umafor string, cveecon4 string, taxon string,
                diam double, alt double, {APPLICATION_ID} long, volume_m3 double,
                in_range boolean, {LAST_CHANGE_ID} long""",
            keys=TREE_AND_YEAR,
        )
        self.quarantine = self._table(
            "quarantine",
            f"{TABLE_SCHEMAS['tree_measurements']}, reason string",
            keys=["measurement_id"],
        )
        self._measured = [
            name for name in self.trees.schema.names if name not in _VOLUME_COLUMNS
        ]

    def inventory(self) -> DataFrame:
        """Return the current inventory, with the ID of the last change to each tree's equation."""
        return self.trees.read().drop("cveecon4")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        measurements, changes = (
            filter_not_null(batch, feed).select(f"{feed}.*")
            for feed in ("measurement", "change")
        )
        corrections, incoming, _ = run_concurrently(
            self.spark,
            partial(self.correct_catalog, changes, batch_id),
            partial(self._arrived, measurements),
            partial(self._set_aside, measurements, batch_id),
        )
        if corrections is not None or not incoming.isEmpty():
            self.trees.upsert(self._restated(incoming, corrections), batch_id)
        self.remember(corrections, batch_id)

    def _arrived(self, measurements: DataFrame) -> DataFrame:
        latest = latest_sound(measurements, self.plots, TREE_AND_YEAR)
        return materialize(latest.select(*self._measured))

    def _set_aside(self, measurements: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(
            get_rejected_measurements(measurements, self.plots), batch_id
        )

    def _restated(
        self, incoming: DataFrame, corrections: DataFrame | None
    ) -> DataFrame:
        """Return the inventory rows that this batch inserts or changes."""
        if not self.trees.versions():
            return self._with_volumes(incoming, incoming)
        inventory = self.trees.read_in_place()
        remeasured_filter, affected_dfs = run_concurrently(
            self.spark,
            partial(BloomFilter.of_shared, inventory, incoming, TREE_AND_YEAR),
            partial(_find_affected_trees, corrections, inventory),
        )
        existing = materialize(
            union_all([remeasured_filter.caught(inventory), *affected_dfs]).distinct()
        )
        # Carry the stored volume with each existing row to detect changes without a join.
        volume = F.struct(*_VOLUME_COLUMNS)
        candidates = existing.select(
            *self._measured, volume.alias("so_far")
        ).unionByName(
            remeasured_filter.caught(incoming).subtract(
                existing.select(*self._measured)
            ),
            allowMissingColumns=True,
        )
        trees = latest_per(candidates, TREE_AND_YEAR).unionByName(
            remeasured_filter.passed(incoming), allowMissingColumns=True
        )
        recomputed = self._with_volumes(
            trees, existing.select(*self._measured).union(incoming)
        )
        return recomputed.filter(~volume.eqNullSafe(F.col("so_far")))

    def _with_volumes(self, trees: DataFrame, sites: DataFrame) -> DataFrame:
        """Add volumes, compiling only the formulas for ``sites``, which must cover all ``trees``."""
        site_filter = BloomFilter.of(sites.select(*SITE_KEY).toDF(*PLACE_AND_TAXON))
        facts = site_filter.caught(self.catalog.facts())
        equations = CompiledEquations.distinct(
            facts, evaluator=self.evaluator, labels=[LAST_CHANGE_ID]
        )
        return equations.choose(trees, labels=[LAST_CHANGE_ID])


def _find_affected_trees(
    corrections: DataFrame | None, inventory: DataFrame
) -> list[DataFrame]:
    """Return the trees that use a corrected application or match its new location and taxon."""
    if corrections is None:
        return []
    sites = (
        build_upsert_rows(corrections)
        .select(*PLACE_AND_TAXON)
        .toDF(*SITE_KEY)
        .distinct()
    )
    return [
        join_on(
            BloomFilter.of(keys_df).caught(inventory),
            keys_df,
            keys_df.columns,
            "left_semi",
        )
        for keys_df in (corrections.select(APPLICATION_ID), sites)
    ]
