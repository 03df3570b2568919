"""Streaming jobs over field measurements.

Each job keeps the ids it has seen in state to deduplicate redelivered measurements. Late records
are never dropped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stemwood.functions.conditions import all_positive
from stemwood.functions.times import days_between, utc_date
from stemwood.operators.frames import exprs, join_on, filter_not_null
from stemwood.operators.measurements import (
    locate,
    validate_measurements,
    get_valid_measurements,
)
from stemwood.operators.volumes import CompiledEquations
from stemwood.sources.tables import TABLE_SCHEMAS
from stemwood.streaming.job import StreamJob
from stemwood.workspace import checkpoint, run_concurrently

LATENESS_THRESHOLD_DAYS = 7

_DAY_AND_STATE = ["survey_day", "estado"]
_DAILY_METRICS = {
    "n_measurements": "count(*)",
    "n_without_volume": "count_if(volume_m3 IS NULL)",
    "n_out_of_range": "count_if(NOT in_range)",
    "n_late": "count_if(is_late)",
    "volume_m3": "coalesce(sum(volume_m3), 0)",
}


class VolumeStream(StreamJob):
    """Upserts volumes for deduplicated measurements and quarantines invalid ones with a reason."""

    keeps_state = True

    def __init__(self, plots: DataFrame, applications: DataFrame, output_dir: str):
        super().__init__(plots.sparkSession, output_dir)
        self.plots = plots
        self.equations = CompiledEquations.distinct(applications).checkpointed()
        self.volumes = self._table(
            "volumes",
            """measurement_id long, tree_id long, plot_id long, measured_at timestamp,
               equation_application_id long, volume_m3 double, in_range boolean""",
        )
        self.quarantine = self._table(
            "quarantine", f"{TABLE_SCHEMAS['tree_measurements']}, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropDuplicates(["measurement_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        volumes_df = self.equations.choose(
            get_valid_measurements(batch_df, self.plots),
            ["measurement_id", "tree_id", "plot_id", "measured_at"],
        )
        rejected_df = validate_measurements(batch_df, self.plots).filter(
            "reason IS NOT NULL"
        )
        run_concurrently(
            self.spark,
            partial(self.volumes.upsert, volumes_df, batch_id),
            partial(self.quarantine.upsert, rejected_df.hint("rebalance"), batch_id),
        )


class RangeMonitor(StreamJob):
    """Counts missing-volume, out-of-range and late measurements by survey day and state."""

    keeps_state = True

    def __init__(self, plots: DataFrame, applications: DataFrame, output_dir: str):
        super().__init__(plots.sparkSession, output_dir)
        self.plots = plots
        self.equations = CompiledEquations.distinct(applications).checkpointed()
        self.days = self._table(
            "days",
            """survey_day date, estado string, n_measurements long, n_without_volume long,
               n_out_of_range long, n_late long, volume_m3 double""",
            keys=_DAY_AND_STATE,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.filter("measured_at IS NOT NULL").drop("remarks")
        return timestamped_df.dropDuplicates(["measurement_id"]).withColumns(
            {
                "survey_day": utc_date("measured_at"),
                "is_late": days_between("measured_at", "received_at")
                > LATENESS_THRESHOLD_DAYS,
            }
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        trees_df = locate(batch_df, self.plots, "inner")
        batch_metrics = checkpoint(
            self.equations.choose(
                trees_df, ["measurement_id", *_DAY_AND_STATE, "is_late"]
            )
            .groupBy(*_DAY_AND_STATE)
            .agg(*exprs(*(f"{sql} AS {name}" for name, sql in _DAILY_METRICS.items())))
        )
        updated_metrics = (
            join_on(
                self.days.read(),
                batch_metrics,
                _DAY_AND_STATE,
                "left_semi",
                nulls_match=True,
            )
            .unionByName(batch_metrics)
            .groupBy(*_DAY_AND_STATE)
            .agg(*exprs(*(f"sum({name}) AS {name}" for name in _DAILY_METRICS)))
        )
        self.days.upsert(updated_metrics, batch_id)


class TreeStateStream(StreamJob):
    """Tracks each tree's latest diameter, last known height and measurement count."""

    output_mode = "update"
    keeps_state = True

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.trees = self._table(
            "trees",
            """tree_id long, measurement_id long, measured_at timestamp, taxon string, diam double,
               last_alt double, n_measurements long""",
            keys=["tree_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        order = "measured_at, measurement_id"
        return (
            filter_not_null(stream_df, "tree_id", "measured_at")
            .filter(all_positive("diam"))
            .select("measurement_id", "tree_id", "measured_at", "taxon", "diam", "alt")
            .dropDuplicates(["measurement_id"])
            .groupBy("tree_id")
            .agg(
                *exprs(
                    f"max(struct({order}, taxon, diam)) AS latest",
                    f"max(IF({all_positive('alt')}, struct({order}, alt), NULL)).alt AS last_alt",
                    "count(*) AS n_measurements",
                )
            )
            .select("tree_id", "latest.*", "last_alt", "n_measurements")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trees.upsert(batch_df, batch_id)
