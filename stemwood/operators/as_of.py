"""Compute point-in-time volumes using the catalog version valid when each tree was measured."""

from dataclasses import replace

from pyspark.sql import DataFrame

from stemwood.operators.changes import equation_history
from stemwood.operators.evaluation import FormulaEvaluator
from stemwood.operators.frames import exprs, join_on, union_all, filter_not_null
from stemwood.operators.measurements import join_tree_locations
from stemwood.operators.ordering import OrderedGroups
from stemwood.operators.volumes import SITE_KEY, CompiledEquations, best_candidate_sql
from stemwood.schemas import APPLICATION_ID
from stemwood.workspace import materialize

_IS_VALID_AT_MEASUREMENT = (
    "(valid_from > measured_at) IS NOT TRUE AND (valid_to <= measured_at) IS NOT TRUE"
)


def bucket_by_period(
    versions: DataFrame, trees: DataFrame, versions_per_period: int
) -> tuple[DataFrame, DataFrame]:
    """Bucket trees by measurement ``period`` and explode each version across the periods it spans.

    For each place and taxon, a new period starts every ``versions_per_period`` versions, regardless
    of skew in their start times. A tree therefore joins to fewer than twice that many versions that
    were not valid at its measurement time.
    """
    versions = versions.filter("(valid_from >= valid_to) IS NOT TRUE")
    hot_keys = (
        filter_not_null(versions, *SITE_KEY, "valid_from")
        .groupBy(*SITE_KEY)
        .agg(*exprs(f"count(*) DIV {versions_per_period} AS last_period"))
        .filter("last_period > 0")
    )
    if hot_keys.isEmpty():
        return versions.selectExpr("*", "0L AS period"), trees.selectExpr(
            "*", "0L AS period"
        )

    timestamp_sources = {
        "valid_from": versions,
        "valid_to": versions,
        "measured_at": trees,
    }
    timestamps = union_all(
        df.selectExpr(
            *SITE_KEY, f"{time_col} AS instant", f"{time_col == 'valid_from'} AS begins"
        )
        for time_col, df in timestamp_sources.items()
    )
    timeline = (
        join_on(filter_not_null(timestamps, "instant"), hot_keys, SITE_KEY, "left_semi")
        .groupBy(*SITE_KEY, "instant")
        .agg(*exprs("count_if(begins) AS n_new"))
    )
    periods = materialize(
        OrderedGroups.of(timeline, SITE_KEY, ["instant"])
        .running(before={"n_old": ("sum", "n_new")})
        .rows.selectExpr(
            *SITE_KEY, "instant", f"(n_old + n_new) DIV {versions_per_period} AS period"
        )
    )

    def with_period(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        return join_on(
            df,
            periods.toDF(*SITE_KEY, time_col, output_col),
            [*SITE_KEY, time_col],
            "left",
        )

    version_spans = with_period(
        with_period(versions, "valid_from", "first"), "valid_to", "last"
    )
    explode_sql = "explode(sequence(coalesce(first, 0), coalesce(last, last_period, 0))) AS period"
    return (
        join_on(version_spans, hot_keys, SITE_KEY, "left").selectExpr(
            *versions.columns, explode_sql
        ),
        with_period(trees, "measured_at", "period").fillna({"period": 0}),
    )


def volumes_as_of_measurement(
    measurements: DataFrame,
    plots: DataFrame,
    applications: DataFrame,
    changes: DataFrame,
    versions_per_period: int = 100,
) -> DataFrame:
    """Return the selected application, ``version_no`` and volume as of each dated measurement.

    For a place and taxon with many versions, the period acts as an additional join key, so each
    tree is joined only to the versions that overlap its period.
    """
    history = equation_history(applications, changes)
    evaluator = FormulaEvaluator.tuned_for(applications)
    version_cols = ("version_no", "valid_from", "valid_to")
    versions = CompiledEquations.distinct(
        history, *version_cols, evaluator=evaluator
    ).checkpointed()
    trees = join_tree_locations(
        measurements.filter("measured_at IS NOT NULL"), plots, "measured_at"
    )

    bucketed_versions, trees = bucket_by_period(
        versions.rows, trees, versions_per_period
    )
    versions = replace(versions, rows=bucketed_versions)
    best_candidate_aggs = (
        f"{best_candidate_sql(name)} AS {name}"
        for name in (APPLICATION_ID, "version_no", "volume_m3")
    )
    candidates = versions.evaluate(
        trees, [*SITE_KEY, "period"], condition=_IS_VALID_AT_MEASUREMENT
    )
    return candidates.groupBy("measurement_id").agg(*exprs(*best_candidate_aggs))
