"""Audit the catalog's coverage, usage and accuracy against measured trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import all_positive
from stemwood.functions.formula_shape import is_valid_formula
from stemwood.operators.catalog_audits import find_duplicate_applications
from stemwood.operators.changes import build_before_after_catalog
from stemwood.operators.evaluation import FormulaEvaluator
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.measurements import (
    distinct_measurements,
    locate,
    join_tree_locations,
    usable_samples,
)
from stemwood.operators.ordering import OrderedGroups
from stemwood.operators.volumes import (
    EQUATION_COLUMNS,
    IS_CANDIDATE,
    SITE_KEY,
    CompiledEquations,
    best_candidate_sql,
)
from stemwood.schemas import APPLICATION_ID, CATALOG_TAXON


def find_uncovered_taxa(
    measurements: DataFrame, plots: DataFrame, applications: DataFrame
) -> DataFrame:
    """Find the places and taxa that have measured trees but no computable equation."""
    with_taxon = distinct_measurements(
        measurements.filter("taxon IS NOT NULL"), "plot_id", "taxon"
    )
    sites = (
        locate(with_taxon.groupBy("plot_id", "taxon").count(), plots, "inner")
        .groupBy(*SITE_KEY)
        .agg(*exprs("sum(count) AS n_measurements", "count(*) AS n_plots"))
    )
    equation_counts = (
        applications.withColumnRenamed(CATALOG_TAXON, "taxon")
        .groupBy(*SITE_KEY)
        .agg(F.count_if(is_valid_formula("ecuacion_raw")).alias("n_computable"))
    )
    return (
        join_on(sites, equation_counts, SITE_KEY, "left")
        .filter("coalesce(n_computable, 0) = 0")
        .selectExpr(
            *SITE_KEY,
            "IF(n_computable IS NULL, 'no_equation', 'not_computable') AS reason",
            "n_measurements",
            "n_plots",
        )
    )


def compute_equation_usage(
    measurements: DataFrame, plots: DataFrame, applications: DataFrame
) -> DataFrame:
    """Count how often each application is matched, chosen, undefined or evaluated out of range.

    Duplicate equations share their metrics, except that only the lowest id is ever chosen.
    """
    trees = join_tree_locations(measurements, plots)
    priority_order = f"{IS_CANDIDATE} DESC NULLS LAST, in_range DESC, {APPLICATION_ID}"
    usage = (
        CompiledEquations.distinct(applications)
        .evaluate(trees, how="inner")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY measurement_id ORDER BY {priority_order}) AS preference",
            f"IF({all_positive('diam')}, diam, NULL) AS sound_diam",
        )
        .groupBy(F.expr(f"{APPLICATION_ID} AS kept_id"))
        .agg(
            *exprs(
                "count(*) AS n_matched",
                "count_if(NOT in_range) AS n_out_of_range",
                "count_if(status = 'undefined') AS n_undefined",
                f"count_if(preference = 1 AND {IS_CANDIDATE}) AS n_chosen",
                "min(sound_diam) AS min_diam",
                "max(sound_diam) AS max_diam",
            )
        )
    )
    id_mapping = find_duplicate_applications(
        applications.select(APPLICATION_ID, *EQUATION_COLUMNS)
    )
    return join_on(id_mapping, usage, ["kept_id"], "left").selectExpr(
        APPLICATION_ID,
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_matched", "n_out_of_range", "n_undefined")
        ),
        f"IF({APPLICATION_ID} = kept_id, coalesce(n_chosen, 0), 0) AS n_chosen",
        "min_diam",
        "max_diam",
    )


def compute_equation_disagreement(
    measurements: DataFrame, plots: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute, per taxon, the spread of volumes predicted by equations that cover the same trees.

    The median is exact: it is the mean of the ratios that have at most half of the taxon's trees
    on either side. Running counts find these without moving a whole taxon into one task.
    """
    in_range_filter = f"FILTER (WHERE in_range AND {IS_CANDIDATE})"
    by_ratio = (
        CompiledEquations.distinct(applications)
        .evaluate(join_tree_locations(measurements, plots), how="inner")
        .groupBy("measurement_id", "taxon")
        .agg(
            *exprs(
                f"sum(n_copies) {in_range_filter} AS n",
                f"min(volume_m3) {in_range_filter} AS low",
                f"max(volume_m3) {in_range_filter} AS high",
            )
        )
        .filter("n > 1")
        .groupBy("taxon", F.expr("high / low AS ratio"))
        .agg(*exprs("count(*) AS n", "sum(low) AS low", "sum(high) AS high"))
    )
    return (
        OrderedGroups.of(by_ratio, ["taxon"], ["ratio"])
        .running(before={"n_below": ("sum", "n")}, after={"n_above": ("sum", "n")})
        .rows.groupBy("taxon")
        .agg(
            *exprs(
                "sum(n) AS n_measurements",
                "sum(low) AS low_volume_m3",
                "sum(high) AS high_volume_m3",
                "avg(IF(abs(n_below - n_above) <= n, ratio, NULL)) AS median_ratio",
                "max(ratio) AS max_ratio",
            )
        )
    )


def compute_equation_accuracy(
    felled_trees: DataFrame, plots: DataFrame, applications: DataFrame
) -> DataFrame:
    """Compute the bias and RMSE of each equation key against felled trees of known volume."""
    trees = locate(usable_samples(felled_trees), plots, "inner")
    predictions = CompiledEquations.distinct(applications, "clave_ecuacion").evaluate(
        trees, how="inner"
    )
    error = "(volume_m3 - measured_volume_m3)"
    return (
        predictions.groupBy("clave_ecuacion", "sample_id", "measured_volume_m3")
        .agg(
            *exprs(
                "sum(nvl2(volume_m3, n_copies, 0)) AS n",
                "sum(n_copies * volume_m3) AS predicted",
                f"sum(n_copies * {error}) AS errors",
                f"sum(n_copies * {error} * {error}) AS squares",
            )
        )
        .filter("n > 0")
        .groupBy("clave_ecuacion")
        .agg(
            *exprs(
                "sum(n) AS n_pairs",
                "count(*) AS n_trees",
                "sum(errors) / sum(n) AS bias_m3",
                "sqrt(sum(squares) / sum(n)) AS rmse_m3",
                """IF(sum(predicted) > 0, sum(n * measured_volume_m3) / sum(predicted), NULL)
                   AS calibration_factor""",
            )
        )
    )


def compute_change_impact(
    measurements: DataFrame,
    plots: DataFrame,
    applications: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Compute the impact of pending changes on each state's volume in one pass over the trees."""
    before_after_equations = CompiledEquations.distinct(
        build_before_after_catalog(applications, changes),
        "in_before",
        "in_after",
        evaluator=FormulaEvaluator.tuned_for(applications),
    )
    best_candidate_aggs = (
        f"{best_candidate_sql(column, among=f'in_{version}')} AS {name}_{version}"
        for version in ("before", "after")
        for name, column in (("id", APPLICATION_ID), ("volume", "volume_m3"))
    )
    return (
        before_after_equations.evaluate(
            join_tree_locations(measurements, plots, how="inner")
        )
        .groupBy("measurement_id", "estado")
        .agg(*exprs(*best_candidate_aggs))
        .groupBy("estado")
        .agg(
            *exprs(
                "count(*) AS n_measurements",
                "count_if(id_before IS NULL AND id_after IS NOT NULL) AS n_gained",
                "count_if(id_before IS NOT NULL AND id_after IS NULL) AS n_lost",
                "count_if(id_before <> id_after) AS n_switched",
                "coalesce(sum(volume_before), 0) AS volume_before_m3",
                "coalesce(sum(volume_after), 0) AS volume_after_m3",
            )
        )
    )
