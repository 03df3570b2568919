"""Fast summary statistics for field measurements, mostly computed from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import all_positive
from stemwood.functions.times import utc_year
from stemwood.operators.frames import exprs
from stemwood.operators.inventory import STATE_AND_YEAR
from stemwood.operators.measurements import distinct_measurements, locate
from stemwood.workspace import checkpoint


def compute_size_quantiles(measurements: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the 1%, 50% and 99% size quantiles per taxon, with rank error ``1 / accuracy``."""
    quantiles_sql = f"percentile_approx(size, array(0.01, 0.5, 0.99), {accuracy}) AS q"
    return (
        distinct_measurements(measurements, "taxon", "diam", "alt")
        .unpivot("taxon", ["diam", "alt"], "predictor", "size")
        .filter(all_positive("size"))
        .groupBy("taxon", "predictor")
        .agg(*exprs("count(*) AS n_values", quantiles_sql))
        .selectExpr("* EXCEPT (q)", "q[0] AS p01", "q[1] AS p50", "q[2] AS p99")
    )


def estimate_distinct_coverage(
    measurements: DataFrame, plots: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate distinct tree, plot and taxon counts per state and year, per state and overall.

    HyperLogLog sketches with ``2 ** precision`` buckets (0.6% standard error by default) are built
    once per state and year and merged for the rollup levels. No deduplication is needed.
    """
    sketch_inputs = {
        "n_trees": "tree_id",
        "n_plots": "plot_id",
        # Add a prefix because sketches skip the empty string, which counts as a name here.
        "n_taxa": "concat(':', taxon)",
    }
    sketches = (
        locate(measurements.filter("measured_at IS NOT NULL"), plots, "inner")
        .withColumn("survey_year", utc_year("measured_at"))
        .groupBy(*STATE_AND_YEAR)
        .agg(
            *exprs(
                *(
                    f"hll_sketch_agg({v}, {precision}) AS {n}"
                    for n, v in sketch_inputs.items()
                )
            )
        )
    )
    return (
        sketches.rollup(*STATE_AND_YEAR)
        .agg(
            F.expr(
                "array('state_year', 'state', 'all')[bit_count(grouping_id())] AS scope"
            ),
            *exprs(
                *(
                    f"hll_sketch_estimate(hll_union_agg({n})) AS {n}"
                    for n in sketch_inputs
                )
            ),
        )
        .select("scope", *STATE_AND_YEAR, *sketch_inputs)
    )


def find_frequent_taxa(
    measurements: DataFrame, plots: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find the (ecoregion, taxon) pairs that account for at least ``min_share`` of measurements.

    Deduplication is the expensive step. After it, exact partial counts are as cheap as a sketch.
    """
    deduplicated = distinct_measurements(
        measurements.filter("taxon IS NOT NULL"), "plot_id", "taxon"
    )
    counts = checkpoint(
        locate(deduplicated.groupBy("plot_id", "taxon").count(), plots, "inner")
        .filter("cveecon4 IS NOT NULL")
        .groupBy("cveecon4", "taxon")
        .agg(F.expr("sum(count) AS n_measurements"))
    )
    threshold = counts.selectExpr(f"sum(n_measurements) * {min_share}D").scalar()
    return counts.filter(F.col("n_measurements") >= threshold)
