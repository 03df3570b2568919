"""Deduplication, location enrichment and validation of field measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import all_positive
from stemwood.operators.frames import (
    hint_shuffle_hash,
    join_on,
    sort_for_shuffle_compression,
)
from stemwood.operators.sieves import BloomFilter
from stemwood.schemas import PLACE

# Reasons to exclude a measurement from the inventory, in order of precedence. A null height is
# allowed because field crews do not measure the height of every tree.
_REJECTION_RULES = {
    "no_tree": "tree_id IS NULL",
    "no_time": "measured_at IS NULL",
    "unknown_plot": "plot_known IS NULL",
    "no_taxon": r"(taxon RLIKE r'(?U)\S') IS NOT TRUE",
    "bad_diam": f"NOT {all_positive('diam')}",
    "bad_alt": f"alt IS NOT NULL AND NOT {all_positive('alt')}",
}
# Row-level checks that do not require a join with the plots table.
_FAILS_ROW_CHECKS = " OR ".join(
    f"({condition})"
    for reason, condition in _REJECTION_RULES.items()
    if reason != "unknown_plot"
)


def distinct_measurements(measurements: DataFrame, *columns: str) -> DataFrame:
    """Select ``measurement_id`` and the given columns, removing duplicate deliveries."""
    return measurements.select("measurement_id", *columns).distinct()


def deduplicate_measurements(measurements: DataFrame, *columns: str) -> DataFrame:
    """Compute `distinct_measurements`, using a Bloom filter to shuffle only possible duplicates."""
    duplicate_filter = BloomFilter.of_repeated(measurements, ["measurement_id"])
    deduplicated_df = distinct_measurements(
        duplicate_filter.caught(measurements), *columns
    )
    return (
        duplicate_filter.passed(measurements)
        .select(*deduplicated_df.columns)
        .union(deduplicated_df)
    )


def count_measurements_per_taxon(measurements: DataFrame) -> DataFrame:
    """Count distinct measurements (``n_measurements``) for each raw ``taxon`` value."""
    distinct_df = distinct_measurements(
        measurements.filter("taxon IS NOT NULL"), "taxon"
    )
    return distinct_df.groupBy("taxon").agg(F.expr("count(*) AS n_measurements"))


def _distinct_plot_locations(plots: DataFrame) -> DataFrame:
    """Deduplicate plot locations by ``plot_id`` so that joins do not duplicate tree rows."""
    return plots.select("plot_id", *PLACE).dropDuplicates(["plot_id"])


def locate(trees: DataFrame, plots: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to its plot location; an ``inner`` join drops rows with unknown plots."""
    return join_on(
        trees, hint_shuffle_hash(_distinct_plot_locations(plots)), ["plot_id"], how
    )


def join_tree_locations(
    measurements: DataFrame, plots: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Return deduplicated measurements with the columns needed to match and evaluate equations."""
    trees = deduplicate_measurements(
        measurements, "plot_id", "taxon", "diam", "alt", *columns
    )
    return sort_for_shuffle_compression(locate(trees, plots, how), "plot_id", "taxon")


def validate_measurements(measurements: DataFrame, plots: DataFrame) -> DataFrame:
    """Add each row's plot location and rejection ``reason``, which is null for valid rows."""
    known_plots = hint_shuffle_hash(
        _distinct_plot_locations(plots).selectExpr("*", "true AS plot_known")
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _REJECTION_RULES.items()
    )
    return join_on(measurements, known_plots, ["plot_id"], "left").selectExpr(
        *measurements.columns, *PLACE, f"CASE {reason_cases} END AS reason"
    )


def get_valid_measurements(measurements: DataFrame, plots: DataFrame) -> DataFrame:
    """Return valid measurements with their plot location. Duplicate deliveries are retained.

    Row-level checks run before the join to avoid shuffling columns needed only for validation.
    """
    return locate(
        measurements.filter(f"({_FAILS_ROW_CHECKS}) IS NOT TRUE"), plots, "inner"
    )


def get_rejected_measurements(measurements: DataFrame, plots: DataFrame) -> DataFrame:
    """Return distinct rejected measurements with all columns, ``reason`` and ``n_deliveries``.

    Only rows that fail a row-level check or may have an unknown plot are joined with ``plots``.
    """
    # Use a left join: Spark would push an anti join below the distinct and shuffle every row.
    known_plots = plots.selectExpr("plot_id", "true AS plot_known")
    measured_plots = (
        measurements.select("plot_id").distinct().join(known_plots, "plot_id", "left")
    )
    unknown_plot_filter = BloomFilter.of(
        measured_plots.filter(_REJECTION_RULES["unknown_plot"]).select("plot_id")
    )
    return (
        validate_measurements(
            unknown_plot_filter.caught(measurements, besides=_FAILS_ROW_CHECKS), plots
        )
        .filter("reason IS NOT NULL")
        .groupBy(*measurements.columns, "reason")
        .agg(F.expr("count(*) AS n_deliveries"))
    )


def usable_samples(felled_trees: DataFrame) -> DataFrame:
    """Return the felled trees whose diameter, height and volume are all finite and positive."""
    return felled_trees.filter(all_positive("diam", "alt", "measured_volume_m3"))
