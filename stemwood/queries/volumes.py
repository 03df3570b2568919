"""Queries that apply catalog equations to measured trees and audit their coverage and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators import as_of, fallback, volume_audits
from stemwood.operators.measurements import join_tree_locations
from stemwood.operators.volumes import CompiledEquations
from stemwood.plans.inventory import quarantine_measurements, recover_volumes
from stemwood.queries.inputs import (
    load_field_data,
    forest,
    load_repartitioned_applications,
)
from stemwood.schemas import APPLICATION_ID
from stemwood.sources.tables import load_table
from stemwood.workspace import new_scratch_dir


def validate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full records of invalid measurements and return the rejection reasons."""
    measurements, plots = load_field_data(spark, data_dir)
    rejected = quarantine_measurements(
        measurements, plots, new_scratch_dir(spark, "measurements")
    )
    return rejected.select("measurement_id", "reason", "n_deliveries")


def evaluate_tree_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's volume with every equation assigned to its taxon and location."""
    trees = join_tree_locations(*load_field_data(spark, data_dir))
    volumes = CompiledEquations.of(
        load_repartitioned_applications(spark, data_dir)
    ).evaluate(trees)
    return volumes.select(
        "measurement_id", APPLICATION_ID, "status", "volume_m3", "in_range"
    )


def choose_tree_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one volume per measured tree, preferring an equation whose ranges cover it."""
    measurements, plots, catalog = forest(spark, data_dir)
    trees = join_tree_locations(measurements, plots)
    return CompiledEquations.distinct(catalog).choose(trees, ["measurement_id"])


def fallback_equation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trees without a volume to a fallback equation for the same taxon in a wider area."""
    return fallback.apply_fallback_equations(*forest(spark, data_dir))


def recover_missing_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing volumes by correcting taxon names and imputing heights."""
    return recover_volumes(
        *forest(spark, data_dir), load_table(spark, data_dir, "taxon_names")
    )


def volumes_as_of_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's volume using the catalog as of the measurement time."""
    changes = load_table(spark, data_dir, "equation_changes")
    return as_of.volumes_as_of_measurement(*forest(spark, data_dir), changes)


def change_impact_on_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the impact of pending catalog changes on each state's volume."""
    changes = load_table(spark, data_dir, "equation_changes")
    return volume_audits.compute_change_impact(*forest(spark, data_dir), changes)


def uncovered_taxa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and taxa that have measured trees but no computable equation."""
    return volume_audits.find_uncovered_taxa(*forest(spark, data_dir))


def equation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uses of each catalog row, in total and outside its applicability ranges."""
    return volume_audits.compute_equation_usage(*forest(spark, data_dir))


def equation_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much candidate equations differ on the same trees, per taxon."""
    return volume_audits.compute_equation_disagreement(*forest(spark, data_dir))


def equation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error per equation key against felled trees of known volume."""
    return volume_audits.compute_equation_accuracy(
        load_table(spark, data_dir, "felled_trees"),
        load_table(spark, data_dir, "plots"),
        load_repartitioned_applications(spark, data_dir),
    )
