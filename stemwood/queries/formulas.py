"""Queries on the formulas in the current catalog."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.models.curve_clusters import cluster_curves
from stemwood.operators import curves, formulas
from stemwood.operators.formula_repair import propose_repairs
from stemwood.operators.notes import extract_report_equations
from stemwood.queries.inputs import load_applications, load_repartitioned_applications
from stemwood.sources.tables import load_table


def check_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which stored formulas can be evaluated safely, and which predictors they require."""
    return formulas.check_formulas(load_repartitioned_applications(spark, data_dir))


def formula_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the functional form and coefficients of each computable formula."""
    return formulas.extract_formula_shapes(
        load_repartitioned_applications(spark, data_dir)
    )


def power_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the coefficients of a * diam^b * alt^c from power and logarithmic formulas."""
    return formulas.extract_power_model_coefficients(
        load_repartitioned_applications(spark, data_dir)
    )


def unknown_formula_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecognized variable and function names in the catalog's formulas."""
    return formulas.find_unknown_formula_names(load_applications(spark, data_dir))


def formula_range_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each equation gives plausible volumes at every combination of its range bounds."""
    return formulas.check_formula_ranges(
        load_repartitioned_applications(spark, data_dir)
    )


def volume_lookup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a diameter-by-height volume table for each formula, within its applicability ranges."""
    return formulas.build_volume_lookup_tables(
        load_repartitioned_applications(spark, data_dir)
    )


def equivalent_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of differently written formulas that produce the same volumes."""
    return curves.equivalent_formulas(load_applications(spark, data_dir))


def cluster_equation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group formulas into eight clusters by volume curve, and score how typical each formula is."""
    return cluster_curves(load_applications(spark, data_dir))


def repair_unsupported_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose computable fixes for mistyped formulas, tested on felled trees, for curator review."""
    return propose_repairs(
        load_repartitioned_applications(spark, data_dir),
        load_table(spark, data_dir, "felled_trees"),
        load_table(spark, data_dir, "plots"),
    )


def extract_equations_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract formulas from technical reports, each with its clause's taxon, source and stance."""
    return extract_report_equations(
        load_table(spark, data_dir, "technical_notes", spread=True),
        load_applications(spark, data_dir),
        load_table(spark, data_dir, "taxon_names"),
    )
