"""Queries that fit new equations and models to felled and standing trees."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.models import log_volume
from stemwood.models.heights import impute_heights
from stemwood.plans import fitting
from stemwood.sources.tables import load_table
from stemwood.workspace import new_scratch_dir


def fit_log_volume_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a log-volume equation and its ranges for each taxon with enough samples."""
    felled_trees = load_table(spark, data_dir, "felled_trees")
    return fitting.write_log_equations(felled_trees, new_scratch_dir(spark, "fits"))


def fit_power_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power equation per taxon on the volume scale and report unconverged fits."""
    felled_trees = load_table(spark, data_dir, "felled_trees")
    output_dir = new_scratch_dir(spark, "fits")
    return fitting.write_power_equations(felled_trees, output_dir).drop("converged")


def compare_model_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three common equation forms per taxon by cross-validated error and pick the best."""
    return log_volume.compare_model_forms(load_table(spark, data_dir, "felled_trees"))


def impute_missing_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute height from diameter for each measurement with a missing height."""
    return impute_heights(load_table(spark, data_dir, "tree_measurements"))


def predict_volume_any_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model for all taxa, save it with its error, and return holdout predictions."""
    table_names = ("felled_trees", "plots", "taxon_names")
    tables = (load_table(spark, data_dir, name) for name in table_names)
    predictions = fitting.train_volume_model(*tables, new_scratch_dir(spark, "fits"))
    return predictions.select("sample_id", "measured_volume_m3", "predicted_volume_m3")
