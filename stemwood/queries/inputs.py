"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.plans.build import build_catalog_tables
from stemwood.sources.catalog import Catalog
from stemwood.sources.staging import StagedFiles
from stemwood.sources.tables import load_table, table_path
from stemwood.workspace import new_scratch_dir


def load_workbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of uploaded workbook files."""
    return load_table(spark, data_dir, "workbook_files", spread=True)


def load_sheet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheet rows of already decoded workbooks."""
    return load_table(spark, data_dir, "sheet_rows", spread=True)


def load_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table of staged CSV files."""
    return load_table(spark, data_dir, "staging_files", spread=True)


def load_staged_files(spark: SparkSession, data_dir: str) -> StagedFiles:
    """Load the staged CSV files and split them into records."""
    return StagedFiles.from_table(load_staging_table(spark, data_dir))


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current catalog's equation applications."""
    return load_table(spark, data_dir, "equation_application")


def load_repartitioned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current catalog for per-row formula processing.

    The table is repartitioned across all cores, however small it is.
    """
    return load_table(spark, data_dir, "equation_application", spread=True)


def publish_catalog_copy(spark: SparkSession, data_dir: str) -> Catalog:
    """Publish a copy of the current catalog to a scratch directory so a job can modify it."""
    catalog = Catalog(spark, new_scratch_dir(spark, "catalog"))
    tables = build_catalog_tables(load_applications(spark, data_dir))
    catalog.publish(tables, table_path(data_dir, "equation_application"))
    return catalog


def load_field_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the tree measurements and plots."""
    return load_table(spark, data_dir, "tree_measurements"), load_table(
        spark, data_dir, "plots"
    )


def forest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the measurements, plots and catalog needed to compute volumes."""
    return *load_field_data(spark, data_dir), load_applications(spark, data_dir)
