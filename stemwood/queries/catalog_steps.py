"""Queries that run individual catalog build and write steps on the staged files or the catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.operators import cleaning, dimensions, keys, ordering, volumes
from stemwood.operators.integrity import audit_primary_keys
from stemwood.operators.measurements import locate
from stemwood.plans import build, layout
from stemwood.queries.inputs import (
    load_applications,
    load_repartitioned_applications,
    load_staged_files,
)
from stemwood.schemas import (
    APPLICATION_ID,
    CLEAN_COLUMNS,
    CSV_RECORD,
    FACT_TABLE,
    META_TABLE,
    PLACE,
)
from stemwood.sources import catalog, formats
from stemwood.sources.staging import StagedFiles
from stemwood.sources.tables import load_table, table_path
from stemwood.workspace import new_scratch_dir


def _load_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_staged_files(spark, data_dir).records().select(*CLEAN_COLUMNS)


def _restage_records(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_dir(spark, "csv")
    formats.write_clean_csv(_load_clean_records(spark, data_dir), output_dir)
    return output_dir


def write_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the staged records as standardized CSV and reload them as a build would."""
    return (
        StagedFiles.from_location(spark, _restage_records(spark, data_dir))
        .records()
        .drop(*CSV_RECORD)
    )


def read_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the staged records as standardized CSV and read them back, enforcing the schema."""
    return formats.read_clean_csv(spark, _restage_records(spark, data_dir))


def write_parquet_snappy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged records as Snappy Parquet and read them back."""
    output_dir = new_scratch_dir(spark, "snappy")
    return formats.write_parquet_snappy(
        _load_clean_records(spark, data_dir), output_dir
    )


def write_parquet_zstd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged records as ZSTD Parquet and read them back."""
    output_dir = new_scratch_dir(spark, "zstd")
    return formats.write_parquet_zstd(_load_clean_records(spark, data_dir), output_dir)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records with the level and the four range bounds cast to numeric types."""
    return cleaning.coerce_types(load_staged_files(spark, data_dir).texts())


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog as stored, or raise an error listing missing required columns."""
    return cleaning.require_columns(
        spark.read.parquet(table_path(data_dir, FACT_TABLE))
    )


def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twenty required fact table columns from the staged records."""
    return cleaning.project_fact(_load_clean_records(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id a build assigns to each staged record, to trace rows to their source files."""
    origins = load_staged_files(spark, data_dir).texts().select(*CSV_RECORD)
    return ordering.assign_ids(origins, CSV_RECORD)


def sort_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog's levels and descriptions in ascending order."""
    applications = load_applications(spark, data_dir)
    return dimensions.sort_levels(dimensions.build_level_dimension(applications))


def sort_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog's source keys and citations in ascending order."""
    applications = load_applications(spark, data_dir)
    return dimensions.sort_sources(dimensions.build_source_dimension(applications))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the four tables derived from the current catalog."""
    applications = load_applications(spark, data_dir)
    return audit_primary_keys(
        {
            FACT_TABLE: applications,
            "assignment_level": dimensions.build_level_dimension(applications),
            "source_reference": dimensions.build_source_dimension(applications),
            META_TABLE: catalog.build_metadata(
                applications, table_path(data_dir, FACT_TABLE)
            ),
        }
    )


def build_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reproducible build metadata, using the staged files' latest modification time."""
    files = load_table(spark, data_dir, "staging_files")
    (max_modified_at,) = files.agg(
        F.expr("coalesce(unix_seconds(max(modified_at)), 0)")
    ).first()
    built_at = datetime.fromtimestamp(max_modified_at, UTC)
    return catalog.build_metadata(
        _load_clean_records(spark, data_dir), "staging_files", built_at
    )


def create_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current catalog into four newly created tables and return their row counts."""
    new_catalog = catalog.create_catalog(spark, new_scratch_dir(spark, "catalog"))
    tables = build.build_catalog_tables(load_applications(spark, data_dir))
    new_catalog.publish(tables, table_path(data_dir, FACT_TABLE))
    return keys.count_table_rows(
        {name: new_catalog.table(name) for name in catalog.TABLE_COLUMNS}
    )


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit and publish the current catalog, and return the published fact table."""
    target_catalog = catalog.Catalog(spark, new_scratch_dir(spark, "catalog"))
    applications = load_applications(spark, data_dir)
    build.publish_catalog(
        applications, target_catalog, table_path(data_dir, FACT_TABLE), allow_empty=True
    )
    return target_catalog.table(FACT_TABLE)


def cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current catalog clustered by location and read it back."""
    applications = load_applications(spark, data_dir)
    return layout.cluster_table(applications, PLACE, new_scratch_dir(spark, "by-place"))


def evaluate_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each felled tree's measured volume with all predictions for its location and taxon."""
    felled_trees = load_table(spark, data_dir, "felled_trees")
    trees = locate(felled_trees, load_table(spark, data_dir, "plots"))
    predictions = volumes.evaluate_equations(
        trees, load_repartitioned_applications(spark, data_dir), on=volumes.SITE_KEY
    )
    return predictions.select(
        "sample_id", APPLICATION_ID, "status", "volume_m3", "measured_volume_m3"
    )
