"""Queries on staged CSV files and the catalog built from them."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators import dimensions
from stemwood.operators.frames import union_all
from stemwood.operators.keys import count_table_rows
from stemwood.operators.ordering import assign_ids
from stemwood.plans import build, export
from stemwood.queries.inputs import (
    publish_catalog_copy,
    load_staged_files,
    load_staging_table,
)
from stemwood.schemas import FACT_TABLE, LEVEL_COLUMNS, META_TABLE, SOURCE_COLUMNS
from stemwood.sources.catalog import TABLE_COLUMNS, Catalog
from stemwood.sources.tables import table_path
from stemwood.workspace import new_scratch_dir


def check_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each staged file for required columns and count its malformed records."""
    return load_staged_files(spark, data_dir).checks()


def read_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged files as typed records, report rejected files and quarantine bad records."""
    return build.load_records(
        spark, load_staging_table(spark, data_dir), new_scratch_dir(spark, "staging")
    )


def level_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged levels and descriptions, numbered in sort order."""
    levels = dimensions.build_level_dimension(
        load_staged_files(spark, data_dir).records()
    )
    return assign_ids(levels, LEVEL_COLUMNS, "sort_position")


def source_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged source keys and citations, numbered in sort order."""
    sources = dimensions.build_source_dimension(
        load_staged_files(spark, data_dir).records()
    )
    return assign_ids(sources, SOURCE_COLUMNS, "sort_position")


def dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys in the staged records that are null or have conflicting labels."""
    return dimensions.find_dimension_key_violations(
        load_staged_files(spark, data_dir).records()
    )


def _build(spark: SparkSession, data_dir: str, location: str) -> Catalog:
    files = load_staging_table(spark, data_dir)
    csv_path = table_path(data_dir, "staging_files")
    return build.build_catalog(spark, files, location, csv_path, allow_empty=True)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new catalog from the staged files and return its fact table."""
    return _build(spark, data_dir, new_scratch_dir(spark, "catalog")).table(FACT_TABLE)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a copy of the catalog from staged files and return row counts before and after."""
    catalog = publish_catalog_copy(spark, data_dir)

    def count_rows(output_column: str) -> DataFrame:
        tables = {table: catalog.table(table) for table in TABLE_COLUMNS}
        return count_table_rows(tables).withColumnRenamed("n_rows", output_column)

    counts_before = count_rows("n_rows_before")
    _build(spark, data_dir, catalog.location)
    metadata_count = (
        catalog.table(META_TABLE)
        .filter("key = 'n_equation_application'")
        .selectExpr(f"'{FACT_TABLE}' AS table_name", "bigint(value) AS recorded_rows")
    )
    return counts_before.join(count_rows("n_rows_after"), "table_name").join(
        metadata_count, "table_name", "left"
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged records as Snappy and ZSTD Parquet, report the sizes and read both back."""
    records = load_staged_files(spark, data_dir).records()
    exports = export.export_parquet(records, new_scratch_dir(spark, "export"))
    codec_expr = "split_part(_metadata.file_name, '.', -2) AS codec"
    return union_all(
        df.selectExpr(codec_expr, "*") for df in (exports.snappy, exports.zstd)
    )
