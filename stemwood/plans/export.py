"""Export clean rows and catalogs, and report the storage footprint of each format."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from stemwood.functions.numbers import nullify_non_finite
from stemwood.operators.cleaning import fill_numpy_formula, project_fact
from stemwood.operators.keys import count_table_rows
from stemwood.schemas import APPLICATION_ID, BOUNDS, CLEAN_COLUMNS
from stemwood.sources.catalog import Catalog
from stemwood.sources.files import storage_footprint
from stemwood.sources.formats import (
    read_clean_csv,
    write_clean_csv,
    write_parquet_snappy,
    write_parquet_zstd,
)
from stemwood.sources.outputs import (
    publish_output,
    publishing,
    read_output,
    write_output,
)
from stemwood.workspace import run_concurrently

logger = logging.getLogger(__name__)

CSV = "csv"
SNAPPY = "parquet_snappy"
ZSTD = "parquet_zstd"
EXPORT_RESULTS = SNAPPY, ZSTD, "sizes"


class ParquetExport(NamedTuple):
    """The Snappy and Zstd exports and their size report, read back from storage."""

    snappy: DataFrame
    zstd: DataFrame
    sizes: DataFrame


def export_parquet(
    clean_df: DataFrame,
    output_dir: str,
    columns: Sequence[str] = tuple(CLEAN_COLUMNS),
    catalog: Catalog | None = None,
) -> ParquetExport:
    """Write the clean table to ``parquet_snappy`` and ``parquet_zstd``, overwriting both.

    The Zstd copy is written from the Snappy copy, so the input is computed only once. The ``sizes``
    report also covers the ``catalog``, if given. All three outputs are replaced together, so both
    copies contain the same rows even if a run is interrupted.
    """
    spark = clean_df.sparkSession
    names = EXPORT_RESULTS
    rows = project_fact(clean_df, columns)
    with publishing(spark, output_dir, names) as (snappy_path, zstd_path, sizes_path):
        write_parquet_zstd(write_parquet_snappy(rows, snappy_path), zstd_path)
        datasets = {SNAPPY: [snappy_path], ZSTD: [zstd_path]}
        if catalog is not None:
            datasets["catalog"] = catalog.folders()
        footprint = write_parquet_zstd(storage_footprint(spark, datasets), sizes_path)
    snappy, zstd, sizes = (
        read_output(spark, output_dir, name, table.schema)
        for name, table in zip(names, (rows, rows, footprint), strict=True)
    )
    for size in sizes.collect():
        logger.info(
            "%s: %d bytes in %d files", size.dataset, size.size_bytes, size.n_files
        )
    return ParquetExport(snappy, zstd, sizes)


def _round_trip_csv(table: DataFrame, output_dir: str) -> DataFrame:
    path = publish_output(
        table.sparkSession, output_dir, CSV, partial(write_clean_csv, table)
    )
    return read_clean_csv(table.sparkSession, path, table.columns)


def export_catalog_csv(applications: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``csv`` with a catalog export that the build job can load, and read it back."""
    export_df = fill_numpy_formula(applications).withColumns(
        {name: nullify_non_finite(name) for name in BOUNDS}
    )
    return _round_trip_csv(export_df.select(APPLICATION_ID, *CLEAN_COLUMNS), output_dir)


def compare_formats(applications: DataFrame, output_dir: str) -> DataFrame:
    """Write a catalog in all three formats, and return the row, file and byte counts of each."""
    spark = applications.sparkSession
    writers = {
        CSV: partial(_round_trip_csv, applications, output_dir),
        SNAPPY: partial(write_output, applications, output_dir, SNAPPY, "snappy"),
        ZSTD: partial(write_output, applications, output_dir, ZSTD, "zstd"),
    }
    counts = count_table_rows(
        dict(zip(writers, run_concurrently(spark, *writers.values()), strict=True))
    )
    sizes = storage_footprint(spark, {name: f"{output_dir}/{name}" for name in writers})
    return counts.withColumnRenamed("table_name", "dataset").join(sizes, "dataset")
