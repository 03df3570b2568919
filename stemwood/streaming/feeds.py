"""Streaming file sources over landing directories. Every source has an explicit schema.

Files must appear atomically, so move them into the directory rather than writing them in place.
Spark reads each path once and skips zero-byte files; use `find_new_empty_files` to detect those.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.sources.files import (
    list_empty_files,
    relative_to,
    require_listable_filenames,
    scan_files,
)
from stemwood.sources.formats import write_parquet_snappy
from stemwood.sources.staging import CSV_GLOB
from stemwood.sources.tables import TABLE_SCHEMAS, load_table, table_path
from stemwood.sources.workbooks import WORKBOOK_GLOB
from stemwood.workspace import new_scratch_dir

FILES_PER_BATCH = 1000

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the schema of the named table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def watch_workbooks(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the xlsx files that land in a directory, with the schema of ``workbook_files``."""
    files_df = _read_file_stream(
        spark, source_dir, WORKBOOK_GLOB, files_per_batch, "source_file"
    )
    return files_df.select("source_file", "modified_at", "content")


def read_staged_file_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``csv_path`` and full ``path`` of the CSV files that land in a directory.

    A file may be too large for a single column value, so the job reads the content itself.
    """
    files_df = _read_file_stream(
        spark, source_dir, CSV_GLOB, files_per_batch, "csv_path"
    )
    return files_df.select("csv_path", "path")


def get_source_dir(batch_df: DataFrame) -> str | None:
    """Return the source directory of a batch of files, or None if the batch came from a table."""
    return batch_df.schema[0].metadata.get("folder")


def find_new_empty_files(batch_df: DataFrame, reported_df: DataFrame) -> DataFrame:
    """Return zero-byte files in the batch's source directory that are not in ``reported_df``."""
    spark = batch_df.sparkSession
    path_col = batch_df.columns[0]
    metadata = batch_df.schema[0].metadata
    empty_files_df = list_empty_files(
        scan_files(spark, metadata["folder"], metadata["names"])
    )
    with_path_df = empty_files_df.withColumn(
        path_col, relative_to(spark, metadata["folder"], "path")
    )
    unreported_df = with_path_df.join(
        reported_df.select(path_col).distinct(), path_col, "left_anti"
    )
    return unreported_df.selectExpr(
        path_col, "modificationTime AS modified_at", "content"
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, arrival_col: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in about ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise it is first rewritten to more files,
    range-partitioned by the arrival time in ``arrival_col``.
    """
    table_df = load_table(spark, data_dir, name)
    source_dir = table_path(data_dir, name)
    if len(table_df.inputFiles()) < n_batches:
        source_dir = new_scratch_dir(spark, f"replay-{name}")
        n_files = n_batches * spark.sparkContext.defaultParallelism
        table_df = write_parquet_snappy(
            table_df.repartitionByRange(n_files, arrival_col, table_df[0]), source_dir
        )
    return read_table_stream(
        spark, source_dir, name, math.ceil(len(table_df.inputFiles()) / n_batches)
    )


def _read_file_stream(
    spark: SparkSession,
    source_dir: str,
    glob_pattern: str,
    files_per_batch: int,
    path_col: str,
) -> DataFrame:
    require_listable_filenames(spark, source_dir, glob_pattern)
    files_df = spark.readStream.load(
        source_dir,
        format="binaryFile",
        schema=_FILE_SCHEMA,
        pathGlobFilter=glob_pattern,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    metadata = {"folder": source_dir, "names": glob_pattern}
    return files_df.select(
        relative_to(spark, source_dir, "path").alias(path_col, metadata=metadata),
        F.expr("modificationTime AS modified_at"),
        "path",
        "content",
    )
