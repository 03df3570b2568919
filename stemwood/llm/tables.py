"""Load corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.sources.files import size_in_bytes
from stemwood.sources.tables import table_path

# Thresholds for tables that are worth parallelizing but too small to give every core a scan task.
_MIN_REPARTITION_BYTES = 1 << 20
_BYTES_PER_SCAN_TASK = 4 << 20


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table such as ``documents``. Large tables are never repartitioned."""
    path = table_path(data_dir, name)
    table = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        <= size_in_bytes(spark, path)
        < cores * _BYTES_PER_SCAN_TASK
    ):
        return table.repartition(cores)
    return table
