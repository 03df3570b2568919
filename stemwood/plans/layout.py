"""File layout optimization: clustered copies for fast lookups, and small-file compaction."""

import logging
import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.operators.frames import filter_not_null
from stemwood.schemas import LOOKUP_KEYS, APPLICATION_ID
from stemwood.sources.files import storage_footprint
from stemwood.sources.formats import write_parquet
from stemwood.sources.outputs import publish_output, read_output
from stemwood.workspace import run_concurrently

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 << 20


def cluster_table(applications: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write a catalog sorted by ``keys`` to enable data skipping with Parquet statistics.

    The id is included in the sort key so that a skewed value can span multiple files.
    """
    return write_parquet(applications.orderBy(*keys, APPLICATION_ID), path)


def cluster_for_lookups(
    applications: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Write and return one clustered copy per access path, since each needs its own sort order."""
    spark = applications.sparkSession

    def write_clustered_copy(name: str, keys: Sequence[str]) -> DataFrame:
        publish_output(
            spark, output_dir, name, partial(cluster_table, applications, keys)
        )
        return read_output(spark, output_dir, name)

    write_tasks = (
        partial(write_clustered_copy, f"by_{name}", keys)
        for name, keys in LOOKUP_KEYS.items()
    )
    return dict(zip(LOOKUP_KEYS, run_concurrently(spark, *write_tasks), strict=True))


def look_up(df: DataFrame, key_values: Mapping[str, object]) -> DataFrame:
    """Filter on the given values, with predicate pushdown to Parquet. Null matches no rows."""
    for key, value in key_values.items():
        df = df.filter(F.col(key) == F.lit(value))
    return df


def most_frequent(applications: DataFrame, keys: Sequence[str]) -> dict[str, object]:
    """Return the most frequent fully non-null key (smallest on ties), or nulls if there is none."""
    counts = filter_not_null(applications, *keys).groupBy(*keys).count()
    top_row = counts.orderBy(F.desc("count"), *keys).select(*keys).first()
    return top_row.asDict() if top_row else dict.fromkeys(keys)


def compact_table(
    spark: SparkSession, source: str, destination: str, n_files: int | None = None
) -> DataFrame:
    """Compact a Parquet table and return its file count and size ``before`` and ``after``.

    The destination must not exist and the source is not modified, so readers can switch at any
    time. Files are coalesced without a shuffle, by default to about `TARGET_FILE_BYTES` each.
    """
    source_stats = storage_footprint(spark, {"before": source}).first()
    if n_files is None:
        n_files_by_size = math.ceil(source_stats.size_bytes / TARGET_FILE_BYTES)
        n_files = max(1, min(n_files_by_size, source_stats.n_files - 1))
    write_parquet(spark.read.parquet(source).coalesce(n_files), destination)
    logger.info("Merged %d files of %s into %d", source_stats.n_files, source, n_files)
    return storage_footprint(spark, {"before": source, "after": destination})
