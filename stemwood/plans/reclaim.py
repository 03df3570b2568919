"""Reclaim storage from catalog versions superseded by the current run's merges and rebuilds.

Only files written by this run and not referenced by a committed table are deleted, so an
interruption at any point leaves the current catalog intact. Files from earlier runs are reported
with their size but retained, because another job may still be reading them.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stemwood.plans.build import get_reports_dir
from stemwood.sources.catalog import TABLE_COLUMNS, Catalog
from stemwood.sources.files import file_sizes, glob, is_marker
from stemwood.sources.outputs import list_superseded_outputs
from stemwood.sources.ownership import OwnFiles

logger = logging.getLogger(__name__)


class ReclaimResult(NamedTuple):
    """Counts and sizes of the deleted and remaining data files in one superseded directory."""

    folder: str
    files_freed: int
    bytes_freed: int
    files_left: int
    bytes_left: int


def reclaim_space(catalog: Catalog, owned_files: OwnFiles) -> list[ReclaimResult]:
    """Delete the superseded table versions and reports tracked in ``owned_files``.

    Call this between the run's jobs. DataFrames read from the catalog before its last commit may
    become unreadable; its SQL views remain valid. The operation is idempotent.
    """
    catalog.refresh_views()
    results = list(_delete_superseded_files(catalog, owned_files))
    for result in results:
        logger.info(
            "%s: freed %d files of %d bytes, left %d files of %d bytes", *result
        )
    return results


def build_reclaim_report(
    spark: SparkSession, results: list[ReclaimResult]
) -> DataFrame:
    """Convert the results of `reclaim_space` to a DataFrame."""
    metrics_ddl = ", ".join(f"{name} long" for name in ReclaimResult._fields[1:])
    return spark.createDataFrame(results, f"folder string, {metrics_ddl}").coalesce(1)


def get_catalog_size_bytes(catalog: Catalog) -> int:
    """Return the total size of the four tables' data files, including superseded versions."""
    version_dirs = glob(
        catalog.spark, catalog.location, f"{{{','.join(TABLE_COLUMNS)}}}/*"
    )
    return sum(sum(_data_file_sizes(catalog.spark, folder)) for folder in version_dirs)


def _delete_superseded_files(
    catalog: Catalog, owned_files: OwnFiles
) -> Iterator[ReclaimResult]:
    spark = catalog.spark
    superseded_dirs = {
        *catalog.superseded(),
        *list_superseded_outputs(spark, get_reports_dir(catalog)),
    }
    for folder in sorted({*superseded_dirs, *catalog.earlier_commits()}):
        sizes_before = _data_file_sizes(spark, folder)
        owned_files.remove_from(folder, keep_markers=folder not in superseded_dirs)
        if sizes_before:
            sizes_after = _data_file_sizes(spark, folder)
            freed = len(sizes_before) - len(sizes_after), sum(sizes_before) - sum(
                sizes_after
            )
            yield ReclaimResult(folder, *freed, len(sizes_after), sum(sizes_after))


def _data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    return [
        size for name, size in file_sizes(spark, folder).items() if not is_marker(name)
    ]
