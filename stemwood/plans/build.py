"""Build and publish a catalog from staged CSV files.

All checks run before the old catalog is replaced. Results are written to the catalog's ``reports``
folder: ``file_checks`` per file, ``quarantine`` for rejected input, and ``key_violations``.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators.cleaning import fill_numpy_formula, project_fact
from stemwood.operators.dimensions import build_published_dimensions
from stemwood.operators.integrity import audit_keys
from stemwood.operators.ordering import assign_ids
from stemwood.schemas import CSV_RECORD, FACT_COLUMNS, FACT_TABLE, META_TABLE
from stemwood.sources.catalog import Catalog, build_metadata
from stemwood.sources.outputs import write_output
from stemwood.sources.staging import StagedFiles
from stemwood.workspace import cached, run_concurrently


def get_reports_dir(catalog: Catalog) -> str:
    """Return the reports directory used by jobs that write to the catalog."""
    return f"{catalog.location}/reports"


def _load_and_report(
    staged: StagedFiles,
    store_records: Callable[[DataFrame], DataFrame],
    reports_dir: str,
) -> DataFrame:
    """Store the records and write both reports, caching the lines so files are split only once."""
    with cached(staged.lines):
        records, *_ = run_concurrently(
            staged.lines.sparkSession,
            lambda: store_records(staged.records()),
            lambda: write_output(staged.checks(), reports_dir, "file_checks"),
            lambda: write_output(staged.quarantine(), reports_dir, "quarantine"),
        )
    return records


def load_records(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Write the typed ``records`` of staged files and both file reports, and return the records."""
    store_records = partial(write_output, output_dir=output_dir, name="records")
    return _load_and_report(StagedFiles.of(spark, source), store_records, output_dir)


def build_catalog_tables(applications: DataFrame) -> dict[str, DataFrame]:
    """Build the fact table and both dimensions from applications that already have ids."""
    facts = project_fact(fill_numpy_formula(applications), FACT_COLUMNS)
    return {FACT_TABLE: facts, **build_published_dimensions(applications)}


def publish_catalog(
    applications: DataFrame,
    catalog: Catalog,
    csv_path: str,
    built_at: datetime | None = None,
    allow_empty: bool = False,
) -> None:
    """Audit the keys of applications with ids, then overwrite the catalog with those applications.

    A key with multiple labels is reported and keeps them all. Empty input is rejected unless
    ``allow_empty`` is set, so that a bad batch cannot empty a catalog.
    """
    if not allow_empty and applications.isEmpty():
        raise ValueError(
            f"No record of {csv_path} can be loaded; the catalog stays as it is"
        )
    tables = build_catalog_tables(applications)
    violations = audit_keys(
        {**tables, META_TABLE: build_metadata(applications, csv_path)}
    )
    run_concurrently(
        catalog.spark,
        catalog.create,
        lambda: write_output(violations, get_reports_dir(catalog), "key_violations"),
    )
    catalog.publish(tables, csv_path, built_at)


def build_catalog(
    spark: SparkSession,
    source: DataFrame | str,
    location: str,
    csv_path: str | None = None,
    built_at: datetime | None = None,
    allow_empty: bool = False,
) -> Catalog:
    """Overwrite the catalog at ``location`` with records from a CSV path or a DataFrame of files.

    Ids are assigned in order of file name and record number. For a DataFrame, ``csv_path`` gives
    the source path.
    """
    catalog = Catalog(spark, location)
    add_ids = partial(assign_ids, order_by=CSV_RECORD)
    applications = _load_and_report(
        StagedFiles.of(spark, source), add_ids, get_reports_dir(catalog)
    )
    source_path = source if isinstance(source, str) else csv_path
    publish_catalog(applications, catalog, source_path, built_at, allow_empty)
    return catalog
