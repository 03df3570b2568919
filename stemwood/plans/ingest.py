"""Ingest equation workbooks, producing the clean table, its CSV export and a run log.

Each run overwrites the following outputs in the output directory (`stemwood.sources.outputs`):

* ``clean_csv``: the clean table as CSV, ready for `stemwood.plans.build`;
* ``all_rows``: the clean rows and the dropped blank rows as Parquet, with source file and sheet row;
* ``run_log``: one row per workbook with its status, rejection reason, the column selected for
  level descriptions, and its counts;
* ``run_log.txt``: a human-readable summary of the input and the run log totals.

An invalid workbook never blocks the others, and missing labels are counted but never fail a run.
"""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.functions.formula_text import DEFAULT_ALIASES, DOCUMENTED_ALIASES
from stemwood.operators.cleaning import add_derived_columns, drop_blank_rows
from stemwood.operators.frames import exprs
from stemwood.operators.headers import REQUIRED_SHEETS
from stemwood.operators.inspection import WorkbookInspection
from stemwood.operators.lookups import compute_join_diagnostics
from stemwood.schemas import CLEAN_COLUMNS, RESPONSE_VARIABLE, SHEET_ROW
from stemwood.sources.files import write_text
from stemwood.sources.formats import write_clean_csv, write_parquet
from stemwood.sources.outputs import publishing, read_output, write_output
from stemwood.sources.workbooks import (
    decode_workbooks,
    extract_grid,
    extract_decode_outcomes,
    workbook_files,
)
from stemwood.workspace import cached, run_concurrently

logger = logging.getLogger(__name__)

CLEAN_CSV = "clean_csv"
_ALL_ROWS, _RUN_LOG = "all_rows", "run_log"
_MAX_DESCRIPTION_COLUMNS_SHOWN = 20
LOG_COUNTS = [
    "n_levels",
    "n_references",
    "n_joined",
    "n_missing_reference",
    "n_missing_level",
    "n_written",
]


@dataclass(frozen=True)
class IngestOptions:
    """Options for the response variable, formula alias replacement and CSV columns.

    Setting ``origin_in_csv`` appends the ``source_file`` and ``row_idx`` columns to the CSV.
    """

    response: str = RESPONSE_VARIABLE
    documented_aliases: bool = False
    origin_in_csv: bool = False

    @property
    def csv_columns(self) -> list[str]:
        return [*CLEAN_COLUMNS, *SHEET_ROW] if self.origin_in_csv else CLEAN_COLUMNS


DEFAULT_OPTIONS = IngestOptions()


class IngestResult(NamedTuple):
    """The clean rows and the run log, read back from storage."""

    rows: DataFrame
    run_log: DataFrame


def build_clean_table(
    labelled: DataFrame, options: IngestOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Clean labelled equation rows: drop blank rows, normalize formulas and parse ranges."""
    return _finalize_rows(drop_blank_rows(labelled), options)


def ingest(grid: DataFrame, options: IngestOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Return the clean table for all valid workbooks in a grid, without writing any output."""
    return build_clean_table(WorkbookInspection.of(grid).labelled_rows(), options)


def ingest_grid(
    grid: DataFrame, output_dir: str, options: IngestOptions = DEFAULT_OPTIONS
) -> IngestResult:
    """Ingest sheets that are already decoded."""
    return _write_outputs(WorkbookInspection.of(grid), grid, output_dir, options)


def ingest_workbooks(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> IngestResult:
    """Ingest xlsx files from a path or a DataFrame of files. Raises if the path does not exist."""
    with inspected(workbook_files(spark, source)) as inspection:
        return _write_outputs(inspection, source, output_dir, options)


def report_workbooks(
    spark: SparkSession, source: DataFrame | str, output_dir: str
) -> DataFrame:
    """Dry-run `ingest_workbooks`: write and return only the run log."""
    with inspected(workbook_files(spark, source)) as inspection:
        run_log = write_output(
            _build_run_log(inspection, inspection.labelled_rows()), output_dir, _RUN_LOG
        )
    _write_summary(run_log, source, output_dir)
    return run_log


def scan(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    sheets: Collection[str] | None = None,
) -> DataFrame:
    """Write and return the grid of all or selected sheets, and report ``unreadable`` files."""
    files = workbook_files(spark, source)
    decoded = write_output(decode_workbooks(files, sheets), output_dir, "decoded")
    write_output(
        extract_decode_outcomes(decoded).filter("error IS NOT NULL"),
        output_dir,
        "unreadable",
    )
    return extract_grid(decoded)


def validate(grid: DataFrame, output_dir: str) -> DataFrame:
    """Return each workbook's ``status``, and write validation errors to ``rejected``."""
    inspection = WorkbookInspection.of(grid)
    write_output(inspection.rejected(), output_dir, "rejected")
    return inspection.workbooks.select("source_file", "status")


@contextmanager
def inspected(files: DataFrame) -> Iterator[WorkbookInspection]:
    """Decode and inspect the three required sheets, caching them until the context exits."""
    with cached(decode_workbooks(files, REQUIRED_SHEETS, padded=False)) as decoded:
        yield WorkbookInspection.of(
            extract_grid(decoded), extract_decode_outcomes(decoded)
        )


def _finalize_rows(labelled: DataFrame, options: IngestOptions) -> DataFrame:
    aliases = DOCUMENTED_ALIASES if options.documented_aliases else DEFAULT_ALIASES
    enriched = add_derived_columns(labelled, options.response, aliases)
    return enriched.select(*SHEET_ROW, *CLEAN_COLUMNS)


def _write_outputs(
    inspection: WorkbookInspection,
    source: DataFrame | str,
    output_dir: str,
    options: IngestOptions,
) -> IngestResult:
    """Write the ingest outputs, replacing the previous CSV and its run log together."""
    all_rows = _finalize_rows(inspection.labelled_rows(), options)
    spark = all_rows.sparkSession
    with publishing(spark, output_dir, [_ALL_ROWS, CLEAN_CSV, _RUN_LOG]) as (
        rows_path,
        csv_path,
        log_path,
    ):
        saved_rows = write_parquet(all_rows, rows_path)
        _, run_log = run_concurrently(
            spark,
            lambda: write_clean_csv(
                drop_blank_rows(saved_rows).select(*options.csv_columns), csv_path
            ),
            lambda: write_parquet(_build_run_log(inspection, saved_rows), log_path),
        )
    saved_rows = read_output(spark, output_dir, _ALL_ROWS, saved_rows.schema)
    run_log = read_output(spark, output_dir, _RUN_LOG, run_log.schema)
    _write_summary(run_log, source, output_dir)
    return IngestResult(drop_blank_rows(saved_rows), run_log)


def _build_run_log(inspection: WorkbookInspection, labelled: DataFrame) -> DataFrame:
    reference_counts = inspection.references.groupBy("source_file").agg(
        F.expr("count(*) n_references")
    )
    count_exprs = (
        f"IF(status = 'ok', coalesce({metric}, 0), NULL) AS {metric}"
        for metric in LOG_COUNTS
    )
    return (
        inspection.workbooks.join(reference_counts, "source_file", "left")
        .join(
            compute_join_diagnostics(labelled, by=["source_file"]),
            "source_file",
            "left",
        )
        .selectExpr(
            "source_file", "status", "detail", "description_column", *count_exprs
        )
    )


def _write_summary(
    run_log: DataFrame, source: DataFrame | str, output_dir: str
) -> None:
    totals = exprs(
        "count(*) AS n_workbooks",
        *(f"sum({metric}) AS {metric}" for metric in LOG_COUNTS),
    )
    lines = [
        f"Ingest of {datetime.now(UTC):%Y-%m-%d %H:%M:%S} UTC",
        f"Input: {source if isinstance(source, str) else 'a table; run_log names its files'}",
    ]
    for status, *counts in sorted(run_log.groupBy("status").agg(*totals).collect()):
        metrics = zip(["n_workbooks", *LOG_COUNTS], counts, strict=True)
        lines.append(
            f"{status}: " + ", ".join(f"{k}={n}" for k, n in metrics if n is not None)
        )
    column_counts = (
        run_log.filter("status = 'ok'").groupBy("description_column").count()
    )
    ranked_columns = column_counts.orderBy(F.desc("count"), "description_column")
    for column, n_workbooks in ranked_columns.take(_MAX_DESCRIPTION_COLUMNS_SHOWN):
        lines.append(
            f"Level descriptions from column {column}: n_workbooks={n_workbooks}"
        )
    summary = "\n".join(lines)
    logger.info(summary)
    write_text(run_log.sparkSession, f"{output_dir}/{_RUN_LOG}.txt", f"{summary}\n")
