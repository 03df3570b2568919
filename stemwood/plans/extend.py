"""Incrementally load new applications from incoming files into a published catalog.

The output directory contains ``run_log`` (one row per input file), ``quarantine`` (the CSV records
that were not loaded), both Parquet copies of the fact table, and ``sizes`` (their sizes compared
with the catalog's).
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.text import tidy_cell
from stemwood.operators.cleaning import fill_numpy_formula
from stemwood.operators.frames import join_on
from stemwood.operators.inspection import WorkbookInspection
from stemwood.operators.ordering import assign_ids
from stemwood.plans.export import export_parquet
from stemwood.plans.ingest import (
    DEFAULT_OPTIONS,
    IngestOptions,
    build_clean_table,
    inspected,
)
from stemwood.schemas import (
    APPLICATION_ID,
    CLEAN_COLUMNS,
    CSV_RECORD,
    DIMENSIONS,
    FACT_TABLE,
    NUMERIC_TYPES,
    ORIGIN,
    SHEET_COLUMNS,
    SHEET_ROW,
)
from stemwood.sources.catalog import Catalog
from stemwood.sources.outputs import write_output
from stemwood.sources.staging import StagedFiles
from stemwood.sources.workbooks import workbook_files
from stemwood.workspace import cached, materialize, run_concurrently

logger = logging.getLogger(__name__)


def extend_catalog(
    catalog: Catalog,
    workbooks: DataFrame | str,
    csv_files: DataFrame | str,
    output_dir: str,
    options: IngestOptions = DEFAULT_OPTIONS,
    built_at: datetime | None = None,
) -> None:
    """Append new applications from the current workbook editions and the staged CSV files.

    Each input is a path or a DataFrame of files. Existing rows keep their ids, and only new rows
    are written. The catalog update is atomic and idempotent.
    """
    spark = catalog.spark
    files = workbook_files(spark, workbooks)
    staged = StagedFiles.of(spark, csv_files)
    with inspected(files) as inspection, cached(staged.lines):
        editions = inspection.current_editions(files)
        labelled = join_on(
            inspection.labelled_rows(), editions, ["source_file"], "left_semi"
        )
        incoming = _with_origin(
            build_clean_table(labelled, options), "xlsx", SHEET_ROW
        ).union(_with_origin(staged.records(), "csv", CSV_RECORD))
        new_rows, *_ = run_concurrently(
            spark,
            partial(new_applications, incoming, catalog.table(FACT_TABLE)),
            partial(
                write_output,
                _build_run_log(inspection, editions, staged),
                output_dir,
                "run_log",
            ),
            partial(write_output, staged.quarantine(), output_dir, "quarantine"),
        )
    logger.info("Adding %d applications to %s", new_rows.count(), catalog.location)
    inserts = {FACT_TABLE: fill_numpy_formula(new_rows)}
    for name, (key, label) in DIMENSIONS.items():
        labels = (
            new_rows.filter(f"{key} IS NOT NULL")
            .groupBy(key)
            .agg(F.min(label).alias(label))
        )
        inserts[name] = join_on(
            labels, catalog.table(name).select(key), [key], "left_anti"
        )
    catalog.patch(inserts, built_at=built_at)
    export_parquet(
        catalog.facts(), output_dir, [APPLICATION_ID, *ORIGIN, *CLEAN_COLUMNS], catalog
    )


def new_applications(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first occurrence of each application not in ``stored``, with the next free ids.

    Rows are deduplicated on the ten manually entered sheet columns, with whitespace normalized.
    """
    key_columns = (
        (F.col if name in NUMERIC_TYPES else tidy_cell)(name) for name in SHEET_COLUMNS
    )
    dedup_key = F.struct(*key_columns).alias("identity")
    deduped = delivered.groupBy(dedup_key).agg(
        F.min(F.struct(*ORIGIN, *CLEAN_COLUMNS)).alias("row")
    )
    new_rows = deduped.join(
        stored.select(dedup_key).distinct(), "identity", "left_anti"
    )
    (max_id,) = stored.agg(F.max(APPLICATION_ID)).first()
    with_ids = assign_ids(materialize(new_rows.select("row.*")), ORIGIN)
    return with_ids.withColumn(APPLICATION_ID, F.col(APPLICATION_ID) + (max_id or 0))


def _with_origin(
    df: DataFrame, source_type: str, lineage_columns: list[str]
) -> DataFrame:
    return df.select(F.lit(source_type), *lineage_columns, *CLEAN_COLUMNS).toDF(
        *ORIGIN, *CLEAN_COLUMNS
    )


def _build_run_log(
    inspection: WorkbookInspection, editions: DataFrame, staged: StagedFiles
) -> DataFrame:
    """Return each file's ``status`` and ``detail``, and each valid workbook's description column."""
    workbook_log = inspection.workbooks.join(
        editions, "source_file", "left"
    ).selectExpr(
        "'xlsx' AS origin",
        "source_file AS origin_file",
        "IF(status = 'ok' AND folder IS NULL, 'superseded', status) AS status",
        "detail",
        "description_column",
    )
    csv_log = staged.checks().selectExpr(
        "'csv' AS origin",
        "csv_path AS origin_file",
        "IF(accepted, 'ok', 'missing_columns') AS status",
        "coalesce(missing_columns, nullif(n_bad_records, 0) || ' bad records') AS detail",
    )
    return workbook_log.unionByName(csv_log, allowMissingColumns=True)
