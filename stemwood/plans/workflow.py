"""Resumable end-to-end workflow: ingest, build and export."""

import json
import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators.ordering import assign_ids
from stemwood.plans.build import publish_catalog
from stemwood.plans.export import EXPORT_RESULTS, export_parquet
from stemwood.plans.ingest import (
    CLEAN_CSV,
    DEFAULT_OPTIONS,
    IngestOptions,
    ingest_workbooks,
)
from stemwood.schemas import SHEET_ROW
from stemwood.sources.catalog import Catalog
from stemwood.sources.files import exists, read_text, write_text
from stemwood.sources.formats import read_clean_csv
from stemwood.sources.outputs import get_output_path, has_outputs
from stemwood.sources.workbooks import workbook_files

logger = logging.getLogger(__name__)

# Duplicate lookup keys fan a sheet row out into rows that differ only in their labels.
_ID_ORDER = [*SHEET_ROW, "nivel_asignacion_desc", "fuente_referencia"]


def run_workflow(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    options: IngestOptions = DEFAULT_OPTIONS,
    allow_empty: bool = False,
) -> Catalog:
    """Process workbooks, writing to the ``ingest``, ``catalog`` and ``export`` subdirectories.

    ``progress.json`` records the completed stages, the input fingerprint and the options. A rerun
    with the same files and options skips those stages unless their outputs are missing. Any other
    run starts from the beginning.
    """
    files = workbook_files(spark, source)
    options = replace(options, origin_in_csv=True)
    catalog = Catalog(spark, f"{output_dir}/catalog")

    def get_csv_path() -> str:
        return get_output_path(spark, f"{output_dir}/ingest", CLEAN_CSV)

    def read_staged_csv() -> DataFrame:
        return read_clean_csv(spark, get_csv_path(), options.csv_columns)

    def run_build() -> None:
        applications = assign_ids(read_staged_csv(), _ID_ORDER)
        publish_catalog(applications, catalog, get_csv_path(), allow_empty=allow_empty)

    stages = {
        "ingest": lambda: ingest_workbooks(
            spark, source, f"{output_dir}/ingest", options
        ),
        "build": run_build,
        "export": lambda: export_parquet(
            read_staged_csv(), f"{output_dir}/export", catalog=catalog
        ),
    }
    output_exists = {
        "ingest": lambda: has_outputs(spark, f"{output_dir}/ingest", [CLEAN_CSV]),
        "build": catalog.exists,
        "export": lambda: has_outputs(spark, f"{output_dir}/export", EXPORT_RESULTS),
    }
    progress_file = f"{output_dir}/progress.json"
    delivery = {"files": _compute_fingerprint(files), **asdict(options)}
    recorded_stages = _read_completed_stages(spark, progress_file, delivery)
    completed_stages = [name for name in recorded_stages if output_exists[name]()]

    def record_progress() -> None:
        write_text(
            spark,
            progress_file,
            json.dumps({"delivery": delivery, "finished": completed_stages}),
        )

    record_progress()
    for name, run_stage in stages.items():
        if name in completed_stages:
            logger.info("Stage %s is already finished", name)
            continue
        run_stage()
        completed_stages.append(name)
        record_progress()
    return catalog


def _compute_fingerprint(files: DataFrame) -> str:
    """Hash file metadata to detect added, removed or modified files without reading contents."""
    return files.selectExpr(
        "concat_ws('-', count(*), hex(bit_xor(xxhash64(source_file, modified_at))))"
    ).first()[0]


def _read_completed_stages(
    spark: SparkSession, progress_file: str, delivery: dict
) -> list[str]:
    if not exists(spark, progress_file):
        return []
    try:
        progress = json.loads(read_text(spark, progress_file))
    except json.JSONDecodeError:
        logger.warning("%s was cut off; starting from the beginning", progress_file)
        return []
    return progress["finished"] if progress["delivery"] == delivery else []
