"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.schemas import SHEET_COLUMNS
from stemwood.sources.files import size_in_bytes

TABLE_SCHEMAS = {
    "workbook_files": "source_file string, modified_at timestamp, content binary",
    "sheet_rows": "source_file string, sheet string, row_idx bigint, cells array<string>",
    "staging_files": "csv_path string, modified_at timestamp, content string",
    "equation_application": """
        equation_application_id bigint, estado string, clave_umafor string, cveecon4 string,
        nombrecientifico_apg_raw string, nivel_asignacion int, clave_ecuacion string,
        fuente_clave string, ecuacion_raw string, ecuacion_normalizada string,
        dbh_range_cm_raw string, dbh_min_cm double, dbh_max_cm double,
        height_range_m_raw string, alt_min_m double, alt_max_m double,
        response_variable string, parse_status string, parse_notes string,
        nivel_asignacion_desc string, fuente_referencia string""",
    "equation_changes": """
        change_id bigint, equation_application_id bigint, change_kind string,
        changed_at timestamp, received_at timestamp, """
    + ", ".join(f"{name} string" for name in SHEET_COLUMNS),
    "plots": """
        plot_id bigint, estado string, clave_umafor string, cveecon4 string,
        area_ha double, elevation_m int""",
    "tree_measurements": """
        measurement_id bigint, tree_id bigint, plot_id bigint, taxon string, diam double,
        alt double, measured_at timestamp, received_at timestamp, remarks string""",
    "felled_trees": """
        sample_id bigint, plot_id bigint, taxon string, diam double, alt double,
        measured_volume_m3 double, felled_at timestamp""",
    "taxon_names": "taxon string, replaced_by string, familia string",
    "technical_notes": "note_id bigint, source_file string, body string",
}

# Approximate minimum split size for a Spark file scan.
_BYTES_PER_SCAN_TASK = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from any path with the declared schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table from a data directory.

    Set ``spread`` before expensive per-row work. Tables too small to give every core a scan task
    are then repartitioned across all cores; larger tables are never shuffled.
    """
    path = table_path(data_dir, name)
    table = read_table(spark, path, name)
    cores = spark.sparkContext.defaultParallelism
    if spread and size_in_bytes(spark, path) < cores * _BYTES_PER_SCAN_TASK:
        return table.repartition(cores)
    return table
