"""Sheet names, column lists and data types.

The Spanish column names are preserved because downstream consumers of the catalog depend on them.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Sheet names in an equation workbook.
EQUATIONS_SHEET = "Ecuaciones_asignadas"
LEVELS_SHEET = "NivelesdeAsignación"
REFERENCES_SHEET = "Referencias"
NOTES_SHEET = "Notas_técnicas"

# Every equation estimates total stem volume over bark, in cubic metres.
RESPONSE_VARIABLE = "VRTAcc_m3"

APPLICATION_ID = "equation_application_id"
CATALOG_TAXON = "nombrecientifico_apg_raw"

# Location columns: state, forest management unit and ecoregion.
PLACE = ["estado", "clave_umafor", "cveecon4"]
PLACE_AND_TAXON = [*PLACE, CATALOG_TAXON]
BOUNDS = ["dbh_min_cm", "dbh_max_cm", "alt_min_m", "alt_max_m"]
LEVEL_COLUMNS = ["nivel_asignacion", "nivel_asignacion_desc"]
SOURCE_COLUMNS = ["fuente_clave", "fuente_referencia"]

# Keys that identify a source row in a workbook sheet or a staged CSV file.
SHEET_ROW = ["source_file", "row_idx"]
CSV_RECORD = ["csv_path", "record_no"]

# Lineage columns: a row originates from the ``catalog`` itself or from an xlsx or CSV row.
ORIGIN = ["origin", "origin_file", "origin_row"]

# Columns A to J of the equation sheet.
SHEET_COLUMNS = [
    *PLACE_AND_TAXON,
    "nivel_asignacion",
    "clave_ecuacion",
    "ecuacion_raw",
    "fuente_clave",
    "dbh_range_cm_raw",
    "height_range_m_raw",
]

# Columns of the clean table, in the order used by the staged CSV and the Parquet exports.
CLEAN_COLUMNS = [
    *SHEET_COLUMNS,
    "response_variable",
    "ecuacion_normalizada",
    "ecuacion_numpy",
    *BOUNDS,
    "parse_status",
    "parse_notes",
    "nivel_asignacion_desc",
    "fuente_referencia",
]

# Columns required in a staged CSV file, in fact table order.
REQUIRED_COLUMNS = [
    *PLACE_AND_TAXON,
    *LEVEL_COLUMNS,
    "clave_ecuacion",
    *SOURCE_COLUMNS,
    "ecuacion_raw",
    "ecuacion_normalizada",
    "dbh_range_cm_raw",
    "dbh_min_cm",
    "dbh_max_cm",
    "height_range_m_raw",
    "alt_min_m",
    "alt_max_m",
    "response_variable",
    "parse_status",
    "parse_notes",
]

FACT_COLUMNS = [APPLICATION_ID, *REQUIRED_COLUMNS, "ecuacion_numpy"]

# Catalog columns set by a curator's correction.
CURATED_COLUMNS = [
    APPLICATION_ID,
    *SHEET_COLUMNS,
    "ecuacion_normalizada",
    *BOUNDS,
    "parse_status",
]

# The tables of a published catalog; each dimension has a key and a label.
FACT_TABLE = "equation_application"
DIMENSIONS = {"assignment_level": LEVEL_COLUMNS, "source_reference": SOURCE_COLUMNS}
META_TABLE = "db_meta"
PRIMARY_KEYS = {
    FACT_TABLE: APPLICATION_ID,
    **{table: key for table, (key, _) in DIMENSIONS.items()},
    META_TABLE: "key",
}

# Metadata key for the fact table's row count.
ROW_COUNT_KEY = "n_equation_application"

# Key columns for each type of equation lookup.
LOOKUP_KEYS = {
    "taxon": [CATALOG_TAXON],
    "place": PLACE,
    "source": ["fuente_clave"],
    "level": ["nivel_asignacion"],
}

# Columns not listed here are strings, including all-digit codes.
NUMERIC_TYPES: dict[str, DataType] = {
    APPLICATION_ID: LongType(),
    "row_idx": LongType(),
    "record_no": LongType(),
    "origin_row": LongType(),
    "last_change_id": LongType(),
    "nivel_asignacion": IntegerType(),
    **{bound: DoubleType() for bound in BOUNDS},
}


def build_schema(columns: Iterable[str]) -> StructType:
    """Build the schema for a catalog table with the given columns."""
    return StructType(
        [StructField(name, NUMERIC_TYPES.get(name, StringType())) for name in columns]
    )
