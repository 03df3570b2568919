"""Queries for inspecting each cell-level transformation on a batch of decoded sheets.

Each query returns the distinct input strings (``value``), their frequency (``n_cells``) and the
result of the transformation, which is much less to review than the full set of rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.functions import formula_text, numbers, text
from stemwood.operators.cleaning import equation_cells
from stemwood.schemas import CATALOG_TAXON, SHEET_COLUMNS
from stemwood.sources.tables import load_table

_RANGES = ("dbh_range_cm_raw", "height_range_m_raw")


def _count_cell_values(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        equation_cells(load_table(spark, data_dir, "sheet_rows"))
        .select(F.explode(F.array(*columns)).alias("value"))
        .groupBy("value")
        .agg(F.expr("count(*) AS n_cells"))
    )


def squish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse and trim whitespace in all cell values."""
    return _count_cell_values(spark, data_dir, *SHEET_COLUMNS).withColumn(
        "squished", text.squish("value")
    )


def canonical_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase state and taxon names and normalize their whitespace."""
    names = _count_cell_values(spark, data_dir, "estado", CATALOG_TAXON)
    return names.withColumn("canonical", text.canonical_text("value"))


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value placeholders in the range columns with null."""
    ranges = _count_cell_values(spark, data_dir, *_RANGES)
    return ranges.withColumn("meaningful", text.null_tokens(text.squish("value")))


def parse_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse range strings into ``min`` and ``max`` bounds."""
    ranges = _count_cell_values(spark, data_dir, *_RANGES).withColumn(
        "bounds", numbers.parse_range("value")
    )
    return ranges.select("value", "n_cells", "bounds.*")


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast assignment level values to both double and int."""
    casts = {
        f"as_{dtype}": numbers.lenient_cast("value", dtype)
        for dtype in ("double", "int")
    }
    return _count_cell_values(spark, data_dir, "nivel_asignacion").withColumns(casts)


def looks_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag codes that look numeric, which a spreadsheet would reformat."""
    codes = _count_cell_values(
        spark, data_dir, "clave_umafor", "cveecon4", "nivel_asignacion"
    )
    return codes.withColumn("is_numeric", text.looks_numeric(text.squish("value")))


def normalize_equation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw formulas to their canonical form."""
    formulas = _count_cell_values(spark, data_dir, "ecuacion_raw")
    return formulas.withColumn(
        "ecuacion_normalizada", formula_text.normalize_equation("value")
    )


def to_numpy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized and NumPy forms of each raw formula."""
    normalized = normalize_equation(spark, data_dir)
    return normalized.withColumn(
        "ecuacion_numpy", formula_text.to_numpy("ecuacion_normalizada")
    )
