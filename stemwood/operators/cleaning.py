"""Transform raw equation sheet cells into the typed columns of the clean table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stemwood.functions.formula_text import (
    DEFAULT_ALIASES,
    Aliases,
    normalize_equation,
    rename_calls_to_numpy,
    to_numpy,
)
from stemwood.functions.numbers import lenient_cast, parse_range_bounds
from stemwood.functions.text import tidy_cell
from stemwood.schemas import (
    BOUNDS,
    EQUATIONS_SHEET,
    NUMERIC_TYPES,
    PLACE,
    REQUIRED_COLUMNS,
    RESPONSE_VARIABLE,
    SHEET_COLUMNS,
    SHEET_ROW,
)

EQUATION_HEADER_ROWS = 2

LACKS_FORMULA = "coalesce(ecuacion_raw, '') = ''"
IS_BLANK_ROW = f"(coalesce({', '.join(PLACE)}) IS NULL AND {LACKS_FORMULA})"


def map_by_position(
    df: DataFrame, names: Sequence[str] = tuple(SHEET_COLUMNS)
) -> DataFrame:
    """Map each sheet row's cells to named columns by position, ignoring headers and extra cells."""
    return df.selectExpr(
        *SHEET_ROW, *(f"get(cells, {i}) AS {name}" for i, name in enumerate(names))
    )


def equation_cells(grid: DataFrame) -> DataFrame:
    """Return the data rows of all equation sheets as ten raw string columns."""
    data_rows = grid.filter(
        f"sheet = '{EQUATIONS_SHEET}' AND row_idx > {EQUATION_HEADER_ROWS}"
    )
    return map_by_position(data_rows)


def squish_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Normalize whitespace in ``columns`` and convert blank values to null.

    Defaults to all string columns except ``source_file``.
    """
    if columns is None:
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        columns = [name for name in string_cols if name != "source_file"]
    return df.withColumns({name: tidy_cell(name) for name in columns})


def coerce_types(
    df: DataFrame, columns: Sequence[str] = ("nivel_asignacion", *BOUNDS)
) -> DataFrame:
    """Cast string columns to their declared numeric types; non-numeric values become null."""
    return df.withColumns(
        {name: lenient_cast(name, NUMERIC_TYPES[name]) for name in columns}
    )


def project_equations(df: DataFrame) -> DataFrame:
    """Clean the nine string columns of an equation row and cast its assignment level to integer."""
    string_cols = [name for name in SHEET_COLUMNS if name not in NUMERIC_TYPES]
    return coerce_types(squish_strings(df, string_cols), ["nivel_asignacion"])


def flag_parse_status(df: DataFrame) -> DataFrame:
    """Add ``parse_status``, which only checks that a formula is present, and null ``parse_notes``."""
    return df.withColumns(
        {
            "parse_status": F.expr(f"IF({LACKS_FORMULA}, 'missing_equation', 'ok')"),
            "parse_notes": F.expr("string(NULL)"),
        }
    )


def derive_equation_columns(
    df: DataFrame, response: str = RESPONSE_VARIABLE, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Add the response variable and the normalized and NumPy forms of each formula."""
    derived_cols = {
        "response_variable": F.lit(response),
        "ecuacion_normalizada": normalize_equation("ecuacion_raw", aliases),
    }
    numpy_formula = rename_calls_to_numpy("ecuacion_normalizada")
    return df.withColumns(derived_cols).withColumn("ecuacion_numpy", numpy_formula)


def fill_numpy_formula(df: DataFrame) -> DataFrame:
    """Derive ``ecuacion_numpy`` where it is null, or for all rows if the column is missing."""
    existing_cols = ["ecuacion_numpy"] if "ecuacion_numpy" in df.columns else []
    return df.withColumn(
        "ecuacion_numpy", F.coalesce(*existing_cols, to_numpy("ecuacion_normalizada"))
    )


def add_range_bounds(df: DataFrame) -> DataFrame:
    """Parse the diameter and height ranges into four numeric bounds, keeping the raw columns."""
    bounds = (
        *parse_range_bounds("dbh_range_cm_raw"),
        *parse_range_bounds("height_range_m_raw"),
    )
    return df.withColumns(dict(zip(BOUNDS, bounds, strict=True)))


def add_derived_columns(
    df: DataFrame, response: str = RESPONSE_VARIABLE, aliases: Aliases = DEFAULT_ALIASES
) -> DataFrame:
    """Add all columns of the clean table that are derived from the ten cleaned input columns."""
    return flag_parse_status(
        add_range_bounds(derive_equation_columns(df, response, aliases))
    )


def clean_equation_rows(grid: DataFrame) -> DataFrame:
    """Return the data rows of all equation sheets as ten cleaned, typed columns."""
    return project_equations(equation_cells(grid))


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows with neither a place nor a formula, regardless of their other columns."""
    return df.filter(f"NOT {IS_BLANK_ROW}")


def require_columns(
    df: DataFrame, expected: Sequence[str] = tuple(REQUIRED_COLUMNS)
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing columns (case-sensitive)."""
    missing = [name for name in expected if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    return df


def project_fact(
    df: DataFrame, columns: Sequence[str] = tuple(REQUIRED_COLUMNS)
) -> DataFrame:
    """Select the fact table columns in schema order."""
    return require_columns(df, columns).select(*columns)
