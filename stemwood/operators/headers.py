"""Header parsing for manually edited sheets with two-row merged, blank or duplicate headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.text import tidy_cell
from stemwood.operators.cleaning import EQUATION_HEADER_ROWS
from stemwood.operators.frames import exprs
from stemwood.schemas import (
    EQUATIONS_SHEET,
    LEVELS_SHEET,
    REFERENCES_SHEET,
    SHEET_COLUMNS,
)

REQUIRED_SHEETS = (EQUATIONS_SHEET, LEVELS_SHEET, REFERENCES_SHEET)

# Header row number for each of the ten equation columns. The two range columns use row 2 because
# row 1 contains only their merged group title.
HEADER_ROW_OF_COLUMN = (1, 1, 1, 1, 1, 1, 1, 1, 2, 2)


def unique_column_name_sql(header: str, position: str, occurrences: str) -> str:
    """Build SQL for a column name, appending ``...position`` to blank or duplicate headers."""
    suffixed_name = f"concat(coalesce({header}, ''), '...', {position})"
    return f"IF({header} IS NOT NULL AND {occurrences} = 1, {header}, {suffixed_name})"


def summarize_workbook_structure(grid: DataFrame) -> DataFrame:
    """Return each workbook's ``missing_sheets`` and equation sheet ``headers`` and ``has_data``.

    ``headers`` extends to the last non-empty column and has at least ten entries. Columns after
    the tenth get a null header, so a sheet with extra columns fails validation.
    """
    expected_width = len(SHEET_COLUMNS)
    is_equation_sheet = f"sheet = '{EQUATIONS_SHEET}'"
    extra_cells = f"slice(cells, {expected_width + 1}, size(cells))"
    last_nonblank = rf"array_max(transform({extra_cells}, (c, i) -> IF(c RLIKE r'(?U)\S', i + 1, 0)))"
    missing_sheets_sql = ", ".join(
        f"IF(bool_or(sheet = '{s}'), NULL, '{s}')" for s in REQUIRED_SHEETS
    )
    structure_df = grid.groupBy("source_file").agg(
        *exprs(
            f"array_compact(array({missing_sheets_sql})) AS missing_sheets",
            f"bool_or({is_equation_sheet} AND row_idx > {EQUATION_HEADER_ROWS}) AS has_data",
            f"max(IF({is_equation_sheet} AND size(cells) > {expected_width}, {last_nonblank}, 0)) AS n_surplus",
            f"max(IF({is_equation_sheet} AND row_idx = 1, cells, NULL)) AS row_1",
            f"max(IF({is_equation_sheet} AND row_idx = 2, cells, NULL)) AS row_2",
        )
    )
    header_cells = ", ".join(
        f"get(row_{row}, {i})" for i, row in enumerate(HEADER_ROW_OF_COLUMN)
    )
    headers = F.expr(
        f"concat(array({header_cells}), array_repeat(string(NULL), n_surplus))"
    )
    return structure_df.withColumn("headers", F.transform(headers, tidy_cell)).select(
        "source_file", "missing_sheets", "headers", "has_data"
    )


def reconstruct_headers(grid: DataFrame) -> DataFrame:
    """Return one row per equation sheet column, with its header and target column name."""
    structure_df = summarize_workbook_structure(
        grid.filter(f"sheet = '{EQUATIONS_SHEET}'")
    )
    return structure_df.selectExpr(
        "source_file",
        "has_data AND forall(headers, header -> header IS NOT NULL) AS usable",
        "posexplode(headers) AS (i, header)",
    ).selectExpr(
        "source_file",
        "i + 1 AS position",
        "header",
        f"get(array{tuple(SHEET_COLUMNS)}, i) AS column_name",
        "usable",
    )
