"""Column detection, extraction and joins for the two lookup sheets of a workbook.

Column positions vary, so they are detected per workbook from header keywords and a score of how
text-like the values are. Detection gathers only per-column statistics, never a workbook's rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.functions.numbers import lenient_cast
from stemwood.functions.text import looks_numeric, tidy_cell
from stemwood.operators.cleaning import IS_BLANK_ROW
from stemwood.operators.frames import (
    exprs,
    join_on,
    filter_not_null,
    with_columns_evaluated_once,
)
from stemwood.operators.headers import unique_column_name_sql
from stemwood.schemas import (
    LEVEL_COLUMNS,
    LEVELS_SHEET,
    REFERENCES_SHEET,
    SHEET_ROW,
    SOURCE_COLUMNS,
)


class HeaderRule(NamedTuple):
    """Matches the columns of a sheet whose lowercased header contains all the keywords."""

    sheet: str
    words: Sequence[str]


# The header row of each lookup sheet; the levels sheet has a title above it.
HEADER_ROWS = {LEVELS_SHEET: 2, REFERENCES_SHEET: 1}

# Header keywords that identify the role of a lookup column.
HEADER_RULES = {
    "assignment_levels": HeaderRule(LEVELS_SHEET, ("nivel", "asign")),
    "levels": HeaderRule(LEVELS_SHEET, ("nivel",)),
    "descriptions": HeaderRule(LEVELS_SHEET, ("descrip",)),
    "sources": HeaderRule(REFERENCES_SHEET, ("fuente",)),
    "citations": HeaderRule(REFERENCES_SHEET, ("refer",)),
}

# Subtracted from the length of each numeric value when computing a column's text score.
NUMERIC_PENALTY = 100

_IS_KEPT = f"(n_values > 0 OR sheet <> '{LEVELS_SHEET}')"


def profile_columns(
    grid: DataFrame, header_rows: Mapping[str, int] = HEADER_ROWS
) -> DataFrame:
    """Compute ``header``, ``n_values`` and ``text_score`` for each non-empty lookup column."""
    header_row_map = F.create_map(
        *(F.lit(item) for pair in header_rows.items() for item in pair)
    )
    cells = (
        grid.filter(F.col("sheet").isin(*header_rows))
        .withColumn("header_row", F.try_element_at(header_row_map, "sheet"))
        .filter("row_idx >= header_row")
        .selectExpr(
            "source_file", "sheet", "row_idx > header_row is_data", "posexplode(cells)"
        )
    )
    score = f"length(value) - {NUMERIC_PENALTY} * int(is_numeric)"
    return (
        with_columns_evaluated_once(cells, {"value": tidy_cell("col")})
        .filter("value IS NOT NULL")
        .withColumn("is_numeric", looks_numeric("value"))
        .groupBy("source_file", "sheet", F.expr("pos + 1 AS position"))
        .agg(
            *exprs(
                "max(IF(is_data, NULL, value)) AS header",
                "count_if(is_data) AS n_values",
                f"avg(IF(is_data, {score}, NULL)) AS text_score",
            )
        )
    )


def drop_empty_columns(profiles: DataFrame) -> DataFrame:
    """Drop levels sheet columns that have no values, even if they have a header."""
    return profiles.filter(_IS_KEPT)


def name_columns(profiles: DataFrame) -> DataFrame:
    """Fill gaps in `profile_columns` output with blank columns; add unique names and ``kept``."""
    sheet_partition = "PARTITION BY source_file, sheet"
    gap_filled_df = profiles.selectExpr(
        "*",
        f"lag(position, 1, 0) OVER ({sheet_partition} ORDER BY position) AS previous",
        f"count(*) OVER ({sheet_partition}, header) AS occurrences",
    ).selectExpr("*", "explode(sequence(previous + 1, position)) AS at")
    return gap_filled_df.selectExpr(
        "source_file",
        "sheet",
        "at AS position",
        "IF(at = position, header, NULL) AS header",
        "IF(at = position, n_values, 0) AS n_values",
        "IF(at = position, text_score, NULL) AS text_score",
        "occurrences",
    ).selectExpr(
        "source_file",
        "sheet",
        "position",
        "header",
        f"{unique_column_name_sql('header', 'position', 'occurrences')} AS column_name",
        "n_values",
        f"{_IS_KEPT} AS kept",
        "text_score",
    )


def sheet_with_header(grid: DataFrame, sheet: str, skip: int = 0) -> DataFrame:
    """Return a sheet's data rows, each with its workbook's unique column names in ``headers``.

    The header is the first row after the ``skip`` title rows. ``headers`` covers every column up
    to the last one with a header or a value.
    """
    headers = (
        name_columns(profile_columns(grid, {sheet: skip + 1}))
        .groupBy("source_file")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, column_name))).column_name headers"
            )
        )
    )
    data_rows = grid.filter(F.col("sheet") == sheet).filter(f"row_idx > {skip + 1}")
    joined_df = join_on(data_rows, headers, ["source_file"], "left")
    return joined_df.withColumn("headers", F.coalesce("headers", F.array()))


def detect_columns(
    profiles: DataFrame, rules: Mapping[str, HeaderRule] = HEADER_RULES
) -> DataFrame:
    """Return an array of matching columns, sorted by position, for each workbook and rule."""
    candidate = F.struct("position", "header", "text_score")

    def collect_matches(rule: HeaderRule) -> Column:
        is_match = F.equal_null("sheet", F.lit(rule.sheet))
        for keyword in rule.words:
            is_match &= F.contains(F.lower("header"), F.lit(keyword))
        return F.sort_array(F.collect_list(F.when(is_match, candidate)))

    return profiles.groupBy("source_file").agg(
        *(collect_matches(rule).alias(role) for role, rule in rules.items())
    )


def pick_text_column(candidates: str, excluded_position: str) -> Column:
    """Return the position of the `detect_columns` candidate with the highest text score.

    Ties go to the leftmost column. ``excluded_position`` is skipped; if null, the result is null.
    """
    eligible = f"filter({candidates}, c -> c.position <> {excluded_position})"
    sort_keys = (
        f"transform({eligible}, c -> struct(c.text_score, -c.position AS leftmost))"
    )
    return F.expr(f"-array_max({sort_keys}).leftmost")


def locate_lookup_columns(grid: DataFrame) -> DataFrame:
    """Return the `detect_columns` candidates and the four column positions (null if unresolved)."""

    def unique_position_sql(role: str) -> str:
        return f"IF(size({role}) = 1, {role}[0].position, NULL)"

    return (
        detect_columns(drop_empty_columns(profile_columns(grid)))
        .selectExpr(
            "*",
            f"coalesce({unique_position_sql('assignment_levels')}, {unique_position_sql('levels')}) AS level_position",
            f"{unique_position_sql('sources')} AS source_position",
            f"{unique_position_sql('citations')} AS reference_position",
        )
        .withColumn(
            "description_position", pick_text_column("descriptions", "level_position")
        )
    )


def detect_lookup_columns(grid: DataFrame) -> DataFrame:
    """Return the level, description, source key and citation column positions per workbook."""
    positions = [
        "level_position",
        "description_position",
        "source_position",
        "reference_position",
    ]
    lookup_columns = locate_lookup_columns(grid).select("source_file", *positions)
    return (
        grid.select("source_file")
        .distinct()
        .join(lookup_columns, "source_file", "left")
    )


def extract_lookup_entries(
    grid: DataFrame, lookup_columns: DataFrame | None = None
) -> DataFrame:
    """Extract cleaned ``key`` and ``label`` values from each lookup sheet that has both columns.

    Pass the result of `locate_lookup_columns` as ``lookup_columns`` to avoid recomputing it.
    """
    lookup_columns = (
        locate_lookup_columns(grid) if lookup_columns is None else lookup_columns
    )
    layouts_sql = f"""stack(2,
        '{LEVELS_SHEET}', {HEADER_ROWS[LEVELS_SHEET]}, level_position, description_position,
        '{REFERENCES_SHEET}', {HEADER_ROWS[REFERENCES_SHEET]}, source_position, reference_position
    ) AS (sheet, header_row, key_at, label_at)"""
    data_rows = join_on(
        grid.filter(f"sheet IN {tuple(HEADER_ROWS)}"),
        filter_not_null(
            lookup_columns.selectExpr("source_file", layouts_sql), "key_at", "label_at"
        ),
        ["source_file", "sheet"],
        condition="row_idx > header_row",
    )
    cells = {
        name: tidy_cell(F.expr(f"get(cells, {name}_at - 1)"))
        for name in ("key", "label")
    }
    return with_columns_evaluated_once(data_rows, cells).select(
        *SHEET_ROW, "sheet", *cells
    )


def clean_levels(entries: DataFrame) -> DataFrame:
    """Return assignment levels from `extract_lookup_entries`; drop footers, keep duplicates."""
    levels = with_columns_evaluated_once(
        entries.filter(f"sheet = '{LEVELS_SHEET}'"),
        {"level": lenient_cast("key", "int")},
    )
    return levels.filter("level IS NOT NULL").selectExpr(
        *SHEET_ROW, "level AS nivel_asignacion", "label AS nivel_asignacion_desc"
    )


def clean_references(entries: DataFrame) -> DataFrame:
    """Return citations from `extract_lookup_entries`; drop blank keys, keep duplicates."""
    return entries.filter(
        f"sheet = '{REFERENCES_SHEET}' AND key IS NOT NULL"
    ).selectExpr(*SHEET_ROW, "key AS fuente_clave", "label AS fuente_referencia")


def join_levels(df: DataFrame, levels: DataFrame) -> DataFrame:
    """Left join level descriptions within each workbook. Duplicate levels cause row fan-out."""
    labels = levels.select("source_file", *LEVEL_COLUMNS)
    return join_on(df, labels, ["source_file", "nivel_asignacion"], "left")


def join_references(df: DataFrame, references: DataFrame) -> DataFrame:
    """Left join citations within each workbook. Duplicate source keys cause row fan-out."""
    labels = references.select("source_file", *SOURCE_COLUMNS)
    return join_on(df, labels, ["source_file", "fuente_clave"], "left")


def compute_join_diagnostics(joined_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total rows, rows missing each label, and non-blank rows after both lookup joins."""
    return joined_df.groupBy(*by).agg(
        *exprs(
            "count(*) AS n_joined",
            "count_if(fuente_referencia IS NULL) AS n_missing_reference",
            "count_if(nivel_asignacion_desc IS NULL) AS n_missing_level",
            f"count_if(NOT {IS_BLANK_ROW}) AS n_written",
        )
    )
