"""Data quality reports for curators on workbook issues that do not fail ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.numbers import lenient_cast
from stemwood.functions.text import folder_of, null_tokens
from stemwood.operators.cleaning import (
    IS_BLANK_ROW,
    add_range_bounds,
    clean_equation_rows,
    equation_cells,
    project_equations,
    squish_strings,
)
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.inspection import WorkbookInspection
from stemwood.operators.keys import (
    find_foreign_key_violations,
    find_primary_key_violations,
)
from stemwood.operators.lookups import (
    clean_levels,
    clean_references,
    extract_lookup_entries,
)
from stemwood.operators.ordering import OrderedGroups
from stemwood.schemas import PLACE_AND_TAXON, SHEET_COLUMNS, SHEET_ROW
from stemwood.workspace import checkpoint, materialize

_LOOKUP_KEY = ["source_file", "lookup", "key_value"]


def _get_lookup_keys(levels: DataFrame, references: DataFrame) -> DataFrame:
    return levels.selectExpr(
        "source_file",
        "'levels' AS lookup",
        "string(nivel_asignacion) AS key_value",
        "nivel_asignacion_desc AS label",
    ).union(
        references.selectExpr(
            "source_file", "'references'", "fuente_clave", "fuente_referencia"
        )
    )


def _get_referenced_keys(equation_rows: DataFrame) -> DataFrame:
    stack_args = "'levels', string(nivel_asignacion), 'references', fuente_clave"
    return equation_rows.selectExpr(
        *SHEET_ROW, f"stack(2, {stack_args}) AS (lookup, key_value)"
    )


def find_duplicate_lookup_keys(grid: DataFrame) -> DataFrame:
    """Find duplicate keys in lookup sheets and count the equation rows they fan out in a join."""
    entries = checkpoint(extract_lookup_entries(grid))
    lookup_keys = _get_lookup_keys(clean_levels(entries), clean_references(entries))
    duplicates = find_primary_key_violations(
        lookup_keys, _LOOKUP_KEY, F.expr("count(DISTINCT struct(label)) AS n_labels")
    )
    usage_counts = (
        _get_referenced_keys(clean_equation_rows(grid)).groupBy(*_LOOKUP_KEY).count()
    )
    return duplicates.join(usage_counts, _LOOKUP_KEY, "left").selectExpr(
        *_LOOKUP_KEY,
        "n_rows AS n_entries",
        "n_labels",
        "coalesce(count, 0) AS n_equation_rows",
    )


def find_missing_lookup_keys(grid: DataFrame) -> DataFrame:
    """Find levels and source keys used in a valid workbook but missing from its lookup sheets."""
    inspection = WorkbookInspection.of(grid)
    return find_foreign_key_violations(
        _get_referenced_keys(inspection.equation_rows()),
        _get_lookup_keys(inspection.levels, inspection.references),
        _LOOKUP_KEY,
        F.expr("min(row_idx) AS first_row_idx"),
    )


def find_lost_values(grid: DataFrame) -> DataFrame:
    """Find cells and rows whose content is silently dropped or truncated by lenient ingestion."""
    cells = add_range_bounds(squish_strings(equation_cells(grid))).withColumns(
        {
            "number": lenient_cast("nivel_asignacion", "double"),
            "diameters": null_tokens("dbh_range_cm_raw"),
            "heights": null_tokens("height_range_m_raw"),
        }
    )
    level = "try_cast(number AS int)"
    checks = {
        "level_unparsed": (f"{level} IS NULL", "nivel_asignacion"),
        "level_truncated": (f"{level} <> number", "nivel_asignacion"),
        "dbh_unparsed": ("dbh_min_cm IS NULL OR dbh_max_cm IS NULL", "diameters"),
        "height_unparsed": ("alt_min_m IS NULL OR alt_max_m IS NULL", "heights"),
        "row_dropped": (IS_BLANK_ROW, f"coalesce({', '.join(SHEET_COLUMNS)})"),
    }
    stack_args = ", ".join(
        f"'{name}', IF({cond}, {text}, NULL)" for name, (cond, text) in checks.items()
    )
    return cells.selectExpr(
        *SHEET_ROW, f"stack({len(checks)}, {stack_args}) AS (problem, cell_text)"
    ).filter("cell_text IS NOT NULL")


def diff_editions(grid: DataFrame) -> DataFrame:
    """Find the places and taxa whose rows differ between consecutive valid workbook editions.

    Files in the same folder are treated as editions, ordered by file name. Each row is counted once
    in the comparison with the previous edition and once in the comparison with the next.
    """
    editions = (
        WorkbookInspection.of(grid)
        .workbooks.filter("status = 'ok'")
        .select("source_file")
    )
    editions_with_folder = editions.withColumn("folder", folder_of("source_file"))
    comparisons = materialize(
        OrderedGroups.of(editions_with_folder, ["folder"], ["source_file"])
        .running(before={"previous_file": ("max", "source_file")})
        .rows.filter("previous_file IS NOT NULL")
        .selectExpr(
            "source_file AS later_file",
            "previous_file",
            "stack(2, previous_file, false, source_file, true) AS (source_file, is_later)",
        )
    )
    group_keys = ["later_file", "previous_file", *PLACE_AND_TAXON]
    rows = project_equations(
        join_on(equation_cells(grid), comparisons, ["source_file"])
    )
    non_blank_filter = f"FILTER (WHERE NOT {IS_BLANK_ROW})"
    return (
        rows.groupBy("later_file", "previous_file", *SHEET_COLUMNS)
        .agg(
            *exprs(
                f"count_if(NOT is_later) {non_blank_filter} AS n_before",
                f"count_if(is_later) {non_blank_filter} AS n_after",
            )
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "sum(n_before) AS n_before",
                "sum(n_after) AS n_after",
                "bool_or(n_before <> n_after) AS differs",
            )
        )
        .filter("differs")
        .selectExpr(
            "later_file AS source_file",
            *group_keys[1:],
            """CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
               ELSE 'changed' END AS difference""",
            "n_before",
            "n_after",
        )
    )
