"""Workbook layout validation, run before data extraction."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.text import folder_of, looks_numeric
from stemwood.operators.cleaning import clean_equation_rows
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.headers import summarize_workbook_structure
from stemwood.operators.lookups import (
    clean_levels,
    clean_references,
    join_levels,
    join_references,
    locate_lookup_columns,
    extract_lookup_entries,
)
from stemwood.workspace import checkpoint, materialize, run_concurrently


def _candidate_columns_sql(role: str) -> str:
    """Build SQL that lists the position and header of each candidate column for a role."""
    candidates_sql = f"array_join(transform({role}, c -> c.position || ' (' || c.header || ')'), ', ')"
    return f"'{role}: ' || IF(size({role}) > 0, 'columns ' || {candidates_sql}, 'no such header')"


_HEADERLESS_POSITIONS_SQL = (
    "array_compact(transform(headers, (header, i) -> IF(header IS NULL, i + 1, NULL)))"
)

# (status, failure condition, error message for the curator), in order of precedence.
_VALIDATION_RULES = (
    ("missing_sheet", "size(missing_sheets) > 0", "array_join(missing_sheets, ', ')"),
    ("level_column", "level_position IS NULL", _candidate_columns_sql("levels")),
    (
        "description_column",
        "description_position IS NULL",
        _candidate_columns_sql("descriptions"),
    ),
    (
        "numeric_descriptions",
        "has_text IS NOT TRUE",
        "'no level is described in words in column ' || description_position",
    ),
    (
        "reference_columns",
        "source_position IS NULL OR reference_position IS NULL",
        f"{_candidate_columns_sql('sources')} || '; ' || {_candidate_columns_sql('citations')}",
    ),
    ("too_few_rows", "NOT has_data", "'nothing follows the header rows 1 and 2'"),
    (
        "bad_headers",
        "exists(headers, header -> header IS NULL)",
        f"'no header for columns ' || array_join({_HEADERLESS_POSITIONS_SQL}, ', ')",
    ),
)


def check_descriptions(levels: DataFrame) -> DataFrame:
    """Return ``n_levels`` and ``has_text`` (whether any description is non-numeric) per workbook.

    If ``has_text`` is false, the wrong column was detected as the description column.
    """
    return (
        levels.withColumn("is_numeric", looks_numeric("nivel_asignacion_desc"))
        .groupBy("source_file")
        .agg(*exprs("count(*) AS n_levels", "count_if(NOT is_numeric) > 0 AS has_text"))
    )


def _resolve_workbook_status(
    summary_df: DataFrame, decode_results: DataFrame | None
) -> DataFrame:
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition, _ in _VALIDATION_RULES
    )
    detail_cases = " ".join(
        f"WHEN {condition} THEN {detail}" for _, condition, detail in _VALIDATION_RULES
    )
    header = (
        "get(filter(descriptions, c -> c.position = description_position), 0).header"
    )
    status_df = summary_df.selectExpr(
        "source_file",
        f"CASE {status_cases} ELSE 'ok' END AS status",
        f"CASE {detail_cases} END AS detail",
        f"description_position || ' (' || {header} || ')' AS description_column",
        "n_levels",
    )
    if decode_results is None:
        return status_df
    return decode_results.join(status_df, "source_file", "left").selectExpr(
        "source_file",
        "coalesce(status, nvl2(error, 'unreadable', 'missing_sheet')) AS status",
        "nvl2(status, detail, coalesce(error, 'no required sheet has a value')) AS detail",
        "description_column",
        "n_levels",
    )


@dataclass(frozen=True)
class WorkbookInspection:
    """A grid and the materialized validation results for its workbooks.

    ``workbooks`` has one row per workbook: its ``status`` (``ok`` or the first failed validation
    rule), a ``detail`` message identifying the invalid headers or columns, the position and header
    of its ``description_column``, and its ``n_levels``.
    ``levels`` and ``references`` are the lookup tables for all workbooks, including rejected ones.
    """

    grid: DataFrame
    workbooks: DataFrame
    levels: DataFrame
    references: DataFrame

    @classmethod
    def of(cls, grid: DataFrame, decode_results: DataFrame | None = None) -> Self:
        """Validate each workbook in the grid independently.

        Pass ``decode_results`` to also report files that produced no rows as unreadable or empty.
        """

        def read_lookups() -> tuple[DataFrame, DataFrame]:
            lookup_columns = checkpoint(locate_lookup_columns(grid))
            return lookup_columns, materialize(
                extract_lookup_entries(grid, lookup_columns)
            )

        (lookup_columns, entries), structure_df = run_concurrently(
            grid.sparkSession,
            read_lookups,
            lambda: checkpoint(summarize_workbook_structure(grid)),
        )
        levels = clean_levels(entries)
        summary_df = structure_df.join(lookup_columns, "source_file", "left").join(
            check_descriptions(levels), "source_file", "left"
        )
        workbooks = materialize(_resolve_workbook_status(summary_df, decode_results))
        return cls(grid, workbooks, levels, clean_references(entries))

    def rejected(self) -> DataFrame:
        """Return the workbooks that failed validation, with their ``status`` and ``detail``."""
        return self.workbooks.filter("status <> 'ok'").select(
            "source_file", "status", "detail"
        )

    def only_accepted(self, df: DataFrame) -> DataFrame:
        """Filter out rows of ``df`` whose ``source_file`` failed validation."""
        return join_on(
            df, self.rejected().select("source_file"), ["source_file"], "left_anti"
        )

    def current_editions(self, files: DataFrame) -> DataFrame:
        """Return the latest accepted workbook (``modified_at``, ``source_file``) per ``folder``."""
        by_folder = self.only_accepted(files).groupBy(
            folder_of("source_file").alias("folder")
        )
        latest_df = by_folder.agg(
            F.expr("max(struct(modified_at, source_file)) AS edition")
        )
        return latest_df.select("folder", "edition.*")

    def equation_rows(self) -> DataFrame:
        """Return the cleaned equation rows from accepted workbooks."""
        return self.only_accepted(clean_equation_rows(self.grid))

    def labelled_rows(self) -> DataFrame:
        """Return `equation_rows` joined to both lookup tables, retaining blank rows."""
        return join_references(
            join_levels(self.equation_rows(), self.levels), self.references
        )
