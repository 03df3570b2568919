"""Queries for inspecting the output of each ingest step on a batch of decoded sheets."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators import cleaning, inspection, keys, lookups
from stemwood.operators.frames import union_all
from stemwood.operators.inspection import WorkbookInspection
from stemwood.plans.ingest import ingest as clean_table_of
from stemwood.queries.inputs import load_sheet_grid
from stemwood.queries.workbooks import clean_levels, clean_references
from stemwood.schemas import BOUNDS, LEVEL_COLUMNS, SHEET_ROW, SOURCE_COLUMNS


def sheet_with_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of both lookup sheets with each sheet's repaired column names."""
    grid = load_sheet_grid(spark, data_dir)
    return union_all(
        lookups.sheet_with_header(grid, sheet, skip=header_row - 1)
        for sheet, header_row in lookups.HEADER_ROWS.items()
    )


def drop_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty lookup columns to search for levels and citations."""
    return lookups.drop_empty_columns(
        lookups.profile_columns(load_sheet_grid(spark, data_dir))
    )


def detect_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookup columns whose header matches a role, before one is selected per role."""
    candidates = lookups.detect_columns(drop_empty_columns(spark, data_dir))
    by_role = candidates.unpivot(
        "source_file", list(lookups.HEADER_RULES), "role", "columns"
    )
    return by_role.selectExpr("source_file", "role", "inline(columns)")


def pick_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's candidate level description columns and flag the selected one."""
    lookup_columns = lookups.locate_lookup_columns(load_sheet_grid(spark, data_dir))
    return lookup_columns.selectExpr("*", "inline(descriptions)").selectExpr(
        "source_file",
        "position",
        "text_score",
        "position <=> description_position AS picked",
    )


def check_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each workbook has a text description for at least one level."""
    return inspection.check_descriptions(clean_levels(spark, data_dir))


def map_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw cells of each equation row to ten named columns by position."""
    return cleaning.equation_cells(load_sheet_grid(spark, data_dir))


def squish_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the ten cells of each equation row."""
    return cleaning.squish_strings(map_by_position(spark, data_dir))


def project_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project equation rows to nine cleaned string columns and an integer level."""
    return cleaning.project_equations(map_by_position(spark, data_dir))


def derive_equation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the response variable and the normalized and NumPy formulas to each equation row."""
    return cleaning.derive_equation_columns(project_equations(spark, data_dir))


def attach_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's equation key and four numeric range bounds."""
    equations = cleaning.add_range_bounds(project_equations(spark, data_dir))
    return equations.select(*SHEET_ROW, "clave_ecuacion", *BOUNDS)


def flag_parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the equation rows with and without a formula in each workbook."""
    equations = cleaning.flag_parse_status(project_equations(spark, data_dir))
    return (
        equations.groupBy("source_file", "parse_status")
        .count()
        .withColumnRenamed("count", "n_rows")
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop equation rows that have neither a location nor a formula."""
    return cleaning.drop_blank_rows(project_equations(spark, data_dir))


def join_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each equation row's level to its description, including invalid workbooks."""
    levels = clean_levels(spark, data_dir)
    joined = lookups.join_levels(project_equations(spark, data_dir), levels)
    return joined.select(*SHEET_ROW, *LEVEL_COLUMNS)


def join_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each equation row's source key to its citation, including invalid workbooks."""
    references = clean_references(spark, data_dir)
    joined = lookups.join_references(project_equations(spark, data_dir), references)
    return joined.select(*SHEET_ROW, *SOURCE_COLUMNS)


def join_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing labels per valid workbook after both lookup joins."""
    joined = WorkbookInspection.of(load_sheet_grid(spark, data_dir)).labelled_rows()
    return lookups.compute_join_diagnostics(joined, by=["source_file"])


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the levels, citations and equation rows across all valid workbooks."""
    workbook_inspection = WorkbookInspection.of(load_sheet_grid(spark, data_dir))
    return keys.count_table_rows(
        {
            "levels": workbook_inspection.only_accepted(workbook_inspection.levels),
            "references": workbook_inspection.only_accepted(
                workbook_inspection.references
            ),
            "equation_rows": workbook_inspection.equation_rows(),
        }
    )


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ingest steps and return the clean table without writing its CSV or a run log."""
    return clean_table_of(load_sheet_grid(spark, data_dir))
