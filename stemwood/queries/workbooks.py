"""Queries on equation workbooks, both raw files and decoded sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.functions import formula_text
from stemwood.functions.text import is_blank
from stemwood.operators import cleaning, headers, lookups, notes, sheet_audits
from stemwood.plans import ingest
from stemwood.plans.workflow import run_workflow
from stemwood.queries.inputs import load_sheet_grid, load_workbook_table
from stemwood.schemas import BOUNDS, FACT_TABLE, SHEET_ROW
from stemwood.workspace import new_scratch_dir


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every workbook sheet into rows of text cells and report unreadable files."""
    return ingest.scan(
        spark, load_workbook_table(spark, data_dir), new_scratch_dir(spark, "scan")
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbook files into the clean table and write its CSV and the run log."""
    files = load_workbook_table(spark, data_dir)
    return ingest.ingest_workbooks(spark, files, new_scratch_dir(spark, "ingest")).rows


def ingest_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest decoded sheets into the clean table and write its CSV and the run log."""
    return ingest.ingest_grid(
        load_sheet_grid(spark, data_dir), new_scratch_dir(spark, "ingest")
    ).rows


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingest status, lookup sizes and join diagnostics for each workbook file."""
    files = load_workbook_table(spark, data_dir)
    run_log = ingest.report_workbooks(spark, files, new_scratch_dir(spark, "ingest"))
    return run_log.drop("detail", "description_column")


def workbooks_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end workflow on the workbook files and return the fact table."""
    files = load_workbook_table(spark, data_dir)
    output_dir = new_scratch_dir(spark, "workflow")
    return run_workflow(spark, files, output_dir, allow_empty=True).table(FACT_TABLE)


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's first failed layout check and report the invalid headers."""
    return ingest.validate(
        load_sheet_grid(spark, data_dir), new_scratch_dir(spark, "validation")
    )


def reconstruct_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each equation sheet's two-row header and map each position to its target column."""
    return headers.reconstruct_headers(load_sheet_grid(spark, data_dir))


def lookup_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, empty flag and text score of each column in both lookup sheets."""
    return lookups.name_columns(
        lookups.profile_columns(load_sheet_grid(spark, data_dir))
    )


def detect_lookup_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the level, description, source key and citation columns in each workbook."""
    return lookups.detect_lookup_columns(load_sheet_grid(spark, data_dir))


def clean_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's cleaned assignment levels and descriptions."""
    return lookups.clean_levels(
        lookups.extract_lookup_entries(load_sheet_grid(spark, data_dir))
    )


def clean_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's cleaned source keys and citations."""
    return lookups.clean_references(
        lookups.extract_lookup_entries(load_sheet_grid(spark, data_dir))
    )


def clean_equation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equation rows as ten cleaned, typed columns and flag missing formulas."""
    equations = cleaning.clean_equation_rows(load_sheet_grid(spark, data_dir))
    return cleaning.flag_parse_status(equations).drop("parse_notes")


def parse_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each equation row's diameter and height ranges as text and numeric bounds."""
    equations = cleaning.add_range_bounds(
        cleaning.clean_equation_rows(load_sheet_grid(spark, data_dir))
    )
    return equations.select(
        *SHEET_ROW, "dbh_range_cm_raw", "height_range_m_raw", *BOUNDS
    )


def normalize_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized and NumPy forms of each equation row's formula."""
    equations = cleaning.clean_equation_rows(load_sheet_grid(spark, data_dir))
    normalized = cleaning.derive_equation_columns(equations)
    return normalized.select(*SHEET_ROW, "ecuacion_normalizada", "ecuacion_numpy")


def normalize_documented_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized and NumPy formulas with all documented predictor aliases replaced.

    ``changed`` flags formulas that differ from the default normalization.
    """
    equations = cleaning.equation_cells(load_sheet_grid(spark, data_dir)).filter(
        ~is_blank("ecuacion_raw")
    )
    normalized = cleaning.derive_equation_columns(
        equations, aliases=formula_text.DOCUMENTED_ALIASES
    )
    changed = F.col("ecuacion_normalizada") != formula_text.normalize_equation(
        "ecuacion_raw"
    )
    return normalized.select(
        *SHEET_ROW, "ecuacion_normalizada", "ecuacion_numpy", changed.alias("changed")
    )


def lookup_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in lookup sheets, which silently fan out equation rows in joins."""
    return sheet_audits.find_duplicate_lookup_keys(load_sheet_grid(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels and source keys used by equation rows but missing from the workbook's lookups."""
    return sheet_audits.find_missing_lookup_keys(load_sheet_grid(spark, data_dir))


def lost_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell values and rows that the lenient ingest silently drops."""
    return sheet_audits.find_lost_values(load_sheet_grid(spark, data_dir))


def workbook_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and taxa whose equations changed between consecutive workbook editions."""
    return sheet_audits.diff_editions(load_sheet_grid(spark, data_dir))


def extract_equations_from_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract candidate catalog formulas from technical notes, with taxon, source and stance."""
    return notes.extract_note_equations(load_sheet_grid(spark, data_dir))
