"""Parse staged CSV files whose headers and data quality vary from file to file.

Spark's CSV reader applies one column order to all files, cannot number records, and cannot
distinguish missing fields from empty ones. Records and fields are therefore parsed with regular
expressions, still inside the JVM, and mapped to columns using each file's own header.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.operators.cleaning import coerce_types
from stemwood.operators.frames import exprs, join_on, with_columns_evaluated_once
from stemwood.operators.ordering import OrderedGroups
from stemwood.schemas import CLEAN_COLUMNS, CSV_RECORD, REQUIRED_COLUMNS
from stemwood.sources.files import (
    literal_path,
    uri_to_path_sql,
    read_files,
    relative_to,
    scan_files,
)

CSV_GLOB = "*.[cC][sS][vV]"

# Larger files are read line by line across multiple tasks.
MAX_WHOLE_FILE_BYTES = 128 << 20

# A field is quoted only if it starts with a quote that is closed later in the file.
_BYTE_ORDER_MARK = r"\x{FEFF}"
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z|\A{_BYTE_ORDER_MARK}){_FIELD}(?:,{_FIELD})*+"

# The same grammar applied to one line: whether it can close a quoted field or leaves one open.
_CLOSES_FIELD = rf'\A{_INSIDE_QUOTES}"'
_LEAVES_FIELD_OPEN = rf'\A(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+"{_INSIDE_QUOTES}\z'


@dataclass(frozen=True)
class StagedFiles:
    """Staged CSV records, split into fields but not yet cast to their column types.

    ``lines`` has one row per record and one per header, whose ``record_no`` is 0. Every row
    includes its file's header layout: ``width``, ``missing_columns`` and ``positions``.
    """

    lines: DataFrame

    @classmethod
    def from_table(cls, files: DataFrame) -> Self:
        """Parse a DataFrame of ``csv_path`` and ``content``, the full text of each file.

        Each file is split by a single task, so records are rebalanced before parsing their fields.
        """
        return cls._from_records(_split_records(files).hint("rebalance"))

    @classmethod
    def from_location(
        cls,
        spark: SparkSession,
        location: str,
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
        include_paths: Sequence[str] = (),
    ) -> Self:
        """Parse the CSV files at a directory, glob or file path, raising if it is missing.

        If given, ``include_paths`` restricts the read to those files. Files larger than
        ``max_whole_bytes`` are read line by line, which produces the same records.
        """
        input_paths = [literal_path(path) for path in include_paths] or location
        files = read_files(spark, input_paths, CSV_GLOB)
        small = files.filter(f"length <= {max_whole_bytes}")
        records = _split_records(
            small.selectExpr("path AS csv_path", "string(content) AS content")
        )
        if not files.filter(f"length > {max_whole_bytes}").isEmpty():
            lines = scan_files(
                spark, input_paths, CSV_GLOB, format="text", lineSep="\n"
            )
            large = _split_records_by_line(
                lines.filter(f"_metadata.file_size > {max_whole_bytes}")
            )
            layouts = _with_layout(
                large.filter("record_no = 0"), F.expr("coalesce(record, '')")
            )
            with_layout = join_on(
                large, layouts.drop("record_no", "record"), ["csv_path"]
            )
            records = records.unionByName(with_layout)
        relative_path = relative_to(spark, location, "csv_path")
        return cls._from_records(records.withColumn("csv_path", relative_path))

    @classmethod
    def of(cls, spark: SparkSession, source: DataFrame | str) -> Self:
        """Parse staged files from either a location or a DataFrame of file contents."""
        if isinstance(source, str):
            return cls.from_location(spark, source)
        return cls.from_table(source)

    @classmethod
    def _from_records(cls, records: DataFrame) -> Self:
        return cls(
            with_columns_evaluated_once(records, {"fields": _fields("record")}).drop(
                "record"
            )
        )

    def checks(self) -> DataFrame:
        """Report whether each file has all required columns, and count its malformed records."""
        return (
            self.lines.groupBy("csv_path", "missing_columns")
            .agg(
                *exprs(
                    "max(record_no) AS n_all",
                    "count_if(size(fields) <> width) AS n_bad",
                )
            )
            .selectExpr(
                "csv_path",
                "missing_columns IS NULL AS accepted",
                "missing_columns",
                "IF(missing_columns IS NULL, n_all, NULL) AS n_records",
                "IF(missing_columns IS NULL, n_bad, NULL) AS n_bad_records",
            )
        )

    def quarantine(self) -> DataFrame:
        """Return the headers of rejected files and the malformed records of accepted files."""
        return self.lines.filter(
            "IF(missing_columns IS NULL, size(fields) <> width, record_no = 0)"
        ).selectExpr(
            *CSV_RECORD,
            "IF(record_no = 0, 'missing_columns', 'wrong_field_count') AS reason",
            "coalesce(missing_columns, size(fields) || ' fields instead of ' || width) AS detail",
            "array_join(fields, ',') AS record",
        )

    def records(self) -> DataFrame:
        """Return the valid records of accepted files, cast to the clean table schema.

        Numbers are parsed leniently, and derived columns are not recomputed.
        """
        return coerce_types(self.texts())

    def texts(self) -> DataFrame:
        """Return `records` as uncast strings. No field value is read as null unless it is empty."""
        valid_records = self.lines.filter(
            "missing_columns IS NULL AND record_no > 0 AND size(fields) = width"
        )
        # Loop over an array: per-column codegen would exceed the JIT compiler's method size limit.
        ordered_fields = "transform(positions, position -> get(fields, position))"
        texts = (
            f"transform({ordered_fields}, field -> {_unquote_sql('field')}) AS texts"
        )
        return valid_records.selectExpr(*CSV_RECORD, texts).selectExpr(
            *CSV_RECORD,
            *(f"texts[{i}] AS {name}" for i, name in enumerate(CLEAN_COLUMNS)),
        )


def _fields(record: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1)


def _unquote_sql(field: str) -> str:
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN {field} LIKE '"%"' THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field} END"""


def _with_layout(files: DataFrame, header: Column | str) -> DataFrame:
    """Add layout columns parsed from the header. Missing clean columns get position -1."""
    with_names = with_columns_evaluated_once(
        files.withColumn("header", _fields(header)),
        {"names": F.expr(f"transform(header, field -> {_unquote_sql('field')})")},
    )
    missing = f"array_join(array_except(array{tuple(REQUIRED_COLUMNS)}, names), ', ')"
    position = "int(array_position(names, name)) - 1"
    return with_names.selectExpr(
        "* EXCEPT (header, names)",
        "size(names) AS width",
        f"nullif({missing}, '') AS missing_columns",
        f"transform(array{tuple(CLEAN_COLUMNS)}, name -> {position}) AS positions",
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Split whole files into numbered records with layout columns; empty files get a header row."""
    layouts = _with_layout(files, F.regexp_extract("content", _RECORD, 0))
    records = F.posexplode_outer(F.regexp_extract_all("content", F.lit(_RECORD), 0))
    return layouts.select(
        "csv_path", "width", "missing_columns", "positions", records
    ).selectExpr(
        "* EXCEPT (pos, col)", "bigint(coalesce(pos, 0)) AS record_no", "col AS record"
    )


def _split_records_by_line(scan: DataFrame) -> DataFrame:
    """Assemble numbered records from the lines of files that are too large for one task.

    Each line is parsed twice: as if it started outside quotes, and inside. If both parses end in
    the same quote state, the line resets the state to that value; otherwise it preserves or toggles
    it. A line's starting state is therefore that of the last reset, with any later toggles applied.
    """
    lines = scan.select(
        F.expr(f"{uri_to_path_sql('_metadata.file_path')} AS csv_path"),
        *exprs(
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "value AS line",
        ),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").rlike(_CLOSES_FIELD).alias("closes"),
        F.col("value").rlike(_LEAVES_FIELD_OPEN).alias("opens"),
        F.concat(F.lit('"'), "value").rlike(_LEAVES_FIELD_OPEN).alias("stays_open"),
    )
    reset_state = "struct(block, line_no, int(opens) + n_flips AS state)"
    in_quotes = "((ifnull(settled.state, 0) + n_flips) % 2 = 1 AND greatest(closes, closed_later))"
    # The scan strips the byte order mark. A carriage return at EOF is not a line terminator.
    is_unterminated = (
        "closed_later IS NULL AND file_size - n_bytes - octet_length(line) IN (0, 3)"
    )
    is_start = (
        rf"(NOT {in_quotes} AND line <> '' AND (line <> '\r' OR {is_unterminated}))"
    )
    numbered = (
        OrderedGroups.of(lines, ["csv_path"], ["block", "line_no"])
        .running(
            before={
                "n_flips": ("sum", "int(opens AND NOT stays_open)"),
                "n_bytes": ("sum", "octet_length(line) + 1"),
            },
            after={"closed_later": ("max", "closes")},
        )
        .checkpointed()
        .running(
            before={"settled": ("max", f"IF(opens = stays_open, {reset_state}, NULL)")}
        )
        .running(before={"starts_before": ("sum", f"int({is_start})")})
    )
    raw_line = rf"line || IF({is_unterminated}, '', '\n') AS line"
    parts = f"collect_list(struct(block, line_no, {raw_line})) FILTER (WHERE {is_start} OR {in_quotes})"
    record = F.expr(f"array_join(sort_array({parts}).line, '')")
    return numbered.rows.groupBy(
        "csv_path",
        F.expr(f"greatest(starts_before + int({is_start}) - 1, 0) AS record_no"),
    ).agg(F.nullif(F.regexp_replace(record, r"\r?\n\z", ""), F.lit("")).alias("record"))
