"""Read spreadsheet files into a headerless grid of text cells.

A *grid* has the columns ``source_file``, ``sheet``, ``row_idx`` (1-based) and ``cells``. Zip files
are not splittable, so each file is decoded by one task; all later steps use the DataFrame API.
"""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from stemwood.sources.files import read_files, relative_to
from stemwood.sources.xlsx import DECODING_ERRORS, read_sheets, iter_dense_rows

WORKBOOK_GLOB = "*.[xX][lL][sS][xX]"

_DECODED_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("sheet", pa.string()),
        ("row_idx", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
_CELLS_PER_BATCH = 100_000


def workbook_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return ``source_file``, ``modified_at`` and ``content`` for the files in a path or table."""
    if not isinstance(source, str):
        return source
    return read_files(spark, source, WORKBOOK_GLOB).select(
        relative_to(spark, source, "path").alias("source_file"),
        "modified_at",
        "content",
    )


def decode_workbooks(
    files_df: DataFrame, sheets: Collection[str] | None = None, padded: bool = True
) -> DataFrame:
    """Decode each file once, for use by both `extract_grid` and `extract_decode_outcomes`.

    Each file produces its grid rows plus one status row with a null sheet and the error, if any.
    If ``padded`` is false, rows end at their last value, so a distant outlier cell stays cheap.
    """

    def iter_decoded_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for source_file, content in zip(
            batch["source_file"].to_pylist(), batch["content"], strict=True
        ):
            try:
                cells_by_sheet, error = (
                    read_sheets(content.as_py() or b"", sheets),
                    None,
                )
            except DECODING_ERRORS as exc:
                cells_by_sheet, error = {}, repr(exc)
            yield source_file, None, None, None, error
            for sheet, cells in cells_by_sheet.items():
                for row_idx, row in enumerate(iter_dense_rows(cells, padded), start=1):
                    yield source_file, sheet, row_idx, row, None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, n_cells = [], 0
        for row in (row for batch in batches for row in iter_decoded_rows(batch)):
            chunk.append(row)
            n_cells += 1 + len(row[3] or ())
            if n_cells >= _CELLS_PER_BATCH:
                yield pa.record_batch(
                    list(zip(*chunk, strict=True)), schema=_DECODED_SCHEMA
                )
                chunk, n_cells = [], 0
        if chunk:
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), schema=_DECODED_SCHEMA
            )

    return files_df.select("source_file", "content").mapInArrow(
        decode, from_arrow_schema(_DECODED_SCHEMA)
    )


def extract_grid(decoded_df: DataFrame) -> DataFrame:
    """Return the grid rows of all successfully decoded files."""
    return decoded_df.where("sheet IS NOT NULL").drop("error")


def extract_decode_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return one row per ``source_file`` with its decoding ``error``, or null on success."""
    return decoded_df.where("sheet IS NULL").select("source_file", "error")


def scan_workbooks(
    spark: SparkSession, source: DataFrame | str, sheets: Collection[str] | None = None
) -> DataFrame:
    """Read a path or table of xlsx files into a grid, optionally limited to the given sheets.

    Cells are trimmed; empty and error cells are null; merged cells are not filled. Each sheet is
    cropped to the bounding box of its values. Unreadable files produce no rows.
    """
    return extract_grid(decode_workbooks(workbook_files(spark, source), sheets))
