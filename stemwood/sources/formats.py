"""Write catalog tables as CSV and Parquet, and read them back with their declared schemas.

All writers require a path that does not exist yet; use `stemwood.sources.outputs` to get one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stemwood.schemas import CLEAN_COLUMNS, build_schema
from stemwood.sources.files import literal_path

# RFC 4180 in UTF-8, with nulls as empty fields and whitespace preserved.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit each to roughly 100 MB.
_RECORDS_PER_CSV_FILE = 200_000

# Readers rely on the _SUCCESS marker, which some clusters turn off.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write a directory of standard, uncompressed CSV files, each with a header."""
    writer = df.write.options(maxRecordsPerFile=_RECORDS_PER_CSV_FILE, **_CSV_DIALECT)
    writer.options(**_SUCCESS_MARKER_OPTIONS).csv(path, compression="none")


def read_clean_csv(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(CLEAN_COLUMNS)
) -> DataFrame:
    """Read the output of `write_clean_csv`, failing on a header mismatch or malformed record.

    The schema is explicit, not inferred, so leading zeros and the string ``NA`` are preserved.
    For external files, use `stemwood.sources.staging.StagedFiles`.
    """
    reader = spark.read.schema(build_schema(columns)).options(**_CSV_DIALECT)
    return reader.csv(
        literal_path(path), multiLine=True, enforceSchema=False, mode="FAILFAST"
    )


def write_parquet(
    df: DataFrame, path: str, compression: str = "zstd", options: Mapping | None = None
) -> DataFrame:
    """Write Parquet with any extra writer ``options``; return a DataFrame over the new files."""
    df.write.options(**_SUCCESS_MARKER_OPTIONS, **(options or {})).parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def write_parquet_snappy(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet with Snappy compression, which is faster than Zstandard."""
    return write_parquet(df, path, "snappy")


def write_parquet_zstd(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet with Zstandard compression, which usually gives smaller files than Snappy."""
    return write_parquet(df, path, "zstd")
