"""Audit the integrity of a stored catalog before use, regardless of what wrote it."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators.integrity import audit_tables
from stemwood.schemas import APPLICATION_ID, FACT_TABLE, REQUIRED_COLUMNS
from stemwood.sources.catalog import TABLE_COLUMNS, Catalog
from stemwood.sources.files import glob, literal_path
from stemwood.sources.outputs import write_output

_REQUIRED_COLUMNS_BY_TABLE = {
    **TABLE_COLUMNS,
    FACT_TABLE: [APPLICATION_ID, *REQUIRED_COLUMNS],
}


def load_catalog_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Load the four catalog tables, or raise ValueError listing every missing table and column.

    The location holds a `Catalog`, or Parquet tables named ``<table>`` or ``<table>.parquet``.
    """
    catalog = Catalog(spark, location)
    is_versioned = catalog.exists()
    tables, errors = {}, []
    for name, required in _REQUIRED_COLUMNS_BY_TABLE.items():
        paths = (
            catalog.folders([name])
            if is_versioned
            else _find_parquet_table(spark, location, name)
        )
        if not paths:
            errors.append(f"table {name} is missing")
            continue
        dfs = [spark.read.parquet(literal_path(path)) for path in paths]
        if missing := [
            column for column in required if any(column not in df.columns for df in dfs)
        ]:
            errors.append(f"table {name} lacks {', '.join(missing)}")
        tables[name] = catalog.table(name) if is_versioned else dfs[0]
    if errors:
        raise ValueError(
            f"The catalog at {location} cannot be audited: {'; '.join(errors)}"
        )
    return tables


def audit_catalog(spark: SparkSession, location: str, output_dir: str) -> DataFrame:
    """Audit a catalog's keys, derived columns and row count; write and return the ``findings``.

    The catalog is not modified. See `stemwood.operators.integrity` for the violation types.
    """
    return write_output(
        audit_tables(load_catalog_tables(spark, location)), output_dir, "findings"
    )


def _find_parquet_table(spark: SparkSession, location: str, name: str) -> list[str]:
    paths = glob(spark, location, f"{name}{{,.parquet}}")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return [path for path in paths if not reader.load(literal_path(path)).isEmpty()][:1]
