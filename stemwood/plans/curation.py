"""Catalog maintenance jobs: deduplication, version history and harmonization."""

from functools import partial

from pyspark.sql import DataFrame

from stemwood.operators.catalog_audits import (
    drop_duplicate_applications,
    find_duplicate_applications,
)
from stemwood.operators.changes import equation_history
from stemwood.operators.harmonization import HarmonizedCatalog
from stemwood.schemas import BOUNDS, FACT_TABLE
from stemwood.sources.formats import write_parquet
from stemwood.sources.outputs import publishing, read_output, write_output
from stemwood.workspace import releasing_intermediates, run_concurrently

LIBRARY = "equation_library"
LINKS = "equation_links"


def deduplicate(applications: DataFrame, output_dir: str) -> DataFrame:
    """Write the deduplicated catalog and ``kept_ids``, which maps every id to the retained id.

    Returns that mapping, which can be used to update foreign keys in other tables.
    """
    spark = applications.sparkSession
    with publishing(spark, output_dir, ["kept_ids", FACT_TABLE]) as (
        ids_path,
        facts_path,
    ):
        kept_ids = write_parquet(find_duplicate_applications(applications), ids_path)
        write_parquet(drop_duplicate_applications(applications, kept_ids), facts_path)
    return read_output(spark, output_dir, "kept_ids", kept_ids.schema)


def write_equation_history(
    applications: DataFrame, changes: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``equation_history``: every version of each row with its validity period."""
    history = equation_history(applications, changes).drop(*BOUNDS)
    return write_output(history, output_dir, "equation_history")


def harmonize(
    applications: DataFrame, taxon_names: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return ``equation_library``, which holds each taxon's distinct equations.

    ``equation_links`` maps every application with a formula to its library entry. Both tables are
    overwritten together, so their ids are always consistent. The catalog is not modified.
    """
    spark = applications.sparkSession
    with releasing_intermediates(spark), publishing(
        spark, output_dir, [LIBRARY, LINKS]
    ) as staging_paths:
        harmonized = HarmonizedCatalog.of(applications, taxon_names)
        outputs = zip(
            (harmonized.library(), harmonized.links()), staging_paths, strict=True
        )
        run_concurrently(
            spark, *(partial(write_parquet, *output) for output in outputs)
        )
    return read_output(spark, output_dir, LIBRARY)
