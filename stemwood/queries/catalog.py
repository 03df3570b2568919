"""Queries that audit, correct, export and reorganize the current catalog."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators import catalog_audits, ranges
from stemwood.operators.frames import union_all
from stemwood.plans import curation, export, extend, layout
from stemwood.plans.build import build_catalog
from stemwood.plans.merge import merge_changes
from stemwood.plans.reclaim import (
    build_reclaim_report,
    reclaim_space,
    get_catalog_size_bytes,
)
from stemwood.queries.inputs import (
    load_applications,
    publish_catalog_copy,
    load_repartitioned_applications,
    load_staging_table,
    load_workbook_table,
)
from stemwood.schemas import (
    LOOKUP_KEYS,
    APPLICATION_ID,
    CURATED_COLUMNS,
    ORIGIN,
    ROW_COUNT_KEY,
)
from stemwood.sources.catalog import Catalog
from stemwood.sources.outputs import write_output
from stemwood.sources.ownership import OwnFiles
from stemwood.sources.tables import load_table, table_path
from stemwood.workspace import new_scratch_dir, materialize, run_concurrently

# As in `join_on`, the joins also match on a hash so that Spark can split skewed level or source keys.
_STATE_SUMMARY_SQL = """
    SELECT estado, count(*) AS n_applications,
        count(DISTINCT nombrecientifico_apg_raw) AS n_taxa,
        count(DISTINCT ecuacion_raw) AS n_formulas,
        count(described) AS n_with_level,
        count(cited) AS n_with_reference,
        (SELECT bigint(max(value)) FROM {database}.db_meta WHERE key = 'n_equation_application')
            AS recorded_rows
    FROM {database}.equation_application
    LEFT JOIN (
        SELECT DISTINCT nivel_asignacion AS described FROM {database}.assignment_level
        WHERE nivel_asignacion_desc IS NOT NULL
    ) ON nivel_asignacion = described AND hash(nivel_asignacion) = hash(described)
    LEFT JOIN (
        SELECT DISTINCT fuente_clave AS cited FROM {database}.source_reference
        WHERE fuente_referencia IS NOT NULL
    ) ON fuente_clave = cited AND hash(fuente_clave) = hash(cited)
    GROUP BY estado
"""


def merge_equation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the curators' corrections into a published copy of the catalog and return its rows."""
    catalog = publish_catalog_copy(spark, data_dir)
    merge_changes(catalog, load_table(spark, data_dir, "equation_changes"))
    return catalog.facts().select(*CURATED_COLUMNS)


def extend_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new workbook and CSV rows to a catalog copy and return all rows with their origin."""
    catalog = publish_catalog_copy(spark, data_dir)
    input_tables = load_workbook_table(spark, data_dir), load_staging_table(
        spark, data_dir
    )
    extend.extend_catalog(catalog, *input_tables, new_scratch_dir(spark, "extension"))
    return catalog.facts().select(APPLICATION_ID, *ORIGIN, *CURATED_COLUMNS[1:])


def catalog_sql_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a catalog by state through the same SQL views after publish, merge and rebuild."""
    catalog = publish_catalog_copy(spark, data_dir)
    database = f"catalog_{uuid.uuid4().hex}"
    catalog.register(database)

    def summarize_by_state(stage: str) -> DataFrame:
        state_summary = spark.sql(_STATE_SUMMARY_SQL.format(database=database))
        return materialize(state_summary.selectExpr(f"'{stage}' AS stage", "*"))

    published = summarize_by_state("published")
    merge_changes(catalog, load_table(spark, data_dir, "equation_changes"))
    merged = summarize_by_state("merged")
    _rebuild(catalog, data_dir)
    return union_all([published, merged, summarize_by_state("rebuilt")])


def reclaim_catalog_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclaim space after publish, merge and rebuild, and return row counts and sizes per stage."""
    owned_files = OwnFiles(spark)
    stage_summaries = []
    reclaimed = []

    def reclaim_and_summarize(stage: str) -> None:
        bytes_before = get_catalog_size_bytes(catalog)
        reclaimed.extend(reclaim_space(catalog, owned_files))
        summary = catalog.facts().selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS n_applications",
            "count(DISTINCT ecuacion_raw) AS n_formulas",
            f"{int(catalog.metadata()[ROW_COUNT_KEY])}L AS recorded_rows",
            f"{bytes_before}L AS bytes_before",
            f"{get_catalog_size_bytes(catalog)}L AS bytes_after",
        )
        stage_summaries.append(materialize(summary))

    with owned_files.recording():
        catalog = publish_catalog_copy(spark, data_dir)
        reclaim_and_summarize("published")
        merge_changes(catalog, load_table(spark, data_dir, "equation_changes"))
        reclaim_and_summarize("merged")
        _rebuild(catalog, data_dir)
        reclaim_and_summarize("rebuilt")
    write_output(
        build_reclaim_report(spark, reclaimed),
        new_scratch_dir(spark, "space"),
        "reclaimed",
    )
    return union_all(stage_summaries)


def _rebuild(catalog: Catalog, data_dir: str) -> None:
    files = load_staging_table(catalog.spark, data_dir)
    csv_path = table_path(data_dir, "staging_files")
    build_catalog(catalog.spark, files, catalog.location, csv_path, allow_empty=True)


def harmonize_equations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a library of distinct equations per taxon, linked to applications and publications."""
    applications = load_applications(spark, data_dir)
    taxon_names = load_table(spark, data_dir, "taxon_names")
    return curation.harmonize(
        applications, taxon_names, new_scratch_dir(spark, "library")
    )


def equation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each catalog row with its validity period."""
    applications = load_applications(spark, data_dir)
    changes = load_table(spark, data_dir, "equation_changes")
    return curation.write_equation_history(
        applications, changes, new_scratch_dir(spark, "history")
    )


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to portable CSV with the NumPy formula added, and read it back."""
    applications = load_repartitioned_applications(spark, data_dir)
    return export.export_catalog_csv(applications, new_scratch_dir(spark, "export"))


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the catalog's row count, file count and size as CSV, Snappy and ZSTD Parquet."""
    applications = load_applications(spark, data_dir)
    return export.compare_formats(applications, new_scratch_dir(spark, "formats"))


def cluster_catalog_for_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the most frequent taxon, location, source and level, each in its clustered copy."""
    applications = load_applications(spark, data_dir)
    clustered_tables, *lookup_values = run_concurrently(
        spark,
        partial(
            layout.cluster_for_lookups, applications, new_scratch_dir(spark, "lookups")
        ),
        *(
            partial(layout.most_frequent, applications, keys)
            for keys in LOOKUP_KEYS.values()
        ),
    )
    return union_all(
        layout.look_up(clustered_tables[access_path], key_values).selectExpr(
            f"'{access_path}' AS access_path",
            APPLICATION_ID,
            "clave_ecuacion",
            "ecuacion_raw",
        )
        for access_path, key_values in zip(LOOKUP_KEYS, lookup_values, strict=True)
    )


def deduplicate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated catalog and return the surviving id for each original row."""
    applications = load_applications(spark, data_dir)
    return curation.deduplicate(applications, new_scratch_dir(spark, "deduplicated"))


def equation_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equation keys that map to multiple formulas, and the dominant formula for each."""
    return catalog_audits.find_equation_key_conflicts(
        load_applications(spark, data_dir)
    )


def equation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equation keys into families connected by shared formulas."""
    return catalog_audits.find_equation_families(load_applications(spark, data_dir))


def range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of distinct formulas with overlapping diameter ranges per taxon and location."""
    return ranges.range_overlaps(load_applications(spark, data_dir))


def diameter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covered diameter intervals and the gaps between them per taxon and location."""
    return ranges.diameter_coverage(load_repartitioned_applications(spark, data_dir))


def catalog_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taxa, formulas and sources by location, unit and state, with a grand total."""
    return catalog_audits.summarize_catalog_coverage(
        load_repartitioned_applications(spark, data_dir)
    )


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source's usage in the catalog, and which keys cite the same publication."""
    return catalog_audits.summarize_source_usage(load_applications(spark, data_dir))


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every catalog column."""
    return catalog_audits.profile_table(load_applications(spark, data_dir))
