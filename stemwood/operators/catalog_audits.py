"""Audits and summaries of a catalog of equation applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.text import fold_citation, is_blank
from stemwood.operators.evaluation import with_formula_status
from stemwood.operators.frames import exprs, join_on, filter_not_null
from stemwood.operators.graphs import connected_components
from stemwood.schemas import APPLICATION_ID, CATALOG_TAXON, PLACE
from stemwood.workspace import checkpoint

_KEY_AND_FORMULA = ["clave_ecuacion", "ecuacion_normalizada"]


def find_equation_key_conflicts(applications: DataFrame) -> DataFrame:
    """Return conflicting formulas per equation key, flagging the most frequent as ``prevailing``."""
    usage_counts = (
        filter_not_null(applications, *_KEY_AND_FORMULA)
        .groupBy(*_KEY_AND_FORMULA)
        .agg(
            *exprs(
                "count(*) AS n_applications",
                "count(DISTINCT fuente_clave) AS n_sources",
            )
        )
    )
    top_formula_sql = "min(struct(-n_applications, ecuacion_normalizada)).ecuacion_normalizada AS leader"
    conflicts = (
        usage_counts.groupBy("clave_ecuacion")
        .agg(*exprs("count(*) AS n", top_formula_sql))
        .filter("n > 1")
    )
    return join_on(usage_counts, conflicts, ["clave_ecuacion"]).selectExpr(
        *usage_counts.columns, "ecuacion_normalizada = leader AS prevailing"
    )


def find_equation_families(applications: DataFrame) -> DataFrame:
    """Group equation keys into families: connected components of keys linked by shared formulas."""
    usage_counts = checkpoint(
        filter_not_null(applications, "clave_ecuacion")
        .groupBy(*_KEY_AND_FORMULA)
        .count()
    )
    # Link each formula's keys to its minimum key to connect them without generating every pair.
    min_keys = usage_counts.groupBy("ecuacion_normalizada").agg(
        F.expr("min(clave_ecuacion) AS hub")
    )
    edges = join_on(usage_counts, min_keys, ["ecuacion_normalizada"]).select(
        "clave_ecuacion", "hub"
    )
    components = connected_components(edges).withColumnRenamed("node", "clave_ecuacion")
    key_counts = usage_counts.groupBy("clave_ecuacion").agg(F.expr("sum(count) AS n"))
    members = key_counts.join(components, "clave_ecuacion", "left").selectExpr(
        "clave_ecuacion", "coalesce(root, clave_ecuacion) AS family_key", "n"
    )
    family_sizes = members.groupBy("family_key").agg(
        *exprs("count(*) AS n_keys", "sum(n) AS n_applications")
    )
    return join_on(members, family_sizes, ["family_key"]).drop("n")


def _normalized_column_exprs(df: DataFrame) -> dict[str, str]:
    """Return SQL per column so equal values serialize identically; adding 0 turns -0.0 into 0.0."""
    return {
        name: f"{name} + 0" if dtype == "double" else name for name, dtype in df.dtypes
    }


def find_duplicate_applications(applications: DataFrame) -> DataFrame:
    """Map each id to the smallest id with identical content (``kept_id``) and count ``n_copies``.

    Rows are compared by a SHA-256 digest, so long formulas and citations are never shuffled.
    """
    column_exprs = _normalized_column_exprs(applications.drop(APPLICATION_ID))
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    digests = applications.selectExpr(
        APPLICATION_ID, f"unhex(sha2(to_json(struct({struct_fields})), 256)) AS digest"
    )
    canonical_ids = digests.groupBy("digest").agg(
        *exprs(f"min({APPLICATION_ID}) AS kept_id", "count(*) AS n_copies")
    )
    return join_on(digests, canonical_ids, ["digest"], nulls_match=True).drop("digest")


def drop_duplicate_applications(
    applications: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Deduplicate applications, keeping each ``kept_id`` from `find_duplicate_applications`."""
    duplicates = id_mapping.filter(f"{APPLICATION_ID} <> kept_id")
    return applications.join(duplicates, APPLICATION_ID, "left_anti")


def summarize_catalog_coverage(applications: DataFrame) -> DataFrame:
    """Count applications, taxa, formulas and sources by place, unit and state, and overall."""
    metrics = {
        "n_applications": "count(*)",
        "n_computable": "count_if(status = 'ok')",
        "n_taxa": f"count(DISTINCT {CATALOG_TAXON})",
        "n_formulas": "count(DISTINCT ecuacion_normalizada)",
        "n_sources": "count(DISTINCT fuente_clave)",
    }
    scope_sql = (
        "array('place', 'unit', 'state', 'all')[bit_count(grouping_id())] AS scope"
    )
    rolled_up = (
        with_formula_status(applications)
        .rollup(*PLACE)
        .agg(*exprs(scope_sql, *(f"{sql} AS {name}" for name, sql in metrics.items())))
        .select("scope", *PLACE, *metrics)
    )
    if applications.select(APPLICATION_ID).isEmpty():
        zero_totals = ("all", *[None] * len(PLACE), *[0] * len(metrics))
        return applications.sparkSession.createDataFrame(
            [zero_totals], rolled_up.schema
        )
    return rolled_up


def summarize_source_usage(applications: DataFrame) -> DataFrame:
    """Return usage counts per source key and the minimum key that cites the same publication."""
    with_source = filter_not_null(applications, "fuente_clave")
    coverage = with_source.groupBy("fuente_clave").agg(
        *exprs(
            f"count(DISTINCT {CATALOG_TAXON}) AS n_taxa",
            "count(DISTINCT estado) AS n_states",
        )
    )
    top_citation_sql = "min(struct(fuente_referencia IS NULL, -count, fuente_referencia)).fuente_referencia"
    sources = checkpoint(
        with_source.groupBy("fuente_clave", "fuente_referencia")
        .count()
        .groupBy("fuente_clave")
        .agg(
            *exprs(
                f"{top_citation_sql} AS fuente_referencia",
                "sum(count) AS n_applications",
            )
        )
        .join(coverage, "fuente_clave")
        .withColumn("folded", fold_citation("fuente_referencia"))
    )
    publications = (
        sources.filter("folded <> ''")
        .groupBy("folded")
        .agg(F.expr("min(fuente_clave) first_key"))
    )
    return join_on(sources, publications, ["folded"], "left").selectExpr(
        "* EXCEPT (folded, first_key)",
        "coalesce(first_key, fuente_clave) AS publication_key",
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return null and exact distinct counts per column, plus blank count and max length for text."""
    stack_args = ", ".join(
        f"'{name}', string({sql})" for name, sql in _normalized_column_exprs(df).items()
    )
    column_stats = (
        df.selectExpr(f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .count()
        .withColumn("blank", is_blank("value"))
        .groupBy("column_name")
        .agg(
            *exprs(
                "sum(count) FILTER (WHERE value IS NULL) AS n_nulls",
                "count(value) AS n_distinct",
                "sum(count) FILTER (WHERE value IS NOT NULL AND blank) AS n_blank",
                "max(length(value)) AS max_length",
            )
        )
    )
    values_sql = ", ".join(
        f"('{name}', {dtype == 'string'})" for name, dtype in df.dtypes
    )
    column_types = df.sparkSession.sql(
        f"VALUES {values_sql} AS columns(column_name, is_text)"
    )
    return column_types.join(column_stats, "column_name", "left").selectExpr(
        "column_name",
        "coalesce(n_nulls, 0) AS n_nulls",
        "coalesce(n_distinct, 0) AS n_distinct",
        "IF(is_text, coalesce(n_blank, 0), NULL) AS n_blank",
        "IF(is_text, max_length, NULL) AS max_length",
    )
