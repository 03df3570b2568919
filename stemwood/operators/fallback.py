"""Fall back to an equation from a wider area for trees with none at their own location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.frames import hint_shuffle_hash, exprs, join_on
from stemwood.operators.measurements import locate, join_tree_locations
from stemwood.operators.volumes import IS_CANDIDATE, SITE_KEY, CompiledEquations
from stemwood.schemas import APPLICATION_ID

# Fallback scopes, nearest first, and the location columns that must match in addition to taxon.
SCOPES = {
    "unit": ["estado", "clave_umafor"],
    "ecoregion": ["cveecon4"],
    "state": ["estado"],
    "anywhere": [],
}


def _explode_scopes(sites: DataFrame) -> DataFrame:
    """Explode to one row per scope with no null codes, adding ``distance`` and ``area``."""
    areas_sql = ", ".join(f"array({', '.join(columns)})" for columns in SCOPES.values())
    return sites.selectExpr(
        "*", f"posexplode(array({areas_sql})) AS (distance, area)"
    ).filter("forall(area, code -> code IS NOT NULL)")


def apply_fallback_equations(
    measurements: DataFrame, plots: DataFrame, applications: DataFrame
) -> DataFrame:
    """Estimate each missing tree volume from the nearest ``scope`` that has an equation.

    The fallback equation depends only on location and taxon, so it is looked up once per pair.
    """
    equations = CompiledEquations.distinct(applications).checkpointed()
    computable = equations.rows.filter("status = 'ok'")
    scope_keys = ["taxon", "distance", "area"]
    scope_equations = (
        _explode_scopes(computable)
        .groupBy(*scope_keys)
        .agg(F.min(APPLICATION_ID).alias("lender"))
    )
    sites = locate(measurements.select("plot_id", "taxon").distinct(), plots).select(
        *SITE_KEY
    )
    site_fallbacks = (
        join_on(_explode_scopes(sites.distinct()), scope_equations, scope_keys)
        .groupBy(*SITE_KEY)
        .agg(
            *exprs(
                "min(distance) AS distance",
                f"min_by(lender, distance) AS {APPLICATION_ID}",
            )
        )
    )
    fallback_formulas = join_on(
        site_fallbacks, computable.select(APPLICATION_ID, "formula"), [APPLICATION_ID]
    )
    unmatched_trees = equations.unserved(join_tree_locations(measurements, plots))
    joined = join_on(
        unmatched_trees,
        hint_shuffle_hash(fallback_formulas),
        SITE_KEY,
        "left",
        nulls_match=True,
    )
    return equations.evaluator.with_volume(joined).selectExpr(
        "measurement_id",
        f"coalesce(get(array{tuple(SCOPES)}, distance), 'none') AS scope",
        APPLICATION_ID,
        f"IF({IS_CANDIDATE}, volume_m3, NULL) AS volume_m3",
    )
