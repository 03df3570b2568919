"""Fit and cross-validate log-log volume equations per taxon."""

from pyspark.sql import DataFrame

from stemwood.models.least_squares import (
    intercept,
    mean_squared_error_sql,
    moment_aggregates,
    pooled_moment_aggregates,
    slope,
    regression_slopes_sql,
)
from stemwood.operators.frames import exprs
from stemwood.operators.measurements import usable_samples
from stemwood.schemas import BOUNDS
from stemwood.workspace import checkpoint

# Diameter and height are treated as collinear at or above this squared correlation.
MAX_R_SQUARED = 0.9999


def log_transform_samples(felled_trees: DataFrame) -> DataFrame:
    """Return the usable samples with log diameter ``d``, log height ``h`` and log volume ``v``."""
    return usable_samples(felled_trees).selectExpr(
        "*", "ln(diam) AS d", "ln(alt) AS h", "ln(measured_volume_m3) AS v"
    )


def fit_log_equations(felled_trees: DataFrame, min_samples: int = 10) -> DataFrame:
    """Fit ``ln(volume) = intercept + coef_b ln(diam) + coef_c ln(alt)`` per taxon by least squares.

    Each fit includes its samples' diameter and height ranges and a catalog-compatible formula.
    """
    coef_b, coef_c = regression_slopes_sql("d", "h", "v", MAX_R_SQUARED)
    bound_aggs = ("min(diam)", "max(diam)", "min(alt)", "max(alt)")
    bounds = (f"{agg} AS {name}" for agg, name in zip(bound_aggs, BOUNDS, strict=True))
    formula_sql = "'Exp(' || intercept || ' + ' || coef_b || '*Ln(Diam) + ' || coef_c || '*Ln(Alt))'"
    return (
        log_transform_samples(felled_trees.filter("taxon IS NOT NULL"))
        .groupBy("taxon")
        .agg(*moment_aggregates("d", "h", "v"), *exprs(*bounds))
        .selectExpr("*", f"{coef_b} AS coef_b", f"{coef_c} AS coef_c")
        .filter(f"n >= {min_samples} AND coef_b IS NOT NULL")
        .selectExpr("*", f"{intercept('v', d='coef_b', h='coef_c')} AS intercept")
        .selectExpr(
            "taxon",
            "n AS n_samples",
            "intercept",
            "coef_b",
            "coef_c",
            f"sqrt({mean_squared_error_sql('v', 'intercept', d='coef_b', h='coef_c')}) AS rmse_log",
            *BOUNDS,
            f"replace({formula_sql}, '+ -', '- ') AS ecuacion_raw",
        )
    )


def compare_model_forms(
    felled_trees: DataFrame, min_samples: int = 30, n_folds: int = 5
) -> DataFrame:
    """Cross-validate three model forms per taxon: diameter only, d^2 * h, and diameter and height.

    Per-fold moments are computed in one pass. All fits and held-out errors are derived from them.
    """
    variables = ("d", "h", "d2h", "v")
    fold_moments = checkpoint(
        log_transform_samples(felled_trees.filter("taxon IS NOT NULL"))
        .selectExpr("*", "2 * d + h AS d2h", f"pmod(sample_id, {n_folds}) AS fold")
        .groupBy("taxon", "fold")
        .agg(*moment_aggregates(*variables))
    )
    eligible_taxa = (
        fold_moments.groupBy("taxon")
        .agg(*pooled_moment_aggregates(*variables))
        .filter(
            f"n >= {min_samples} AND {regression_slopes_sql('d', 'h', 'v', MAX_R_SQUARED)[0]} IS NOT NULL"
        )
    )
    # Diameter and height exponents for each model form, in tie-breaking order.
    forms = {
        "diameter": (slope("d", "v"), "0D"),
        "combined": (f"2 * {slope('d2h', 'v')}", slope("d2h", "v")),
        "full": regression_slopes_sql("d", "h", "v"),
    }
    stack_args = ", ".join(f"'{form}', {b}, {c}" for form, (b, c) in forms.items())
    fits = (
        fold_moments.selectExpr(
            "*", f"explode(sequence(0L, {n_folds - 1})) AS held_out"
        )
        .filter("fold <> held_out")
        .groupBy("taxon", *exprs("held_out AS fold"))
        .agg(*pooled_moment_aggregates(*variables))
        .selectExpr("*", f"stack({len(forms)}, {stack_args}) AS (form, b, c)")
        .selectExpr(
            "taxon", "fold", "form", f"{intercept('v', d='b', h='c')} AS a", "b", "c"
        )
    )
    rank_window = "PARTITION BY taxon ORDER BY cv_rmse_log NULLS LAST, form_no"
    return (
        fold_moments.join(eligible_taxa.select("taxon"), "taxon", "left_semi")
        .selectExpr("*", f"posexplode(array{tuple(forms)}) AS (form_no, form)")
        .join(fits, ["taxon", "fold", "form"], "left")
        .selectExpr(
            "*", f"n * {mean_squared_error_sql('v', 'a', d='b', h='c')} AS squares"
        )
        .groupBy("taxon", "form_no", "form")
        .agg(
            *exprs(
                "sum(n) AS n_samples",
                "IF(every(squares IS NOT NULL), sqrt(sum(squares) / sum(n)), NULL) AS cv_rmse_log",
            )
        )
        .selectExpr(
            "* EXCEPT (form_no)",
            f"cv_rmse_log IS NOT NULL AND row_number() OVER ({rank_window}) = 1 AS best",
        )
    )
