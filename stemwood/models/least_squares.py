"""SQL builders for least squares with one or two predictors, using group means and covariances.

Spark merges these moments from partial aggregates, so a group of any size is fitted in one pass.
Variables must be passed in the same order as they were passed to `moment_aggregates`.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column

from stemwood.operators.frames import exprs

# Log-scale differences below this threshold are treated as floating-point error.
_EPSILON = 1e-12


def moment_aggregates(*variables: str) -> list[Column]:
    """Return aggregates for ``n`` and each ``mean_x``, ``min_x``, ``max_x`` and ``cov_x_y``."""
    pairs = combinations_with_replacement(variables, 2)
    return exprs(
        "count(*) AS n",
        *(
            f"{stat}({x}) AS {stat}_{x}"
            for x in variables
            for stat in ("mean", "min", "max")
        ),
        *(f"covar_pop({x}, {y}) AS cov_{x}_{y}" for x, y in pairs),
    )


def pooled_moment_aggregates(*variables: str) -> list[Column]:
    """Return aggregates that merge rows of `moment_aggregates` into pooled moments."""
    pooled_means = {x: f"(sum(n * mean_{x}) / sum(n))" for x in variables}
    return exprs(
        "sum(n) AS n",
        *(f"{pooled_means[x]} AS mean_{x}" for x in variables),
        *(
            f"{stat}({stat}_{x}) AS {stat}_{x}"
            for x in variables
            for stat in ("min", "max")
        ),
        *(
            f"sum(n * (cov_{x}_{y} + mean_{x} * mean_{y})) / sum(n) - {pooled_means[x]} * {pooled_means[y]}"
            f" AS cov_{x}_{y}"
            for x, y in combinations_with_replacement(variables, 2)
        ),
    )


def slope(x: str, y: str) -> str:
    """Return SQL for the regression slope of ``y`` on ``x``, which is null if ``x`` is constant."""
    return f"IF({_has_variance_sql(x)}, try_divide(cov_{x}_{y}, cov_{x}_{x}), NULL)"


def regression_slopes_sql(
    x: str, z: str, y: str, max_r_squared: float = 1 - 1e-10
) -> tuple[str, str]:
    """Return SQL for slopes of ``y`` on ``x`` and ``z``; null if collinear or either is constant."""
    xx, zz, xz, xy, zy = (
        f"cov_{a}_{b}" for a, b in ((x, x), (z, z), (x, z), (x, y), (z, y))
    )
    is_full_rank = f"{_has_variance_sql(x)} AND {_has_variance_sql(z)} AND {xz} * {xz} < {max_r_squared}D * {xx} * {zz}"
    determinant = f"IF({is_full_rank}, {xx} * {zz} - {xz} * {xz}, NULL)"
    return (
        f"try_divide({zz} * {xy} - {xz} * {zy}, {determinant})",
        f"try_divide({xx} * {zy} - {xz} * {xy}, {determinant})",
    )


def intercept(y: str, **slopes: str) -> str:
    """Return SQL for the regression intercept, given slopes keyed by predictor."""
    return " - ".join(
        [f"mean_{y}", *(f"{coef} * mean_{x}" for x, coef in slopes.items())]
    )


def mean_squared_error_sql(y: str, intercept_sql: str, **slopes: str) -> str:
    """Return SQL that computes the mean squared error of any linear model of ``y`` from moments."""
    weights = {**{x: f"(-{coef})" for x, coef in slopes.items()}, y: "1"}
    residual_variance = " + ".join(
        f"{1 if a == b else 2} * {weights[a]} * {weights[b]} * cov_{a}_{b}"
        for a, b in combinations_with_replacement(weights, 2)
    )
    return f"(greatest({residual_variance}, 0) + pow({intercept(y, **slopes)} - {intercept_sql}, 2))"


def _has_variance_sql(x: str) -> str:
    return f"max_{x} - min_{x} > {_EPSILON}"
