"""Analyze the structure of catalog formulas and check that they produce plausible volumes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import all_positive, finite_or_null, within_bounds
from stemwood.functions.formula_shape import (
    LOG_SHAPES,
    POWER_SHAPE,
    extract_coefficients,
    extract_shape,
    unknown_names,
)
from stemwood.operators.evaluation import FormulaEvaluator, with_formula_status
from stemwood.operators.frames import exprs, join_on, with_columns_evaluated_once
from stemwood.schemas import APPLICATION_ID, BOUNDS

# The rows and columns of a volume table for field use.
TABLE_DIAMETERS_CM = range(10, 101, 10)
TABLE_HEIGHTS_M = range(5, 41, 5)


def check_formulas(applications: DataFrame) -> DataFrame:
    """Return each stored formula's ``status`` and, if it is computable, the predictors it uses."""
    return with_formula_status(applications).selectExpr(
        APPLICATION_ID,
        "status",
        "contains(spelling, 'diam') AS uses_diam",
        "contains(spelling, 'alt') AS uses_alt",
    )


def _extract_shapes_and_coefficients(applications: DataFrame) -> DataFrame:
    computable = with_formula_status(applications).filter("status = 'ok'")
    return with_columns_evaluated_once(
        computable, {"shape": extract_shape("spelling")}
    ).select(
        APPLICATION_ID, "shape", extract_coefficients("spelling").alias("coefficients")
    )


def extract_formula_shapes(applications: DataFrame) -> DataFrame:
    """Return each computable formula's model shape, coefficients and shape frequency."""
    shapes = _extract_shapes_and_coefficients(applications)
    frequencies = shapes.groupBy("shape").agg(F.expr("count(*) AS n_same_shape"))
    return join_on(shapes, frequencies, ["shape"])


def extract_power_model_coefficients(applications: DataFrame) -> DataFrame:
    """Extract coefficients from power and log formulas, expressed as ``a * diam^b * alt^c``."""
    negative_log_shape, positive_log_shape = LOG_SHAPES
    coefficients = (
        _extract_shapes_and_coefficients(applications)
        .filter(f"shape IN {(POWER_SHAPE, *LOG_SHAPES)}")
        .selectExpr(
            APPLICATION_ID,
            f"IF(shape = '{POWER_SHAPE}', 'power', 'log') AS form",
            f"""CASE shape WHEN '{negative_log_shape}' THEN exp(-coefficients[0])
                WHEN '{positive_log_shape}' THEN exp(coefficients[0]) ELSE coefficients[0] END AS a""",
            "coefficients[1] AS b",
            "coefficients[2] AS c",
        )
    )
    return coefficients.selectExpr(
        APPLICATION_ID, "form", *(f"{finite_or_null(n)} AS coef_{n}" for n in "abc")
    )


def distinct_formulas(applications: DataFrame, *aggregates: str) -> DataFrame:
    """Deduplicate by formula text, using the smallest application id as ``formula_id``."""
    return applications.groupBy("ecuacion_raw").agg(
        *exprs(f"min({APPLICATION_ID}) AS formula_id", *aggregates)
    )


def find_unknown_formula_names(applications: DataFrame) -> DataFrame:
    """Find identifiers that are neither predictors nor supported functions, with usage counts."""
    return (
        distinct_formulas(applications, "count(*) AS n")
        .withColumn("name", F.explode(unknown_names("ecuacion_raw")))
        .groupBy("name")
        .agg(
            *exprs(
                "sum(n) AS n_applications",
                "count(*) AS n_formulas",
                "min(formula_id) AS example_id",
            )
        )
    )


def check_formula_ranges(applications: DataFrame) -> DataFrame:
    """Assign each equation a ``verdict`` from its volumes at the four corners of its size ranges.

    A plausible equation is positive, increases with diameter and height, and stays below the
    volume of a cylinder with the tree's diameter and height.
    """
    evaluator = FormulaEvaluator.tuned_for(applications)
    bounded = applications.filter(
        f"{all_positive(*BOUNDS)} AND dbh_min_cm < dbh_max_cm AND alt_min_m < alt_max_m"
    )
    corners = {
        "small": "dbh_min_cm, alt_min_m",
        "thick": "dbh_max_cm, alt_min_m",
        "tall": "dbh_min_cm, alt_max_m",
        "large": "dbh_max_cm, alt_max_m",
    }
    stack_args = ", ".join(f"'{corner}', {sizes}" for corner, sizes in corners.items())
    corner_trees = (
        evaluator.prepare(bounded)
        .filter("status = 'ok'")
        .selectExpr(
            APPLICATION_ID,
            "formula",
            "pi() / 4 * pow(dbh_max_cm / 100, 2) * alt_max_m AS cylinder",
            f"stack({len(corners)}, {stack_args}) AS (corner, diam, alt)",
        )
    )
    return (
        evaluator.with_volume(corner_trees)
        .groupBy(APPLICATION_ID, "cylinder")
        .agg(
            *exprs(
                *(f"max(IF(corner = '{c}', volume_m3, NULL)) AS {c}" for c in corners)
            )
        )
        .selectExpr(
            APPLICATION_ID,
            "small AS small_volume_m3",
            "large AS large_volume_m3",
            """CASE
                WHEN small + thick + tall + large IS NULL THEN 'undefined'
                WHEN least(small, thick, tall, large) <= 0 THEN 'not_positive'
                WHEN least(thick, tall) < small OR large < greatest(thick, tall) THEN 'decreasing'
                WHEN large > cylinder THEN 'above_cylinder'
                ELSE 'plausible' END AS verdict""",
        )
    )


def build_volume_lookup_tables(applications: DataFrame) -> DataFrame:
    """Compute each formula's volume at table cells within the bounds of any of its applications."""

    def sizes_in_bounds_sql(sizes: range, min_col: str, max_col: str) -> str:
        return f"filter(array{tuple(sizes)}, size -> {within_bounds('size', min_col, max_col)})"

    # The set per formula is bounded by the number of distinct cell rectangles in the table.
    rectangles_sql = f"""collect_set(struct(
        {sizes_in_bounds_sql(TABLE_DIAMETERS_CM, "dbh_min_cm", "dbh_max_cm")} AS diameters,
        {sizes_in_bounds_sql(TABLE_HEIGHTS_M, "alt_min_m", "alt_max_m")} AS heights
    )) AS rectangles"""
    cells_sql = """inline(array_distinct(flatten(transform(rectangles, r ->
        flatten(transform(r.diameters, d -> transform(r.heights, h -> struct(d, h))))
    )))) AS (diam_cm, alt_m)"""
    evaluator = FormulaEvaluator.tuned_for(applications)
    formulas = evaluator.prepare(
        distinct_formulas(applications, rectangles_sql)
    ).filter("status = 'ok'")
    return evaluator.with_volume(
        formulas.selectExpr("formula_id", "formula", cells_sql), "diam_cm", "alt_m"
    )
