"""Evaluate formulas stored as data using only Spark SQL expressions.

A catalog has too many formulas for one ``CASE`` branch each, but few model shapes. Each formula is
therefore encoded numerically once, on the catalog side, and evaluated after the join with trees:

* A formula with a frequent shape keeps its coefficients; each shape gets one generated expression.
* Any other formula becomes an array of steps, which one ``aggregate`` folds from left to right.

Both paths return the same value, so the choice of shapes only affects performance. Formula text is
never executed as code: expressions are assembled from the fixed SQL fragments in this module.
"""

import re
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.conditions import MAX_DOUBLE_SQL, finite_or_null
from stemwood.functions.formula_shape import (
    LOG_SHAPES,
    POWER_SHAPE,
    extract_coefficients,
    formula_status,
    is_valid_formula,
    extract_shape,
    normalize_formula,
)
from stemwood.functions.formula_steps import STEP_PATTERN, evaluate_steps, parse_steps
from stemwood.operators.frames import with_columns_evaluated_once

# Beyond these limits, compiling the generated code costs more time than it saves.
MAX_DIRECT_SHAPES = 24
MAX_DIRECT_SHAPE_LENGTH = 80

_CALL_SQL = {
    "(": "",
    "exp(": "exp",
    "ln(": "ln",
    "sqrt(": "sqrt",
    "abs(": "abs",
    "pow(": "pow",
}


def with_formula_status(df: DataFrame, formula_col: str = "ecuacion_raw") -> DataFrame:
    """Add each formula's ``status`` and, if it is ``ok``, its normalized text (``spelling``)."""
    validated = with_columns_evaluated_once(df, {"status": formula_status(formula_col)})
    return validated.withColumn(
        "spelling", F.when(F.expr("status = 'ok'"), normalize_formula(formula_col))
    )


@dataclass(frozen=True)
class FormulaEvaluator:
    """Evaluates stored formulas: `prepare` the catalog, join it, then call `with_volume`."""

    direct_shapes: tuple[str, ...] = (POWER_SHAPE, *LOG_SHAPES)

    @classmethod
    def tuned_for(cls, equations: DataFrame, formula_col: str = "ecuacion_raw") -> Self:
        """Build an evaluator for a catalog's most frequent shapes. Scans the formula column."""
        frequent_shapes = (
            equations.groupBy(
                extract_shape(normalize_formula(formula_col)).alias("shape")
            )
            .count()
            .orderBy(F.desc("count"), "shape")
            .limit(MAX_DIRECT_SHAPES)
            .filter(f"length(shape) <= {MAX_DIRECT_SHAPE_LENGTH}")
            .filter(is_valid_formula(F.expr("replace(shape, '#', ' 1 ')")))
            .filter(normalize_formula("shape") == F.col("shape"))
        )
        return cls(tuple(row.shape for row in frequent_shapes.collect()))

    def prepare(
        self, equations: DataFrame, formula_col: str = "ecuacion_raw"
    ) -> DataFrame:
        """Add each formula's ``status`` and its numeric encoding, ``formula``."""
        shapes = F.split(F.lit(" ".join(self.direct_shapes)), " ")
        formula = F.struct(
            "_shape_no",
            extract_coefficients(F.expr("IF(_shape_no > 0, spelling, NULL)")).alias(
                "_coefficients"
            ),
            F.expr(f"IF(_shape_no = 0, {parse_steps('spelling')}, NULL) AS _steps"),
        )
        return (
            with_formula_status(equations, formula_col)
            .withColumn(
                "_shape_no", F.array_position(shapes, extract_shape("spelling"))
            )
            .select(*equations.columns, "status", formula.alias("formula"))
        )

    def with_volume(
        self, df: DataFrame, diam: str = "diam", alt: str = "alt"
    ) -> DataFrame:
        """Replace ``formula`` with ``volume_m3``, evaluated on the diameter and height columns.

        The value is null if the formula is not computable, if a predictor that it uses is null or
        not finite, or if any step has no finite real value, as with ``ln(0)`` or ``1/0``.
        """
        temp_cols = "formula, _shape_no, _coefficients, _steps, _diam, _alt"
        return (
            df.selectExpr(
                "*", "formula.*", f"double({diam}) AS _diam", f"double({alt}) AS _alt"
            )
            .selectExpr(
                f"* EXCEPT ({temp_cols})",
                f"{self.value_sql('_diam', '_alt')} AS _value",
            )
            .selectExpr("* EXCEPT (_value)", f"{finite_or_null('_value')} AS volume_m3")
        )

    def value_sql(self, diam: str, alt: str, prefix: str = "") -> str:
        """Build SQL to evaluate the ``formula`` fields with this prefix; may yield NaN or inf."""
        branches = [
            evaluate_steps(f"{prefix}_steps", diam, alt),
            *(
                _shape_sql(s, f"{prefix}_coefficients", diam, alt)
                for s in self.direct_shapes
            ),
        ]
        cases = " ".join(
            f"WHEN {shape_no} THEN {sql}" for shape_no, sql in enumerate(branches)
        )
        return f"CASE {prefix}_shape_no {cases} END"


def _shape_sql(shape: str, coefficients: str, diam: str, alt: str) -> str:
    """Compile a shape to SQL. Mirrors `evaluate_steps`, building expressions instead of values."""
    coef_indices = count()
    predictors = {"diam": diam, "alt": alt}
    must_be_finite, stack = {}, []
    arguments, terms = [], []
    for operator, signs, token in re.findall(STEP_PATTERN, shape):
        if token in _CALL_SQL:
            stack.append((arguments, terms, operator, signs, _CALL_SQL[token]))
            arguments, terms = [], []
            continue
        if token == ",":
            arguments, terms = [" + ".join(terms)], []
            continue
        if token == ")":
            call_args = [*arguments, " + ".join(terms)]
            arguments, terms, operator, signs, function_name = stack.pop()
            value = f"{function_name}({', '.join(call_args)})"
            if function_name in ("exp", "pow"):
                must_be_finite.update(dict.fromkeys(call_args))
        else:
            value = (
                f"{coefficients}[{next(coef_indices)}]"
                if token == "#"
                else predictors[token]
            )
        if signs.count("-") % 2:
            value = f"(-{value})"
        if operator == "*":
            terms[-1] = f"{terms[-1]} * {value}"
        elif operator == "/":
            terms[-1] = f"try_divide({terms[-1]}, {value})"
            must_be_finite[value] = None
        else:
            terms.append(value)
    finite_checks = " AND ".join(
        f"abs({value}) <= {MAX_DOUBLE_SQL}" for value in must_be_finite
    )
    return f"IF({finite_checks or 'true'}, {' + '.join(terms)}, NULL)"
