"""Tests for formula validation and evaluation, using Python's parser and arithmetic as the reference."""

import math
import random

import pytest

from stemwood.functions.formula_shape import formula_status
from stemwood.operators.evaluation import FormulaEvaluator
from stemwood.operators.formulas import extract_formula_shapes
from stemwood.operators.volumes import CompiledEquations, evaluate_equations
from tests.arithmetic import evaluate, inject_typo, random_formula
from tests.builders import (
    ACUTE,
    DEFAULT_PLACE,
    NBSP,
    PINE,
    application,
    apply_column_function,
    create_df,
)
from tests.comparing import assert_same_rows

TREE_DIMENSIONS = [
    (30.0, 20.0),
    (1.0, 2.5),
    (0.0, -9.0),
    (None, 3.0),
    (2.0, math.nan),
    (math.inf, 1.0),
]
TREE_SCHEMA = """tree int, estado string, clave_umafor string, cveecon4 string, taxon string,
    diam double, alt double"""

# Each would return a finite result if a non-finite or null intermediate value were not propagated.
NON_FINITE_INTERMEDIATE_FORMULAS = [
    "1/exp(1000)",
    "1/(1e308*10)",
    "exp(-1e308*10)",
    "pow(1e999,0)",
    "pow(sqrt(-1),0)",
    "pow(0.5,1e999)",
    "pow(alt,0)",
    "1/diam",
    "0*ln(0)",
    "1/(1/0)",
    "1*pow(diam,0)*pow(alt,0)",
    "exp(-1e999+1*ln(diam)+1*ln(alt))",
]
PRECEDENCE_FORMULAS = [
    "2+3*4-5/2",
    "8/4/2",
    "8-4-2",
    "diam--1",
    "2*-3",
    "-+-2",
    "8/-2*3",
    "1/(alt-20)",
]


def catalog(spark, formulas):
    return create_df(
        spark, "equation_application", map(application, range(len(formulas)), formulas)
    )


def assert_matches_python_evaluation(spark, formulas, evaluator=None):
    trees = [
        (tree_id, *DEFAULT_PLACE.values(), PINE, *dimensions)
        for tree_id, dimensions in enumerate(TREE_DIMENSIONS)
    ]
    equations = CompiledEquations.of(catalog(spark, formulas), evaluator=evaluator)
    evaluated_df = equations.evaluate(create_df(spark, TREE_SCHEMA, trees))
    expected = [
        (application_id, tree_id, *evaluate(formula, *dimensions))
        for application_id, formula in enumerate(formulas)
        for tree_id, dimensions in enumerate(TREE_DIMENSIONS)
    ]
    actual_df = evaluated_df.select(
        "equation_application_id", "tree", "status", "volume_m3"
    )
    assert_same_rows(actual_df, expected)
    return equations.evaluator


def test_formula_status_classifies_known_examples(spark):
    supported = ["5.", ".5e-3", "diam--1", f"POW{NBSP}(\tDN ,2 )\n"]
    supported += ["((dap))", "pow(pow(1,2),-ht)"]
    unsupported = ["log(2)", "2^3", "2**3", "2diam", "2 3", "di am", "#", "1.2.3", "()"]
    unsupported += [
        "(1",
        "1)",
        "1)+(2",
        "1,2",
        "(1,2)",
        "ln(1,2)",
        "pow(1)",
        "pow(1,2,3)",
        "[1]",
    ]
    unsupported += ["pow((1,2))", f"dia{ACUTE}metro", "1e", "diam(2)", "exp", "2+"]
    expected = dict.fromkeys(supported, "ok") | dict.fromkeys(
        unsupported, "unsupported"
    )
    expected |= dict.fromkeys([None, "", f" {NBSP}\n"], "missing_equation")
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, formula_status, expected),
                strict=True,
            )
        )
        == expected
    )


def test_formula_text_cannot_inject_code(spark):
    # Synthetic injection payloads: each would raise or return a value if it reached an interpreter.
    payloads = [
        "raise_error('boom')",
        "reflect('java.lang.Math', 'random')",
        "1 END) OR (true",
        "diam /* comment */",
        "__import__('os').getpid()",
        "1'; --",
        "dnetro*htura",
    ]
    assert not assert_matches_python_evaluation(spark, payloads).direct_shapes


def test_interpreted_evaluation_matches_python(spark):
    rng = random.Random(0)
    formulas = [random_formula(rng, rng.randint(1, 5)) for _ in range(1500)]
    formulas += [inject_typo(rng, formula) for formula in formulas]
    formulas += NON_FINITE_INTERMEDIATE_FORMULAS + PRECEDENCE_FORMULAS
    assert_matches_python_evaluation(
        spark, formulas, FormulaEvaluator(direct_shapes=())
    )


@pytest.mark.parametrize("seed", range(3))
def test_generated_expressions_match_python(spark, seed):
    rng = random.Random(seed)
    formulas = (
        [random_formula(rng) for _ in range(24)]
        if seed
        else NON_FINITE_INTERMEDIATE_FORMULAS + PRECEDENCE_FORMULAS
    )
    assert len(assert_matches_python_evaluation(spark, formulas).direct_shapes) > 12


def test_long_and_deeply_nested_formulas_are_fully_evaluated(spark):
    formulas = ["+".join(["0.5*diam"] * 5000), "abs(" * 1000 + "alt" + ")" * 1000]
    trees_df = create_df(
        spark, TREE_SCHEMA, [(1, *DEFAULT_PLACE.values(), PINE, 2.0, -3.0)]
    )
    evaluated_df = CompiledEquations.of(catalog(spark, formulas)).evaluate(trees_df)
    assert_same_rows(
        evaluated_df.select("status", "volume_m3"), [("ok", 5000.0), ("ok", 3.0)]
    )


def test_evaluate_equations_accepts_custom_join_key(spark):
    formulas = {
        "log": "Exp(-10.01137401 + 1.97688779*Ln(Diam) + 1.02860759*Ln(Alt))",
        "power": "0.00006*Potencia(diam,1.98226)*Potencia(alt,0.84224)",
    }
    application_rows = [
        application(len(key), formula, clave_ecuacion=key)
        for key, formula in formulas.items()
    ]
    tree_rows = [(key, 30, 20) for key in ("log", "power", "other", None)]
    trees_df = create_df(spark, "clave_ecuacion string, diam int, alt int", tree_rows)
    applications_df = create_df(spark, "equation_application", application_rows)
    evaluated_df = evaluate_equations(trees_df, applications_df, on=["clave_ecuacion"])
    expected = [
        ("ok", 0.813706550843),
        ("ok", 0.633824660265),
        *[("no_equation", None)] * 2,
    ]
    assert_same_rows(evaluated_df.select("status", "volume_m3"), expected)


def test_shape_and_coefficients_reconstruct_formula(spark):
    rng = random.Random(5)
    formulas = ["Exp(-9.5 + 2*Ln(DN))", *(random_formula(rng) for _ in range(200))]
    shape_rows = sorted(extract_formula_shapes(catalog(spark, formulas)).collect())
    assert shape_rows[0][1:3] == ("exp(-#+#*ln(diam))", [9.5, 2])
    for formula, row in zip(formulas, shape_rows, strict=True):
        rebuilt = (
            row.shape.replace("#", "{}")
            .format(*row.coefficients)
            .replace("inf", "1e999")
        )
        assert evaluate(rebuilt, 30.0, 20.0) == evaluate(formula, 30.0, 20.0)
