"""Example-based and property-based tests for the column functions."""

import math
import unicodedata
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stemwood.functions import formula_text, numbers, text
from stemwood.functions.conditions import within_bounds
from stemwood.functions.formula_shape import unknown_names
from tests.builders import ACUTE, NBSP, apply_column_function, create_df

LOG_FORM = "Exp(-9.5 + 1.9*Ln(Diam) + 1.1*Ln(Alt))"
ASTRAL_LETTER = "\N{MATHEMATICAL ITALIC SMALL X}"

few_examples = settings(max_examples=3, deadline=None, database=None, derandomize=True)
FRAGMENTS = [
    "exp",
    "LN",
    "Raiz",
    "pow",
    "np.",
    "Diámetro",
    "altura",
    "dn",
    *"(), *2_x\t",
    NBSP,
    ACUTE,
]
formula_like = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=60, unique=True
)


def check(spark, column_function, expected):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, column_function, expected),
                strict=True,
            )
        )
        == expected
    )


def test_squish_handles_unicode_whitespace(spark):
    cases = {f"\t a{NBSP}\N{EM SPACE}b\r\nc ": "a b c", NBSP: "", "a": "a", None: None}
    check(spark, text.squish, cases)
    check(
        spark,
        text.tidy_cell,
        {value: normalized or None for value, normalized in cases.items()},
    )
    check(
        spark,
        text.is_blank,
        {value: not normalized for value, normalized in cases.items()},
    )


def test_null_tokens_require_exact_match(spark):
    placeholders = dict.fromkeys(["", "NA", "N/A", "na", "n/a", None])
    check(spark, text.null_tokens, placeholders | {"Na": "Na", " NA": " NA", "0": "0"})


def test_looks_numeric_rejects_signs_and_exponents(spark):
    rejected_cases = dict.fromkeys(
        ["-1", "1e2", "1.", ".5", "1\n", "\N{ARABIC-INDIC DIGIT ONE}"], False
    )
    check(
        spark,
        text.looks_numeric,
        {"12": True, "2.0": True, None: None} | rejected_cases,
    )


def test_folder_of_returns_parent_directory(spark):
    check(spark, text.folder_of, {"a/b/c.xlsx": "a/b", "c.xlsx": "", "a\nb/c": "a\nb"})


def test_fold_name_and_fold_citation_normalize_case_accents_and_whitespace(spark):
    check(
        spark, text.fold_name, {f" PÍNUS{NBSP} a{ACUTE}lba": "pinus alba", None: None}
    )
    check(
        spark,
        text.fold_citation,
        {"Núñez, J. (1990).": "nunezj1990", "—": "", None: None},
    )


def test_lenient_cast_truncates_and_never_raises(spark):
    valid_cases = {
        "3": 3,
        "3.0": 3,
        "3.7": 3,
        "-3.7": -3,
        "1e2": 100,
        f"{NBSP}+4 ": 4,
        ".5": 0,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
    }
    invalid_cases = dict.fromkeys(
        ["1e12", "1e999", "x", "2,0", "5d", "NaN", "0x10", "1 2", "", None]
    )
    check(
        spark,
        lambda value: numbers.lenient_cast(value, "int"),
        valid_cases | boundary_cases | invalid_cases,
    )


def test_parse_range(spark):
    cases = {
        "7.5-132.5": (7.5, 132.5),
        "5  -  40": (5, 40),
        "5-": (5, None),
        "-5": (None, 5),
        "5--10": (5, -10),
        "1-2-3": (1, None),
        "30-5": (30, 5),
        "7,5-10": (None, 10),
        "5f-10": (None, 10),
        "5-40 cm": (5, None),
        "+1-2e1": (1, 20),
        "1-1e999": (1, None),
    }
    without_bounds = dict.fromkeys(
        ["12", "N/A", "-5-10", "5–10", "", None], (None, None)
    )
    check(spark, numbers.parse_range, cases | without_bounds)


@few_examples
@given(
    st.lists(
        st.tuples(st.floats(0.001, 1e15), st.floats(0, 1e300)), min_size=40, unique=True
    )
)
def test_parse_range_inverts_formatting(spark, bounds):
    assert (
        apply_column_function(
            spark, numbers.parse_range, [f"{low}-{high}" for low, high in bounds]
        )
        == bounds
    )


def test_normalize_equation_replaces_whole_words(spark):
    unchanged = [
        "alturas+diametro2",
        "_altura",
        f"altura{ACUTE}",
        f"{ASTRAL_LETTER}altura",
    ]
    cases = {
        LOG_FORM: LOG_FORM.lower(),
        "POW (DIÁMETRO,2)  *  Altura": "pow (diam,2) * alt",
        "DN*dap*Ht": "dn*dap*ht",
        unicodedata.normalize("NFD", "Diámetro"): unicodedata.normalize(
            "NFD", "diámetro"
        ),
        None: None,
    }
    check(
        spark,
        formula_text.normalize_equation,
        cases | {word: word for word in unchanged},
    )
    check(
        spark,
        formula_text.normalize_documented_aliases,
        {"DN*dap*Ht+dn2": "diam*diam*alt+dn2"},
    )


def test_to_numpy_renames_known_calls_once(spark):
    unchanged = [
        "log(diam)^2",
        "1.97ln(diam)",
        "np.sqrt(diam)",
        "np.ln (diam)",
        "exp*2",
    ]
    cases = {
        LOG_FORM: "np.exp(-9.5 + 1.9*np.log(diam) + 1.1*np.log(alt))",
        "2*potencia(diam,2)*pow (alt,1)": "2*np.power(diam,2)*np.power(alt,1)",
        "raiz(sqrt(abs(abs(diam))))": "np.sqrt(np.sqrt(np.abs(np.abs(diam))))",
        None: None,
    }
    check(
        spark,
        formula_text.to_numpy,
        cases | {formula: formula for formula in unchanged},
    )


@pytest.mark.parametrize(
    "rewrite",
    [text.squish, formula_text.normalize_documented_aliases, formula_text.to_numpy],
)
@few_examples
@given(texts=formula_like)
def test_rewrites_are_idempotent(spark, rewrite, texts):
    assert all(
        apply_column_function(
            spark, lambda value: rewrite(rewrite(value)) == rewrite(value), texts
        )
    )


def test_unknown_names_ignores_numeric_literals(spark):
    cases = {
        "1.9ln(x)+X": ["x"],
        "5e-3*DN": [],
        "diametro2*5em": ["diametro2", "em"],
        None: None,
    }
    check(spark, unknown_names, cases | {"Raíz(_h)": ["raíz", "_h"]})


def test_within_bounds_ignores_non_finite_bounds(spark):
    cases = [
        (5.0, 5.0, 5.0, True),
        (4.9, 5.0, None, False),
        (7.0, 9.0, 5.0, False),
        (7.0, math.nan, -math.inf, True),
        (None, None, math.inf, True),
        (None, 1.0, None, False),
        (math.nan, 1.0, None, False),
        (math.inf, 1.0, None, False),
    ]
    df = create_df(
        spark, "size double, low double, high double, expected boolean", cases
    )
    assert (
        df.filter(f"NOT {within_bounds('size', 'low', 'high')} <=> expected").collect()
        == []
    )
