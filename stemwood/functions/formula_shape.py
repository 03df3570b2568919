"""Validate formulas and extract their model shapes and coefficients.

A valid formula is arithmetic over decimal numbers and the predictors ``diam`` and ``alt``, with
``+ - * /``, unary signs, parentheses and the functions in `FUNCTION_ALIASES`. Formula text is
untrusted: it is only matched against regexes, never passed to Python or to Spark's SQL parser.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from stemwood.functions.formula_text import (
    DOCUMENTED_ALIASES,
    Aliases,
    build_alternation,
)
from stemwood.functions.numbers import UNSIGNED_DECIMAL
from stemwood.functions.text import is_blank

# Supported functions and their aliases. Only pow takes two arguments.
FUNCTION_ALIASES: Aliases = {
    "exp": (),
    "ln": (),
    "sqrt": ("raiz",),
    "abs": (),
    "pow": ("potencia",),
}

PREDICTOR_NAMES = [*DOCUMENTED_ALIASES, *chain(*DOCUMENTED_ALIASES.values())]
FUNCTION_NAMES = [*FUNCTION_ALIASES, *chain(*FUNCTION_ALIASES.values())]

# The two model forms used by most published equations.
POWER_SHAPE = "#*pow(diam,#)*pow(alt,#)"
LOG_SHAPES = ("exp(-#+#*ln(diam)+#*ln(alt))", "exp(#+#*ln(diam)+#*ln(alt))")

_OPERAND_PREFIX = rf"(?:[-+(\s]|{build_alternation(FUNCTION_NAMES)}\s*+\()*+"
_OPERAND = rf"{_OPERAND_PREFIX}(?:{UNSIGNED_DECIMAL}|{build_alternation(PREDICTOR_NAMES)})[)\s]*+"
_EXPRESSION_PATTERN = rf"(?U)\A{_OPERAND}(?:[-+*/,]{_OPERAND})*+\z"


def _has_valid_parentheses(text: Column) -> Column:
    """Check that parentheses balance, each ``pow`` call has one comma, and no other commas appear.

    Rewriting ``pow(x,y)`` as ``[x](y)`` reduces all three checks to bracket matching.
    """
    rewritten = F.regexp_replace(
        text, rf"(?U){build_alternation(['pow', *FUNCTION_ALIASES['pow']])}\s*\(", "["
    )
    rewritten = F.replace(rewritten, F.lit(","), F.lit("]("))

    def update_stack(stack: Column, bracket: Column) -> Column:
        pushed = F.concat(bracket, stack)
        is_match = F.substring(pushed, 1, 2).isin(")(", "][")
        return F.when(is_match, F.substr(stack, F.lit(2))).otherwise(pushed)

    brackets = F.regexp_extract_all(rewritten, F.lit(r"[()\[\]]"), 0)
    return F.aggregate(brackets, F.lit(""), update_stack) == ""


def is_valid_formula(formula: Column | str) -> Column:
    """Check that the whole formula is well-formed and uses only known names; null if it is null."""
    text = F.lower(formula)
    return text.rlike(_EXPRESSION_PATTERN) & _has_valid_parentheses(text)


def formula_status(formula: Column | str) -> Column:
    """Classify a formula as ``missing_equation`` (blank), ``ok`` (valid) or ``unsupported``."""
    return (
        F.when(is_blank(formula), "missing_equation")
        .when(is_valid_formula(formula), "ok")
        .otherwise("unsupported")
    )


def normalize_formula(formula: Column | str) -> Column:
    """Lowercase a valid formula, remove whitespace and replace aliases with canonical names."""
    text = F.regexp_replace(F.lower(formula), r"(?U)\s+", "")
    for name, aliases in {**DOCUMENTED_ALIASES, **FUNCTION_ALIASES}.items():
        for alias in aliases:
            text = F.replace(text, F.lit(alias), F.lit(name))
    return text


def extract_shape(normalized: Column | str) -> Column:
    """Replace each number in the output of `normalize_formula` with ``#``."""
    return F.regexp_replace(normalized, UNSIGNED_DECIMAL, "#")


def extract_coefficients(normalized: Column | str) -> Column:
    """Extract the unsigned numbers that `extract_shape` replaces, from left to right."""
    return F.regexp_extract_all(normalized, F.lit(UNSIGNED_DECIMAL), 0).cast(
        "array<double>"
    )


def unknown_names(formula: Column | str) -> Column:
    """Return the distinct names in any formula that are not predictors or supported functions."""
    number_or_name = rf"{UNSIGNED_DECIMAL}|([\p{{L}}_][\p{{L}}0-9_]*+)"
    names = F.regexp_extract_all(F.lower(formula), F.lit(number_or_name), 1)
    return F.array_except(names, F.lit(["", *PREDICTOR_NAMES, *FUNCTION_NAMES]))
