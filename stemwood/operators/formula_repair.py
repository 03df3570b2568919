"""Propose repairs for formulas that cannot be evaluated as entered.

Some errors have one interpretation, such as ``^`` for a power. Others are ambiguous: ``log`` may be
natural or base 10, and a missing parenthesis may belong in many positions. Every computable
candidate is evaluated on felled trees, and the one closest to their measured volumes is proposed.
The catalog is not modified; a curator decides whether to apply a proposal.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.functions.formula_text import normalize_documented_aliases
from stemwood.functions.numbers import UNSIGNED_DECIMAL
from stemwood.functions.parentheses import (
    LABEL_END,
    LABEL_START,
    label_parentheses,
    build_group_pattern,
    strip_labels,
)
from stemwood.operators.evaluation import FormulaEvaluator, with_formula_status
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.measurements import locate, usable_samples
from stemwood.operators.volumes import SITE_KEY
from stemwood.schemas import APPLICATION_ID, CATALOG_TAXON, PLACE
from stemwood.workspace import checkpoint

# A proposal is confirmed if its geometric mean error factor is below this threshold.
CONFIRMATION_FACTOR = 1.5

# Default tree for ranking candidates if a taxon has no felled trees: 30 cm, 20 m, form factor 0.45.
_DEFAULT_TREE_SQL = (
    f"struct(30D diam, 20D alt, {0.45 * math.pi * 0.15**2 * 20}D measured, 0L n)"
)

_NUMBER = rf"(?<![\w.]){UNSIGNED_DECIMAL}"
_PREDICTOR = r"\b(?:diam|alt)\b"
_BASE, _EXPONENT = (
    rf"(?>(?<!\w)[a-z0-9]*+{build_group_pattern(name)}|{_NUMBER}|{_PREDICTOR})"
    for name in ("inBase", "inExponent")
)


class _RepairRule(NamedTuple):
    """``choices`` maps a formula to an array of options; ``reading`` builds a rewrite from each."""

    choices: Callable[[Column], Column]
    reading: Callable[[Column, Column], Column] = lambda _, choice: choice


def _apply_replacements(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for pattern, replacement in replacements:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def _make_regex_repair(*variants: list[tuple[str, str]]) -> _RepairRule:
    """Build a rule that generates one candidate per list of (pattern, replacement) pairs."""
    return _RepairRule(
        lambda text: F.array(
            *(_apply_replacements(text, variant) for variant in variants)
        )
    )


def _replace_nested(
    text: Column, token_pattern: str, pattern: str, replacement: str
) -> Column:
    """Replace a whole-group pattern once per ``token_pattern`` match to cover any nesting depth.

    In ``replacement``, the ``#`` inside each new parenthesis is a placeholder for a unique label.
    """

    def replace(labelled: Column, iteration: Column) -> Column:
        label = F.concat(
            F.lit(f"{LABEL_START}new"), iteration.cast("string"), F.lit(LABEL_END)
        )
        return F.regexp_replace(
            labelled, pattern, F.replace(F.lit(replacement), F.lit("#"), label)
        )

    iterations = F.transform(
        F.regexp_extract_all(text, F.lit(token_pattern), 0), lambda _, i: i
    )
    replaced = strip_labels(F.aggregate(iterations, label_parentheses(text), replace))
    return F.when(text.rlike(token_pattern), replaced).otherwise(text)


def _rewrite_powers(text: Column) -> Column:
    """Rewrite power operators as ``pow`` calls. Chained powers are right-associative."""
    last_power = rf"(?<base>{_BASE})\^(?<exponent>[-+]?{_EXPONENT})(?!\^)"
    pow_call = "pow(#${base},${exponent}#)"
    return F.array(
        _replace_nested(_apply_replacements(text, _CARETS), r"\^", last_power, pow_call)
    )


def _logarithm_variants(text: Column) -> Column:
    """Return the base-10 and natural logarithm variants of a formula."""
    log_pattern = rf"\blog(?:10)? ?({build_group_pattern('argument')})"
    base10_variant = _replace_nested(text, "log", log_pattern, "(#ln$1/ln(10)#)")
    return F.array(base10_variant, F.regexp_replace(text, r"\blog ?\(", "ln("))


def _count_unclosed_parentheses(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"\(")) - F.regexp_count(text, F.lit(r"\)"))


def _candidate_parenthesis_positions(text: Column) -> Column:
    """Return insertion points: both ends, plus before operators for ``)`` or after for ``(``."""
    split_pattern = F.when(
        _count_unclosed_parentheses(text) > 0, r"(?=[-+*/,])"
    ).otherwise(r"(?<=[-+*/,])")
    positions = F.aggregate(
        F.split(text, split_pattern),
        F.array(F.lit(1)),
        lambda acc, segment: F.array_append(
            acc, F.element_at(acc, -1) + F.length(segment)
        ),
    )
    return F.when(_count_unclosed_parentheses(text) == 0, F.array(F.lit(1))).otherwise(
        positions
    )


def _insert_missing_parentheses(text: Column, place: Column) -> Column:
    n_unclosed = _count_unclosed_parentheses(text)
    missing = F.concat(
        F.repeat(F.lit(")"), n_unclosed), F.repeat(F.lit("("), -n_unclosed)
    )
    return F.overlay(text, missing, place, F.lit(0))


_TYPOGRAPHY = [
    ("[−–—]", "-"),
    ("[×·]", "*"),
    ("÷", "/"),
    ("²", "^2"),
    ("³", "^3"),
    (r"[\[{]", "("),
    (r"[\]}]", ")"),
]
_SPELLINGS = [
    (r"\p{M}", ""),
    (r"\bnp\.log\b", "ln"),
    (r"\bnp\.", ""),
    (r"\bpower\b", "pow"),
    (r"\braíz\b", "raiz"),
    (r"\bdi[aá]metros?(?![a-z_])", "diam"),
    (r"\balturas?(?![a-z_])", "alt"),
]
_DECIMAL_COMMAS = [(r"(?<=\d),(?=\d)", "."), (";", ",")]
_COMMA_AFTER_BASE = (r"((?:pow|potencia) ?\([^,;()]*\d),", "$1;")
_IMPLICIT_MULTIPLICATION = [
    (rf"({_NUMBER}|{_PREDICTOR}|\)) ?(?=[a-z(])", "$1*"),
    (r"\) ?(?=[\d.])", ")*"),
]
_CARETS = [(r" ?(?:\*\*|\^) ?", "^"), (r"\b(diam|alt)(\d)\b", "$1^$2")]

# Applied in this order to the normalized formula.
REPAIRS: dict[str, _RepairRule] = {
    "label": _make_regex_repair([(r"(?U)\A[\w ]*= ?", "")]),
    "typography": _make_regex_repair(_TYPOGRAPHY),
    "spelling": _make_regex_repair(_SPELLINGS),
    "floor_at_zero": _make_regex_repair(
        [(r"\A(?:greatest|max) ?\((.+), ?0\)\z", "(($1)+abs($1))/2")]
    ),
    "decimal_comma": _make_regex_repair(
        _DECIMAL_COMMAS, [_COMMA_AFTER_BASE, *_DECIMAL_COMMAS]
    ),
    "parentheses": _RepairRule(
        _candidate_parenthesis_positions, _insert_missing_parentheses
    ),
    "implied_multiplication": _make_regex_repair(_IMPLICIT_MULTIPLICATION),
    "power_operator": _RepairRule(_rewrite_powers),
    "logarithm": _RepairRule(_logarithm_variants),
}


def generate_candidate_rewrites(formulas: DataFrame) -> DataFrame:
    """Return one row per rewrite of each ``ecuacion_raw``: the ``proposal`` and its ``repairs``."""
    candidates = formulas.withColumns(
        {
            "proposal": normalize_documented_aliases("ecuacion_raw"),
            "repairs": F.expr("string(NULL)"),
        }
    )
    for name, rule in REPAIRS.items():
        text = F.col("proposal")
        exploded = candidates.withColumn(
            "choice", F.explode(F.array_distinct(rule.choices(text)))
        )
        candidates = exploded.withColumn(
            "reading", rule.reading(text, F.col("choice"))
        ).selectExpr(
            *formulas.columns,
            f"IF(reading = proposal, repairs, concat_ws(', ', repairs, '{name}')) AS repairs",
            "reading AS proposal",
        )
    return candidates


def _compute_representative_trees(
    samples: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Compute the geometric mean tree of each 10 cm diameter class, at most 16 trees per key."""
    source_cols = {"diam": "diam", "alt": "alt", "measured": "measured_volume_m3"}
    return (
        samples.groupBy(*keys, F.expr("int(least(diam, 150) / 10)"))
        .agg(
            *exprs(
                *(f"exp(avg(ln({c}))) AS {n}" for n, c in source_cols.items()),
                "count(*) AS n",
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*source_cols, "n"))).alias(name))
    )


def propose_repairs(
    applications: DataFrame, felled_trees: DataFrame, plots: DataFrame
) -> DataFrame:
    """Return one row per application with an unsupported formula, with its best rewrite, if any.

    ``evidence`` is ``place`` if the felled trees match on location and taxon, ``taxon`` if they
    match on taxon only, or ``none``. ``error_factor`` is the proposal's geometric mean error
    factor; 1 is a perfect fit. ``verdict`` is ``confirmed``, ``doubtful``, ``unverified`` or
    ``no_proposal``.
    """
    unsupported = checkpoint(
        with_formula_status(applications)
        .filter("status = 'unsupported'")
        .selectExpr(APPLICATION_ID, *PLACE, f"{CATALOG_TAXON} AS taxon", "ecuacion_raw")
    )
    evaluator = FormulaEvaluator()
    candidates = evaluator.prepare(
        generate_candidate_rewrites(unsupported), "proposal"
    ).filter("status='ok'")
    samples = locate(usable_samples(felled_trees), plots)
    for name, keys in (("nearby", SITE_KEY), ("kin", ["taxon"])):
        candidates = join_on(
            candidates, _compute_representative_trees(samples, keys, name), keys, "left"
        )
    candidate_samples = candidates.selectExpr(
        APPLICATION_ID,
        "proposal",
        "repairs",
        "formula",
        "coalesce(nvl2(nearby, 'place', NULL), nvl2(kin, 'taxon', 'none')) AS evidence",
        f"inline(coalesce(nearby, kin, array({_DEFAULT_TREE_SQL})))",
    )
    log_error_sql = "coalesce(abs(ln(volume_m3 / measured)), double('inf'))"
    best_candidates = (
        evaluator.with_volume(candidate_samples)
        .groupBy(APPLICATION_ID, "proposal", "repairs", "evidence")
        .agg(
            *exprs(
                "sum(n) AS n_trees",
                f"round(exp(sum({log_error_sql} * greatest(n, 1)) / sum(greatest(n, 1))), 6) error_factor",
            )
        )
        .groupBy(APPLICATION_ID)
        .agg(
            F.expr(
                "min(struct(error_factor, proposal, repairs, evidence, n_trees)) AS best"
            )
        )
    )
    return unsupported.join(best_candidates, APPLICATION_ID, "left").selectExpr(
        APPLICATION_ID,
        "ecuacion_raw",
        "best.proposal AS proposed_formula",
        "best.repairs",
        "best.evidence",
        "best.n_trees",
        "nullif(best.error_factor, double('inf')) AS error_factor",
        f"""CASE WHEN best IS NULL THEN 'no_proposal'
            WHEN best.evidence = 'none' THEN 'unverified'
            WHEN best.error_factor < {CONFIRMATION_FACTOR} THEN 'confirmed'
            ELSE 'doubtful' END AS verdict""",
    )
