"""SQL predicates on numeric columns, for ``where`` and ``expr``. No predicate evaluates to null.

Spark orders NaN above infinity, so one comparison with the largest double excludes both.
"""

import sys
from collections.abc import Iterable

MAX_DOUBLE_SQL = f"{sys.float_info.max}D"


def finite_or_null(value: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"IF(abs({value}) <= {MAX_DOUBLE_SQL}, {value}, NULL)"


def all_finite(*columns: str) -> str:
    """Build a predicate checking that no column is null, NaN or infinite."""
    return _join_with_and(
        f"{name} IS NOT NULL AND abs({name}) <= {MAX_DOUBLE_SQL}" for name in columns
    )


def all_positive(*columns: str) -> str:
    """Build a predicate checking that every column is finite and greater than 0."""
    return _join_with_and(
        f"{name} IS NOT NULL AND {name} > 0 AND {name} <= {MAX_DOUBLE_SQL}"
        for name in columns
    )


def within_bounds(value: str, low: str, high: str) -> str:
    """Build a predicate checking that the value is within the inclusive bounds.

    A null or non-finite bound is ignored. A null or non-finite value fails any finite bound.
    """
    return _join_with_and(
        f"(NOT {all_finite(bound)} OR {all_finite(value)} AND {value} {operator} {bound})"
        for bound, operator in ((low, ">="), (high, "<="))
    )


def in_applicability_range(
    diam: str = "diam", alt: str = "alt", prefix: str = ""
) -> str:
    """Build a predicate checking that diameter and height are within an equation's bounds.

    ``prefix`` is prepended to the names of the four bound columns.
    """
    diam_in_range = within_bounds(diam, f"{prefix}dbh_min_cm", f"{prefix}dbh_max_cm")
    return _join_with_and(
        [diam_in_range, within_bounds(alt, f"{prefix}alt_min_m", f"{prefix}alt_max_m")]
    )


def _join_with_and(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions)})"
