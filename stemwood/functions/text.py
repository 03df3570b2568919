"""Clean and normalize manually entered text for comparison."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Placeholders for a missing value in a range cell.
NULL_TOKENS = ("", "NA", "N/A", "na", "n/a")


def squish(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def tidy_cell(text: Column | str) -> Column:
    """Normalize whitespace in a cell, returning null if the result is empty."""
    return F.nullif(squish(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.isnull(F.regexp_substr(text, F.lit(r"(?U)\S")))


def null_tokens(text: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace text that exactly matches a missing-value placeholder with null."""
    return F.get(F.array_except(F.array(text), F.lit(list(tokens))), 0)


def canonical_text(text: Column | str) -> Column:
    """Normalize whitespace and lowercase the text, preserving accents."""
    return F.lower(squish(text))


def looks_numeric(text: Column | str) -> Column:
    """Check whether the text is digits with an optional fractional part and no sign or exponent."""
    return F.rlike(text, F.lit(r"\A[0-9]+(\.[0-9]+)?\z"))


def folder_of(path: Column | str) -> Column:
    """Return the part of a path before its last slash, or an empty string if it has none."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


@F.pandas_udf(StringType())
def _decompose_unicode(texts: pd.Series) -> pd.Series:
    """Apply NFD to separate accents from letters; Spark has no built-in Unicode normalization."""
    return texts.str.normalize("NFD")


def fold_name(name: Column | str) -> Column:
    """Normalize a name for matching: collapse whitespace, lowercase and strip accents."""
    return F.regexp_replace(_decompose_unicode(canonical_text(name)), r"\p{M}+", "")


def fold_citation(citation: Column | str) -> Column:
    """Normalize a citation for matching: lowercase, strip accents, keep only letters and digits."""
    return F.regexp_replace(
        _decompose_unicode(F.lower(citation)), r"[^\p{L}\p{Nd}]+", ""
    )
