"""Parse numbers and ranges from text without failing the job on malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

UNSIGNED_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+"


def nullify_non_finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.nanvl(
        F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf)), F.lit(None)
    )


def _extract_number_after(prefix: str, text: Column | str) -> Column:
    """Parse all text after the ``prefix`` regex as a number, ignoring surrounding whitespace.

    Only validated numeric text reaches the cast. A plain cast would accept ``5f`` and
    ``Infinity``, and would raise and catch an exception for each cell that it rejects.
    """
    numeric_text = F.regexp_extract(
        text, rf"(?U)\A{prefix}\s*+([+-]?{UNSIGNED_DECIMAL})\s*+\z", 1
    )
    return nullify_non_finite(F.nullif(numeric_text, F.lit("")).cast("double"))


def lenient_cast(text: Column | str, data_type: DataType | str) -> Column:
    """Parse a finite decimal number, returning null if it is invalid or overflows the type.

    Casts to integer types truncate toward zero, so a level of ``3.7`` becomes 3.
    """
    return _extract_number_after("", text).try_cast(data_type)


def parse_range_bounds(text: Column | str) -> tuple[Column, Column]:
    """Parse a range such as ``7.5-132.5`` into its minimum and maximum.

    Each side of the first hyphen is parsed independently, so ``5-`` still has a minimum. Text
    without a hyphen, including ``N/A``, has null bounds. Reversed bounds are not swapped.
    """
    before_hyphen = F.left(text, F.instr(text, "-") - 1)
    return _extract_number_after("", before_hyphen), _extract_number_after(
        "[^-]*+-", text
    )


def parse_range(text: Column | str) -> Column:
    """Return the result of `parse_range_bounds` as a struct of ``min`` and ``max``."""
    low, high = parse_range_bounds(text)
    return F.struct(low.alias("min"), high.alias("max"))
