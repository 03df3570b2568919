"""Match arbitrarily nested parentheses with regular expressions.

A regex cannot track nesting, so each parenthesis is first labelled with its depth on its inner
side. A group then ends at the next closing parenthesis with the same label.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode private-use characters that delimit a depth label.
LABEL_START, LABEL_END = "\ue000", "\ue001"
LABEL_PATTERN = rf"{LABEL_START}-?\w+{LABEL_END}"


def label_parentheses(text: Column | str) -> Column:
    """Label each parenthesis with its nesting depth."""

    def append_token(acc: Column, token: Column) -> Column:
        delta = F.when(token == "(", 1).when(token == ")", -1).otherwise(0)
        inner_depth = acc.depth + F.greatest(delta, F.lit(0))
        label = F.concat(
            F.lit(LABEL_START), inner_depth.cast("string"), F.lit(LABEL_END)
        )
        labelled = F.when(delta > 0, F.concat(token, label)).when(
            delta < 0, F.concat(label, token)
        )
        new_text = F.concat(acc.text, F.coalesce(labelled, token))
        return F.struct(new_text.alias("text"), (acc.depth + delta).alias("depth"))

    tokens = F.regexp_extract_all(text, F.lit(r"[()]|[^()]++"), 0)
    return F.aggregate(
        tokens,
        F.expr("struct('' AS text, 0 AS depth)"),
        append_token,
        lambda acc: acc.text,
    )


def strip_labels(text: Column | str) -> Column:
    """Remove the labels added by `label_parentheses`."""
    return F.regexp_replace(text, LABEL_PATTERN, "")


def build_group_pattern(name: str) -> str:
    """Build a regex for a balanced group in labelled text. ``name`` must be unique per pattern."""
    return rf"(?>\((?<{name}>{LABEL_PATTERN}).*?\k<{name}>\))"
