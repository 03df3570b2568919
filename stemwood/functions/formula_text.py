"""Normalize formula text and convert it to NumPy syntax."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stemwood.functions.text import canonical_text

Aliases = Mapping[str, Sequence[str]]

# Predictor aliases replaced by default during ingestion.
DEFAULT_ALIASES: Aliases = {"diam": ("diametro", "diámetro"), "alt": ("altura",)}

# All documented aliases, including forestry abbreviations.
DOCUMENTED_ALIASES: Aliases = {
    "diam": ("diametro", "diámetro", "dn", "dap"),
    "alt": ("altura", "ht"),
}

# NumPy functions and their spreadsheet equivalents.
NUMPY_FUNCTION_ALIASES: Aliases = {
    "np.exp": ("exp",),
    "np.log": ("ln",),
    "np.power": ("potencia", "pow"),
    "np.sqrt": ("raiz", "sqrt"),
    "np.abs": ("abs",),
}

# Java lookbehind uses whole code points only if the pattern contains a supplementary (non-BMP)
# character. U+10000 is already a letter, so adding it does not change the character class.
_WORD_CHARACTER = "[\\p{L}\\p{M}\\p{Nd}_\U00010000]"


def build_alternation(words: Iterable[str]) -> str:
    """Build a regex alternation of the words, longest first."""
    return "(?:" + "|".join(map(re.escape, sorted(words, key=len, reverse=True))) + ")"


def build_whole_word_pattern(
    words: Iterable[str], not_after: str = _WORD_CHARACTER
) -> str:
    """Build a regex matching any of the words with no adjacent letter, mark, digit or underscore.

    Running the lookbehind only after a word matches is several times faster than at every position.
    """
    alternatives = (
        f"{word}(?<!(?:{not_after}){word})" for word in map(re.escape, words)
    )
    return f"(?:{'|'.join(alternatives)})(?!{_WORD_CHARACTER})"


def normalize_equation(
    formula: Column | str, aliases: Aliases = DEFAULT_ALIASES
) -> Column:
    """Normalize whitespace, lowercase, and replace predictor aliases with canonical names."""
    text = canonical_text(formula)
    for predictor, predictor_aliases in aliases.items():
        text = F.regexp_replace(
            text, build_whole_word_pattern(predictor_aliases), predictor
        )
    return text


def normalize_documented_aliases(formula: Column | str) -> Column:
    """Apply `normalize_equation`, also replacing ``DN``, ``dap`` and ``Ht``."""
    return normalize_equation(formula, DOCUMENTED_ALIASES)


def to_numpy(formula: Column | str) -> Column:
    """Normalize whitespace, lowercase, and convert known function calls to NumPy syntax."""
    return rename_calls_to_numpy(canonical_text(formula))


def rename_calls_to_numpy(canonical: Column | str) -> Column:
    """Convert calls in already canonical text to NumPy syntax, skipping those prefixed ``np.``."""
    numpy_names = {
        alias: name
        for name, aliases in NUMPY_FUNCTION_ALIASES.items()
        for alias in aliases
    }
    call_pattern = build_whole_word_pattern(
        numpy_names, not_after=rf"{_WORD_CHARACTER}|np\."
    )
    # Mark all calls in one regex pass with an uppercase letter, which cannot occur in lowercase
    # text. The literal replacements that follow are much cheaper than one regex per function.
    marked = F.regexp_replace(canonical, rf"({call_pattern}) ?\(", "X$1(")
    replacements = ", ".join(
        f"struct('X{old}(' old, '{new}(' new)" for old, new in numpy_names.items()
    )
    return F.aggregate(
        F.expr(f"array({replacements})"),
        marked,
        lambda acc, pair: F.replace(acc, pair.old, pair.new),
    )
