"""Classify each formula in a Spanish clause as recommended, rejected or only mentioned.

Cue words are replaced with polarity markers: ``+`` for positive, ``-`` for negative, ``!`` for
negation and ``?`` for uncertainty. Markers within a few words of each other form one *stance
phrase*, and their polarities multiply: "debe evitarse usar" is a rejection, while "no se descarta"
is neutral. A contrast assigns opposite polarities to the text before and after it. A formula takes
the last stance phrase before it, falling back to the first one after it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stemwood.functions.formula_text import build_alternation

# Unicode private-use character that replaces a formula in a clause.
FORMULA_PLACEHOLDER = "\ue002"

# Unaccented word stems indicating that a note recommends or rejects an equation.
POSITIVE_CUES = (
    *("prefi", "prefer", "recom", "adopt", "convien", "aconsej", "sugier", "sugeri"),
    *(
        "se usa",
        "usamos",
        "usar",
        "usese",
        "utili",
        "emple",
        "aplic",
        "apliqu",
        "se ajust",
        "sirv",
    ),
    *(
        "aprob",
        "aprueb",
        "acept",
        "adecuad",
        "fiable",
        "confiable",
        "vigente",
        "la mejor",
    ),
    *("elig", "elegi"),
)
NEGATIVE_CUES = (
    *(
        "descart",
        "rechaz",
        "desaconsej",
        "obsolet",
        "evit",
        "abandon",
        "retir",
        "prohib",
        "desech",
    ),
    *(
        "dejo de",
        "dejar de",
        "dejado de",
        "dejamos de",
        "desuso",
        "inadecuad",
        "inaplicable",
    ),
    *("sobreestim", "subestim", "errone", "incorrect"),
)

_PHRASE = f"[^,;{FORMULA_PLACEHOLDER}]*?"
# Applied in order. A comma prevents the markers on either side from being combined.
_POLARITY_REPLACEMENTS = {
    r"[-+!?]": ",",
    r"\ben (?:lugar|vez|sustitucion|reemplazo) de\b": ",+,-,",
    r"\b(?:sustitu|reemplaz|super)\w+ a\b|\bmejor que\b": ",+,-,",
    r"\b(?:sustitu|reemplaz)\w+([^,;]*?) por\b": "-$1,+,",
    rf"(\bprefi?e?r{_PHRASE}{FORMULA_PLACEHOLDER}{_PHRASE}) (?:a|sobre|frente a|antes que) ": "$1,-,",
    r"\b(?:a|en) favor de\b|\bsino\b": ",-,+,",
    rf"(?:\A|, | y | pero )no (?=(?:\w+ ?= ?)?\W?{FORMULA_PLACEHOLDER})": ",-,",
    r"\b(?:claro|sabe|\w+[aei]r) si\b|\b(?:quizas?|tal vez|podrian?)\b": "?",
    r"\b(?:no(?! solo| obstante)|nunca|jamas|tampoco|nadie|ningun\w*|poco)\b": "!",
    rf"\b{build_alternation(NEGATIVE_CUES)}\w*+(?<!cion)": "-",
    rf"\b{build_alternation(POSITIVE_CUES)}\w*+(?<!cion)": "+",
}
_STANCE_PATTERN = r"(?:[-+!?](?: (?!(?:y|pero|porque|pues|por|para)\b)\w+){0,3} )*[-+]"
# A stance that overrides an earlier one: "se usaba ..., hoy obsoleta", "... el comité la retiró".
_TEMPORAL_CUE = r"\b(?:hoy|ahora|ya|luego|despues|la)(?: se| fue| esta)?"
_REVISED_STANCE_PATTERN = (
    rf"\A[^{FORMULA_PLACEHOLDER}]*?{_TEMPORAL_CUE} ({_STANCE_PATTERN})"
)


def mark_polarity(clause: Column) -> Column:
    """Replace cue words with polarity markers.

    The clause must already be lowercase, unaccented and whitespace-normalized.
    """
    for pattern, replacement in _POLARITY_REPLACEMENTS.items():
        clause = F.regexp_replace(clause, pattern, replacement)
    return clause


def classify_stance(marked_clause: Column, formula_index: Column) -> Column:
    """Classify the formula at a 1-based index as ``recommended``, ``rejected`` or ``mentioned``."""
    before = F.call_function(
        "substring_index", marked_clause, F.lit(FORMULA_PLACEHOLDER), formula_index
    )
    after = F.substr(marked_clause, F.length(before) + 2)
    stance_phrase = F.coalesce(
        F.nullif(F.regexp_extract(after, _REVISED_STANCE_PATTERN, 1), F.lit("")),
        F.try_element_at(
            F.regexp_extract_all(before, F.lit(_STANCE_PATTERN), 0), F.lit(-1)
        ),
        F.regexp_substr(after, F.lit(_STANCE_PATTERN)),
    )
    non_positive_markers = F.regexp_replace(stance_phrase, r"[^-!?]", "")
    return (
        F.when(non_positive_markers == "", "recommended")
        .when(non_positive_markers.rlike(r"\A[-!](?:[-!]{2})*\z"), "rejected")
        .otherwise("mentioned")
    )
