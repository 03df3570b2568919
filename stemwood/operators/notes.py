"""Extraction of equation mentions from the free text of technical notes.

Formulas in each sentence are replaced with placeholders, and the text is then split into clauses
between them. A formula's stance, taxon and source are extracted only from its own clause. Known
taxa and source keys take precedence over heuristic regex matches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.functions.formula_shape import (
    FUNCTION_NAMES,
    PREDICTOR_NAMES,
    formula_status,
)
from stemwood.functions.formula_text import (
    build_alternation,
    normalize_documented_aliases,
)
from stemwood.functions.parentheses import (
    LABEL_PATTERN,
    label_parentheses,
    build_group_pattern,
    strip_labels,
)
from stemwood.functions.stance import (
    POSITIVE_CUES,
    FORMULA_PLACEHOLDER,
    NEGATIVE_CUES,
    mark_polarity,
    classify_stance,
)
from stemwood.functions.text import squish
from stemwood.operators.cleaning import clean_equation_rows
from stemwood.operators.frames import exprs, join_on, with_columns_evaluated_once
from stemwood.operators.lookups import clean_references, extract_lookup_entries
from stemwood.schemas import CATALOG_TAXON, NOTES_SHEET, SHEET_ROW, SOURCE_COLUMNS
from stemwood.workspace import materialize

# Deliberately more permissive than valid formula syntax, so formulas with typos match in full.
_CALL = rf"{build_alternation([*FUNCTION_NAMES, 'log'])} (?=\()"
_FIRST_TERM, _NEXT_TERM = (
    rf"(?:{_CALL}|{build_group_pattern(name)}|\({LABEL_PATTERN}[-+−]?|[\w²³]|[.,](?=\w))++"
    for name in ("first", "next")
)
_WORD_BEFORE_SIGN = rf"(?!\b{build_alternation(PREDICTOR_NAMES)} )\p{{L}}++ [-+−]"
_SUM = rf"(?!{_WORD_BEFORE_SIGN})[-+−]?{_FIRST_TERM}(?: ?[-+*/^−×]++ ?{_NEXT_TERM})*+"
# Consume the full label of an unmatched closing parenthesis so its digits are not read as a number.
_EXPRESSION = f"(?iU){LABEL_PATTERN}|{_SUM}"
_PREDICTOR = rf"(?<!\p{{L}}){build_alternation(PREDICTOR_NAMES)}s?(?!\p{{L}})"
_IS_FORMULA = rf"(?isU)\A(?=.*\d)(?=.*(?:[*/^×]|\w ?\()).*{_PREDICTOR}"

_SENTENCE_BREAK = r"(?<=[.!?]) (?=\p{Lu})"

# Unicode private-use character used as a clause delimiter.
_BREAK_MARKER = "\ue003"
_PROSE = f"[^{FORMULA_PLACEHOLDER}]"
_YEAR = r"(?:1[89]|20)\d\d"
# In order of precedence. A "y" between two author names is not a clause boundary.
_CONJUNCTION_PATTERNS = (
    r";| (?:pero|mientras|aunque|sino|en cambio) ",
    rf" y (?!\w+ \(?{_YEAR})",
    ", ",
)
_FIRST_CONJUNCTION = "|".join(
    f"{_PROSE}*?(?:{pattern})" for pattern in _CONJUNCTION_PATTERNS
)
_CLAUSE_END = rf"(?iU){FORMULA_PLACEHOLDER}(?:{_FIRST_CONJUNCTION})(?=(?>{_PROSE}*?\w){_PROSE}*+{FORMULA_PLACEHOLDER})"

# Author and year, with an optional suffix: "Pérez (1998)", "Pérez et al. 1998-b2".
_CITATION_PATTERN = rf"(?U)\b\p{{Lu}}[\p{{L}}\p{{M}}]{{2,}}(?: et al\.?| y \p{{Lu}}\w+)? \(?{_YEAR}[\w-]*"

# Matches a phrase that mentions another taxon only for contrast.
_COMPARISON = rf"(?i),? (?:que [\w ]*?confund\w+ con|a diferencia de|no para) [^,;{FORMULA_PLACEHOLDER}]*+"
# Common words that could be mistaken for a genus or a species epithet.
_STOP_WORDS = """aunque como desde entre esta este falta figura hasta mientras para pero salvo
    sobre tras"""
_STANCE_PATTERN = build_alternation([*POSITIVE_CUES, *NEGATIVE_CUES])
_NAME_START = (
    rf"\b(?!(?i:{_STANCE_PATTERN}|{build_alternation(_STOP_WORDS.split())}\b))"
)
_GENUS = rf"{_NAME_START}[A-Z][a-z]{{3,}}\b(?! \(?{_YEAR})"
_BINOMIAL = rf"{_GENUS} {_NAME_START}(?:[a-z]{{4,}}|spp?)\b"
# Fallback patterns for unknown taxa, from highest to lowest confidence.
_TAXON_PATTERNS = (
    rf"(?<=\b[Pp]ara |\brodales de )(?:{_BINOMIAL}|{_GENUS})",
    rf"(?<!\b[Ee]n ){_BINOMIAL}",
)

_CLAUSE_KEY = ["sentence_no", "clause_no"]


def extract_formula_mentions(
    notes: DataFrame,
    taxa: DataFrame,
    sources: DataFrame,
    scope_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per formula in ``text``, with its clause's ``stance``, ``taxon`` and source.

    The other columns of ``notes`` identify a note. ``taxa`` and ``sources`` are lookup tables of
    known values; if ``scope_keys`` is given, an entry applies only to notes matching on those keys.
    """
    note_keys = [name for name in notes.columns if name != "text"]
    clauses = materialize(_split_clauses(notes, note_keys))
    fallback_taxa = (
        F.regexp_substr("prose", F.lit(f"(?U){pattern}")) for pattern in _TAXON_PATTERNS
    )
    citation = F.replace(F.regexp_substr("prose", F.lit(_CITATION_PATTERN)), F.lit("("))
    matched_taxa = _match_listed_taxa(
        clauses, [*note_keys, *_CLAUSE_KEY], taxa, scope_keys
    )
    annotated_df = (
        join_on(
            clauses, matched_taxa, [*note_keys, *_CLAUSE_KEY], "left", nulls_match=True
        )
        .withColumn("signed", mark_polarity(_normalize_text("prose")))
        .withColumns(
            {"taxon": F.coalesce("listed_taxon", *fallback_taxa), "cited": citation}
        )
        .withColumn("spelling", _normalize_text("cited"))
    )
    return (
        join_on(
            annotated_df,
            _build_source_aliases(sources, scope_keys),
            [*scope_keys, "spelling"],
            "left",
        )
        .selectExpr("*", "posexplode(formulas) AS (place, ecuacion_raw)")
        .select(
            *note_keys,
            *exprs(
                "sentence_no", "n_earlier + place + 1 AS formula_no", "ecuacion_raw"
            ),
            normalize_documented_aliases("ecuacion_raw").alias("ecuacion_normalizada"),
            formula_status("ecuacion_raw").alias("status"),
            classify_stance(F.col("signed"), F.col("place") + 1).alias("stance"),
            *exprs(
                "taxon",
                "coalesce(fuente_clave, cited) AS fuente_clave",
                "fuente_referencia",
            ),
        )
    )


def extract_note_equations(grid: DataFrame) -> DataFrame:
    """Run `extract_formula_mentions` on each notes sheet and enrich the results from its workbook.

    ``n_assigned`` counts the equation rows that already use the formula. A taxon or source missing
    from the note is filled in if those rows have exactly one distinct non-null value for it.
    """
    cells = grid.filter(f"sheet = '{NOTES_SHEET}'").selectExpr(
        *SHEET_ROW, "posexplode(cells)"
    )
    notes = cells.selectExpr(*SHEET_ROW, "pos + 1 AS position", "col AS text")
    sources = materialize(clean_references(extract_lookup_entries(grid)))
    equations = clean_equation_rows(grid)
    taxa = equations.selectExpr("source_file", f"{CATALOG_TAXON} AS taxon")
    mentions = extract_formula_mentions(notes, taxa, sources, ["source_file"])
    return _enrich_mentions(mentions, equations, sources, ["source_file"])


def extract_report_equations(
    reports: DataFrame, applications: DataFrame, taxon_names: DataFrame
) -> DataFrame:
    """Run `extract_formula_mentions` on each report paragraph ``body``; enrich from the catalog."""
    notes = reports.selectExpr("note_id", "source_file", "body AS text")
    mentions = extract_formula_mentions(notes, taxon_names, applications)
    return _enrich_mentions(mentions, applications, applications, [])


def _normalize_text(text: Column | str) -> Column:
    """Collapse whitespace, convert to lowercase and strip Spanish accents."""
    return F.translate(F.lower(squish(text)), "áéíóúüñ\u0301\u0303\u0308", "aeiouun")


def _split_clauses(notes: DataFrame, note_keys: Sequence[str]) -> DataFrame:
    """Return the ``formulas`` and remaining ``prose`` of each clause that contains a formula."""
    sentences = (
        notes.select(*note_keys, F.posexplode(F.split(squish("text"), _SENTENCE_BREAK)))
        .filter(
            F.col("col").rlike(r"\d")
            & F.col("col").rlike(f"(?iU){build_alternation(PREDICTOR_NAMES)}")
        )
        .withColumn("text", F.translate("col", FORMULA_PLACEHOLDER + _BREAK_MARKER, ""))
        .selectExpr(*note_keys, "pos + 1 AS sentence_no", "text")
    )

    def classify_segment(segment: Column, index: Column) -> Column:
        is_formula = (index % 2 == 1) & segment.rlike(_IS_FORMULA)
        return F.struct(segment.alias("text"), is_formula.alias("hit"))

    # Splitting on the delimiter puts text at even indices and expressions at odd indices.
    delimited = F.regexp_replace(
        label_parentheses("text"), _EXPRESSION, f"{_BREAK_MARKER}$0{_BREAK_MARKER}"
    )
    segments = F.transform(
        F.split(strip_labels(delimited), _BREAK_MARKER), classify_segment
    )
    prose = F.expr(
        f"array_join(transform(pieces, p -> IF(p.hit, '{FORMULA_PLACEHOLDER}', p.text)), '')"
    )
    parsed_columns = {
        "found": F.expr("filter(pieces, p -> p.hit).text"),
        "clauses": F.split(
            F.regexp_replace(prose, _CLAUSE_END, f"$0{_BREAK_MARKER}"), _BREAK_MARKER
        ),
    }
    formula_offset = f"regexp_count(array_join(slice(clauses, 1, clause_no), ''), '{FORMULA_PLACEHOLDER}')"
    return (
        with_columns_evaluated_once(
            with_columns_evaluated_once(sentences, {"pieces": segments}), parsed_columns
        )
        .selectExpr("*", "posexplode(clauses) AS (clause_no, clause)")
        .selectExpr(
            "*",
            f"{formula_offset} AS n_earlier",
            f"regexp_count(clause, '{FORMULA_PLACEHOLDER}') AS n_own",
        )
        .filter("n_own > 0")
        .select(
            *note_keys,
            *_CLAUSE_KEY,
            *exprs("n_earlier", "slice(found, n_earlier + 1, n_own) AS formulas"),
            F.regexp_replace("clause", _COMPARISON, "").alias("prose"),
        )
    )


def _match_listed_taxa(
    clauses: DataFrame,
    clause_keys: Sequence[str],
    taxa: DataFrame,
    scope_keys: Sequence[str],
) -> DataFrame:
    """Return the first known taxon (``listed_taxon``) in each clause, ignoring spacing and case."""
    taxon_lookup = taxa.groupBy(
        *scope_keys, _normalize_text("taxon").alias("pair")
    ).agg(F.max("taxon").alias("name"))
    bigrams = F.regexp_extract_all(
        _normalize_text("prose"), F.lit(r"\b(?=([a-z]+ [a-z]+))"), 1
    )
    candidates = clauses.select(
        *clause_keys, F.posexplode(bigrams).alias("place", "pair")
    )
    return (
        join_on(candidates, taxon_lookup, [*scope_keys, "pair"])
        .groupBy(*clause_keys)
        .agg(F.expr("min_by(name, place) AS listed_taxon"))
    )


def _build_source_aliases(sources: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    """Map each ``spelling`` to a source by its key, or by its author and year if unambiguous."""
    citations = _get_citations(sources, scope_keys).withColumn(
        "key", _normalize_text("fuente_clave")
    )
    aliases = F.array_distinct(
        F.array("key", F.regexp_substr("key", F.lit(f"^.*? {_YEAR}")))
    )
    return (
        citations.withColumn("spelling", F.explode(aliases))
        .groupBy(*scope_keys, "spelling")
        .agg(
            F.expr(
                f"max(struct(key = spelling AS is_key, {', '.join(SOURCE_COLUMNS)})) AS source"
            ),
            F.expr("count(*) AS n_sources"),
        )
        .filter("source.is_key OR n_sources = 1")
        .select(*scope_keys, "spelling", *(f"source.{name}" for name in SOURCE_COLUMNS))
    )


def _get_citations(sources: DataFrame, scope_keys: Sequence[str]) -> DataFrame:
    by_key = sources.groupBy(*scope_keys, "fuente_clave")
    return by_key.agg(F.expr("min(fuente_referencia) AS fuente_referencia"))


def _enrich_mentions(
    mentions: DataFrame,
    equations: DataFrame,
    sources: DataFrame,
    scope_keys: Sequence[str],
) -> DataFrame:
    """Add ``n_assigned``; fill a null taxon or source from matching equations if unambiguous."""

    def unique_value_sql(column: str) -> str:
        return f"IF(min({column}) = max({column}), min({column}), NULL)"

    join_keys = [*scope_keys, "ecuacion_normalizada"]
    assignments = (
        equations.withColumn(
            "ecuacion_normalizada", normalize_documented_aliases("ecuacion_raw")
        )
        .groupBy(*join_keys)
        .agg(
            *exprs(
                "count(*) AS n",
                f"{unique_value_sql(CATALOG_TAXON)} AS assigned_taxon",
                f"{unique_value_sql('fuente_clave')} AS assigned_source",
            )
        )
    )
    enriched_df = join_on(
        mentions, assignments, join_keys, "left", nulls_match=True
    ).selectExpr(
        "* EXCEPT (taxon, fuente_clave, fuente_referencia, n, assigned_taxon, assigned_source)",
        "coalesce(n, 0) AS n_assigned",
        "coalesce(taxon, assigned_taxon) AS taxon",
        "coalesce(fuente_clave, assigned_source) AS fuente_clave",
    )
    return join_on(
        enriched_df,
        _get_citations(sources, scope_keys),
        [*scope_keys, "fuente_clave"],
        "left",
    )
