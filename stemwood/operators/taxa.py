"""Fuzzy-match entered taxon names to the reference list and resolve synonyms to accepted names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.functions.text import fold_name
from stemwood.operators.frames import join_on
from stemwood.operators.measurements import count_measurements_per_taxon
from stemwood.schemas import CATALOG_TAXON
from stemwood.workspace import checkpoint, materialize


def collect_taxon_names(measurements: DataFrame, applications: DataFrame) -> DataFrame:
    """Return each ``written_name`` in the measurements or catalog, with its ``n_measurements``."""
    catalog_names = applications.filter(f"{CATALOG_TAXON} IS NOT NULL").selectExpr(
        CATALOG_TAXON, "0L"
    )
    return (
        count_measurements_per_taxon(measurements)
        .union(catalog_names)
        .groupBy(F.expr("taxon AS written_name"))
        .agg(F.expr("sum(n_measurements) AS n_measurements"))
    )


def match_spellings(
    names: DataFrame, taxon_names: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add the nearest ``listed_name`` and its edit ``distance`` to each distinct ``written_name``.

    Spacing, case and accents are ignored. If a listed name is split into ``max_edits + 1``
    segments, any spelling within ``max_edits`` contains one of them unchanged at nearly the same
    position. Names are therefore joined on segments, and only those that share one are compared
    (Li et al., "PASS-JOIN", 2011).
    """
    start = f"int(piece_no * size DIV {max_edits + 1})"
    length = f"int((piece_no + 1) * size DIV {max_edits + 1}) - {start}"
    segment_indices = f"explode(sequence(0, {max_edits})) AS piece_no"
    reference_segments = (
        taxon_names.select("taxon", fold_name("taxon").alias("listed"))
        .selectExpr("*", "length(listed) AS size", segment_indices)
        .selectExpr("*", f"substr(listed, 1 + {start}, {length}) AS piece")
    )
    # The first unchanged segment has at most one edit per segment before it, and likewise after it.
    alignments = ", ".join(
        f"struct({segment_idx}, {length_diff}, {shift})"
        for segment_idx in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    )
    normalized = checkpoint(names.withColumn("folded", fold_name("written_name")))
    probes = (
        normalized.selectExpr(
            "*", f"inline(array({alignments})) AS (piece_no, growth, shift)"
        )
        .selectExpr("*", "length(folded) - growth AS size")
        .selectExpr("*", f"substr(folded, 1 + {start} + shift, {length}) AS piece")
    )
    best_matches = (
        join_on(probes, reference_segments, ["size", "piece_no", "piece"])
        .selectExpr("written_name", "taxon", "levenshtein(folded, listed) AS distance")
        .groupBy("written_name")
        .agg(F.expr("min(struct(distance, taxon <> written_name, taxon)) AS nearest"))
        .filter(f"nearest.distance <= {max_edits}")
    )
    return normalized.join(best_matches, "written_name", "left").selectExpr(
        *names.columns, "nearest.taxon AS listed_name", "nearest.distance AS distance"
    )


def resolve_synonyms(taxon_names: DataFrame) -> DataFrame:
    """Resolve each name transitively to its ``accepted_name``, with no limit on ``n_steps``.

    The ``status`` is ``accepted``, ``synonym``, ``dangling`` if the chain reaches an unlisted name,
    or ``loop``. Pointer jumping doubles the distance covered in each iteration. Once an iteration
    resolves no chain, all remaining chains lead into cycles.
    """
    chains = taxon_names.selectExpr(
        "taxon",
        "coalesce(replaced_by, taxon) AS reached",
        "bigint(replaced_by IS NOT NULL) AS n_steps",
        "IF(replaced_by IS NULL, 'accepted', NULL) AS ending",
    )
    prev_n_unresolved = None
    n_unresolved = chains.filter("ending IS NULL").count()
    while n_unresolved not in (0, prev_n_unresolved):
        next_hops = chains.selectExpr(
            "struct(reached, n_steps, ending) AS onward", "taxon AS reached"
        )
        chains = materialize(
            join_on(chains, next_hops, ["reached"], "left").selectExpr(
                "taxon",
                "coalesce(onward.reached, reached) AS reached",
                "n_steps + onward.n_steps AS n_steps",
                "IF(onward IS NULL, 'dangling', onward.ending) AS ending",
            )
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = chains.filter("ending IS NULL").count()
    return chains.selectExpr(
        "taxon",
        "IF(ending = 'accepted' AND n_steps > 0, 'synonym', coalesce(ending, 'loop')) AS status",
        "IF(ending = 'accepted', reached, NULL) AS accepted_name",
        "IF(ending = 'accepted', int(n_steps), NULL) AS n_steps",
    )


def build_name_corrections(trees: DataFrame, taxon_names: DataFrame) -> DataFrame:
    """Map each resolvable ``taxon`` in ``trees`` to its ``accepted_name``."""
    names = (
        trees.filter("taxon IS NOT NULL").selectExpr("taxon AS written_name").distinct()
    )
    accepted = resolve_synonyms(taxon_names).selectExpr(
        "taxon AS listed_name", "accepted_name"
    )
    return (
        match_spellings(names, taxon_names)
        .join(accepted, "listed_name")
        .selectExpr("written_name AS taxon", "accepted_name")
    )
