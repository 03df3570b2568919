"""Queries that reconcile recorded taxon names with the reference list."""

from pyspark.sql import DataFrame, SparkSession

from stemwood.operators import taxa
from stemwood.operators.measurements import count_measurements_per_taxon
from stemwood.queries.inputs import load_applications
from stemwood.sources.tables import load_table


def match_taxon_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match measurement and catalog taxa to the reference list within edit distance 2."""
    measurements = load_table(spark, data_dir, "tree_measurements")
    names = taxa.collect_taxon_names(measurements, load_applications(spark, data_dir))
    matches = taxa.match_spellings(names, load_table(spark, data_dir, "taxon_names"))
    return matches.select("written_name", "listed_name", "distance", "n_measurements")


def resolve_taxon_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted name and measurement count for each name in the reference list."""
    resolved = taxa.resolve_synonyms(load_table(spark, data_dir, "taxon_names"))
    taxon_counts = count_measurements_per_taxon(
        load_table(spark, data_dir, "tree_measurements")
    )
    return resolved.join(taxon_counts, "taxon", "left").fillna(0, "n_measurements")
