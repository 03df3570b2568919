"""Queries that run each corpus operator on a data directory, with signature ``(spark, data_dir)``.

The results are reports that summarise the operators' text and token output as counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.llm.bpe import Vocabulary, encode_and_decode
from stemwood.llm.decontamination import find_contamination
from stemwood.llm.exact_dedup import find_exact_duplicates
from stemwood.llm.fill_in_middle import fill_in_middle, restore_text
from stemwood.llm.html_extraction import extract_main_text
from stemwood.llm.jaccard_join import jaccard_join
from stemwood.llm.language_id import identify_language, train_language_model
from stemwood.llm.license_templates import FRAGMENT, LICENSE_NAMES
from stemwood.llm.licenses import scan_licenses
from stemwood.llm.pii import replace_pii
from stemwood.llm.simhash import find_simhash_duplicates
from stemwood.llm.suffix_dedup import remove_repeated_passages
from stemwood.llm.tables import load_corpus_table
from stemwood.llm.toxicity import score_toxicity, train_toxicity_model

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Spark redacts a config value from logs if its key contains "secret".
SURROGATE_KEY_SETTING = "spark.stemwood.surrogate.secret"
# The fold held out from each model's training data, as (fold, n_folds).
_TOXICITY_HOLDOUT_FOLD = (2, 4)
_LANGUAGE_HOLDOUT_FOLD = (1, 3)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in a fold, based on the CRC-32 of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def build_token_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {RANKS_FILE}")
    vocabulary = Vocabulary.read(os.path.join(vocab_dir, RANKS_FILE))
    return encode_and_decode(docs.select("doc_id", "text"), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    clusters = jaccard_join(load_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.expr("class_id = doc_id"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, and a digest of the remainder."""
    return remove_repeated_passages(
        load_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded bytes."""
    return build_token_report(load_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_duplicates(load_corpus_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(*_TOXICITY_HOLDOUT_FOLD)
    model = train_toxicity_model(docs, labels.filter(~is_held_out))
    scored = score_toxicity(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    )
    return scored.drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions by name (``base``) or contains a notice for.

    The score increases with the longest exact match: 0 for no match, 0.5 for four words, and
    approaching 1 beyond that. A license fragment counts as four words.
    """
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    families = [label for label, _ in LICENSE_NAMES]
    base_matches = F.filter("licenses", lambda match: match["label"].isin(families))

    def get_match_length(match: Column) -> Column:
        return F.when(match["label"].endswith(FRAGMENT), 4).otherwise(match["n_exact"])

    return (
        scan_licenses(docs)
        .withColumns(
            {
                "base": base_matches,
                "n_exact": F.array_max(F.transform("licenses", get_match_length)),
            }
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_distinct(licenses.label)), ',') AS labels",
            "1 - pow(0.5D, coalesce(n_exact, 0) / 4) AS score",
        )
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the surrogate spans.

    The key is read from the ``spark.stemwood.surrogate.secret`` session config, if set.
    """
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    pseudonymised = replace_pii(docs, key.encode() if key else None)
    return pseudonymised.withColumn("n_entities", F.size("entities").cast("long"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, load_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = load_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = load_corpus_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", in_fold(*_LANGUAGE_HOLDOUT_FOLD).alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), model).drop("text")


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split points and digests of the output and restored text."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return restore_text(fill_in_middle(docs)).selectExpr(
        "doc_id",
        "n_units AS n",
        "form",
        "prefix_chars",
        "middle_chars",
        "sha2(output, 256) AS output_sha256",
        "sha2(restored, 256) AS restored_sha256",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ``doc_id`` in its cluster."""
    return find_simhash_duplicates(
        load_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )
