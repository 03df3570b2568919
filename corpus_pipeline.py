"""Corpus pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage consumes the full output of the previous one. Every stage but the last only filters rows
and preserves all input columns, regardless of their names. Null text is treated as empty, and empty
input produces empty output. From exact dedup onward, rows with a null ``doc_id`` are dropped and
rows that share a ``doc_id`` are treated as one document. Every stage processes each text within a
single task, however long the text is.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stemwood.llm.decontamination import drop_contaminated
from stemwood.llm.exact_dedup import drop_exact_duplicates
from stemwood.llm.jaccard_join import drop_near_duplicates
from stemwood.llm.queries import build_token_report
from stemwood.llm.tables import load_corpus_table
from stemwood.llm.toxicity import drop_toxic, train_toxicity_model
from stemwood.workspace import run_in_stages


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    training_tables = (
        load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(*training_tables))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` text."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return byte-level BPE token ids per document, with digests of the ids and decoded text."""
    return build_token_report(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, *, run_name: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to the shared directory.

    Pass the ``run_name`` of an interrupted run on the same tables to skip its completed stages.
    """
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_in_stages(
        load_corpus_table(spark, sf_dir, "documents"), stages, run_name
    )
