import hashlib
import os
import random

import pytest

import corpus_pipeline
from tests.llm.corpora import collect_by_id, documents, apply_random_edits, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Create a data directory with 200 clean documents, followed by ones each stage must drop."""
    rng = random.Random(14)
    clean = [None, *(prose(rng, 150) for _ in range(199))]
    question = prose(rng, 30)
    # The insults are synthetic test data.
    toxic = [f"{prose(rng, 60)} you idiot, stupid moron" for _ in range(40)]
    duplicates = [
        clean[1],
        clean[2].replace(" ", "\n"),
        "",
        apply_random_edits(rng, clean[3], 1),
    ]
    rows = list(
        enumerate([*clean, *toxic, *duplicates, f"{prose(rng, 100)} {question}"])
    )
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(0, 240, 2)]
    tables = {
        "documents": documents(spark, [*rows, rows[5], (None, "no id")]),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, question)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_only_clean_documents_are_tokenized(spark, corpus):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_entries = set(os.listdir(checkpoint_dir))
    token_counts = collect_by_id(corpus_pipeline.run(spark, corpus), "n_tokens")
    assert (
        sorted(token_counts) == list(range(200))
        and token_counts[0] == 0 < token_counts[1]
    )
    (new_entry,) = set(os.listdir(checkpoint_dir)) - existing_entries
    assert new_entry.startswith("tokenize-")


@pytest.fixture(scope="module")
def long_text():
    return prose(random.Random(23), 200_000)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("toxicity", {4}),
        ("exact_dedup", {2}),
        ("near_dedup", {2, 3}),
        ("decontamination", {5}),
    ],
)
def test_each_filter_stage_drops_only_its_target_documents(
    spark, corpus, long_text, stage, dropped
):
    rng, (question,) = random.Random(24), spark.read.parquet(
        f"{corpus}/benchmark.parquet"
    ).head(1)
    texts = [
        None,
        long_text,
        long_text.replace(" ", " \t"),
        apply_random_edits(rng, long_text, 100),
    ]
    # The insults are synthetic test data.
    texts += [
        f"{prose(rng, 60)} you idiot, stupid moron",
        f"{prose(rng, 9)} {question.text}",
    ]
    docs = documents(spark, enumerate(texts))
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, corpus)
    assert filtered_df.columns == docs.columns
    assert collect_by_id(filtered_df, "text") == {
        i: text for i, text in enumerate(texts) if i not in dropped
    }


def test_tokenize_stage_does_not_truncate_long_text(spark, corpus, long_text):
    (row,) = corpus_pipeline.tokenize(
        spark, documents(spark, [(1, long_text)]), corpus
    ).collect()
    assert row.decoded_sha256 == hashlib.sha256(long_text.encode()).hexdigest()
    assert row.n_tokens == len(row.token_ids) > 200_000


def test_stages_preserve_columns_on_empty_input(spark, corpus):
    docs = documents(spark, [])
    results = [stage(spark, docs, corpus) for _, stage in corpus_pipeline.STAGES]
    assert all(result.columns == docs.columns for result in results[:-1])
    assert all(result.isEmpty() for result in results)
