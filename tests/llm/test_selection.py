import random

import pytest

from stemwood.llm import selection
from stemwood.llm.documents import store
from stemwood.llm.selection import (
    filter_by_ids,
    exclude_documents_by_ids,
    deduplicate_by_doc_id,
)
from tests.llm.corpora import collect_by_id, documents


def store_doc_ids(spark, ids):
    return store(spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long"))


def count_shuffled_text_rows(df):
    """Run a query and count the records written by shuffles that include a ``text`` column."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    n_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and "text" in node.schema().catalogString():
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
    return n_rows


@pytest.mark.parametrize(
    ("max_rows", "n_bits"),
    [(1000, selection.SIEVE_BITS), (10, selection.SIEVE_BITS), (10, 101)],
    ids=["broadcast", "roomy sieve", "crowded sieve"],
)
def test_all_filter_strategies_select_same_rows(spark, monkeypatch, max_rows, n_bits):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(selection, "SIEVE_BITS", n_bits)
    ids = [-(2**63), 2**63 - 1, *random.Random(3).sample(range(-(2**40), 2**40), 200)]
    ids += [*range(32_700, 32_800), *range(32_700 + n_bits, 32_800 + n_bits)]
    docs = documents(
        spark, [(None, "no id"), *((doc_id, str(doc_id)) for doc_id in ids)]
    )
    docs = docs.selectExpr("0 AS page", "0 AS bits", "*")
    ids_df = store_doc_ids(spark, [*ids[::3], *ids[::9], None, 5])

    matched_df = filter_by_ids(docs, ids_df)
    unmatched_df = exclude_documents_by_ids(docs, ids_df)
    assert matched_df.columns == unmatched_df.columns == docs.columns
    assert collect_by_id(matched_df, "text") == {
        doc_id: str(doc_id) for doc_id in ids[::3]
    }
    assert collect_by_id(unmatched_df, "text") == {
        doc_id: str(doc_id) for doc_id in {*ids} - {*ids[::3]}
    }


def test_large_id_list_shuffles_only_matching_texts(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(selection, "MAX_BROADCAST_ROWS", 10)
    docs = documents(spark, [(i << 20, f"text {i}") for i in range(1000)])
    ids_df = store_doc_ids(spark, [i << 20 for i in range(0, 1000, 10)])
    assert count_shuffled_text_rows(filter_by_ids(docs, ids_df)) == 100
    assert count_shuffled_text_rows(exclude_documents_by_ids(docs, ids_df)) == 0


def test_deduplication_shuffles_only_texts_with_duplicate_ids(spark, like_a_cluster):
    docs = documents(spark, [(7, "text 8"), *((i, f"text {i}") for i in range(999))])
    assert 0 < count_shuffled_text_rows(deduplicate_by_doc_id(docs)) <= 2
    assert collect_by_id(deduplicate_by_doc_id(docs), "text") == {
        n: f"text {n + (n == 7)}" for n in range(999)
    }
