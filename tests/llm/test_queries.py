"""Check the corpus queries on the input tables against SQL, labels and the source HTML."""

import hashlib
import html
import re
import zlib

import duckdb
import pytest

from stemwood.llm import comparison_sql, queries
from tests.llm.corpora import collect_by_id


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for table in ("benchmark", "documents", "labels", "pages"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, comparison_sql.EXACT_DUPLICATES_SQL),
        (queries.decontamination, comparison_sql.CONTAMINATION_SQL),
        (queries.license_scan, comparison_sql.LICENSE_NAMES_SQL),
        (queries.infilling_round_trip, comparison_sql.INFILLING_SQL),
    ],
    ids=["exact_dedup", "decontamination", "license_scan", "infilling"],
)
def test_query_matches_sql(spark, data_dir, database, query, sql):
    expected = database.sql(sql)
    actual = collect_by_id(query(spark, data_dir), *expected.columns[1:])
    assert actual == {row[0]: row[1:] for row in expected.fetchall()}


def test_bpe_round_trip_preserves_text(spark, data_dir, database):
    texts = database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    expected = {
        doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in texts
    }
    assert (
        collect_by_id(queries.bpe_round_trip(spark, data_dir), "decoded_sha256")
        == expected
    )


@pytest.mark.parametrize(
    ("query", "column", "truth", "least"),
    [
        (queries.language_id, "lang_pred", "SELECT doc_id, lang FROM documents", 0.98),
        (queries.toxicity, "predicted", "SELECT doc_id, toxic FROM labels", 0.95),
    ],
    ids=["language_id", "toxicity"],
)
def test_held_out_accuracy(spark, data_dir, database, query, column, truth, least):
    actual = collect_by_id(query(spark, data_dir).filter("held_out"), column)
    labels = [
        row
        for row in database.sql(truth).fetchall()
        if row[0] in actual and None not in row
    ]
    assert sum(actual[doc_id] == label for doc_id, label in labels) >= least * len(
        labels
    )


@pytest.mark.parametrize(
    ("query", "table", "column", "wrong", "fold", "n_folds"),
    [
        (queries.toxicity, "labels", "toxic", "1 - toxic", 2, 4),
        (queries.language_id, "documents", "lang", "'xx'", 1, 3),
    ],
    ids=["toxicity", "language_id"],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, table, column, wrong, fold, n_folds
):
    corrupt_expr = (
        f"IF(crc32(string(doc_id)) % {n_folds} = {fold}, {wrong}, {column}) AS {column}"
    )
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        df = (
            df.selectExpr(f"* EXCEPT ({column})", corrupt_expr) if name == table else df
        )
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    scores = collect_by_id(query(spark, data_dir), "score")
    assert collect_by_id(query(spark, str(tmp_path)), "held_out", "score") == {
        doc_id: (
            zlib.crc32(b"%d" % doc_id) % n_folds == fold,
            pytest.approx(score, abs=1e-5),
        )
        for doc_id, score in scores.items()
    }


def test_only_pii_is_replaced(spark, data_dir, database):
    actual = collect_by_id(queries.pii_surrogates(spark, data_dir), "text")
    pii_regex = re.compile(
        r"[\w.]+@[\w.]+\w|\d{3}-\d{4}|\d+(?:\.\d+){3}|\d{16}|[0-9a-fA-F]{40}"
    )
    for doc_id, text in database.sql("SELECT doc_id, text FROM documents").fetchall():
        pii_values = pii_regex.findall(text or "")
        assert not any(value in actual[doc_id] for value in pii_values)
        assert (
            len(actual[doc_id]) == len(text) if pii_values else actual[doc_id] == text
        )


def test_html_extraction_returns_article_text(spark, data_dir, database):
    actual = {
        row.page_id: row.text
        for row in queries.html_extraction(spark, data_dir).collect()
    }
    for page_id, page in database.sql(
        "SELECT page_id, coalesce(html, '') FROM pages"
    ).fetchall():
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page_id] == "\n".join(filter(None, blocks))
