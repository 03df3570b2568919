import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from stemwood.llm import crowds, queries
from stemwood.llm.chosen_path import SearchPlan
from stemwood.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    collect_by_id,
    find_connected_components,
    documents,
    apply_random_edits,
    reference_tokenize,
    prose,
)


def brute_force(rows, threshold=0.8):
    sizes, postings = {}, defaultdict(list)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        shingles = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (sizes[a] + sizes[b] - n) >= threshold
    ]
    components = find_connected_components(sizes, links)
    n_links = Counter(node for link in links for node in link)
    return {doc_id: (components[doc_id], n_links[doc_id]) for doc_id in sizes}


def run_jaccard_join(spark, rows, **options):
    return collect_by_id(
        jaccard_join(documents(spark, rows), **options), "class_id", "n_links"
    )


def edge_case_corpus():
    """Build near-threshold pairs, a dense cluster, a chain, duplicates and shared boilerplate."""
    rng = random.Random(3)
    texts = [None, "", "?!", "?!", "two words", "Two, words!", "two other words"]
    for _ in range(40):
        text = prose(rng, rng.randint(40, 200))
        texts += [text, apply_random_edits(rng, text, rng.randint(1, 4))]
    template, chain_text, footer = prose(rng, 120), prose(rng, 100), prose(rng, 50)
    texts += [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(120)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(60)]
    texts += [f"{prose(rng, 25)} {footer}" for _ in range(80)]
    numbers = [str(number) for number in range(14)]
    texts += [" ".join(numbers), " ".join(numbers[:12]), " ".join(numbers[3:])]
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))


def two_template_corpus():
    """Build near-duplicates and templated pages from two templates too similar to separate."""
    rng = random.Random(5)
    common_prefix = prose(rng, 85)
    templates = [f"{common_prefix} {prose(rng, n_words)}" for n_words in (12, 20)]
    texts = [
        apply_random_edits(rng, rng.choice(templates), rng.randint(0, 3))
        for _ in range(220)
    ]
    texts += [
        f"{rng.choice(templates)} {prose(rng, rng.randint(5, 40))}" for _ in range(120)
    ]
    return list(
        enumerate(
            [
                *texts,
                *texts[::9],
                *(apply_random_edits(rng, text, 1) for text in texts[::7]),
            ]
        )
    )


@pytest.mark.parametrize("small_bucket", [512, 16])
def test_clusters_and_link_counts_match_brute_force(spark, small_bucket):
    rows = edge_case_corpus()
    assert run_jaccard_join(spark, rows, small_bucket=small_bucket) == brute_force(rows)


@pytest.mark.parametrize(("threshold", "count_links"), [(0.8, True), (0.85, False)])
def test_oversized_bucket_with_two_templates_matches_brute_force(
    spark, threshold, count_links
):
    rows = two_template_corpus()
    result = jaccard_join(
        documents(spark, rows), threshold, small_bucket=4, count_links=count_links
    )
    expected = {
        key: row[: 1 + count_links] for key, row in brute_force(rows, threshold).items()
    }
    assert {row[0]: row[1:] for row in result.collect()} == expected


@pytest.mark.parametrize("n_texts", [1_000, 4_000])
def test_templated_pages_and_near_duplicates_shuffle_once_without_tiling(
    spark, monkeypatch, n_texts
):
    rng, shuffled_counts = random.Random(6), []
    template = prose(rng, 150)
    original = prose(rng, 200)
    pages = [f"{template} {prose(rng, 50)}" for _ in range(n_texts)]
    near_duplicates = [
        apply_random_edits(rng, original, rng.randint(1, 2)) for _ in range(n_texts)
    ]

    def by_block_spy(df, original_by_block=crowds._by_block):
        shuffled_counts.append(df.filter("text IS NOT NULL").count())
        return original_by_block(df)

    monkeypatch.setattr(crowds, "_by_block", by_block_spy)
    monkeypatch.setattr(crowds, "in_tiles", None)
    assert run_jaccard_join(spark, enumerate(pages + near_duplicates)) == {
        doc_id: (doc_id, 0) if doc_id < n_texts else (n_texts, n_texts - 1)
        for doc_id in range(2 * n_texts)
    }
    n_core_rows, n_diff_rows = shuffled_counts
    assert n_core_rows < 3 * 512 and n_diff_rows <= 2 * n_texts


def test_near_duplicates_report_matches_brute_force(spark, data_dir):
    rows = collect_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    ).items()
    expected = {key: (*row, row[0] == key) for key, row in brute_force(rows).items()}
    report = queries.near_duplicates(spark, data_dir)
    assert collect_by_id(report, "class_id", "n_links", "kept") == expected


def test_disabling_link_counts_does_not_change_clusters(spark):
    rows = edge_case_corpus()
    result = jaccard_join(documents(spark, rows), small_bucket=16, count_links=False)
    assert dict(result.collect()) == {
        doc_id: row[0] for doc_id, row in brute_force(rows).items()
    }


def test_deduplication_handles_long_texts_and_null_or_duplicate_ids(spark):
    rng = random.Random(4)
    long_text = prose(rng, 300_000)
    rows = [
        (5, long_text),
        (2, apply_random_edits(rng, long_text, 500)),
        (7, None),
        (7, None),
        (None, long_text),
        (9, ""),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(deduplicated_df, "class_id") == {
        2: "extra",
        7: "extra",
        9: "extra",
    }


def test_empty_table(spark):
    assert run_jaccard_join(spark, []) == {}


def test_run_count_increases_with_bucket_depth_and_recall():
    baseline = SearchPlan(0.8, 0.9, 256)
    strict = SearchPlan(0.8, 0.9999, 256)
    assert baseline.n_runs(3) < baseline.n_runs(12) < strict.n_runs(12)
    assert strict.min_shared_tokens < baseline.min_shared_tokens < 0.8 * 128
    assert SearchPlan(1.0, 0.9999, 256).n_runs(12) == 1
