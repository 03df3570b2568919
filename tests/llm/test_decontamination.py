import random

from stemwood.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    reference_tokenize,
    prose,
)

COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS words"
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    expected = {}
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
            contaminated,
        )
    return expected


def test_contamination_matches_brute_force(spark):
    rng = random.Random(7)
    first = prose(rng, 40)
    second = prose(rng, 25)
    ngram = prose(rng, 13)
    items = [
        (1, first),
        (1, first),
        (2, f"{second} {first}"),
        (10, ngram),
        (None, "no id at all"),
    ]
    items += [
        (4, "Ba, de!"),
        (5, "zü"),
        (6, None),
        (7, "?"),
        (8, "o " * 30),
        (9, "a b c d e f g"),
    ]
    texts = [
        None,
        "",
        first,
        first.upper(),
        ngram.rsplit(" ", 1)[0],
        "o " * 12,
        "o " * 30_000,
    ]
    texts += ["No id at all.", "a b c d e f", "b c d e f g", prose(rng, 100_000)]
    texts += [f"{ngram} " + "filler " * n_words for n_words in (247, 248)]
    texts += [
        f"{prose(rng, 30)} {apply_random_edits(rng, first, 2)}. {second}"
        for _ in range(60)
    ]
    rows = list(enumerate(texts))
    actual = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert collect_by_id(actual, *COLUMNS) == brute_force(rows, items)


def test_longer_prefix_matches_ngrams_with_one_substituted_word(spark):
    words = [f"w{i}" for i in range(13)]
    rows = [
        (pos, " ".join([*words[:pos], "other", *words[pos + 1 :]])) for pos in range(13)
    ]
    rows.append((13, " ".join(words[:4] + ["other"] * 5 + words[9:])))
    items = benchmark(spark, [(1, " ".join(words))])
    actual = find_contamination(
        documents(spark, rows), items, shingle_words=3, max_missing=3
    )
    assert collect_by_id(actual, "spans") == {pos: [(0, 13)] for pos in range(13)} | {
        13: []
    }


def test_drop_contaminated_removes_duplicate_and_null_ids(spark):
    docs = documents(
        spark, [(1, "a b"), (2, "clean"), (2, "clean"), (None, "clean"), (3, None)]
    )
    result = drop_contaminated(docs, benchmark(spark, [(1, "A. B.")]))
    assert result.columns == docs.columns and collect_by_id(result, "text") == {
        2: "clean",
        3: None,
    }


def test_empty_tables(spark):
    actual = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_by_id(actual, *COLUMNS) == {1: (2, 0, [], False)}
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
