import math
import random
import re
from collections import Counter
from dataclasses import replace
from functools import reduce
from string import ascii_lowercase

import numpy as np
import pytest

from stemwood.llm.language_id import (
    generate_codewords,
    identify_language,
    train_language_model,
)
from tests.llm.corpora import collect_by_id, documents

LANGUAGES = [f"l{number}" for number in range(9)]


def generate_sentence(rng, language, n_words=30):
    """Generate a sentence in a synthetic language with its own twelve syllables."""
    language_rng = random.Random(language)
    syllables = ["".join(language_rng.choices(ascii_lowercase, k=2)) for _ in range(12)]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").selectExpr(
        "*", "0 AS draw"
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    rows = [
        (generate_sentence(rng, language), language)
        for language in LANGUAGES * 30 + ["l0"] * 900
    ]
    edge_cases = [(None, "l1"), ("", "l2"), ("123", "digits"), ("abc", None), rows[0]]
    return train_language_model(
        create_labelled_df(spark, rows + edge_cases), max_rows=200
    )


def test_identifies_rare_languages_in_held_out_texts(spark, model):
    rng = random.Random(12)
    expected = dict(enumerate(LANGUAGES * 10))
    docs = documents(
        spark,
        [(i, generate_sentence(rng, language)) for i, language in expected.items()],
    )
    assert model.languages == tuple(LANGUAGES)
    actual = collect_by_id(identify_language(docs, model), "lang_pred", "ambiguous")
    assert actual == {i: (language, False) for i, language in expected.items()}


def test_handles_mixed_language_long_and_non_alphabetic_texts(spark, model):
    rng = random.Random(13)
    mixed_text = (
        f"{generate_sentence(rng, 'l1', 200)} {generate_sentence(rng, 'l2', 200)}"
    )
    long_text = (
        f"{generate_sentence(rng, 'l1', 2_000)} {generate_sentence(rng, 'l3', 400_000)}"
    )
    docs = documents(
        spark,
        [
            (1, mixed_text),
            (None, long_text),
            (2, None),
            (2, None),
            (3, ""),
            (4, "1 + 2"),
        ],
    )
    mixed_row, long_row, *others = identify_language(docs, model).drop("text").collect()
    assert mixed_row.ambiguous and {mixed_row.lang_pred, mixed_row.runner_up} == {
        "l1",
        "l2",
    }
    assert long_row.lang_pred == "l3" and 0.5 < long_row.score <= 1
    assert [(row.lang_pred, row.score, row.ambiguous) for row in others] == [
        ("und", 0, True)
    ] * 4
    assert identify_language(documents(spark, []), model).collect() == []


def reference_prediction(model, text):
    data = re.sub(r"[^a-z\x80-\U0010ffff]", " ", f" {text.lower()} ").encode()
    ngrams = [
        data[i : i + size] for size in range(1, 5) for i in range(len(data) - size + 1)
    ]
    buckets = Counter(
        reduce(lambda acc, byte: (acc + byte) * 0x9E3779B1 % 2**32, ngram, 0) >> 18
        for ngram in ngrams
    )
    margins = sum(
        model.weights[key] * math.sqrt(n / len(ngrams)) for key, n in buckets.items()
    )
    odds = {
        language: math.exp(-4 * sum(reliability * np.exp(-bits * margins)))
        for language, bits, reliability in zip(
            model.languages, model.code, model.reliability
        )
    }
    return max(odds, key=odds.get), pytest.approx(
        max(odds.values()) / sum(odds.values()), 1e-4
    )


def test_predictions_match_reference(spark, model):
    rng = random.Random(22)
    texts = [
        f"¡É{generate_sentence(rng, language, 4)}, 42!" for language in LANGUAGES * 3
    ]
    docs = documents(spark, enumerate(texts))
    actual = collect_by_id(identify_language(docs, model), "lang_pred", "score")
    assert actual == {
        doc_id: reference_prediction(model, text) for doc_id, text in enumerate(texts)
    }


def test_breaks_ties_alphabetically(spark):
    bilingual_model = train_language_model(
        create_labelled_df(spark, [("zeta", "zz"), ("alfa", "aa")])
    )
    zero_weight_model = replace(
        bilingual_model, weights=np.zeros_like(bilingual_model.weights)
    )
    result = identify_language(documents(spark, [(1, "zeta")]), zero_weight_model)
    assert collect_by_id(result, "lang_pred", "runner_up", "ambiguous") == {
        1: ("aa", "zz", True)
    }


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("abc", "xx")], ("xx", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    degenerate_model = train_language_model(create_labelled_df(spark, rows))
    result = identify_language(documents(spark, [(1, "text")]), degenerate_model)
    assert collect_by_id(result, "lang_pred", "score") == {1: expected}


@pytest.mark.parametrize("n_languages", [4, 6, 7, 100])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    code = generate_codewords(n_languages)
    distances = (code[:, None] != code).sum(axis=2)[np.triu_indices(n_languages, 1)]
    assert distances.min() >= max(3, code.shape[1] / 4)
