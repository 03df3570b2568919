import random
import re
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest

from stemwood.llm import toxicity
from stemwood.llm.boosting import fit_forest, fit_isotonic
from stemwood.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from stemwood.llm.toxicity_features import (
    INSULTS,
    SECOND_PERSON,
    Lexicon,
    extract_toxicity_features,
)
from stemwood.llm.words import Words
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    documents,
    reference_tokenize,
    prose,
)


def generate_labelled_texts(seed, n_texts):
    """Yield labelled texts; every fifth has synthetic slurs absent from the built-in word lists."""
    rng = random.Random(seed)
    for doc_id in range(n_texts):
        slurs = [f"grubn{rng.choice(SYLLABLES)}" for _ in range(3 * (doc_id % 5 == 0))]
        yield doc_id, " ".join([prose(rng, rng.randint(5, 80)), *slurs]), int(
            bool(slurs)
        )


def create_labels_df(spark, rows):
    return spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, "x", 1), (501, None, 0), (502, "y", None), (503, "z", 7)]
    rows = [*generate_labelled_texts(8, 500), *edge_case_rows]
    docs = documents(spark, [row[:2] for row in rows + rows[:20]])
    return train_toxicity_model(docs, create_labels_df(spark, rows + rows[:20]))


def test_model_learns_unknown_slurs(spark, model):
    held_out = list(generate_labelled_texts(9, 300))
    scored_df = score_toxicity(documents(spark, [row[:2] for row in held_out]), model)
    assert collect_by_id(scored_df, "predicted") == {
        doc_id: toxic for doc_id, _, toxic in held_out
    }


def test_edge_case_rows_are_scored_and_retained(spark, model):
    long_text = prose(random.Random(10), 400_000)
    rows = [(1, None), (2, ""), (None, "ba de"), (3, long_text), (4, "ba"), (4, "ba")]
    docs = documents(spark, [*rows, (5, "grubnba grubnde grubnfi ka le")])
    scored_df = score_toxicity(docs, model)
    assert scored_df.columns == [*docs.columns, "predicted"]
    assert all(0 <= row.score <= 1 for row in scored_df.select("score").collect())
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == [
        row[0] for row in rows
    ]


@pytest.mark.parametrize("label", [None, 0, 1])
def test_constant_labels_produce_constant_score(spark, label):
    docs = documents(spark, [(1, "ba de"), (2, "fi go")])
    constant_model = train_toxicity_model(
        docs, create_labels_df(spark, [(1, label), (2, label)])
    )
    assert set(
        collect_by_id(score_toxicity(docs, constant_model), "score").values()
    ) == {label or 0}
    assert score_toxicity(documents(spark, []), constant_model).collect() == []


def test_features_detect_targeted_insults_capitals_and_masking_per_text():
    # The abusive text is synthetic test data.
    texts = [
        "You are an 1d10t",
        "the loser of the match",
        "you",
        "SH*T UP!!!",
        "sooo",
        "",
    ]
    features = extract_toxicity_features(
        pa.array(texts), Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    )
    assert features["insult"].tolist() == [1 / 54, 1 / 55, 0, 0, 0, 0]
    assert features["aimed"].tolist() == [1 / 54, 0, 0, 0, 0, 0]
    assert [features[name][3] for name in ("capitals", "shouting", "masked")] == [
        0.5,
        0.3,
        0.1,
    ]
    assert features["drawn_out"].tolist() == [0, 0, 0, 0, 0.25, 0]


def test_training_retains_texts_with_shared_footer_and_downweights_duplicates(
    spark, monkeypatch
):
    rng, fit_args = random.Random(19), []
    footer = prose(rng, 60)
    duplicate_text = prose(rng, 40)
    texts = [
        *(f"{prose(rng, 20)} {footer}" for _ in range(2_000)),
        *[duplicate_text] * 500,
    ]
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id >= 2_000)) for doc_id in range(len(texts))]
    )
    monkeypatch.setattr(toxicity, "fit_isotonic", lambda *args: fit_args.extend(args))
    train_toxicity_model(documents(spark, enumerate(texts)), labels)
    _, toxic, weights = fit_args
    assert np.bincount(toxic).tolist() == [2_000, 500]
    assert weights[toxic == 0].sum() > 200 and weights[
        toxic == 1
    ].sum() == pytest.approx(1, 1e-3)


def reference_features(text, lexicon):
    words = reference_tokenize(text.lower())
    data = text.encode()
    normalized_words = [
        word.translate(str.maketrans("431057", "aeiost")) for word in words
    ]
    insult_flags = [float(word in INSULTS) for word in normalized_words]
    lexicon_weights = [lexicon.get(word, 0) for word in words]
    combined_weights = list(map(max, insult_flags, lexicon_weights))
    toxic_positions = [i for i, weight in enumerate(combined_weights) if weight >= 0.85]
    second_person_positions = [
        i for i, word in enumerate(words) if word in SECOND_PERSON
    ]
    thresholds = (0.5, 0.7, 0.85, 0.95)
    letter = rb"[A-Za-z\x80-\xff]"
    counts = [
        sum(insult_flags),
        *(
            sum(w >= t for w in weights)
            for weights in (lexicon_weights, combined_weights)
            for t in thresholds
        ),
        len(second_person_positions),
        sum(
            any(abs(i - j) <= 5 for j in second_person_positions)
            for i in toxic_positions
        ),
    ]
    style_patterns = [rb"[A-Z]", rb"[!?]", f"[{re.escape(punctuation)}]".encode()]
    style_patterns += [
        rb"(?=%s[013457!#$*@]%s)" % (letter, letter),
        rb"(?=(%s)\1\1)" % letter,
    ]
    return [
        len(words),
        *(count / (len(words) + 50) for count in counts),
        max(
            (sum(abs(i - j) <= 25 for j in toxic_positions) for i in toxic_positions),
            default=0,
        ),
        *(
            len(re.findall(pattern, data)) / max(len(data), 1)
            for pattern in style_patterns
        ),
    ]


def test_features_match_reference_implementation():
    # The abusive text is synthetic test data.
    rng = random.Random(20)
    weights = {"grub": 0.6, "grubnik": 0.9, "snarfle": 0.99}
    words = [*weights, *"You tú 1D10T moron sh*t sooo ?!".split(), *SYLLABLES * 3]
    texts = [" ".join(rng.choices(words, k=rng.randrange(120))) for _ in range(100)]
    hashes = Words(pa.array(list(weights))).hashes
    lexicon = Lexicon(
        np.sort(hashes), np.array(list(weights.values()))[np.argsort(hashes)]
    )
    actual = np.column_stack(
        list(extract_toxicity_features(pa.array(texts), lexicon).values())
    )
    assert actual == pytest.approx(
        np.array([reference_features(text, weights) for text in texts])
    )


def test_scores_match_reference_tree_traversal(model):
    texts = pa.array([text for _, text, _ in generate_labelled_texts(21, 30)])
    forest = model.forest

    def compute_margin(row):
        total = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        return total

    rows = zip(*extract_toxicity_features(texts, model.lexicon).values(), strict=True)
    expected = [np.interp(compute_margin(row), *model.calibration) for row in rows]
    assert model.scores(texts).to_pylist() == pytest.approx(expected)


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.5) & (features[:, 1] < 0.4)
    monotone_increasing = np.array([True, False, True])
    forest = fit_forest(
        features[:2000], labels[:2000], np.ones(2000), monotone_increasing, 40
    )
    assert ((forest.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.97


def test_isotonic_fit_pools_adjacent_violators():
    knots = fit_isotonic(
        np.array([1.0, 2, 3, 4, 5, 5]), np.array([0, 1, 0, 0, 1, 1]), np.ones(6)
    )
    assert np.interp([0, 2, 4, 9], *knots) == pytest.approx([0, 1 / 3, 1 / 3, 1])
