"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

The lexicon, trees and calibration are all trained on one labelled sample, so they are
cross-fitted: training features use out-of-fold lexicons, and the calibration is fitted on
out-of-fold margins.

Every sampled row is used. Duplicates are assigned to the same fold and share the weight of a single
text, so that heavy duplication does not make a text's words look toxic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import group_offsets, to_list_array, mix64, chunk_by_text_bytes
from stemwood.llm.boosting import Forest, fit_forest, fit_isotonic
from stemwood.llm.documents import (
    limit_arrow_batch_size,
    map_batches,
    map_texts,
    store,
    text_of,
)
from stemwood.llm.selection import broadcast_if_small
from stemwood.llm.toxicity_features import (
    WEIGHT_TIERS,
    Lexicon,
    hash_terms,
    extract_toxicity_features,
)
from stemwood.llm.words import Words, build_shingle_sets
from stemwood.operators.frames import exprs

THRESHOLD = 0.3

_N_FOLDS = 5
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_N_FOLDS)
]
_FEATURES_SCHEMA = (
    "draw long, fold long, toxic int, weight double, features array<double>"
)
_N_MINHASHES = 16
# Weights are quantized to multiples of this, so that sums do not depend on summation order.
_WEIGHT_UNIT = 2.0**-24
# Pseudocount added to each term's clean occurrences to smooth the weights of rare terms.
_PRIOR_CLEAN_COUNT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a tree ensemble, and the calibration knots that map margins to probabilities."""

    lexicon: Lexicon
    forest: Forest
    calibration: tuple[np.ndarray, np.ndarray]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        margins = self.forest.margins(_build_feature_matrix(texts, self.lexicon))
        return pa.array(np.interp(margins, *self.calibration).clip(0, 1))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, n_trees: int = 50
) -> ToxicityModel:
    """Train on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic``) and their texts.

    Rows are sampled by a hash of their id. Labels other than 0 and 1 are ignored, and conflicting
    labels resolve to 1. With a single class, scores are constant; with no labels, they are all 0.
    """
    sample = _sample_training_data(docs, labels, max_rows)
    lexicon, fold_lexicons = _learn_lexicons(sample)
    featurize = partial(_featurize_batches, lexicons=fold_lexicons)
    table = map_batches(sample, featurize, _FEATURES_SCHEMA).toArrow().sort_by("draw")
    feature_names = list(extract_toxicity_features(pa.array([""]), lexicon))
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(feature_names))
    )
    toxic, folds, weights = (
        table[name].to_numpy() for name in ("toxic", "fold", "weight")
    )

    monotone_increasing = np.array([name != "n_words" for name in feature_names])
    forests, margins = [], np.zeros(len(features))
    for fold in range(_N_FOLDS):
        is_train = folds != fold
        forests.append(
            fit_forest(
                features[is_train],
                toxic[is_train],
                weights[is_train],
                monotone_increasing,
                n_trees,
            )
        )
        margins[~is_train] = forests[-1].margins(features[~is_train])
    return ToxicityModel(
        lexicon, Forest.average(forests), fit_isotonic(margins, toxic, weights)
    )


def toxicity_score(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""
    return map_texts(lambda chunks: map(model.scores, chunks), "double", text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add the toxicity ``score`` of ``text``, and ``predicted`` (1 if score >= threshold, else 0).

    Long texts are not truncated. All rows are kept, and columns with these names are overwritten.
    """
    scored = limit_arrow_batch_size(docs).withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns unchanged."""
    return limit_arrow_batch_size(docs).filter(toxicity_score(model) < threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return each sampled ``text`` with its label, ``fold`` and ``weight``.

    Near-duplicates are downweighted using MinHash. A text's weight is the mean of ``1 / n`` over
    its signature, where ``n`` counts the texts with the same label and hash at that position.
    """
    sampled_labels = (
        labels.selectExpr("doc_id", "try_cast(toxic AS int) AS toxic")
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = (
        docs.select("doc_id", text_of().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    minhashes = map_texts(partial(map, _compute_minhashes), "array<long>").alias(
        "probes"
    )
    sample = store(
        labelled.select(
            F.expr("xxhash64(text, toxic) AS draw"), "toxic", "text", minhashes
        )
    )
    weights = (
        sample.selectExpr("draw", "toxic", "posexplode(probes) AS (place, probe)")
        .selectExpr(
            "draw", "1 / count(*) OVER (PARTITION BY toxic, place, probe) AS share"
        )
        .groupBy("draw")
        .agg(
            (F.avg(F.ceil(F.col("share") / _WEIGHT_UNIT)) * _WEIGHT_UNIT).alias(
                "weight"
            )
        )
    )
    return sample.join(broadcast_if_small(store(weights)), "draw").selectExpr(
        "draw", f"pmod(probes[0], {_N_FOLDS}) AS fold", "toxic", "weight", "text"
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = build_shingle_sets(texts, 5)
    minhashes = np.zeros((len(texts), _N_MINHASHES), np.uint64)
    has_words = np.diff(offsets) > 0
    for i, multiplier in enumerate(mix64(np.arange(_N_MINHASHES)) | 1):
        minhashes[has_words, i] = np.minimum.reduceat(
            hashes * multiplier, offsets[:-1][has_words]
        )
    return to_list_array(
        mix64(minhashes).view(np.int64).ravel(),
        np.arange(len(texts) + 1) * _N_MINHASHES,
    )


def _learn_lexicons(sample: DataFrame) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full-sample lexicon and an out-of-fold lexicon for each fold.

    Term counts are aggregated in Spark, which can spill to disk. A worker holds only one chunk's
    terms at a time.
    """
    sums = (
        f"sum(IF(count = {i}, weight, 0)) AS {name}"
        for i, name in enumerate(_COUNT_COLUMNS)
    )
    clean_cols = _COUNT_COLUMNS[:_N_FOLDS]
    toxic_cols = _COUNT_COLUMNS[_N_FOLDS:]
    n_toxic_sql = " + ".join(toxic_cols)
    min_clean_sql = f"{' + '.join(clean_cols)} - greatest({', '.join(clean_cols)})"
    table = (
        map_batches(
            sample, _extract_term_occurrences, "term long, count tinyint, weight double"
        )
        .groupBy("term")
        .agg(*exprs(*sums))
        .filter(f"{n_toxic_sql} - ({min_clean_sql}) >= {_PRIOR_CLEAN_COUNT}")
        .toArrow()
    )
    table = table.take(np.argsort(table["term"].to_numpy().view(np.uint64)))
    terms = table["term"].to_numpy().view(np.uint64)
    clean, toxic = np.split(
        np.column_stack([table[name] for name in _COUNT_COLUMNS]), 2, axis=1
    )

    def build_lexicon(folds: np.ndarray) -> Lexicon:
        n_toxic = toxic[:, folds].sum(axis=1)
        n_clean = clean[:, folds].sum(axis=1)
        weights = n_toxic / (n_toxic + n_clean + _PRIOR_CLEAN_COUNT)
        meets_threshold = weights >= WEIGHT_TIERS[0]
        return Lexicon(terms[meets_threshold], weights[meets_threshold])

    folds = np.arange(_N_FOLDS)
    return build_lexicon(folds), [build_lexicon(folds != fold) for fold in folds]


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the terms of each text's distinct words, with their index into ``_COUNT_COLUMNS``."""
    for chunk in chunk_by_text_bytes(batches):
        words = Words(pc.utf8_lower(chunk["text"]))
        dedup_keys = words.hashes ^ mix64(words.text_of)
        order = np.argsort(dedup_keys)
        distinct_idx = order[group_offsets(dedup_keys[order])[:-1]]
        count_idx = chunk["toxic"].to_numpy() * _N_FOLDS + chunk["fold"].to_numpy()
        text_idx = words.text_of[distinct_idx]
        shared_cols = {
            "count": count_idx[text_idx].astype(np.int8),
            "weight": chunk["weight"].take(text_idx),
        }
        for terms in hash_terms(words):
            yield pa.record_batch(
                {"term": terms[distinct_idx].view(np.int64), **shared_cols}
            )


def _build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(extract_toxicity_features(texts, lexicon).values()))


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], lexicons: Sequence[Lexicon]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        for fold, lexicon in enumerate(lexicons):
            fold_batch = chunk.filter(chunk["fold"].to_numpy() == fold)
            if len(fold_batch):
                matrix = _build_feature_matrix(fold_batch["text"], lexicon)
                features = to_list_array(
                    matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
                )
                yield fold_batch.drop_columns("text").append_column(
                    "features", features
                )
