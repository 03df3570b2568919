"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit has a binary least-squares classifier over hashed byte
n-grams. Tasks fit the classifiers on shards of the sample, and their weights are averaged.
Decoding weights each bit's loss by that bit's reliability for the language, as in
Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding" (2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    CHUNK_BYTES,
    flatten_bytes,
    to_list_array,
    chunk_by_text_bytes,
)
from stemwood.llm.documents import map_texts, store, text_of, with_struct_fields
from stemwood.llm.selection import broadcast_if_small

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_SHARD = 1_000
_ROWS_PER_PRODUCT = 32
_RIDGE_PENALTY = 0.05
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Softmax temperature: this much extra loss makes a language e times less likely.
_LOSS_SCALE = 0.25
# Lowercases ASCII letters and maps all other ASCII bytes to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower() if chr(byte).isalpha() else " ")
    for byte in range(256)
)
_PREDICTION_FIELDS = ["lang_pred", "score", "runner_up", "ambiguous"]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``code`` and ``reliability`` have one row per language, and ``weights`` has one row per n-gram
    bucket. All three have one column per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, computed from the codeword losses."""
        margins = np.concatenate(
            [
                ngram_features(
                    texts[start : start + _ROWS_PER_PRODUCT], len(self.weights)
                )
                @ self.weights
                for start in range(0, len(texts), _ROWS_PER_PRODUCT)
            ]
        )
        losses = np.exp(-margins) @ (self.reliability * (self.code > 0)).T
        losses += np.exp(margins) @ (self.reliability * (self.code < 0)).T
        odds = np.exp((losses.min(axis=1, keepdims=True) - losses) / _LOSS_SCALE)
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame, max_rows: int = 24_000, n_buckets: int = 1 << 14
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of at most ``max_rows`` distinct rows.

    Rows are sampled by hash and balanced across languages. Rows with a null language or no letters
    are ignored; if none remain, the model always predicts ``und``. ``n_buckets`` must be a power of
    two, and should be increased for more than a few dozen languages.
    """
    sample = _balanced_sample(labelled_docs, max_rows)
    language_counts = dict(sample.groupBy("lang").count().collect())
    languages = tuple(sorted(language_counts)) or (UNDETERMINED,)
    code = generate_codewords(len(languages))
    if not language_counts:
        return LanguageModel(
            languages, code, np.ones_like(code), np.zeros((n_buckets, 1))
        )

    n_rows = sum(language_counts.values())
    n_shards = math.ceil(n_rows / _ROWS_PER_SHARD)
    fit = partial(_fit_shard, languages=languages, code=code, n_buckets=n_buckets)
    bit_sums = F.array(*(F.sum(F.col("bits")[bit]) for bit in range(code.shape[1])))
    aggregated_stats = (
        sample.repartitionById(n_shards, F.pmod("draw", F.lit(n_shards)).cast("int"))
        .sortWithinPartitions("draw")
        .mapInArrow(fit, "line long, bits array<double>")
        .groupBy("line")
        .agg(bit_sums.alias("bits"))
        .toArrow()
        .sort_by("line")
    )
    weights, n_correct = np.split(
        np.array(aggregated_stats["bits"].to_pylist()), [n_buckets]
    )
    reliability = (n_correct + 1) / (n_correct + 1).sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, code, reliability, (weights / n_rows).astype(np.float32)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its probability), ``runner_up`` and ``ambiguous`` columns.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_margin``. Ties
    are broken alphabetically. Null texts and texts without letters are labelled ``und`` with score
    0 and marked ambiguous. Long texts are processed in full, one megabyte at a time. All rows are
    preserved, and existing columns with these names are overwritten.
    """

    def predict(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*model.languages, None], pa.string())
        for texts in chunks:
            can_predict = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            can_predict = can_predict & (model.languages != (UNDETERMINED,))
            probs = (
                np.pad(model.probabilities(texts), ((0, 0), (0, 1)))
                * can_predict[:, None]
            )
            top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
            top_prob, runner_up_prob = np.take_along_axis(
                probs, top_indices, axis=1
            ).T.astype(np.float64)
            fields = [
                pc.if_else(can_predict, labels.take(top_indices[:, 0]), UNDETERMINED),
                top_prob,
                pc.if_else(can_predict, labels.take(top_indices[:, 1]), None),
                top_prob - runner_up_prob < min_margin,
            ]
            yield pa.StructArray.from_arrays(fields, _PREDICTION_FIELDS)

    result_schema = (
        "lang_pred string, score double, runner_up string, ambiguous boolean"
    )
    return with_struct_fields(
        docs, map_texts(predict, result_schema), *_PREDICTION_FIELDS
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix with one row of +1 and -1 values per language.

    Small language sets use an exhaustive code, with one bit per binary split. Larger sets use
    10 log2(n) random balanced splits, choosing the candidate matrix with the largest minimum
    Hamming distance between codewords.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(2, 1 << (n_languages - 1)))
        return ((splits >> np.arange(n_languages)[:, None]) & 1) * 2.0 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def ngram_features(texts: pa.Array, n_buckets: int) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-gram frequencies."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = flatten_bytes(padded)
    normalized = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    shift = np.uint32(33 - n_buckets.bit_length())
    counts = np.zeros((len(texts), n_buckets), np.float32)
    for row, start, end in zip(counts, offsets, offsets[1:]):
        for chunk_start in range(start, end, CHUNK_BYTES):
            chunk = normalized[
                chunk_start : min(
                    chunk_start + CHUNK_BYTES + _MAX_NGRAM_LENGTH - 1, end
                )
            ]
            hashes = [chunk * _NGRAM_MULTIPLIER]
            for length in range(1, _MAX_NGRAM_LENGTH):
                hashes.append((hashes[-1][:-1] + chunk[length:]) * _NGRAM_MULTIPLIER)
            buckets = (
                np.concatenate([ngram_hashes[:CHUNK_BYTES] for ngram_hashes in hashes])
                >> shift
            )
            row += np.bincount(buckets, minlength=n_buckets).astype(np.float32)
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)


def _balanced_sample(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Return a training sample with ``text``, ``lang`` and the sampling hash ``draw``.

    Only the texts of sampled rows are shuffled.
    """
    valid_rows = (
        labelled_docs.select(text_of().alias("text"), F.col("lang").cast("string"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text", "lang"), 1))
    )
    row_hashes = store(valid_rows.select("lang", "draw").distinct())
    language_counts = broadcast_if_small(store(row_hashes.groupBy("lang").count()))
    sampled_hashes = (
        row_hashes.join(language_counts, "lang")
        .orderBy(F.col("draw").cast("double") * F.col("count"), "draw")
        .limit(max_rows)
    )
    sampled_rows = valid_rows.join(
        F.broadcast(sampled_hashes.select("draw")), "draw", "left_semi"
    )
    return store(sampled_rows.distinct())


def _fit_shard(
    batches: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    code: np.ndarray,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Fit ridge classifiers on one shard and yield partial statistics to sum across shards.

    Each output row has one value per bit. The first ``n_buckets`` rows hold the weights, scaled by
    the shard's row count. The rest hold each language's count of correct leave-one-out predictions.
    """
    feature_blocks, labels = [], []
    for chunk in chunk_by_text_bytes(batches):
        feature_blocks.append(ngram_features(chunk["text"], n_buckets))
        labels.append(pc.index_in(chunk["lang"], pa.array(languages)).to_numpy())
    if not feature_blocks:
        return
    labels = np.concatenate(labels)
    targets = code[labels]
    kernel = np.block(
        [[left @ right.T for right in feature_blocks] for left in feature_blocks]
    )
    inverse = np.linalg.inv(kernel + _RIDGE_PENALTY * np.eye(len(kernel)))
    dual_coefs = inverse @ targets
    loo_predictions = targets - dual_coefs / np.diag(inverse)[:, None]
    n_correct = np.zeros_like(code)
    np.add.at(n_correct, labels, loo_predictions * targets > 0)
    coef_blocks = np.split(
        dual_coefs.astype(np.float32),
        np.cumsum([len(block) for block in feature_blocks])[:-1],
    )
    weights = sum(block.T @ coefs for block, coefs in zip(feature_blocks, coef_blocks))
    stats = np.concatenate([weights * len(labels), n_correct])
    values = to_list_array(stats.ravel(), np.arange(len(stats) + 1) * code.shape[1])
    yield pa.record_batch({"line": np.arange(len(stats)), "bits": values})
