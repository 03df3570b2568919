"""Check that Python workers hold only a few megabytes of text at a time, using synthetic data."""

import tracemalloc

import pyarrow as pa
import pytest

from stemwood.llm import bpe, toxicity
from stemwood.llm.bpe import Vocabulary, encode_and_decode
from stemwood.llm.documents import map_batches, map_texts
from stemwood.session import settings_in_force

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def docs(spark):
    """Yield 20 MB of text in one partition, with the session's Arrow batch byte limit unset."""
    with settings_in_force(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        yield spark.range(2000, numPartitions=1).selectExpr(
            "id doc_id", "repeat('a ', 5000) text"
        )


def get_max_batch_size(docs, mapper):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    return max(row.n for row in mapper(docs, measure_batch_sizes, "n long").collect())


def test_tokenization_limits_session_batch_size(docs):
    encode_and_decode(docs, Vocabulary.from_ranks({bytes([n]): n for n in range(256)}))
    assert get_max_batch_size(docs, type(docs).mapInArrow) < 5 << 20


def test_default_batch_limit_applies_unless_overridden(spark, docs):
    assert get_max_batch_size(docs, map_batches) < 5 << 20
    spark.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    assert get_max_batch_size(docs, map_batches) > 15 << 20


def create_distinct_words_df(spark, n_texts):
    """Create a single-partition DataFrame of texts, each with 100 globally unique words."""
    words_expr = "transform(sequence(0, 99), n -> hex(xxhash64(id, n)))"
    return spark.range(n_texts, numPartitions=1).selectExpr(
        f"array_join({words_expr}, ' ') AS text"
    )


def track_peak_memory(batch_fn, peak_bytes):
    """Wrap a batch function to add its peak memory usage, in bytes, to an accumulator."""

    def wrapper(batches):
        # A new worker imports pandas on its first array; exclude that from the measurement.
        pa.array([0])
        tracemalloc.start()
        baseline_bytes = pa.total_allocated_bytes()
        peak_arrow_bytes = 0
        for result in batch_fn(batches):
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
            yield result
        peak_bytes.add(peak_arrow_bytes + tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    return wrapper


def test_lexicon_training_uses_bounded_worker_memory(spark, monkeypatch):
    peak_bytes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        toxicity,
        "map_batches",
        lambda df, fn, schema: map_batches(
            df, track_peak_memory(fn, peak_bytes), schema
        ),
    )
    sample_df = create_distinct_words_df(spark, 3000).selectExpr(
        "*", "0 toxic", "0L fold", "1D weight"
    )
    toxicity._learn_lexicons(sample_df)
    assert 0 < peak_bytes.value < 32 << 20


def test_tokenization_uses_bounded_worker_memory(spark, monkeypatch):
    peak_bytes = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        bpe,
        "map_texts",
        lambda fn, return_type, **kwargs: map_texts(
            track_peak_memory(fn, peak_bytes), return_type, **kwargs
        ),
    )
    vocabulary = Vocabulary.from_ranks({bytes([n]): n for n in range(256)})
    round_trip_df = encode_and_decode(create_distinct_words_df(spark, 1500), vocabulary)
    assert round_trip_df.where("string(decoded) = text").count() == 1500
    assert 0 < peak_bytes.value < 32 << 20
