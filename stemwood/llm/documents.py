"""Spark utilities shared by the corpus operators."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import CHUNK_BYTES, bounded_slices
from stemwood.session import get_unset_defaults, settings_in_force
from stemwood.workspace import materialize

# Each task holds several off-heap copies of a batch, so stay well below Spark's 64 MB default.
_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_of(column: Column | str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately."""
    cleanup_config = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings_in_force(df.sparkSession, cleanup_config):
        return materialize(df)


def estimate_task_count(df: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return the number of tasks needed for a workload, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-total_size // size_per_task)
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes and return ``df`` unchanged.

    The setting is not restored, because it must still apply when a lazy result is evaluated.
    A limit already set by the caller is preserved.
    """
    for key, value in get_unset_defaults(df.sparkSession, _ARROW_BATCH_CONFIG).items():
        df.sparkSession.conf.set(key, value)
    return df


def release_memory() -> None:
    """Release memory freed by Arrow, NumPy and DuckDB to the operating system.

    Python workers are reused across tasks and would otherwise retain their peak allocation,
    leaving less memory for the rest of the executor.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with `limit_arrow_batch_size`, and `release_memory` after each task."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return limit_arrow_batch_size(df).mapInArrow(apply, schema)


def map_texts(
    function: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: str,
    text: Column | str = "text",
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF that receives an iterator over a task's text chunks."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from function(
            texts[rows]
            for texts in batches
            for rows in bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
        )
        release_memory()

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_of(text))


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named fields of a struct as columns, computing the struct once."""
    temp_col = names[0]
    return df.withColumn(temp_col, struct).withColumns(
        {name: F.col(temp_col)[name] for name in names}
    )
