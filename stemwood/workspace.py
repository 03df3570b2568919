"""Storage and lifecycle management for intermediate results."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stemwood.session import is_local
from stemwood.sources.files import glob, literal_path, locate, read_text, write_text

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Sidecar files for a stage's output: its schema, and a completion marker that is written last.
_SCHEMA, _FINISHED = "_SCHEMA", "_FINISHED"
# Keep row groups small: a batch's rows may be large, and a reading task buffers a whole row group.
_BATCH_PARQUET_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
}

# Directories created by `materialize` within the innermost `releasing_intermediates` block.
_created_dirs: ContextVar[list[str]] = ContextVar("made")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stemwood-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one run."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back so that Spark has accurate size statistics.

    `checkpoint` keeps the plan's size estimate, which for a join is the product of both sides. That
    makes a small result look too large to broadcast, and in a loop it grows without bound.
    """
    path = new_scratch_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    _created_dirs.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block.

    Write any results inside the block, because DataFrames built in it are unreadable afterwards.
    """
    created_dirs: list[str] = []
    token = _created_dirs.set(created_dirs)
    try:
        yield
    finally:
        _created_dirs.reset(token)
        for directory in created_dirs:
            _remove_owned_dir(spark, directory)


def run_in_stages(
    input_df: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    run_name: str | None = None,
) -> DataFrame:
    """Run named stages in sequence, each reading the Parquet output of the previous stage.

    Once a stage's output is written, its intermediates and the previous output are deleted. The
    shared directory therefore holds at most two outputs, and only the final one on completion.

    A rerun with the same ``run_name`` and stages resumes after the last completed stage and leaves
    that stage's output in place, so ``run_name`` must change whenever the input does.
    """
    spark = input_df.sparkSession
    names = [name for name, _ in stages]
    run_id = (
        uuid.uuid5(uuid.NAMESPACE_OID, repr((run_name, names)))
        if run_name
        else uuid.uuid4()
    )
    prefixes = [f"{name}-{number}-{run_id.hex}" for number, name in enumerate(names)]
    df, n_finished, previous_dir = input_df, 0, None
    for number, prefix in enumerate(prefixes, start=1):
        for marker in glob(
            spark, get_shared_dir(spark), f"{literal_path(prefix)}-*/{_FINISHED}"
        ):
            df = _read_stage_result(spark, marker.rpartition("/")[0])
            n_finished = number
    for prefix, (_, stage) in zip(
        prefixes[n_finished:], stages[n_finished:], strict=True
    ):
        stage_dir = new_scratch_dir(spark, prefix)
        with releasing_intermediates(spark):
            result = stage(df)
            result.write.parquet(stage_dir)
        write_text(spark, f"{stage_dir}/{_SCHEMA}", result.schema.json())
        write_text(spark, f"{stage_dir}/{_FINISHED}", "")
        if previous_dir:
            _remove_owned_dir(spark, previous_dir)
        df = _read_stage_result(spark, stage_dir)
        previous_dir = stage_dir
    return df


def _read_stage_result(spark: SparkSession, stage_dir: str) -> DataFrame:
    schema = StructType.fromJson(json.loads(read_text(spark, f"{stage_dir}/{_SCHEMA}")))
    return spark.read.schema(schema).parquet(literal_path(stage_dir))


def iter_batches(df: DataFrame, batch_col: Column) -> Iterator[tuple[int, DataFrame]]:
    """Partition ``df`` by ``batch_col`` into the shared directory and yield batches in id order.

    ``df`` is computed once, and a shuffle of one batch only needs disk space for that batch. Each
    batch is deleted when the next is requested, so the caller must write its results first. Batch
    ids must be non-null integers of low cardinality; empty batches are skipped.
    """
    spark = df.sparkSession
    root = new_scratch_dir(df.sparkSession, "waves")
    try:
        df.withColumn("wave", batch_col).write.options(
            **_BATCH_PARQUET_OPTIONS
        ).parquet(root, None, "wave")
        paths = {
            int(path.rpartition("=")[2]): path for path in glob(spark, root, "wave=*")
        }
        for batch_id, path in sorted(paths.items()):
            yield batch_id, spark.read.schema(df.schema).parquet(literal_path(path))
            _remove_owned_dir(spark, path)
    finally:
        _remove_owned_dir(spark, root)


def _remove_owned_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = locate(spark, directory)
    file_system.delete(path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
