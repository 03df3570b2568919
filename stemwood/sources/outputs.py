"""Publish job outputs at fixed paths, archiving the previous outputs on a rerun.

The output ``name`` is always stored at ``<output_dir>/<name>``. A run writes all its outputs to a
directory under ``_drafts``, then writes a ready marker, which is the commit point:

* If the run is interrupted before the marker, the previous outputs remain current. This also lets
  a job read the output it is replacing.
* After the marker, the run is committed. Previous outputs are archived to ``_superseded`` and the
  drafts are promoted. If this is interrupted, the next job to read or replace an output completes
  the pending moves.

Renames on an object store are not atomic: they copy and delete file by file. A second marker
therefore records that an output path has been vacated. Before that marker, files at the path belong
to the previous output and are archived. After it, they belong to the partially promoted draft, and
its remaining files are moved in.

Spark, Arrow and Hive skip directories whose names begin with an underscore.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stemwood.sources.files import (
    exists,
    list_files_recursive,
    glob,
    literal_path,
    locate,
    move,
    read_text,
    size_in_bytes,
    write_text,
)
from stemwood.sources.formats import write_parquet
from stemwood.sources.ownership import OwnFiles

logger = logging.getLogger(__name__)

# Marks a directory as a job output and stores its `_OutputManifest`.
# Directories without this marker are never replaced.
_RESULT_MARKER = "_STEMWOOD_RESULT"
_READY_MARKER = "_READY"
_VACATED_MARKER = "_VACATED"


class _OutputManifest(NamedTuple):
    """The ID of the run that wrote an output, and the number of bytes written."""

    run: str
    size_bytes: int


@contextmanager
def publishing(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> Iterator[list[str]]:
    """Yield draft paths to write to, then commit them as the named outputs, all or nothing."""
    for name in names:
        _finish_publishing(spark, output_dir, name)
        _read_manifest(spark, f"{output_dir}/{name}")
    run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run_dir = f"{output_dir}/_drafts/{run}"
    drafts = [f"{run_dir}/{name}" for name in names]
    logger.info("Writing %s to %s", ", ".join(names), output_dir)
    yield drafts
    for draft in drafts:
        write_text(
            spark, f"{draft}/{_RESULT_MARKER}", f"{run} {size_in_bytes(spark, draft)}\n"
        )
        OwnFiles.note_written(draft)
    write_text(spark, f"{run_dir}/{_READY_MARKER}", "")
    for name in names:
        _promote_draft(spark, output_dir, name, run)
    file_system, run_path = locate(spark, run_dir)
    file_system.delete(run_path, True)


def publish_output(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], object]
) -> str:
    """Call ``write`` with a draft path, publish the draft as ``name``, and return its new path."""
    with publishing(spark, output_dir, [name]) as (draft,):
        write(draft)
    return f"{output_dir}/{name}"


def get_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the named output, raising if it is missing or incomplete."""
    _finish_publishing(spark, output_dir, name)
    _require_complete_output(spark, output_dir, name)
    return f"{output_dir}/{name}"


def has_outputs(spark: SparkSession, output_dir: str, names: Sequence[str]) -> bool:
    """Return whether all the named outputs exist and are complete."""
    try:
        for name in names:
            get_output_path(spark, output_dir, name)
    except FileNotFoundError:
        return False
    return True


def write_output(
    df: DataFrame, output_dir: str, name: str, compression: str = "zstd"
) -> DataFrame:
    """Publish a Parquet output, replacing the previous one, and return a DataFrame over it."""
    write = partial(write_parquet, df, compression=compression)
    path = publish_output(df.sparkSession, output_dir, name, write)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def read_output(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet output of the last committed run. Pass ``schema`` to skip schema inference."""
    path = literal_path(get_output_path(spark, output_dir, name))
    return spark.read.load(path, "parquet", schema)


def list_superseded_outputs(
    spark: SparkSession, output_dir: str, name: str = "*"
) -> list[str]:
    """List an output's archived versions and uncommitted drafts, which jobs no longer read."""
    _finish_publishing(spark, output_dir, name)
    archived = glob(spark, output_dir, f"_superseded/{name}-*")
    return [*archived, *_list_drafts(spark, output_dir, name)]


def _list_drafts(spark: SparkSession, output_dir: str, name: str) -> list[str]:
    paths = glob(spark, output_dir, f"_drafts/*/{name}")
    markers = _READY_MARKER, _VACATED_MARKER
    return [path for path in paths if not path.rpartition("/")[2].startswith(markers)]


def _read_manifest(spark: SparkSession, result: str) -> _OutputManifest | None:
    """Read an output's manifest, or return None if the path does not exist.

    Raises if the path exists but is not a job output.
    """
    if not exists(spark, result):
        return None
    if not exists(spark, f"{result}/{_RESULT_MARKER}"):
        raise FileExistsError(
            f"{result} is not an earlier result; choose another output folder"
        )
    run, _, size = read_text(spark, f"{result}/{_RESULT_MARKER}").strip().partition(" ")
    return _OutputManifest(run, int(size or 0))


def _require_complete_output(
    spark: SparkSession, output_dir: str, name: str
) -> _OutputManifest:
    path = f"{output_dir}/{name}"
    marker = f"{output_dir}/{name}/{_RESULT_MARKER}"
    if not exists(spark, marker):
        raise FileNotFoundError(f"No run has written {name} to {output_dir}")
    manifest = _read_manifest(spark, path)
    lost_bytes = (
        manifest.size_bytes + size_in_bytes(spark, marker) - size_in_bytes(spark, path)
    )
    if lost_bytes > 0:
        raise FileNotFoundError(
            f"{path} has lost {lost_bytes} bytes of its files; write it again"
        )
    return manifest


def _finish_publishing(spark: SparkSession, output_dir: str, name: str) -> None:
    for draft in _list_drafts(spark, output_dir, name):
        *_, run, output = draft.split("/")
        if exists(spark, f"{output_dir}/_drafts/{run}/{_READY_MARKER}"):
            logger.warning(
                "Run %s was stopped while publishing %s; finishing that", run, output
            )
            _promote_draft(spark, output_dir, output, run)


def _promote_draft(spark: SparkSession, output_dir: str, name: str, run: str) -> None:
    """Archive the previous output and move the draft into place, skipping completed steps.

    A reader that finds the ready marker may be promoting the same draft concurrently.
    """
    target = f"{output_dir}/{name}"
    draft = f"{output_dir}/_drafts/{run}/{name}"
    vacated_marker = f"{output_dir}/_drafts/{run}/{_VACATED_MARKER}-{name}"
    archive_path = f"{output_dir}/_superseded/{name}-{run}"
    archive_paths = chain([archive_path], (f"{archive_path}-rest{i}" for i in count(1)))

    def needs_vacating() -> bool:
        return not exists(spark, vacated_marker) and exists(spark, draft)

    if needs_vacating() and not exists(spark, archive_path):
        _read_manifest(spark, target)
    while exists(spark, target) and needs_vacating():
        _move_if_absent(spark, target, next(archive_paths))
    if needs_vacating():
        write_text(spark, vacated_marker, "")

    _move_if_absent(spark, draft, target)
    for file in list_files_recursive(spark, draft):
        _move_if_absent(spark, f"{draft}/{file}", f"{target}/{file}")
    # Any remaining files were copied, but not yet deleted, by an interrupted rename.
    while exists(spark, draft):
        _move_if_absent(spark, draft, next(archive_paths))
    if _require_complete_output(spark, output_dir, name).run != run:
        raise OSError(f"Could not move {draft} to {target}")


def _move_if_absent(spark: SparkSession, source: str, destination: str) -> None:
    try:
        move(spark, source, destination)
    except OSError:
        if not exists(spark, destination):
            raise
    OwnFiles.note_moved(source, destination)
