"""Tests for replacing published outputs and recovering from a crash at each publishing step."""

import shutil
from contextlib import contextmanager
from functools import partial
from itertools import chain, count
from pathlib import Path
from unittest.mock import patch

import pytest

from stemwood.plans.export import SNAPPY, ZSTD, export_parquet
from stemwood.sources import outputs
from stemwood.sources.files import read_text, write_text
from stemwood.sources.outputs import (
    get_output_path,
    publishing,
    read_output,
    list_superseded_outputs,
)
from tests.builders import create_df
from tests.comparing import collect_rows

NAMES = ["first", "second"]


@contextmanager
def stopped_at(function_name, call):
    """Inject a crash at the nth call to a function in `outputs` and assert that the job exits."""
    original_function = getattr(outputs, function_name)
    call_counter = count(1)

    def call_or_crash(*args):
        if next(call_counter) == call:
            raise SystemExit("stopped for the test")
        original_function(*args)

    with patch.object(outputs, function_name, call_or_crash), pytest.raises(SystemExit):
        yield


def publish(spark, folder, text):
    with publishing(spark, str(folder), NAMES) as staging_dirs:
        for staging_dir in staging_dirs:
            write_text(spark, f"{staging_dir}/text", text)


def published(spark, folder):
    return [
        read_text(spark, f"{get_output_path(spark, str(folder), name)}/text")
        for name in NAMES
    ]


def export(spark, folder, state):
    return export_parquet(
        create_df(spark, "estado string", [(state,)]), str(folder), ["estado"]
    )


@pytest.mark.parametrize("marker", [1, 2, 3])
def test_crash_before_commit_leaves_outputs_unchanged(spark, tmp_path, marker):
    publish(spark, tmp_path, "old")
    with stopped_at("write_text", marker):
        publish(spark, tmp_path, "new")
    assert published(spark, tmp_path) == ["old", "old"]
    assert len(list_superseded_outputs(spark, str(tmp_path))) == len(NAMES)


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_reader_completes_publish_interrupted_between_moves(spark, tmp_path, move):
    publish(spark, tmp_path, "old")
    with stopped_at("move", move):
        publish(spark, tmp_path, "new")
    with stopped_at("move", 1):
        published(spark, tmp_path)
    assert published(spark, tmp_path) == ["new", "new"]
    superseded_dirs = list_superseded_outputs(spark, str(tmp_path))
    assert [read_text(spark, f"{folder}/text") for folder in superseded_dirs] == [
        "old",
        "old",
    ]


def test_interrupted_run_does_not_overwrite_later_run(spark, tmp_path):
    with stopped_at("move", 2):
        publish(spark, tmp_path, "stopped")
    publish(spark, tmp_path, "later")
    assert published(spark, tmp_path) == ["later", "later"]


def test_concurrent_reader_can_complete_in_progress_publish(spark, tmp_path):
    publish(spark, tmp_path, "old")
    original_move = outputs.move
    call_counter = count()

    def read_before_first_move(*args):
        if not next(call_counter):
            assert published(spark, tmp_path) == ["new", "new"]
        original_move(*args)

    with patch.object(outputs, "move", read_before_first_move):
        publish(spark, tmp_path, "new")
    assert published(spark, tmp_path) == ["new", "new"]


def test_export_fully_recovers_after_second_rename_fails(spark, tmp_path):
    export(spark, tmp_path, "Norte")
    with stopped_at("move", 2):
        export(spark, tmp_path, "Sur " * 1_000)
    assert not (tmp_path / SNAPPY).exists()
    for name in (SNAPPY, ZSTD):
        assert collect_rows(read_output(spark, str(tmp_path), name)) == [
            ("Sur " * 1_000,)
        ]
    for name, _, size in collect_rows(read_output(spark, str(tmp_path), "sizes")):
        assert size == sum(
            file.stat().st_size for file in (tmp_path / name).glob("part-*")
        )


def test_export_failure_between_writes_preserves_both_previous_outputs(spark, tmp_path):
    export(spark, tmp_path, "Norte")
    with patch(
        "stemwood.plans.export.write_parquet_zstd", side_effect=OSError("disk full")
    ):
        with pytest.raises(OSError, match="disk full"):
            export(spark, tmp_path, "Sur")
    for name in (SNAPPY, ZSTD):
        assert collect_rows(read_output(spark, str(tmp_path), name)) == [("Norte",)]


def copy_file(source, destination):
    destination.parent.mkdir(parents=True, exist_ok=True)
    shutil.copy(source, destination)


def completes_within_steps(job, max_steps, copies_first):
    """Return whether `job` finishes in `max_steps`, with renames as per-file copies and deletes."""
    step_counter = count()

    def simulate_object_store_move(spark, source, destination):
        source, destination = Path(source), Path(destination)
        if destination.exists():
            raise OSError(f"{destination} exists")
        paths = [source] if source.is_file() else sorted(source.rglob("[!.]*"))
        files = [file for file in paths if file.is_file()]
        copy_steps = [
            partial(copy_file, f, destination / f.relative_to(source)) for f in files
        ]
        steps = copy_steps, [file.unlink for file in files]
        for step in chain(*(steps if copies_first else zip(*steps))):
            if next(step_counter) == max_steps:
                raise SystemExit("stopped for the test")
            step()
        if source.is_dir():
            shutil.rmtree(source)

    with patch.object(outputs, "move", simulate_object_store_move):
        try:
            job()
        except SystemExit:
            return False
    return True


def build_run_files(run):
    return {name: run for name in ("common", f"part-{run}", f"year=2024/part-{run}")}


def publish_files(spark, folder, run):
    with publishing(spark, str(folder), ["table"]) as (staging_dir,):
        for name, text in build_run_files(run).items():
            write_text(spark, f"{staging_dir}/{name}", text)


def published_files(spark, folder):
    output_dir = Path(get_output_path(spark, str(folder), "table"))
    files = (file for file in output_dir.rglob("[!._]*") if file.is_file())
    return {str(file.relative_to(output_dir)): file.read_text() for file in files}


@pytest.mark.parametrize("copies_first", [True, False])
def test_non_atomic_rename_recovers_from_crash_at_any_file(
    spark, tmp_path, copies_first
):
    for n_steps in count():
        folder = tmp_path / str(n_steps)
        publish_files(spark, folder, "old")
        completed = completes_within_steps(
            partial(publish_files, spark, folder, "new"), n_steps, copies_first
        )
        assert published_files(spark, folder) == build_run_files("new")
        assert not list(folder.glob("_drafts/*/table"))
        assert build_run_files("old").keys() <= {
            str(file.relative_to(superseded_dir))
            for superseded_dir in folder.glob("_superseded/*")
            for file in superseded_dir.rglob("*")
        }
        if completed:
            break
    assert n_steps == 16


@pytest.mark.parametrize("n_steps", [3, 10])
def test_rename_recovery_resumes_after_reader_crashes(spark, tmp_path, n_steps):
    publish_files(spark, tmp_path, "old")
    assert not completes_within_steps(
        partial(publish_files, spark, tmp_path, "new"), n_steps, False
    )
    read = partial(published_files, spark, tmp_path)
    outcomes = [completes_within_steps(read, 3, False) for _ in range(12)]
    assert not outcomes[0] and outcomes[-1]
    assert read() == build_run_files("new")


def test_rerun_replaces_partially_moved_output(spark, tmp_path):
    assert not completes_within_steps(
        partial(publish_files, spark, tmp_path, "stopped"), 2, True
    )
    publish_files(spark, tmp_path, "later")
    assert published_files(spark, tmp_path) == build_run_files("later")


def test_reading_export_with_missing_file_fails_until_rerun(spark, tmp_path):
    export(spark, tmp_path, "Norte")
    next((tmp_path / ZSTD).glob("part-*")).unlink()
    with pytest.raises(OSError, match="has lost"):
        read_output(spark, str(tmp_path), ZSTD)
    assert collect_rows(export(spark, tmp_path, "Sur").zstd) == [("Sur",)]
