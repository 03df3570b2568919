"""Tests for intermediate results stored in the shared directory."""

from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stemwood.workspace import iter_batches, run_in_stages, get_shared_dir


def list_stored_waves(spark):
    return sorted(
        path.name for path in Path(get_shared_dir(spark)).glob("waves-*/wave=*")
    )


def test_batches_are_yielded_in_order_and_deleted_after_use(spark):
    actual = [
        (
            batch_id,
            sorted(row.id for row in batch_df.collect()),
            len(list_stored_waves(spark)),
        )
        for batch_id, batch_df in iter_batches(spark.range(6), F.expr("id % 3 * 5"))
    ]
    assert actual == [(0, [0, 3], 3), (5, [1, 4], 2), (10, [2, 5], 1)]
    assert not list_stored_waves(spark)


def test_unconsumed_batches_are_deleted_on_close(spark):
    with closing(iter_batches(spark.range(4), F.col("id"))) as batches:
        assert next(batches)[1].columns == ["id"]
    assert not list_stored_waves(spark)


def test_empty_dataframe_yields_no_batches(spark):
    assert not list(iter_batches(spark.range(0), F.col("id")))


def run_stages(spark, run_name, failing=None):
    """Run three stages that each append their name; return the result and the stages that ran."""
    started_stages = []

    def make_stage(name):
        def append_name(df):
            started_stages.append(name)
            suffix = (
                "string(raise_error('stopped'))" if name == failing else f"'{name}'"
            )
            return df.selectExpr(f"text || {suffix} AS text")

        return name, append_name

    input_df = spark.range(1).selectExpr("'' AS text")
    return run_in_stages(
        input_df, list(map(make_stage, "abc")), run_name
    ).first().text, "".join(started_stages)


def test_named_run_resumes_from_failed_stage_and_preserves_checkpoints(spark):
    shared_dir = Path(get_shared_dir(spark))
    with pytest.raises(Exception, match="stopped"):
        run_stages(spark, "may", failing="c")
    checkpoint_files = set(shared_dir.glob("b-*/*"))
    assert run_stages(spark, "may") == ("abc", "c")
    assert run_stages(spark, "may") == ("abc", "")
    assert checkpoint_files and checkpoint_files == set(shared_dir.glob("b-*/*"))


def test_new_and_unnamed_runs_start_from_first_stage(spark):
    for run_name in ("june", "july", None, None):
        assert run_stages(spark, run_name) == ("abc", "abc")
