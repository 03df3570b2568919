"""Tests for streaming jobs with late, duplicate and out-of-order data, and across restarts."""

import os

import pytest

from stemwood.plans.build import build_catalog_tables
from stemwood.plans.export import export_catalog_csv
from stemwood.schemas import REQUIRED_COLUMNS
from stemwood.sources.catalog import Catalog
from stemwood.sources.staging import StagedFiles
from stemwood.streaming import feeds
from stemwood.streaming.changes import ChangeStream
from stemwood.streaming.files import StagingStream, WorkbookStream
from stemwood.streaming.measurements import RangeMonitor, TreeStateStream, VolumeStream
from tests.builders import (
    EQUATION_ROW,
    DEFAULT_PLACE,
    application,
    change,
    build_csv_text,
    timestamp_for_day,
    create_df,
    measurement,
    build_sheets,
    write_files,
    xlsx,
)
from tests.comparing import assert_same_rows
from tests.stops import stopped_before_writing


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows as a new Parquet file and returns the source stream."""

    def append_rows(table, rows):
        source_dir = str(tmp_path / "feed")
        create_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        return feeds.read_table_stream(spark, source_dir, table)

    return append_rows


@pytest.fixture
def forest(spark):
    equation = application(1, "diam/100", dbh_max_cm=50.0)
    plots_df = create_df(spark, "plots", [{"plot_id": 1, **DEFAULT_PLACE}])
    return plots_df, create_df(spark, "equation_application", [equation])


def test_volumes_are_written_exactly_once_across_restart(tmp_path, deliver, forest):
    job = VolumeStream(*forest, str(tmp_path / "out"))
    valid = measurement(1)
    invalid = measurement(2, diam=-9.0)
    job.catch_up(deliver("tree_measurements", [valid, valid, invalid]))

    years_late = measurement(3, diam=60.0, measured_at=timestamp_for_day(-2000))
    stream_df = deliver(
        "tree_measurements", [valid, invalid, years_late, measurement(4, plot_id=9)]
    )
    with stopped_before_writing("quarantine"):
        job.catch_up(stream_df)
    job.catch_up(stream_df)

    volumes_df = job.volumes.read().select("measurement_id", "volume_m3", "in_range")
    assert_same_rows(volumes_df, [(1, 0.3, True), (3, 0.6, False)])
    quarantined_df = job.quarantine.read().select("measurement_id", "reason")
    assert_same_rows(quarantined_df, [(2, "bad_diam"), (4, "unknown_plot")])


def test_late_measurements_update_daily_aggregates_and_replay_is_idempotent(
    tmp_path, deliver, forest
):
    class FailAfterWriteMonitor(RangeMonitor):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

    job = RangeMonitor(*forest, str(tmp_path / "out"))
    on_time = measurement(1, received_at=timestamp_for_day(7))
    job.catch_up(
        deliver(
            "tree_measurements",
            [on_time, measurement(2, measured_at=timestamp_for_day(1))],
        )
    )

    late = measurement(3, diam=60.0, received_at=timestamp_for_day(7, seconds=1))
    stream_df = deliver(
        "tree_measurements", [on_time, late, measurement(4, taxon=None)]
    )
    with pytest.raises(Exception, match="stopped for the test"):
        FailAfterWriteMonitor(*forest, job.output_dir).catch_up(stream_df)
    job.catch_up(stream_df)

    assert_same_rows(
        job.days.read(),
        [
            (timestamp_for_day(0).date(), "Norte", 3, 1, 1, 1, 0.9),
            (timestamp_for_day(1).date(), "Norte", 1, 0, 0, 0, 0.3),
        ],
    )


def test_older_measurement_is_counted_without_overwriting_newer_state(
    spark, tmp_path, deliver
):
    job = TreeStateStream(spark, str(tmp_path / "out"))
    latest = measurement(
        1, tree_id=7, taxon=None, diam=40.0, alt=None, measured_at=timestamp_for_day(9)
    )
    job.catch_up(deliver("tree_measurements", [latest, measurement(2)]))

    older = [
        measurement(n, tree_id=7, alt=alt)
        for n, alt in ((3, 11.0), (4, 12.0), (5, -9.0))
    ]
    stream_df = deliver("tree_measurements", [latest, *older])
    with stopped_before_writing("trees"):
        job.catch_up(stream_df)
    job.catch_up(stream_df)

    expected = [
        (7, 1, timestamp_for_day(9), None, 40.0, 12.0, 4),
        (2, 2, timestamp_for_day(0), "Pinus alba", 30.0, 20.0, 1),
    ]
    assert_same_rows(job.trees.read(), expected)


def test_changes_are_ordered_by_event_time_not_arrival_time(spark, tmp_path, deliver):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    initial_df = create_df(
        spark, "equation_application", map(application, (1, 2, 3, 4))
    )
    catalog.publish(build_catalog_tables(initial_df), "test")
    catalog.register("streamed")
    job = ChangeStream(catalog, str(tmp_path / "out"))
    unknown_op = change(9, 4, "review", when=9)
    first_batch = [
        change(1, 1, "delete", when=5),
        change(2, 2, "upsert", when=5, estado="Sur"),
        unknown_op,
    ]
    job.catch_up(deliver("equation_changes", first_batch))

    stale = [change(3, 1, "upsert", when=4), change(4, 2, "delete", when=4)]
    stream_df = deliver(
        "equation_changes", [*first_batch, *stale, change(5, 3, "upsert", when=1)]
    )
    with stopped_before_writing("applied"):
        job.catch_up(stream_df)
    job.catch_up(stream_df)

    facts_df = catalog.facts().select(
        "equation_application_id", "estado", "last_change_id"
    )
    assert_same_rows(facts_df, [(2, "Sur", 2), (3, None, 5), (4, "Norte", None)])
    assert catalog.metadata()["n_equation_application"] == "3"
    assert job.unknown.read().select("change_id").collect() == [(9,)]
    assert_same_rows(
        spark.table("streamed.equation_application")[["estado"]], facts_df[["estado"]]
    )

    folders_before = catalog.folders()
    job.catch_up(deliver("equation_changes", first_batch))
    assert catalog.folders() == folders_before


def test_only_newer_valid_version_replaces_workbook(spark, tmp_path):
    landing_dir = tmp_path / "inbox"

    def write_workbook(name, modified, rows=None):
        content = xlsx(
            build_sheets([[name, *EQUATION_ROW[1:]]] if rows is None else rows)
        )
        write_files(landing_dir, {f"{name}.xlsx": content})
        os.utime(
            landing_dir / f"{name}.xlsx", (timestamp_for_day(modified).timestamp(),) * 2
        )

    job = WorkbookStream(spark, str(tmp_path / "out"))
    for folder in ("replaced", "kept", "emptied"):
        write_workbook(f"{folder}/1", modified=500)
    job.catch_up(feeds.watch_workbooks(spark, str(landing_dir)))

    write_workbook("replaced/2", modified=501)
    write_workbook("kept/older", modified=1)
    write_workbook("kept/invalid", modified=501, rows=[])
    write_workbook("emptied/2", modified=500, rows=[[None, None, None, "Only a taxon"]])
    with stopped_before_writing("editions"):
        job.catch_up(feeds.watch_workbooks(spark, str(landing_dir)))
    job.catch_up(feeds.watch_workbooks(spark, str(landing_dir)))

    assert_same_rows(job.rows.read().select("estado"), [("replaced/2",), ("kept/1",)])
    assert_same_rows(
        job.rejected.read().drop("detail"), [("kept/invalid.xlsx", "too_few_rows")]
    )
    assert job.editions.read().count() == 3


def test_staged_files_load_exactly_once_and_add_dimension_rows(spark, tmp_path):
    level_1, level_2 = (
        {"nivel_asignacion": n, "nivel_asignacion_desc": None} for n in (1, 2)
    )
    landing_dir = write_files(
        tmp_path / "inbox",
        {"a.csv": build_csv_text([level_1, level_1]), "bad.csv": "x\n1\n"},
    )
    job = StagingStream(spark, str(tmp_path / "out"))
    job.catch_up(feeds.read_staged_file_stream(spark, landing_dir))

    write_files(
        tmp_path / "inbox",
        {"b.csv": build_csv_text([["x"], level_1, level_2], REQUIRED_COLUMNS[::-1])},
    )
    with stopped_before_writing("assignment_level"):
        job.catch_up(feeds.read_staged_file_stream(spark, landing_dir))
    job.catch_up(feeds.read_staged_file_stream(spark, landing_dir))

    assert_same_rows(
        job.records.read().select("csv_path", "record_no", "nivel_asignacion"),
        [("a.csv", 1, 1), ("a.csv", 2, 1), ("b.csv", 2, 1), ("b.csv", 3, 2)],
    )
    assert_same_rows(job.dimensions["assignment_level"].read(), [(1, None), (2, None)])
    assert job.dimensions["source_reference"].read().isEmpty()
    assert job.quarantine.read().count() == 2


def test_csv_stream_matches_batch_load(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    for n_rows in (5, 2):
        df = create_df(spark, "equation_application", map(application, range(n_rows)))
        export_catalog_csv(df, str(landing_dir))
    write_files(
        landing_dir,
        {"large.csv": build_csv_text([{"estado": 'a "b"\nc'}] * 200), "empty.csv": ""},
    )
    job = StagingStream(spark, str(tmp_path / "out"), max_whole_bytes=2000)
    job.catch_up(feeds.read_staged_file_stream(spark, str(landing_dir)))
    write_files(landing_dir, {"later.csv": ""})
    job.catch_up(feeds.read_staged_file_stream(spark, str(landing_dir)))

    batch = StagedFiles.from_location(spark, str(landing_dir))
    assert (job.records.read().count(), job.quarantine.read().count()) == (202, 2)
    assert_same_rows(job.records.read(), batch.records())
    assert_same_rows(job.quarantine.read(), batch.quarantine())


def test_replay_emits_all_rows_in_multiple_micro_batches(spark, data_dir, tmp_path):
    batch_sizes = []
    writer = feeds.replay_table(
        spark, data_dir, "equation_changes", "received_at"
    ).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path)
    ).awaitTermination()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == spark.read.parquet(f"{data_dir}/equation_changes.parquet").count()
    )
