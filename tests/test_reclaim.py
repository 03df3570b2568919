"""Tests that catalog cleanup deletes only superseded files owned by the run, never live files."""

from itertools import count
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from stemwood.plans.build import build_catalog_tables
from stemwood.plans.merge import merge_changes
from stemwood.plans.reclaim import (
    build_reclaim_report,
    reclaim_space,
    get_catalog_size_bytes,
)
from stemwood.queries import staging
from stemwood.queries.catalog import reclaim_catalog_space
from stemwood.queries.sql import load_sql
from stemwood.schemas import FACT_TABLE
from stemwood.sources import ownership, versioned
from stemwood.sources.catalog import TABLE_COLUMNS, Catalog
from stemwood.sources.ownership import OwnFiles
from stemwood.sources.versioned import VersionedTable
from tests.builders import application, change, create_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_rows


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog [1]"))


@pytest.fixture
def own(spark):
    return OwnFiles(spark)


def publish(catalog, *application_ids):
    facts_df = create_df(
        catalog.spark,
        FACT_TABLE,
        [
            application(application_id, fuente_clave="S1")
            for application_id in application_ids
        ],
    )
    catalog.publish(build_catalog_tables(facts_df), "test")


def merge(catalog, *changes):
    merge_changes(catalog, create_df(catalog.spark, "equation_changes", changes))


def snapshot_catalog(catalog):
    return {
        name: sorted(collect_rows(catalog.table(name)), key=repr)
        for name in TABLE_COLUMNS
    }


def list_data_files(*folders):
    return {
        file
        for folder in folders
        for file in Path(folder.removeprefix("file:")).rglob("part-*")
    }


def test_reclaim_deletes_all_superseded_files_and_is_idempotent(spark, catalog, own):
    with own.recording():
        publish(catalog, 1, 2)
        catalog.register("reclaimed")
        merge(catalog, change(1, 3, "upsert", 0))
        publish(catalog, 4, 5)
        merge(catalog, change(2, 4, "delete", 0))
    snapshot = snapshot_catalog(catalog)
    n_files = len(list_data_files(catalog.location))
    report_df = build_reclaim_report(spark, reclaim_space(catalog, own))

    live_files = list_data_files(
        *catalog.folders(), f"{catalog.location}/reports/unknown_changes"
    )
    assert (
        list_data_files(catalog.location) == live_files
        and snapshot_catalog(catalog) == snapshot
    )
    totals = report_df.selectExpr("sum(files_freed)", "sum(bytes_left)").first()
    assert tuple(totals) == (n_files - len(live_files), 0)
    assert spark.table("reclaimed.equation_application").first()[0] == 5
    assert reclaim_space(catalog, own) == [] == catalog.superseded()


def test_files_not_owned_by_run_are_retained_and_reported(catalog, own):
    publish(catalog, 1)
    previous_run_files = list_data_files(catalog.location)
    with own.recording():
        publish(catalog, 2)
        external_file = Path(
            catalog.folders([FACT_TABLE])[0].removeprefix("file:"), "part-notes.txt"
        )
        external_file.write_text("not the run's")
        publish(catalog, 3)
    folder_stats = reclaim_space(catalog, own)

    retained_files = {*previous_run_files, external_file}
    assert list_data_files(catalog.location) == retained_files | list_data_files(
        *catalog.folders()
    )
    assert sum(stats.files_left for stats in folder_stats) == len(retained_files)
    assert sum(stats.bytes_left for stats in folder_stats) == sum(
        file.stat().st_size for file in retained_files
    )


def test_version_is_retained_until_next_version_commits(catalog, own):
    with own.recording():
        publish(catalog, 1)
        snapshot = snapshot_catalog(catalog)
        size_bytes = get_catalog_size_bytes(catalog)
        with patch.object(Catalog, "_commit", side_effect=SystemExit), pytest.raises(
            SystemExit
        ):
            publish(catalog, 2)
    reclaim_space(catalog, own)
    assert (snapshot_catalog(catalog), get_catalog_size_bytes(catalog)) == (
        snapshot,
        size_bytes,
    )


def test_crash_at_any_delete_leaves_catalog_intact(spark, catalog, own):
    with own.recording():
        publish(catalog, 1)
        publish(catalog, 2, 3)
        merge(catalog, change(1, 2, "delete", 0))
    snapshot = snapshot_catalog(catalog)
    folders = catalog.folders()
    call_counter = count()
    live_files, (file_system, _) = list_data_files(*folders), ownership.locate(
        spark, catalog.location
    )

    def delete_or_crash(*args):
        if next(call_counter) % 2:
            raise SystemExit
        file_system.delete(*args)

    def mock_locate(_, folder, original_locate=ownership.locate):
        failing_file_system = Mock(
            delete=delete_or_crash, listStatus=file_system.listStatus
        )
        return failing_file_system, original_locate(spark, folder)[1]

    with patch.object(ownership, "locate", mock_locate):
        for _ in range(6):
            with pytest.raises(SystemExit):
                reclaim_space(catalog, own)
            assert (
                catalog.folders() == folders and list_data_files(*folders) == live_files
            )
    reclaim_space(catalog, own)
    assert snapshot_catalog(catalog) == snapshot
    assert get_catalog_size_bytes(catalog) == sum(
        file.stat().st_size for file in live_files
    )


def test_deleting_intermediate_rollup_does_not_reactivate_previous_run_patches(
    spark, tmp_path, own
):
    batches = [create_df(spark, "id int", [(batch_id,)]) for batch_id in range(3)]
    table = VersionedTable(spark, str(tmp_path), batches[0].schema)
    with patch.object(versioned, "MAX_PATCHES", 2):
        table.upsert(batches[0], 0)
        with own.recording():
            for batch_id in (1, 2):
                table.upsert(batches[batch_id], batch_id)
                assert table.roll_up_if_needed()
    for folder in table.superseded():
        own.remove_from(folder)
    assert len(table.versions()) == 2
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_reclaimed_catalog_is_no_larger_than_fresh_build(spark, data_dir, tmp_path):
    stages_df = reclaim_catalog_space(spark, data_dir)
    query_by_stage = {
        "published": "stored_applications",
        "merged": "merge_equation_changes",
        "rebuilt": "read_staging_csv",
    }
    count_exprs = "count(*), count(DISTINCT ecuacion_raw), count(*)"
    counts_sql = " UNION ALL ".join(
        f"SELECT '{stage}', {count_exprs} FROM ({load_sql(name)})"
        for stage, name in query_by_stage.items()
    )
    expected = connect_duckdb(data_dir).sql(counts_sql).fetchall()
    assert_same_rows(stages_df.drop("bytes_before", "bytes_after"), expected)
    assert stages_df.filter("bytes_after > bytes_before").isEmpty()
    rebuilt = stages_df.filter("stage = 'rebuilt'").first()
    fresh_build_bytes = get_catalog_size_bytes(
        staging._build(spark, data_dir, str(tmp_path))
    )
    assert (
        rebuilt.bytes_after < rebuilt.bytes_before
        and rebuilt.bytes_after <= fresh_build_bytes
    )
