"""Streaming inventory tests for out-of-order measurements and corrections, and for failure recovery."""

import random

import pytest
from stemwood.plans.build import build_catalog_tables
from stemwood.schemas import APPLICATION_ID, FACT_TABLE
from stemwood.sources.catalog import LAST_CHANGE_ID, Catalog
from stemwood.streaming.feeds import read_table_stream
from stemwood.streaming.inventory import InventoryStream, union_feeds
from tests.builders import (
    DEFAULT_PLACE,
    PINE,
    application,
    change,
    create_df,
    measurement,
)
from tests.comparing import assert_same_rows
from tests.stops import stopped_before_writing

OAK, FIR = "Quercus nova", "Abies alta"
FEEDS = ("tree_measurements", "equation_changes")


def upsert(change_id, application_id, change_day, formula, taxon=PINE):
    row = {
        **DEFAULT_PLACE,
        "nombrecientifico_apg_raw": f" {taxon}",
        "ecuacion_raw": formula,
    }
    return change(change_id, application_id, "upsert", change_day, **row)


def published(spark, catalog_dir):
    fir_row = application(3, "3*diam", nombrecientifico_apg_raw=FIR)
    facts_df = create_df(
        spark, FACT_TABLE, [application(1, "diam"), application(2, "2*diam"), fir_row]
    )
    catalog = Catalog(spark, str(catalog_dir))
    catalog.publish(build_catalog_tables(facts_df), "test")
    return catalog


@pytest.fixture
def job(spark, tmp_path):
    plots_df = create_df(spark, "plots", [{"plot_id": 1, **DEFAULT_PLACE}])
    return InventoryStream(
        published(spark, tmp_path / "catalog"), plots_df, str(tmp_path / "out")
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one file to each feed and returns the union of both streams."""

    def append_to_feeds(measurements=(), changes=()):
        for table, rows in zip(FEEDS, (measurements, changes), strict=True):
            create_df(spark, table, rows).coalesce(1).write.parquet(
                str(tmp_path / table), "append"
            )
        return union_feeds(
            *(read_table_stream(spark, str(tmp_path / name), name, 1) for name in FEEDS)
        )

    return append_to_feeds


def volumes(job):
    return job.inventory().select(
        "tree_id", APPLICATION_ID, "volume_m3", LAST_CHANGE_ID
    )


def test_corrections_rewrite_only_affected_trees(spark, job, deliver):
    trees = [measurement(1), measurement(2, taxon=OAK), measurement(3, taxon=FIR)]
    invalid_measurement = measurement(4, diam=0.0)
    unknown_change = change(9, 3, "merge", 0)
    job.catch_up(deliver([*trees, invalid_measurement], [unknown_change]))
    assert_same_rows(
        volumes(job), [(1, 1, 30.0, None), (2, None, None, None), (3, 3, 90.0, None)]
    )

    taxon_update = upsert(10, 1, 5, "4*diam", OAK)
    lower_priority_insert = upsert(11, 7, 5, "7*diam", FIR)
    job.catch_up(
        deliver(
            [*trees, invalid_measurement],
            [taxon_update, lower_priority_insert, unknown_change],
        )
    )
    assert_same_rows(
        volumes(job), [(1, 2, 60.0, None), (2, 1, 120.0, 10), (3, 3, 90.0, None)]
    )
    latest_version_df = spark.read.parquet(job.trees.versions()[-1].path)
    assert_same_rows(latest_version_df.select("tree_id"), [(1,), (2,)])
    assert_same_rows(
        job.quarantine.read().select("measurement_id", "reason"), [(4, "bad_diam")]
    )
    assert_same_rows(job.unknown.read().select("change_id"), [(9,)])


def test_batch_recovers_from_interruption_at_any_write(job, deliver):
    job.catch_up(deliver([measurement(1), measurement(2, taxon=FIR)]))
    changes = [upsert(1, 1, 0, "4*diam", OAK), change(2, 3, "delete", 0)]
    stream_df = deliver([measurement(3, taxon=OAK)], changes)
    for table in ("db_meta", "inventory", "applied"):
        with stopped_before_writing(table):
            job.catch_up(stream_df)
    InventoryStream(job.catalog, job.plots, job.output_dir).catch_up(stream_df)
    assert_same_rows(
        volumes(job), [(1, 2, 60.0, None), (2, None, None, None), (3, 1, 120.0, 1)]
    )
    assert job.catalog.metadata()["n_equation_application"] == "2"
