"""Bloom filters keep most rows out of a shuffle and never change a result, even when saturated."""

import pytest

from stemwood.operators import sieves
from stemwood.operators.sieves import BloomFilter
from stemwood.queries.inputs import publish_catalog_copy
from stemwood.session import settings_in_force
from stemwood.sources.tables import load_table
from stemwood.sources.versioned import VersionedTable
from stemwood.streaming.inventory import InventoryStream, union_feeds
from tests.builders import create_df
from tests.comparing import assert_same_rows
from tests.shuffles import (
    N_TREES,
    measure_shuffle_bytes,
    generate_measurements,
    write_volume_inputs,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("limit", "at_most"), [("10MB", 110), ("32", 1052), ("-1", 1052)]
)
def test_bloom_filter_matches_every_duplicate_key(spark, limit, at_most):
    duplicate_keys = [None, *range(50)]
    df = create_df(
        spark, "key long", [(key,) for key in [None, *range(1000), *duplicate_keys]]
    )
    with settings_in_force(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        bloom_filter = BloomFilter.of_repeated(df, ["key"])
        matched = bloom_filter.caught(df).collect()
        unmatched = bloom_filter.passed(df).collect()
    assert_same_rows(df, matched + unmatched)
    assert {row.key for row in unmatched}.isdisjoint(duplicate_keys) and len(
        matched
    ) <= at_most


def test_low_broadcast_threshold_does_not_saturate_bloom_filter(spark):
    df = spark.range(100_000).union(spark.range(5000))
    with settings_in_force(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        matched_df = BloomFilter.of_repeated(df, ["id"]).caught(df)
        assert 10_000 <= matched_df.count() < 10_100
    assert (
        measure_shuffle_bytes(
            spark, lambda: matched_df, {BROADCAST_THRESHOLD_KEY: "1k"}
        )
        == 0
    )


def test_saturated_bloom_filter_matches_every_row(spark, monkeypatch):
    monkeypatch.setattr(sieves, "_MAX_WORDS", 2)
    df = spark.range(2000)
    bloom_filter = BloomFilter.of(spark.range(1000))
    assert_same_rows(bloom_filter.caught(df), df.collect())
    assert bloom_filter.passed(df).isEmpty()


def test_large_table_is_read_and_compacted_in_place(spark, tmp_path):
    def make_df(keys, value):
        return create_df(spark, "key long, value int", [(key, value) for key in keys])

    table = VersionedTable(spark, str(tmp_path), make_df([], 0).schema, ["key"])
    table.replace(make_df([None, *range(100), 7], 0), 0)
    table.upsert(make_df([None, 1, 2, 200, 200], 1), 1)
    table.upsert(make_df([2, 201], 2), 2, deleted=make_df([1, 3], 0))
    table.upsert(make_df([3], 3), 3)
    expected = [(None, 1), (2, 2), (3, 3), (200, 1), (200, 1), (201, 2)]
    expected += [(key, 0) for key in [0, 7, *range(4, 100)]]
    with settings_in_force(spark, {BROADCAST_THRESHOLD_KEY: "1k"}):
        assert_same_rows(table.read_in_place(), expected)
        table.fold_if_needed()
    assert table.current()[1] == []
    assert_same_rows(table.read(), expected)


def test_micro_batch_does_not_shuffle_stored_inventory(spark, tmp_path):
    input_dir = write_volume_inputs(spark, tmp_path)
    plots_df = load_table(spark, input_dir, "plots")
    job = InventoryStream(
        publish_catalog_copy(spark, input_dir), plots_df, str(tmp_path / "out")
    )
    no_changes_df = create_df(spark, "equation_changes", [])
    job.store(union_feeds(generate_measurements(spark, 0, N_TREES), no_changes_df), 0)
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: job.trees.read().repartition("tree_id"), {}
    )
    batch_df = union_feeds(
        generate_measurements(spark, N_TREES - 100, N_TREES + 6000), no_changes_df
    )
    assert (
        measure_shuffle_bytes(spark, lambda: job.store(batch_df, 1))
        < full_shuffle_bytes
    )
    assert spark.read.parquet(job.trees.versions()[-1].path).count() == 6000
