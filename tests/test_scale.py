"""Scalability tests: skew handling, partitioning-independent results and efficient query plans."""

import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stemwood.operators import curves, ranges
from stemwood.operators.as_of import bucket_by_period, volumes_as_of_measurement
from stemwood.operators.changes import equation_history
from stemwood.operators.dimensions import sort_levels, sort_sources
from stemwood.operators.frames import join_on
from stemwood.operators.graphs import connected_components
from stemwood.operators.measurements import (
    locate,
    join_tree_locations,
    get_rejected_measurements,
)
from stemwood.operators.ordering import OrderedGroups, assign_ids
from stemwood.operators.volumes import SITE_KEY, CompiledEquations
from stemwood.schemas import BOUNDS
from stemwood.session import settings_in_force
from stemwood.workspace import new_scratch_dir, get_shared_dir
from tests.builders import (
    DEFAULT_PLACE,
    PINE,
    application,
    change,
    timestamp_for_day,
    create_df,
    measurement,
)
from tests.comparing import assert_same_rows, assert_same_table, run_named_query

# Lower the AQE thresholds so that a partition of a few kilobytes counts as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def count_skew_joins(df, capsys):
    """Count the joins where AQE split a skewed partition. `df` must already have been executed."""
    return (
        get_query_plan(df, capsys).partition("== Initial Plan ==")[0].count("skew=true")
    )


def test_hot_key_is_split_when_joining_back_aggregates(spark, like_a_cluster, capsys):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) key"
    )
    with settings_in_force(spark, LOW_SKEW_THRESHOLD_CONF):
        with_counts_df = join_on(df, df.groupBy("key").count(), ["key"])
        joined_df = join_on(
            with_counts_df, df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        assert len(joined_df.collect()) == 30_000
        assert count_skew_joins(joined_df, capsys) == 2


@pytest.mark.parametrize(("job", "n_joins"), [("screen", 1), ("choose", 2)])
def test_skewed_plot_is_split_in_every_join(
    spark, like_a_cluster, capsys, job, n_joins
):
    places = [{**DEFAULT_PLACE, "clave_umafor": str(n)} for n in range(300)]
    plots_df = create_df(
        spark, "plots", [{"plot_id": n, **place} for n, place in enumerate(places)]
    )
    equations = [application(n, **place) for n, place in enumerate(places)]
    rows = [measurement(n, plot_id=n % 3 and n % 300) for n in range(30_000)]
    trees_df = create_df(spark, "tree_measurements", rows).repartition(8)
    with settings_in_force(spark, LOW_SKEW_THRESHOLD_CONF):
        if job == "screen":
            result_df = get_rejected_measurements(
                trees_df.withColumn("diam", F.expr("tree_id % 9")), plots_df
            )
        else:
            catalog = CompiledEquations.distinct(
                create_df(spark, "equation_application", equations)
            )
            result_df = catalog.choose(join_tree_locations(trees_df, plots_df))
        assert result_df.collect()
        assert count_skew_joins(result_df, capsys) == n_joins


def test_ids_have_no_gaps_across_partitions(spark, like_a_cluster):
    names = [f"{prefix}{n}" for prefix in "aZé" for n in range(100)]
    df = create_df(spark, "name string", [(name,) for name in [None, *names]])
    assert_same_rows(
        assign_ids(df, ["name"]), list(enumerate([*sorted(names), None], start=1))
    )
    assert assign_ids(df.limit(0), ["name"]).collect() == []


def test_dimensions_sort_with_nulls_last(spark, like_a_cluster):
    levels = [(2, "a"), (2, None), (10, "b"), (None, "c")]
    sources = [("Z", "a"), ("a", None), ("é", "b"), (None, None)]
    schema = "nivel_asignacion int, nivel_asignacion_desc string"
    assert sort_levels(create_df(spark, schema, levels[::-1])).collect() == levels
    schema = "fuente_clave string, fuente_referencia string"
    assert sort_sources(create_df(spark, schema, sources[::-1])).collect() == sources


def test_running_aggregates_match_window_functions_when_hot_key_is_split(
    spark, like_a_cluster
):
    rng = random.Random(0)
    keys = ["hot"] * 10 + [None] * 4 + list("abcz")
    rows = [
        (rng.choice(keys), position, rng.choice([None, *range(99)]))
        for position in range(2000)
    ]
    df = create_df(spark, "key string, at int, value int", rows)
    groups = OrderedGroups.of(df, ["key"], ["at"]).running(
        before={"total": ("sum", "value"), "peak": ("max", "value")},
        after={"low": ("min", "value")},
    )
    preceding_window = "OVER (PARTITION BY key ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following_window = "OVER (PARTITION BY key ORDER BY at ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(value) {preceding_window}, 0)",
        f"max(value) {preceding_window}",
        f"min(value) {following_window}",
    )
    assert_same_rows(groups.rows.drop("_slice"), expected_df)
    assert groups.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 400


def test_range_overlaps_and_coverage_handle_skewed_group(spark, like_a_cluster):
    rng = random.Random(1)
    intervals = [
        (rng.randrange(1500) / 2, rng.choice([0, 1, 1, 6])) for _ in range(600)
    ]
    rows = [
        application(n, rng.choice("1112"), dbh_min_cm=low, dbh_max_cm=low + width)
        for n, (low, width) in enumerate(intervals)
    ]
    rows += [
        application(600 + n, "1", dbh_min_cm=-0.0, dbh_max_cm=300.0) for n in range(40)
    ]
    catalog_df = create_df(spark, "equation_application", rows)
    overlaps_df = ranges.range_overlaps(catalog_df, ranks_per_block=3)
    assert_same_table(
        overlaps_df, run_named_query("range_overlaps", equation_application=catalog_df)
    )
    coverage_df = ranges.diameter_coverage(catalog_df)
    assert_same_table(
        coverage_df,
        run_named_query("diameter_coverage", equation_application=catalog_df),
    )


def test_period_bucketing_limits_join_fanout_for_version_bursts(spark, like_a_cluster):
    site_exprs = [f"'x' AS {name}" for name in SITE_KEY]
    versions_df = spark.range(1000).selectExpr(
        *site_exprs,
        "timestamp_seconds(IF(id = 0, -1000000000, id)) AS valid_from",
        "timestamp_seconds(nullif(id + 1, 1000)) AS valid_to",
    )
    trees_df = spark.range(-5, 1100, 7).selectExpr(
        *site_exprs, "timestamp_seconds(id) AS measured_at"
    )
    versions_df, trees_df = bucket_by_period(
        versions_df, trees_df, versions_per_period=20
    )
    valid_count_expr = (
        "count_if(valid_from <= measured_at AND (valid_to <= measured_at) IS NOT TRUE)"
    )
    grouped_matches = trees_df.join(versions_df, "period", "left").groupBy(
        "measured_at"
    )
    for _, n_matches, n_valid in grouped_matches.agg(
        F.count("*"), F.expr(valid_count_expr)
    ).collect():
        assert n_matches <= 21 and n_valid == 1


def test_equation_history_handles_skewed_id(spark, like_a_cluster):
    rng = random.Random(2)
    rows = [
        change(
            n,
            rng.choice([1, 1, 1, 2, 3]),
            rng.choice(["upsert", "delete"]),
            rng.randrange(3),
        )
        for n in range(300)
    ]
    changes_df = create_df(spark, "equation_changes", rows + rows[:50])
    stored_df = create_df(
        spark, "equation_application", [application(1), application(4)]
    )
    expected = run_named_query(
        "equation_history", equation_application=stored_df, equation_changes=changes_df
    )
    assert_same_table(equation_history(stored_df, changes_df).drop(*BOUNDS), expected)


def test_as_of_join_handles_history_spanning_many_periods(spark, like_a_cluster):
    rng = random.Random(5)
    site = {**DEFAULT_PLACE, "nombrecientifico_apg_raw": PINE}
    changes = [
        change(n, n % 3, operation, rng.randrange(50), ecuacion_raw=f"{n}", **site)
        for n, operation in enumerate(rng.choices(["upsert", "delete"], k=120))
    ]
    trees = [
        measurement(n, plot_id=n % 2, measured_at=timestamp_for_day(n // 2 - 9))
        for n in range(140)
    ]
    rows_by_table = {
        "tree_measurements": trees,
        "plots": [
            {"plot_id": 0, **DEFAULT_PLACE},
            {"plot_id": 1, **DEFAULT_PLACE, "estado": "Sur"},
        ],
        "equation_application": [
            application(1),
            application(8),
            application(9, estado="Sur"),
        ],
        "equation_changes": changes,
    }
    tables = {
        name: create_df(spark, name, rows) for name, rows in rows_by_table.items()
    }
    volumes_df = volumes_as_of_measurement(*tables.values(), versions_per_period=4)
    assert_same_table(
        volumes_df, run_named_query("volumes_as_of_measurement", **tables)
    )


def test_duplicate_equations_are_evaluated_once_per_tree(spark):
    duplicates_df = create_df(
        spark, "equation_application", map(application, range(900))
    )
    equations = CompiledEquations.distinct(duplicates_df)
    tree_df = create_df(spark, "tree_measurements", [measurement(1)])
    located_df = locate(
        tree_df, create_df(spark, "plots", [{"plot_id": 1, **DEFAULT_PLACE}])
    )
    assert equations.evaluate(located_df).count() == 1
    assert equations.choose(located_df, ["measurement_id"]).collect() == [
        (1, 0, 0.3, True, 900)
    ]


def test_equivalent_formulas_are_found_across_cells_and_blocks(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(curves, "_FORMULAS_PER_BLOCK", 5)
    rng = random.Random(3)
    formulas = [
        f"{rng.uniform(1, 1.001)}*pow(diam,{rng.uniform(2, 2.0001)})"
        f"*pow(alt,{rng.uniform(1, 1.0001)})"
        for _ in range(300)
    ]
    formulas += [f"{' ' * n}diam*diam*alt" for n in range(30)]
    catalog_df = create_df(
        spark, "equation_application", map(application, range(330), formulas)
    )
    expected = run_named_query("equivalent_formulas", equation_application=catalog_df)
    assert len(expected) > 2000
    assert_same_table(curves.equivalent_formulas(catalog_df), expected)


@pytest.mark.parametrize("links_per_task", [500, 1_000_000])
def test_connected_components_of_chain_ring_and_star_graphs(
    spark, like_a_cluster, links_per_task
):
    nodes = [f"k{n}" for n in range(3000)]
    random.Random(4).shuffle(nodes)
    chain = nodes[:1500]
    ring = nodes[1500:2000]
    spokes = nodes[2000:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    edges += [(max(spokes), spoke) for spoke in spokes] * 2 + [
        ("alone", "alone"),
        ("x", None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, ring, spokes)
        for node in sorted(component)[1:]
    ]
    edges_df = create_df(spark, "a string, b string", edges)
    assert_same_rows(connected_components(edges_df, links_per_task), expected)


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_dir(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
