"""Tests that sketches and bootstrap intervals stay within their error bounds."""

from itertools import product

import numpy as np
import pytest

from stemwood.operators.bootstrap import compute_bootstrap_intervals, count_block_draws
from tests.builders import create_df
from tests.comparing import assert_same_rows, connect_duckdb

PLOT_SCHEMA = (
    "estado string, survey_year int, plot_id long, volume_m3 double, area_ha double"
)


def test_block_draw_counts_sum_to_group_size():
    draw_counts = np.array(
        [count_block_draws(7, 23, block, 5, 4000) for block in range(5)]
    )
    assert (draw_counts.sum(axis=0) == 23).all()
    assert draw_counts.mean(axis=1) == pytest.approx([5, 5, 5, 5, 3], abs=0.15)


def assert_close_to_reference_quantiles(row, volumes, areas):
    """Check an interval against a reference bootstrap: exhaustive for small groups, else Monte Carlo."""
    n = len(volumes)
    resample_indices = np.random.default_rng(0).integers(0, n, (40_000, n))
    if n <= 5:
        resample_indices = np.array(list(product(range(n), repeat=n)))
    ratios = volumes[resample_indices].sum(axis=1) / areas[resample_indices].sum(axis=1)
    q01, q05, q95, q99 = np.quantile(
        ratios, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf"
    )
    assert (
        q01 - 1e-9 <= row.ci_low <= q05 + 1e-9
        and q95 - 1e-9 <= row.ci_high <= q99 + 1e-9
    )
    assert row.n_plots == n and row.volume_m3_ha == pytest.approx(
        volumes.sum() / areas.sum()
    )


def test_bootstrap_intervals_for_groups_spanning_multiple_blocks(spark, like_a_cluster):
    rng = np.random.default_rng(1)
    group_sizes = {"single": 1, "pair": 2, None: 4, "large": 200}
    groups = {
        state: (rng.lognormal(1, 1, n), rng.choice([0.04, 0.1], n))
        for state, n in group_sizes.items()
    }
    rows = [
        (state, 2020, plot_id, volume, area)
        for state, group in groups.items()
        for plot_id, (volume, area) in enumerate(zip(*group, strict=True))
    ]
    intervals = compute_bootstrap_intervals(
        create_df(spark, PLOT_SCHEMA, rows), block_size=3
    ).collect()
    assert len(intervals) == 3
    for row in intervals:
        assert_close_to_reference_quantiles(row, *groups[row.estado])
    recomputed_df = compute_bootstrap_intervals(
        create_df(spark, PLOT_SCHEMA, rows[::-1]), block_size=3
    )
    assert_same_rows(recomputed_df, intervals)
