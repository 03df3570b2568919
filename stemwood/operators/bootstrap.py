"""Percentile bootstrap intervals for volume per hectare.

Each replicate draws exactly as many plots as the group has. Groups are partitioned into blocks of
plots that are resampled in separate tasks. Every task derives the per-block draw counts from the
same seeds, so no coordination between tasks is needed.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from stemwood.operators.frames import exprs, join_on, repartition_and_group
from stemwood.operators.inventory import STATE_AND_YEAR
from stemwood.operators.ordering import OrderedGroups


def count_block_draws(
    seed: int, n: int, block: int, block_size: int, replicates: int
) -> np.ndarray:
    """Return how many of each replicate's ``n`` draws are allocated to ``block``.

    The block range is bisected repeatedly, and a binomial draw splits the count between the halves.
    """
    low = 0
    high = math.ceil(n / block_size)
    draws = np.full(replicates, n)
    while high - low > 1:
        mid = (low + high) // 2
        left_prob = (
            (mid - low) * block_size / (min(high * block_size, n) - low * block_size)
        )
        left_draws = np.random.default_rng([seed, low, high]).binomial(draws, left_prob)
        low, high, draws = (
            (low, mid, left_draws) if block < mid else (mid, high, draws - left_draws)
        )
    return draws


def compute_bootstrap_intervals(
    sample: DataFrame,
    confidence: float = 0.95,
    replicates: int = 1000,
    block_size: int = 2048,
) -> DataFrame:
    """Compute a confidence interval for each state and year with at least two `sampled_plots`.

    Seeds are derived from the state and year, so results are reproducible across runs.
    """

    def resample_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("plot_id")
        seed, n, block = (
            int(pdf[name].iloc[0]) for name in ("seed", "n_plots", "block")
        )
        draw_counts = count_block_draws(seed, n, block, block_size, replicates)
        sampled_indices = np.random.default_rng([seed, block, block + 1]).integers(
            0, len(pdf), draw_counts.sum()
        )
        replicate_ids = np.repeat(np.arange(replicates), draw_counts)
        sums = {
            name: np.bincount(
                replicate_ids, pdf[name].to_numpy()[sampled_indices], replicates
            )
            for name in ("volume_m3", "area_ha")
        }
        return pd.DataFrame({"seed": seed, "replicate": np.arange(replicates), **sums})

    plots = (
        OrderedGroups.of(sample, STATE_AND_YEAR, ["plot_id"])
        .running(before={"n_before": ("sum", "1")}, after={"n_after": ("sum", "1")})
        .rows.selectExpr(
            *sample.columns,
            f"shiftrightunsigned(xxhash64({', '.join(STATE_AND_YEAR)}), 1) AS seed",
            "n_before + 1 + n_after AS n_plots",
            f"n_before DIV {block_size} AS block",
        )
        .where("n_plots > 1")
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        repartition_and_group(plots, "seed", "block")
        .applyInPandas(
            resample_block,
            "seed long, replicate long, volume_m3 double, area_ha double",
        )
        .groupBy("seed", "replicate")
        .agg(*exprs("sum(volume_m3) / sum(area_ha) AS ratio"))
        .groupBy("seed")
        .agg(
            *exprs(
                f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY ratio) AS low",
                f"percentile_disc({1 - tail_prob}) WITHIN GROUP (ORDER BY ratio) AS high",
            )
        )
    )
    group_stats = plots.groupBy(*STATE_AND_YEAR, "n_plots", "seed").agg(
        *exprs(
            "sum(volume_m3) / sum(area_ha) AS volume_m3_ha",
            "min(volume_m3 / area_ha) AS poorest",
            "max(volume_m3 / area_ha) AS richest",
        )
    )
    # Clamp to the observed range: rounding can push a replicate of one repeated plot outside it.
    clamped_bounds = (
        f"least(greatest({bound}, poorest), richest) AS ci_{bound}"
        for bound in ("low", "high")
    )
    return join_on(group_stats, intervals, ["seed"]).selectExpr(
        *STATE_AND_YEAR, "n_plots", "volume_m3_ha", *clamped_bounds
    )
