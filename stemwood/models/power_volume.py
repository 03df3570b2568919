"""Fit ``volume = a * diam^b * alt^c`` per taxon by nonlinear least squares on the volume scale.

For fixed exponents the optimal ``a`` has a closed form, so only the exponents are optimized.
Outliers create local minima, so the search uses multiple starting points.

The search depends on the samples only through a few summary statistics per trial. A taxon that fits
in one block is optimized in a single task. Larger taxa evaluate the same trials, merging the
per-block statistics at each step.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.models.log_volume import fit_log_equations, log_transform_samples
from stemwood.operators.frames import exprs, join_on, repartition_and_group, union_all
from stemwood.workspace import materialize

# Convergence threshold for the relative change in squared error per step.
TOLERANCE = 1e-8

# Prevents overflow in diam^b * alt^c, and therefore in the coefficient a.
_MAX_LOG_POWER = 600

# Starting points lie on concentric rings around the log-log fit, with radii in standard deviations
# of the predictors. The search continues from each ring's best point and from the constant model.
_RADII = np.array([0, 0.5, 1, 2, 4, 8, 16, 32])
_ANGLES = np.linspace(0, 2 * np.pi, 32, endpoint=False)
_N_STARTS = len(_RADII) + 1

# Each iteration tries a Newton step for each of these (damping, step length) pairs.
_DAMPINGS, _LENGTHS = np.array(
    [
        (1e-12, 1),
        (1e-12, 3),
        (1e-12, 10),
        *((10.0**n, 1) for n in (-6, -4, -2, -1, 0, 1, 3)),
    ]
).T

# Per-trial statistics: ln sum(power^2), the projection of the volumes onto the powers, the squared
# error, and the predictor moments weighted by power^2 (q) and by power * volume (p).
_MOMENTS = ("x", "y", "xx", "xy", "yy")
_STATS = [
    "log_q",
    "p",
    "sse",
    *(f"{weight}_{moment}" for weight in "qp" for moment in _MOMENTS),
]
# The search state has one row per starting point: exponents, convergence flag and statistics.
_EXPONENTS = slice(0, 2)
_SETTLED = 2
_LOG_Q = 3
_P = 4
_SSE = 5
_Q_MOMENTS = slice(6, 11)
_P_MOMENTS = slice(11, 16)

_SEARCH_SCHEMA = "taxon string, search array<double>, settled boolean"
_FIT_SCHEMA = """taxon string, n_samples long, coef_a double, coef_b double, coef_c double,
    sse double, converged boolean"""


def fit_power_equations(
    felled_trees: DataFrame, block_size: int = 20_000, max_steps: int = 100
) -> DataFrame:
    """Return the coefficients, ``sse`` and ``converged`` for each taxon that has a log-log fit.

    ``block_size`` only controls how the work is partitioned.
    """
    samples = log_transform_samples(felled_trees).selectExpr(
        "sample_id", "taxon", "d", "h", "measured_volume_m3 AS volume"
    )
    predictor_stats = samples.groupBy("taxon").agg(
        *exprs(
            "array(avg(d), avg(h)) AS centre",
            "array(var_pop(d), covar_pop(d, h), covar_pop(d, h), var_pop(h)) AS covariance",
            "array(max(abs(d)), max(abs(h))) AS extent",
        )
    )
    log_fits = fit_log_equations(felled_trees).select(
        "taxon", "n_samples", "coef_b", "coef_c"
    )
    taxa = materialize(log_fits.join(predictor_stats, "taxon"))
    samples_with_block = join_on(
        samples, taxa.select("taxon", "n_samples"), ["taxon"]
    ).selectExpr(
        "*", f"pmod(xxhash64(sample_id), ceil(n_samples / {block_size})) AS block"
    )
    sample_arrays = repartition_and_group(samples_with_block, "taxon", "block").agg(
        F.expr("flatten(sort_array(collect_list(array(d, h, volume)))) AS samples")
    )
    blocks = join_on(sample_arrays, taxa, ["taxon"])

    def fit_single_block(pdf: pd.DataFrame) -> pd.DataFrame:
        (taxon,), state = pdf.itertuples(), None
        for _ in range(1 + max_steps):
            state = _advance_search(
                taxon,
                state,
                _compute_block_statistics(
                    taxon, _propose_trial_exponents(taxon, state)
                ),
            )
            if state[:, _SETTLED].all():
                break
        return pd.DataFrame([_build_fit_row(taxon, state)])

    single_block_groups = repartition_and_group(
        blocks.where(f"n_samples <= {block_size}"), "taxon"
    )
    fits = [single_block_groups.applyInPandas(fit_single_block, _FIT_SCHEMA)]
    large_taxa = taxa.where(f"n_samples > {block_size}")
    if not large_taxa.isEmpty():
        large_taxa_blocks = materialize(blocks.where(f"n_samples > {block_size}"))
        states = _run_distributed_search(large_taxa, large_taxa_blocks, max_steps)
        fits.append(
            states.join(large_taxa, "taxon").mapInPandas(
                _build_fit_batches, _FIT_SCHEMA
            )
        )
    return union_all(fits)


def _run_distributed_search(
    taxa: DataFrame, blocks: DataFrame, max_steps: int
) -> DataFrame:
    """Return each taxon's final ``search`` state, making one pass over unconverged taxa per step."""
    active = taxa.selectExpr("taxon", "CAST(NULL AS array<double>) AS search")
    finished = []
    stats_schema = ", ".join(
        ["taxon string", "trial long", *(f"{name} double" for name in _STATS)]
    )
    for _ in range(1 + max_steps):
        merged_stats = _merge_block_statistics(
            join_on(blocks, active, ["taxon"]).mapInPandas(_score_blocks, stats_schema)
        )
        step_inputs = active.join(taxa, "taxon").join(merged_stats, "taxon")
        states = materialize(step_inputs.mapInPandas(_advance_searches, _SEARCH_SCHEMA))
        finished.append(states.where("settled").drop("settled"))
        active = states.where("NOT settled").drop("settled")
        if active.isEmpty():
            break
    return union_all([*finished, active])


def _merge_block_statistics(block_stats: DataFrame) -> DataFrame:
    """Merge the per-block statistics of all trials into one ``statistics`` array per taxon."""
    trial_window = "OVER (PARTITION BY taxon, trial)"
    return (
        block_stats.selectExpr("*", f"max(log_q) {trial_window} AS top")
        .selectExpr("*", f"top + ln(sum(exp(log_q - top)) {trial_window}) AS all_log_q")
        .selectExpr("*", "exp((log_q - all_log_q) / 2) AS part")
        .selectExpr("*", f"sum(part * p) {trial_window} AS all_p")
        .groupBy("taxon", "trial")
        .agg(
            *exprs("max(all_log_q) AS log_q", "max(all_p) AS p"),
            F.expr("sum(sse + pow(p - part * all_p, 2)) AS sse"),
            *exprs(*(f"sum(part * part * q_{m}) AS q_{m}" for m in _MOMENTS)),
            *exprs(*(f"sum(part * p / all_p * p_{m}) AS p_{m}" for m in _MOMENTS)),
        )
        .selectExpr(
            "taxon", f"struct(trial, array({', '.join(_STATS)}) AS numbers) AS scored"
        )
        .groupBy("taxon")
        .agg(F.expr("flatten(sort_array(collect_list(scored)).numbers) AS statistics"))
    )


def _iter_rows_with_search_state(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[tuple, np.ndarray | None]]:
    for batch in batches:
        for row in batch.itertuples():
            yield row, None if row.search is None else row.search.reshape(_N_STARTS, -1)


def _score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, state in _iter_rows_with_search_state(batches):
        trial_stats = pd.DataFrame(
            _compute_block_statistics(block, _propose_trial_exponents(block, state)),
            columns=_STATS,
        )
        yield trial_stats.assign(taxon=block.taxon, trial=trial_stats.index)


def _advance_searches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for taxon, state in _iter_rows_with_search_state(batches):
        state = _advance_search(taxon, state, taxon.statistics)
        yield pd.DataFrame([(taxon.taxon, state.ravel(), state[:, _SETTLED].all())])


def _build_fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame([_build_fit_row(taxon, state)])
        for taxon, state in _iter_rows_with_search_state(batches)
    )


def _whitening_matrix(taxon: tuple) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(taxon.covariance.reshape(2, 2))
    return (
        eigenvectors
        * np.where(eigenvectors[0] < 0, -1, 1)
        / np.sqrt(np.maximum(eigenvalues, 1e-12))
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[:, :2]
    return mean, moments[:, [[2, 3], [3, 4]]] - mean[:, :, None] * mean[:, None]


def _propose_trial_exponents(taxon: tuple, state: np.ndarray | None) -> np.ndarray:
    """Return candidate exponents for each start: ring points initially, then damped Newton steps."""
    whitening = _whitening_matrix(taxon)
    if state is None:
        directions = np.column_stack([np.cos(_ANGLES), np.sin(_ANGLES)]) @ whitening.T
        rings = [taxon.coef_b, taxon.coef_c] + _RADII[:, None, None] * directions
        return np.concatenate([rings, [0 * directions]])
    # Minimizing the error is equivalent to maximizing 2 ln sum(volume * power) - ln sum(power^2).
    mean_p, cov_p = _mean_and_covariance(state[:, _P_MOMENTS])
    mean_q, cov_q = _mean_and_covariance(state[:, _Q_MOMENTS])
    eigenvalues, eigenvectors = np.linalg.eigh(2 * cov_q - cov_p)
    gradients = (mean_p - mean_q)[:, None] @ eigenvectors
    steps = (
        _LENGTHS[:, None]
        * gradients
        / (np.abs(eigenvalues)[:, None] + _DAMPINGS[:, None])
    )
    return (
        state[:, None, _EXPONENTS] + steps @ eigenvectors.swapaxes(1, 2) @ whitening.T
    )


def _compute_block_statistics(block: tuple, trials: np.ndarray) -> np.ndarray:
    """Compute one row of `_STATS` per trial from the samples in a block."""
    predictors, volumes = np.split(block.samples.reshape(-1, 3), [2], axis=1)
    x, y = ((predictors - block.centre) @ _whitening_matrix(block)).T
    moment_terms = np.column_stack([x, y, x * x, x * y, y * y])
    rows = []
    for exponents in np.array_split(
        trials.reshape(-1, 2), 1 + trials.size * len(predictors) // 2**21
    ):
        log_powers = exponents @ predictors.T
        max_log = log_powers.max(axis=1, keepdims=True)
        powers = np.exp(log_powers - max_log)
        norm = np.linalg.norm(powers, axis=1, keepdims=True)
        powers /= norm
        projection = powers @ volumes
        sse = ((projection * powers - volumes.T) ** 2).sum(axis=1, keepdims=True)
        moments = (
            powers**2 @ moment_terms,
            powers @ (volumes * moment_terms) / projection,
        )
        rows.append(
            np.hstack([2 * (max_log + np.log(norm)), projection, sse, *moments])
        )
    return np.concatenate(rows)


def _advance_search(
    taxon: tuple, state: np.ndarray | None, statistics: np.ndarray
) -> np.ndarray:
    """Update each unconverged start to its best trial if that reduces the squared error."""
    trials = _propose_trial_exponents(taxon, state)
    converged_flags = np.zeros_like(trials[..., :1])
    candidates = np.dstack(
        [trials, converged_flags, statistics.reshape(*trials.shape[:2], -1)]
    )
    candidates[np.abs(trials) @ taxon.extent > _MAX_LOG_POWER, _SSE] = np.inf
    best = candidates[np.arange(_N_STARTS), candidates[..., _SSE].argmin(axis=1)]
    if state is None:
        best[:, _SETTLED] = np.isinf(best[:, _SSE])
        return best
    should_update = (best[:, _SSE] < state[:, _SSE]) & (state[:, _SETTLED] == 0)
    next_state = np.where(should_update[:, None], best, state)
    abs_tolerance = 1e-24 * state[:, _P] ** 2
    next_state[:, _SETTLED] = (
        next_state[:, _SSE] * (1 + TOLERANCE) + abs_tolerance >= state[:, _SSE]
    )
    return next_state


def _build_fit_row(taxon: tuple, state: np.ndarray) -> tuple:
    best = state[state[:, _SSE].argmin()]
    at_limit = np.abs(best[_EXPONENTS]) @ taxon.extent > 0.99 * _MAX_LOG_POWER
    coef_a = best[_P] * np.exp(-best[_LOG_Q] / 2)
    converged = bool(best[_SETTLED] and not at_limit)
    return (
        taxon.taxon,
        taxon.n_samples,
        coef_a,
        *best[_EXPONENTS],
        best[_SSE],
        converged,
    )
