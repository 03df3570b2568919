"""Tests for fitted models, validated against per-group NumPy fits and held-out trees."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stemwood.models.curve_clusters import cluster_curves
from stemwood.models.general_volume import VolumeModel
from stemwood.models.heights import impute_heights
from stemwood.models.log_volume import compare_model_forms, fit_log_equations
from stemwood.models.power_volume import fit_power_equations
from stemwood.plans.fitting import train_volume_model
from stemwood.queries import formulas, models
from stemwood.sources.tables import load_table
from tests.arithmetic import evaluate
from tests.builders import application, create_df, measurement
from tests.comparing import assert_same_rows, run_named_query


@pytest.fixture(scope="module")
def felled(spark, data_dir):
    """Return the sample felled trees plus synthetic taxa that are hard or impossible to fit."""
    rng = np.random.default_rng(0)
    d = rng.uniform(10, 60, 40)
    h = rng.uniform(5, 30, 40)
    volume = 5e-5 * d**1.9 * h * rng.lognormal(0, 0.1, 40)
    in_fold_0 = np.arange(40) % 5 == 0
    taxa = {
        "too few": (d[:9], h, volume),
        "one height": (d, [12.0] * 40, volume),
        "in lockstep": (d, d / 2, volume),
        "heights vary in one fold": (d, np.where(in_fold_0, h, 12.0), volume),
        "huge outlier": (d[:12], h, np.where(d == d[:12].min(), 90.0, volume)),
        "odd values": ([math.nan, -9.0, *d[2:]], [*h[:-2], 0.0, math.inf], volume),
        None: (d, h, volume),
    }
    rows = [
        (-1000 * (taxon_index + 1) + i, 1, taxon, *map(float, sample), None)
        for taxon_index, (taxon, columns) in enumerate(taxa.items())
        for i, sample in enumerate(zip(*columns, strict=False))
    ]
    rows += [
        (-5 * (i + 1), 1, "one fold", d[i], h[i], volume[i], None) for i in range(40)
    ]
    return load_table(spark, data_dir, "felled_trees").union(
        create_df(spark, "felled_trees", rows)
    )


@pytest.fixture(scope="module")
def fittable(felled):
    """Return the usable samples, keyed by taxon, for each taxon that can be fitted."""
    samples = run_named_query("usable_samples", felled_trees=felled).to_pandas()
    return {
        taxon: group
        for taxon, group in samples.groupby("taxon")
        if len(group) >= 10
        and min(group.d.nunique(), group.h.nunique()) > 1
        and group.d.corr(group.h) ** 2 < 0.9999
    }


def build_design_matrix(*predictors):
    return np.column_stack([np.ones(len(predictors[0])), *predictors])


def rms(values):
    return float(np.sqrt(np.mean(np.square(values))))


def test_log_fits_match_numpy_least_squares(felled, fittable):
    expected = []
    for taxon, group in fittable.items():
        coefs = np.linalg.lstsq(build_design_matrix(group.d, group.h), group.v)[0]
        bounds = group.diam.min(), group.diam.max(), group.alt.min(), group.alt.max()
        expected.append(
            (
                taxon,
                len(group),
                *coefs,
                rms(build_design_matrix(group.d, group.h) @ coefs - group.v),
                *bounds,
            )
        )
    fits = fit_log_equations(felled).collect()
    assert_same_rows([row[:-1] for row in fits], expected)
    for row in fits:
        volume = math.exp(row.intercept) * 30**row.coef_b * 20**row.coef_c
        assert evaluate(row.ecuacion_raw, 30.0, 20.0) == (
            "ok",
            pytest.approx(volume, rel=1e-9),
        )


def test_cross_validation_matches_per_fold_refit(felled, fittable):
    def compute_cv_rmse(group, x):
        residuals = []
        for fold in set(group.sample_id % 5):
            test_mask = (group.sample_id % 5 == fold).to_numpy()
            coefs, _, rank, _ = np.linalg.lstsq(x[~test_mask], group.v[~test_mask])
            if rank < x.shape[1]:
                return None
            residuals.extend(x[test_mask] @ coefs - group.v[test_mask])
        return rms(residuals)

    expected = []
    for taxon, group in fittable.items():
        forms = {
            "diameter": [group.d],
            "combined": [2 * group.d + group.h],
            "full": [group.d, group.h],
        }
        errors = {
            form: compute_cv_rmse(group, build_design_matrix(*x))
            for form, x in forms.items()
            if len(group) >= 30
        }
        best_form = min(filter(errors.get, errors), key=errors.get, default=None)
        expected += [
            (taxon, form, len(group), error, form == best_form)
            for form, error in errors.items()
        ]
    assert_same_rows(compare_model_forms(felled), expected)


def least_sse_by_grid_search(samples):
    """Return the minimum SSE found by iteratively refining a wide and a narrow exponent grid."""
    volumes = samples.measured_volume_m3.to_numpy()
    min_sse = math.inf
    steps = np.linspace(-1, 1, 41)
    offsets = np.stack(np.meshgrid(steps, steps), axis=-1).reshape(-1, 2)
    for width in (40, 3):
        centre = np.array([2.0, 1.0])
        for level in range(6):
            exponents = centre + offsets * width / 4**level
            powers = np.exp(
                exponents
                @ np.stack([samples.d - samples.d.mean(), samples.h - samples.h.mean()])
            )
            scale = powers @ volumes / (powers**2).sum(axis=1)
            sse = ((scale[:, None] * powers - volumes) ** 2).sum(axis=1)
            centre = exponents[sse.argmin()]
            min_sse = min(min_sse, sse.min())
    return min_sse


@pytest.mark.parametrize("block_size", [20_000, 35])
def test_power_fits_reach_minimum_sse(felled, fittable, block_size):
    fits = fit_power_equations(felled, block_size).collect()
    assert sorted(fit.taxon for fit in fits) == sorted(fittable)
    for fit in fits:
        group = fittable[fit.taxon]
        residuals = (
            fit.coef_a * group.diam**fit.coef_b * group.alt**fit.coef_c
            - group.measured_volume_m3
        )
        assert fit.n_samples == len(group) and fit.coef_a > 0
        assert fit.sse == pytest.approx((residuals**2).sum(), rel=1e-6)
        assert fit.sse <= 1.0001 * least_sse_by_grid_search(group), fit
        assert fit.converged or fit.taxon == "huge outlier"


def test_power_fit_finds_global_optimum_at_every_block_size(spark):
    # Synthetic samples: outliers among the thin, tall trees shift the optimum far from the log fit.
    rng = np.random.default_rng(1)
    diam = rng.uniform(10, 60, 300)
    alt = rng.uniform(5, 30, 300)
    volume = 5e-5 * diam**2 * alt * rng.lognormal(0, 0.05, 300)
    diam[:6], alt[:6], volume[:6] = rng.uniform(10, 10.2, 6), rng.uniform(30, 31, 6), 20
    rows = [
        (n, 1, "Abies nigra", *sizes, None)
        for n, sizes in enumerate(zip(diam, alt, volume))
    ]
    samples = pd.DataFrame(
        {"d": np.log(diam), "h": np.log(alt), "measured_volume_m3": volume}
    )
    single_block_fit, *multi_block_fits = (
        fit_power_equations(create_df(spark, "felled_trees", rows), block_size).first()
        for block_size in (20_000, 150, 10)
    )
    assert (
        single_block_fit.coef_b < 0
        and single_block_fit.sse <= 1.0001 * least_sse_by_grid_search(samples)
    )
    assert all(
        fit[2:6] == pytest.approx(single_block_fit[2:6], rel=1e-4)
        for fit in multi_block_fits
    )


def test_power_fit_reports_non_convergence_at_max_steps(felled):
    assert not fit_power_equations(felled, max_steps=1).where("NOT converged").isEmpty()


def test_fit_queries_cover_same_taxa(spark, data_dir):
    def collect_taxa(query):
        return set(query(spark, data_dir).select("taxon", "n_samples").collect())

    log_taxa = collect_taxa(models.fit_log_volume_equations)
    power_taxa = collect_taxa(models.fit_power_equations)
    compared_taxa = collect_taxa(models.compare_model_forms)
    assert log_taxa == power_taxa and compared_taxa == {
        row for row in log_taxa if row.n_samples >= 30
    }


def test_height_imputation_requires_enough_distinct_training_rows(spark):
    same_diameter_rows = [measurement(n, alt=float(n)) for n in range(1, 20)]
    trees_df = create_df(
        spark, "tree_measurements", [*same_diameter_rows, measurement(99, alt=math.nan)]
    )
    assert_same_rows(impute_heights(trees_df), [(99, "none", None, None)])


def test_general_model_outperforms_baseline_on_held_out_trees(spark, data_dir):
    samples = run_named_query("usable_samples", data_dir).to_pandas()
    train = samples[samples.sample_id % 5 != 0]
    test = samples[samples.sample_id % 5 == 0]
    baseline = (
        build_design_matrix(test.d, test.h)
        @ np.linalg.lstsq(build_design_matrix(train.d, train.h), train.v)[0]
    )
    predictions = models.predict_volume_any_taxon(spark, data_dir).toPandas()
    assert sorted(predictions.sample_id) == sorted(test.sample_id)
    log_errors = np.log(
        predictions.predicted_volume_m3 / predictions.measured_volume_m3
    ).to_numpy()
    assert rms(log_errors) < 0.75 * rms(baseline - test.v)


def test_predictions_are_deterministic_and_ignore_held_out_labels(
    spark, data_dir, tmp_path
):
    table_names = ("felled_trees", "plots", "taxon_names")
    trees_df, *lookup_dfs = (load_table(spark, data_dir, name) for name in table_names)

    def train_and_predict(samples_df):
        predictions_df = train_volume_model(samples_df, *lookup_dfs, str(tmp_path))
        return predictions_df.select("sample_id", "predicted_volume_m3").collect()

    expected = train_and_predict(trees_df)
    assert_same_rows(train_and_predict(trees_df.repartition(5)), expected)
    perturbed_volume = F.expr("measured_volume_m3 * IF(sample_id % 5 = 0, 9, 1)")
    assert_same_rows(
        train_and_predict(trees_df.withColumn("measured_volume_m3", perturbed_volume)),
        expected,
    )


def test_saved_model_scores_trees_with_unknown_taxon_and_plot(spark, tmp_path):
    plots_df = create_df(spark, "plots", [])
    taxon_names_df = create_df(spark, "taxon_names", [])
    trees_df = create_df(
        spark,
        "tree_measurements",
        [measurement(1, taxon=None, plot_id=None, diam=60.0)],
    )
    single_sample_df = create_df(
        spark, "felled_trees", [(1, 1, "Abies nigra", 30.0, 20.0, 0.5, None)]
    )
    VolumeModel.fit(single_sample_df, plots_df, taxon_names_df).save(str(tmp_path))
    prediction = (
        VolumeModel.load(spark, str(tmp_path)).predict(trees_df, plots_df).first()
    )
    assert prediction.predicted_volume_m3 == pytest.approx(2.0)
    untrained_model = VolumeModel.fit(
        single_sample_df.limit(0), plots_df, taxon_names_df
    )
    assert (
        untrained_model.predict(trees_df, plots_df).first().predicted_volume_m3 is None
    )


def test_curve_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    result = formulas.cluster_equation_curves(spark, data_dir).toArrow()
    assert_same_rows(formulas.cluster_equation_curves(spark, data_dir), result)
    curves = (
        run_named_query("volume_curves", data_dir)
        .to_pandas()
        .merge(result.to_pandas(), how="outer")
    )
    points = np.log(np.stack(curves.volumes))
    cluster_ids = sorted(set(curves.cluster_id))
    assert len(cluster_ids) == 8 and cluster_ids == sorted(
        curves.groupby("cluster_id").formula_id.min()
    )

    centroids = np.array(
        [
            points[curves.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, curves.cluster_id)
    ]
    assert np.allclose(assigned_distances, curves.distance)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_small_catalog_gets_one_cluster_per_distinct_curve(spark):
    formula_texts = ["diam", "1*diam", "alt", "-diam", "log(diam)", "DAP"]
    catalog_df = create_df(
        spark, "equation_application", map(application, range(6), formula_texts)
    )
    assert_same_rows(
        cluster_curves(catalog_df), [(0, 0, 0.0), (1, 0, 0.0), (2, 2, 0.0), (5, 0, 0.0)]
    )
    assert cluster_curves(catalog_df.limit(0)).collect() == []
