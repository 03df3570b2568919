"""Tests that the volume reports minimize the size and number of shuffles."""

import pytest

from stemwood.models.heights import HeightModels
from stemwood.queries.inputs import forest
from tests.builders import create_df
from tests.shuffles import N_TREES, measure_shuffle_bytes, write_volume_inputs


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return forest(spark, write_volume_inputs(spark, tmp_path_factory.mktemp("forest")))


def test_height_fitting_and_imputation_avoid_full_shuffle(spark, tables):
    trees_df = tables[0].select("measurement_id", "taxon", "diam", "alt")
    full_shuffle_bytes = measure_shuffle_bytes(spark, trees_df.distinct)
    assert (
        measure_shuffle_bytes(
            spark, lambda: HeightModels.fit(trees_df).fill_heights(trees_df)
        )
        < 0.5 * full_shuffle_bytes
    )
    assert HeightModels.fit(trees_df).pooled.first().line.n == N_TREES
