"""Inventory tests on a small dataset with hand-computed expected results."""

import math

import pytest
from stemwood.operators.fallback import apply_fallback_equations
from tests.builders import DEFAULT_PLACE, application, create_df, measurement
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def plots(spark):
    rows = [
        {"plot_id": 1, **DEFAULT_PLACE, "area_ha": 0.1},
        {"plot_id": 2, **DEFAULT_PLACE, "area_ha": 0.3},
        {"plot_id": 3, **DEFAULT_PLACE, "cveecon4": "9.9"},
        {"plot_id": 4, **DEFAULT_PLACE, "estado": "Sur"},
        {"plot_id": 5, **DEFAULT_PLACE, "clave_umafor": None, "cveecon4": None},
    ]
    return create_df(spark, "plots", rows)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        application(1, "log(diam)"),
        application(2, "diam/100", dbh_max_cm=20.0, nivel_asignacion=8),
        application(3, "diam/10", dbh_min_cm=20.0, dbh_max_cm=50.0),
        application(4, "-diam"),
    ]
    return create_df(spark, "equation_application", rows)


def test_fallback_uses_most_specific_matching_scope(spark, plots, catalog):
    rows = [measurement(plot_id, plot_id=plot_id) for plot_id in (1, 3, 4, 5, 6)]
    rows += [measurement(7, taxon="Abies nigra"), measurement(8, diam=None)]
    assert_same_rows(
        apply_fallback_equations(
            create_df(spark, "tree_measurements", rows), plots, catalog
        ),
        [
            (3, "unit", 2, 0.3),
            (4, "ecoregion", 2, 0.3),
            (5, "state", 2, 0.3),
            (6, "anywhere", 2, 0.3),
            (7, "none", None, None),
            (8, "unit", 2, None),
        ],
    )
