"""Tests for the harmonized equation library, its link table and formula equivalence classes."""

import random

from stemwood.operators.curves import find_equivalence_classes, equivalent_formulas
from stemwood.operators.graphs import connected_components
from stemwood.plans.curation import LINKS, harmonize
from stemwood.schemas import FACT_TABLE
from stemwood.sources.outputs import read_output
from tests.builders import PINE, application, create_df
from tests.comparing import assert_same_rows

OAK = "Quercus nova"


def test_harmonize_deduplicates_formula_taxon_and_citation_variants(spark, tmp_path):
    def make_row(application_id, taxon, formula, source=None, citation=None, **columns):
        source_columns = {"fuente_clave": source, "fuente_referencia": citation}
        return application(
            application_id,
            formula,
            nombrecientifico_apg_raw=taxon,
            **source_columns,
            **columns,
        )

    catalog_rows = [
        make_row(1, PINE, "1.00016*diam", "S3", "Pérez (1990)"),
        make_row(2, " pinus  albo", "diam", "S2", "Soto", estado=None),
        make_row(3, "Pinus vetus", "diam", estado=None),
        # The two formulas above are only linked transitively, through this one from another taxon.
        make_row(4, OAK, "1.00008*DAP"),
        make_row(5, OAK, "Diam*1.00008"),
        make_row(6, OAK, " ", "S1", "PEREZ, 1990"),
        *(make_row(application_id, None, "diam^2") for application_id in (7, 8)),
        make_row(9, None, "diam^2 "),
    ]
    taxon_names = [
        (PINE, None, None),
        ("Pinus vetus", PINE, None),
        (OAK, "Not listed", None),
    ]
    tables = create_df(spark, FACT_TABLE, catalog_rows), create_df(
        spark, "taxon_names", taxon_names
    )
    expected = [
        (1, PINE, "diam", "ok", 3, 2, 2, ["S1", "S2"]),
        (4, OAK, "1.00008*DAP", "ok", 2, 2, 1, []),
        (7, None, "diam^2", "unsupported", 2, 1, 1, []),
        (9, None, "diam^2 ", "unsupported", 1, 1, 1, []),
    ]
    assert_same_rows(harmonize(*tables, str(tmp_path)), expected)
    links = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 7: 7, 8: 7, 9: 9}
    raw_values = [
        (row["nombrecientifico_apg_raw"], row["ecuacion_raw"]) for row in catalog_rows
    ]
    assert_same_rows(
        read_output(spark, str(tmp_path), LINKS),
        [
            (application_id, equation_id, *raw_values[application_id - 1])
            for application_id, equation_id in links.items()
        ],
    )


def test_equivalence_classes_match_connected_components_of_equivalent_pairs(
    spark, like_a_cluster
):
    rng = random.Random(16)

    def make_perturbed_formula(factor, spread):
        a, b, c = (rng.uniform(0, spread) for _ in range(3))
        return f"{factor * (1 + 8 * a)}*pow(diam, {2 + b})*pow(alt, {1 + c})"

    clustered_formulas = [
        make_perturbed_formula(factor, 2e-6)
        for factor in (5, 5.00055, 5.0012)
        for _ in range(600)
    ]
    formulas = [
        *(make_perturbed_formula(1, 3e-4) for _ in range(300)),
        *clustered_formulas,
    ]
    catalog_df = create_df(
        spark, FACT_TABLE, [application(*row) for row in enumerate(formulas)]
    )
    expected_df = connected_components(
        equivalent_formulas(catalog_df).drop("max_ratio")
    )
    assert 10 < expected_df.select("root").distinct().count() < 100
    assert_same_rows(find_equivalence_classes(catalog_df), expected_df)


def test_empty_catalog_produces_empty_library(spark, tmp_path):
    tables = create_df(spark, FACT_TABLE, []), create_df(spark, "taxon_names", [])
    assert harmonize(*tables, str(tmp_path)).isEmpty()
