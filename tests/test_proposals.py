"""Tests for repairing mistyped formulas and extracting equations from notes."""

import pytest

from stemwood.operators.formula_repair import (
    generate_candidate_rewrites,
    propose_repairs,
)
from stemwood.operators.notes import extract_note_equations
from stemwood.queries import formulas, workbooks
from stemwood.schemas import NOTES_SHEET
from tests.arithmetic import evaluate
from tests.builders import (
    DEFAULT_PLACE,
    PINE,
    application,
    create_df,
    grid,
    build_sheets,
)
from tests.comparing import assert_same_rows, connect_duckdb, run_named_query

DEEPLY_NESTED_FORMULA = "(1+0.001*diam*" * 20 + "alt" + ")" * 20

# Synthetic mistyped formulas, mapped to the intended formula.
TYPO_CORRECTIONS = {
    "0,00005*Potencia(Diam;1,9)*Potencia(Alt;1,1)": "0.00005*pow(diam,1.9)*pow(alt,1.1)",
    "0.00005*Potencia (Diam,1,9)*Alt": "0.00005*pow(diam,1.9)*alt",
    "pow(10,2)*0,0000005*diam*diam*alt": "0.00005*diam*diam*alt",
    "Exp(-9.5 + 1.9Ln(DN) + 1e0 ln(Ht))": "exp(-9.5+1.9*ln(diam)+ln(alt))",
    "5e-5(diam)(diam)alt": "5e-5*diam*diam*alt",
    "0.00005*DIAM^1.9*ALT ^ -0.2": "0.00005*pow(diam,1.9)*pow(alt,-0.2)",
    "0.0001*(diam**2*ln(alt))^0.9": "0.0001*pow(diam*diam*ln(alt),0.9)",
    "Potencia(10,-4.3+1.9*LOG(Diam)+Log(Alt))": "pow(10,-4.3)*pow(diam,1.9)*alt",
    "Exp(-9.5+1.9*LOG(Diam)+Log(Alt))": "exp(-9.5)*pow(diam,1.9)*alt",
    "Exp(-9.5+1.9*Ln(Diam)+1.1*Ln(Alt)": "exp(-9.5+1.9*ln(diam)+1.1*ln(alt))",
    "Exp(-9.5+1.9*Ln(Diam+1.1*Ln(Alt))": "exp(-9.5+1.9*ln(diam)+1.1*ln(alt))",
    "diam*diam/200+9000/alt)": "diam*diam/(200+9000/alt)",
    "Vol = 0.0002×Diámetro²·Raíz[Alturas − 1.3]": "0.0002*diam*diam*sqrt(alt-1.3)",
    "Greatest(0.00003*dn*dn*ht,0)": "0.00003*diam*diam*alt",
    "0.00003*Diametro2*Alturas": "0.00003*diam*diam*alt",
    f"{DEEPLY_NESTED_FORMULA}^2": f"pow({DEEPLY_NESTED_FORMULA},2)",
    "diam^1.1^1.2^0.9^0.8^0.7": "pow(diam,pow(1.1,pow(1.2,pow(0.9,pow(0.8,0.7)))))",
    "((diam^2)^0.5+(alt^2)^0.1)^0.5": "sqrt(diam+pow(alt,0.2))",
    "log(9+log(9+log(9+log(diam))))": "ln(9+ln(9+ln(9+ln(diam)/ln(10))/ln(10))/ln(10))/ln(10)",
}


def test_repair_selects_intended_formula_using_felled_trees(spark):
    rows = [
        application(n, typo, nombrecientifico_apg_raw=typo)
        for n, typo in enumerate(TYPO_CORRECTIONS)
    ]
    samples = [
        (
            len(TYPO_CORRECTIONS) * int(diam) + n,
            1,
            typo,
            diam,
            alt,
            evaluate(correction, diam, alt)[1],
            None,
        )
        for n, (typo, correction) in enumerate(TYPO_CORRECTIONS.items())
        for diam, alt in ((15.0, 9.0), (45.0, 22.0))
    ]
    proposals = propose_repairs(
        create_df(spark, "equation_application", rows),
        create_df(spark, "felled_trees", samples),
        create_df(spark, "plots", [{"plot_id": 1, **DEFAULT_PLACE}]),
    ).collect()
    assert len(proposals) == len(TYPO_CORRECTIONS)
    for row in proposals:
        _, expected = evaluate(TYPO_CORRECTIONS[row.ecuacion_raw], 33.0, 17.0)
        assert evaluate(row.proposed_formula, 33.0, 17.0) == (
            "ok",
            pytest.approx(expected),
        ), row
        assert (row.verdict, row.evidence, row.n_trees) == ("confirmed", "place", 2)


def test_rewrite_preserves_clamping_at_zero(spark):
    clamped_df = create_df(spark, "ecuacion_raw string", [("greatest(0.01*diam-1,0)",)])
    (candidate,) = generate_candidate_rewrites(clamped_df).collect()
    assert [evaluate(candidate.proposal, diam, 1.0)[1] for diam in (50.0, 300.0)] == [
        0,
        2,
    ]


def test_verdicts_reflect_proposal_confidence(spark):
    rows = [
        application(1, "0.00004*diam^2*alt", estado="Elsewhere"),
        application(2, "0,0004*diam^2*alt"),
        application(3, "0.00004*diam^2*alt", nombrecientifico_apg_raw=None),
        application(4, "Ver cuadro 3 del anexo"),
        application(5, "0.5*diam*densidad"),
        application(6, "0.5*diam"),
        application(7, None),
        application(8, "-diam^2"),
    ]
    proposals_df = propose_repairs(
        create_df(spark, "equation_application", rows),
        create_df(spark, "felled_trees", [(1, 1, PINE, 30.0, 20.0, 0.72, None)]),
        create_df(spark, "plots", [{"plot_id": 1, **DEFAULT_PLACE}]),
    )
    assert_same_rows(
        proposals_df.drop("ecuacion_raw", "proposed_formula", "n_trees"),
        [
            (1, "power_operator", "taxon", 1.0, "confirmed"),
            (2, "decimal_comma, power_operator", "place", 10.0, "doubtful"),
            (3, "power_operator", "none", 1.131768, "unverified"),
            (4, None, None, None, "no_proposal"),
            (5, None, None, None, "no_proposal"),
            (8, "power_operator", "place", None, "doubtful"),
        ],
    )


def test_most_unsupported_formulas_in_sample_catalog_get_confirmed_repair(
    spark, data_dir
):
    checked = run_named_query("check_formulas", data_dir).to_pandas()
    proposals = formulas.repair_unsupported_formulas(spark, data_dir).toPandas()
    unsupported = checked[checked.status == "unsupported"]
    assert sorted(proposals.equation_application_id) == sorted(
        unsupported.equation_application_id
    )
    for formula in proposals.proposed_formula.dropna():
        assert evaluate(formula, 30.0, 20.0)[0] == "ok"
    assert (proposals.verdict == "confirmed").mean() > 0.5


def test_extracts_formulas_from_sentences(spark):
    # Synthetic notes; the formula in the third is missing a closing parenthesis.
    notes = [
        [
            "Observaciones",
            "Se midieron 30 árboles (ver cuadro 2) con diam de 10-40 cm.",
        ],
        ["Para Abies nigra se recomienda exp (-9.5 + 2*ln (DN)), salvo en laderas."],
        [None, "Sin datos. " * 3000 + "Se descartó Exp(-9+2*Ln(Diam) (Núñez 1998-b2)."],
        ["Quercus rubra: V = 0,5*Pow(dap;2) o bien .3*Diam^2. La hoja usa 0.5*diam."],
        ["La brigada prefiere -0.01+2*Alt."],
    ]
    references = [
        ["Fuente", "Referencia"],
        ["S1", "Pérez"],
        ["Núñez 1998-b2", "Tablas"],
    ]
    workbook = grid(
        spark, {"w": build_sheets(references=references) | {NOTES_SHEET: notes}}
    )
    columns = [
        "ecuacion_raw",
        "status",
        "stance",
        "taxon",
        "fuente_referencia",
        "n_assigned",
    ]
    assert_same_rows(
        extract_note_equations(workbook).select(*columns),
        [
            ("exp (-9.5 + 2*ln (DN))", "ok", "recommended", "Abies nigra", None, 0),
            ("Exp(-9+2*Ln(Diam)", "unsupported", "rejected", None, "Tablas", 0),
            ("0,5*Pow(dap;2)", "unsupported", "mentioned", "Quercus rubra", None, 0),
            (".3*Diam^2", "unsupported", "mentioned", "Quercus rubra", None, 0),
            ("-0.01+2*Alt", "ok", "recommended", None, None, 0),
            ("0.5*diam", "ok", "mentioned", PINE, "Pérez", 1),
        ],
    )


def test_formula_attributes_come_from_enclosing_clause(spark):
    # Synthetic notes.
    notes = [
        "Para Pinus patula se usa 1*diam y para Quercus rugosa se descarta 2*diam.",
        "En Durango usamos 3*diam para Pinus patula.",
        "Pinus patula usa 4*diam según Pérez (1998).",
        "Para PINUS  ALBA, que suele confundirse con Abies nigra, ya no se usa 5*diam.",
        "Figura 6*diam (diámetros de 7.5-52 cm), de Ruiz y Mora 2001, "
        "pero usamos 7*alt [NUÑEZ (1990)].",
        f"Falta revisar {DEEPLY_NESTED_FORMULA}*Alt.",
    ]
    references = [["Fuente", "Referencia"], ["Núñez 1990-b2", "Tablas"]]
    workbook = grid(
        spark, {"w": build_sheets(references=references) | {NOTES_SHEET: [notes]}}
    )
    assert_same_rows(
        extract_note_equations(workbook).select(
            "ecuacion_raw", "stance", "taxon", "fuente_clave"
        ),
        [
            ("1*diam", "recommended", "Pinus patula", None),
            ("2*diam", "rejected", "Quercus rugosa", None),
            ("3*diam", "recommended", "Pinus patula", None),
            ("4*diam", "mentioned", "Pinus patula", "Pérez 1998"),
            ("5*diam", "rejected", PINE, None),
            ("6*diam", "mentioned", None, "Ruiz y Mora 2001"),
            ("7*alt", "recommended", None, "Núñez 1990-b2"),
            (f"{DEEPLY_NESTED_FORMULA}*Alt", "mentioned", None, None),
        ],
    )


def test_sample_reports_yield_computable_formulas_for_known_taxa(spark, data_dir):
    connection = connect_duckdb(
        data_dir, found=formulas.extract_equations_from_reports(spark, data_dir)
    )
    computable_ratio, known_taxon_ratio, n_stances = connection.sql(
        """SELECT avg((status = 'ok')::INT), avg((taxon IN (SELECT taxon FROM taxon_names))::INT),
            count(DISTINCT stance) FROM found"""
    ).fetchall()[0]
    assert computable_ratio > 0.85 and known_taxon_ratio > 0.85 and n_stances == 3
    missed_notes_sql = "FROM technical_notes ANTI JOIN found USING (note_id) WHERE body ILIKE '%*ln(diam)%'"
    assert connection.sql(missed_notes_sql).fetchall() == []


def test_all_formulas_in_sample_notes_are_extracted_in_full(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(r"""SELECT source_file, row_idx,
            regexp_extract(note, '(?:prefiere|descartó) (?:\w+ = )?(.*)(?:, salvo| \(\S+ \d{4})', 1)
                AS formula,
            IF(note LIKE 'Para %', 'recommended', 'rejected')
        FROM (SELECT *, unnest(cells) AS note FROM sheet_rows WHERE sheet = 'Notas_técnicas')
        WHERE regexp_matches(formula, '[*/(]')""")
    extracted_df = workbooks.extract_equations_from_notes(spark, data_dir)
    mentions_df = extracted_df.select(
        "source_file", "row_idx", "ecuacion_raw", "stance"
    )
    assert_same_rows(mentions_df, expected.fetchall())
