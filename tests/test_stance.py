"""Tests for stance classification on synthetic, hand-labelled notes."""

import re

from stemwood.operators.notes import extract_formula_mentions
from tests.builders import create_df

STANCE_SYMBOLS = {"recommended": "+", "rejected": "-", "mentioned": "."}

# Each F is a formula placeholder. The label has one stance symbol per formula, in order.
NEGATIONS_AND_CONTRASTS = {
    "Debe evitarse usar F.": "-",
    "No se descarta F.": ".",
    "Se recomienda F en lugar de F.": "+-",
    "En vez de F conviene aplicar F.": "-+",
    "No se usa F sino F.": "-+",
    "No se recomienda F ni F.": "--",
    "Se usa F, no F.": "+-",
    "Se sustituyó F por F.": "-+",
    "Falta decidir si se adopta F.": ".",
}
EVERYDAY_NOTES = {
    "Para los encinos úsese F.": "+",
    "El taller de 2019 aprobó F para toda la región.": "+",
    "La tarifa vigente es F.": "+",
    "Sugerimos F cuando no se midió la edad.": "+",
    "Sí se recomienda F, que no subestima los fustes gruesos.": "+",
    "La expresión F resultó la mejor en la validación.": "+",
    "Descartada la tarifa antigua, se emplea F.": "+",
    "No obstante, la brigada eligió F.": "+",
    "Se recomienda F para evitar sesgos.": "+",
    "Los volúmenes deben calcularse con F.": "+",
    "Nos quedamos con F.": "+",
    "Se dejó de usar F en 2015.": "-",
    "La expresión F quedó en desuso.": "-",
    "Queda prohibido aplicar F a plantaciones.": "-",
    "Tampoco conviene F.": "-",
    "El modelo F sobreestima el volumen.": "-",
    "El modelo F es poco fiable en laderas.": "-",
    "Ningún técnico recomienda F.": "-",
    "No es aconsejable emplear F.": "-",
    "Se recomienda no usar F.": "-",
    "Se recomienda descartar F.": "-",
    "Se usaba F, hoy obsoleta.": "-",
    "Aunque se adoptó F, el comité la retiró.": "-",
    "La fórmula F da volúmenes negativos y debe corregirse.": "-",
    "El anexo transcribe F.": ".",
    "Se comparó F con F.": "..",
    "Nadie ha rechazado F.": ".",
    "Quizá podría usarse F.": ".",
    "No se conoce el origen de F.": ".",
    "No está claro si sirve F.": ".",
    "Se descartaron tres parcelas al ensayar F.": ".",
    "Se prefiere F a F.": "+-",
    "La expresión F reemplaza a F.": "+-",
    "La expresión F fue reemplazada por F.": "-+",
    "Se abandonó F en favor de F.": "-+",
    "Aplíquese F y no F.": "+-",
    "El modelo F predice mejor que F.": "+-",
    "Tanto F como F se descartan.": "--",
    "Se rechaza F, pero no se descarta F.": "-.",
    "Figura F; el comité desechó F y aceptó F.": ".-+",
}


def collect_stances(spark, notes):
    note_rows = [(note, re.sub(r"\bF\b", "2*diam", note)) for note in notes]
    notes_df = create_df(spark, "note string, text string", note_rows)
    lookup_df = create_df(
        spark, "taxon string, fuente_clave string, fuente_referencia string", []
    )
    stances = dict.fromkeys(notes, "")
    for row in (
        extract_formula_mentions(notes_df, lookup_df, lookup_df)
        .orderBy("formula_no")
        .collect()
    ):
        stances[row.note] += STANCE_SYMBOLS[row.stance]
    return stances


def test_stance_accounts_for_negation_and_contrast(spark):
    assert collect_stances(spark, NEGATIONS_AND_CONTRASTS) == NEGATIONS_AND_CONTRASTS


def test_stance_meets_accuracy_threshold_without_polarity_errors(spark):
    predictions = collect_stances(spark, EVERYDAY_NOTES)
    pairs = list(
        zip(
            "".join(predictions.values()), "".join(EVERYDAY_NOTES.values()), strict=True
        )
    )
    misclassified = {
        note: symbols
        for note, symbols in predictions.items()
        if symbols != EVERYDAY_NOTES[note]
    }
    assert sum(predicted == label for predicted, label in pairs) >= 0.9 * len(
        pairs
    ), misclassified
    assert not {("+", "-"), ("-", "+")} & set(pairs), misclassified
