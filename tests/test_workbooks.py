"""Tests for XLSX decoding, workbook layout validation, and the ingest job and its outputs."""

import csv
import random

import pytest
from pyspark.errors import AnalysisException

from stemwood.operators.inspection import WorkbookInspection
from stemwood.operators.lookups import (
    clean_levels,
    detect_lookup_columns,
    extract_lookup_entries,
    sheet_with_header,
)
from stemwood.plans.ingest import IngestOptions, ingest, ingest_workbooks
from stemwood.queries import workbooks
from stemwood.schemas import CLEAN_COLUMNS, LEVELS_SHEET
from stemwood.sources.staging import StagedFiles
from stemwood.sources.workbooks import (
    decode_workbooks,
    extract_decode_outcomes,
    scan_workbooks,
    workbook_files,
)
from stemwood.sources.xlsx import DECODING_ERRORS, read_sheets, iter_dense_rows
from tests.builders import (
    EQUATION_ROW,
    LEVEL_ROWS,
    LOWER_HEADER,
    NBSP,
    REFERENCE_ROWS,
    UPPER_HEADER,
    timestamp_for_day,
    grid,
    build_grid_rows,
    build_sheets,
    write_files,
    xlsx,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables


def decoded(rows, shared_strings=""):
    return list(
        iter_dense_rows(read_sheets(xlsx({"tab": rows}, shared_strings))["tab"])
    )


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        ('<c t="s"><v>0</v></c>', "a  b"),
        ('<c t="s"><v>1</v></c>', "Pinus alba"),
        ('<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>', "inline"),
        ('<c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>', "a\rb_x0041_"),
        ('<c t="str"><f>A1</f><v> 1.0 </v></c>', "1.0"),
        ("<c><f>1+2</f><v>3.0</v></c>", "3"),
        ("<c><v>3.70</v></c>", "3.70"),
        ("<c><v>1.2E+3</v></c>", "1200"),
        ("<c><v>1E-5</v></c>", "1E-5"),
        ('<c t="b"><v>1</v></c>', "TRUE"),
        ('<c t="b"><v>0</v></c>', "FALSE"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        (f'<c t="inlineStr"><is><t>{NBSP}</t></is></c>', None),
        ("<c><f>A1</f></c>", None),
    ],
)
def test_decodes_cell_types(cell, expected):
    strings = f"<si><t>{NBSP}a  b\n</t></si>"
    strings += "<si><r><rPr><i/></rPr><t>Pinus </t></r><r><t>alba</t></r><rPh><t>x</t></rPh></si>"
    assert decoded(f"<row>{cell}</row>", strings) == ([[expected]] if expected else [])


@pytest.mark.parametrize("max_whole_bytes", [0, 1 << 20])
def test_sheet_is_cropped_to_bounding_box_of_values(monkeypatch, max_whole_bytes):
    monkeypatch.setattr("stemwood.sources.xlsx.MAX_WHOLE_PART_BYTES", max_whole_bytes)
    rows = '<row r="2"><c r="A2"/></row><row r="3"><c r="AA3"><v>1</v></c></row>'
    rows += '<row r="5"><c r="Y5"><v>2</v></c><c><v>3</v></c></row><row r="9"/>'
    assert decoded(rows) == [[None, None, "1"], [None] * 3, ["2", "3", None]]


def test_corrupt_file_raises_only_decoding_errors():
    content = xlsx(build_sheets())
    # Simulate corruption by flipping each byte in turn.
    for offset in range(len(content)):
        try:
            read_sheets(
                content[:offset]
                + bytes([content[offset] ^ 0xFF])
                + content[offset + 1 :]
            )
        except DECODING_ERRORS:
            continue


def test_scans_directory_and_reports_unreadable_workbooks(spark, tmp_path):
    workbook = xlsx({"B": [["b"]], "Vacía": [], "A": [["a", None, "c"]]})
    # The last three files are deliberately unreadable.
    files = {
        "one/first 100%.xlsx": workbook,
        "notes.txt": "skipped",
        "UPPER.XLSX": xlsx({"A": []}),
    }
    files |= {
        "one/no bytes.xlsx": b"",
        "cut.xlsx": workbook[:200],
        "page.xlsx": "<html></html>",
    }
    input_dir = write_files(tmp_path, files)

    sheet_a_rows = [("one/first 100%.xlsx", "A", 1, ["a", None, "c"])]
    assert_same_rows(scan_workbooks(spark, input_dir, sheets=["A"]), sheet_a_rows)
    assert_same_rows(
        scan_workbooks(spark, input_dir),
        [*sheet_a_rows, (sheet_a_rows[0][0], "B", 1, ["b"])],
    )
    outcomes = extract_decode_outcomes(
        decode_workbooks(workbook_files(spark, input_dir))
    ).collect()
    assert sorted((row.source_file, row.error is None) for row in outcomes) == [
        ("UPPER.XLSX", True),
        ("cut.xlsx", False),
        ("one/first 100%.xlsx", True),
        ("one/no bytes.xlsx", False),
        ("page.xlsx", False),
    ]


def test_sheets_round_trip_through_xlsx(spark, tmp_path):
    rng = random.Random(0)
    values = [
        None,
        None,
        "a",
        "two  words",
        "line\nbreak",
        "<&>",
        "007",
        "ñ\N{EVERGREEN TREE}",
    ]

    def make_sheet(height, width):
        """Build a random sheet with two opposite corners filled so that nothing is cropped."""
        rows = [rng.choices(values, k=width) for _ in range(height)]
        rows[0][0] = rows[-1][-1] = "corner"
        return rows

    sheets_by_file = {
        f"{n}.xlsx": {"Año": make_sheet(1 + n**4, 3), "B": make_sheet(2, 1 + 4 * n)}
        for n in range(10)
    }
    files = [
        (name, timestamp_for_day(0), xlsx(sheets))
        for name, sheets in sheets_by_file.items()
    ] + [("none", timestamp_for_day(0), b"")]
    input_dir = write_tables(spark, tmp_path, {"workbook_files": files})
    assert_same_rows(
        workbooks.scan_workbooks(spark, input_dir), build_grid_rows(sheets_by_file)
    )


AMBIGUOUS_LEVELS = [
    ["Niveles"],
    ["Nivel de asignación", None, "Descripción", "Descripción", "Nivel de asignación"],
    ["1", None, "1", "Primer  nivel"],
    ["2.7", " ", "2.0", "Segundo nivel"],
    ["Nota", None, None, "Al pie"],
]


def test_selects_most_textual_description_column_and_ignores_empty_columns(spark):
    grid_df = grid(spark, {"w": build_sheets(levels=AMBIGUOUS_LEVELS)})
    assert_same_rows(detect_lookup_columns(grid_df), [("w", 1, 4, 1, 2)])
    expected_levels = [("w", 3, 1, "Primer nivel"), ("w", 4, 2, "Segundo nivel")]
    assert_same_rows(clean_levels(extract_lookup_entries(grid_df)), expected_levels)
    headers = sheet_with_header(grid_df, LEVELS_SHEET, skip=1).first().headers
    assert headers[1:4] == ["...2", "Descripción...3", "Descripción...4"]


def test_every_sheet_column_gets_a_header(spark):
    sheets = {
        "wider data": [["Fuente", "Referencia"], ["a", "b", "c"]],
        "blank tail": [["Fuente", " ", None], ["a"]],
        "no header": [[], [None, "b"]],
    }
    grid_df = grid(
        spark, {name: {"Referencias": rows} for name, rows in sheets.items()}
    )
    headers = (
        sheet_with_header(grid_df, "Referencias")
        .select("source_file", "headers")
        .collect()
    )
    assert dict(headers) == {
        "wider data": ["Fuente", "Referencia", "...3"],
        "blank tail": ["Fuente"],
        "no header": ["...1", "...2"],
    }


def test_each_validation_failure_reports_status_and_detail(spark):
    def build_with_levels(*rows):
        return build_sheets(levels=[["Título"], *rows])

    invalid_cases = [
        (build_sheets(references=[]), "missing_sheet", "Referencias"),
        (
            build_with_levels(["Grado", "Descripción"], ["1", "a"]),
            "level_column",
            "no such header",
        ),
        (
            build_with_levels(["Nivel", "Subnivel"], ["1", "a"]),
            "level_column",
            "1 (Nivel), 2 (Subnivel)",
        ),
        (
            build_with_levels(["Nivel", "Texto"], ["1", "a"]),
            "description_column",
            "no such header",
        ),
        (
            build_with_levels(["Nivel", "Descripción"], ["1", "2.0"]),
            "numeric_descriptions",
            "column 2",
        ),
        (
            build_with_levels(["Nivel", "Descripción"], ["x", "a"]),
            "numeric_descriptions",
            "column 2",
        ),
        (
            build_sheets(references=[["Fuente", "Referencia de la fuente"]]),
            "reference_columns",
            "1 (Fuente), 2 (Referencia de la fuente)",
        ),
        (build_sheets(rows=[]), "too_few_rows", "rows 1 and 2"),
        (
            build_sheets(headers=[UPPER_HEADER, LOWER_HEADER[:9]]),
            "bad_headers",
            "columns 10",
        ),
        (
            build_sheets(rows=[[*EQUATION_ROW, None, "x"]]),
            "bad_headers",
            "columns 11, 12",
        ),
        (
            build_sheets(rows=[], references=[["Clave"]]),
            "reference_columns",
            "no such header",
        ),
    ]
    sheets_by_file = {str(i): sheets for i, (sheets, _, _) in enumerate(invalid_cases)}
    inspection = WorkbookInspection.of(
        grid(spark, sheets_by_file | {"sound": build_sheets([[*EQUATION_ROW, " "]])})
    )
    rejected = {row.source_file: row for row in inspection.rejected().collect()}
    assert rejected.keys() == sheets_by_file.keys()
    for name, (_, status, detail) in zip(sheets_by_file, invalid_cases, strict=True):
        assert rejected[name].status == status and detail in rejected[name].detail


def test_lookups_join_per_workbook_and_duplicate_keys_fan_out(spark):
    row = [*EQUATION_ROW[:6], "DN*Raiz(Ht)", *EQUATION_ROW[7:]]
    duplicate_key_sheets = build_sheets(
        [row], [*LEVEL_ROWS, ["1", "Otra"]], [*REFERENCE_ROWS, [" S1", None]]
    )
    options = IngestOptions(response="AGB_kg", documented_aliases=True)
    rows = ingest(
        grid(spark, {"plain": build_sheets([row]), "repeated": duplicate_key_sheets}),
        options,
    ).collect()
    assert_same_rows(
        [(r.source_file, r.nivel_asignacion_desc, r.fuente_referencia) for r in rows],
        [("plain", "Propia", "Pérez (1990)")]
        + [
            ("repeated", a, b)
            for a in ("Propia", "Otra")
            for b in ("Pérez (1990)", None)
        ],
    )
    assert (rows[0].response_variable, rows[0].ecuacion_numpy) == (
        "AGB_kg",
        "diam*np.sqrt(alt)",
    )


def read_output_csv(csv_dir):
    records = []
    for path in csv_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == CLEAN_COLUMNS
        records += data_rows
    return records


def test_ingest_writes_csv_and_log_and_rerun_replaces_them(spark, tmp_path):
    rows = [
        EQUATION_ROW,
        [None, None, None, "Only a taxon"],
        ["Sur", None, None, None, "9"],
    ]
    files = {
        "good.xlsx": xlsx(build_sheets(rows)),
        "blank.xlsx": xlsx({"A": []}),
        "empty.xlsx": b"",
    }
    output_dir = tmp_path / "out"

    result = ingest_workbooks(
        spark, write_files(tmp_path / "first", files), str(output_dir)
    )
    assert_same_rows(
        result.run_log.drop("detail", "description_column"),
        [
            ("good.xlsx", "ok", 2, 1, 3, 2, 2, 2),
            ("blank.xlsx", "missing_sheet", *[None] * 6),
            ("empty.xlsx", "unreadable", *[None] * 6),
        ],
    )
    derived = [
        "VRTAcc_m3",
        "0.5*diam",
        "0.5*diam",
        "5.0",
        "50.0",
        "2.0",
        "30.0",
        "ok",
        "",
    ]
    assert sorted(read_output_csv(output_dir / "clean_csv")) == [
        [*EQUATION_ROW, *derived, "Propia", "Pérez (1990)"],
        [
            "Sur",
            "",
            "",
            "",
            "9",
            *[""] * 5,
            "VRTAcc_m3",
            *[""] * 6,
            "missing_equation",
            "",
            "",
            "",
        ],
    ]
    log = (output_dir / "run_log.txt").read_text(encoding="utf-8")
    assert "unreadable: n_workbooks=1" in log and f"Input: {tmp_path}/first" in log
    assert "descriptions from column 2 (Descripción): n_workbooks=1" in log

    rerun_input_dir = write_files(
        tmp_path / "second", {"other.xlsx": xlsx(build_sheets())}
    )
    assert (
        ingest_workbooks(spark, rerun_input_dir, str(output_dir)).run_log.count() == 1
    )
    assert len(read_output_csv(output_dir / "clean_csv")) == 1
    assert StagedFiles.from_location(spark, str(output_dir)).records().count() == 1
    assert "unreadable" not in (output_dir / "run_log.txt").read_text()


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_workbooks(spark, str(tmp_path / "absent"), str(tmp_path / "out"))
    with pytest.raises(FileNotFoundError):
        ingest_workbooks(
            spark, write_files(tmp_path / "in", {"a.txt": "x"}), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_large_sparse_notes_sheet_does_not_affect_ingest(spark, tmp_path):
    sparse_rows = '<row r="1"><c><v>1</v></c></row><row r="1048576"><c r="XFD1048576"><v>1</v></c></row>'
    input_dir = write_files(
        tmp_path / "in",
        {"a.xlsx": xlsx(build_sheets() | {"Notas_técnicas": sparse_rows})},
    )
    assert ingest_workbooks(spark, input_dir, str(tmp_path / "out")).rows.count() == 1


def test_non_ascii_file_names_fail_without_utf8_jvm_locale(spark, tmp_path):
    input_dir = write_files(
        tmp_path, dict.fromkeys(["Norte.xlsx", "Región.xlsx"], xlsx(build_sheets()))
    )
    original_encoding = spark._jvm.System.setProperty(
        "sun.jnu.encoding", "ANSI_X3.4-1968"
    )
    try:
        with pytest.raises(ValueError, match="UTF-8 locale"):
            ingest_workbooks(spark, input_dir, str(tmp_path / "out"))
    finally:
        spark._jvm.System.setProperty("sun.jnu.encoding", original_encoding)
