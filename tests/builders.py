"""Builders for small test inputs. All places, taxa, authors and measurements are synthetic."""

import csv
import io
import zipfile
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stemwood.schemas import (
    CLEAN_COLUMNS,
    EQUATIONS_SHEET,
    LEVELS_SHEET,
    REFERENCES_SHEET,
)
from stemwood.sources.tables import TABLE_SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

DEFAULT_PLACE = {"estado": "Norte", "clave_umafor": "0101", "cveecon4": "1.1"}
PINE = "Pinus alba"

UPPER_HEADER = "Estado Unidad Región Taxón Nivel Clave Ecuación Fuente Rangos".split()
LOWER_HEADER = [None] * 8 + ["Diámetro", "Altura"]
EQUATION_ROW = [
    "Norte",
    "0101",
    "1.1",
    PINE,
    "1",
    "E1",
    "0.5*Diam",
    "S1",
    "5-50",
    "2 - 30",
]
LEVEL_ROWS = [
    ["Niveles"],
    ["Nivel de asignación", "Descripción"],
    ["1", "Propia"],
    ["2", "Vecina"],
]
REFERENCE_ROWS = [["Fuente", "Referencia"], ["S1", "Pérez (1990)"]]


def timestamp_for_day(day_offset, **timedelta_kwargs):
    """Return the UTC timestamp at the given offset from 2020-01-01."""
    return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(
        days=day_offset, **timedelta_kwargs
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or a table name."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def apply_column_function(spark, function, values):
    """Apply a column function to each string and return the results in input order."""
    df = create_df(spark, "i int, text string", enumerate(values))
    return [row[1] for row in sorted(df.select("i", function("text")).collect())]


def application(identifier, formula="0.01*diam", **columns):
    defaults = {
        **DEFAULT_PLACE,
        "nombrecientifico_apg_raw": PINE,
        "nivel_asignacion": 1,
    }
    formulas = {"ecuacion_raw": formula, "ecuacion_normalizada": formula}
    return {"equation_application_id": identifier, **defaults, **formulas, **columns}


def measurement(identifier, **columns):
    defaults = {
        "tree_id": identifier,
        "plot_id": 1,
        "taxon": PINE,
        "diam": 30.0,
        "alt": 20.0,
    }
    timestamps = {
        "measured_at": timestamp_for_day(0),
        "received_at": timestamp_for_day(1),
    }
    return {"measurement_id": identifier, **defaults, **timestamps, **columns}


def change(change_id, identifier, kind, when, **columns):
    keys = {
        "change_id": change_id,
        "equation_application_id": identifier,
        "change_kind": kind,
    }
    return {
        **keys,
        "changed_at": timestamp_for_day(when),
        "received_at": timestamp_for_day(100),
        **columns,
    }


def build_sheets(
    rows=(EQUATION_ROW,), levels=LEVEL_ROWS, references=REFERENCE_ROWS, headers=None
):
    """Build the three sheets of a valid workbook, with optional overrides."""
    equations = [*(headers or (UPPER_HEADER, LOWER_HEADER)), *rows]
    return {
        EQUATIONS_SHEET: equations,
        LEVELS_SHEET: levels,
        REFERENCES_SHEET: references,
    }


def build_grid_rows(workbooks):
    return [
        (name, sheet, row_number, list(cells))
        for name, sheets in workbooks.items()
        for sheet, rows in sheets.items()
        for row_number, cells in enumerate(rows, start=1)
    ]


def grid(spark, workbooks):
    return create_df(spark, "sheet_rows", build_grid_rows(workbooks))


def build_csv_text(records, header=CLEAN_COLUMNS, line_end="\r\n"):
    """Build staged CSV content; each record is a dict keyed by column name or a list of fields."""
    buffer = io.StringIO()
    lines = (
        [r.get(name) for name in header] if isinstance(r, dict) else r for r in records
    )
    csv.writer(buffer, lineterminator=line_end).writerows([header, *lines])
    return buffer.getvalue()


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _relationships_xml(targets):
    relationships = "".join(
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
        for i, (kind, target) in enumerate(targets)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'


def _rows_xml(rows):
    def cell_xml(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(cell_xml, row))}</row>" for row in rows)


def xlsx(sheets, shared_strings=""):
    """Build an XLSX file as bytes; each sheet is a list of text rows or raw row XML."""
    names = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    targets = [
        ("worksheet", f"{'/xl/' * (i % 2)}tabs/{i}.xml") for i in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/book.xml")]),
        "xl/book.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{names}</sheets></workbook>',
        "xl/_rels/book.xml.rels": _relationships_xml(
            [*targets, ("sharedStrings", "strings.xml")]
        ),
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    for i, rows in enumerate(sheets.values()):
        data = rows if isinstance(rows, str) else _rows_xml(rows)
        parts[f"xl/tabs/{i}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{data}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def write_files(directory, contents):
    """Write file contents keyed by relative path and return the directory as a string."""
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)
