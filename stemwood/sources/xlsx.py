"""Parse cell values from an xlsx file. Runs inside Spark tasks, as Spark has no xlsx reader."""

import io
import posixpath
import re
import struct
import zlib
from collections.abc import Collection, Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# The non-null cells of a sheet, keyed by row number and then by column number.
Cells = dict[int, dict[int, str]]

MAX_WHOLE_PART_BYTES = 16 << 20

# Exceptions raised by the zip and XML readers for corrupt, encrypted or non-xlsx files.
DECODING_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)

# Unicode whitespace: everything matched by str.isspace except the four ASCII separator controls.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c < " "
)

# xlsx escapes characters that XML cannot hold, e.g. _x000D_. Surrogates are excluded because they
# are not valid characters.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")


def read_sheets(
    content: bytes, sheet_names: Collection[str] | None = None
) -> dict[str, Cells]:
    """Return cells keyed by sheet name, for all sheets or only those in ``sheet_names``."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = _targets(_read_relationships(archive, ""), "officeDocument")[0]
        relationships = _read_relationships(archive, workbook)
        shared_strings = [
            _join_text_runs(item)
            for part in _targets(relationships, "sharedStrings")
            for item in _iter_elements(archive, part, "si")
        ]
        sheets = {}
        for sheet in _iter_elements(archive, workbook, "sheet"):
            attributes = {
                _local_name(key): value for key, value in sheet.attrib.items()
            }
            if sheet_names is None or attributes["name"] in sheet_names:
                _, part = relationships[attributes["id"]]
                sheets[attributes["name"]] = _parse_cells(
                    _iter_elements(archive, part, "row"), shared_strings
                )
        return sheets


def iter_dense_rows(cells: Cells, padded: bool = True) -> Iterator[list[str | None]]:
    """Yield every row in the bounding box of the cells, including empty rows.

    If ``padded`` is false, each row ends at its own last value.
    """
    if cells:
        min_col = min(map(min, cells.values()))
        max_col = max(map(max, cells.values()))
        for row_number in range(min(cells), max(cells) + 1):
            row = cells.get(row_number, {})
            yield list(
                map(
                    row.get,
                    range(min_col, (max_col if padded else max(row, default=0)) + 1),
                )
            )


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _iter_elements(archive: ZipFile, part: str, name: str) -> Iterator[Element]:
    """Yield elements with the given name. Streaming is slower, so only large parts use it."""
    with archive.open(part) as stream:
        if archive.getinfo(part).file_size <= MAX_WHOLE_PART_BYTES:
            root = ElementTree.parse(stream).getroot()
            yield from root.iter(root.tag.removesuffix(_local_name(root.tag)) + name)
            return
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and target path, skipping missing targets."""
    part_dir, name = posixpath.split(part)
    archive_paths = set(archive.namelist())
    relationships = {}
    for rel in _iter_elements(
        archive, posixpath.join(part_dir, "_rels", f"{name}.rels"), "Relationship"
    ):
        path = posixpath.normpath(
            posixpath.join(part_dir, rel.attrib["Target"])
        ).lstrip("/")
        if path in archive_paths:
            relationships[rel.attrib["Id"]] = (
                posixpath.basename(rel.attrib["Type"]),
                path,
            )
    return relationships


def _targets(relationships: dict[str, tuple[str, str]], target_type: str) -> list[str]:
    return [
        path for rel_type, path in relationships.values() if rel_type == target_type
    ]


def _parse_cells(rows: Iterator[Element], shared_strings: list[str]) -> Cells:
    cells: Cells = {}
    row_number = 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        namespace = row.tag.removesuffix("row")
        column = 0
        for cell in row.findall(f"{namespace}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if text := _value(cell, namespace, shared_strings).strip(_WHITE_SPACE):
                cells.setdefault(row_number, {})[column] = text
    return cells


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _value(cell: Element, namespace: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
    if not raw_value or cell_type == "e":
        return ""
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE"
    return _format_number(raw_value) if cell_type == "n" else _unescape(raw_value)


def _join_text_runs(item: Element) -> str:
    """Return the text of a string item, without its formatting and phonetic hints."""
    namespace = item.tag.removesuffix(_local_name(item.tag))
    runs = [item, *item.findall(f"{namespace}r")]
    return _unescape("".join([run.findtext(f"{namespace}t", "") for run in runs]))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str) -> str:
    """Format whole numbers as integers so that codes entered as numbers match string join keys."""
    if raw_value.isdigit():
        return raw_value
    try:
        number = Decimal(raw_value)
        is_integer = (
            number.is_finite() and number.adjusted() < 309 and number == int(number)
        )
    except InvalidOperation:
        return raw_value
    return str(int(number)) if is_integer else raw_value
