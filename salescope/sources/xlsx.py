"""Parse a single xlsx file into string cell values.

This module runs on the executors and uses only the standard library, so Spark can serialize it
with the task. Type conversion and all further processing happen in Spark; see ``workbooks``.
"""

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import chain
from xml.etree import ElementTree

Row = tuple[int, dict[int, str]]

# Exceptions that reading a corrupt or non-xlsx file can raise.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Row and column limits per sheet in the xlsx format.
_MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Matches the xlsx escape for a control character, or for an underscore that would start an escape.
_ESCAPE = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class Workbook:
    """An open xlsx file. ``sheet_names`` lists its sheets in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        targets, self._shared_texts = {}, []
        for rel in self._elements("xl/_rels/workbook.xml.rels", "Relationship"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                self._shared_texts = [
                    _extract_text(item) for item in self._elements(part, "si")
                ]
        self._parts = {}
        for sheet in self._elements("xl/workbook.xml", "sheet"):
            attributes = {
                _local_name(key): value for key, value in sheet.attrib.items()
            }
            self._parts[attributes["name"]] = targets[attributes["id"]]
        if not self._parts:
            raise ValueError("the workbook has no sheets")
        self.sheet_names = list(self._parts)

    def find_sheet(self, sheet: str | int) -> str | None:
        """Look up a sheet by name or zero-based index and return its name, or None if not found."""
        name = dict(enumerate(self.sheet_names)).get(sheet, sheet)
        return name if name in self._parts else None

    def table(self, sheet_name: str) -> tuple[dict[str, int], Iterator[Row]]:
        """Return a mapping of row 1 headers to column numbers, and an iterator of data rows.

        A duplicate header maps to its leftmost column.
        """
        rows = self.rows(sheet_name)
        row_no, values = first_row = next(rows, (1, {}))
        if row_no != 1:
            return {}, chain([first_row], rows)
        return {header: column for column, header in reversed(values.items())}, rows

    def rows(self, sheet_name: str) -> Iterator[Row]:
        """Yield each non-empty row's number and its values, keyed by column number.

        Blank, empty-string and error cells are omitted. Formulas yield their cached result.
        Booleans become ``TRUE`` or ``FALSE`` so that they are not parsed as numbers.
        """
        row_no = 0
        for row in self._elements(self._parts[sheet_name], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= _MAX_ROWS:
                raise ValueError(f"a sheet has no row {row_no}")
            namespace = row.tag.removesuffix("row")
            values, column = {}, 0
            for cell in row.iterfind(namespace + "c"):
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                if value := self._value(cell, namespace):
                    values[column] = value
            if values:
                yield row_no, values

    def _value(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_text, cell.iterfind(namespace + "is")))
        if cell_type == "s" and raw_value:
            return self._shared_texts[int(raw_value)]
        if cell_type == "b" and raw_value:
            return "TRUE" if raw_value.strip() in ("1", "true") else "FALSE"
        if cell_type == "str" and raw_value:
            return _unescape(raw_value)
        return None if cell_type == "e" else raw_value

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        """Stream XML elements named ``name`` from an archive part, clearing each after use."""
        suffix = "}" + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(suffix) or element.tag == name:
                    yield element
                    element.clear()


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text item, excluding phonetic annotations."""
    runs = (child for child in item if _local_name(child.tag) in ("t", "r"))
    text = "".join(
        n.text or "" for run in runs for n in run.iter() if _local_name(n.tag) == "t"
    )
    return _unescape(text)


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    """Return the one-based column number of a cell address, e.g. 28 for ``AB7``."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"a sheet has no cell {address}")
    return number
