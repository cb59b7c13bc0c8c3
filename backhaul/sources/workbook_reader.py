"""Read XLSX workbooks. Python only streams raw cell values from the archives; Spark handles type conversion."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.labels import first_matching_label
from backhaul.functions.pieces import read_atomically

ROWS = """
    sheet_no int, sheet_name string, from_1904 boolean, row_no int,
    cells array<struct<col_no:int, kind:string, stored:string, date_format:boolean>>"""

_MAX_BUFFERED_ROWS = 10_000
_MAX_POSITION = 2**31 - 1

# IDs of the built-in date formats (ECMA-376), including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58}
_FORMAT_IGNORE_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].|AM/PM', re.IGNORECASE)
_ESCAPED_CHARACTER_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")
_MAX_DATE_SERIAL = 2_958_465

_CORRUPT_FILE_ERRORS = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError)
_CORRUPT_FILE_ERRORS += (
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _is_date_format(format_code: str) -> bool:
    letters = set(_FORMAT_IGNORE_PATTERN.sub("", format_code).lower())
    return bool(letters & set("yd")) or ("m" in letters and not letters & set("hs:"))


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _validate_position(position: int) -> int:
    if abs(position) > _MAX_POSITION:
        raise ValueError(f"No sheet has a row or column {position}")
    return position


class _Workbook:
    def __init__(self, file):
        self.archive = zipfile.ZipFile(file)
        workbook_part = self._related("")["officeDocument"]
        workbook = self._xml(workbook_part)
        self.parts = self._related(workbook_part)
        self.namespace = workbook.tag.removesuffix("workbook")
        self.sheets = workbook.findall("{*}sheets/{*}sheet")
        self.from_1904 = any(
            node.get("date1904") in ("1", "true")
            for node in workbook.findall("{*}workbookPr")
        )
        self.strings = [
            self._text(item) for item in self._nodes("sharedStrings", "{*}si")
        ]
        format_codes = {
            node.get("numFmtId"): node.get("formatCode", "")
            for node in self._nodes("styles", "{*}numFmts/*")
        }
        format_ids = [
            node.get("numFmtId", "0") for node in self._nodes("styles", "{*}cellXfs/*")
        ]
        self.date_styles = {
            str(style_index)
            for style_index, format_id in enumerate(format_ids)
            if (
                _is_date_format(format_codes[format_id])
                if format_id in format_codes
                else int(format_id) in _DATE_FORMAT_IDS
            )
        }

    def _xml(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _nodes(self, part_type: str, path: str) -> list[ElementTree.Element]:
        return (
            self._xml(self.parts[part_type]).findall(path)
            if part_type in self.parts
            else []
        )

    def _related(self, part: str) -> dict[str, str]:
        """Return the relationship targets of `part`, keyed by both relationship ID and type."""
        directory, name = posixpath.split(part)
        targets = {}
        for rel in self._xml(posixpath.join(directory, "_rels", f"{name}.rels")):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                rel.attrib["Type"].rpartition("/")[2]
            ] = target
        return targets

    def _text(self, item: ElementTree.Element) -> str:
        """Concatenate the text runs of a string item, excluding phonetic runs."""
        runs = (child for child in item if not child.tag.endswith("rPh"))
        return _unescape(
            "".join(
                node.text or ""
                for run in runs
                for node in run.iter(f"{self.namespace}t")
            )
        )

    def _cells(self, row: ElementTree.Element) -> Iterator[tuple]:
        col_no = 0
        for cell in row.iter(f"{self.namespace}c"):
            col_no = _validate_position(
                _parse_column_number(cell.get("r", "")) or col_no + 1
            )
            raw_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{self.namespace}v")
            if raw_type == "inlineStr":
                raw_value = next(
                    map(self._text, cell.iter(f"{self.namespace}is")), None
                )
            elif raw_type == "str":
                raw_value = raw_value and _unescape(raw_value)
            elif not raw_value:
                continue
            elif raw_type == "s":
                raw_value = self.strings[int(raw_value)]
            if raw_value is not None:
                yield col_no, raw_type, raw_value, cell.get(
                    "s", "0"
                ) in self.date_styles

    def rows(self) -> Iterator[tuple]:
        """Parse the sheets incrementally, yielding tuples in the `ROWS` schema. Each sheet starts with an empty row 0."""
        for sheet_no, sheet in enumerate(self.sheets, 1):
            rel_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            row_no, row_tag = 0, f"{self.namespace}row"
            yield sheet_no, sheet.get("name"), self.from_1904, row_no, []
            for _, node in ElementTree.iterparse(self.archive.open(self.parts[rel_id])):
                if node.tag == row_tag:
                    row_no = _validate_position(int(node.get("r", row_no + 1)))
                    yield sheet_no, sheet.get("name"), self.from_1904, row_no, list(
                        self._cells(node)
                    )
                    node.clear()


def sheet_rows(file_id: int, path: str, file: BinaryIO) -> Iterable[tuple]:
    """Read a workbook as `ROWS` tuples for `files.scan_files`. Return a single all-null row if it is unreadable."""
    try:
        return read_atomically(_Workbook(file).rows, _MAX_BUFFERED_ROWS)
    except _CORRUPT_FILE_ERRORS:
        return [(None,) * 5]


def parse_cell(cell: Column, is_1904_system: Column) -> dict[str, Column]:
    """Parse a raw cell into its `cell_type` and a value in `text_value`, `number_value` or `date_value`."""
    raw_type = cell["kind"]
    number = cell["stored"].try_cast("double")
    serial = F.floor(number).try_cast("int")
    # The 1900 date system counts a nonexistent 29 February 1900, so the epoch is one day later for serials below 60.
    epoch = (
        F.when(is_1904_system, "1904-01-01")
        .when(serial < 60, "1899-12-31")
        .otherwise("1899-12-30")
        .cast("date")
    )
    is_date_serial = (
        (raw_type == "n") & cell["date_format"] & serial.between(0, _MAX_DATE_SERIAL)
    )
    date_value = F.when(is_date_serial, F.date_add(epoch, serial)).when(
        raw_type == "d", cell["stored"].try_cast("date")
    )
    cell_type = first_matching_label(
        {
            "boolean": raw_type == "b",
            "date": date_value.isNotNull(),
            "number": raw_type == "n",
            "text": raw_type != "n",
        }
    )
    bool_as_double = cell["stored"].isin("1", "true").cast("double")
    return {
        "cell_type": cell_type,
        "text_value": F.when(cell_type == "text", cell["stored"]),
        "number_value": F.when(raw_type == "b", bool_as_double).when(
            cell_type == "number", number
        ),
        "date_value": date_value,
    }
