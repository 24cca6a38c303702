"""Parser for the stored cell values of an XLSX (ECMA-376) sheet. `workbooks` runs it inside Spark tasks."""

import io
import math
import posixpath
import re
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from quipuflow.functions.display import format_shortest_decimal

# XLSX sheet size limits and the built-in number format IDs for dates and times.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")

Cell = tuple[str, str | None]
EMPTY_CELL: Cell = ("empty", None)


class MissingSheetError(LookupError):
    """Raised when the requested sheet is not in the workbook."""


def _extract_rich_text(item: Element) -> str:
    """Extract the text of a string item, excluding phonetic hints."""
    elements = (
        element
        for child in item
        if not child.tag.endswith("rPh")
        for element in child.iter()
    )
    text = "".join(
        element.text or ""
        for element in elements
        if element.tag.rpartition("}")[2] == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """An XLSX workbook reader. ZIP and XML errors from corrupt content propagate to the caller."""

    def __init__(self, content: bytes, with_time: bool = False):
        self._archive = ZipFile(io.BytesIO(content))
        self._with_time = with_time
        self._book = self._parse("xl/workbook.xml")
        self._parts = {}
        for rel in self._parse("xl/_rels/workbook.xml.rels"):
            target = posixpath.normpath(
                posixpath.join("/xl", rel.get("Target"))
            ).lstrip("/")
            self._parts[rel.get("Id")] = self._parts[
                posixpath.basename(rel.get("Type", ""))
            ] = target
        self._strings = [
            _extract_rich_text(item) for item in self._optional_part("sharedStrings")
        ]
        self._date_styles = self._find_date_styles(self._optional_part("styles"))
        properties = self._book.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def _parse(self, part_path: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part_path))

    def _optional_part(self, part_type: str) -> Element:
        part_path = self._parts.get(part_type, f"xl/{part_type}.xml")
        return (
            self._parse(part_path)
            if part_path in self._archive.namelist()
            else Element(part_type)
        )

    @staticmethod
    def _find_date_styles(styles: Element) -> set[str]:
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            symbols = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date_format[int(custom_format.get("numFmtId"))] = any(
                symbol in symbols for symbol in "dmyhs"
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _sheet_part(self, sheet: str | int) -> str:
        for position, entry in enumerate(
            self._book.iterfind("{*}sheets/{*}sheet"), start=1
        ):
            if sheet in (position, entry.get("name")):
                (rel_id,) = (
                    value
                    for name, value in entry.attrib.items()
                    if name.endswith("}id")
                )
                return self._parts[rel_id]
        raise MissingSheetError(sheet)

    def cells(self, sheet: str | int) -> dict[int, dict[int, Cell]]:
        """Return the type and text of every stored value, keyed by row and column. All positions are 1-based."""
        rows, row_no = {}, 0
        with self._archive.open(self._sheet_part(sheet)) as stream:
            for _, row in ElementTree.iterparse(stream):
                if not row.tag.endswith("row"):
                    continue
                namespace, row_no, column_no = (
                    row.tag.removesuffix("row"),
                    int(row.get("r", row_no + 1)),
                    0,
                )
                for element in row.iterfind(namespace + "c"):
                    column_no = (
                        _parse_column_number(element.get("r", "")) or column_no + 1
                    )
                    if not (0 < row_no <= MAX_ROWS and 0 < column_no <= MAX_COLUMNS):
                        raise ValueError("A cell lies outside the sheet.")
                    if cell := self._value(element, namespace):
                        rows.setdefault(row_no, {})[column_no] = cell
                row.clear()
        return rows

    def _value(self, cell: Element, namespace: str) -> Cell | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if (
            cell_type == "inlineStr"
            and (item := cell.find(namespace + "is")) is not None
        ):
            return "text", _extract_rich_text(item)
        if cell_type == "str" and raw_value is not None:
            return "text", raw_value
        if not raw_value:
            return None
        if cell_type == "s":
            return "text", self._strings[int(raw_value)]
        if cell_type == "b":
            return "boolean", "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return self._date(datetime.fromisoformat(raw_value))
        if cell_type == "e" or not math.isfinite(number := float(raw_value)):
            return EMPTY_CELL
        if cell.get("s", "0") in self._date_styles and (
            timestamp := self._moment(number)
        ):
            return self._date(timestamp)
        return "number", format_shortest_decimal(number)

    def _moment(self, serial: float) -> datetime | None:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return epoch + timedelta(milliseconds=round(serial * 86_400_000))
        except OverflowError:
            return None

    def _date(self, timestamp: datetime) -> Cell:
        return "date", (
            timestamp.isoformat(" ", "seconds")
            if self._with_time
            else timestamp.date().isoformat()
        )
