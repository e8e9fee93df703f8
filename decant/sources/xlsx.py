"""Parser for the first sheet of an XLSX file (ECMA-376), which Spark cannot read natively.

This module runs on executors and imports nothing from the package, so they do not need it installed.
"""

import datetime
import io
import math
import posixpath
import re
import string
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

# Prefixes that identify an encoded cell value as text or a date.
TEXT_MARKER = "'"
DATE_MARKER = "@"

# Strings treated as null.
NA_VALUES = frozenset(
    {
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    }
)

# Built-in date and time format IDs, and the epochs of Excel's two date systems.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_EPOCH_1900 = datetime.datetime(1899, 12, 30)
_EPOCH_1904 = datetime.datetime(1904, 1, 1)

# Parts of a custom format that are not placeholders: quoted text, escapes, padding and colours.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")

# XML parts up to this size are parsed in memory, which is faster than streaming.
_SMALL_PART_BYTES = 2**20


class Workbook:
    """Reader for an XLSX file. ZIP and XML errors from corrupt files propagate to the caller."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        workbook = self._xml(workbook_path)
        rels = self._links(workbook_path)
        self._ns = ns = workbook.tag.removesuffix("workbook")
        self._text_tag = f"{ns}t"
        self._run_tag = f"{ns}r"
        self._value_tag = f"{ns}v"

        sheet_rels = (
            rels[rel_id]
            for sheet in workbook.iter(f"{ns}sheet")
            for key, rel_id in sheet.items()
            if key.endswith("}id")
        )
        self._sheet_path = [
            path for rel_type, path in sheet_rels if rel_type == "worksheet"
        ][0]
        uses_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iter(f"{ns}workbookPr")
        )
        self._day_zero = _EPOCH_1904 if uses_1904 else _EPOCH_1900

        part_paths = dict(rels.values())
        self._date_styles = (
            self._find_date_styles(part_paths["styles"])
            if "styles" in part_paths
            else set()
        )
        shared_strings = (
            self._elements(part_paths["sharedStrings"], "si")
            if "sharedStrings" in part_paths
            else ()
        )
        self._shared_texts = [
            _encode_text(self._joined_runs(item)) for item in shared_strings
        ]

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield ``(row number, {column number: value})`` for each non-blank row of the first sheet."""
        row_no, col_no_cache = 0, {}
        for row in self._elements(self._sheet_path, "row"):
            row_no = int(row.get("r") or row_no + 1)
            cells, col_no = {}, 0
            for cell in row:
                if address := cell.get("r"):
                    letters = address.rstrip(string.digits)
                    col_no = col_no_cache.get(letters) or col_no_cache.setdefault(
                        letters, _column_number(address)
                    )
                else:
                    col_no += 1
                if value := self._value(cell):
                    cells[col_no] = value
            if not 0 < row_no < 2**31:
                raise ValueError(f"row {row_no} lies outside the sheet")
            if cells:
                yield row_no, cells

    def _value(self, cell: ElementTree.Element) -> str | None:
        """Return a cell's encoded value, or None if it is missing. Formulas use their cached result."""
        cell_type = cell.get("t")
        if cell_type == "inlineStr":
            return _encode_text(
                self._joined_runs(cell[0])
                if len(cell) == 1
                else "".join(map(self._joined_runs, cell))
            )
        raw_value = cell.findtext(self._value_tag)
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared_texts[int(raw_value)]
        if cell_type == "str":
            return _encode_text(raw_value)
        if cell_type == "b":
            return "false" if raw_value in ("0", "false") else "true"
        if cell_type == "d":
            return _encode_date(
                datetime.datetime.fromisoformat(raw_value).replace(tzinfo=None), 0
            )
        if cell.get("s", "0") in self._date_styles:
            return _encode_date(self._day_zero, float(raw_value))
        return _shortest_decimal(raw_value)

    def _joined_runs(self, item: ElementTree.Element) -> str:
        """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
        text = item.findtext(self._text_tag) or ""
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag) or ""
        return text

    def _find_date_styles(self, path: str) -> set[str]:
        styles, ns = self._xml(path), self._ns
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind(f"{ns}numFmts/{ns}numFmt"):
            placeholders = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.get("numFmtId"))] = bool(
                _DATE_LETTERS.search(placeholders)
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind(f"{ns}cellXfs/{ns}xf")
        )
        return {
            str(style_index)
            for style_index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _links(self, path: str) -> dict[str, tuple[str, str]]:
        """Return the relationships of the part at ``path`` as ``{id: (type, target path)}``."""
        folder, name = posixpath.split(path)
        return {
            rel.get("Id"): (
                posixpath.basename(rel.get("Type")),
                posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                    "/"
                ),
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _xml(self, path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(path))

    def _elements(self, path: str, name: str) -> Iterator[ElementTree.Element]:
        """Yield a part's elements with tag ``name``, streaming large parts to limit memory use."""
        tag = self._ns + name
        if self._archive.getinfo(path).file_size <= _SMALL_PART_BYTES:
            yield from self._xml(path).iter(tag)
            return
        with self._archive.open(path) as part:
            for _, element in ElementTree.iterparse(part):
                if element.tag == tag:
                    yield element
                    element.clear()


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 28 for ``AB12``."""
    letters = address.rstrip(string.digits)
    if len(letters) > 3:
        raise ValueError(f"cell {address} lies outside the sheet")
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) % 32
    return number


def _encode_text(text: str) -> str | None:
    """Unescape control characters such as ``_x000D_`` and prepend the text marker. Return None for NA values."""
    if "_x" in text:
        text = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
    return None if text in NA_VALUES else TEXT_MARKER + text


def _shortest_decimal(raw_value: str) -> str:
    if raw_value.removeprefix("-").isdigit():
        return str(int(raw_value))
    shortest = repr(float(raw_value) + 0.0)
    return (
        format(Decimal(shortest), "f")
        if "e" in shortest
        else shortest.removesuffix(".0")
    )


def _encode_date(start: datetime.datetime, days: float) -> str:
    """Encode ``start`` plus ``days``, rounded to the second. Return only the marker outside years 1 to 9999."""
    try:
        seconds = math.floor(days * 86400 + start.microsecond / 1e6 + 0.5)
        return DATE_MARKER + (
            start.replace(microsecond=0) + datetime.timedelta(seconds=seconds)
        ).isoformat(" ")
    except (OverflowError, ValueError):
        return DATE_MARKER
