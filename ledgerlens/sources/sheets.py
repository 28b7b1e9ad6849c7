"""Read the first sheet of an Office Open XML workbook row by row.

The sheet is the first in the workbook's own order, whatever its file is named.
Cells come as text: numbers as stored, booleans as true and false, and numbers
shown as dates as ISO dates. Only the texts that cells share are kept in memory;
rows are handed on as they are read.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Iterator

#: Date and time formats that every workbook has without listing them (ECMA-376, 18.8.30).
BUILT_IN_DATES = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
#: Quoted, escaped and bracketed parts of a number format, which show as they are.
_LITERAL = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')


class Unreadable(ValueError):
    """A file that is damaged or not of the kind that its name says."""


def _text_of(element: ET.Element) -> str:
    """Joined text runs of a cell or a shared text, without reading aids for its characters."""
    parts = [element.findtext(f"{_MAIN}t") or ""]
    parts += [run.findtext(f"{_MAIN}t") or "" for run in element.findall(f"{_MAIN}r")]
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))


def _elements(archive: zipfile.ZipFile, name: str, tag: str) -> Iterator[ET.Element]:
    """Elements of one kind, each emptied after use."""
    with archive.open(name) as part:
        for _, element in ET.iterparse(part):
            if element.tag == _MAIN + tag:
                yield element
                element.clear()


def _first_sheet(archive: zipfile.ZipFile) -> tuple[str, bool]:
    """The file of the first sheet, and whether its dates count from 1904."""
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    settings = book.find(f"{_MAIN}workbookPr")
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise Unreadable("no sheet")
    for link in ET.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        if link.get("Id") == sheet.get(_LINK):
            target = link.get("Target")
            from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}", from_1904
    raise Unreadable("no sheet")


def _date_styles(archive: zipfile.ZipFile) -> set[int]:
    """Cell styles that show a number as a date or a time."""
    if "xl/styles.xml" not in archive.namelist():
        return set()
    styles = ET.fromstring(archive.read("xl/styles.xml"))
    own = {int(f.get("numFmtId")): _LITERAL.sub("", f.get("formatCode", "")) for f in styles.iterfind(f"{_MAIN}numFmts/{_MAIN}numFmt")}
    formats = [int(style.get("numFmtId", 0)) for style in styles.iterfind(f"{_MAIN}cellXfs/{_MAIN}xf")]
    return {i for i, f in enumerate(formats) if (re.search("[dmyhs]", own[f], re.IGNORECASE) if f in own else f in BUILT_IN_DATES)}


def _date_text(number: str, from_1904: bool) -> str:
    """A day number as `yyyy-MM-dd`, with its time if it has one; a number outside the calendar stays."""
    value = float(number)
    # Day 60 is 29 February 1900, which did not exist; days before it count from one day later.
    start = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30) if value >= 60 else dt.datetime(1899, 12, 31)
    try:
        moment = start + dt.timedelta(milliseconds=round(value * 86_400_000))
    except OverflowError:
        return number
    return moment.strftime("%Y-%m-%d") if moment.time() == dt.time() else moment.isoformat(" ", "milliseconds").removesuffix(".000")


def _column(reference: str) -> int:
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


def _cells(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    sheet, from_1904 = _first_sheet(archive)
    dates = _date_styles(archive)
    shared = [_text_of(e) for e in _elements(archive, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in archive.namelist() else []
    number = 0
    for row in _elements(archive, sheet, "row"):
        number = int(row.get("r", number + 1))
        cells, column = {}, -1
        for cell in row.iterfind(f"{_MAIN}c"):
            column = _column(cell.get("r")) if cell.get("r") else column + 1
            kind, value = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
            if kind == "inlineStr":
                inline = cell.find(f"{_MAIN}is")
                cells[column] = "" if inline is None else _text_of(inline)
            elif value is not None:
                if kind == "s":
                    value = shared[int(value)]
                elif kind == "b":
                    value = "true" if value == "1" else "false"
                elif kind == "n" and int(cell.get("s", 0)) in dates:
                    value = _date_text(value, from_1904)
                elif kind == "str":
                    value = _ESCAPED.sub(lambda m: chr(int(m[1], 16)), value)
                cells[column] = value
        yield number, cells


def sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Cells by column of every row down to the last stored one; rows that the file leaves out are empty.

    Raises `Unreadable` for a damaged file. All parts are checked before the first row.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if archive.testzip():
                raise Unreadable("damaged")
            done = 0
            for number, cells in _cells(archive):
                yield from ({} for _ in range(done + 1, number))
                yield cells
                done = number
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError) as error:
        raise Unreadable("not a workbook or damaged") from error
    except (ET.ParseError, KeyError, IndexError, AttributeError, ValueError) as error:
        raise error if isinstance(error, Unreadable) else Unreadable("not a readable workbook") from error
