"""The part of the .xlsx format that has to be handled one file at a time, inside a task.

An .xlsx file is a zip archive of XML parts (ECMA-376). This module lists the cell values of the
first sheet, and zips ready-made rows into a new file. It uses the standard library only.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Container, Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache
from typing import IO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

# Serial day of 1970-01-01 in the two date systems. The 1900 system counts a 29 February 1900
# that never was, as serial 60, so earlier serials are one day off.
EPOCH_SERIAL_1900 = 25_569
EPOCH_SERIAL_1904 = 24_107
PHANTOM_LEAP_DAY = 60
SECONDS_PER_DAY = 86_400

# Ids of the standard's built-in number formats that show a date or a time.
DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# What a cut-off, encrypted, malformed or foreign file makes the zip and XML readers raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# (text, number, date in microseconds since 1970, boolean), of which exactly one is set.
Cell = tuple[str | None, float | None, int | None, bool | None]

_CHUNK_BYTES = 32_768
_EPOCH = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)
_VALID_EPOCH_SECONDS = range(
    (datetime.min - _EPOCH) // _SECOND, (datetime.max - _EPOCH) // _SECOND + 1
)
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPE_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PART = "xl/worksheets/sheet1.xml"

# Everything in a written workbook but its sheet. Cell style 1 shows a date with its time.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_PACKAGE_NS}/content-types">
        <Default Extension="rels"
            ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
        <Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_PACKAGE_NS}/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
        <numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>
        <fonts><font/></fonts><fills><fill><patternFill/></fill></fills>
        <borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs>
        </styleSheet>""",
}


def read_rows(
    content: bytes, headers: Container[str] | None = None
) -> Iterator[tuple[int, list[Cell | None]]]:
    """Yield ``(row number, cells)`` for each row of the first sheet that holds a value.

    Empty cells, error cells and empty text are None. A formula counts by its stored result. With
    ``headers``, a column is decoded only if its trimmed, lower-cased text in row 1 is among them.
    The sheet is streamed, so one of ``DAMAGE`` can be raised after rows have been yielded.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = _WorkbookContext(archive)
        row_no, wanted = 0, None if headers is None else set()
        for row in _iter_row_elements(archive.open(book.first_sheet)):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no <= MAX_SHEET_ROWS:
                raise ValueError(f"A sheet has no row {row_no}")
            cells = dict(book.cells(row, None if row_no == 1 else wanted))
            if row_no == 1 and headers is not None:
                wanted = {
                    n
                    for n, cell in cells.items()
                    if str(cell[0]).strip().lower() in headers
                }
            if cells or any(book.cells(row, None)):
                yield row_no, list(map(cells.get, range(max(cells, default=-1) + 1)))


def build_workbook(rows: Iterable[bytes]) -> bytes:
    """A one-sheet workbook from runs of ``<row>`` elements."""
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name, part in _FIXED_PARTS.items():
            archive.writestr(name, part)
        with io.BufferedWriter(archive.open(_SHEET_PART, "w"), _CHUNK_BYTES) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
            sheet.writelines(rows)
            sheet.write(b"</sheetData></worksheet>")
    return content.getvalue()


class _WorkbookContext:
    """What a workbook's cells are read against: shared strings, date styles and date system."""

    def __init__(self, archive: zipfile.ZipFile):
        def parse(part: str | None) -> Element:
            return ElementTree.fromstring(archive.read(part) if part else "<absent/>")

        def links(part: str) -> dict[str, str]:
            """The parts that ``part`` links to, both by link id and by kind."""
            folder, name = posixpath.split(part)
            found = {}
            for link in parse(posixpath.join(folder, "_rels", f"{name}.rels")):
                target = posixpath.normpath(
                    posixpath.join("/", folder, link.attrib["Target"])
                )
                found[link.attrib["Id"]] = found[link.attrib["Type"].split("/")[-1]] = (
                    target[1:]
                )
            return found

        main_part = links("")["officeDocument"]
        book, parts = parse(main_part), links(main_part)
        tab = book.findall("{*}sheets/{*}sheet")[0]
        self.first_sheet = parts[
            {key.split("}")[-1]: text for key, text in tab.items()}["id"]
        ]
        settings = book.findall("{*}workbookPr")
        self.from_1904 = any(
            entry.get("date1904") in ("1", "true") for entry in settings
        )
        self.strings = list(
            map(_extract_text, parse(parts.get("sharedStrings")).findall("{*}si"))
        )
        self.date_styles = _find_date_styles(parse(parts.get("styles")))
        self.column_index = cache(_column_index)

    def cells(
        self, row: Element, wanted: Container[int] | None
    ) -> Iterator[tuple[int, Cell]]:
        """Yield ``(column from 0, cell)`` for a row's non-empty cells, or just the wanted ones."""
        value_tag = row.tag.removesuffix("row") + "v"
        column = -1
        for element in row:
            address = element.get("r")
            column = (
                self.column_index(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            if wanted is None or column in wanted:
                kind = element.get("t", "n")
                stored = (
                    _extract_text(element)
                    if kind == "inlineStr"
                    else element.findtext(value_tag)
                )
                if stored and (cell := self._cell(kind, stored, element.get("s", "0"))):
                    yield column, cell

    def _cell(self, kind: str, stored: str, style: str) -> Cell | None:
        if kind == "n":
            number = float(stored)
            date = self._serial_date(number) if style in self.date_styles else None
            return date or (None, number, None, None)
        if kind == "b":
            return None, None, None, stored in ("1", "true")
        if kind == "d":
            return _date(
                (datetime.fromisoformat(stored).replace(tzinfo=None) - _EPOCH) / _SECOND
            )
        if kind == "s":
            stored = self.strings[int(stored)]
        elif kind == "str":
            stored = _unescape(stored)
        return (stored, None, None, None) if stored and kind != "e" else None

    def _serial_date(self, serial: float) -> Cell | None:
        if self.from_1904:
            return _date((serial - EPOCH_SERIAL_1904) * SECONDS_PER_DAY)
        return _date(
            (serial + (serial < PHANTOM_LEAP_DAY) - EPOCH_SERIAL_1900) * SECONDS_PER_DAY
        )


def _iter_row_elements(sheet: IO[bytes]) -> Iterator[Element]:
    """Parse a sheet a chunk at a time, handing over and forgetting the rows that are complete."""
    builder = ElementTree.TreeBuilder()
    # Opening an element of our own gives access to the tree while it is still being built.
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for rows in document.findall("*/{*}sheetData"):
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.findall("*/{*}sheetData/*")


def _date(seconds: float) -> Cell | None:
    """A date cell to the nearest second, or None outside the years 1 to 9999."""
    nearest = (seconds + 0.5) // 1
    in_calendar = _VALID_EPOCH_SECONDS.start <= nearest < _VALID_EPOCH_SECONDS.stop
    return (None, None, int(nearest) * 1_000_000, None) if in_calendar else None


def _find_date_styles(styles: Element) -> set[str]:
    """The numbers of the cell styles that show a number as a date."""
    shows_date = {str(format_id): True for format_id in DATE_FORMAT_IDS}
    for custom in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom.get("formatCode", "")).lower()
        shows_date[custom.get("numFmtId")] = any(letter in code for letter in "ymdhs")
    formats = [style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf")]
    return {
        str(style)
        for style, format_id in enumerate(formats)
        if shows_date.get(format_id)
    }


def _extract_text(entry: Element) -> str:
    """A string's text, joined from its formatted runs and without phonetic hints."""
    text = ""
    for child in entry:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith(("}is", "}r")):
            text += _extract_text(child)
    return text


def _unescape(text: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda found: chr(int(found[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_SHEET_COLUMNS:
        raise ValueError(f"A sheet has no column {letters}")
    return number - 1
