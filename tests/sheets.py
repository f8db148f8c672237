"""XLSX workbook builders and a slow reference reader that shares no code with the library."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 currency with a literal "d".
STYLES = r"""
    <numFmts><numFmt numFmtId="164" formatCode="[$-409]d\-mmm\-yy"/>
    <numFmt numFmtId="165" formatCode="[Red]#,##0 &quot;dollars&quot;"/></numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""


def workbook_from_xml(sheet_data, shared_strings="", from_1904=False):
    """Build a workbook with ``sheet_data`` in its first sheet, which is not the sheet1.xml part."""

    def render_relationships(**targets):
        entries = (
            f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/{name.rstrip("12")}" Target="{target}"/>'
            for name, target in targets.items()
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def render_sheet(body):
        return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{body}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": render_relationships(
            worksheet1="worksheets/sheet1.xml",
            worksheet2="/xl/worksheets/data.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(from_1904)}"/><sheets>
            <sheet name="Data" sheetId="2" r:id="worksheet2"/>
            <sheet name="Notes" sheetId="1" r:id="worksheet1"/></sheets></workbook>""",
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}">{STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="2"><c r="A2"><v>-1</v></c></row>'
        ),
        "xl/worksheets/data.xml": render_sheet(sheet_data),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def rows_xml(*rows):
    def render_cell(value):
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, datetime):
            return f'<c s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def workbook(*rows):
    """Build a workbook from rows of Python values. The first row is the header."""
    return workbook_from_xml(rows_xml(*rows))


def reference_read_sheet(content):
    """Return the first sheet as ``{row number: {column number: value}}``, or None if not a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, name):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
            name
        )

    def get_text(node, name):
        return "".join(
            t.data for tag in node.getElementsByTagName(name) for t in tag.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(entry, "t") for entry in find_elements("sharedStrings.xml", "si")
    ]
    custom_formats = find_elements("styles.xml", "numFmt")
    date_format_ids = {
        f.getAttribute("numFmtId")
        for f in custom_formats
        if "yy" in f.getAttribute("formatCode")
    }
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    from_1904 = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("s", "inlineStr"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t")
            )
        if cell_type == "b":
            return raw_value == "1"
        format_id = styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
        if format_id in date_format_ids | {"14", "22"}:
            return epoch + timedelta(seconds=round(float(raw_value) * 86400))
        return float(raw_value)

    sheet = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        column = sum(
            26**power * (ord(c) - 64) for power, c in enumerate(reversed(letters))
        )
        if parse_cell(cell) != "":
            sheet.setdefault(int(row), {})[column] = parse_cell(cell)
    return sheet


def readable_sheets(files):
    """Yield ``(file_id, header, data rows)`` for each readable upload."""
    for file in files:
        if (sheet := reference_read_sheet(file["content"])) is not None:
            yield file["file_id"], sheet.pop(1, {}), sheet


def as_date(value, *formats):
    if isinstance(value, datetime):
        return value
    for date_format in formats:
        try:
            return datetime.strptime(str(value).strip(" "), date_format)
        except ValueError:
            continue
    return None
