"""Helpers to build `.xlsx` files, plus a reference reader independent of the library code."""

import io
import re
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from html import escape, unescape

from tests.support.tables import START_TIME

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Cell styles in order: general, built-in date, custom date, rupees, minutes.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-409]d\\-mmm\\-yy"/>'
    '<numFmt numFmtId="165" formatCode="&quot;Rs&quot; #,##0;[Red]-#,##0"/>'
    '<numFmt numFmtId="166" formatCode="0.0\\m"/></numFmts><cellStyleXfs><xf/></cellStyleXfs>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
    '<xf numFmtId="166"/></cellXfs>'
)
NULL_MARKERS = {
    "",
    "#N/A",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
    "<NA>",
    "-nan",
}
NULL_MARKERS |= {"#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "1.#IND", "1.#QNAN"}

REVENUE_HEADERS = ["Transaction_ID", "User_ID", "Date", "Price PKR"]
REVENUE_HEADERS += ["Product Category", "Revenue Model"]
PROFILE_HEADERS = ["User ID", "Age Group", "Session Duration Min", "Gender", "Region"]
PROFILE_HEADERS += ["Educational Board", "Primary Subject"]


@dataclass(frozen=True)
class RawCell:
    """A cell specified as raw XML attributes and content."""

    attributes: str
    content: str = ""


def make_workbook(
    rows: list[list], shared: bool = True, from_1904: bool = False
) -> bytes:
    """Build a workbook with `rows` in its first sheet, stored after a decoy. None omits a cell."""
    strings = []

    def to_raw_cell(value) -> RawCell:
        if isinstance(value, bool):
            return RawCell('t="b"', f"<v>{int(value)}</v>")
        if isinstance(value, datetime):
            return RawCell(
                's="1"',
                f"<v>{(value - _excel_epoch(from_1904)) / timedelta(days=1)!r}</v>",
            )
        if isinstance(value, str):
            strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
            inline_cell = RawCell('t="inlineStr"', f"<is>{strings[-1]}</is>")
            return (
                RawCell('t="s"', f"<v>{len(strings) - 1}</v>")
                if shared
                else inline_cell
            )
        return value if isinstance(value, RawCell) else RawCell("", f"<v>{value!r}</v>")

    def render_row(row_no: int, values: list) -> str:
        raw_cells = {
            _column_letters(i): to_raw_cell(value)
            for i, value in enumerate(values)
            if value is not None
        }
        cells = [
            f'<c r="{col}{row_no}" {c.attributes}>{c.content}</c>'
            for col, c in raw_cells.items()
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>' if cells else ""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = [
            f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
            for i, (rel_type, path) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(entries)}</Relationships>"

    def render_sheet(sheet_rows: list[list]) -> str:
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(sheet_rows, 1)
        )
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/data.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        "xl/worksheets/sheet1.xml": render_sheet([["decoy"], [1]]),
        "xl/worksheets/data.xml": render_sheet(rows),
    }
    strings_xml = "".join(f"<si>{text}</si>" for text in strings)
    return zip_parts(
        parts
        | {"xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>'}
    )


def zip_parts(parts: dict[str, str]) -> bytes:
    """Build a zip archive from a mapping of part name to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def unzip_parts(content: bytes) -> dict[str, str]:
    """Extract a zip archive into a mapping of part name to text."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return {name: archive.read(name).decode() for name in archive.namelist()}


def make_workbook_row(workbook_id: int, kind: str, content: bytes) -> dict:
    """Build a row for the workbooks table."""
    metadata = {
        "workbook_id": workbook_id,
        "path": f"{kind}/{workbook_id}.xlsx",
        "kind": kind,
    }
    return {**metadata, "loaded_at": START_TIME, "content": content}


def reference_read_workbook(
    content: bytes,
) -> tuple[dict[int, str], dict[int, dict[int, object]]] | None:
    """Return headers by column and non-null values by row and column, or None if unreadable."""
    try:
        parts = unzip_parts(content)
        rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    except (zipfile.BadZipFile, KeyError):
        return None
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    sheet_xml = parts["xl/" + sheet_path.removeprefix("/xl/")]
    if not sheet_xml.endswith("</worksheet>"):
        return None
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    epoch = _excel_epoch('date1904="1"' in parts["xl/workbook.xml"])

    def parse_cell(attributes: dict[str, str], cell_xml: str):
        cell_type = attributes.get("t")
        raw_value = "".join(re.findall(r"(?s)<v>(.*?)</v>", cell_xml))
        if cell_type in ("s", "inlineStr"):
            runs = re.findall(
                r"(?s)<t[^>]*>(.*?)</t>",
                shared_strings[int(raw_value)] if raw_value else cell_xml,
            )
            return unescape("".join(runs))
        if cell_type in ("e", "str") or not raw_value:
            return unescape(raw_value) if cell_type == "str" else ""
        if format_ids[int(attributes.get("s", 0))] in ("14", "22", "164"):
            return epoch + timedelta(seconds=round(float(raw_value) * 86400))
        return raw_value == "1" if cell_type == "b" else float(raw_value)

    rows = {}
    cells = re.findall(r'(?s)<c r="([A-Z]+)(\d+)"([^>]*?)(?:/>|>(.*?)</c>)', sheet_xml)
    for letters, row_no, attributes, inner_xml in cells:
        value = parse_cell(dict(re.findall(r'(\w+)="(\w+)"', attributes)), inner_xml)
        if value != "" and (row_no == "1" or value not in NULL_MARKERS):
            col_no = [_column_letters(i) for i in range(40)].index(letters) + 1
            rows.setdefault(int(row_no), {})[col_no] = value
    return rows.pop(1, {}), rows


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _excel_epoch(from_1904: bool) -> datetime:
    return datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
