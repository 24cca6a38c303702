"""Build minimal XLSX workbooks from raw cell XML for tests."""

import io
from xml.sax.saxutils import escape
from zipfile import ZipFile

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format with date tokens in its literal text.
STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_rows_xml(*rows: list) -> str:
    """Serialize rows of strings, numbers and None to worksheet XML."""

    def build_cell_xml(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)


def build_workbook(
    sheets: dict[str, str], shared_strings: str = "", settings: str = ""
) -> bytes:
    """Return XLSX bytes built from a mapping of sheet names to row XML."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Target="/xl/part{i}.xml"/>'
        for i in range(len(sheets))
    )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES_XML}</styleSheet>',
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        )
        for i, rows_xml in enumerate(sheets.values()):
            archive.writestr(
                f"xl/part{i}.xml",
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
    return buffer.getvalue()
