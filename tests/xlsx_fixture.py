"""Write small ``.xlsx`` files by hand for the workbook tests.

The workbooks hold invented orders from the dirty fixture; nothing here is real data.
"""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _letters(n: int) -> str:
    out = ""
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def _cell(ref: str, cell: tuple, strings: list[str]) -> str:
    kind, value = cell[0], cell[1]
    style = cell[2] if len(cell) > 2 else 0
    formula = cell[3] if len(cell) > 3 else None
    f = f"<f>{escape(formula)}</f>" if formula else ""
    if kind == "s":
        strings.append(value)
        return f'<c r="{ref}" t="s" s="{style}">{f}<v>{len(strings) - 1}</v></c>'
    if kind == "inlineStr":
        return f'<c r="{ref}" t="inlineStr" s="{style}"><is><t>{escape(value)}</t></is></c>'
    return f'<c r="{ref}" t="{kind}" s="{style}">{f}<v>{escape(value)}</v></c>'


def write_xlsx(path: str, sheets: list[tuple[str, dict[tuple[int, int], tuple]]], date1904: bool = False, active: int = 0) -> None:
    """Write a workbook: ``sheets`` is a list of (name, {(row, col): (type, value[, style[, formula]])}).

    Style 0 is General; style 1 is the date format ``yyyy-mm-dd``.
    """
    strings: list[str] = []
    sheet_xml = []
    for _, cells in sheets:
        rows: dict[int, list[str]] = {}
        for (r, c), cell in sorted(cells.items()):
            rows.setdefault(r, []).append(_cell(f"{_letters(c)}{r}", cell, strings))
        body = "".join(f'<row r="{r}">{"".join(cs)}</row>' for r, cs in sorted(rows.items()))
        sheet_xml.append(f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in strings)
    book_sheets = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{RELS}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><workbookPr date1904="{1 if date1904 else 0}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{book_sheets}</sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs></styleSheet>',
        )
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
