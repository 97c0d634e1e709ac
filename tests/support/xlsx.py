"""Test helpers: a synthetic header map, a minimal .xlsx writer and a simple reference reader."""

from __future__ import annotations

import io
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from html import unescape
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

from meterflow.sources.headers import Header
from meterflow.sources.schemas import SOURCES

SHEETS = {
    "target": "Load",
    "plaus": "Rule checks",
    "smart": "Meters",
    "pv": "Solar",
    "weather": "Inputs_Weather",
}

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class ErrorCell(str):
    """A cell that contains a formula error."""


def long_header(short_name: str) -> str:
    """Return the raw header used for a column in the synthetic workbooks."""
    return (
        "Timestamp" if short_name == "ts" else f"Value ({short_name}, 15.00 h) R&D W/m²"
    )


HEADERS = [
    Header(SHEETS[source.name], long_header(name), source.name, name)
    for source in SOURCES
    for name in ("ts", *source.values)
]


def make_sheets(**rows_by_source: Sequence[Sequence]) -> dict[str, list]:
    """Build all five sheets, each with a full header row and any data rows for its source."""
    return {
        SHEETS[source.name]: [
            [long_header(name) for name in ("ts", *source.values)],
            *rows_by_source.get(source.name, []),
        ]
        for source in SOURCES
    }


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline_strings: bool = False
) -> bytes:
    """Serialize sheets to .xlsx, omitting ``None`` cells and writing datetimes as serial dates."""
    strings: dict[str, int] = {}

    def cell_xml(address: str, value) -> str:
        if isinstance(value, ErrorCell):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        if isinstance(value, str) and inline_strings:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{strings.setdefault(value, len(strings))}</v></c>'
        if isinstance(value, datetime):
            value = round((value - datetime(1899, 12, 30)) / timedelta(days=1), 8)
        return f'<c r="{address}"><v>{value!r}</v></c>'

    def row_xml(row_no: int, values: Sequence) -> str:
        cells = (
            cell_xml(f"{_column_letters(i)}{row_no}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    members = {}
    sheet_tags = []
    relationships = {"strings": ("sharedStrings", "sharedStrings.xml")}
    for index, (name, rows) in enumerate(sheets.items()):
        data = "".join(
            row_xml(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        member = f"worksheets/s{index}.xml"
        members[f"xl/{member}"] = _root_xml(
            "worksheet", f"<sheetData>{data}</sheetData>"
        )
        sheet_tags.append(
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="s{index}"/>'
        )
        relationships[f"s{index}"] = (
            "worksheet",
            f"/xl/{member}" if index % 2 else member,
        )
    # Split each shared string into two rich text runs, as happens with partially formatted text.
    runs = (
        f"<si><r><t>{escape(s[:3])}</t></r><r><t>{escape(s[3:])}</t></r></si>"
        for s in strings
    )
    members |= {
        "_rels/.rels": _relationships_xml(
            {"book": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
        "xl/workbook.xml": _root_xml(
            "workbook", f"<sheets>{''.join(sheet_tags)}</sheets>"
        ),
        "xl/sharedStrings.xml": _root_xml("sst", "".join(runs)),
    }
    return make_zip(members)


def make_zip(members: Mapping[str, str | bytes]) -> bytes:
    """Build an in-memory zip archive from the given members."""
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def read_workbook_reference(
    content: bytes | None, header_map: Sequence[Mapping]
) -> list[dict]:
    """Parse the rows of a simple workbook with regexes. Return an empty list if it is invalid."""
    try:
        sheets = _cells_by_sheet(ZipFile(io.BytesIO(content or b"")))
        return [
            row
            for name in {entry["sheet_name"] for entry in header_map}
            for row in _typed_rows(
                sheets[name], [e for e in header_map if e["sheet_name"] == name]
            )
        ]
    except (BadZipFile, KeyError, ValueError):
        return []


def _cells_by_sheet(archive: ZipFile) -> dict[str, dict[int, dict[str, str | float]]]:
    xml = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(markup: str) -> str:
        return unescape(re.sub("<.*?>", "", markup))

    strings = re.findall("(?s)<si>(.*?)</si>", xml.get("xl/sharedStrings.xml", ""))
    targets = dict(
        re.findall('Id="(.*?)".*?Target="(.*?)"', xml["xl/_rels/workbook.xml.rels"])
    )
    sheets = {}
    for name, rel_id in re.findall(
        '<sheet name="(.*?)".*?r:id="(.*?)"', xml["xl/workbook.xml"]
    ):
        rows = sheets[unescape(name)] = {}
        cells = re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"(.*?)>(.*?)</c>', xml[f"xl/{targets[rel_id]}"]
        )
        for col, row_no, attributes, body in cells:
            value = extract_text(
                strings[int(extract_text(body))] if 't="s"' in attributes else body
            )
            row = rows.setdefault(int(row_no), {})
            row[col] = value if "t=" in attributes else float(value)
    return sheets


def _typed_rows(cells: dict[int, dict], entries: Sequence[Mapping]) -> list[dict]:
    source = entries[0]["source_name"]
    names = {e["raw_header"]: e["short_name"] for e in entries}
    columns = {}
    for col, header in cells.pop(1).items():
        name = names.get(str(header).strip() if source == "weather" else header)
        columns.setdefault(name, col)
    columns.pop(None, None)
    ts_col, rows = columns.pop("ts"), []
    for row_no, row in cells.items():
        ts = row.get(ts_col)
        if isinstance(ts, str):
            ts = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
        elif ts is not None:
            ts = datetime(1899, 12, 30) + timedelta(seconds=round(ts * 86_400))
        values = {
            name: row[col]
            for name, col in columns.items()
            if isinstance(row.get(col), float)
        }
        if source == "plaus":
            values = {
                name: int(value) for name, value in values.items() if value.is_integer()
            }
        rows.append({"source_name": source, "row_no": row_no, "ts": ts, **values})
    return rows


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _root_xml(tag: str, content: str) -> str:
    return f'<{tag} xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{content}</{tag}>'


def _relationships_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{elements}</Relationships>'
