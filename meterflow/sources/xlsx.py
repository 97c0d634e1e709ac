"""Parse .xlsx files into rows of cells on the Spark executors.

This is the only ingestion step that needs Python workers. Cell values are interpreted downstream
with DataFrame operations.
"""

from __future__ import annotations

import io
import math
import posixpath
import zlib
from collections.abc import Collection, Iterator
from itertools import islice
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_CELL_ROWS_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("texts", pa.list_(pa.string())),
        ("numbers", pa.list_(pa.float64())),
        ("damage", pa.string()),
    ]
)
_BATCH_ROWS = 10_000

# Sheet size limits of the .xlsx format.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

# Raised by the zip and XML readers for truncated, corrupt, encrypted or non-xlsx files.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

Cells = tuple[list[str | None], list[float | None]]


def parse_workbooks(workbooks_df: DataFrame, sheet_names: Collection[str]) -> DataFrame:
    """Return one row per non-empty row in the named sheets of each workbook.

    ``texts`` and ``numbers`` hold the cells in column order; a non-empty cell appears in exactly
    one of them, and error cells are treated as text. Row 1 is always emitted for an existing sheet.
    A file that can't be fully read produces a row with the error message in ``damage``.
    """
    selected_sheets = frozenset(sheet_names)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for workbook_id, content in zip(*batch.columns)
            for row in iter_workbook_rows(
                workbook_id.as_py(), content.as_py(), selected_sheets
            )
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=_CELL_ROWS_SCHEMA
            )

    contents_df = workbooks_df.select("workbook_id", "file_bytes")
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if contents_df.rdd.getNumPartitions() < parallelism:
        contents_df = contents_df.repartition(parallelism, "workbook_id")
    return contents_df.mapInArrow(parse_batches, from_arrow_schema(_CELL_ROWS_SCHEMA))


def iter_workbook_rows(
    workbook_id: int, content: bytes | None, sheet_names: frozenset
) -> Iterator[tuple]:
    """Yield the ``parse_workbooks`` output rows for a single file."""
    try:
        with ZipFile(io.BytesIO(content or b"")) as archive:
            sheet_paths, shared_strings = _read_workbook_index(archive)
            for name in sorted(sheet_names & sheet_paths.keys()):
                for row_no, cells in _iter_sheet_rows(
                    archive, sheet_paths[name], shared_strings
                ):
                    yield workbook_id, name, row_no, *cells, None
    except _CORRUPT_FILE_ERRORS as error:
        yield workbook_id, None, None, None, None, f"{type(error).__name__}: {error}"


def _read_workbook_index(archive: ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a map of sheet name to archive path, and the workbook's shared strings."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook_path)
    sheet_paths = {}
    for sheet in ElementTree.fromstring(archive.read(workbook_path)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        sheet_paths[attributes["name"]] = rels[attributes["id"]]
    if "sharedStrings" not in rels:
        return sheet_paths, []
    string_table = ElementTree.fromstring(archive.read(rels["sharedStrings"]))
    return sheet_paths, [_rich_text(item) for item in string_table.iterfind("{*}si")]


def _read_relationships(archive: ZipFile, member: str) -> dict[str, str]:
    """Return an archive member's relationship targets, keyed by both relationship ID and type."""
    directory, name = posixpath.split(member)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(directory, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_sheet_rows(
    archive: ZipFile, member: str, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_no, header = 0, ([], [])
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if not element.tag.endswith("}row"):
                continue
            row_no = int(element.get("r", row_no + 1))
            if not 1 <= row_no <= _MAX_ROWS:
                raise ValueError(f"row {row_no} lies outside a sheet")
            cells = _row_cells(element, shared_strings)
            element.clear()
            if row_no == 1:
                header = cells
            elif cells[0]:
                yield row_no, cells
    yield 1, header


def _row_cells(row: ElementTree.Element, shared_strings: list[str]) -> Cells:
    namespace = row.tag.removesuffix("row")
    values_by_column, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _column_number(cell.get("r")) if cell.get("r") else column + 1
        if (value := _cell_value(cell, namespace, shared_strings)) != "":
            values_by_column[column] = value
    values = [
        values_by_column.get(column + 1)
        for column in range(max(values_by_column, default=0))
    ]
    return (
        [value if isinstance(value, str) else None for value in values],
        [value if isinstance(value, float) else None for value in values],
    )


def _cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | float:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v", "")
    if cell_type == "inlineStr":
        return "".join(_rich_text(item) for item in cell.findall(f"{namespace}is"))
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and math.isfinite(number := float(raw_value)):
        return number
    return raw_value


def _rich_text(item: ElementTree.Element) -> str:
    runs = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as ``AB12``."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"cell {address} lies outside a sheet")
    return number
