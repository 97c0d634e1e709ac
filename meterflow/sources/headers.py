"""Mapping from raw sheet headers to short column names."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    get,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
    when,
)

from meterflow.functions.text import strip_whitespace
from meterflow.sources.schemas import WEATHER
from meterflow.sources.tables import read_table

MAX_HEADERS = 1_000


class Header(NamedTuple):
    """Mapping of one raw sheet header to its source and short column name."""

    sheet_name: str
    raw_header: str
    source_name: str
    short_name: str


class HeaderMap:
    """Header lookups built as column expressions to avoid a join.

    Headers must match exactly, including case and inner whitespace. Surrounding whitespace is
    stripped only for the weather sheet, the only one known to have padded headers.
    """

    def __init__(self, headers: Iterable[Header]):
        self.headers = sorted(set(headers))
        self.sources = {
            header.sheet_name: header.source_name for header in self.headers
        }
        if not self.headers:
            raise ValueError("The header map is empty")

    @staticmethod
    def of(mapping_df: DataFrame) -> HeaderMap:
        """Build the map from its config table, which must be small enough to collect."""
        rows = mapping_df.select(*Header._fields).take(MAX_HEADERS + 1)
        if len(rows) > MAX_HEADERS:
            raise ValueError(f"A header map may have {MAX_HEADERS} rows at most")
        return HeaderMap(Header(*row) for row in rows)

    @staticmethod
    def read(spark: SparkSession, data_dir: str) -> HeaderMap:
        """Load the ``header_map`` table from a data directory."""
        return HeaderMap.of(read_table(spark, data_dir, "header_map"))

    def source_name(self, sheet: Column) -> Column:
        """Return the source name for a sheet, or null if the sheet is unknown."""
        return try_element_at(_literal_map(self.sources), sheet)

    def cleaned(self, sheet: Column, header: Column) -> Column:
        """Normalize a header for lookup."""
        is_padded_sheet = self.source_name(sheet) == WEATHER.name
        return when(is_padded_sheet, strip_whitespace(header)).otherwise(header)

    def short_name(self, sheet: Column, header: Column) -> Column:
        """Return the short column name for a header, or null if the header is unknown."""
        mappings_by_sheet = {
            name: {
                h.raw_header: h.short_name for h in self.headers if h.sheet_name == name
            }
            for name in self.sources
        }
        sheet_mapping = try_element_at(_literal_map(mappings_by_sheet), sheet)
        return try_element_at(sheet_mapping, self.cleaned(sheet, header))

    def layout(self, sheet: Column, header_cells: Column) -> Column:
        """Map a header row to an array of short names, with null for unknown headers."""
        return transform(header_cells, lambda header: self.short_name(sheet, header))


def get_cell_by_header(name: str, layout: Column, cells: Column) -> Column:
    """Return the cell at the first position of ``name`` in ``layout``, or null if absent."""
    return get(cells, (array_position(layout, name) - 1).cast("int"))


def _literal_map(entries: dict) -> Column:
    values = [
        _literal_map(v) if isinstance(v, dict) else lit(v) for v in entries.values()
    ]
    return map_from_arrays(lit(list(entries)), array(*values))
