"""Parsers for sheets exported as text: one input row per sheet row, with its cells in an array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    transform,
    trim,
    when,
)

from meterflow.functions import text
from meterflow.sources.headers import HeaderMap, get_cell_by_header
from meterflow.sources.schemas import VALUE_COLUMNS
from meterflow.sources.scratch import materialize

# The timestamp header shared by all sheets, and the only sheet whose headers may be padded.
TIME_HEADER = "Timestamp"
PADDED_SHEET = "Inputs_Weather"

_PARSERS = {"double": text.parse_decimal, "int": text.parse_integer}


class BadTimestampError(ValueError):
    """Raised when a timestamp cell can't be parsed."""


def map_headers(sheet_rows_df: DataFrame, header_map: HeaderMap) -> DataFrame:
    """Return one row per header cell with its short name. Unknown headers pass through."""
    sheet = col("sheet_name")
    header = col("raw_header")
    header_cells_df = _header_rows(sheet_rows_df).select(
        "sheet_id", sheet, posexplode("cells").alias("_index", "raw_header")
    )
    short_name = header_map.short_name(sheet, header)
    return header_cells_df.select(
        "sheet_id",
        (col("_index") + 1).alias("col_no"),
        header,
        coalesce(short_name, header_map.cleaned(sheet, header)).alias("column_name"),
        short_name.isNotNull().alias("is_known"),
    )


def parse_time_cells(sheet_rows_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each data row's timestamp and set its ``status`` to ``ok``, ``missing`` or ``bad``.

    If ``strict`` is set, raise ``BadTimestampError`` for the first malformed timestamp.
    """

    def map_timestamp_header(header: Column) -> Column:
        is_padded = col("sheet_name") == PADDED_SHEET
        normalized = when(is_padded, text.strip_whitespace(header)).otherwise(header)
        return when(normalized == TIME_HEADER, "ts")

    layouts_df = _header_rows(sheet_rows_df).select(
        "sheet_id", transform("cells", map_timestamp_header).alias("_layout")
    )
    data_df = _with_parsed_time(sheet_rows_df, layouts_df).filter(
        array_contains("_layout", "ts")
    )
    parsed_df = data_df.select(
        "sheet_id", "row_no", "raw_text", "status", "ts"
    ).distinct()
    if strict and (
        bad_row := parsed_df.filter("status = 'bad'")
        .orderBy("sheet_id", "row_no")
        .first()
    ):
        raise BadTimestampError(
            f"Sheet {bad_row.sheet_id}, row {bad_row.row_no}: {bad_row.raw_text!r} is not a time"
        )
    return parsed_df


def parse_rows(sheet_rows_df: DataFrame, header_map: HeaderMap) -> DataFrame:
    """Parse and deduplicate the data rows, setting a rejection ``reason`` on invalid ones."""
    sheet = col("sheet_name")
    layout = col("_layout")
    layouts_df = _header_rows(sheet_rows_df).select(
        "sheet_id",
        lit(True).alias("_has_header"),
        header_map.source_name(sheet).alias("source_name"),
        header_map.layout(sheet, col("cells")).alias("_layout"),
    )
    reason = (
        when(col("_has_header").isNull(), "no_header_row")
        .when(col("source_name").isNull(), "unknown_sheet")
        .when(coalesce(array_position(layout, "ts"), lit(0)) == 0, "no_time_header")
        .when(col("status") != "ok", concat("status", lit("_timestamp")))
    )
    value_exprs = [
        _PARSERS[dtype](trim(get_cell_by_header(name, layout, col("cells")))).alias(
            name
        )
        for name, dtype in VALUE_COLUMNS.items()
    ]
    id_columns = ["sheet_id", "row_no", "series_id", "source_name"]
    data_df = _with_parsed_time(sheet_rows_df, layouts_df)
    return data_df.select(
        *id_columns, "ts", *value_exprs, "raw_text", reason.alias("reason")
    ).distinct()


def _header_rows(sheet_rows_df: DataFrame) -> DataFrame:
    return sheet_rows_df.filter(col("row_no") == 1).distinct()


def _with_parsed_time(sheet_rows_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Join data rows to their sheet layout and add the raw and parsed timestamp and its status."""
    trimmed = trim("raw_text")
    status = (
        when(col("ts").isNotNull(), "ok")
        .when(trimmed != "", "bad")
        .otherwise("missing")
    )
    return (
        sheet_rows_df.filter(col("row_no") > 1)
        .join(materialize(layouts_df, "layouts"), "sheet_id", "left")
        .withColumn("raw_text", get_cell_by_header("ts", col("_layout"), col("cells")))
        .withColumn("ts", text.parse_timestamp(trimmed))
        .withColumn("status", status)
    )
