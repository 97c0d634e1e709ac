"""Declared schemas of the input tables, as column names and Spark types."""

from __future__ import annotations

from dataclasses import dataclass

TIME = "timestamp_ntz"


@dataclass(frozen=True)
class Source:
    """One of the five time series that make up a delivery.

    Attributes:
        name: short name used in the header map.
        table: name of the table it is loaded into.
        key: the column that forms the natural key together with ``ts``.
        values: measurement columns and their types.
    """

    name: str
    table: str
    key: str
    values: dict[str, str]


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


TARGET = Source(
    "target",
    "consumption",
    "series_id",
    _columns_of_type("double", "consumption_gt", "consumption_d2", "consumption_d3"),
)
PLAUS = Source(
    "plaus",
    "plausibility",
    "series_id",
    _columns_of_type("int", "plaus_d2_15m", "plaus_d3_15m"),
)
SMART = Source(
    "smart",
    "meter_inputs",
    "series_id",
    _columns_of_type("double", "feedin_d2", "feedin_d3", "measured_d2", "measured_d3"),
)
PV = Source(
    "pv", "pv_generation", "area_id", _columns_of_type("double", "pv_d2", "pv_d3")
)
WEATHER = Source(
    "weather",
    "weather",
    "area_id",
    _columns_of_type("double", "temp_d2", "temp_d3", "rad_d2", "rad_d3"),
)
SOURCES = (TARGET, PLAUS, SMART, PV, WEATHER)

VALUE_COLUMNS = {
    name: dtype for source in SOURCES for name, dtype in source.values.items()
}


def _source_schema(source: Source, *id_columns: str) -> dict[str, str]:
    return {
        **_columns_of_type("bigint", *id_columns),
        "ts": TIME,
        **source.values,
        "received_at": TIME,
    }


TABLES = {
    "consumption": _source_schema(TARGET, "reading_id", "series_id", "area_id"),
    "plausibility": _source_schema(PLAUS, "check_id", "series_id"),
    "meter_inputs": _source_schema(SMART, "input_id", "series_id"),
    "pv_generation": _source_schema(PV, "area_id"),
    "weather": _source_schema(WEATHER, "area_id"),
    "snapshot_feed": {
        "message_id": "bigint",
        "series_id": "bigint",
        "ts": TIME,
        "stage": "string",
        "kwh": "double",
        "sent_at": TIME,
    },
    "workbooks": {
        **_columns_of_type("bigint", "workbook_id", "series_id", "area_id"),
        "file_path": "string",
        "file_bytes": "binary",
        "received_at": TIME,
    },
    "sheet_rows": {
        **_columns_of_type("bigint", "sheet_id", "series_id"),
        "sheet_name": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "header_map": _columns_of_type(
        "string", "sheet_name", "raw_header", "source_name", "short_name"
    ),
    "case_anchors": {
        **_columns_of_type("bigint", "case_id", "series_id"),
        "center_ts": TIME,
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
