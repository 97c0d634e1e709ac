"""Synthetic meter fleet test data covering every edge case the table schemas allow."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow.sources.schemas import SOURCES, TABLES
from tests.support.xlsx import HEADERS, SHEETS, make_sheets, long_header

Rows = list[dict]

STEP = timedelta(minutes=15)
NAN = float("nan")
LONG_SERIES = 2**40

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# (series_id, area_id, start timestamp, length). The series span both DST transitions and both
# year boundaries of 2025. Area 4 has no solar or weather readings.
_SERIES = [
    (LONG_SERIES, 1, datetime(2025, 10, 22), 1100),
    (2, 1, datetime(2025, 10, 28), 300),
    (3, 2, datetime(2025, 3, 29, 12), 260),
    (4, 3, datetime(2024, 12, 31, 12), 140),
    (5, 4, datetime(2025, 12, 31, 20), 30),
    (6, 4, datetime(2025, 6, 27), 4),
    (7, 5, datetime(2025, 6, 27), 1),
]


def write_table(
    folder: Path, table: str, rows: Sequence[Mapping], part: str = "part"
) -> None:
    """Write one Parquet part file to a table's folder, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    path = folder / f"{table}.parquet" / f"{part}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write each table with its rows in random order and return the folder path."""
    for table, rows in tables.items():
        write_table(folder, table, Random(0).sample(rows, len(rows)))
    return str(folder)


def write_workbooks(folder: Path, files: Rows) -> str:
    """Write the header map and a ``workbooks`` table with sequential workbook IDs."""
    received_at = datetime(2026, 1, 1)
    defaults = {
        "series_id": 1,
        "area_id": 1,
        "file_path": "x.xlsx",
        "received_at": received_at,
    }
    rows = [
        {"workbook_id": index, **defaults, **file} for index, file in enumerate(files)
    ]
    return write_tables(
        folder, {"workbooks": rows, "header_map": [h._asdict() for h in HEADERS]}
    )


def select_series(tables: Mapping[str, Rows], series_id: int) -> dict[str, Rows]:
    """Filter the five sources to one series and its first area.

    Timestamps are truncated to whole seconds to match workbook precision.
    """
    first_reading = next(
        row for row in tables["consumption"] if row["series_id"] == series_id
    )
    return {
        source.table: [
            {**row, "ts": row["ts"] and row["ts"].replace(microsecond=0)}
            for row in tables[source.table]
            if row[source.key] == first_reading[source.key]
        ]
        for source in SOURCES
    }


def as_sheets(tables: Mapping[str, Rows]) -> dict[str, list]:
    """Convert the five sources to the sheets of one workbook, mapping NaN to an empty cell."""

    def to_cells(row: dict, columns: Sequence[str]) -> list:
        return [
            row[name] if row[name] == row[name] else None for name in ("ts", *columns)
        ]

    return make_sheets(
        **{s.name: [to_cells(r, s.values) for r in tables[s.table]] for s in SOURCES}
    )


def make_edge_case_fleet(seed: int = 1) -> dict[str, Rows]:
    """Generate every input table except ``workbooks``."""
    rng = Random(seed)
    readings = _make_readings(rng)
    return {
        "consumption": _assign_arrival_order(readings, "reading_id", rng),
        "plausibility": _assign_arrival_order(
            _inject_defects(map(_make_verdict, readings), rng), "check_id", rng
        ),
        "meter_inputs": _assign_arrival_order(
            _inject_defects(map(_make_meter_inputs, readings), rng), "input_id", rng
        ),
        "pv_generation": _assign_arrival_order(
            _make_area_rows(["pv_d2", "pv_d3"], rng), None, rng
        ),
        "weather": _assign_arrival_order(
            _make_area_rows(["temp_d2", "temp_d3", "rad_d2", "rad_d3"], rng), None, rng
        ),
        "snapshot_feed": _make_messages(readings, rng),
        "case_anchors": _make_anchors(),
        "sheet_rows": _make_sheet_rows(),
        "header_map": [header._asdict() for header in HEADERS],
    }


def _round_to_binary_fraction(value: float) -> float:
    """Round to a multiple of 2**-20 so that every engine computes the same sums and quartiles."""
    return round(value * 2**20) / 2**20


def _make_readings(rng: Random) -> Rows:
    rows = []
    for series_id, area_id, start, length in _SERIES:
        for index in range(length):
            ground_truth = (
                0.1 + 0.04 * math.sin(index / 96 * 2 * math.pi) + rng.gauss(0, 0.002)
            )
            phase = index % 130
            d2 = ground_truth + rng.gauss(0, 0.001) + 0.9 * (phase in (5, 6, 7, 10, 40))
            d3 = ground_truth + rng.gauss(0, 0.0001)
            rows.append(
                {
                    "series_id": series_id,
                    "area_id": 2 if series_id == 2 and index > 280 else area_id,
                    "ts": start + index * STEP,
                    "consumption_gt": _round_to_binary_fraction(ground_truth),
                    "consumption_d2": (
                        0.0 if 70 <= phase < 85 else _round_to_binary_fraction(d2)
                    ),
                    "consumption_d3": (
                        0.0 if 100 <= phase < 112 else _round_to_binary_fraction(d3)
                    ),
                }
            )
    all_zero = {"consumption_gt": 0.0, "consumption_d2": -0.0, "consumption_d3": 0.0}
    no_ground_truth = {
        "consumption_gt": None,
        "consumption_d2": -0.25,
        "consumption_d3": NAN,
    }
    return [
        *_inject_defects(rows, rng),
        *({**row, "series_id": 8, "area_id": 6, **all_zero} for row in rows[:130]),
        *({**row, "series_id": 9, "area_id": 7, **no_ground_truth} for row in rows[:3]),
        *({**row, "series_id": 10, "ts": None} for row in rows[:2]),
        *({**row, "series_id": 11, "ts": rows[0]["ts"]} for row in rows[:5]),
    ]


def _make_verdict(reading: dict) -> dict:
    def label(snapshot: str) -> int:
        abs_error = abs((reading[snapshot] or 0) - (reading["consumption_gt"] or 0))
        return 0 if math.isnan(abs_error) else -1 if abs_error > 0.002 else 1

    labels = {
        "plaus_d2_15m": label("consumption_d2"),
        "plaus_d3_15m": label("consumption_d3"),
    }
    return {"series_id": reading["series_id"], "ts": reading["ts"], **labels}


def _make_meter_inputs(reading: dict) -> dict:
    row = {"series_id": reading["series_id"], "ts": reading["ts"]}
    for stage in ("d2", "d3"):
        kwh = reading[f"consumption_{stage}"] or 0.0
        row |= {f"feedin_{stage}": kwh / 8, f"measured_{stage}": kwh * 4096}
    return row


def _make_area_rows(value_columns: list[str], rng: Random) -> Rows:
    rows = [
        {
            "area_id": area_id,
            "ts": start + index * STEP + timedelta(minutes=7 * (index < 0)),
        }
        | {
            name: _round_to_binary_fraction(rng.uniform(-5, 30))
            for name in value_columns
        }
        for _, area_id, start, length in _SERIES
        for index in range(-4, length - 8, 4)
        if area_id != 4 and not 40 <= index < 60
    ]
    hot_key_rows = [
        {**rows[9], value_columns[0]: float(i)} for i in range(len(rows) // 2)
    ]
    return _inject_defects(rows + hot_key_rows, rng)


def _inject_defects(rows, rng: Random) -> Rows:
    """Randomly drop or duplicate a few rows, shift their timestamps, or inject nulls and NaNs."""
    dirty_rows = []
    for row in rows:
        value_columns = [
            name for name in row if not name.endswith("_id") and name != "ts"
        ]
        name, draw = rng.choice(value_columns), rng.random()
        if draw < 0.010:
            continue
        if draw < 0.016:
            dirty_rows.append(dict(row))
        elif draw < 0.024 and row[name] is not None:
            dirty_rows.append({**row, name: -row[name]})
        elif draw < 0.028:
            row = {**row, "ts": None}
        elif draw < 0.034 and row["ts"]:
            row = {
                **row,
                "ts": row["ts"] + timedelta(microseconds=rng.choice([1, 420e6])),
            }
        elif draw < 0.040:
            is_double = isinstance(row[name], float)
            row = {**row, name: NAN if is_double and rng.random() < 0.5 else None}
        dirty_rows.append(row)
    return dirty_rows


def _assign_arrival_order(rows: Rows, id_column: str | None, rng: Random) -> Rows:
    """Add ``received_at``, sort by it, and optionally assign IDs. A few rows arrive weeks late."""

    def sample_arrival_time(row: dict) -> datetime:
        delay = timedelta(days=rng.choice([40, 120]) if rng.random() < 0.03 else 3)
        return (row["ts"] or datetime(2025, 5, 1)) + delay

    received_rows = ({**row, "received_at": sample_arrival_time(row)} for row in rows)
    sorted_rows = sorted(received_rows, key=lambda row: row["received_at"])
    if id_column is None:
        return sorted_rows
    return [
        {**row, id_column: 2**33 + 3 * index} for index, row in enumerate(sorted_rows)
    ]


def _make_messages(readings: Rows, rng: Random) -> Rows:
    new_keys = [
        {"series_id": 99, "ts": datetime(2026, 1, 1) + i * STEP} for i in range(5)
    ]
    keys = [*readings[::40], *new_keys, {"series_id": None, "ts": datetime(2025, 1, 1)}]
    messages = [
        {
            "message_id": message_id,
            "series_id": key["series_id"],
            "ts": None if message_id % 50 == 0 else key["ts"],
            "stage": rng.choice(
                ["d2", "d3", "gt"] * 4 + [" GT ", "D3", "\td2", "d4", "", None]
            ),
            "kwh": rng.choice(
                [_round_to_binary_fraction(rng.random())] * 9 + [0.0, NAN, None]
            ),
            "sent_at": datetime(2026, 1, rng.randint(2, 4)),
        }
        for message_id, key in enumerate(rng.choices(keys, k=300))
    ]
    return messages + rng.sample(messages, 30)


def _make_anchors() -> Rows:
    anchors = [
        (LONG_SERIES, datetime(2025, 10, 26, 2, 30)),
        (LONG_SERIES, datetime(2025, 10, 26, 2, 30)),
        (LONG_SERIES, datetime(2025, 10, 21, 12)),
        (3, datetime(2025, 3, 30, 2, 7)),
        (3, datetime(2020, 1, 1)),
        (9, datetime(2025, 10, 22)),
        (11, datetime(2025, 10, 22)),
        (None, datetime(2025, 3, 30)),
        (3, None),
    ]
    return [
        {"case_id": i, "series_id": s, "center_ts": ts}
        for i, (s, ts) in enumerate(anchors)
    ]


def _make_sheet_rows() -> Rows:
    # The malformed timestamps and numbers are synthetic.
    timestamps = [
        "2025-03-30 02:30:00",
        "2025-10-26T02:15",
        " 2024-02-29 ",
        "2025-02-29",
        "2025-01-01 24:00",
        "2025-01-01 10:00:60",
        "2025-01-01T10:00:00+01:00",
        "01.02.2025 10:00",
        "2025-1-1",
        "",
        " ",
        None,
        "2025-01-01 10:00\n",
        "\t2025-01-01",
        *["2025-05-05 05:05"] * 9,
    ]
    numbers = [
        "1",
        " -1 ",
        "+0",
        "1.0",
        ".5",
        "5.",
        "1e-3",
        "1e999",
        "0,5",
        "NaN",
        "2147483648",
        "1d",
        "0x10",
        "Infinity",
        "",
        None,
        "n/a",
    ]
    sheets = [
        (
            SHEETS["target"],
            ["consumption_d2", "ts", "comment", "consumption_d2", "consumption_gt"],
        ),
        (SHEETS["plaus"], ["ts", "plaus_d2_15m", "plaus_d3_15m", "ts"]),
        (SHEETS["weather"], ["ts", "temp_d2", "rad_d3"]),
        (SHEETS["pv"], ["ts", "pv_d2"]),
        (SHEETS["smart"], ["feedin_d2", "pv_d2"]),
        ("load", ["ts", "consumption_d2"]),
        (None, ["ts"]),
    ]
    rows = []
    for sheet_id, (sheet_name, columns) in enumerate(sheets):
        padding = " \t " if sheet_name in (SHEETS["weather"], SHEETS["pv"]) else ""
        header = [padding + long_header(name) + padding for name in columns] + [None]
        data = [
            [
                t if name == "ts" else numbers[(i + 8 * j) % 17]
                for j, name in enumerate(columns)
            ]
            for i, t in enumerate(timestamps)
        ]
        ids = {
            "sheet_id": sheet_id,
            "series_id": 70 + sheet_id,
            "sheet_name": sheet_name,
        }
        for row_no, cells in enumerate([header, *data, data[0][:2], [], None], start=1):
            rows.append({**ids, "row_no": row_no, "cells": cells})
    no_header_rows = [{**row, "sheet_id": 50} for row in rows[1:4]]
    null_header_rows = [
        {**rows[0], "sheet_id": 51, "cells": None},
        {**rows[1], "sheet_id": 51},
    ]
    return rows + rows[::7] + no_header_rows + null_header_rows
