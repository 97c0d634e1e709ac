"""Workbooks and text sheets are ingested exactly, and invalid input is reported or quarantined."""

from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.plans import ingest
from meterflow.sources import xlsx
from meterflow.sources.outputs import Output
from meterflow.sources.schemas import SOURCES
from meterflow.sources.sheets import BadTimestampError
from tests.support.compare import assert_same_rows, column, run_sql
from tests.support.fleet import write_workbooks
from tests.support.xlsx import (
    SHEETS,
    ErrorCell,
    make_zip,
    make_sheets,
    long_header,
    read_workbook_reference,
    make_workbook,
)

NOON = datetime(2025, 3, 30, 12)
VALID_SHEETS = make_sheets(
    target=[[NOON, 0.1, 0.2, 0.3]], weather=[["2025-03-30 02:30:00", -4.5]]
)


def make_workbook_with_sheets(**sheets):
    return make_workbook(
        VALID_SHEETS | {SHEETS[source]: rows for source, rows in sheets.items()}
    )


def make_workbook_with_time_cell(cell):
    return make_workbook_with_sheets(pv=[["Timestamp"], [NOON], [cell]])


# File contents with the expected (status, row count, missing column count). The corrupt files
# are synthetic.
DELIVERIES = [
    (make_workbook(VALID_SHEETS), ("ok", 2, 0)),
    (
        make_workbook({"Notes": [["x"], ["y"]], **VALID_SHEETS}, inline_strings=True),
        ("ok", 2, 0),
    ),
    (make_workbook(make_sheets()), ("ok", 0, 0)),
    (
        make_workbook_with_sheets(
            weather=[[" Timestamp\t", long_header("temp_d2").upper()]]
        ),
        ("ok", 1, 4),
    ),
    (
        make_workbook_with_sheets(pv=[["Timestamp", "Timestamp"], [None, "junk"], []]),
        ("ok", 3, 2),
    ),
    (None, ("unreadable", None, None)),
    (b"", ("unreadable", None, None)),
    (make_workbook(VALID_SHEETS)[:-40], ("unreadable", None, None)),
    (make_zip({"readme.txt": "no workbook"}), ("unreadable", None, None)),
    (
        make_workbook({name.lower(): rows for name, rows in VALID_SHEETS.items()}),
        ("missing_sheet", None, None),
    ),
    (make_workbook({SHEETS["target"]: [["no time"]]}), ("missing_sheet", None, None)),
    (
        make_workbook_with_sheets(pv=[[" Timestamp"], ["junk"]]),
        ("missing_timestamp", None, None),
    ),
    (
        make_workbook_with_sheets(pv=[[], ["Timestamp"]]),
        ("missing_timestamp", None, None),
    ),
    (make_workbook_with_sheets(pv=[]), ("missing_timestamp", None, None)),
    (
        make_workbook_with_time_cell("2025-02-30 00:00:00"),
        ("bad_timestamp", None, None),
    ),
    (make_workbook_with_time_cell("2025-02-03"), ("bad_timestamp", None, None)),
    (make_workbook_with_time_cell(ErrorCell("#REF!")), ("bad_timestamp", None, None)),
    (make_workbook_with_time_cell(1e15), ("bad_timestamp", None, None)),
]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    files = [{"file_bytes": content} for content, _ in DELIVERIES]
    return write_workbooks(tmp_path_factory.mktemp("deliveries"), files)


def test_validation_assigns_first_matching_status(spark, deliveries, tmp_path):
    status_df = ingest.workbook_validation(spark, deliveries, tmp_path).orderBy(
        "workbook_id"
    )
    assert [tuple(row)[2:] for row in status_df.collect()] == [
        expected for _, expected in DELIVERIES
    ]

    report = (
        Output(spark, tmp_path)
        .read("validation_report")
        .orderBy("workbook_id")
        .collect()
    )
    assert sorted(map(tuple, report[4].missing_columns)) == [
        ("Solar", "pv_d2"),
        ("Solar", "pv_d3"),
    ]
    assert set(report[10].missing_sheets) == set(SHEETS.values()) - {"Load"}
    assert tuple(report[14].first_bad_time) == ("Solar", 3)


def test_ingest_quarantines_rejected_workbooks_and_is_idempotent(
    spark, deliveries, tmp_path
):
    for _ in range(2):
        loaded_df = ingest.workbook_ingest(spark, deliveries, tmp_path)
    assert column(loaded_df, "workbook_id") == [0, 0, 1, 1, 3, 4, 4, 4]
    output = Output(spark, tmp_path)
    reasons = column(output.read("rejected_workbooks"), "reason", "workbook_id")
    assert reasons == [status for _, (status, *_) in DELIVERIES if status != "ok"]
    for source in SOURCES:
        assert output.read(source.table).dtypes[6:] == list(source.values.items())


def test_cells_are_cast_using_leftmost_matching_header(spark, tmp_path):
    d2 = long_header("plaus_d2_15m")
    d3 = long_header("plaus_d3_15m")
    empty_cells = [None] * 30
    content = make_workbook_with_sheets(
        plaus=[
            [d2, 7, *empty_cells, "Timestamp", d2, d3],
            [-1, 9, *empty_cells, 45_658.010416666, 5, 1.0],
            [],
            [1.5, 9, *empty_cells, 45_658.99999999, 5, 2**31],
            ["1", 9, *empty_cells, None, 5, ErrorCell("#N/A")],
        ]
    )
    loaded_df = ingest.workbook_ingest(
        spark, write_workbooks(tmp_path, [{"file_bytes": content}])
    )
    labels_df = loaded_df.filter("source_name = 'plaus'").orderBy("row_no")
    rows = labels_df.select("row_no", "ts", "plaus_d2_15m", "plaus_d3_15m").collect()
    assert list(map(tuple, rows)) == [
        (2, datetime(2025, 1, 1, 0, 15), -1, 1),
        (4, datetime(2025, 1, 2), None, None),
        (5, None, None, None),
    ]


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no workbooks table at .*nowhere"):
        ingest.workbook_to_dataset(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="no workbooks folder at .*nowhere"):
        ingest.workbook_to_dataset(
            spark, str(tmp_path), inbox=str(tmp_path / "nowhere")
        )


def test_supplied_workbooks_match_reference_reader(spark, supplied_tables):
    data_dir = supplied_tables("sf0.01")
    header_map = run_sql(data_dir, "FROM header_map").to_pylist()
    expected = [
        {**workbook, **row}
        for workbook in run_sql(data_dir, "FROM workbooks").to_pylist()
        for row in read_workbook_reference(workbook["file_bytes"], header_map)
    ]
    actual = ingest.workbook_ingest(spark, data_dir).toArrow()
    assert len(expected) > 0
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 10_000), st.integers(0, 255)), min_size=1, max_size=4
    )
)
def test_corruption_is_reported_without_failing_task(edits):
    # Simulate corruption by overwriting arbitrary bytes.
    content = bytearray(make_workbook(VALID_SHEETS))
    for offset, byte in edits:
        content[offset % len(content)] = byte
    rows = list(xlsx.iter_workbook_rows(1, bytes(content), frozenset(SHEETS.values())))
    assert all(error is None for *_, error in rows[:-1])


def test_every_text_row_is_loaded_or_quarantined(spark, fleet, tmp_path):
    loaded_df = ingest.sheet_rows_load(spark, fleet, tmp_path).select(
        "sheet_id", "row_no"
    )
    quarantined_df = Output(spark, tmp_path).read("quarantined_rows")
    expected = run_sql(
        fleet, "SELECT DISTINCT sheet_id, row_no FROM sheet_rows WHERE row_no > 1"
    )
    assert_same_rows(
        loaded_df.union(quarantined_df.select(loaded_df.columns)), expected
    )
    assert set(column(quarantined_df, "reason")) == {
        "no_header_row",
        "unknown_sheet",
        "no_time_header",
        "missing_timestamp",
        "bad_timestamp",
    }


def test_strict_parsing_reports_first_invalid_cell(spark, fleet):
    with pytest.raises(BadTimestampError, match="Sheet 0, row 5: '2025-02-29'"):
        ingest.parse_timestamps(spark, fleet, strict=True)
