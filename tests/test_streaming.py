"""Tests that streaming results are independent of micro-batch size, restarts and failures."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from meterflow import catalog
from meterflow.operators.groups import BLOCK_ROWS_OPTION
from meterflow.sources.outputs import Output
from meterflow.sources.scratch import materialize
from meterflow.streaming.runner import TriggerSettings
from meterflow.streaming.series import stream_persistent_alerts
from meterflow.streaming.upserts import stream_pv_grid, stream_workbook_upsert
from tests.support.compare import assert_same_rows, column, expected_result
from tests.support.faults import stopped_before_publishing
from tests.support.fleet import (
    STEP,
    make_edge_case_fleet,
    write_table,
    write_tables,
    write_workbooks,
)
from tests.support.xlsx import make_sheets, make_workbook

JOBS = catalog.discover_jobs()
ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)
START = datetime(2025, 3, 30)


def split_by_arrival(rows):
    """Split rows into three consecutive batches, with the middle one shorter than any window."""
    return rows[:900], rows[900:910], rows[910:]


def split_interleaved(rows):
    return rows[2::3], rows[1::3], rows[0::3]


def run_with_crash_and_restart(spark, base_dir, job, table, batches, crash_table):
    """Run a job on three batches, crashing on the second and restarting once the third arrives."""
    data_dir = str(base_dir)
    output = Output(spark, base_dir / "output")
    write_table(base_dir, table, batches[0], "first")
    JOBS[job](spark, data_dir, output.folder)
    write_table(base_dir, table, batches[1], "second")
    with stopped_before_publishing(crash_table):
        JOBS[job](spark, data_dir, output.folder)
    write_table(base_dir, table, batches[2], "third")
    assert_same_rows(
        JOBS[job](spark, data_dir, output.folder), expected_result(data_dir, job)
    )
    return output


@pytest.mark.parametrize("name", ["zscore_flags"])
def test_state_persists_across_batches_without_data_loss(
    spark, tmp_path, block_rows, name
):
    block_rows(150 if name == "zscore_flags" else 50_000)
    readings = make_edge_case_fleet()["consumption"]
    batches = split_by_arrival(readings)
    job = f"stream_{name}"
    output = run_with_crash_and_restart(
        spark, tmp_path, job, "consumption", batches, f"{name}_tails"
    )
    quarantined_df = output.read(f"{name}_set_aside")
    seen_ids = column(output.read(name), "reading_id") + column(
        quarantined_df, "reading_id"
    )
    assert sorted(seen_ids) == [row["reading_id"] for row in readings]
    assert set(column(quarantined_df, "reason")) == {"late", "repeated", "timeless"}


@pytest.mark.parametrize(
    ("name", "split"),
    [
        ("zscore_flags", lambda rows: [rows[900:], rows[:900]]),
        ("persistent_alerts", lambda rows: [rows[1::2], rows[::2]]),
    ],
)
def test_out_of_order_files_produce_same_result_in_small_batches(
    spark, tmp_path, name, split
):
    for index, rows in enumerate(split(make_edge_case_fleet()["consumption"])):
        write_table(tmp_path, "consumption", rows, str(index))
    job = f"stream_{name}"
    output = Output(spark, tmp_path / "output")
    with stopped_before_publishing(f"{name}_tails", after=1):
        JOBS[job](spark, str(tmp_path), output.folder, ONE_FILE_PER_BATCH)
    assert_same_rows(
        JOBS[job](spark, str(tmp_path), output.folder),
        expected_result(str(tmp_path), job),
    )
    assert output.table(name).history() == [[0, 0], [0, 1]]


def test_batch_rewrites_only_affected_state_and_quarantines_out_of_order_ids(
    spark, tmp_path
):
    output = Output(spark, tmp_path / "output")

    def ingest_batch(*readings):
        rows = [
            {"reading_id": reading_id, "series_id": key, "ts": START + step * STEP}
            for reading_id, key, step in readings
        ]
        write_table(tmp_path, "consumption", rows, str(readings[0][0]))
        JOBS["stream_lag_features"](spark, str(tmp_path), output.folder)
        return set(output.read("lag_features_tails").inputFiles())

    old_files = ingest_batch(*((10 + key, key, 0) for key in range(8)))
    new_files = ingest_batch((5, 3, 9), (20, 3, 1))
    assert (
        len(old_files) > 4
        and len(old_files - new_files) == len(new_files - old_files) == 1
    )
    quarantined_df = output.read("lag_features_set_aside").select(
        "reading_id", "reason"
    )
    assert quarantined_df.collect() == [(5, "out_of_order")]


def test_join_on_skewed_timestamp_is_distributed_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BLOCK_ROWS_OPTION, "500")
    rows = [
        {
            "reading_id": n,
            "check_id": n,
            "series_id": 1,
            "ts": START,
            "plaus_d2_15m": -1,
        }
        for n in range(200)
    ]
    data_dir = write_tables(tmp_path, {"consumption": rows, "plausibility": rows})
    joined_df = JOBS["stream_alert_validation"](session, data_dir)
    assert_same_rows(joined_df, expected_result(data_dir, "stream_alert_validation"))
    assert (
        max(column(joined_df.groupBy(input_file_name()).count(), "count"))
        < 0.4 * 200**2
    )


def test_daily_quality_counts_late_rows_once(spark, tmp_path):
    batches = split_interleaved(make_edge_case_fleet()["consumption"])
    job = "stream_daily_quality"
    run_with_crash_and_restart(
        spark, tmp_path, job, "consumption", batches, "daily_quality"
    )


def test_pv_grid_is_updated_by_late_and_duplicate_readings(spark, tmp_path):
    batches = split_interleaved(make_edge_case_fleet()["pv_generation"])
    run_with_crash_and_restart(
        spark, tmp_path, "stream_pv_grid", "pv_generation", batches, "pv_grid"
    )


def test_messages_are_assembled_or_quarantined_exactly_once(spark, tmp_path):
    messages = make_edge_case_fleet()["snapshot_feed"]
    batches = split_interleaved(messages)
    job = "stream_snapshot_assembly"
    output = run_with_crash_and_restart(
        spark, tmp_path, job, "snapshot_feed", batches, "snapshots"
    )
    reasons = column(output.read("invalid_messages"), "reason")
    n_assembled = sum(column(output.read("snapshots"), "n_messages"))
    assert n_assembled + len(reasons) == len(
        {message["message_id"] for message in messages}
    )
    assert set(reasons) == {
        "missing_series",
        "missing_timestamp",
        "unknown_stage",
        "missing_value",
    }


def test_unmatched_readings_and_labels_are_buffered_across_restarts(spark, tmp_path):
    tables = make_edge_case_fleet()
    job = "stream_alert_validation"
    readings, labels = (
        split_by_arrival(tables[t]) for t in ("consumption", "plausibility")
    )
    for batch_index in range(3):
        write_table(tmp_path, "consumption", readings[batch_index], str(batch_index))
        write_table(tmp_path, "plausibility", labels[2 - batch_index], str(batch_index))
        if batch_index == 2:
            with stopped_before_publishing("arrivals"):
                JOBS[job](spark, str(tmp_path), tmp_path / "output")
        joined_df = JOBS[job](spark, str(tmp_path), tmp_path / "output")
    assert_same_rows(joined_df, expected_result(str(tmp_path), job))


def test_flag_stays_pending_until_later_batch_confirms_it(spark, tmp_path):
    def ingest_batch(*readings):
        rows = [
            {"reading_id": reading_id, "series_id": 1, "ts": START + step * STEP}
            | {"consumption_d2": d2, "consumption_d3": 0.0}
            for reading_id, step, d2 in readings
        ]
        write_table(tmp_path, "consumption", rows, str(readings[0][0]))
        alerts_df = stream_persistent_alerts(spark, str(tmp_path), tmp_path / "output")
        assert_same_rows(
            alerts_df, expected_result(str(tmp_path), "stream_persistent_alerts")
        )
        return column(alerts_df, "reading_id")

    (tmp_path / "consumption.parquet").mkdir()
    assert stream_persistent_alerts(spark, str(tmp_path), tmp_path / "output").isEmpty()
    assert ingest_batch((1, 1, 1.0), (2, 2, None), (3, 3, 1.0)) == []
    assert ingest_batch((4, 0, 0.0), (5, 9, 1.0)) == [3, 5]
    assert ingest_batch((6, 10, 1.0), (7, 11, 0.0), (8, 12, 1.0)) == [3, 5, 6]


def test_pv_reading_rewrites_only_affected_date_partitions(spark, tmp_path):
    def ingest_batch(name, timestamps):
        rows = [{"area_id": 1, "ts": ts, "pv_d2": float(ts.day)} for ts in timestamps]
        write_table(tmp_path, "pv_generation", rows, name)
        grid_df = stream_pv_grid(spark, str(tmp_path), tmp_path / "output")
        assert_same_rows(grid_df, expected_result(str(tmp_path), "stream_pv_grid"))
        return (
            Output(spark, tmp_path / "output")
            .read("pv_grid", [date(2025, 1, 2)])
            .inputFiles()
        )

    files = ingest_batch(
        "first", [datetime(2025, 1, day, 12, 7) for day in range(1, 6)]
    )
    assert ingest_batch("after-a-gap", [datetime(2025, 1, 8)]) == files
    assert (
        ingest_batch(
            "late-and-fresh", [datetime(2025, 1, 1, 12, 3), datetime(2025, 1, 9)]
        )
        == files
    )


def test_upsert_keeps_full_row_from_latest_workbook_regardless_of_file_order(
    spark, tmp_path
):
    def make_record(workbook_id, day, rows):
        content = (
            make_workbook(make_sheets(target=rows)) if rows else b"made up: cut off"
        )
        return {
            "workbook_id": workbook_id,
            "series_id": 1,
            "area_id": 1,
            "file_path": "same.xlsx",
            "file_bytes": content,
            "received_at": datetime(2025, 4, day),
        }

    latest = make_record(2, 9, [[START, 5.0], [START, None, 6.0], [None, 7.0]])
    data_dir = write_workbooks(tmp_path, [latest])
    older = make_record(
        9, 1, [[START, 1.0, 1.0], [START + STEP, 2.0], [START + 2 * STEP, 3.0]]
    )
    write_table(tmp_path, "workbooks", [older, make_record(10, 20, None)], "older")
    tied = make_record(1, 9, [[START, 8.0], [START + STEP, 4.0]])
    write_table(tmp_path, "workbooks", [tied], "tied")
    result_df = stream_workbook_upsert(
        spark, data_dir, tmp_path / "output", ONE_FILE_PER_BATCH
    )
    assert [tuple(row)[2:6] for row in result_df.orderBy("ts").collect()] == [
        (2, 3, None, 6.0),
        (1, 3, 4.0, None),
        (9, 4, 3.0, None),
    ]
    rejected_df = Output(spark, tmp_path / "output").read("rejected_workbooks")
    assert [(row.workbook_id, row.reason) for row in rejected_df.collect()] == [
        (10, "unreadable")
    ]


def test_workbook_files_are_ingested_from_inbox_directory(spark, tmp_path):
    data_dir = write_workbooks(tmp_path, [])
    inbox = tmp_path / "inbox"
    (inbox / "series=5").mkdir(parents=True)
    for name, kwh in [("b.xlsx", 1.0), ("a.xlsx", 2.0)]:
        (inbox / "series=5" / name).write_bytes(
            make_workbook(make_sheets(target=[[START, kwh]]))
        )
        result_df = stream_workbook_upsert(
            spark, data_dir, tmp_path / "output", inbox=str(inbox)
        )
        assert [(row.series_id, row.consumption_gt) for row in result_df.collect()] == [
            (5, kwh)
        ]


def test_large_backlog_is_sorted_in_bounded_partitions(
    spark, tmp_path, block_rows, monkeypatch
):
    readings = [
        {
            "reading_id": n,
            "series_id": n // 10,
            "ts": START + n % 10 * STEP,
            "consumption_d2": float(n % 3),
            "consumption_d3": 0.0,
        }
        for n in range(3_000)
    ]
    write_table(tmp_path, "consumption", readings, "backlog")
    partition_sizes = []

    def materialize_spy(df, purpose):
        materialized_df = materialize(
            df.withColumn("task", spark_partition_id()), purpose
        )
        partition_sizes.extend(column(materialized_df.groupBy("task").count(), "count"))
        return materialized_df.drop("task")

    monkeypatch.setattr("meterflow.streaming.series.materialize", materialize_spy)
    block_rows(20)
    alerts_df = stream_persistent_alerts(spark, str(tmp_path))
    assert_same_rows(
        alerts_df, expected_result(str(tmp_path), "stream_persistent_alerts")
    )
    assert max(partition_sizes) <= 400
