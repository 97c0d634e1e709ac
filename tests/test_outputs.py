"""Tests for input validation and output table consistency across reruns and failures."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from meterflow.plans.detection import (
    consensus_anomalies,
    iqr_fence,
    unsettled_fence_flags,
)
from meterflow.settings import DetectorSettings
from meterflow.sources import files
from meterflow.sources.outputs import Output, fingerprint
from meterflow.sources.scratch import materialize, scratch_scope
from meterflow.sources.tables import MissingColumnsError, read_table
from meterflow.streaming.runner import TriggerSettings, read_table_stream
from tests.support.compare import assert_same_rows, column, expected_result


@pytest.fixture
def days(spark):
    def make_df(*day_values):
        rows = [(datetime(2025, 1, day, 12), value) for day, value in day_values]
        return spark.createDataFrame(rows, "ts timestamp_ntz, v int")

    return make_df


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, tmp_path / "results")


def test_rerun_overwrites_all_date_partitions(output, days):
    output.save("t", days((1, 1), (2, 2)), by_date=True)
    assert column(output.read("t", [date(2025, 1, 2), date(2025, 1, 9)]), "v") == [2]
    output.save("t", days((3, 3)), by_date=True)
    assert column(output.read("t"), "v") == [3]
    assert output.save("t", days(), by_date=True).dtypes == days().dtypes


def test_plain_parquet_reader_sees_no_stale_or_duplicate_rows(spark, output, days):
    def read_values(name, condition="true"):
        values = column(spark.read.parquet(output.path(name)).filter(condition), "v")
        assert (
            condition != "true"
            or sorted(pq.read_table(output.path(name))["v"].to_pylist()) == values
        )
        return values

    for df in (days((1, 7), (5, 7)), days((1, 1), (2, 2))):
        output.save("whole", df)
        output.save("dated", df, by_date=True)
    assert read_values("whole") == read_values("dated") == [1, 2]
    output.table("whole").append(days((3, 3)))
    output.table("dated").upsert(days((2, 20), (3, 30)), ["ts"])
    assert (read_values("whole"), read_values("dated")) == ([1, 2, 3], [1, 20, 30])
    assert read_values("dated", "reading_date = '2025-01-02'") == [20]


@pytest.mark.parametrize("moves", [0, 1, 2, 3])
def test_write_interrupted_during_file_moves_is_recovered(
    output, days, monkeypatch, moves
):
    output.save("t", days((1, 1), (2, 2), (3, 3)), by_date=True)
    original_move_all = files.move_all
    move_counter = count()

    def failing_move_all(spark, names, source, target):
        for name in names:
            if next(move_counter) == moves:
                raise RuntimeError("stopped by the test")
            original_move_all(spark, [name], source, target)

    monkeypatch.setattr(files, "move_all", failing_move_all)
    with pytest.raises(RuntimeError, match="by the test"):
        output.table("t").replace_dates(days((1, 10), (2, 20)))
    assert column(output.read("t"), "v") == [3, 10, 20]


def test_commit_metadata_stays_bounded_across_appends(output, days):
    for batch_id in range(6):
        output.table("t").append(days((1, batch_id)).coalesce(1), batch_id)
        assert output.table("t").label == batch_id
    assert len(output.table("t").note["written"]) == 1 and output.read("t").count() == 6


def test_save_does_not_overwrite_unmanaged_files(output, days):
    days((1, 1)).write.parquet(output.path("t"))
    with pytest.raises(FileExistsError, match="no job"):
        output.save("t", days((1, 2)))


def test_upsert_rewrites_only_affected_partitions(output, days):
    table = output.table("t")
    table.upsert(days((1, 1), (2, 2)), ["ts"])
    unaffected_files = table.read([date(2025, 1, 1)]).inputFiles()
    table.upsert(days((2, 20), (3, 30)), ["ts"])
    assert column(output.read("t"), "v") == [1, 20, 30]
    assert output.read("t", [date(2025, 1, 1)]).inputFiles() == unaffected_files


def test_superseded_partitions_are_retained(spark, output, days):
    table = output.table("t")
    table.replace_dates(days((1, 1), (2, 2)))
    assert table.superseded() == []
    table.replace_dates(days((1, 10), (3, 30)))
    (superseded_path,) = table.superseded()
    assert pq.read_table(superseded_path)["v"].to_pylist() == [1]


def test_append_is_idempotent_for_replayed_batches(output, days):
    for batch_id in (0, 0, 1, 1):
        output.table("t").append(days((1, batch_id)), batch_id)
    assert column(output.read("t"), "v") == [0, 1]
    assert output.table("t").history() == [0, 1]


def test_failed_write_leaves_table_unchanged(output, days):
    output.save("t", days((1, 1)))
    failing_df = days((1, 5), (2, 0)).withColumn(
        "v", when(col("v") == 0, raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        output.save("t", failing_df.withColumn("v", col("v").cast("int")))
    assert column(output.read("t"), "v") == [1]
    assert column(output.save("t", days((1, 2))), "v") == [2]


def test_conflicting_concurrent_write_is_rejected(output, days):
    first_writer = output.table("t")
    second_writer = output.table("t")
    first_writer.append(days((1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(days((2, 2)))
    assert column(output.read("t"), "v") == [1]


def test_reading_missing_table_raises(output):
    with pytest.raises(FileNotFoundError, match="absent"):
        output.read("absent")


def test_fingerprint_depends_on_content_and_settings_but_not_row_order(days):
    original = fingerprint(days((1, 1), (2, None)))
    assert fingerprint(days((2, None), (1, 1))) == original
    assert fingerprint(days((1, None), (2, 1))) != original
    assert fingerprint(days((1, 1), (2, None)), "other settings") != original


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, days):
    def get_first_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_file(materialize(days((1, 1)), "outside"))
    with scratch_scope(spark):
        scoped_file = get_first_file(materialize(days((1, 1)), "inside"))
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_file.exists() and not scoped_file.exists()


def test_error_lists_missing_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"area_id": [1], "pv_d2": [1.0]}), tmp_path / "pv_generation.parquet"
    )
    with pytest.raises(
        MissingColumnsError, match="pv_generation .*: ts, pv_d3, received_at"
    ):
        read_table(spark, str(tmp_path), "pv_generation")
    with pytest.raises(MissingColumnsError, match="pv_d3"):
        read_table_stream(spark, str(tmp_path), "pv_generation", TriggerSettings())


def test_consensus_job_accepts_custom_estimate_and_settings_and_saves_alerts(
    spark, fleet, tmp_path, output
):
    readings = pq.read_table(f"{fleet}/consumption.parquet")
    custom_readings = readings.append_column("own_estimate", readings["consumption_d3"])
    pq.write_table(custom_readings, tmp_path / "consumption.parquet")
    flagged_df = consensus_anomalies(
        spark, str(tmp_path), output.folder, estimate="own_estimate"
    )
    assert_same_rows(flagged_df, expected_result(fleet, "consensus_anomalies"))
    assert_same_rows(output.read("alerts"), flagged_df.filter("anomaly_both"))

    n_rows = flagged_df.count()
    n_alerts = output.read("alerts").count()
    sensitive_settings = DetectorSettings(window=24, z_limit=2, min_run=1)
    consensus_anomalies(spark, fleet, output.folder, detector=sensitive_settings)
    assert output.read("alerts").count() > n_alerts > 0
    assert output.read("flagged_rows").count() == n_rows


def test_unsettled_readings_are_checked_against_saved_fence(spark, fleet, output):
    saved_df = iqr_fence(spark, fleet, output.folder, multiplier=40).select(
        "series_id", "threshold"
    )
    applied_df = (
        unsettled_fence_flags(spark, fleet, output.folder)
        .select(saved_df.columns)
        .dropna()
    )
    assert set() < set(applied_df.collect()) <= set(saved_df.collect())
    with pytest.raises(ValueError, match="learned for consumption_d3"):
        unsettled_fence_flags(spark, fleet, output.folder, estimate="consumption_d2")


def test_tables_are_compressed_with_zstd(spark, tmp_path):
    Output(spark, str(tmp_path)).save("numbers", spark.range(100))
    footers = [
        pq.read_metadata(file) for file in (tmp_path / "numbers").glob("*.parquet")
    ]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
