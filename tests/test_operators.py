"""Unit tests for individual operators, using small inputs that can be verified by hand."""

import math
from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from meterflow.operators import (
    alignment,
    cases,
    detectors,
    features,
    profiling,
    validation,
)
from meterflow.operators.datasets import SourceKeys, prepare_dataset
from meterflow.operators.groups import Groups
from meterflow.operators.rolling import rolling_stats
from meterflow.operators.timeline import build_timeline
from meterflow.sources.tables import read_sources
from tests.support.compare import column
from tests.support.fleet import STEP, write_tables

MONDAY = datetime(2025, 1, 6)


def timestamp_at(minutes: float) -> datetime:
    return MONDAY + timedelta(minutes=minutes)


def series(spark, values, dtype="double"):
    rows = [(1, index, value) for index, value in enumerate(values)]
    return build_timeline(
        spark.createDataFrame(rows, f"key int, i int, v {dtype}"), ["key"], ["i"]
    )


def run_regrid(spark, readings, year=None):
    df = spark.createDataFrame(
        [(1, *r) for r in readings], "key int, ts timestamp_ntz, v double"
    )
    return alignment.regrid(df, ["key"], ["v"], year)


class TestRegrid:
    def test_averages_duplicate_timestamps_and_ends_at_last_reading(self, spark):
        grid_df = run_regrid(
            spark,
            [
                (timestamp_at(0), 1.0),
                (timestamp_at(0), 3.0),
                (timestamp_at(60), 5.0),
                (None, 9.0),
            ],
        )
        assert column(grid_df, "v", "ts") == [2, 2, 2, 2, 5]

    def test_forward_fills_nulls_and_does_not_backfill_first_interval(self, spark):
        grid_df = run_regrid(
            spark,
            [(timestamp_at(7), 1.0), (timestamp_at(30), None), (timestamp_at(65), 3.0)],
        )
        assert column(grid_df, "v", "ts") == [None, 1, None, None, None]
        assert column(grid_df, "source_ts", "ts") == [
            None,
            timestamp_at(7),
            timestamp_at(30),
            timestamp_at(30),
            timestamp_at(30),
        ]

    def test_forward_fills_full_year_from_much_earlier_reading(self, spark):
        grid_df = run_regrid(
            spark, [(datetime(1900, 1, 1), 4.0), (datetime(9000, 1, 1), 5.0)], 2025
        )
        stats = grid_df.agg(
            count("*"), count_distinct("ts"), F.max("v"), F.max("ts")
        ).first()
        assert tuple(stats) == (35_040, 35_040, 4.0, datetime(2025, 12, 31, 23, 45))


class TestPrepare:
    @pytest.fixture
    def sources(self, spark, tmp_path):
        row = {"series_id": 1, "area_id": 1, "ts": timestamp_at(13 * 60 + 15)}
        reading = {**row, "consumption_d2": 0.25, "consumption_d3": 1.0}
        return read_sources(
            spark,
            write_tables(
                tmp_path,
                {
                    "consumption": [{**reading, "reading_id": i} for i in (1, 2)],
                    "plausibility": [{**row, "check_id": i} for i in (1, 2)],
                    "meter_inputs": [{**row, "input_id": i} for i in (1, 2)],
                    "pv_generation": [{**row, "area_id": 2, "pv_d2": 7.0}],
                    "weather": [],
                },
            ),
        )

    def test_duplicate_timestamps_fan_out_in_joins(self, sources):
        rows = prepare_dataset(sources).orderBy("position").collect()
        ids = [(row.reading_id, row.check_id, row.input_id) for row in rows]
        assert ids == [(a, b, c) for a in (1, 2) for b in (1, 2) for c in (1, 2)]
        derived = {(r.delta_d3_d2, r.hour, r.dayofweek, r.month, r.pv_d2) for r in rows}
        assert derived == {(0.75, 13, 0, 1, None)}

    def test_empty_keys_produce_single_series_with_shared_weather(self, sources):
        df = prepare_dataset(sources, keys=SourceKeys(series=(), area=()))
        assert [(r.position, r.pv_d2) for r in df.orderBy("position").collect()] == [
            (position, 7.0) for position in range(8)
        ]


class TestHistory:
    def test_windows_are_row_based_and_rolling_mean_ignores_nulls(self, spark):
        timeline = series(spark, [1.0, None, 3.0, 5.0, 7.0])
        df = features.add_history_features(timeline, ["v"], lags=[2], widths=[4]).rows
        assert column(df, "v_lag2", "i") == [None, None, 1, None, 3]
        assert column(df, "v_roll4", "i") == [1, 1, 2, 3, 5]

    def test_rejects_negative_lag(self, spark):
        with pytest.raises(ValueError, match="at least 1"):
            features.add_history_features(series(spark, [1.0]), ["v"], lags=[-1])


class TestZScore:
    def test_is_null_until_96th_row(self, spark):
        df = detectors.flag_zscore(series(spark, [0.0] * 95 + [1.0]), "v").rows
        assert column(df, "z", "i") == [None] * 95 + [pytest.approx(95 / math.sqrt(96))]
        assert column(df, "anomaly_z", "i") == [None] * 95 + [True]

    def test_constant_window_has_exactly_zero_stddev_after_spike(self, spark):
        df = detectors.flag_zscore(series(spark, [1e9] + [0.1] * 100), "v").rows
        post_spike_rows = df.where("i > 95").collect()
        stats = {
            (row.res_mean, row.res_std, row.z, row.anomaly_z) for row in post_spike_rows
        }
        assert stats == {(0.1, 0.0, None, None)}

    @pytest.mark.parametrize(
        ("window", "include_current"), [(2, True), (13, False), (96, True)]
    )
    def test_rolling_stats_match_numpy(
        self, spark, both_routes, window, include_current
    ):
        values = 1000 + np.random.default_rng(window).normal(size=260)
        values[120] = np.nan
        padded = np.r_[np.full(window - include_current, np.nan), values]
        frames = np.lib.stride_tricks.sliding_window_view(padded, window)[: len(values)]
        timeline = series(
            spark, [None if np.isnan(value) else float(value) for value in values]
        )
        df = rolling_stats(timeline, "v", window, include_current).rows.orderBy("i")
        actual = pd.DataFrame(df.select("res_mean", "res_std").collect(), dtype=float)
        np.testing.assert_allclose(actual[0], frames.mean(axis=1), rtol=1e-13)
        np.testing.assert_allclose(actual[1], frames.std(axis=1, ddof=1), rtol=1e-11)


class TestRuns:
    FLAGS = [
        {"T": True, "F": False, "-": None}[c]
        for c in "TFTT-TFTTTFF" + "T" * 14 + "-TTTT"
    ]

    def lengths(self):
        runs = [list(run) for _, run in groupby(self.FLAGS, bool)]
        return [len(run) if flag else 0 for run in runs for flag in run]

    @pytest.mark.parametrize("min_run", [1, 2, 4, 7])
    def test_drops_short_runs(self, spark, both_routes, min_run):
        flags = series(spark, self.FLAGS, "boolean")
        first_pass = detectors.drop_short_runs(flags, {"once": col("v")}, min_run)
        df = detectors.drop_short_runs(first_pass, {"twice": col("once")}, min_run).rows
        actual = [(row.once, row.twice) for row in df.orderBy("i").collect()]
        assert actual == [(length >= min_run,) * 2 for length in self.lengths()]

    def test_computes_run_lengths_across_blocks(self, spark, both_routes):
        df = detectors.add_run_lengths(
            series(spark, self.FLAGS, "boolean"), col("v")
        ).rows
        assert column(df, "run_length", "i") == self.lengths()


def test_threshold_flags_only_strictly_greater_values(spark):
    df = series(spark, [11.125, 11.2, None]).rows
    flagged_df = df.withColumn("flag", detectors.threshold_flag(col("v"), 11.125))
    assert column(flagged_df, "flag", "i") == [0, 1, 0]


class TestClassReport:
    def lines(self, spark, *cells):
        counts_df = spark.createDataFrame([cells], "tn long, fp long, fn long, tp long")
        return {
            row.line_name: row
            for row in validation.class_report(counts_df, []).collect()
        }

    @pytest.mark.parametrize(
        ("cells", "scores"),
        [
            ((3925, 52, 1753, 112), (0.683, 0.060, 0.691)),
            ((3945, 32, 1031, 834), (0.963, 0.447, 0.818)),
        ],
    )
    def test_computes_metrics_from_confusion_matrix(self, spark, cells, scores):
        row = self.lines(spark, *cells)["implausible"]
        assert (row.precision, row.recall, row.accuracy) == pytest.approx(
            scores, abs=5e-4
        )

    def test_excludes_absent_class_from_averages(self, spark):
        report = self.lines(spark, 5, 0, 0, 0)
        assert set(report) == {"plausible", "macro avg", "weighted avg"}
        assert report["macro avg"].f1 == 1

    def test_predicted_class_without_support_has_zero_recall(self, spark):
        report = self.lines(spark, 3, 1, 0, 0)
        assert (report["implausible"].recall, report["implausible"].support) == (0, 0)
        assert report["macro avg"].recall == 0.375

    def test_zero_counts_produce_empty_report(self, spark):
        assert self.lines(spark, 0, 0, 0, 0) == {}


class TestProfiles:
    def test_zero_percentage_includes_nulls_in_denominator(self, spark):
        counts_df = profiling.value_counts(
            series(spark, [0.0, -0.0, None, 1.0]).rows, [], ["v"]
        )
        assert (counts_df.first().n_zero, counts_df.first().zero_pct) == (2, 50)

    @pytest.mark.parametrize(
        ("values", "bins"),
        [
            ([0.0, 1.0, 2.0], [(0, 1, 1), (1, 2, 2)]),
            ([3.0, None], [(2.5, 3, 0), (3, 3.5, 1)]),
        ],
    )
    def test_histogram_closes_last_bin_and_widens_constant_range(
        self, spark, values, bins
    ):
        bins_df = profiling.equal_width_bins(
            series(spark, values).rows, [], ["v"], n_bins=2
        )
        assert (
            sorted(map(tuple, bins_df.select("bin_lo", "bin_hi", "n_values").collect()))
            == bins
        )


def test_time_window_bounds_are_inclusive(spark):
    grid = [(1, MONDAY + index * STEP, 1.0) for index in range(400)]
    df = spark.createDataFrame(grid, "key int, ts timestamp_ntz, abs_error double")
    anchors_df = df.where(col("ts").cast("date") == "2025-01-07").select(
        "key", col("ts").alias("center_ts")
    )
    sizes_df = (
        cases.join_time_window(df, anchors_df, ["key"], hours=12)
        .groupBy("center_ts")
        .count()
    )
    assert column(sizes_df, "count") == [97] * 96
    assert cases.get_initial_window(Groups.of(df, ["key"]), hours=48).count() == 193
