"""Jobs that evaluate an estimate against the settled value.

No model is trained. The ``estimate`` is a column of the consumption table, by default D+3.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from meterflow.functions import clock, errors
from meterflow.functions.values import alias_columns
from meterflow.operators import cases, metrics
from meterflow.operators.features import (
    add_history_features,
    estimate_errors,
    snapshot_residuals,
)
from meterflow.operators.groups import Groups
from meterflow.operators.reports import top
from meterflow.operators.splits import held_out
from meterflow.operators.timeline import Timeline
from meterflow.plans.inputs import (
    AREA,
    READING,
    SERIES,
    TIME_ORDER,
    load_readings,
    load_split_series,
    load_timestamped_readings,
)
from meterflow.settings import D2, D3, SETTLED, STUDY_YEAR
from meterflow.sources.outputs import Output

_TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size retains at most about 6,000 values, with a rank error of about 0.15%.
_SKETCH_SIZE = 2_000


def forecast_residuals(
    spark: SparkSession, data_dir: str, estimate: str = D3
) -> DataFrame:
    """Compute each reading's estimation error and its D+2 anomaly signal."""
    columns = {**estimate_errors(estimate), **snapshot_residuals(estimate)}
    return load_readings(spark, data_dir).select(*READING, *alias_columns(columns))


def forecast_metrics(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, estimate: str = D3
) -> DataFrame:
    """Compute MAE, RMSE, R-squared and a guarded MAPE over each series' test period."""
    return metrics.score_estimate(
        _load_test_residuals(spark, data_dir, year, estimate).rows, SERIES, estimate
    )


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Rank a simple model against the raw snapshots per area, with its improvement over D+2.

    The model is the rolling mean of the series' last four D+2 readings.
    """
    smoothed = add_history_features(
        load_split_series(spark, data_dir, year), [D2], lags=(), widths=[4]
    )
    methods = {**metrics.SNAPSHOT_BASELINES, "Model": f"{D2}_roll4"}
    leaderboard_df = metrics.leaderboard(held_out(smoothed).rows, AREA, methods)
    return leaderboard_df.select(
        *AREA, "method", "n_rows", "mae", "rmse", "improvement_pct", "mae_ratio"
    )


def estimate_error_summary(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR
) -> DataFrame:
    """Compare the fleet-wide error distributions of D+2 and D+3 on the same test rows."""
    test_df = _load_test_residuals(spark, data_dir, year, D3).rows
    return metrics.compare_errors(test_df, (), {"d2": D2, "d3": D3}, "d3").drop(
        "mae_d2", "mae_d3"
    )


def residual_tails(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, estimate: str = D3
) -> DataFrame:
    """Compute the bias and exact upper-tail quantiles of each area's test-period errors."""
    test_df = _load_test_residuals(spark, data_dir, year, estimate).rows.select(
        *AREA, SETTLED, "estimate"
    )
    return metrics.error_tails(Groups.of(test_df, AREA).pinned(), "estimate")


def approx_residual_tails(
    spark: SparkSession, data_dir: str, output: str | None = None, estimate: str = D3
) -> DataFrame:
    """Approximate monthly tail quantiles of the absolute D+2 residual per area from daily sketches.

    Writes ``daily_sketches``: one mergeable, bounded-size KLL sketch per area and day. The monthly
    results are computed from that table alone.
    """
    abs_residual = snapshot_residuals(estimate)["abs_residual_d2"]
    readings_df = load_timestamped_readings(spark, data_dir).filter(
        abs_residual.isNotNull()
    )
    daily_df = readings_df.groupBy(*AREA, clock.reading_date()).agg(
        *alias_columns(
            {
                "n_values": count("*"),
                "max_value": F.max(abs_residual),
                "sketch": kll_sketch_agg_double(abs_residual, _SKETCH_SIZE),
            }
        )
    )
    saved_df = Output(spark, output).save("daily_sketches", daily_df)
    monthly_df = saved_df.groupBy(*AREA, clock.month_start("reading_date")).agg(
        *alias_columns(
            {
                "n_values": F.sum("n_values"),
                "max_value": F.max("max_value"),
                "sketch": kll_merge_agg_double("sketch", _SKETCH_SIZE),
            }
        )
    )
    quantile_cols = [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in _TAIL_QUANTILES.items()
    ]
    return monthly_df.select(
        *AREA, "month_start", "n_values", *quantile_cols, "max_value"
    )


def leading_window_errors(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    hours: int = 48,
) -> DataFrame:
    """Return the errors in the first ``hours`` of each series' test period, with the window MAE."""
    window_df = cases.get_initial_window(
        _load_test_residuals(spark, data_dir, year, estimate).unordered(), hours
    )
    return window_df.select(*READING, "signed_error", "abs_error", "window_mae")


def top_errors(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    k: int = 10,
) -> DataFrame:
    """Return each area's ``k`` test-period readings with the largest absolute error."""
    top_df = _top_k_errors(
        _load_test_residuals(spark, data_dir, year, estimate), AREA, "abs_error", k
    )
    return top_df.select(
        *AREA, "rank", *READING, SETTLED, "estimate", "signed_error", "abs_error"
    )


def top_snapshot_residuals(
    spark: SparkSession,
    data_dir: str,
    year: int = STUDY_YEAR,
    estimate: str = D3,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` test-period readings with the largest absolute D+2 residual, fleet-wide."""
    top_df = _top_k_errors(
        _load_test_residuals(spark, data_dir, year, estimate), (), "abs_residual_d2", k
    )
    return top_df.select(
        "rank", *READING, D2, SETTLED, "estimate", "residual_d2", "abs_residual_d2"
    )


def peak_error(
    spark: SparkSession, data_dir: str, year: int = STUDY_YEAR, estimate: str = D3
) -> DataFrame:
    """Find each series' largest absolute test-period error, breaking ties by earliest timestamp."""
    top_df = _top_k_errors(
        _load_test_residuals(spark, data_dir, year, estimate), SERIES, "abs_error", 1
    )
    return top_df.select(*SERIES, "reading_id", "ts", "abs_error")


def worst_error_days(
    spark: SparkSession, data_dir: str, estimate: str = D3, k: int = 10
) -> DataFrame:
    """Find each area's ``k`` highest-MAE days across all years, since large errors cluster."""
    error = errors.error(estimate)
    readings_df = load_timestamped_readings(spark, data_dir).filter(error.isNotNull())
    daily_df = readings_df.groupBy(*AREA, clock.reading_date()).agg(
        *alias_columns(
            {
                "n_rows": count("*"),
                "mae": errors.mae(estimate),
                "bias": avg(error),
                "max_error": F.max(F.abs(error)),
            }
        )
    )
    top_df = top(daily_df, AREA, [desc("mae"), "reading_date"], k)
    return top_df.select(
        *AREA, "rank", "reading_date", "n_rows", "mae", "bias", "max_error"
    )


def _load_test_residuals(
    spark: SparkSession, data_dir: str, year: int, estimate: str
) -> Timeline:
    columns = {
        "estimate": col(estimate),
        **estimate_errors(estimate),
        **snapshot_residuals(estimate),
    }
    return held_out(load_split_series(spark, data_dir, year)).with_columns(columns)


def _top_k_errors(
    test_timeline: Timeline, keys: tuple[str, ...], column: str, k: int
) -> DataFrame:
    return cases.top_k_per_group(test_timeline.rows, keys, column, k, TIME_ORDER)
