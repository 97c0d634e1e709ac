"""Derived columns: calendar parts, snapshot deltas, lags, rolling means and residuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, month, weekday

from meterflow.functions.errors import error
from meterflow.operators.timeline import Timeline
from meterflow.settings import D2, D3, LAGS, ROLLING_WIDTHS

# Columns that ``snapshot_delta`` and ``calendar_parts`` add to the modelling table.
DERIVED_COLUMNS = ("delta_d3_d2", "hour", "dayofweek", "month")


def snapshot_delta() -> dict[str, Column]:
    """Return the change in the reading from the D+2 to the D+3 snapshot."""
    return {"delta_d3_d2": col(D3) - col(D2)}


def calendar_parts(ts_col: str = "ts") -> dict[str, Column]:
    """Extract the hour (0-23), day of the week (Monday is 0) and month (1-12)."""
    return {"hour": hour(ts_col), "dayofweek": weekday(ts_col), "month": month(ts_col)}


def estimate_errors(estimate_col: str) -> dict[str, Column]:
    """Return the signed and absolute error, computed as the settled value minus the estimate."""
    return {
        "signed_error": error(estimate_col),
        "abs_error": F.abs(error(estimate_col)),
    }


def snapshot_residuals(estimate_col: str) -> dict[str, Column]:
    """Return residuals (D+2 minus the estimate) for anomaly detection; no settled value is needed."""
    residual = error(estimate_col, actual=D2)
    return {"residual_d2": residual, "abs_residual_d2": F.abs(residual)}


def history_names(
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    widths: Sequence[int] = ROLLING_WIDTHS,
) -> list[str]:
    """Return the names of the columns that ``add_history_features`` adds, in order."""
    suffixes = [f"lag{lag}" for lag in lags] + [f"roll{width}" for width in widths]
    return [f"{column}_{suffix}" for column in columns for suffix in suffixes]


def max_lookback_rows(
    lags: Sequence[int] = LAGS, widths: Sequence[int] = ROLLING_WIDTHS
) -> int:
    """Return the number of preceding rows that the history features depend on."""
    return max([*lags, *(width - 1 for width in widths)], default=0)


def add_history_features(
    series: Timeline,
    columns: Sequence[str],
    lags: Sequence[int] = LAGS,
    widths: Sequence[int] = ROLLING_WIDTHS,
) -> Timeline:
    """Add lags and trailing means. Both are row-based and ignore gaps in time.

    A trailing mean includes the current row, skips nulls and needs only one value.
    """
    if any(count < 1 for count in (*lags, *widths)):
        raise ValueError("Lags and rolling widths must be at least 1")

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        exprs = []
        for column in columns:
            exprs += [F.lag(column, lag).over(window) for lag in lags]
            exprs += [
                avg(column).over(window.rowsBetween(1 - width, 0)) for width in widths
            ]
        return df.withColumns(dict(zip(history_names(columns, lags, widths), exprs)))

    return series.slide(add_features, before=max_lookback_rows(lags, widths))
