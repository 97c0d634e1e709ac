"""Rolling mean and standard deviation computed from chunked partial aggregates.

Spark recomputes a sliding frame from scratch for every row. Here each row first gets the moments
of the short chunk ending at that row, and the full window is merged from lags of those moments.
A 96-row day is 12 chunks of 8, so it takes 20 operations per row instead of 96.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterflow.functions.moments import Moments, merge_moments
from meterflow.operators.timeline import Timeline


def rolling_stats(
    timeline: Timeline,
    column: str,
    window_size: int,
    include_current: bool = True,
    suffix: str = "",
) -> Timeline:
    """Add ``res_mean`` and ``res_std`` (sample) over the last ``window_size`` rows.

    Both are null unless the window is full and contains no nulls.
    """
    if window_size < 2:
        raise ValueError("A standard deviation needs a window of at least 2 rows")
    chunk_size = _optimal_chunk_size(window_size)

    # Lag offsets from the current row to the last row of each chunk and to the remainder rows.
    min_lag = 0 if include_current else 1
    remainder_lags = range(
        min_lag + window_size - window_size % chunk_size, min_lag + window_size
    )
    chunk_lags = range(min_lag, remainder_lags.start, chunk_size)

    row_moments = {
        lag: Moments(1, col(f"_value{lag}"))
        for lag in (*range(chunk_size), *remainder_lags)
    }
    current_chunk = merge_moments([row_moments[lag] for lag in range(chunk_size)])
    chunk_moments = [
        Moments(chunk_size, col(f"_mean{lag}"), col(f"_squares{lag}"))
        for lag in chunk_lags
    ]
    window_moments = merge_moments(
        [*chunk_moments, *(row_moments[lag] for lag in remainder_lags)]
    )
    stat_cols = [
        window_moments.mean.alias(f"res_mean{suffix}"),
        window_moments.std.alias(f"res_std{suffix}"),
    ]

    def add_stats(df: DataFrame, window_spec: WindowSpec) -> DataFrame:
        def build_lags(name: str, offsets: Iterable[int]) -> dict[str, Column]:
            return {
                f"{name}{lag}": F.lag(name, lag).over(window_spec) for lag in offsets
            }

        return (
            df.withColumn("_value", col(column).cast("double"))
            .withColumns(build_lags("_value", row_moments))
            .withColumns(
                {"_mean": current_chunk.mean, "_squares": current_chunk.squares}
            )
            .withColumns(
                build_lags("_mean", chunk_lags) | build_lags("_squares", chunk_lags)
            )
            .select(*df.columns, *stat_cols)
        )

    return timeline.slide(add_stats, before=min_lag + window_size - 1)


def _optimal_chunk_size(window_size: int) -> int:
    def count_operations(chunk_size: int) -> int:
        return chunk_size + window_size // chunk_size + window_size % chunk_size

    return min(range(2, window_size + 1), key=count_operations)
