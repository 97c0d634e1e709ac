"""Arithmetic on local wall-clock timestamps.

All timestamps are ``TIMESTAMP_NTZ``. Built-ins such as ``date_trunc`` and ``timestampdiff`` convert
through the session time zone and would shift readings around DST transitions, so these functions
use interval arithmetic only.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    call_function,
    col,
    expr,
    lit,
    make_dt_interval,
    split,
    trunc,
)

_ORIGIN = "0001-01-01 00:00:00"


def timestamp_literal(value: date | str) -> Column:
    """Build a timestamp literal from a date, a naive datetime or an ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def hours_interval(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(lit(0), lit(count))


def quarter_hours_interval(count: Column | int) -> Column:
    """Return an interval of ``count`` 15-minute steps."""
    return expr("INTERVAL 15 MINUTES") * count


def duration_to_seconds(duration: Column) -> Column:
    """Convert a non-negative duration to seconds, rounding down."""
    return call_function("div", duration, expr("INTERVAL 1 SECOND"))


def floor_tick(ts: Column) -> Column:
    """Return the index of the 15-minute interval containing ``ts``."""
    return call_function(
        "div", ts - timestamp_literal(_ORIGIN), quarter_hours_interval(1)
    )


def ceil_tick(ts: Column) -> Column:
    """Return the index of the first 15-minute interval starting at or after ``ts``."""
    return floor_tick(ts + expr("INTERVAL 899.999999 SECONDS"))


def tick_to_timestamp(tick: Column) -> Column:
    """Return the start of the 15-minute interval with index ``tick``."""
    return timestamp_literal(_ORIGIN) + quarter_hours_interval(tick)


def is_on_grid(ts: Column) -> Column:
    """Check whether ``ts`` is aligned to a 15-minute boundary."""
    return tick_to_timestamp(floor_tick(ts)) == ts


def in_year(ts: Column, year: int) -> Column:
    """Check whether ``ts`` is in a calendar year, using a range to allow predicate pushdown."""
    return (ts >= timestamp_literal(date(year, 1, 1))) & (
        ts < timestamp_literal(date(year + 1, 1, 1))
    )


def reading_date(ts_col: str = "ts") -> Column:
    """Return the calendar date of a reading."""
    return col(ts_col).cast("date").alias("reading_date")


def on_dates(dates: Collection[date]) -> Column:
    """Check whether a reading falls on one of ``dates``."""
    dates_csv = lit(",".join(map(str, dates)) or None)
    return array_contains(
        split(dates_csv, ",").cast("array<date>"), col("ts").cast("date")
    )


def month_start(ts_col: str = "ts") -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return trunc(col(ts_col).cast("date"), "month").alias("month_start")
