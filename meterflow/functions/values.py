"""Column helpers for measurement values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    nanvl,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Required at ingestion because Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or an input is null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(100.0 * part, total)


def magnitude_bin(value: Column, bins_per_octave: int = 128) -> Column:
    """Assign values to ordered, signed logarithmic bins without needing the data's range.

    The smallest positive double is 2 ** -1074, so about half a million bins cover all doubles.
    """
    bin_index = floor((log2(F.abs(value)) + 1075) * bins_per_octave)
    return when(value > 0, bin_index).when(value < 0, -bin_index).otherwise(0)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def is_set(flag: Column) -> Column:
    """Return the flag, treating null (unknown) as false."""
    return coalesce(flag, lit(False))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]
