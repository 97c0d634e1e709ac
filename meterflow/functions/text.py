"""Strict parsers for spreadsheet cells. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, regexp_replace, rint, when

from meterflow.functions.clock import timestamp_literal

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = r":[0-5][0-9]"

# The timestamp format used in workbooks, and the more permissive one used in text exports.
FULL_TIMESTAMP_PATTERN = f"{_DATE} {_HOUR_MINUTE}{_SECOND}"
ISO_TIMESTAMP_PATTERN = f"{_DATE}([ T]{_HOUR_MINUTE}({_SECOND})?)?"

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_INTEGER = r"[+-]?[0-9]+"
_OUTER_WHITESPACE = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}+\z"

# The epoch of spreadsheet serial dates, and the serials of 0001-01-01 and 9999-12-31 23:59:59.
_SERIAL_ORIGIN = "1899-12-30"
_SERIAL_RANGE = (-693_593.0, 2_958_465.99999)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE, "")


def parse_timestamp(text: Column, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse a valid ``TIMESTAMP_NTZ``. Time zone offsets and day-first dates yield null."""
    return _null_unless_matches(text, pattern).try_cast("timestamp_ntz")


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = _null_unless_matches(text, _DECIMAL).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return _null_unless_matches(text, _INTEGER).try_cast("int")


def to_exact_int(number: Column) -> Column:
    """Cast a number to a 32-bit integer if it has no fractional part."""
    return when(number == rint(number), number.try_cast("int"))


def serial_to_timestamp(days: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second."""
    seconds = floor(days * 86_400 + 0.5)
    ts = timestamp_literal(_SERIAL_ORIGIN) + expr("INTERVAL 1 SECOND") * seconds
    return when(days.between(*_SERIAL_RANGE), ts)
