"""Strict parsers for untrusted text. Invalid values become null, with or without ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

from spokeline.functions.dates import as_utc

# Spark's casts also accept partial dates, "NaN", "1f" and more, so validate the format first.
_DATE_PATTERN = r"^\d\d\d\d-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"
_FIRST_YEAR = "0001"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC, ignoring the session time zone."""
    return when(
        (text >= _FIRST_YEAR) & text.rlike(_TIMESTAMP_PATTERN),
        as_utc(text.try_cast("timestamp_ntz")),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return when(
        (text >= _FIRST_YEAR) & text.rlike(_DATE_PATTERN), text.try_cast("date")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, fraction, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def parse_duration(text: Column) -> Column:
    """Parse a duration in seconds, allowing thousands separators as in ``1,912.0``."""
    return parse_number(replace(text, lit(",")))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with optional sign and surrounding spaces."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")
