"""Strict date and number parsers for raw strings. Malformed input returns null and never raises.

Each parser validates with a regex before ``try_cast``, rejecting input that a lenient cast would
accept (``2025-2-3``, ``1d``, ``inf``, tabs). Unlike ``to_date`` with a format, the result does
not depend on the session's time zone, ANSI mode or time parser policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    isnull,
    reverse,
    split,
    trim,
    when,
)

# Accepted formats: yyyy-MM-dd, dd/MM/yyyy, decimal numbers and integers.
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DAY_FIRST_DATE = r"\d\d/\d\d/(?!0000)\d{4}"
_DECIMAL_NUMBER = (
    r" *(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity) *"
)
_WHOLE_NUMBER = r" *[+-]?\d+ *"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict, zero-padded ``yyyy-MM-dd`` format."""
    return when(_matches(text, _ISO_DATE), text.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a valid date in strict, zero-padded ``dd/MM/yyyy`` format."""
    iso_text = array_join(reverse(split(text, "/")), "-")
    return when(_matches(text, _DAY_FIRST_DATE), iso_text.try_cast("date"))


def mixed_date(text: Column) -> Column:
    """Parse a date in either format used by the disbursement system: ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    return coalesce(iso_date(text), parse_day_first_date(text))


def decimal_number(text: Column) -> Column:
    """Parse a double from decimal or scientific notation, ``NaN`` or ``[-]Infinity``, ignoring surrounding spaces."""
    return when(_matches(text, _DECIMAL_NUMBER), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces. Decimals like ``12.7`` return null."""
    return when(_matches(text, _WHOLE_NUMBER), text.try_cast("int"))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only spaces. Other whitespace does not count as blank."""
    return isnull(text) | (trim(text) == "")
