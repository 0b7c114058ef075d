"""Strict parsers for string columns in raw feeds. Each returns null for invalid input.

Spark's casts tolerate whitespace, exponents and missing fields, so every parser validates the format first.
None of them depends on the session's time zone or ANSI mode.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    try_to_date,
    try_to_timestamp,
    when,
)

from claimflow.schemas import MONEY

Parser = Callable[[Column], Column]

# Formats sent by the source systems. Leading zeros are optional, and year 0 is rejected.
_YEAR = "(?!0000)[0-9]{4}"
_FIELD = "[0-9]{1,2}"
_DOTTED_DATE = rf"{_FIELD}\.{_FIELD}\.{_YEAR}"
_DOTTED_TIME = f"{_DOTTED_DATE} {_FIELD}:{_FIELD}"
_ISO_DATE = f"{_YEAR}-{_FIELD}-{_FIELD}"
_ISO_TIME = f"{_ISO_DATE} {_FIELD}:{_FIELD}:{_FIELD}"
_OFFSET = "(Z|[+-][0-9]{2}(:?[0-9]{2}(:[0-9]{2})?)?)"
_OFFSET_TIME = rf"{_ISO_DATE}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?{_OFFSET}"
_INTEGER = "[+-]?[0-9]+"
_AMOUNT = rf"{_INTEGER}(\.[0-9]+)?"


def _matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _append_utc_suffix(text: Column) -> Column:
    return concat(text, lit("Z"))


def parse_id(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return when(_matches_format(text, _INTEGER), text.try_cast("bigint"))


def is_amount(text: Column) -> Column:
    """Check whether the string matches the amount format, regardless of magnitude."""
    return _matches_format(text, _AMOUNT)


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount, rounding exactly to five places with ties away from zero."""
    return when(is_amount(text), text.try_cast(MONEY))


def has_excess_decimals(text: Column) -> Column:
    """Check whether an amount has a non-zero digit beyond the scale of ``MONEY``."""
    return text.rlike(rf"\.[0-9]{{{MONEY.scale}}}0*[1-9]")


def parse_dotted_date(text: Column) -> Column:
    """Parse a date such as ``14.02.2021``."""
    return when(_matches_format(text, _DOTTED_DATE), try_to_date(text, "d.M.yyyy"))


def parse_dotted_time(text: Column) -> Column:
    """A UTC time such as ``17.01.2022 13:42``."""
    parsed = try_to_timestamp(_append_utc_suffix(text), lit("d.M.yyyy H:mX"))
    return when(_matches_format(text, _DOTTED_TIME), parsed)


def parse_iso_date(text: Column) -> Column:
    """Parse a date such as ``2021-02-14``."""
    return when(_matches_format(text, _ISO_DATE), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """A UTC time such as ``2022-01-17 14:45:00``."""
    return when(
        _matches_format(text, _ISO_TIME), _append_utc_suffix(text).try_cast("timestamp")
    )


def parse_offset_time(text: Column) -> Column:
    """An instant such as ``2022-01-17T14:45:00.000+01:00``; the seconds are optional."""
    with_seconds = regexp_replace(text, "(T[0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    return when(_matches_format(text, _OFFSET_TIME), with_seconds.try_cast("timestamp"))


def make_strict_parser(parser: Parser) -> Parser:
    """Wrap ``parser`` so that it fails the job on invalid input instead of returning null."""

    def parse(text: Column) -> Column:
        failure = raise_error(concat(lit(f"{parser.__name__} cannot read: "), text))
        return coalesce(parser(text), when(text.isNotNull(), failure))

    return parse
