"""Date and timestamp helpers that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
    year,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return ``run_time`` (default: now) as a literal that is constant across all rows and actions of a run.

    The default is truncated to milliseconds, the precision of published files, so it survives a round trip.
    """
    if run_time is None:
        now = datetime.now(UTC)
        run_time = now.replace(microsecond=now.microsecond // 1000 * 1000)
    return lit(run_time)


def truncate_to_seconds(timestamp: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_year(timestamp: Column | str) -> Column:
    return year(utc_date(timestamp))


def reporting_lag() -> Column:
    """Return the days from date of loss to claim creation, negative if the claim was created before the loss."""
    return datediff(utc_date("creation_date"), "date_of_loss")
