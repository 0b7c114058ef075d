"""Exact aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from claimflow.schemas import LONG, MONEY, MONEY_TOTAL

_UNITS_PER_ONE = 10**MONEY.scale


def to_total_type(amount: Column | str) -> Column:
    """Cast an amount or sum to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return to_total_type(F.sum(amount))


def to_minor_units(amount: Column) -> Column:
    """Convert an amount to integer minor units, which, unlike a double, represent every amount exactly."""
    return (amount * _UNITS_PER_ONE).cast(LONG)


def from_minor_units(units: Column) -> Column:
    return (units.cast("decimal(19,0)") / _UNITS_PER_ONE).cast(MONEY)
