"""Numeric features for the models.

Categories come from fixed domain codes, so no vocabulary needs to be fitted. Unknown or missing
values are one-hot encoded as all zeros.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    dayofyear,
    greatest,
    least,
    lit,
    ln,
    log1p,
    when,
)

from claimflow.functions import codes
from claimflow.functions.times import reporting_lag, utc_year
from claimflow.operators.history import get_current_terms
from claimflow.operators.matching import join_contracts

CONTRACT_TYPES = ("Primary", "Treaty", "Facultative", "Pool")

# Base year of the price trend. The offset from it is clamped to the bounds below to limit extrapolation.
_BASE_YEAR = 2024
_YEARS_BACK, _YEARS_AHEAD = 15, 15
_ONE_YEAR_DAYS = 366
_OPEN_ENDED_DAYS = 50 * 365


def to_indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)


def one_hot_encode(value: Column, categories: Iterable[str]) -> list[Column]:
    return [to_indicator(value == category) for category in categories]


def number(value: Column) -> list[Column]:
    """Return the value with nulls imputed as 0, plus a missing-value indicator."""
    return [coalesce(value.cast("double"), lit(0.0)), to_indicator(value.isNull())]


def log_amount() -> Column:
    """Return the natural log of the amount if it is positive, otherwise null."""
    return when(col("amount") > 0, ln("amount"))


def log_lag() -> Column:
    """Return log1p of the reporting lag if it is non-negative, otherwise null."""
    return when(reporting_lag() >= 0, log1p(reporting_lag()))


def created_before(cutoff: datetime) -> Column:
    return coalesce(col("creation_date") < lit(cutoff), lit(False))


def with_contract_terms(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add each claim's contract terms and ``has_contract``, without dropping or duplicating claims."""
    terms = get_current_terms(contracts).withColumn("has_contract", lit(True))
    return join_contracts(claims, terms, "left").fillna({"has_contract": False})


def period_features() -> list[Column]:
    days = datediff("insured_period_to", "insured_period_from")
    return [
        *number(when(days >= 0, log1p(least(days, lit(_OPEN_ENDED_DAYS))))),
        to_indicator(days <= _ONE_YEAR_DAYS),
        to_indicator(days >= _OPEN_ENDED_DAYS),
        to_indicator(dayofyear("insured_period_from") == 1),
    ]


def claim_context_features() -> list[Column]:
    """Return the features of a claim joined to its contract terms, excluding claim type and amount."""
    year_offset = coalesce(utc_year("creation_date") - _BASE_YEAR, lit(0))
    return [
        *one_hot_encode(
            codes.transaction_direction(col("claim_id")), codes.DIRECTIONS.values()
        ),
        *one_hot_encode(col("contract_type"), CONTRACT_TYPES),
        *period_features(),
        *number(log_lag()),
        greatest(least(year_offset, lit(_YEARS_AHEAD)), lit(-_YEARS_BACK)).cast(
            "double"
        ),
    ]


def as_vector(features: Iterable[Column]) -> Column:
    return array_to_vector(array(*features))
