"""Checks for missing values, meaning null or blank (exactly '')."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def is_empty_string(text: Column) -> Column:
    """Return true only for ''. Nulls and whitespace return false."""
    return text.eqNullSafe("")


def is_missing(text: Column) -> Column:
    """Return true for '' or null."""
    return text.isNull() | is_empty_string(text)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated and in order, or '' if none match."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
