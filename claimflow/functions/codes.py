"""Map claim system codes to the values used in the transactions table."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# The data source's reporting label, and the mappings from claim type to transaction type and
# from claim id prefix to transaction direction, with fallbacks for unmapped values.
DEFAULT_LABEL = "Europe 3"
TRANSACTION_TYPES = {"1": "Private", "2": "Corporate"}
UNKNOWN_TYPE = "Unknown"
DIRECTIONS = {"CL": "COINSURANCE", "RX": "REINSURANCE"}
UNKNOWN_DIRECTION = "UNKNOWN"

ALL_TYPES = (*TRANSACTION_TYPES.values(), UNKNOWN_TYPE)
ALL_DIRECTIONS = (*DIRECTIONS.values(), UNKNOWN_DIRECTION)


def transaction_type(
    claim_type: Column, types: Mapping[str, str] = TRANSACTION_TYPES
) -> Column:
    """Map ``claim_type`` to a transaction type by exact match. Blank and null codes map to ``UNKNOWN_TYPE``."""
    cases = [when(claim_type == code, name) for code, name in types.items()]
    return coalesce(*cases, lit(UNKNOWN_TYPE))


def transaction_direction(
    claim_id: Column, directions: Mapping[str, str] = DIRECTIONS
) -> Column:
    """Map ``claim_id`` to the direction of the first matching prefix (case-sensitive)."""
    cases = [
        when(claim_id.startswith(prefix), name) for prefix, name in directions.items()
    ]
    return coalesce(*cases, lit(UNKNOWN_DIRECTION))
