"""Parse and hash claim ids, which consist of a prefix such as ``CL_`` followed by a stem."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, ltrim, when

from claimflow.functions.md4 import md4_hex

# The prefix consists of all leading uppercase letters and underscores.
PREFIX_CHARACTERS = string.ascii_uppercase + "_"
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def id_prefix(claim_id: Column) -> Column:
    """Return the id's prefix, or '' if it has none."""
    return left(claim_id, length(claim_id) - length(id_stem(claim_id)))


def id_stem(claim_id: Column) -> Column:
    """Strip the prefix from the id, preserving leading zeros and spaces."""
    return ltrim(claim_id, lit(PREFIX_CHARACTERS))


def stem_number(stem: Column) -> Column:
    """Parse the stem as a 32-bit integer, returning null if it is invalid or out of range."""
    return when(stem.rlike(_INTEGER_PATTERN), stem.try_cast("int"))


def stem_form(stem: Column) -> Column:
    """Classify the stem's format as null, empty, other, too_large, padded or number."""
    return (
        when(stem.isNull(), "null")
        .when(stem == "", "empty")
        .when(~stem.rlike(r"\A[0-9]+\z"), "other")
        .when(stem.try_cast("int").isNull(), "too_large")
        .when(stem.startswith("0") & (stem != "0"), "padded")
        .otherwise("number")
    )


def hash_claim_id(claim_id: Column) -> Column:
    """Compute ``nse_id`` as the MD4 of the stem string, so ``CL_007`` and ``CL_7`` hash differently."""
    return md4_hex(id_stem(claim_id))


def hash_claim_number(claim_number: Column) -> Column:
    """Compute ``nse_id`` from a stored claim number, assuming the original stem had no leading zeros."""
    return md4_hex(claim_number.cast("string"))
