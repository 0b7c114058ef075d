"""Strict, lossless parsing of JSON objects stored in string columns.

Spark's parsers either lose a value's JSON type or convert numbers to doubles. To avoid this, every string
and number is first rewritten as a string prefixed with a type marker, and the result is parsed as a
map of strings. The rewrite never makes malformed JSON valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-]++)*+)({_NUMBER})(?!\s*+:)'
_STRING_MARK, _NUMBER_MARK, _NULL = "$", "#", "null"
# Sentinel key. It cannot collide with a real key, because every rewritten key starts with a type marker.
_END = "end"


def with_json_fields(
    df: DataFrame, json_col: str, output_col: str = "fields"
) -> DataFrame:
    """Add a map column of the top-level JSON fields, to be read with the other functions in this module.

    The map is null unless the input is exactly one well-formed object. Numbers keep their original digits,
    a JSON null is distinct from a missing field, and duplicate keys resolve to the last value.
    """
    tagged = regexp_replace(json_col, f'"({_STRING_BODY})"', f'"\\{_STRING_MARK}$1"')
    tagged = regexp_replace(tagged, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')
    # Spark stops parsing after the first value. Wrapping it in an array forces Spark to continue to the
    # sentinel, which exposes any trailing content.
    wrapped = concat(lit("["), tagged, lit(f',{{"{_END}":0}}]'))
    parsed = col(output_col)
    is_single_object = (array_size(parsed) == 2) & map_contains_key(
        get(parsed, 1), _END
    )
    return (
        df.withColumn(
            output_col,
            from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        )
        .withColumn(output_col, when(is_single_object, map_entries(get(parsed, 0))))
        .withColumn(
            output_col,
            map_from_entries(transform(_deduplicate_keys(parsed), _strip_key_marker)),
        )
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(
        entries
    )


def _strip_key_marker(entry: Column) -> Column:
    return struct(substr(entry["key"], lit(2)), coalesce(entry["value"], lit(_NULL)))


def json_field(fields: Column, name: str) -> Column:
    """Return a field's value, or null if the field is missing."""
    return try_element_at(fields, lit(name))


def json_kind(value: Column) -> Column:
    """Return the value's JSON type: string, number, null or other (objects, arrays and booleans)."""
    return (
        when(value.startswith(_STRING_MARK), "string")
        .when(value.startswith(_NUMBER_MARK), "number")
        .when(value == _NULL, "null")
        .otherwise("other")
    )


def json_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other value."""
    return when(value.startswith(_STRING_MARK), substr(value, lit(2)))


def json_scalar_text(value: Column) -> Column:
    """Return the contents of a JSON string or the original text of a number, or null for any other value."""
    return when(json_kind(value).isin("string", "number"), substr(value, lit(2)))


def json_integer(value: Column) -> Column:
    """Parse a JSON integer that fits in 64 bits, returning null for any other value."""
    return regexp_extract(value, f"^{_NUMBER_MARK}(-?[0-9]+)$", 1).try_cast("bigint")


def json_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Parse a JSON number that fits ``decimal_type`` without rounding, returning null for any other value."""
    integer_part, fraction, exponent = (
        regexp_extract(value, r"([0-9]+)\.?([0-9]*)[eE]?([+-]?[0-9]*)", group)
        for group in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    required_scale = length(digits) - length(integer_part) - shift
    scale_in_range = required_scale.between(-decimal_type.precision, decimal_type.scale)
    number = when(digits == "", lit("0")).when(scale_in_range, substr(value, lit(2)))
    return when(value.startswith(_NUMBER_MARK), number).try_cast(decimal_type)
