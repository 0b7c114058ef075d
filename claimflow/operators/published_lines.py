"""Parse and validate previously published JSON lines, which may have been corrupted since."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    map_entries,
    when,
)
from pyspark.sql.types import DataType

from claimflow.functions.json_text import (
    json_decimal,
    json_field,
    json_integer,
    json_kind,
    json_string,
    with_json_fields,
)
from claimflow.functions.missing import is_missing
from claimflow.functions.parsing import parse_iso_date, parse_offset_time
from claimflow.operators.joins import with_column_evaluated_once
from claimflow.schemas import DATE, MONEY, TEXT, TIME, TRANSACTIONS
from claimflow.sources.parquet import materialize

PUBLISHED_FIELDS = [name.upper() for name in TRANSACTIONS.names]
_VALUE_KINDS = ("string", "number", "null", "other")


def parse_published_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and ten typed columns, keeping the raw ``json_line`` unless it is ok.

    The status is ``malformed`` (not a JSON object), ``bad_value`` (a field of the wrong type or size),
    ``no_key`` or ``ok``. For the first two, all ten columns are null.
    """
    column_names = TRANSACTIONS.names
    json_values = with_json_fields(lines, "json_line").select(
        "line_id",
        "json_line",
        isnull("fields").alias("malformed"),
        *[
            json_field(col("fields"), name.upper()).alias(f"{name}_json")
            for name in column_names
        ],
    )
    typed = json_values.withColumns(
        {
            f.name: _cast_json_value(col(f"{f.name}_json"), f.dataType)
            for f in TRANSACTIONS
        }
    )

    def has_cast_error(name: str) -> Column:
        value = col(f"{name}_json")
        return isnull(name) & value.isNotNull() & (json_kind(value) != "null")

    is_key_missing = (
        is_missing(col("contract_source_system"))
        | isnull("contract_source_system_id")
        | is_missing(col("nse_id"))
    )
    status = (
        when(col("malformed"), "malformed")
        .when(reduce(or_, map(has_cast_error, column_names)), "bad_value")
        .when(is_key_missing, "no_key")
        .otherwise("ok")
    )
    is_parsed = col("status").isin("ok", "no_key")
    return with_column_evaluated_once(typed, "status", status).select(
        "line_id",
        "status",
        *[when(is_parsed, col(name)).alias(name) for name in column_names],
        when(col("status") != "ok", col("json_line")).alias("json_line"),
    )


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return json_string(value)
    if data_type == DATE:
        return parse_iso_date(json_string(value))
    if data_type == TIME:
        return parse_offset_time(json_string(value))
    if data_type == MONEY:
        return json_decimal(value, MONEY)
    return json_integer(value).try_cast(data_type)


def get_valid_transactions(parsed_lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and the transaction columns for the ``ok`` rows of :func:`parse_published_lines`."""
    return parsed_lines.filter(col("status") == "ok").select(
        "line_id", *TRANSACTIONS.names
    )


def compute_field_drift(lines: DataFrame) -> DataFrame:
    """Count well-formed lines by JSON value type for each expected or observed field."""
    objects = with_column_evaluated_once(
        with_json_fields(lines, "json_line"), "object", col("fields")
    )
    # Append a null sentinel entry to each object so the same pass also counts the objects.
    entries = array_append(map_entries("object"), lit(None))
    counts = materialize(
        objects.select(explode(entries).alias("entry"))
        .groupBy(
            col("entry.key").alias("field_name"),
            json_kind(col("entry.value")).alias("kind"),
        )
        .count()
    )
    expected_fields = lines.sparkSession.range(1).select(
        explode(lit(PUBLISHED_FIELDS)).alias("field_name")
    )

    def count_lines_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    object_count = counts.agg(count_lines_where(isnull("field_name"))).scalar()
    return (
        counts.unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *[
                count_lines_where(col("kind") == kind).alias(f"{kind}_lines")
                for kind in _VALUE_KINDS
            ]
        )
        .filter(isnotnull("field_name"))
        .select(
            "field_name",
            col("field_name").isin(PUBLISHED_FIELDS).alias("is_expected"),
            *[f"{kind}_lines" for kind in _VALUE_KINDS],
            (object_count - sum(col(f"{kind}_lines") for kind in _VALUE_KINDS)).alias(
                "absent_lines"
            ),
        )
    )
