"""Table profiling: duplicate keys, missing values and per-column statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    stack,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField

from claimflow.functions.missing import is_empty_string, concat_matching_names
from claimflow.functions.money import to_minor_units
from claimflow.operators.joins import find_possible_duplicates
from claimflow.schemas import DATE, INT, LONG, MONEY, TEXT, TIME


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count`` and number of distinct rows (``versions``)."""
    versions = find_possible_duplicates(df, key_columns).groupBy(df.columns).count()
    counts = versions.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return counts.filter(col("row_count") > 1)


def build_column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null, blank and exact distinct counts per column. Null counts as a distinct value.

    The table is unpivoted to one narrow row per cell, with the value encoded as a number or a string,
    so a single scan and aggregation counts the values of all columns.
    """
    column_index = col("place")
    count = col("count")
    text = col("text")
    stack_args = [
        expr
        for index, field in enumerate(df.schema)
        for expr in (lit(index), *_encode_as_number_or_text(field))
    ]
    value_counts = (
        df.select(
            stack(lit(len(df.columns)), *stack_args).alias("place", "number", "text")
        )
        .groupBy(column_index, "number", text)
        .count()
    )
    all_column_indexes = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("place")
    )

    def count_cells_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, count)), lit(0))

    return (
        value_counts.unionByName(all_column_indexes, allowMissingColumns=True)
        .groupBy(column_index)
        .agg(
            lit(table_name).alias("table_name"),
            get(lit(df.columns), column_index).alias("column_name"),
            count_cells_where(lit(True)).alias("row_count"),
            count_cells_where(isnull("number") & text.isNull()).alias("null_count"),
            count_cells_where(is_empty_string(text)).alias("blank_count"),
            F.count(count).alias("distinct_count"),
        )
        .drop("place")
    )


def _encode_as_number_or_text(field: StructField) -> tuple[Column, Column]:
    """Losslessly encode a column as a 64-bit integer if its type allows, otherwise as a string."""
    value = col(field.name)
    numeric_encodings = {
        INT: value,
        LONG: value,
        DATE: unix_date(value),
        TIME: unix_micros(value),
        MONEY: to_minor_units(value),
    }
    if field.dataType in numeric_encodings:
        return numeric_encodings[field.dataType].cast(LONG), lit(None).cast(TEXT)
    return lit(None).cast(LONG), value.cast(TEXT)


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return rows containing a null or blank value, with the names of the affected columns."""
    null_conditions = {name: isnull(name) for name in df.columns}
    blank_conditions = {
        name: is_empty_string(col(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    has_missing_value = lit(False)
    for condition in (*null_conditions.values(), *blank_conditions.values()):
        has_missing_value |= condition
    return df.filter(has_missing_value).withColumns(
        {
            "null_columns": concat_matching_names(null_conditions),
            "blank_columns": concat_matching_names(blank_conditions),
        }
    )
