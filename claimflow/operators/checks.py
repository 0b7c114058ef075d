"""Data-quality checks.

Each check is an aggregate expression, so any number of checks can run in a single pass over a table. Each
produces one report row with the observed value, the expected value and a status of pass, warn or fail.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from claimflow.functions.missing import is_empty_string
from claimflow.functions.parsing import Parser, has_excess_decimals
from claimflow.sources.tables import get_column_types

WHOLE_TABLE = "*"


def run_checks(
    df: DataFrame,
    table_name: str,
    checks: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``checks`` on the whole table, or per group if ``group_cols`` is given, and return the report."""
    results = df.groupBy(*group_cols).agg(array(*checks).alias("results"))
    return results.select(
        *group_cols, lit(table_name).alias("table_name"), inline("results")
    )


def get_failed_checks(report: DataFrame) -> DataFrame:
    return report.filter(F.col("status") == "fail")


def check_equal(
    check_name: str, column_name: str, observed: Column, expected: Column | int = 0
) -> Column:
    """Check that an aggregate equals the expected value."""
    status = when(observed == expected, "pass").otherwise("fail")
    return _build_check_result(check_name, column_name, observed, lit(expected), status)


def check_rows_equal(
    check_name: str, column_name: str, observed: Column, expected: Column
) -> Column:
    """Report the sums of two columns, and fail if the columns differ in any row."""
    status = when(count_if(observed != expected) == 0, "pass").otherwise("fail")
    return _build_check_result(
        check_name,
        column_name,
        *[coalesce(F.sum(col), lit(0)) for col in (observed, expected)],
        status
    )


def row_count(expected: Column | int) -> Column:
    return check_equal("row_count", WHOLE_TABLE, count("*"), expected)


def blank_count(column: str, expected: Column | int) -> Column:
    return check_equal(
        "blank_count", column, count_if(is_empty_string(F.col(column))), expected
    )


def distinct_keys(key_cols: Sequence[str]) -> Column:
    """Count distinct keys exactly, treating null as a regular value."""
    return count_distinct(struct(*key_cols))


def primary_key(key_cols: Sequence[str]) -> Column:
    """Check key uniqueness, reporting the number of duplicate rows beyond the first per key."""
    return check_equal("primary_key", WHOLE_TABLE, count("*") - distinct_keys(key_cols))


def not_null(column: str) -> Column:
    return check_equal("not_null", column, count_if(isnull(column)))


def has_nulls(column: str) -> Column:
    """Warn if an optional column has no nulls, which can indicate an unintended default value."""
    null_count = count_if(isnull(column))
    return _build_check_result(
        "has_nulls",
        column,
        null_count,
        lit(None),
        when(null_count == 0, "warn").otherwise("pass"),
    )


def parses(column: str, parser: Parser) -> Column:
    """Check for non-null strings that ``parser`` cannot parse, reporting their count."""
    return check_equal(
        "parses", column, count_if(isnotnull(column) & parser(F.col(column)).isNull())
    )


def decimal_scale(column: str) -> Column:
    """Check for string or decimal amounts that would be rounded on write, reporting their count."""
    return check_equal(
        "decimal_scale",
        column,
        count_if(has_excess_decimals(F.col(column).cast("string"))),
    )


def schema(df: DataFrame, expected_schema: StructType) -> Column:
    """Check for expected columns that are missing from ``df`` or have the wrong type, reporting their count."""
    actual_types = get_column_types(df)
    mismatch_count = sum(
        actual_types.get(field.name) != field.dataType.simpleString()
        for field in expected_schema
    )
    return check_equal("schema", WHOLE_TABLE, lit(mismatch_count))


def compare_schema(
    df: DataFrame, table_name: str, expected_schema: StructType
) -> DataFrame:
    """Return one row per expected column with its expected and actual types. No data is read."""
    actual_types = get_column_types(df)
    comparisons = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("expected_type"),
            lit(actual_types.get(field.name)).cast("string").alias("actual_type"),
        )
        for field in expected_schema
    ]
    status = when(F.col("actual_type") == F.col("expected_type"), "pass").otherwise(
        "fail"
    )
    return (
        df.sparkSession.range(1)
        .select(inline(array(*comparisons)))
        .withColumn("status", status)
    )


def compare_control_totals(arrivals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each delivered file's row count and blank claim type count with the sender's control totals."""
    observed = arrivals.groupBy("delivery_id").agg(
        count("*").alias("observed_rows"),
        count_if(is_empty_string(F.col("claim_type"))).alias("observed_blank_types"),
    )
    joined = observed.join(
        deliveries.withColumn("listed", lit(True)), "delivery_id", "full"
    )
    has_mismatch = (F.col("observed_rows") != F.col("declared_rows")) | (
        F.col("observed_blank_types") != F.col("declared_blank_types")
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(has_mismatch, "fail")
        .when(isnull("declared_rows") | isnull("declared_blank_types"), "undeclared")
        .otherwise("pass")
    )
    return joined.fillna(0, ["observed_rows", "observed_blank_types"]).select(
        "delivery_id",
        "observed_rows",
        "declared_rows",
        "observed_blank_types",
        "declared_blank_types",
        status.alias("status"),
    )


def _build_check_result(
    check_name: str,
    column_name: str,
    observed: Column,
    expected: Column,
    status: Column,
) -> Column:
    return struct(
        lit(check_name).alias("check_name"),
        lit(column_name).alias("column_name"),
        observed.cast("bigint").alias("observed"),
        expected.cast("bigint").alias("expected"),
        status.alias("status"),
    )
