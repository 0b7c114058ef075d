"""Standalone data quality checks and counts for quickly inspecting a table.

Checks use the same report format as the quality-gated run: observed value, expected value and status.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from claimflow.functions.parsing import parse_dotted_time, parse_iso_time
from claimflow.operators import checks
from claimflow.operators.transactions import transactions_of
from claimflow.schemas import (
    CLAIM_KEY,
    CONTRACT_KEY,
    INPUT_TABLES,
    OPTIONAL_TRANSACTION_COLUMNS,
    REQUIRED_TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    TRANSACTIONS,
)
from claimflow.sources.tables import (
    Folders,
    read_with_file_schema,
    read_table,
    read_tables,
)

_DECLARED_KEYS = {
    "contracts": CONTRACT_KEY,
    "claims": CLAIM_KEY,
    "ledger": TRANSACTION_KEY,
}


def row_count(
    spark: SparkSession, data_dir: Folders, table: str = "claims"
) -> DataFrame:
    """Count a table's rows."""
    return read_table(spark, data_dir, table).agg(count("*").alias("row_count"))


def distinct_key_count(
    spark: SparkSession, data_dir: Folders, table: str = "claims"
) -> DataFrame:
    """Return the exact count of a table's distinct keys, including keys that contain nulls."""
    return read_table(spark, data_dir, table).agg(
        checks.distinct_keys(_DECLARED_KEYS[table]).alias("distinct_keys")
    )


def distinct_values(
    spark: SparkSession,
    data_dir: Folders,
    table: str = "ledger",
    column: str = "creation_date",
) -> DataFrame:
    """List the distinct values of a column."""
    return read_table(spark, data_dir, table).select(column).distinct()


def sample_first(
    spark: SparkSession, data_dir: Folders, table: str = "ledger", rows: int = 1
) -> DataFrame:
    """Return a table's first rows, sorted by all columns so the result is deterministic."""
    return (
        read_table(spark, data_dir, table)
        .orderBy(INPUT_TABLES[table].names)
        .limit(rows)
    )


def check_row_count(
    spark: SparkSession, data_dir: Folders, expected: int | None = None
) -> DataFrame:
    """Check the delivered claim count against ``expected``, or by default each delivery's control total."""
    if expected is None:
        return _check_declared_total(
            spark, data_dir, "rows", "row_count", checks.WHOLE_TABLE
        )
    return _run_table_checks(
        spark, data_dir, "claim_batches", checks.row_count(expected)
    )


def check_blank_count(
    spark: SparkSession, data_dir: Folders, expected: int | None = None
) -> DataFrame:
    """Check the blank claim type count against ``expected``, or by default each delivery's control total."""
    if expected is None:
        return _check_declared_total(
            spark, data_dir, "blank_types", "blank_count", "claim_type"
        )
    return _run_table_checks(
        spark, data_dir, "claim_batches", checks.blank_count("claim_type", expected)
    )


def check_primary_key(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that the primary keys of contracts, claims and the ledger are unique."""
    contracts, claims, ledger = (
        _run_table_checks(spark, data_dir, table, checks.primary_key(key))
        for table, key in _DECLARED_KEYS.items()
    )
    return contracts.union(claims).union(ledger)


def check_schema(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that the ledger stores every transaction column with the expected data type."""
    ledger = read_with_file_schema(spark, data_dir, "ledger")
    return checks.compare_schema(ledger, "ledger", TRANSACTIONS)


def check_not_null(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that transactions derived from the claims have non-null key and type columns."""
    transactions = transactions_of(*read_tables(spark, data_dir, "claims", "contracts"))
    return checks.run_checks(
        transactions,
        "transactions",
        [checks.not_null(c) for c in REQUIRED_TRANSACTION_COLUMNS],
    )


def profile_nullable(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Warn about optional ledger columns that are never null."""
    return _run_table_checks(
        spark, data_dir, "ledger", *map(checks.has_nulls, OPTIONAL_TRANSACTION_COLUMNS)
    )


def check_decimal_scale(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that no amount in the claim feed exceeds the supported decimal scale."""
    return _run_table_checks(
        spark, data_dir, "claim_feed", checks.decimal_scale("amount")
    )


def check_timestamp_values(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that every creation timestamp in the contract and claim feeds can be parsed."""
    contracts = _run_table_checks(
        spark,
        data_dir,
        "contract_feed",
        checks.parses("creation_date", parse_dotted_time),
    )
    return contracts.union(
        _run_table_checks(
            spark,
            data_dir,
            "claim_feed",
            checks.parses("creation_date", parse_iso_time),
        )
    )


def _run_table_checks(
    spark: SparkSession, data_dir: Folders, table: str, *check_exprs: Column
) -> DataFrame:
    return checks.run_checks(read_table(spark, data_dir, table), table, check_exprs)


def _check_declared_total(
    spark: SparkSession,
    data_dir: Folders,
    metric: str,
    check_name: str,
    column_name: str,
) -> DataFrame:
    """Check control totals per delivery so mismatches cannot cancel out. Skip deliveries that declare none."""
    totals = checks.compare_control_totals(
        *read_tables(spark, data_dir, "claim_batches", "deliveries")
    )
    check = checks.check_rows_equal(
        check_name, column_name, col(f"observed_{metric}"), col(f"declared_{metric}")
    )
    return checks.run_checks(
        totals.dropna(subset=f"declared_{metric}"), "claim_batches", [check]
    )
