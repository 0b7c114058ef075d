"""Data quality jobs that check the inputs and report issues for upstream producers to fix."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimflow.operators import checks, feeds, profiling, published_lines
from claimflow.schemas import CLAIM_KEY, CLAIMS, CONTRACT_KEY, CONTRACTS, DATE, TIME
from claimflow.sources.tables import (
    Folders,
    read_with_file_schema,
    read_table,
    read_tables,
)


def check_schemas(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare the stored type of each contract and claim column with the expected schema.

    The raw feeds are also compared with the typed schemas, showing which columns must be cast on load.
    """
    expected_schemas = {
        "contracts": CONTRACTS,
        "claims": CLAIMS,
        "contract_feed": CONTRACTS,
        "claim_feed": CLAIMS,
    }
    reports = [
        checks.compare_schema(
            read_with_file_schema(spark, data_dir, name, schema), name, schema
        )
        for name, schema in expected_schemas.items()
    ]
    return reduce(DataFrame.union, reports)


def check_control_totals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each delivered file's row count and blank claim type count with the sender's control totals."""
    return checks.compare_control_totals(
        *read_tables(spark, data_dir, "claim_batches", "deliveries")
    )


def primary_key_offenders(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List duplicate contract and claim primary keys. A version count of one indicates exact duplicates."""
    contract_duplicates, claim_duplicates = (
        profiling.find_duplicate_keys(read_table(spark, data_dir, name), key).select(
            lit(name).alias("table_name"), "*"
        )
        for name, key in (("contracts", CONTRACT_KEY), ("claims", CLAIM_KEY))
    )
    return claim_duplicates.unionByName(contract_duplicates, allowMissingColumns=True)


def profile_columns(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the rows, nulls, blanks and distinct values of every contract, claim and ledger column."""
    table_names = ("contracts", "claims", "ledger")
    profiles = [
        profiling.build_column_profile(read_table(spark, data_dir, name), name)
        for name in table_names
    ]
    return reduce(DataFrame.union, profiles)


def incomplete_claims(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List claims containing null or blank values, with the columns to correct at the source."""
    return profiling.find_incomplete_rows(read_table(spark, data_dir, "claims"))


def check_amount_scale(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the claim feed's amounts that cannot be stored without loss."""
    return feeds.find_invalid_amounts(
        read_table(spark, data_dir, feeds.CLAIM_FEED.name)
    )


def check_date_values(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the distinct invalid date and timestamp strings in the contract and claim feeds."""
    invalid_contract_values, invalid_claim_values = (
        feeds.find_invalid_values(
            read_table(spark, data_dir, feed.name), feed, DATE, TIME
        )
        for feed in (feeds.CONTRACT_FEED, feeds.CLAIM_FEED)
    )
    return invalid_contract_values.union(invalid_claim_values)


def json_field_drift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report the fields and value types found in the published JSON lines, to detect schema drift."""
    return published_lines.compute_field_drift(
        read_table(spark, data_dir, "export_lines")
    )
