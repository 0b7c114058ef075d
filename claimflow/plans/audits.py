"""Read-only jobs that audit the ledger against other data sources."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import audits
from claimflow.operators.conflicts import classify_arrivals
from claimflow.operators.published_lines import (
    get_valid_transactions,
    parse_published_lines,
)
from claimflow.sources.tables import Folders, read_tables


def compare_exports_with_ledger(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report whether each valid published line's key exists in the ledger and whether the values match.

    A backfill skips existing keys regardless of their values; this report shows what it would skip.
    """
    lines, ledger = read_tables(spark, data_dir, "export_lines", "ledger")
    return audits.compare_exports(
        get_valid_transactions(parse_published_lines(lines)), ledger
    )


def explain_conflicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Show what each conflicting arrival would change in the ledger, to support quarantine review."""
    arrivals, contracts, ledger = read_tables(
        spark, data_dir, "claim_batches", "contracts", "ledger"
    )
    return audits.find_ledger_conflicts(
        classify_arrivals(arrivals, contracts, ledger), ledger
    )


def orphaned_transactions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find amounts booked against contracts that the policy systems no longer deliver."""
    return audits.find_orphaned_transactions(
        *read_tables(spark, data_dir, "ledger", "contracts")
    )
