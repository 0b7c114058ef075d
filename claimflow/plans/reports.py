"""Reporting jobs over stored transactions and claims, for finance, audit and actuarial users."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import actuarial, claim_reviews, ledger_reports, sampling
from claimflow.schemas import TRANSACTION_CLASS, TRANSACTION_KEY
from claimflow.sources.tables import Folders, read_table, read_tables


def monthly_transaction_totals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate the ledger by business month, direction and type, with subtotals and a grand total."""
    return ledger_reports.monthly_totals(read_table(spark, data_dir, "ledger"))


def distinct_business_dates(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the ledger's business dates with their volume and the gaps between them."""
    return ledger_reports.summarize_business_dates(
        read_table(spark, data_dir, "ledger")
    )


def top_contracts_per_year(
    spark: SparkSession, data_dir: Folders, places: int = 10
) -> DataFrame:
    """Rank the top contracts by ledger value in each business year."""
    return ledger_reports.get_top_contracts(
        read_table(spark, data_dir, "ledger"), places
    )


def contract_running_balance(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each contract's daily running balance and trailing-year total."""
    return ledger_reports.compute_running_balances(
        read_table(spark, data_dir, "ledger")
    )


def ledger_balance_by_batch(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each business year's total as of every stored batch."""
    return ledger_reports.compute_balances_by_batch(
        read_table(spark, data_dir, "ledger")
    )


def batch_mix_drift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each new batch's type and direction distribution with the ledger's to detect source drift."""
    return ledger_reports.compute_mix_drift(
        *read_tables(spark, data_dir, "claim_batches", "ledger")
    )


def preview_transactions(
    spark: SparkSession, data_dir: Folders, rows: int = 20
) -> DataFrame:
    """Return the first ``rows`` transactions of each stored batch, in key order, for a spot check."""
    return sampling.take_first_rows(
        read_table(spark, data_dir, "ledger"), TRANSACTION_KEY, rows, by=["batch_no"]
    )


def audit_sample(
    spark: SparkSession, data_dir: Folders, rows: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by type and direction, with a sampling weight per row."""
    return sampling.stratified_sample(
        read_table(spark, data_dir, "ledger"), TRANSACTION_CLASS, rows, seed
    )


def contract_statements(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize each contract's claims by direction, including contracts with no claims."""
    return claim_reviews.build_contract_statements(
        *read_tables(spark, data_dir, "contracts", "claims")
    )


def claims_outside_cover(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List matched claims whose loss date falls outside the insured period, and by how many days."""
    return claim_reviews.outside_cover(
        *read_tables(spark, data_dir, "claims", "contracts")
    ).drop("claim_type", "creation_date")


def suspected_duplicate_claims(
    spark: SparkSession, data_dir: Folders, max_gap_days: int = 3
) -> DataFrame:
    """Find likely duplicate claims: same contract and amount, nearby dates, different IDs."""
    return claim_reviews.find_duplicate_claims(
        read_table(spark, data_dir, "claims"), max_gap_days
    )


def linked_contract_groups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find connected components of contracts linked directly or transitively by shared claims."""
    return claim_reviews.find_linked_contract_groups(
        read_table(spark, data_dir, "claims")
    )


def loss_development_triangle(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build the loss development triangle: each loss year's claims accumulated over reporting years."""
    return actuarial.build_development_triangle(read_table(spark, data_dir, "claims"))


def chain_ladder_reserves(
    spark: SparkSession, data_dir: Folders, loss_years: int = 10
) -> DataFrame:
    """Estimate ultimate losses and reserves for the latest loss years using the chain-ladder method."""
    return actuarial.estimate_chain_ladder(
        read_table(spark, data_dir, "claims"), loss_years
    )


def claim_frequency_by_year(
    spark: SparkSession,
    data_dir: Folders,
    first_year: int = 2015,
    last_year: int = 2024,
) -> DataFrame:
    """Compute claim frequency relative to contract exposure for each policy system and year."""
    return actuarial.compute_claim_frequency(
        *read_tables(spark, data_dir, "contracts", "claims"), first_year, last_year
    )


def reporting_lag_percentiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute exact percentiles of the lag between loss and claim creation for each system."""
    return actuarial.compute_lag_percentiles(read_table(spark, data_dir, "claims"))
