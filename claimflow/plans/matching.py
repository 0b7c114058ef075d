"""Jobs that report on claim-to-contract matching and the financial impact of unmatched claims."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import matching
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.parquet import write_table
from claimflow.sources.tables import Folders, read_tables


def check_join_coverage(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the claims per policy system that match a contract, by ID alone and by the full join key."""
    return matching.compute_join_coverage(
        *read_tables(spark, data_dir, "claims", "contracts")
    )


def join_on_contract_id(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join claims to contracts on contract ID alone, flagging cross-system matches."""
    return matching.pair_on_contract_id(
        *read_tables(spark, data_dir, "claims", "contracts")
    )


def unmatched_claims(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the claims that produce no transaction, with the reason, to ``out_dir/unmatched_claims``."""
    unmatched = matching.explain_unmatched(
        *read_tables(spark, data_dir, "claims", "contracts")
    )
    return write_table(
        unmatched, f"{resolve_output_folder(spark, out_dir)}/unmatched_claims"
    )


def relink_unmatched_claims(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Suggest the intended contract for claims whose contract ID has one mistyped digit."""
    return matching.suggest_contracts(
        *read_tables(spark, data_dir, "claims", "contracts")
    )


def reconcile_claims_to_transactions(
    spark: SparkSession, data_dir: Folders
) -> DataFrame:
    """Reconcile claims to transactions by row count and amount.

    Transactions equal claims, minus claims dropped for having no matching contract, plus the join
    fan-out caused by duplicate contract rows.
    """
    return matching.reconcile(*read_tables(spark, data_dir, "claims", "contracts"))
