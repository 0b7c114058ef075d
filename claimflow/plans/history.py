"""Jobs that track changes to contracts and claims across deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimflow.operators import history
from claimflow.schemas import CLAIM_BATCHES, CLAIM_CONTRACT_KEY
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.parquet import materialize, write_table, write_version
from claimflow.sources.tables import Folders, read_table, read_tables


def upsert_contracts(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming changes into the contracts and write a new version to ``out_dir/contracts``.

    Rows with a null key are written to ``out_dir/keyless_contracts``.
    """
    folder = resolve_output_folder(spark, out_dir)
    merged, null_key_rows = history.merge_contracts(
        *read_tables(spark, data_dir, "contracts", "contract_batches")
    )
    write_table(null_key_rows, f"{folder}/keyless_contracts")
    return write_version(merged, f"{folder}/contracts")


def contract_history(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write every delivered contract version, with its validity interval, to ``out_dir/contract_history``."""
    versions = history.contract_versions(
        read_table(spark, data_dir, "contract_batches")
    )
    return write_table(
        versions, f"{resolve_output_folder(spark, out_dir)}/contract_history"
    )


def claims_with_contract_as_of(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each incoming claim to the contract terms known as of its arrival (point-in-time join)."""
    return history.contract_as_of_arrival(
        *read_tables(spark, data_dir, "claim_batches", "contract_batches", "contracts")
    )


def claim_adjustments(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert restated claims into adjustment entries to avoid rewriting earlier batches."""
    return history.adjustment_entries(read_table(spark, data_dir, "claim_batches"))


def retry_parked_claims(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """List claims that arrived before their contract, with the batch that releases them.

    Claims still pending are written to ``out_dir/waiting_claims`` with the ``claim_batches`` schema,
    so the next run can ingest them alongside its own input.
    """
    early_claims = materialize(
        history.find_early_arriving_claims(
            *read_tables(
                spark, data_dir, "claim_batches", "contracts", "contract_batches"
            )
        )
    )
    pending_claims = early_claims.filter(col("status") == "waiting").select(
        CLAIM_BATCHES.names
    )
    write_table(
        pending_claims, f"{resolve_output_folder(spark, out_dir)}/waiting_claims"
    )
    return early_claims.select(
        "arrival_id",
        "batch_no",
        "claim_id",
        *CLAIM_CONTRACT_KEY,
        "released_batch_no",
        "status",
    )
