"""Approximate jobs that trade a small, documented error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import sketches
from claimflow.operators.conflicts import get_stored_keys, with_incoming_key
from claimflow.operators.key_summary import KeySummary
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.tables import Folders, read_table


def approx_distinct_keys(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate distinct claim and contract counts per system, as an early warning of duplicate keys."""
    return sketches.estimate_distinct_keys(read_table(spark, data_dir, "claims"))


def approx_value_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the quartiles and tail quantiles of ledger values by type and direction."""
    return sketches.estimate_value_quantiles(read_table(spark, data_dir, "ledger"))


def approx_busiest_contracts(
    spark: SparkSession, data_dir: Folders, one_in: int = 1000
) -> DataFrame:
    """Find heavy-hitter contracts that account for at least ``1 / one_in`` of all claims, with estimated counts."""
    return sketches.find_heavy_hitter_contracts(
        read_table(spark, data_dir, "claims"), one_in
    )


def approx_ledger_screen(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    summary_dir: str | None = None,
) -> DataFrame:
    """Flag arrivals whose key may exist in the ledger, so that only those need an exact comparison.

    A summary of the ledger's keys is written to ``out_dir/key_summary``. As long as the ledger is
    unchanged, later runs can pass that directory as ``summary_dir`` to skip reading the ledger.
    """
    if summary_dir is None:
        stored_keys = get_stored_keys(read_table(spark, data_dir, "ledger"))
        summary = KeySummary.build(
            stored_keys, f"{resolve_output_folder(spark, out_dir)}/key_summary"
        )
    else:
        summary = KeySummary.load(spark, summary_dir)
    incoming = with_incoming_key(read_table(spark, data_dir, "claim_batches"))
    return summary.screen(incoming.select("arrival_id", "contract_id", "nse_id"))
