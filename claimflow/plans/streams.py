"""Jobs that replay stored tables through the streams, restarting partway through.

They backfill a new stream's tables from historical data. To continue from there, point the same stream
class at a live landing folder; see :class:`claimflow.streaming.stream.Stream`.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.ledger import Ledger
from claimflow.sources.tables import Folders, read_ledger, read_table, read_tables
from claimflow.streaming.loads import ClaimFeedStream, LedgerStream, TransactionStream
from claimflow.streaming.monitors import (
    ContractAlertStream,
    DailyTotalStream,
    LateContractStream,
)
from claimflow.streaming.stream import Stream, replay
from claimflow.streaming.versions import DistinctClaimStream, LatestClaimStream


def stream_transactions(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Transform incoming claims into transactions, appending each exactly once."""
    contracts, past_claims = read_tables(spark, data_dir, "contracts", "claim_batches")
    stream = TransactionStream(
        spark, resolve_output_folder(spark, out_dir), contracts, past_claims
    )
    return _replay_inputs(stream, data_dir, col("batch_no"))


def stream_incremental_load(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load incoming batches into ``out_dir/ledger`` and return each record's load outcome."""
    folder = resolve_output_folder(spark, out_dir)
    ledger = Ledger.open(f"{folder}/ledger", read_ledger(spark, data_dir, folder))
    return _replay_inputs(
        LedgerStream(folder, ledger, read_table(spark, data_dir, "contracts")),
        data_dir,
        col("batch_no"),
    )


def stream_load_claim_feed(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming raw claims, quarantine invalid ones, and report valid and invalid totals per system."""
    return _replay_inputs(
        ClaimFeedStream(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        col("line_id"),
    )


def stream_dedupe_claims(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate redelivered claims while keeping corrections."""
    return _replay_inputs(
        DistinctClaimStream(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        col("batch_no"),
    )


def stream_latest_claims(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming claims so that each correction replaces the previous version."""
    return _replay_inputs(
        LatestClaimStream(spark, resolve_output_folder(spark, out_dir)),
        data_dir,
        col("batch_no"),
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    late_after_days: int = 7,
) -> DataFrame:
    """Maintain daily claim counts and amounts by direction, counting late-arriving claims separately."""
    stream = DailyTotalStream(
        spark, resolve_output_folder(spark, out_dir), timedelta(days=late_after_days)
    )
    return _replay_inputs(stream, data_dir, col("batch_no"))


def stream_claims_meet_contracts(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    within_days: int = 14,
) -> DataFrame:
    """Find claims whose contract arrives or changes up to ``within_days`` days after the claim."""
    past_claims = read_table(spark, data_dir, "claim_batches")
    stream = LateContractStream(
        spark,
        resolve_output_folder(spark, out_dir),
        timedelta(days=within_days),
        past_claims,
    )
    return _replay_inputs(stream, data_dir, unix_micros("received_at"))


def stream_contract_alerts(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    threshold: Decimal = Decimal(100_000),
) -> DataFrame:
    """Emit one alert per contract when the running total of its delivered claims first reaches ``threshold``."""
    return _replay_inputs(
        ContractAlertStream(spark, resolve_output_folder(spark, out_dir), threshold),
        data_dir,
        col("batch_no"),
    )


def _replay_inputs(stream: Stream, data_dir: Folders, order_col: Column) -> DataFrame:
    return replay(
        stream,
        {name: read_table(stream.spark, data_dir, name) for name in stream.inputs},
        order_col,
    )
