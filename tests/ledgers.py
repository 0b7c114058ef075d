"""Helpers for building small on-disk ledgers in tests."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.loading import load_batches
from claimflow.schemas import LEDGER
from claimflow.sources.ledger import Ledger
from tests.helpers import arrivals, contract, make_df


def make_load_inputs(
    spark: SparkSession, batches: dict[int, list[dict]]
) -> tuple[DataFrame, DataFrame]:
    """Return a claim arrivals DataFrame for the batches and a contracts DataFrame containing only contract 1."""
    return make_df(spark, "claim_batches", arrivals(batches)), make_df(
        spark, "contracts", [contract()]
    )


def build_ledger(
    spark: SparkSession,
    folder: Path,
    *loads: dict[int, list[dict]],
    opening: tuple[dict, ...] = ()
) -> Ledger:
    """Create a ledger and apply the loads in order. Each load contains one or more batches."""
    ledger = Ledger.open(str(folder), make_df(spark, LEDGER, opening))
    for batches in loads:
        load_batches(ledger, *make_load_inputs(spark, batches))
    return ledger


def reopen_ledger(ledger: Ledger) -> Ledger:
    return Ledger(ledger.spark, ledger.folder)
