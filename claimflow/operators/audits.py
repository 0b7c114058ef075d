"""Reconcile the ledger against published exports, rejected transactions and known contracts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from claimflow.functions.missing import concat_matching_names
from claimflow.functions.money import total
from claimflow.operators.joins import (
    anti_join_aggregated,
    build_lookup_table,
    spread_join,
)
from claimflow.schemas import LEDGER, TRANSACTION_KEY_BY_DIGEST, TRANSACTION_PAYLOAD
from claimflow.sources.parquet import materialize


def compare_with_stored(
    transactions: DataFrame, stored: DataFrame, row_id_col: str
) -> DataFrame:
    """Join each transaction to the stored row with the same key and list the ``differing_columns``.

    If a key has several stored rows, the latest batch is used, with ties broken by the greatest payload.
    If it has none, ``stored_batch_no``, ``stored_value`` and ``differing_columns`` are null.
    """
    join_keys = TRANSACTION_KEY_BY_DIGEST
    transactions = materialize(transactions)
    versions = spread_join(
        stored, build_lookup_table(transactions, join_keys), join_keys, "left_semi"
    )
    latest = build_lookup_table(
        versions,
        join_keys,
        F.max(struct("batch_no", *TRANSACTION_PAYLOAD)).alias("stored"),
    )
    mismatches = {
        name: ~col(name).eqNullSafe(col("stored")[name]) for name in TRANSACTION_PAYLOAD
    }
    return spread_join(
        transactions, latest, join_keys, "left", spread_by=row_id_col
    ).select(
        row_id_col,
        "contract_source_system_id",
        "nse_id",
        "conformed_value",
        col("stored.conformed_value").alias("stored_value"),
        col("stored.batch_no").alias("stored_batch_no"),
        when(isnotnull("stored"), concat_matching_names(mismatches)).alias(
            "differing_columns"
        ),
    )


def compare_exports(exported: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each exported line with the ledger and add a ``finding``: not_stored, same or differs."""
    diff_cols = col("differing_columns")
    finding = (
        when(diff_cols.isNull(), "not_stored")
        .when(diff_cols == "", "same")
        .otherwise("differs")
    )
    return compare_with_stored(exported, ledger, "line_id").withColumn(
        "finding", finding
    )


def find_ledger_conflicts(decisions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each incoming row marked as a ledger conflict with the row already stored or added by an earlier batch."""
    outcome = col("outcome")
    stored = ledger.unionByName(
        decisions.filter(outcome == "added").select(LEDGER.names)
    )
    return compare_with_stored(
        decisions.filter(outcome == "conflict_with_ledger"), stored, "arrival_id"
    )


def find_orphaned_transactions(ledger: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the row count, total value and batch range for each ledger contract id with no matching contract.

    The ledger stores a label instead of the policy system, so ids are matched against contracts from any system.
    """
    contract_totals = ledger.groupBy(
        col("contract_source_system_id").alias("contract_id")
    ).agg(
        count("*").alias("row_count"),
        total("conformed_value").alias("total_value"),
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
    )
    return anti_join_aggregated(contract_totals, contracts, ["contract_id"])
