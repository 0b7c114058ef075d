"""Jobs that ingest external data and conform it to the fixed schemas.

Feeds may be Parquet, CSV or JSON Lines. Corrupt lines that cannot be parsed into columns are written to
``out_dir/damaged_contracts`` or ``damaged_claims`` with their raw text, and are excluded from the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimflow.operators.feeds import (
    CLAIM_FEED,
    CONTRACT_FEED,
    union_feed_lines,
    load_feed,
)
from claimflow.operators.loading import assign_monthly_batches, next_batch_number
from claimflow.operators.published_lines import (
    get_valid_transactions,
    parse_published_lines,
)
from claimflow.sources.feed_files import read_feed
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.parquet import cached, write_table
from claimflow.sources.tables import Folders, read_table, read_tables


def load_contracts(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Cast the contract feed and write it to ``out_dir/contracts``, routing invalid lines to ``rejected_contracts``.

    Returns every line; ``bad_columns`` lists its invalid columns and is '' for accepted lines.
    """
    lines = read_feed(spark, data_dir, CONTRACT_FEED.name)
    return union_feed_lines(
        *load_feed(lines, CONTRACT_FEED, resolve_output_folder(spark, out_dir))
    )


def load_claims(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Cast the claim feed and write it to ``out_dir/claims``, routing invalid lines to ``rejected_claims``.

    Returns every line; ``bad_columns`` lists its invalid columns and is '' for accepted lines.
    """
    lines = read_feed(spark, data_dir, CLAIM_FEED.name)
    return union_feed_lines(
        *load_feed(lines, CLAIM_FEED, resolve_output_folder(spark, out_dir))
    )


def load_published_json(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Read old JSON exports into ``out_dir/transactions``, and broken lines into ``rejected_lines``.

    Returns every line with its ``status``.
    """
    folder = resolve_output_folder(spark, out_dir)
    with cached(
        parse_published_lines(read_table(spark, data_dir, "export_lines"))
    ) as lines:
        accepted = write_table(get_valid_transactions(lines), f"{folder}/transactions")
        rejected = write_table(
            lines.filter(col("status") != "ok"), f"{folder}/rejected_lines"
        )
    return rejected.drop("json_line").unionByName(
        accepted.withColumn("status", lit("ok"))
    )


def assign_batch_ids(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write a full claims extract partitioned into monthly batches, numbered after the ledger's latest batch."""
    claims, ledger = read_tables(spark, data_dir, "claims", "ledger")
    batches = assign_monthly_batches(claims, next_batch_number(ledger))
    # Rebalance so that each task does not write a small file to every monthly partition. Large months are split.
    rebalanced = batches.hint("rebalance", "batch_no")
    return write_table(
        rebalanced, f"{resolve_output_folder(spark, out_dir)}/claims", "batch_no"
    )
