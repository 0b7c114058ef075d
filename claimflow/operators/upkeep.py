"""Ledger maintenance: detect and repair bad digests from failed lookups and duplicates from replayed runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    when,
)

from claimflow.functions.claim_ids import hash_claim_number
from claimflow.functions.missing import is_missing
from claimflow.operators.joins import (
    build_lookup_table,
    spread_join,
    with_column_evaluated_once,
    with_exists_flag,
    with_possible_duplicate_flag,
)
from claimflow.schemas import (
    LEDGER,
    TRANSACTION_CONTRACT_KEY,
    TRANSACTION_KEY,
    TRANSACTION_PAYLOAD,
)
from claimflow.sources.parquet import materialize


def find_digest_mismatches(ledger: DataFrame) -> DataFrame:
    """Return rows whose ``nse_id`` does not match the digest of their claim number, with the reason in ``finding``."""
    stored = col("nse_id")
    expected = col("expected_nse_id")
    df = ledger.select(
        "batch_no", "contract_source_system_id", "source_system_id", "nse_id"
    )
    df = with_column_evaluated_once(
        df, "expected_nse_id", hash_claim_number(col("source_system_id"))
    )
    finding = (
        when(is_missing(stored), "missing")
        .when(expected.isNull(), "no_number")
        .when(lower(stored) == expected, "wrong_case")
        .otherwise("differs")
    )
    return df.filter(~coalesce(stored == expected, lit(False))).withColumn(
        "finding", finding
    )


def repair_digests(ledger: DataFrame) -> DataFrame:
    """Return all rows, backfilling each null or blank ``nse_id`` unless that would cause a key collision."""
    is_digest_missing = is_missing(col("nse_id"))
    with_digest = ledger.filter(~is_digest_missing)
    without_digest = materialize(
        ledger.filter(is_digest_missing).withColumn(
            "candidate", hash_claim_number(col("source_system_id"))
        )
    )

    join_key = [*TRANSACTION_CONTRACT_KEY, "candidate"]
    candidate_counts = build_lookup_table(
        without_digest, join_key, count("*").alias("claimants")
    )
    existing_matches = spread_join(
        with_digest.withColumnRenamed("nse_id", "candidate"),
        candidate_counts,
        join_key,
        "left_semi",
    )
    flagged = with_exists_flag(
        spread_join(without_digest, candidate_counts, join_key, "left"),
        existing_matches,
        join_key,
        "is_taken",
    )
    repair_status = (
        when(isnull("candidate"), "no_number")
        .when(col("is_taken") | (col("claimants") > 1), "collision")
        .otherwise("filled")
    )
    repaired = flagged.withColumns(
        {
            "repair": repair_status,
            "nse_id": when(repair_status == "filled", col("candidate")).otherwise(
                col("nse_id")
            ),
        }
    )
    return with_digest.withColumn("repair", lit("not_needed")).union(
        repaired.select(*ledger.columns, "repair")
    )


def compact(ledger: DataFrame) -> DataFrame:
    """Deduplicate by key and payload, keeping the earliest row with a count of its ``copies``.

    ``in_conflict`` flags keys that still have multiple payloads. Rows without an ``nse_id`` cannot be
    identified as duplicates, so all are kept. Extra columns take their values from the retained row.
    """
    is_key_missing = is_missing(col("nse_id"))
    extra_columns = [name for name in ledger.columns if name not in LEDGER.names]
    earliest = F.min(
        struct(
            "batch_no",
            isnull("system_timestamp").alias("untimed"),
            "system_timestamp",
            *extra_columns
        )
    )
    keyed = with_possible_duplicate_flag(
        ledger.filter(~is_key_missing), TRANSACTION_KEY
    )
    deduplicated = materialize(
        keyed.filter("may_repeat")
        .groupBy(*TRANSACTION_KEY, *TRANSACTION_PAYLOAD)
        .agg(earliest.alias("earliest"), count("*").alias("copies"))
        .select(*TRANSACTION_KEY, *TRANSACTION_PAYLOAD, "earliest.*", "copies")
    )
    conflicts = build_lookup_table(
        deduplicated, TRANSACTION_KEY, count("*").alias("versions")
    ).filter(col("versions") > 1)
    flagged = spread_join(deduplicated, conflicts, TRANSACTION_KEY, "left").select(
        *ledger.columns, "copies", isnotnull("versions").alias("in_conflict")
    )
    unchanged = (
        keyed.filter(~col("may_repeat"))
        .select(ledger.columns)
        .union(ledger.filter(is_key_missing))
    )
    return flagged.union(unchanged.select(*ledger.columns, lit(1), lit(False)))
