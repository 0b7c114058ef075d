"""Match claims to contracts and diagnose unmatched claims.

A claim matches the contract rows that have its ``contract_id`` and whose ``source_system`` is its
``contract_source_system``. Strings are compared exactly, and null keys never match.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    overlay,
    sequence,
    translate,
    trim,
    when,
)

from claimflow.functions.money import total
from claimflow.functions.times import utc_month
from claimflow.operators.joins import (
    anti_join_aggregated,
    all_not_null,
    build_lookup_table,
    spread_join,
    with_exists_flag,
)
from claimflow.schemas import CLAIM_CONTRACT_KEY
from claimflow.sources.parquet import materialize
from claimflow.sources.sizes import get_broadcast_threshold

# An id has up to 19 digits, and the row for each of its masks takes about 100 bytes in a hash table.
_MASK_BYTES_PER_ID = 19 * 100


def with_claim_join_keys(contracts: DataFrame) -> DataFrame:
    """Rename the contract join keys to their claim column names and drop rows with a null key."""
    renamed = contracts.withColumnRenamed("source_system", "contract_source_system")
    return renamed.filter(all_not_null(CLAIM_CONTRACT_KEY))


def join_contracts(
    claims: DataFrame,
    contracts: DataFrame,
    how: str = "inner",
    spread_by: str = "claim_id",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join claims to contract rows that use the claims' join key names. Hot keys are salted across all tasks."""
    # With the id first, most sort comparisons only need to compare a single number.
    join_keys = ["contract_id", "contract_source_system"]
    joined = spread_join(claims, contracts, join_keys, how, spread_by, sample)
    return joined.select(
        *claims.columns,
        *[name for name in joined.columns if name not in claims.columns],
    )


def pair_with_contracts(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row per matching claim and contract, so duplicate contract rows fan out their claims.

    A contract's ``creation_date`` is renamed to ``contract_creation_date``.
    """
    keyed_contracts = with_claim_join_keys(contracts).withColumnRenamed(
        "creation_date", "contract_creation_date"
    )
    return join_contracts(claims, keyed_contracts)


def filter_matched_claims(
    claims: DataFrame, contracts: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Keep the claims that match at least one contract row, without fan-out. Salting a stream requires ``sample``."""
    contract_keys = build_lookup_table(
        with_claim_join_keys(contracts), CLAIM_CONTRACT_KEY
    )
    return join_contracts(claims, contract_keys, "left_semi", sample=sample)


def with_match_flag(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``matched``: whether the claim matches any contract row."""
    return with_match_count(claims, contracts).select(
        *claims.columns, (col("matches") > 0).alias("matched")
    )


def with_match_count(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add ``matches``: the number of contract rows that the claim matches."""
    counts = build_lookup_table(
        with_claim_join_keys(contracts), CLAIM_CONTRACT_KEY, count("*").alias("matches")
    )
    return join_contracts(claims, counts, "left").fillna({"matches": 0})


def pair_on_contract_id(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join claims to contracts on ``contract_id`` only; ``same_system`` flags matches on the full key."""
    candidates = contracts.withColumnsRenamed(
        {
            "source_system": "found_source_system",
            "creation_date": "contract_creation_date",
        }
    )
    same_system = coalesce(
        col("contract_source_system") == col("found_source_system"), lit(False)
    )
    return spread_join(
        claims, candidates, ["contract_id"], spread_by="claim_id"
    ).select(
        *claims.columns,
        *candidates.drop("contract_id").columns,
        same_system.alias("same_system"),
    )


def compute_join_coverage(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute id-only and full-key join cardinality per contract source system, without building the pairs."""
    claim_count = col("rows")
    matches = col("matches")
    counts_by_key = (
        with_claim_join_keys(contracts)
        .groupBy(CLAIM_CONTRACT_KEY)
        .agg(count("*").alias("matches"))
    )
    counts_by_id = contracts.groupBy("contract_id").agg(count("*").alias("id_matches"))
    return (
        claims.groupBy(CLAIM_CONTRACT_KEY)
        .agg(count("*").alias("rows"))
        .join(counts_by_key, CLAIM_CONTRACT_KEY, "left")
        .join(counts_by_id, "contract_id", "left")
        .fillna(0, ["matches", "id_matches"])
        .groupBy("contract_source_system")
        .agg(
            F.sum(claim_count).alias("claim_rows"),
            F.sum(claim_count * col("id_matches")).alias("id_pairs"),
            F.sum(claim_count * matches).alias("key_pairs"),
            F.sum(when(matches > 0, claim_count).otherwise(0)).alias("matched_rows"),
            F.sum(when(matches == 0, claim_count).otherwise(0)).alias("unmatched_rows"),
        )
    )


def explain_unmatched(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the unmatched claims, with a ``reason`` based on the closest partial match."""
    unmatched = join_contracts(
        claims,
        build_lookup_table(with_claim_join_keys(contracts), CLAIM_CONTRACT_KEY),
        "left_anti",
    )
    unmatched = materialize(unmatched).withColumn(
        "spelling", _normalize_system_name("contract_source_system")
    )
    normalized_keys = contracts.select(
        "contract_id", _normalize_system_name("source_system").alias("spelling")
    )
    unmatched = with_exists_flag(
        unmatched, normalized_keys, ["contract_id", "spelling"], "misspelled"
    )
    unmatched = with_exists_flag(unmatched, contracts, ["contract_id"], "id_exists")
    reason = (
        when(~all_not_null(CLAIM_CONTRACT_KEY), "null_key")
        .when(col("misspelled"), "system_spelling")
        .when(col("id_exists"), "other_system")
        .otherwise("no_contract")
    )
    return unmatched.select(*claims.columns, reason.alias("reason"))


def _normalize_system_name(column: str) -> Column:
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)


def suggest_contracts(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """For each unmatched contract key, find the ids in the same system that differ by one digit.

    Two distinct ids differ by one digit if and only if they are equal after masking one position.
    At most ten ids share a mask, so joining on the mask avoids an all-pairs comparison.
    """
    contract_keys = (
        with_claim_join_keys(contracts).select(CLAIM_CONTRACT_KEY).distinct()
    )
    referenced_keys = (
        claims.filter(all_not_null(CLAIM_CONTRACT_KEY))
        .groupBy(CLAIM_CONTRACT_KEY)
        .agg(count("*").alias("claim_rows"))
    )
    unmatched_keys = materialize(
        anti_join_aggregated(referenced_keys, contract_keys, CLAIM_CONTRACT_KEY)
    )

    # Spark estimates one mask per id, so without a hint it may broadcast either side when it is far too large.
    # Broadcast the unmatched ids if they fit, to avoid shuffling the contract masks; otherwise use a sort-merge join.
    can_broadcast = (
        unmatched_keys.count() * _MASK_BYTES_PER_ID
        <= get_broadcast_threshold(unmatched_keys)
    )
    candidate_masks = _with_masks(contract_keys).withColumnRenamed(
        "contract_id", "candidate"
    )
    candidates = (
        _with_masks(unmatched_keys)
        .hint("broadcast" if can_broadcast else "merge")
        .join(candidate_masks, ["mask", "contract_source_system"])
        .groupBy(CLAIM_CONTRACT_KEY)
        .agg(count("*").alias("candidates"), F.min("candidate").alias("candidate"))
    )
    return unmatched_keys.join(candidates, CLAIM_CONTRACT_KEY, "left").select(
        *unmatched_keys.columns,
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_contract_id"),
    )


def _with_masks(df: DataFrame) -> DataFrame:
    id_string = col("contract_id").cast("string")
    first_digit_pos = when(col("contract_id") < 0, 2).otherwise(1)
    positions = df.select(
        "*", explode(sequence(first_digit_pos, length(id_string))).alias("position")
    )
    return positions.select(
        *df.columns, overlay(id_string, lit("?"), "position").alias("mask")
    )


def reconcile(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Reconcile input claims with output transactions by row count and amount, per source system and month."""
    matches = col("matches")
    amount = col("amount")
    weights = {
        "claim": lit(1),
        "dropped": (matches == 0).cast("int"),
        "extra": greatest(matches - 1, lit(0)),
        "transaction": matches,
    }
    # Pre-aggregate by match count to avoid high-precision decimal multiplication for every claim.
    totals_by_match_count = (
        with_match_count(claims, contracts)
        .groupBy(
            "source_system", utc_month("creation_date").alias("creation_month"), matches
        )
        .agg(count("*").alias("rows"), F.sum(amount).alias("amount"))
    )
    measures = []
    for name, weight in weights.items():
        measures.append(F.sum(col("rows") * weight).alias(f"{name}_rows"))
        measures.append(total(amount * weight).alias(f"{name}_amount"))
    return totals_by_match_count.groupBy("source_system", "creation_month").agg(
        *measures
    )
