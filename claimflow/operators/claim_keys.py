"""Analyze the effect of excluding the claim id prefix and source system from the transaction key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from claimflow.functions.claim_ids import id_prefix, id_stem, stem_form, stem_number
from claimflow.functions.codes import transaction_direction
from claimflow.functions.md4 import md4_hex
from claimflow.functions.money import total
from claimflow.operators.joins import (
    build_lookup_table,
    find_possible_duplicates,
    spread_join,
)
from claimflow.operators.matching import filter_matched_claims
from claimflow.schemas import CLAIM_KEY
from claimflow.sources.parquet import materialize


def build_key_map(claims: DataFrame) -> DataFrame:
    """Return each distinct claim id with its parsed parts, its digest and the number of ids sharing that digest."""
    claim_id, stem = col("claim_id"), col("stem")
    id_counts = (
        claims.filter(claim_id.isNotNull())
        .groupBy(claim_id)
        .agg(count("*").alias("claim_rows"))
    )
    ids = materialize(id_counts.withColumn("stem", id_stem(claim_id)))
    shared_stems = build_lookup_table(ids, ["stem"], count("*").alias("ids")).filter(
        col("ids") > 1
    )
    return spread_join(ids, shared_stems, ["stem"], "left").select(
        claim_id,
        id_prefix(claim_id).alias("prefix"),
        stem,
        stem_number(stem).alias("claim_number"),
        md4_hex(stem).alias("nse_id"),
        "claim_rows",
        coalesce("ids", lit(1)).alias("ids_with_key"),
    )


def summarize_id_formats(claims: DataFrame) -> DataFrame:
    """Count claim rows by source system, id prefix and stem format, with an example id for each group."""
    claim_id = col("claim_id")
    return (
        claims.withColumn("stem", id_stem(claim_id))
        .groupBy(
            "source_system",
            id_prefix(claim_id).alias("prefix"),
            stem_form(col("stem")).alias("stem_form"),
        )
        .agg(count("*").alias("claim_rows"), F.min(claim_id).alias("example_id"))
        .select(
            "source_system",
            "prefix",
            "stem_form",
            transaction_direction(col("prefix")).alias("transaction_direction"),
            "claim_rows",
            "example_id",
        )
    )


def find_key_collisions(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the transaction keys that would be shared by two or more distinct matched claims.

    Equal stems produce equal digests, so only the colliding stems are hashed.
    """
    key_columns = ["contract_id", "stem"]
    keyed_claims = claims.filter(isnotnull("claim_id")).withColumn(
        "stem", id_stem(col("claim_id"))
    )
    claim_totals = materialize(
        find_possible_duplicates(keyed_claims, key_columns)
        .groupBy(*CLAIM_KEY, "stem")
        .agg(count("*").alias("rows"), F.sum("amount").alias("amount"))
    )
    aggregates = {
        "claim_count": count("*"),
        "claim_rows": F.sum("rows"),
        "first_claim_id": F.min("claim_id"),
        "last_claim_id": F.max("claim_id"),
        "total_amount": total("amount"),
    }
    return (
        filter_matched_claims(claim_totals, contracts)
        .groupBy(key_columns)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .filter(col("claim_count") > 1)
        .select("contract_id", md4_hex(col("stem")).alias("nse_id"), *aggregates)
    )
