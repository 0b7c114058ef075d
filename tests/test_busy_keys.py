"""Salting distributes a skewed join key across partitions without changing the join result."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from claimflow.cli import discover_jobs
from claimflow.operators import joins
from claimflow.operators.transactions import transactions_of
from claimflow.sources.tables import read_tables
from tests.helpers import assert_same_rows, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PARTITIONS = 16
JOBS_WITH_SALTED_JOINS = [
    "build_transactions",
    "claim_frequency_by_year",
    "claim_key_map",
    "claims_outside_cover",
    "compact_ledger",
    "enrich_by_lookup",
    "explain_conflicts",
    "join_on_contract_id",
    "label_by_source_system",
    "primary_key_offenders",
    "publish_by_source_system",
    "quarantine_conflicts",
    "reconcile_claims_to_transactions",
    "repair_missing_digests",
    "retry_parked_claims",
    "stream_claims_meet_contracts",
    "stream_transactions",
    "suspected_duplicate_claims",
    "transaction_key_collisions",
    "unmatched_claims",
]


@pytest.fixture
def fixed_partitions(spark) -> Iterator[None]:
    """Disable auto-broadcast and AQE so joins shuffle both sides and partitions are not split or coalesced."""
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(PARTITIONS),
    }
    with settings(spark, NO_BROADCAST | shuffle_conf):
        yield


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return the skewed left side of the join: a third of the rows have key 7 and a sixth have a null key."""
    bucket = col("id") % 6
    key = when(bucket < 2, 7).when(bucket > 2, col("id"))
    return spark.range(30_000).select("id", key.alias("key"))


@pytest.fixture
def others(spark) -> DataFrame:
    """Return the right side of the join: all odd keys, two extra rows for key 7, and a null key."""
    keys_df = spark.range(1, 30_000, 2).union(
        spark.sql("SELECT explode(array(7, 7, NULL))")
    )
    return keys_df.select(col("id").alias("key"), lit("found").alias("note"))


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(rows, others, how):
    plain_df = rows.join(others, "key", how)
    salted_df = joins.spread_join(rows, others, ["key"], how, spread_by="id")
    assert_same_rows(salted_df, plain_df)
    assert (
        largest_partition_share(salted_df)
        < 2 / PARTITIONS
        < 0.3
        < largest_partition_share(plain_df)
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salted_join_distributes_duplicate_rows(spark, others):
    duplicates_df = spark.range(32_000, numPartitions=32).select(
        lit(7).cast("bigint").alias("key")
    )
    assert (
        largest_partition_share(
            joins.spread_join(duplicates_df, others, ["key"], "left_semi")
        )
        < 4 / PARTITIONS
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_salted_join_matches_keys_of_different_types(rows, others):
    int_key_df = others.withColumn("key", col("key").cast("int"))
    assert_same_rows(
        joins.spread_join(rows, int_key_df, ["key"], spread_by="id"),
        rows.join(others, "key"),
    )


def test_only_frequent_keys_are_detected_as_skewed(rows):
    sample_df = joins.sample_for_skew(rows)
    assert len(joins.busy_keys(sample_df, ["key"])) == 2
    assert (
        joins.busy_keys(sample_df, ["id"])
        == joins.busy_keys(sample_df.limit(0), ["key"])
        == []
    )


def test_skips_skew_sampling_when_contracts_are_broadcast(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(
        joins, "busy_keys", lambda sample, keys: pytest.fail("the claims were sampled")
    )
    transactions_of(*read_tables(spark, f"{data_root}/sf0.01", "claims", "contracts"))
