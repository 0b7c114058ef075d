"""Contract-level claim reports: statements, coverage checks, duplicate claims and linked contracts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lag,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from claimflow.functions import codes
from claimflow.functions.money import to_total_type
from claimflow.operators.components import connected_components
from claimflow.operators.joins import (
    all_not_null,
    build_lookup_table,
    find_possible_duplicates,
    spread_join,
)
from claimflow.operators.matching import with_claim_join_keys, join_contracts
from claimflow.schemas import CLAIM_CONTRACT_KEY, CLAIM_KEY
from claimflow.sources.parquet import materialize

# Sentinel beyond any valid date, so open-ended periods need no special handling.
_OPEN_END_DAYS = 2**40


def build_contract_statements(contracts: DataFrame, claims: DataFrame) -> DataFrame:
    """Return each contract's claim count, totals by direction and loss date range, even if it has no claims."""
    direction = codes.transaction_direction(col("claim_id"))
    amounts = {
        f"{name.lower()}_amount": when(direction == name, col("amount"))
        for name in codes.ALL_DIRECTIONS
    }
    totals = claims.groupBy(CLAIM_CONTRACT_KEY).agg(
        count("*").alias("claim_rows"),
        *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        F.min("date_of_loss").alias("first_loss"),
        F.max("date_of_loss").alias("last_loss"),
    )
    contract_keys = (
        with_claim_join_keys(contracts).select(CLAIM_CONTRACT_KEY).distinct()
    )
    return (
        contract_keys.join(totals, CLAIM_CONTRACT_KEY, "left")
        .fillna({"claim_rows": 0})
        .withColumns({name: to_total_type(name) for name in amounts})
        .withColumnRenamed("contract_source_system", "source_system")
    )


def outside_cover(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return matched claims with a loss date outside all of their contract's periods, adding ``days_outside``."""
    day = col("day")
    first_day = col("first_day")
    last_day = col("last_day")
    periods = with_claim_join_keys(contracts).select(
        *CLAIM_CONTRACT_KEY,
        coalesce(unix_date("insured_period_from"), lit(-_OPEN_END_DAYS)).alias(
            "first_day"
        ),
        coalesce(unix_date("insured_period_to"), lit(_OPEN_END_DAYS)).alias("last_day"),
    )
    # Nearly every claim falls within its contract's longest period, so one lookup filters out most of them.
    longest_period = F.max(
        struct((last_day - first_day).alias("length"), first_day, last_day)
    ).alias("longest")
    candidates = materialize(
        join_contracts(
            claims, build_lookup_table(periods, CLAIM_CONTRACT_KEY, longest_period)
        )
        .withColumn("day", unix_date("date_of_loss").cast("bigint"))
        .filter(~day.between(col("longest.first_day"), col("longest.last_day")))
        .drop("longest")
    )
    distances = _days_to_nearest_period(candidates, periods).filter(
        col("days_outside") > 0
    )
    uncovered_claims = spread_join(candidates, distances, [*CLAIM_CONTRACT_KEY, "day"])
    return uncovered_claims.select(*claims.columns, col("days_outside").cast("int"))


def _days_to_nearest_period(losses: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the days to the nearest period for each contract and loss date; 0 or less if inside a period.

    A period with its midpoint after the loss date can only miss it by starting too late, and any other only by
    ending too early. Windowing over the sorted midpoints and dates therefore avoids joining dates to periods.
    """
    day = col("day")
    timeline = (
        periods.withColumn("twice_middle", col("first_day") + col("last_day"))
        .unionByName(
            losses.select(*CLAIM_CONTRACT_KEY, day, (2 * day).alias("twice_middle")),
            allowMissingColumns=True,
        )
        .groupBy(*CLAIM_CONTRACT_KEY, "twice_middle")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.max(day).alias("day"),
        )
    )
    contract_window = Window.partitionBy(CLAIM_CONTRACT_KEY)
    days_before = (
        F.min("first_day").over(contract_window.orderBy(desc("twice_middle"))) - day
    )
    days_after = day - F.max("last_day").over(contract_window.orderBy("twice_middle"))
    distances = timeline.select(
        *CLAIM_CONTRACT_KEY, day, least(days_before, days_after).alias("days_outside")
    )
    return distances.filter(day.isNotNull())


def find_duplicate_claims(claims: DataFrame, max_gap_days: int) -> DataFrame:
    """Find clusters of claims with the same contract and amount, nearby loss dates and multiple claim ids.

    Clustering runs on distinct dates, so each window partition holds at most one row per calendar day.
    """
    loss_key = [*CLAIM_CONTRACT_KEY, "amount"]
    eligible = claims.filter(
        all_not_null([*CLAIM_CONTRACT_KEY, "claim_id", "date_of_loss"])
        & (col("amount") > 0)
    )
    candidates = materialize(
        find_possible_duplicates(eligible, loss_key)
        .groupBy(*loss_key, "date_of_loss", "claim_id")
        .count()
    )

    window = Window.partitionBy(loss_key).orderBy("date_of_loss")
    gap_days = datediff("date_of_loss", lag("date_of_loss").over(window))
    start = when(gap_days.isNull() | (gap_days > max_gap_days), col("date_of_loss"))
    clusters = (
        candidates.select(*loss_key, "date_of_loss")
        .distinct()
        .withColumn("first_loss", F.max(start).over(window))
    )
    return (
        spread_join(candidates, clusters, [*loss_key, "date_of_loss"])
        .groupBy(*loss_key, "first_loss")
        .agg(
            F.max("date_of_loss").alias("last_loss"),
            count_distinct("claim_id").alias("claim_ids"),
            F.sum("count").alias("claim_rows"),
            F.min("claim_id").alias("first_claim_id"),
        )
        .filter(col("claim_ids") > 1)
    )


def find_linked_contract_groups(claims: DataFrame) -> DataFrame:
    """Group contracts linked by shared claims, returning each with its group's lowest contract key and size."""
    claim_id_columns = ["source_system", "claim_id"]
    contract_key = struct("contract_id", "contract_source_system")
    claim_keys = claims.filter(all_not_null(CLAIM_KEY)).select(CLAIM_KEY)

    # Linking a claim's contracts to a single hub gives the same components as linking every pair.
    candidates = materialize(
        find_possible_duplicates(claim_keys, claim_id_columns).distinct()
    ).withColumn("a", contract_key)
    hubs = build_lookup_table(candidates, claim_id_columns, F.min("a").alias("b"))
    edges = (
        spread_join(candidates, hubs, claim_id_columns)
        .filter(col("a") != col("b"))
        .select("a", "b")
        .distinct()
    )

    components = materialize(connected_components(edges))
    groups = build_lookup_table(
        components, ["label"], F.min("node").alias("lowest"), count("*").alias("size")
    )
    linked_contracts = spread_join(components, groups, ["label"]).select(
        "node.*", "lowest", "size"
    )
    group_key = coalesce("lowest", contract_key)
    return (
        claim_keys.select(CLAIM_CONTRACT_KEY)
        .distinct()
        .join(linked_contracts, CLAIM_CONTRACT_KEY, "left")
        .select(
            *CLAIM_CONTRACT_KEY,
            group_key["contract_source_system"].alias("group_system"),
            group_key["contract_id"].alias("group_contract_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
