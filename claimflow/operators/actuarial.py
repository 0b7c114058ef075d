"""Actuarial metrics: claim frequency, reporting lag and loss development.

Window functions here run over data aggregated by year or day, so the date range bounds their partition size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    make_date,
    map_from_entries,
    product,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from claimflow.functions.money import to_total_type
from claimflow.functions.times import reporting_lag, utc_year
from claimflow.operators.joins import build_lookup_table
from claimflow.operators.matching import with_claim_join_keys, join_contracts
from claimflow.schemas import CLAIM_CONTRACT_KEY

_DAYS_PER_YEAR = 365
LAG_PERCENTILES = (50, 90, 99)


def build_development_triangle(claims: DataFrame) -> DataFrame:
    """Compute incremental and cumulative claim counts and amounts per loss year and development year."""
    loss_year = col("loss_year")
    development_year = col("development_year")
    cells = (
        claims.withColumn("loss_year", F.year("date_of_loss"))
        .withColumn("development_year", utc_year("creation_date") - loss_year)
        .filter(development_year >= 0)
        .groupBy(loss_year, development_year)
        .agg(
            struct(F.count("*").alias("rows"), F.sum("amount").alias("amount")).alias(
                "cell"
            )
        )
    )
    cells_by_loss_year = cells.groupBy(loss_year).agg(
        map_from_entries(collect_list(struct(development_year, "cell"))).alias("cells"),
        F.max(loss_year + development_year).alias("last_entry_year"),
    )
    valuation_year = F.max("last_entry_year").over(Window.partitionBy())
    cell = try_element_at("cells", development_year)
    cumulative_window = Window.partitionBy(loss_year).orderBy(development_year)
    return (
        cells_by_loss_year.withColumn("age", valuation_year - loss_year)
        .select(
            loss_year,
            "cells",
            explode(sequence(lit(0), "age")).alias("development_year"),
        )
        .select(
            loss_year,
            development_year,
            coalesce(cell["rows"], lit(0)).alias("claim_rows"),
            to_total_type(cell["amount"]).alias("new_amount"),
        )
        .withColumns(
            {
                "cumulative_rows": F.sum("claim_rows").over(cumulative_window),
                "cumulative_amount": to_total_type(
                    F.sum("new_amount").over(cumulative_window)
                ),
            }
        )
    )


def estimate_chain_ladder(claims: DataFrame, num_loss_years: int) -> DataFrame:
    """Estimate ultimate amounts and reserves for the latest loss years using the chain-ladder method."""
    amount = col("cumulative_amount")
    next_amount = col("next_amount")
    loss_year_window = Window.partitionBy("loss_year")
    triangle = (
        build_development_triangle(claims.filter(isnotnull("amount")))
        .withColumn("age", F.max("development_year").over(loss_year_window))
        .withColumn(
            "next_amount",
            lead(amount).over(loss_year_window.orderBy("development_year")),
        )
        .filter(col("age") < num_loss_years)
    )
    link_ratio = try_divide(
        F.sum(next_amount).cast("double"), F.sum(when(next_amount.isNotNull(), amount))
    )
    latest_diagonal = when(
        next_amount.isNull(), struct("loss_year", amount.alias("reported_amount"))
    )
    ultimate = col("reported_amount") * col("development_factor")
    return (
        triangle.groupBy("development_year")
        .agg(
            coalesce(link_ratio, lit(1.0)).alias("growth"),
            F.max(latest_diagonal).alias("latest"),
        )
        .withColumn(
            "development_factor",
            product("growth").over(Window.orderBy(desc("development_year"))),
        )
        .filter(isnotnull("latest"))
        .select("latest.*", "development_factor")
        .withColumns(
            {"ultimate_amount": ultimate, "reserve": ultimate - col("reported_amount")}
        )
    )


def compute_claim_frequency(
    contracts: DataFrame, claims: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute claims per contract-year of exposure, by policy system and year."""
    start = col("start")
    end = col("end")
    year = col("cover_year")
    cover_periods = build_lookup_table(
        with_claim_join_keys(contracts),
        CLAIM_CONTRACT_KEY,
        F.min("insured_period_from").alias("start"),
        F.max("insured_period_to").alias("end"),
    ).filter(
        (start <= end) & (F.year(start) <= last_year) & (F.year(end) >= first_year)
    )

    cover_years = sequence(
        greatest(F.year(start), lit(first_year)), least(F.year(end), lit(last_year))
    )
    first_day = greatest(start, make_date(year, lit(1), lit(1)))
    last_day = least(end, make_date(year, lit(12), lit(31)))
    group_cols = ["contract_source_system", "cover_year"]
    exposure = (
        cover_periods.select("*", explode(cover_years).alias("cover_year"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("contracts_in_force"),
            F.sum(datediff(last_day, first_day) + 1).alias("exposure_days"),
        )
    )
    claim_counts = (
        join_contracts(claims, cover_periods)
        .filter(col("date_of_loss").between(start, end))
        .groupBy("contract_source_system", F.year("date_of_loss").alias("cover_year"))
        .agg(F.count("*").alias("claim_rows"))
    )
    return (
        exposure.join(claim_counts, group_cols, "left")
        .fillna({"claim_rows": 0})
        .withColumn(
            "frequency", _DAYS_PER_YEAR * col("claim_rows") / col("exposure_days")
        )
        .withColumnRenamed("contract_source_system", "source_system")
    )


def compute_lag_percentiles(claims: DataFrame) -> DataFrame:
    """Compute exact percentiles of the reporting lag in days, per claim system and creation year."""
    group_cols = ["source_system", "creation_year"]
    lag, count = col("lag"), col("count")
    histogram = (
        claims.dropna(subset=["date_of_loss", "creation_date"])
        .groupBy(
            "source_system",
            utc_year("creation_date").alias("creation_year"),
            reporting_lag().alias("lag"),
        )
        .count()
    )
    window = Window.partitionBy(group_cols)
    ranked = histogram.withColumns(
        {
            "so_far": F.sum(count).over(window.orderBy(lag)),
            "all": F.sum(count).over(window),
        }
    )
    return ranked.groupBy(group_cols).agg(
        F.sum(count).alias("claim_rows"),
        F.sum(when(lag < 0, count).otherwise(0)).alias("negative_lags"),
        *[
            F.min(when(100 * col("so_far") >= percentile * col("all"), lag)).alias(
                f"lag_p{percentile}"
            )
            for percentile in LAG_PERCENTILES
        ],
        F.max(lag).alias("lag_max"),
    )
