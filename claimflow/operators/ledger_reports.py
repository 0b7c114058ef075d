"""Reports on stored transactions.

Each report aggregates first. The windows that follow see one row per date, year or batch, so their size
is bounded by the time span covered, regardless of ledger size or contract skew.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    year,
)

from claimflow.functions import codes
from claimflow.functions.money import to_total_type, total
from claimflow.schemas import TRANSACTION_CLASS, TRANSACTION_CONTRACT_KEY
from claimflow.sources.parquet import materialize

_TRAILING_DAYS = 365


def summarize_business_dates(ledger: DataFrame) -> DataFrame:
    """Return each business date with its volume and the number of days since the previous one."""
    previous_date = lag("business_date").over(Window.orderBy("business_date"))
    return (
        ledger.groupBy("business_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("creation_date").alias("creation_times"),
        )
        .withColumn("days_since_previous", datediff("business_date", previous_date))
    )


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Roll up totals by month, direction and type; ``depth`` is the number of grouping levels used."""
    levels = ["business_month", "transaction_direction", "transaction_type"]
    depth = len(levels) - bit_count(grouping_id())
    measures = {
        "row_count": F.sum("rows"),
        "contract_count": count_distinct(*TRANSACTION_CONTRACT_KEY),
        "total_value": total("value"),
        "largest_value": F.max("largest"),
    }
    # Pre-aggregate by contract, because the rollup replicates each input row once per depth.
    return (
        ledger.withColumn("business_month", trunc("business_date", "month"))
        .groupBy(*levels, *TRANSACTION_CONTRACT_KEY)
        .agg(
            count("*").alias("rows"),
            F.sum("conformed_value").alias("value"),
            F.max("conformed_value").alias("largest"),
        )
        .rollup(*levels)
        .agg(
            depth.alias("depth"), *[expr.alias(name) for name, expr in measures.items()]
        )
        .select("depth", *levels, *measures)
    )


def get_top_contracts(ledger: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` contracts by total value per business year, with their share of the year's total."""
    transactions = ledger.dropna(
        subset=["business_date", "conformed_value"]
    ).withColumn("business_year", year("business_date"))
    contract_totals = transactions.groupBy(
        "business_year", *TRANSACTION_CONTRACT_KEY
    ).agg(count("*").alias("row_count"), total("conformed_value").alias("total_value"))
    # Filtering on the rank lets each task keep only its local top N rows before the shuffle.
    rank_window = Window.partitionBy("business_year").orderBy(
        desc("total_value"), "contract_source_system_id", "contract_source_system"
    )
    top_contracts = contract_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    year_totals = transactions.groupBy("business_year").agg(
        F.sum("conformed_value").cast("double").alias("year_value")
    )
    return top_contracts.join(year_totals, "business_year").select(
        "business_year",
        "place",
        *TRANSACTION_CONTRACT_KEY,
        "row_count",
        "total_value",
        try_divide(col("total_value").cast("double"), "year_value").alias("year_share"),
    )


def compute_running_balances(ledger: DataFrame) -> DataFrame:
    """Compute the daily total, running balance and trailing-year total per contract and business date."""
    window = Window.partitionBy(TRANSACTION_CONTRACT_KEY).orderBy(
        unix_date("business_date")
    )
    value_sum = F.sum("day_value")
    return (
        ledger.filter(isnotnull("business_date"))
        .groupBy(*TRANSACTION_CONTRACT_KEY, "business_date")
        .agg(count("*").alias("day_rows"), total("conformed_value").alias("day_value"))
        .withColumns(
            {
                "balance": to_total_type(
                    value_sum.over(window.rangeBetween(Window.unboundedPreceding, 0))
                ),
                "trailing_year_value": to_total_type(
                    value_sum.over(window.rangeBetween(1 - _TRAILING_DAYS, 0))
                ),
            }
        )
    )


def compute_balances_by_batch(ledger: DataFrame) -> DataFrame:
    """Compute the rows and value each batch added per business year, and the year's balance after that batch."""
    batch_year_totals = materialize(
        ledger.groupBy("batch_no", year("business_date").alias("business_year")).agg(
            count("*").alias("rows"), F.sum("conformed_value").alias("value")
        )
    )
    batch_numbers = batch_year_totals.agg(collect_set("batch_no")).scalar()
    later_batches = (
        batch_year_totals.groupBy("business_year")
        .agg(F.min("batch_no").alias("first_batch_no"))
        .withColumn("batches", batch_numbers)
        .select("business_year", "first_batch_no", explode("batches").alias("batch_no"))
        .filter(col("batch_no") > col("first_batch_no"))
    )
    cumulative_window = Window.partitionBy("business_year").orderBy("batch_no")
    return (
        batch_year_totals.unionByName(later_batches, allowMissingColumns=True)
        .groupBy("batch_no", "business_year")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("added_rows"),
            total("value").alias("added_value"),
        )
        .withColumns(
            {
                "balance_rows": F.sum("added_rows").over(cumulative_window),
                "balance_value": to_total_type(
                    F.sum("added_value").over(cumulative_window)
                ),
            }
        )
    )


def compute_mix_drift(arrivals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each batch's type and direction distribution with the ledger's, using total variation distance."""
    classes = list(product(codes.ALL_TYPES, codes.ALL_DIRECTIONS))

    def count_class(txn_type: str, direction: str) -> Column:
        return count_if(
            (col("transaction_type") == txn_type)
            & (col("transaction_direction") == direction)
        )

    ledger_shares = array(
        *[coalesce(try_divide(count_class(*c), count("*")), lit(0.0)) for c in classes]
    )
    class_stats = [
        struct(
            lit(txn_type).alias("transaction_type"),
            lit(direction).alias("transaction_direction"),
            count_class(txn_type, direction).alias("claim_rows"),
            (count_class(txn_type, direction) / count("*")).alias("batch_share"),
        )
        for txn_type, direction in classes
    ]
    classified = arrivals.select(
        "batch_no",
        codes.transaction_type(col("claim_type")).alias("transaction_type"),
        codes.transaction_direction(col("claim_id")).alias("transaction_direction"),
    )
    share_diff = F.abs(col("batch_share") - col("ledger_share"))
    return (
        classified.groupBy("batch_no")
        .agg(array(*class_stats).alias("cell"))
        .withColumn(
            "ledger_share", ledger.select(TRANSACTION_CLASS).agg(ledger_shares).scalar()
        )
        .select("batch_no", inline(arrays_zip("cell", "ledger_share")))
        .select("batch_no", "cell.*", "ledger_share")
        .withColumn(
            "batch_distance", F.sum(share_diff).over(Window.partitionBy("batch_no")) / 2
        )
    )
