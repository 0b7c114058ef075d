"""Approximate aggregations using fixed-size sketches, which need one scan and no shuffle of input rows.

Each task builds a sketch of its own rows. Sketches are merged in two stages, first within shards or
registers and then across them, so no single task receives the sketches of the whole cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    split,
    when,
)

from claimflow.functions.money import from_minor_units, to_minor_units
from claimflow.operators.joins import all_not_null
from claimflow.schemas import CLAIM_CONTRACT_KEY, CLAIM_KEY, TRANSACTION_CLASS
from claimflow.sources.batches import row_hash

PERCENTILES = (25, 50, 75, 95, 99)
_NUM_SHARDS = 256

# Each sketch is sized for a typical error of at most one sixth of the tolerance in its function's docstring.
_REGISTERS = 1 << 14
_REMAINDER_BITS = 48
_QUANTILE_SKETCH_SIZE = 8192
_TRACKED_CONTRACTS_PER_SHARE = 24


def _shard_id() -> Column:
    return (spark_partition_id() % _NUM_SHARDS).alias("lane")


def estimate_distinct_keys(claims: DataFrame) -> DataFrame:
    """Estimate distinct claim and contract counts per contract source system and overall, to within 5%.

    Each key is hashed to one of 16,384 registers, which stores the minimum hash remainder. The estimate
    depends only on those minima, so it is unaffected by duplicates, row order or partitioning.
    """
    keys = {"claim_keys": CLAIM_KEY, "contract_keys": CLAIM_CONTRACT_KEY}
    hashes = posexplode(array(*map(row_hash, keys.values()))).alias("kind", "hash")
    registers = (
        claims.select("contract_source_system", hashes)
        .groupBy(
            "contract_source_system",
            "kind",
            pmod("hash", lit(_REGISTERS)).alias("register"),
        )
        .agg(
            F.min(shiftrightunsigned("hash", 64 - _REMAINDER_BITS)).alias("least"),
            count("*").alias("rows"),
        )
    )
    global_registers = registers.groupBy("kind", "register").agg(
        F.min("least").alias("least"), F.sum("rows").alias("rows")
    )

    def estimate_cardinality(key_index: int) -> Column:
        """Return the maximum likelihood key count, assuming uniformly distributed remainders in each register."""
        filled_registers = count_if(col("kind") == key_index)
        unseen_range = (
            F.sum(when(col("kind") == key_index, col("least"))) / 2**_REMAINDER_BITS
            + _REGISTERS
            - filled_registers
        )
        return coalesce(
            F.round(_REGISTERS * filled_registers / unseen_range), lit(0)
        ).cast("long")

    aggregations = [
        coalesce(F.sum(when(col("kind") == 0, col("rows"))), lit(0)).alias(
            "claim_rows"
        ),
        *[
            estimate_cardinality(key_index).alias(name)
            for key_index, name in enumerate(keys)
        ],
    ]
    system_estimates = registers.groupBy(
        lit(False).alias("is_total"), "contract_source_system"
    ).agg(*aggregations)
    return system_estimates.unionByName(
        global_registers.agg(lit(True).alias("is_total"), *aggregations),
        allowMissingColumns=True,
    )


def estimate_value_quantiles(
    ledger: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per transaction type and direction. Each is a stored value within 0.2% rank error."""
    minor_units = to_minor_units(col("conformed_value"))
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        ledger.filter(isnotnull("conformed_value"))
        .groupBy(*TRANSACTION_CLASS, _shard_id())
        .agg(
            count("*").alias("rows"),
            kll_sketch_agg_bigint(minor_units, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(TRANSACTION_CLASS)
        .agg(
            F.sum("rows").alias("row_count"),
            kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "*",
            posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)).alias(
                "index", "units"
            ),
        )
        .select(
            *TRANSACTION_CLASS,
            get(lit(list(percentiles)), "index").alias("percentile"),
            "row_count",
            from_minor_units(col("units")).alias("quantile_value"),
        )
    )


def find_heavy_hitter_contracts(claims: DataFrame, share_denominator: int) -> DataFrame:
    """Return every contract with at least ``1 / share_denominator`` of all claims, and none with under half that share."""
    max_items_tracked = lit(share_denominator * _TRACKED_CONTRACTS_PER_SHARE)
    contract_key = concat_ws(" ", "contract_id", "contract_source_system")
    shard_sketches = (
        claims.filter(all_not_null(CLAIM_CONTRACT_KEY))
        .groupBy(_shard_id())
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", contract_key, max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    key_parts = split("item", " ", 2)
    # Spark cannot merge an empty set of sketches. Grouping by a constant yields no groups for empty input.
    return (
        shard_sketches.groupBy(lit(True).alias("everything"))
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(
            "total_rows",
            inline(
                call_function(
                    "approx_top_k_estimate", col("sketch"), lit(2 * share_denominator)
                )
            ),
        )
        .filter(col("count") * share_denominator >= 0.75 * col("total_rows"))
        .select(
            key_parts[1].alias("contract_source_system"),
            key_parts[0].cast("bigint").alias("contract_id"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
