"""Validate delivered claims files and append their transactions to the existing output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
)

from claimflow.functions.missing import is_empty_string, concat_matching_names
from claimflow.operators import checks
from claimflow.operators.joins import spread_join
from claimflow.operators.loading import list_batch_numbers
from claimflow.operators.matching import with_match_count
from claimflow.operators.transactions import (
    DEFAULT_RULES,
    MappingRules,
    to_transactions,
)
from claimflow.schemas import (
    CLAIM_KEY,
    INT,
    LONG,
    REQUIRED_TRANSACTION_COLUMNS,
    TRANSACTIONS,
    table,
)
from claimflow.sources.batches import EMPTY_CHECKSUM, BatchFolder, get_pending_batches
from claimflow.sources.parquet import materialize, replace_batches
from claimflow.sources.tables import require_schema

APPENDED_SCHEMA = table(table(delivery_id=LONG, batch_no=INT), TRANSACTIONS)
_DELIVERY_KEY = ["delivered_in", "delivery_id"]


def append_if_valid(
    arrivals: DataFrame,
    deliveries: DataFrame,
    contracts: DataFrame,
    output_dir: str,
    batch_no: int | None = None,
    file_format: str = "parquet",
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Append transactions from the deliveries that pass every check, and return the full output table.

    Rows are written under ``batch_no``, which defaults to each delivery's own batch number. A failed
    delivery is skipped entirely and recorded with its failed checks. Rows are staged before validation,
    so the rows written are exactly those validated. Reruns are idempotent: a reused batch number must
    contain the same rows, in which case it is a no-op.
    """
    output = BatchFolder(
        arrivals.sparkSession,
        f"{output_dir}/transactions",
        APPENDED_SCHEMA,
        file_format,
    )
    batch_numbers = list_batch_numbers(arrivals) if batch_no is None else [batch_no]
    batch_cols = {
        "delivered_in": col("batch_no"),
        "batch_no": coalesce(lit(batch_no).cast("int"), "batch_no"),
    }
    enriched = with_match_count(arrivals.withColumns(batch_cols), contracts)
    passthrough_cols = [
        *_DELIVERY_KEY,
        "batch_no",
        "matches",
        "claim_type",
        struct(*CLAIM_KEY).alias("claim_key"),
    ]
    staged = materialize(to_transactions(enriched, passthrough_cols, rules))
    require_schema(staged, APPENDED_SCHEMA, "transactions")

    failed = materialize(_find_failed_deliveries(staged, deliveries))
    valid = spread_join(
        staged.filter(col("matches") > 0),
        failed.select(_DELIVERY_KEY),
        _DELIVERY_KEY,
        "left_anti",
        "nse_id",
    )
    checksums = dict.fromkeys(batch_numbers, EMPTY_CHECKSUM) | output.checksums(valid)
    if pending := list(get_pending_batches(checksums, output.finished(), output_dir)):
        replace_batches(
            failed.filter(col("batch_no").isin(pending)),
            f"{output_dir}/failed_deliveries",
            pending,
        )
        output.add(valid, checksums)
    return output.read()


def _find_failed_deliveries(staged: DataFrame, deliveries: DataFrame) -> DataFrame:
    is_matched = col("matches") > 0
    observed = staged.groupBy("batch_no", *_DELIVERY_KEY).agg(
        count("*").alias("rows"),
        count_if(is_empty_string(col("claim_type"))).alias("blank_types"),
        checks.distinct_keys(["claim_key"]).alias("keys"),
        F.max("matches").alias("most_matches"),
        *[
            bool_or(is_matched & isnull(name)).alias(name)
            for name in REQUIRED_TRANSACTION_COLUMNS
        ],
    )
    failures = {
        "row_count": col("rows") != col("declared_rows"),
        "blank_count": col("blank_types") != col("declared_blank_types"),
        "primary_key": col("keys") < col("rows"),
        "one_contract": col("most_matches") > 1,
        **{f"not_null:{name}": col(name) for name in REQUIRED_TRANSACTION_COLUMNS},
    }
    joined = observed.join(deliveries.drop("batch_no"), "delivery_id", "left")
    check_results = joined.select(
        "batch_no",
        *_DELIVERY_KEY,
        concat_matching_names(failures).alias("failed_checks"),
    )
    return check_results.filter(col("failed_checks") != "")
