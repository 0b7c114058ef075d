"""Track changes to contracts and claims across batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimflow.operators.joins import all_not_null, build_lookup_table
from claimflow.operators.matching import with_claim_join_keys, join_contracts
from claimflow.operators.ordered import (
    MAX_GROUP_ROWS,
    NextValue,
    OrderedGroups,
    PreviousValue,
    RunningTotal,
)
from claimflow.schemas import (
    ARRIVAL_ORDER,
    CLAIM_CONTRACT_KEY,
    CLAIM_KEY,
    CONTRACT_KEY,
    CONTRACT_TERMS,
    CONTRACTS,
)

# Sort columns for deduplicating a contract's extract rows; the row that sorts highest is kept.
_EXTRACT_PRECEDENCE = [
    "creation_date",
    "insured_period_to",
    "insured_period_from",
    "contract_type",
]


def get_current_terms(contracts: DataFrame) -> DataFrame:
    """Return the latest ``CONTRACT_TERMS`` for each contract in an extract, keyed by ``CLAIM_CONTRACT_KEY``."""
    latest = F.max(struct(*_EXTRACT_PRECEDENCE)).alias("latest")
    return build_lookup_table(
        with_claim_join_keys(contracts), CLAIM_CONTRACT_KEY, latest
    ).select(*CLAIM_CONTRACT_KEY, *[f"latest.{name}" for name in CONTRACT_TERMS])


def merge_contracts(
    contracts: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert changes into the extract, returning one current row per contract and both inputs' null-key rows.

    A contract's latest change takes precedence over earlier changes and over the extract.
    """
    combined = changes.unionByName(contracts, allowMissingColumns=True)
    has_key = all_not_null(CONTRACT_KEY)
    # Extract rows have a null batch number and nulls sort first, so a single max applies both precedence rules.
    latest = F.max(struct("batch_no", "change_id", *_EXTRACT_PRECEDENCE))
    action = (
        when(isnull("batch_no"), "kept")
        .when(col("in_extract"), "updated")
        .otherwise("inserted")
    )
    merged = (
        combined.filter(has_key)
        .groupBy(CONTRACT_KEY)
        .agg(latest.alias("winner"), bool_or(isnull("change_id")).alias("in_extract"))
        .select(*CONTRACT_KEY, "winner.*", "in_extract")
        .select(
            *CONTRACTS.names,
            action.alias("merge_action"),
            col("batch_no").alias("last_batch_no"),
        )
    )
    return merged, combined.filter(~has_key)


def contract_versions(
    changes: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history: one version per change that altered a contract's terms, with its validity range."""
    terms = struct(*CONTRACT_TERMS)
    keyed = changes.filter(all_not_null(CONTRACT_KEY)).select(
        *CONTRACT_KEY, "received_at", "change_id", *CONTRACT_TERMS
    )
    groups = OrderedGroups.of(
        keyed, CONTRACT_KEY, ["received_at", "change_id"], max_group_rows
    )
    changed = (
        groups.scan(keyed, before=PreviousValue(terms))
        .filter(~col("before").eqNullSafe(terms))
        .drop("before")
    )
    versions = groups.scan(
        changed, version_no=RunningTotal(lit(1)), known_to=NextValue(col("received_at"))
    )
    return versions.select(
        *CONTRACT_KEY,
        col("version_no").cast("int"),
        "change_id",
        *CONTRACT_TERMS,
        col("received_at").alias("known_from"),
        "known_to",
    )


def contract_as_of_arrival(
    arrivals: DataFrame,
    changes: DataFrame,
    contracts: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the contract terms known as of each arrival's ``received_at``, along with their ``origin``.

    This as-of join unions arrivals and versions into one timeline per contract, so each arrival reads
    only the preceding version instead of being joined to every version.
    """
    null_change_id = lit(None).cast("bigint").alias("change_id")
    timeline = (
        with_claim_join_keys(changes)
        .select(
            *CLAIM_CONTRACT_KEY,
            "received_at",
            "change_id",
            struct("change_id", *CONTRACT_TERMS).alias("version"),
        )
        .unionByName(
            get_current_terms(contracts).select(
                *CLAIM_CONTRACT_KEY,
                struct(null_change_id, *CONTRACT_TERMS).alias("version"),
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            arrivals.select(*CLAIM_CONTRACT_KEY, "received_at", "arrival_id"),
            allowMissingColumns=True,
        )
    )
    # Nulls sort first, so the extract precedes all timestamps and a change precedes arrivals with the same timestamp.
    sort_columns = ["received_at", "arrival_id", "change_id"]
    contract_keys = arrivals.select(CLAIM_CONTRACT_KEY).union(
        with_claim_join_keys(changes).select(CLAIM_CONTRACT_KEY)
    )
    groups = OrderedGroups.of(
        contract_keys, CLAIM_CONTRACT_KEY, sort_columns, max_group_rows
    )
    origin = (
        when(isnull("known"), "none")
        .when(isnull("known.change_id"), "extract")
        .otherwise("change")
    )
    return (
        groups.scan(timeline, known=PreviousValue(col("version")))
        .filter(isnotnull("arrival_id"))
        .select("arrival_id", origin.alias("origin"), "known.*")
    )


def adjustment_entries(
    arrivals: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return an opening entry per claim, plus an adjustment for each later arrival that changes its amount."""
    amount = col("new_amount")
    prev_amount = col("before")
    keyed = (
        arrivals.filter(all_not_null(CLAIM_KEY))
        .fillna({"amount": 0})
        .withColumnRenamed("amount", "new_amount")
    )
    keyed = keyed.select("arrival_id", "batch_no", *CLAIM_KEY, amount)
    groups = OrderedGroups.of(keyed, CLAIM_KEY, ARRIVAL_ORDER, max_group_rows)
    changed = groups.scan(keyed, before=PreviousValue(amount)).filter(
        ~prev_amount.eqNullSafe(amount)
    )
    return groups.scan(changed, entry_no=RunningTotal(lit(1))).select(
        "arrival_id",
        "batch_no",
        *CLAIM_KEY,
        when(prev_amount.isNull(), "opening").otherwise("adjustment").alias("entry"),
        col("entry_no").cast("int"),
        amount,
        (amount - coalesce(prev_amount, lit(0))).alias("booked_amount"),
    )


def find_early_arriving_claims(
    arrivals: DataFrame, contracts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return arrivals whose contract was unknown as of their batch, with the batch that delivered it, if any."""
    contract_records = with_claim_join_keys(
        changes.unionByName(contracts, allowMissingColumns=True)
    )
    first_seen = build_lookup_table(
        contract_records,
        CLAIM_CONTRACT_KEY,
        bool_or(isnull("change_id")).alias("in_extract"),
        F.min("batch_no").alias("released_batch_no"),
    )
    released_batch_no = col("released_batch_no")
    was_known = coalesce(
        col("in_extract") | (released_batch_no <= col("batch_no")), lit(False)
    )
    status = (
        when(released_batch_no.isNotNull(), "released")
        .when(all_not_null(CLAIM_CONTRACT_KEY), "waiting")
        .otherwise("no_key")
    )
    early_arrivals = join_contracts(arrivals, first_seen, "left").filter(~was_known)
    return early_arrivals.select(
        *arrivals.columns, released_batch_no, status.alias("status")
    )
