"""Classify incoming transactions as new, duplicate or conflicting."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimflow.functions.claim_ids import hash_claim_id
from claimflow.functions.codes import DEFAULT_LABEL
from claimflow.operators.joins import (
    anti_join_aggregated,
    all_not_null,
    build_lookup_table,
    sample_for_skew,
    spread_join,
)
from claimflow.operators.matching import with_match_flag
from claimflow.operators.narrowing import (
    prefilter_by_key_hash,
    filter_bucketed_by_key_hash,
)
from claimflow.operators.transactions import (
    DEFAULT_RULES,
    MappingRules,
    to_transactions,
)
from claimflow.schemas import ARRIVAL_ORDER, TRANSACTION_PAYLOAD, TRANSACTIONS
from claimflow.schemas import TRANSACTION_KEY_BY_DIGEST as KEY
from claimflow.sources.ledger import KEYS, INCOMING_TRANSACTION_SCHEMA, Ledger, key_hash
from claimflow.sources.parquet import materialize
from claimflow.sources.sizes import is_broadcastable

QUARANTINE_REASONS = ("null_key", "conflict_with_ledger", "conflict_in_batch")

_ARRIVAL_COLUMNS = ["arrival_id", "batch_no", "claim_id"]

# Either a plain DataFrame or a ledger. A ledger's key index is used when available.
StoredTransactions = DataFrame | Ledger


def classify_arrivals(
    arrivals: DataFrame,
    contracts: DataFrame,
    stored: StoredTransactions,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Map each incoming claim to a transaction and set its ``outcome`` to the first matching case:

    - ``unmatched``: it has no matching contract.
    - ``null_key``: it has no claim id.
    - ``duplicate``: its key and payload already exist in ``stored`` or were added by an earlier batch.
    - ``conflict_with_ledger``: its key is already stored with a different payload.
    - ``conflict_in_batch``: its batch contains different payloads for its key.
    - ``added``: it is the first arrival with its key in the batch; later ones are duplicates.

    Equivalent to loading the batches sequentially, but ``stored`` is scanned once and only its rows that
    match an incoming key are shuffled. Most keys occur once and are added without conflict resolution.
    """
    incoming = to_transactions(
        with_match_flag(arrivals, contracts), [*_ARRIVAL_COLUMNS, "matched"], rules
    )
    has_key = col("matched") & isnotnull("nse_id")
    incoming = materialize(incoming.withColumn("key_hash", key_hash()))
    keyed = incoming.filter(has_key)
    duplicate_hashes = (
        keyed.groupBy("key_hash").count().filter(col("count") > 1).select("key_hash")
    )
    existing = (
        prefilter_stored_rows(stored, keyed)
        .select(*KEY, payload().alias("payload"))
        .distinct()
    )
    keys_to_check = materialize(
        existing.withColumn("key_hash", key_hash()).unionByName(
            duplicate_hashes, allowMissingColumns=True
        )
    )
    existing = keys_to_check.filter(isnotnull("nse_id")).drop("key_hash")

    join = partial(
        spread_join,
        keyed,
        keys_to_check.select("key_hash"),
        ["key_hash"],
        spread_by="arrival_id",
    )
    classified = [
        incoming.filter(~has_key).withColumn(
            "outcome", when(col("matched"), "null_key").otherwise("unmatched")
        ),
        join(how="left_anti").withColumn("outcome", lit("added")),
        materialize(
            resolve_conflicts(
                materialize(join(how="left_semi").drop("key_hash", "matched")), existing
            )
        ),
    ]
    return reduce(
        DataFrame.union,
        [
            df.select(*_ARRIVAL_COLUMNS, *TRANSACTIONS.names, "outcome")
            for df in classified
        ],
    )


def prefilter_stored_rows(stored: StoredTransactions, hashes: DataFrame) -> DataFrame:
    """Return the key and payload of stored rows whose ``key_hash`` is in ``hashes``. May include false positives."""
    if isinstance(stored, Ledger) and stored.key_buckets:
        return filter_bucketed_by_key_hash(stored.read(KEYS), hashes)
    return prefilter_by_key_hash(
        _as_dataframe(stored).filter(isnotnull("nse_id")), key_hash(), hashes
    )


def payload() -> Column:
    return struct(*TRANSACTION_PAYLOAD)


def resolve_conflicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add ``outcome`` to matched arrivals with non-null keys. ``existing`` holds the stored payloads for those keys."""
    candidates = incoming.withColumn("payload", payload())
    winner = col("winner")
    added_in_earlier_batch = winner["batch_no"] < col("batch_no")
    outcome = (
        when(col("is_copy"), "duplicate")
        .when(col("is_stored"), "conflict_with_ledger")
        .when(
            added_in_earlier_batch & (winner["payload"] == col("payload")), "duplicate"
        )
        .when(added_in_earlier_batch, "conflict_with_ledger")
        .when(winner["arrival_id"] == col("arrival_id"), "added")
        .when(winner["batch_no"] == col("batch_no"), "duplicate")
        .otherwise("conflict_in_batch")
    )
    join = partial(
        spread_join,
        how="left",
        spread_by="arrival_id",
        sample=sample_for_skew(candidates),
    )
    flagged = join(
        candidates, existing.withColumn("is_copy", lit(True)), [*KEY, "payload"]
    )
    return join(flagged, _select_key_winners(candidates, existing), KEY).select(
        *incoming.columns, outcome.alias("outcome")
    )


def _select_key_winners(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each key's ``is_stored`` flag and ``winner``, the first arrival in its earliest conflict-free batch."""
    conflict_free = (
        candidates.groupBy(*KEY, "batch_no")
        .agg(
            F.min("arrival_id").alias("arrival_id"),
            F.min("payload").alias("payload"),
            F.max("payload").alias("other_payload"),
        )
        .filter(col("payload") == col("other_payload"))
        .select(*KEY, struct(*ARRIVAL_ORDER, "payload").alias("offer"))
    )
    return build_lookup_table(
        conflict_free.unionByName(existing.drop("payload"), allowMissingColumns=True),
        KEY,
        bool_or(isnull("offer")).alias("is_stored"),
        F.min("offer").alias("winner"),
    )


def get_quarantined_arrivals(classified: DataFrame) -> DataFrame:
    """Return the classified arrivals that need manual review, with ``outcome`` renamed to ``reason``."""
    return classified.filter(
        col("outcome").isin(*QUARANTINE_REASONS)
    ).withColumnRenamed("outcome", "reason")


def with_dropped_duplicate(classified: DataFrame) -> DataFrame:
    """Add a ``dropped`` struct holding the transaction and claim id for duplicates, and null otherwise."""
    return classified.withColumn(
        "dropped",
        when(col("outcome") == "duplicate", struct(*INCOMING_TRANSACTION_SCHEMA.names)),
    )


def with_incoming_key(arrivals: DataFrame) -> DataFrame:
    """Add ``nse_id``, keeping only arrivals with a complete transaction key (``contract_id``, ``nse_id``)."""
    keyed = arrivals.filter(all_not_null(["contract_id", "claim_id"]))
    return keyed.withColumn("nse_id", hash_claim_id(col("claim_id")))


def get_stored_keys(stored: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Return the keys stored under ``label``, using the same column names as :func:`with_incoming_key`."""
    filtered = stored.filter(
        (col("contract_source_system") == label) & isnotnull("nse_id")
    )
    return filtered.select(
        col("contract_source_system_id").alias("contract_id"), "nse_id"
    )


def deduplicate_new_arrivals(
    arrivals: DataFrame, stored: StoredTransactions, label: str = DEFAULT_LABEL
) -> DataFrame:
    """Return the first arrival for each key that is not yet stored, with the key's row count in ``copies``."""
    key_columns = ["contract_id", "nse_id"]
    earliest = F.min(struct(*ARRIVAL_ORDER, "claim_id", "amount"))
    incoming = (
        with_incoming_key(arrivals)
        .groupBy(key_columns)
        .agg(earliest.alias("first"), count("*").alias("copies"))
    )
    if is_broadcastable(
        stored_keys := get_stored_keys(_as_dataframe(stored), label).withColumn(
            "is_stored", lit(True)
        )
    ):
        # An anti join would be pushed down below the digest projection and compute the digest twice.
        new_arrivals = incoming.join(stored_keys, key_columns, "left").filter(
            isnull("is_stored")
        )
    else:
        stored_key_exprs = {
            "contract_source_system": lit(label),
            "contract_source_system_id": col("contract_id"),
        }
        incoming = materialize(
            incoming.withColumns(stored_key_exprs).select(
                *incoming.columns, key_hash().alias("key_hash")
            )
        )
        new_arrivals = anti_join_aggregated(
            incoming,
            get_stored_keys(prefilter_stored_rows(stored, incoming), label),
            key_columns,
        )
    return new_arrivals.select(
        *key_columns,
        "first.arrival_id",
        "first.batch_no",
        "first.claim_id",
        "first.amount",
        "copies",
    )


def _as_dataframe(stored: StoredTransactions) -> DataFrame:
    return stored.transactions() if isinstance(stored, Ledger) else stored
