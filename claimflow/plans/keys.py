"""Jobs for transaction key lineage, collision detection and external key service lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import claim_keys, lookups
from claimflow.operators.key_store import KeyStore
from claimflow.operators.loading import list_batch_numbers
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.parquet import write_table
from claimflow.sources.tables import Folders, read_table, read_tables


def claim_key_map(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the mapping from each digest to its claim IDs to ``out_dir/claim_key_map``."""
    key_map = claim_keys.build_key_map(read_table(spark, data_dir, "claims"))
    return write_table(
        key_map, f"{resolve_output_folder(spark, out_dir)}/claim_key_map"
    )


def claim_id_formats(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize the ID formats each claim system sends and how the prefix rules handle them."""
    return claim_keys.summarize_id_formats(read_table(spark, data_dir, "claims"))


def transaction_key_collisions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find key collisions between distinct claims, such as ``CL_7`` and ``RX_7`` on the same contract."""
    return claim_keys.find_key_collisions(
        *read_tables(spark, data_dir, "claims", "contracts")
    )


def enrich_by_lookup(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    service: lookups.LookupService | None = None,
    stems_per_wave: int | None = None,
) -> DataFrame:
    """Enrich each matched arrival with its key from an external service, tolerating failed calls.

    If ``service`` is omitted, recorded responses are used. Failed lookups are logged to
    ``out_dir/failed_lookups``, and a rerun on the same directory requests only unresolved stems. With
    ``stems_per_wave``, responses are checkpointed after roughly that many stems, limiting the work lost in a crash.
    """
    service = service or lookups.make_recorded_service(
        read_table(spark, data_dir, "digest_replies")
    )
    arrivals, contracts = read_tables(spark, data_dir, "claim_batches", "contracts")
    return lookups.enrich_arrivals(
        arrivals,
        contracts,
        service,
        resolve_output_folder(spark, out_dir),
        stems_per_wave,
    )


def maintain_key_store(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    service: lookups.LookupService | None = None,
    calls_per_batch: int = 2,
) -> DataFrame:
    """Persist the external service's keys to ``out_dir/key_store`` batch by batch, retrying unresolved stems.

    The input only needs to contain new batches. If ``service`` is omitted, each stem's recorded responses are
    replayed in order. Returns every stem with its key, arrival batch, resolution batch and call count.
    """
    store = KeyStore(spark, f"{resolve_output_folder(spark, out_dir)}/key_store")
    arrivals = read_table(spark, data_dir, "claim_batches")
    if service is None:
        max_prior_calls = store.pending().agg(F.max("calls")).first()[0] or 0
        max_call_no = max_prior_calls + calls_per_batch * len(
            list_batch_numbers(arrivals)
        )
        service = lookups.make_replay_service(
            read_table(spark, data_dir, "digest_replies"), max_call_no
        )
    store.take_batches(arrivals, service, calls_per_batch)
    return store.stems()


def pending_lookups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the stems that still need a key service lookup, to avoid duplicate requests."""
    return lookups.find_unresolved_stems(
        *read_tables(spark, data_dir, "claim_batches", "digest_replies")
    )


def lookup_outcomes_by_hour(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the key service's successful, empty and failed responses per hour."""
    return lookups.count_hourly_outcomes(read_table(spark, data_dir, "digest_replies"))


def lookup_outages(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List key service outage windows, during which runs will have stored rows without a key."""
    return lookups.find_outages(read_table(spark, data_dir, "digest_replies"))
