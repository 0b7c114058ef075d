"""Persist keys from the external lookup service across batches so resolved keys are never requested again."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from claimflow.functions.missing import is_missing
from claimflow.operators.lookups import LookupService, lookup_text, parse_replies
from claimflow.operators.narrowing import prefilter_by_key_hash
from claimflow.schemas import INT, LONG, TEXT, table
from claimflow.sources.batches import (
    BatchFolder,
    compute_batch_checksums,
    get_pending_batches,
)
from claimflow.sources.folders import scratch_block
from claimflow.sources.parquet import materialize, read_partitions, write_table
from claimflow.sources.sizes import is_broadcastable

PENDING_SCHEMA = table(lookup_text=TEXT, first_batch_no=INT, calls=LONG)
KEYS_SCHEMA = table(PENDING_SCHEMA, nse_id=TEXT, batch_no=INT)
FAILED_CALLS_SCHEMA = table(
    lookup_text=TEXT,
    call_no=LONG,
    cause=TEXT,
    http_status=INT,
    error=TEXT,
    batch_no=INT,
)


class KeyStore:
    """Manages the ``keys``, ``pending`` and ``failed_calls`` tables under ``folder``, each partitioned by batch.

    Keys are written last and mark a batch as committed. A run that fails before then can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._keys = BatchFolder(spark, f"{folder}/keys", KEYS_SCHEMA)

    def keys(self) -> DataFrame:
        """Return every stored key with the batch that stored it."""
        return self._keys.read()

    def pending(self) -> DataFrame:
        """Return the stems still unresolved after the latest batch."""
        return read_partitions(
            self._spark, f"{self._folder}/pending", self._parts()[-1:], PENDING_SCHEMA
        )

    def failed_calls(self) -> DataFrame:
        """Return all failed calls with their ``cause``: no_reply, no_response, http_error, bad_body or no_digest."""
        return read_partitions(
            self._spark,
            f"{self._folder}/failed_calls",
            self._parts(),
            FAILED_CALLS_SCHEMA,
        )

    def stems(self) -> DataFrame:
        """Return every stem seen so far. ``nse_id`` and ``resolved_batch_no`` are null for pending stems."""
        stems = self.keys().unionByName(self.pending(), allowMissingColumns=True)
        return stems.select(
            "lookup_text",
            "nse_id",
            "first_batch_no",
            col("batch_no").alias("resolved_batch_no"),
            "calls",
        )

    def take_batches(
        self, arrivals: DataFrame, service: LookupService, calls_per_batch: int = 2
    ) -> None:
        """Process new batches in ascending order, looking up each batch's new stems and any still pending.

        Each stem is requested until a response contains a digest, at most ``calls_per_batch`` times per batch.
        Replaying a committed batch is a no-op. If its stems have changed, or a new batch is older than a committed
        one, an error is raised before any call is made.
        """
        if calls_per_batch < 1:
            raise ValueError("a stem needs at least one call per batch")
        with scratch_block(self._spark):
            stems = materialize(arrivals.select("batch_no", lookup_text()).distinct())
            committed = self._keys.finished()
            new_batches = get_pending_batches(
                compute_batch_checksums(stems, ["lookup_text"]), committed, self._folder
            )
            if new_batches and committed and min(new_batches) < max(committed):
                raise ValueError(
                    f"{self._folder} has gone on to batch {max(committed)}, and cannot take {min(new_batches)}"
                )
            for batch_no, checksum in sorted(new_batches.items()):
                with scratch_block(self._spark):
                    unresolved = self._without_key(
                        stems.filter(col("batch_no") == batch_no).dropna()
                    )
                    self._store(
                        _call_with_retries(unresolved, service, calls_per_batch),
                        batch_no,
                        checksum,
                    )

    def _without_key(self, stems: DataFrame) -> DataFrame:
        """Return the pending stems plus any stems in the batch that are not yet in the store."""
        pending = self.pending()
        resolved = self.keys().select("lookup_text")
        if not is_broadcastable(resolved):
            stem_hash = xxhash64("lookup_text")
            resolved = prefilter_by_key_hash(
                resolved,
                stem_hash,
                materialize(stems.select(stem_hash.alias("key_hash"))),
            )
        new_stems = stems.join(
            resolved.union(pending.select("lookup_text")), "lookup_text", "left_anti"
        )
        return materialize(
            pending.union(new_stems.select("lookup_text", "batch_no", lit(0)))
        )

    def _store(self, attempts: list[DataFrame], batch_no: int, checksum: str) -> None:
        calls = reduce(DataFrame.union, attempts)
        has_failed = isnotnull("cause")
        failed = (
            calls.filter(has_failed)
            .withColumnRenamed("calls", "call_no")
            .select(FAILED_CALLS_SCHEMA.names[:-1])
        )
        write_table(failed, f"{self._folder}/failed_calls/batch_no={batch_no}")
        write_table(
            attempts[-1].filter(has_failed).select(PENDING_SCHEMA.names),
            f"{self._folder}/pending/batch_no={batch_no}",
        )
        self._keys.add(
            calls.filter(~has_failed).withColumn("batch_no", lit(batch_no)),
            {batch_no: checksum},
        )

    def _parts(self) -> list[str]:
        return [f"batch_no={batch_no}" for batch_no in sorted(self._keys.finished())]


def _call_with_retries(
    stems: DataFrame, service: LookupService, max_attempts: int
) -> list[DataFrame]:
    """Return one DataFrame per attempt with each call's ``nse_id`` or failure ``cause``. Only failures are retried."""
    cause = (
        when(~col("replied"), "no_reply")
        .when(col("verdict") != "ok", col("verdict"))
        .when(is_missing(col("digest")), "no_digest")
    )
    attempts = []
    for _ in range(max_attempts):
        stems = stems.select(PENDING_SCHEMA.names).withColumn("calls", col("calls") + 1)
        replies = parse_replies(
            service(stems.select("lookup_text", col("calls").alias("call_no")))
        )
        joined = stems.join(replies, "lookup_text", "left").fillna({"replied": False})
        result_columns = [
            col("digest").alias("nse_id"),
            cause.alias("cause"),
            "http_status",
            "error",
        ]
        attempts.append(
            materialize(joined.select(*PENDING_SCHEMA.names, *result_columns))
        )
        stems = attempts[-1].filter(isnotnull("cause"))
    return attempts
