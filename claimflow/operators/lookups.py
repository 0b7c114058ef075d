"""Look up transaction keys in an external service, for sources whose keys cannot be computed locally.

A service is a function from a DataFrame of distinct ``lookup_text`` values to one reply for each. Use
:func:`make_live_service` to call a real one and :func:`make_recorded_service` to replay a request log. A caller
that manages its own retries adds a ``call_no`` column, and then gets exactly one call per text.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from claimflow.functions.claim_ids import id_stem
from claimflow.functions.json_text import json_field, json_string, with_json_fields
from claimflow.functions.missing import is_missing
from claimflow.functions.times import utc_hour
from claimflow.operators.joins import anti_join_aggregated, spread_join
from claimflow.operators.matching import filter_matched_claims
from claimflow.operators.service_calls import (
    REPLIES_SCHEMA,
    ServiceCaller,
    CallPolicy,
    Fetch,
)
from claimflow.schemas import INT, TEXT, table
from claimflow.sources.folders import (
    list_names,
    create_scratch_folder,
    generate_unique_name,
)
from claimflow.sources.parquet import materialize, read_partitions, write_table

LookupService = Callable[[DataFrame], DataFrame]

DIGEST_FIELD = "Digest"
_FIRST_ERROR_STATUS = 400
_LOOKUP_RESULTS_SCHEMA = table(
    lookup_text=TEXT, nse_id=TEXT, outcome=TEXT, http_status=INT, error=TEXT
)


def make_recorded_service(replies: DataFrame) -> LookupService:
    """Create a service that returns the latest recorded reply for each lookup text."""
    latest = replies.groupBy("lookup_text").agg(
        F.max(struct("requested_at", "request_id", "http_status", "reply_body")).alias(
            "reply"
        )
    )
    return _make_service_from_replies(latest, ["lookup_text"])


def make_replay_service(replies: DataFrame, max_call_no: int) -> LookupService:
    """Create a service that returns a text's nth recorded reply on its nth call. The call fails if there is none.

    ``max_call_no`` is the highest possible call number; it lets each task drop later replies before the shuffle.
    """
    call_no = row_number().over(
        Window.partitionBy("lookup_text").orderBy("requested_at", "request_id")
    )
    reply = struct("http_status", "reply_body")
    numbered = replies.select(
        "lookup_text", call_no.alias("call_no"), reply.alias("reply")
    )
    return _make_service_from_replies(
        materialize(numbered.where(col("call_no") <= max_call_no)),
        ["lookup_text", "call_no"],
    )


def _make_service_from_replies(
    replies: DataFrame, join_keys: list[str]
) -> LookupService:
    def look_up(texts: DataFrame) -> DataFrame:
        return texts.join(replies, join_keys, "left").select(
            "lookup_text",
            isnotnull("reply").alias("replied"),
            "reply.http_status",
            "reply.reply_body",
            lit(None).cast("string").alias("error"),
        )

    return look_up


def make_live_service(
    fetch: Fetch,
    tasks: int = 8,
    calls_per_task: int = 8,
    policy: CallPolicy = CallPolicy(),
) -> LookupService:
    """Create a service that runs ``fetch(text) -> (http_status, body)`` on the executors.

    At most ``tasks`` times ``calls_per_task`` calls run concurrently. ``policy`` sets the rate limit and the number
    of retries after an exception, timeout, throttling or server error. ``fetch`` should have a timeout; its last
    exception is recorded as that text's error and does not fail the job.
    """

    def look_up(texts: DataFrame) -> DataFrame:
        effective_policy = (
            replace(policy, attempts=1) if "call_no" in texts.columns else policy
        )
        caller = ServiceCaller(fetch, effective_policy, tasks, calls_per_task)
        replies = texts.repartition(tasks, "lookup_text").mapInArrow(
            caller.replies, from_arrow_schema(REPLIES_SCHEMA)
        )
        # Materialize the replies immediately so that downstream steps and retries do not repeat the calls.
        return materialize(replies)

    return look_up


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add each reply's ``verdict`` (no_response, http_error, bad_body or ok) and its ``digest``.

    The digest of an ok reply is '' if the field is absent, and null if it is not a string.
    """
    status = col("http_status")
    raw_digest = json_field(col("fields"), DIGEST_FIELD)
    verdict = (
        when(status.isNull(), "no_response")
        .when(status >= _FIRST_ERROR_STATUS, "http_error")
        .when(isnull("fields"), "bad_body")
        .otherwise("ok")
    )
    digest = when(
        verdict == "ok",
        when(raw_digest.isNull(), "").otherwise(json_string(raw_digest)),
    )
    return with_json_fields(replies, "reply_body").select(
        *replies.columns, verdict.alias("verdict"), digest.alias("digest")
    )


def enrich_arrivals(
    arrivals: DataFrame,
    contracts: DataFrame,
    service: LookupService,
    folder: str,
    chunk_size: int | None = None,
) -> DataFrame:
    """Return each matched arrival with the service's ``nse_id`` for its claim id stem and the lookup ``outcome``."""
    requests = filter_matched_claims(arrivals, contracts).select(
        "arrival_id", "contract_id", lookup_text()
    )
    return with_service_keys(requests, service, folder, chunk_size)


def lookup_text() -> Column:
    """Return the claim id stem, which is the value sent to the service."""
    return id_stem(col("claim_id")).alias("lookup_text")


def with_service_keys(
    requests: DataFrame,
    service: LookupService,
    folder: str,
    chunk_size: int | None = None,
) -> DataFrame:
    """Add ``nse_id`` and ``outcome`` to arrivals that have a ``lookup_text``.

    Each distinct text is looked up once, or skipped if an earlier run cached its key. New results are appended
    to ``folder/answers``, whose existing parts are never rewritten. This run's failed lookups, with text, status
    and error, are written to ``folder/failed_lookups``.

    With ``chunk_size``, about that many texts are looked up at a time and their results are persisted before the
    next chunk, so an application that crashes after hours of rate-limited calls repeats at most one chunk.
    """
    spark = requests.sparkSession
    requests = materialize(requests)
    cache_path = f"{folder}/answers"
    cached = read_partitions(
        spark, cache_path, list_names(spark, cache_path), _LOOKUP_RESULTS_SCHEMA
    ).where(~is_missing(col("nse_id")))
    uncached_texts = anti_join_aggregated(
        requests.select("lookup_text").dropna().distinct(), cached, ["lookup_text"]
    )
    parts = []
    for chunk in _split_into_chunks(uncached_texts, chunk_size):
        parts.append(f"part={generate_unique_name()}")
        write_table(_to_lookup_results(service(chunk)), f"{cache_path}/{parts[-1]}")
    fetched = read_partitions(spark, cache_path, parts, _LOOKUP_RESULTS_SCHEMA)
    write_table(
        fetched.where(col("outcome") != "ok").drop("nse_id"), f"{folder}/failed_lookups"
    )
    return spread_join(
        requests, cached.union(fetched), ["lookup_text"], "left", spread_by="arrival_id"
    ).select(
        *requests.columns, "nse_id", coalesce("outcome", lit("no_id")).alias("outcome")
    )


def _split_into_chunks(texts: DataFrame, chunk_size: int | None) -> list[DataFrame]:
    """Hash-partition the texts into chunks on disk, so that each can be read without scanning the others."""
    if chunk_size is None:
        return [texts]
    if chunk_size < 1:
        raise ValueError("a wave must hold at least one text")
    texts = materialize(texts)
    num_chunks = max(math.ceil(texts.count() / chunk_size), 1)
    chunked = texts.withColumn(
        "wave", pmod(xxhash64("lookup_text"), lit(num_chunks))
    ).hint("rebalance", "wave")
    stored = write_table(
        chunked, f"{create_scratch_folder(texts.sparkSession)}/waves", "wave"
    )
    return [
        stored.where(col("wave") == chunk_id).drop("wave")
        for chunk_id in range(num_chunks)
    ]


def _to_lookup_results(replies: DataFrame) -> DataFrame:
    outcome = (
        when(~col("replied"), "no_reply")
        .when(col("verdict").isin("no_response", "http_error"), "error")
        .otherwise(col("verdict"))
    )
    return parse_replies(replies).select(
        "lookup_text",
        col("digest").alias("nse_id"),
        outcome.alias("outcome"),
        "http_status",
        "error",
    )


def find_unresolved_stems(arrivals: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the claim id stems that have no digest yet, with their attempt count and latest request."""
    stems = (
        arrivals.where(isnotnull("claim_id"))
        .groupBy(id_stem(col("claim_id")).alias("lookup_text"))
        .agg(count("*").alias("claim_rows"))
    )
    request_history = (
        parse_replies(replies)
        .groupBy("lookup_text")
        .agg(
            count("*").alias("attempts"),
            bool_or(~is_missing(col("digest"))).alias("answered"),
            F.max(struct("requested_at", "request_id", "http_status")).alias("last"),
        )
    )
    return (
        stems.join(request_history, "lookup_text", "left")
        .where(~coalesce("answered", lit(False)))
        .select(
            "lookup_text",
            "claim_rows",
            coalesce("attempts", lit(0)).alias("attempts"),
            col("last.requested_at").alias("last_requested_at"),
            col("last.http_status").alias("last_http_status"),
        )
    )


def count_hourly_outcomes(replies: DataFrame) -> DataFrame:
    """Count requests by outcome for each UTC hour."""
    verdict = col("verdict")
    is_digest_missing = is_missing(col("digest"))
    return (
        parse_replies(replies)
        .groupBy(utc_hour("requested_at").alias("hour_start"))
        .agg(
            count("*").alias("requests"),
            count_if(verdict == "no_response").alias("no_response"),
            count_if(verdict == "http_error").alias("http_errors"),
            count_if(verdict == "bad_body").alias("bad_bodies"),
            count_if(~is_digest_missing).alias("with_digest"),
            count_if((verdict == "ok") & is_digest_missing).alias("without_digest"),
        )
    )


def find_outages(replies: DataFrame) -> DataFrame:
    """Find ranges of UTC hours in which most calls got an error or no response.

    Only a healthy hour ends an outage; an hour without calls does not. The unpartitioned window
    sees one row per hour, so its size is bounded by the time span covered.
    """
    status = col("http_status")
    hourly_counts = replies.groupBy(utc_hour("requested_at").alias("hour")).agg(
        count("*").alias("requests"),
        count_if(status.isNull() | (status >= _FIRST_ERROR_STATUS)).alias("failed"),
    )
    is_down = 2 * col("failed") > col("requests")
    return (
        hourly_counts.withColumn(
            "hours_up", count_if(~is_down).over(Window.orderBy("hour"))
        )
        .where(is_down)
        .groupBy("hours_up")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed_requests"),
        )
        .drop("hours_up")
    )
