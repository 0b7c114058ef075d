"""Group WARC records into captures: a response with its associated request and metadata records.

Records are joined on their ``WARC-Concurrent-To`` ids. Crawlers differ in which record references the
other, and may write them to different files, so neither link direction nor record order is assumed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    isnull,
    lit,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from claimflow.operators.joins import unique_column_name, spread_join
from claimflow.sources.parquet import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")
_RECORD_FIELDS = "record_id record_type refers_to target_uri date http_head payload payload_bytes payload_digest".split()


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``target_uri``, ``response``, ``requests`` and ``metadata``.

    The input is the materialized output of :func:`claimflow.llm.warc_files.read_records`; extra columns are
    ignored. A request or metadata record is joined to its concurrent response, either directly or through
    one other such record. If several responses match, the one with the smallest id is used. An unmatched
    record becomes a capture with a null ``response``. Records are deduplicated by id. Records with a null
    id and records of other types, such as ``warcinfo``, are dropped. Empty input returns no rows.
    """
    ids = array_union(array("record_id"), coalesce("concurrent_to", array()))
    linked = records.filter(col("record_id").isNotNull()).select(
        struct(*_RECORD_FIELDS).alias("record"), ids.alias("ids")
    )
    record_type = col("record.record_type")
    record_id = col("record.record_id")
    responses = linked.filter(record_type.isin(*RESPONSE_TYPES)).withColumn(
        "capture_id", record_id
    )

    related = materialize(
        _assign_capture_ids(
            linked.filter(record_type.isin("request", "metadata")), responses
        )
    )
    matched = related.dropna(subset="capture_id")
    unmatched = related.filter(isnull("capture_id"))
    if not unmatched.isEmpty():
        related = matched.unionByName(
            _assign_capture_ids(unmatched.drop("capture_id"), matched)
        )

    def collect_records(type_name: str) -> Column:
        return array_sort(collect_list(when(record_type == type_name, col("record"))))

    capture_records = responses.unionByName(related).withColumn(
        "capture_id", coalesce("capture_id", record_id)
    )
    captures = capture_records.groupBy("capture_id").agg(
        F.min(when(record_type.isin(*RESPONSE_TYPES), col("record"))).alias("response"),
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    uri_sources = [col("response"), get("requests", 0), get("metadata", 0)]
    target_uri = coalesce(*[record["target_uri"] for record in uri_sources]).alias(
        "target_uri"
    )
    return captures.select("capture_id", target_uri, "response", "requests", "metadata")


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``, the response and metadata of the capture that a revisit refers to, or null if not found.

    Returns one row per input capture. Other columns pass through, but an existing ``original`` is replaced.
    """
    is_revisit = col("response.record_type") == "revisit"
    join_key = unique_column_name("_referred", captures)
    originals = captures.select(
        col("capture_id").alias(join_key),
        struct("response", "metadata").alias("original"),
    )
    base_df = captures.drop("original")
    revisits = base_df.filter(is_revisit).withColumn(
        join_key, col("response.refers_to")
    )
    resolved = spread_join(
        revisits, originals, [join_key], "left", spread_by="capture_id"
    ).drop(join_key)
    return resolved.unionByName(
        base_df.filter(~coalesce(is_revisit, lit(False))), allowMissingColumns=True
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null if it is missing."""
    lines = flatten(
        transform(
            metadata, lambda record: split(record["payload"].cast("string"), "\r?\n")
        )
    )
    line = get(F.filter(lines, lambda line: line.startswith(f"{name}:")), 0)
    return trim(substr(line, lit(len(name) + 2)))


def _assign_capture_ids(records: DataFrame, assigned: DataFrame) -> DataFrame:
    """Give each record the smallest ``capture_id`` among the ``assigned`` records that share an id with it."""
    id_lookup = (
        assigned.withColumn("id", explode("ids"))
        .groupBy("id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    joined = spread_join(
        records.withColumn("id", explode("ids")), id_lookup, ["id"], "left"
    )
    per_record = joined.groupBy("record.record_id").agg(
        F.min(struct("record", "ids")).alias("one"),
        F.min("capture_id").alias("capture_id"),
    )
    return per_record.select("one.*", "capture_id")
