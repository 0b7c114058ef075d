"""Write pages to WARC 1.1 archives (ISO 28500) and read archives into a DataFrame of records."""

import base64
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, unhex, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.llm.batches import SLICE_BYTES, slices, utf8
from claimflow.llm.stores import resolve_filesystem, whole_file
from claimflow.operators.joins import spread_join
from claimflow.sources.folders import qualify_uri
from claimflow.sources.parquet import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
UNKNOWN_URI = "about:blank"
PAGE_ID_FIELD = "page-id"
RECORD_SCHEMA = (
    "file string, record_id string, record_type string, concurrent_to array<string>, refers_to string,"
    " target_uri string, date string, http_head string, payload binary, payload_bytes long, payload_digest string"
)
_RECORDS_PER_BATCH = 4096
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a request, a response and a metadata record for each page, each as a separate gzip member.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    the response, and the others get a revisit record that refers to it. Null ids sort last, and ties are broken
    by URL. The metadata record stores the page id. Null payloads are written as empty, and null URLs as
    :data:`UNKNOWN_URI`. Duplicate rows get the same record ids, so they read back as one capture.
    Payloads are never truncated, and other columns are ignored.

    Returns a manifest with each archive's ``file`` and number of ``captures``, or no rows for empty input.
    Use this manifest to read the archives: a task lost after writing leaves an orphan file that is not listed.
    """
    output_dir = qualify_uri(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        coalesce(url_col, lit(UNKNOWN_URI)).alias("url"),
    )
    df = pages.select(page.alias("page"), utf8(payload_col).alias("payload"))
    df = df.withColumn("sha1", unhex(F.sha1("payload")))

    digests = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("first"), F.count("*").alias("n"))
    )
    duplicate_digests = materialize(digests.where(col("n") > 1).drop("n"))
    df = spread_join(df, duplicate_digests, ["sha1"], "left")
    original = when(col("first") != col("page"), col("first"))
    page_cols = [
        col("page")["id"].cast("string"),
        col("page")["url"],
        original["id"].cast("string"),
        original["url"],
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_iters = (
            zip(*(column.to_pylist() for column in chunk.columns))
            for batch in batches
            for chunk in slices(batch)
        )
        captures = (
            _serialize_capture(date, *row)
            for row in itertools.chain.from_iterable(row_iters)
        )
        for first_capture in captures:
            filename = f"{uuid4().hex}.warc.gz"
            with whole_file(f"{output_dir}/{filename}") as stream:
                size = stream.write(_serialize_warcinfo(date, filename))
                for count, capture in enumerate(
                    itertools.chain([first_capture], captures), 1
                ):
                    if (size := size + stream.write(capture)) >= max_file_bytes:
                        break
            yield pa.record_batch(
                {"file": [f"{output_dir}/{filename}"], "captures": [count]}
            )

    columns = [
        column.alias(f"c{i}")
        for i, column in enumerate([col("payload"), col("sha1"), *page_cols])
    ]
    return materialize(
        df.select(columns).mapInArrow(write_partition, "file string, captures long")
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``.warc`` and ``.warc.gz`` archives in a directory as a ``file`` column."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select(col("_metadata.file_path").alias("file"))


def read_records(archives: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Read each ``file`` into one :data:`RECORD_SCHEMA` row per record. Files are streamed, not loaded into memory.

    HTTP messages are split into the head and the raw payload. Size and digest are computed from the bytes
    read; a revisit record has no payload, so its size is null and its declared digest is used.
    If ``keep_payloads`` is false, only metadata records keep their payloads. A corrupt file raises an error,
    and an empty file list returns no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            for headers, block in _iter_records(file):
                rows.append(_record_to_row(file, headers, block, keep_payloads))
                size += len(block)
                if size >= SLICE_BYTES or len(rows) >= _RECORDS_PER_BATCH:
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    files = archives.select("file").dropna()
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{UUID(bytes=hashlib.md5(repr(parts).encode()).digest(), version=3)}>"


def _serialize_record(
    record_type: str, record_id: str, date: str, headers: dict[str, str], block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        level=1,
        wbits=31,
    )


def _serialize_warcinfo(date: str, filename: str) -> bytes:
    headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _serialize_record(
        "warcinfo",
        _make_record_id(filename),
        date,
        headers,
        b"format: WARC File Format 1.1\r\n",
    )


def _escape_uri(text: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), text)


def _serialize_capture(
    date: str,
    payload: bytes,
    sha1: bytes,
    page_id: str | None,
    url: str,
    original_id: str | None,
    original_url: str | None,
) -> bytes:
    """Serialize a page's three records. ``original_url`` is set if the payload duplicates an earlier page's."""
    response_id = _make_record_id("response", date, page_id, url, sha1)
    target_headers = {"WARC-Target-URI": _escape_uri(url)}
    concurrent_headers = target_headers | {"WARC-Concurrent-To": response_id}
    response_headers = target_headers | {
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_url is None:
        response = _serialize_record(
            "response", response_id, date, response_headers, http_head + payload
        )
    else:
        response_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                "response", date, original_id, original_url, sha1
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original_url),
            "WARC-Refers-To-Date": date,
        }
        response = _serialize_record(
            "revisit", response_id, date, response_headers, http_head
        )

    host, path = re.match(r"(?:[^/?#]*//([^/?#]*))?([^#]*)", _escape_uri(url)).groups(
        ""
    )
    request_block = (
        f"GET /{path.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    metadata_block = (
        b""
        if page_id is None
        else f"{PAGE_ID_FIELD}: {_escape_uri(page_id)}\r\n".encode()
    )
    request_headers = concurrent_headers | {
        "Content-Type": "application/http; msgtype=request"
    }
    metadata_headers = concurrent_headers | {"Content-Type": "application/warc-fields"}
    return (
        _serialize_record(
            "request",
            _make_record_id("request", response_id),
            date,
            request_headers,
            request_block,
        )
        + response
        + _serialize_record(
            "metadata",
            _make_record_id("metadata", response_id),
            date,
            metadata_headers,
            metadata_block,
        )
    )


def _iter_records(file: str) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Yield each record's headers, keyed by lowercase field name, and its content block."""
    filesystem, path = resolve_filesystem(file)
    with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
        for version in filter(bytes.strip, stream):
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{file} holds something that is no WARC record: {version[:40]!r}"
                )
            headers: dict[str, list[str]] = {}
            values = [""]
            for line in itertools.takewhile(bytes.strip, stream):
                name, _, value = line.decode(errors="replace").partition(":")
                if name.startswith((" ", "\t")):
                    values[-1] = (
                        f"{values[-1]} {line.decode(errors='replace').strip()}".lstrip()
                    )
                else:
                    values = headers.setdefault(name.lower(), [])
                    values.append(value.strip(" \t\r\n"))
            length = int(headers.get("content-length", ["-1"])[0])
            if len(block := stream.read(max(length, 0))) != length:
                raise ValueError(f"{file} ends inside a record")
            yield headers, block


def _record_to_row(
    file: str, headers: dict[str, list[str]], block: bytes, keep_payload: bool
) -> tuple:
    names = (
        "warc-record-id",
        "warc-type",
        "warc-refers-to",
        "warc-target-uri",
        "warc-date",
        "content-type",
        "warc-payload-digest",
    )
    record_id, record_type, refers_to, uri, date, content_type, declared_digest = (
        headers.get(name, [None])[0] for name in names
    )
    http_head = None
    if (content_type or "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        http_head = http_head.decode(errors="replace")
    if record_type == "revisit":
        payload_fields = (
            None,
            None,
            declared_digest and declared_digest.rpartition(":")[2],
        )
    else:
        digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
        payload_fields = (
            block if keep_payload or record_type == "metadata" else None,
            len(block),
            digest,
        )
    return (
        file,
        record_id,
        record_type,
        headers.get("warc-concurrent-to", []),
        refers_to,
        uri,
        date,
        http_head,
        *payload_fields,
    )
