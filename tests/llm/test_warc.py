"""Pages round-trip through WARC archives, and records from other WARC writers are assembled into captures."""

import gzip
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from claimflow.llm import queries, warc_files
from claimflow.llm.warc_captures import (
    assemble_captures,
    metadata_field,
    with_originals,
)
from claimflow.llm.warc_files import list_archives, read_records, write_archives
from claimflow.sources.parquet import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import collect_by_id, prose, collect_rows, table, write_tables

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
# Synthetic payload that mimics a boundary between two WARC records.
FAKE_HEADER_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAYLOADS = {
    5: "é😀",
    3: "é😀",
    9: "é😀",
    4: None,
    2: "",
    6: FAKE_HEADER_PAYLOAD,
    7: prose(1, 200_000),
    8: "ab",
    1: "ab",
}
URLS = {5: None, 6: "http://a.example/x y\r\nWARC-Type: forged", 7: "http://[broken"}


def pages(payloads: dict = PAYLOADS) -> list[dict]:
    return [
        {"page_id": i, "url": URLS.get(i, f"http://a.example/{i}?q"), "html": html}
        for i, html in payloads.items()
    ]


def record(warc_type: str, name: str, *concurrent_to: str, block: str = "") -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n <urn:{linked_name}>\r\n"
        for linked_name in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <urn:{name}>\r\n{links}Content-Length: {len(block)}"
    return f"{header}\r\n\r\n{block}\r\n\r\n".encode()


@pytest.mark.parametrize("rows", [pages(), []], ids=["odd", "empty"])
def test_round_trip_matches_reference_sql(spark, tmp_path, rows):
    data_dir = write_tables(tmp_path, pages=(rows, PAGES))
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        assert_same_rows(
            queries.warc_round_trip(spark, data_dir),
            conn.sql(queries.PAYLOAD_DIGESTS_SQL).to_arrow_table(),
        )


def test_payloads_round_trip_across_multiple_files(spark, tmp_path):
    rows = pages() + pages({3: "é😀", None: "é😀"})
    archives = write_archives(
        table(spark, rows, PAGES, clashing=True),
        f"{tmp_path}/a b",
        min_revisit_bytes=3,
        max_file_bytes=1500,
    )
    files = list(Path(tmp_path, "a b").glob("*.warc.gz"))
    assert len(files) == archives.count() > 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
        for file in files
    )

    records = materialize(read_records(list_archives(spark, str(tmp_path))))
    captures = with_originals(
        materialize(assemble_captures(records)).selectExpr("*", "'mine' AS _referred")
    )
    captures = collect_by_id(
        captures.withColumn(
            "page", metadata_field(captures.metadata, "page-id").cast("long")
        ),
        "page",
    )
    assert {
        page_id: (row["original"] or row)["response"]["payload"].decode()
        for page_id, row in captures.items()
    } == {page_id: html or "" for page_id, html in (PAYLOADS | {None: "é😀"}).items()}
    assert {
        page_id
        for page_id, row in captures.items()
        if row["response"]["record_type"] == "revisit"
    } == {5, 9, None}
    assert all(
        len(row["requests"]) == len(row["metadata"]) == 1 for row in captures.values()
    )
    assert {row["_referred"] for row in captures.values()} == {"mine"}
    assert (
        captures[1]["requests"][0]["http_head"]
        == "GET /1?q HTTP/1.1\r\nHost: a.example"
    )
    assert [captures[page_id]["target_uri"] for page_id in (5, 6)] == [
        "about:blank",
        "http://a.example/x%20y%0D%0AWARC-Type:%20forged",
    ]


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    first = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("response", "r1", "q1"),
        record("response", "r3"),
    ]
    first += [
        record("metadata", "m2", "q2", block="via: request"),
        record("request", "lost", "gone"),
    ]
    second = [
        record("response", "r2"),
        record("request", "q2", "r2"),
        record("metadata", "m1", "r1", "r3"),
    ] * 2
    (tmp_path / "first.warc").write_bytes(b"".join(first))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(second)))

    captures = collect_rows(
        assemble_captures(
            materialize(read_records(list_archives(spark, str(tmp_path))))
        )
    )
    capture_records = [
        [row["response"], *row["requests"], *row["metadata"]] for row in captures
    ]
    record_ids = [
        [member["record_id"][5:-1] if member else "-" for member in capture]
        for capture in capture_records
    ]
    assert sorted(record_ids) == [
        ["-", "lost"],
        ["r1", "q1", "m1"],
        ["r2", "q2", "m2"],
        ["r3"],
    ]


@pytest.mark.parametrize(
    "content",
    [record("response", "r", block="made up and cut")[:-9], b"made-up noise\r\n"],
)
def test_corrupt_archive_raises(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(ValueError, match="damaged.warc"):
        list(warc_files._iter_records(str(tmp_path / "damaged.warc")))
