"""Read the schema from every file footer of a Parquet table. By default, Spark inspects only one.

Results are cached in a manifest in the shared folder, keyed by file path, size and modification time. Each footer
is therefore read once across all jobs, and only new files are scanned when the table grows.
"""

import hashlib
import json
import re
import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    conv,
    count,
    isnull,
    lit,
    substring,
    timestamp_millis,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimflow.schemas import LONG, TEXT, table
from claimflow.sources import folders
from claimflow.sources.parquet import (
    materialize,
    create_empty_df,
    read_parquet,
    write_table,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_KEY = ["path", "length", "modified"]
# ``footer`` is a digest of the schema in the file's footer.
_MANIFEST_SCHEMA = table(path=TEXT, length=LONG, modified=LONG, footer=TEXT)


def read_file_schemas(spark: SparkSession, location: str) -> list[StructType]:
    """Return the distinct file schemas of the table at ``location``."""
    cache_key = _digest(folders.qualify_uri(spark, location))
    cache_dir = f"{folders.get_shared_folder(spark)}/claimflow/schemas/{cache_key}"
    file_signature = folders.get_file_signature(spark, location)
    n_files, fingerprint = (
        (1, file_signature)
        if file_signature
        else _fingerprint_listing(_list_files(spark, location))
    )
    summary_path = f"{cache_dir}/summaries/{fingerprint}.json"
    if folders.exists(spark, summary_path):
        return [
            StructType.fromJson(schema)
            for schema in json.loads(folders.read_text(spark, summary_path))
        ]

    if n_files < 2:
        schemas = [spark.read.parquet(location).schema]
    else:
        samples = (
            _update_manifest(spark, location, f"{cache_dir}/files")
            .groupBy("footer")
            .agg(F.min("path"))
            .collect()
        )
        schemas = [
            spark.read.option("basePath", location)
            .parquet(_to_escaped_glob(path))
            .schema
            for _, path in samples
        ]
    # A concurrent job may have already cached the same fingerprint.
    with suppress(FileExistsError):
        folders.create_text(
            spark, summary_path, json.dumps([schema.jsonValue() for schema in schemas])
        )
    return schemas


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the table's files. A file is opened only if its ``content`` is selected."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    modified = unix_millis("modificationTime").alias("modified")
    return files_df.select(
        col("_metadata.file_path").alias("path"), "length", modified, "content"
    )


def _fingerprint_listing(files_df: DataFrame) -> tuple[int, str]:
    """Return the file count and a fingerprint that changes when any file is added, removed or rewritten."""
    n_files, checksum = files_df.agg(count("*"), bit_xor(xxhash64(*_FILE_KEY))).first()
    return n_files, f"{n_files}-files-{checksum}"


def _update_manifest(spark: SparkSession, location: str, folder: str) -> DataFrame:
    """Write a manifest of the current files' footer digests. Executors open only files not in the last manifest."""
    files_df = _list_files(spark, location)
    versions = folders.list_names(spark, folder)
    previous_df = (
        read_parquet(spark, f"{folder}/{versions[-1]}", _MANIFEST_SCHEMA)
        if versions
        else create_empty_df(spark, _MANIFEST_SCHEMA)
    )
    joined_df = files_df.select(_FILE_KEY).join(previous_df, _FILE_KEY, "left")
    manifest_df = materialize(joined_df.mapInArrow(_with_footers, _MANIFEST_SCHEMA))
    if not (unresolved_df := manifest_df.filter(isnull("footer"))).isEmpty():
        # Spark's binaryFile source reads whole files, so filter out older ones before they are opened.
        min_modified = unresolved_df.agg(F.min("modified")).first()[0]
        fallback_df = _read_footers_with_spark(
            files_df.filter(
                col("modificationTime") >= timestamp_millis(lit(min_modified))
            )
        )
        manifest_df = manifest_df.filter(col("modified") < min_modified).union(
            fallback_df
        )
    return write_table(manifest_df, f"{folder}/{folders.generate_unique_name()}")


def _with_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill in missing footer digests for the files that Arrow can access."""

    @cache
    def resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str] | None:
        with suppress(OSError, pa.ArrowException):
            return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))

    def read_footer_digest(uri: str) -> str | None:
        folder, _, name = uri.rpartition("/")
        if fs_and_path := resolve_filesystem(folder):
            return _footer_digest(
                pq.read_schema(
                    f"{fs_and_path[1]}/{unquote(name)}", filesystem=fs_and_path[0]
                )
            )

    for batch in batches:
        rows = [
            row | {"footer": row["footer"] or read_footer_digest(row["path"])}
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _read_footers_with_spark(files_df: DataFrame) -> DataFrame:
    """Build manifest rows for files that only Spark can access. Only the footer bytes leave the JVM."""

    def parse_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [
                _footer_digest(pq.read_schema(pa.BufferReader(tail)))
                for tail in batch["tail"].to_pylist()
            ]
            yield batch.drop_columns("tail").append_column(
                "footer", pa.array(digests, pa.string())
            )

    # A Parquet file ends with the footer, a 4-byte little-endian footer length, and a 4-byte magic number.
    length_bytes = concat(
        *[substring("content", -5 - offset, 1) for offset in range(4)]
    )
    tail_size = conv(F.hex(length_bytes), 16, 10).cast("int") + 8
    return files_df.select(
        *_FILE_KEY, substring("content", -tail_size, tail_size).alias("tail")
    ).mapInArrow(parse_footers, _MANIFEST_SCHEMA)


def _footer_digest(schema: pa.Schema) -> str:
    return _digest(schema.remove_metadata().to_string())


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def _to_escaped_glob(uri: str) -> str:
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
