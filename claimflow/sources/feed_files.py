"""Readers for CSV and JSON feeds, which may contain corrupt records that cannot be parsed into columns.

Both readers return ``line_id``, the feed's columns as strings, and ``damage``. ``damage`` is null for a valid record,
and otherwise holds its ``file``, ``line_no`` (CSV only), raw ``text`` and the error ``reason``. Records without a
source ID get a generated one.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    when,
)

from claimflow.functions.json_text import (
    json_field,
    json_kind,
    json_scalar_text,
    with_json_fields,
)
from claimflow.functions.parsing import parse_id
from claimflow.schemas import INPUT_TABLES
from claimflow.sources.csv_files import field_at, split_record
from claimflow.sources.csv_records import (
    MAX_RECORD_LINES,
    has_unclosed_quote,
    read_lines,
    assemble_records,
)
from claimflow.sources.folders import exists
from claimflow.sources.parquet import run_materialized_stages, materialize
from claimflow.sources.tables import Folders, MissingColumnsError, read_table


def read_feed(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read ``<name>.parquet``, ``.csv`` or ``.json`` (a file or folder) from the first data folder that has one.

    Parquet feeds cannot contain corrupt records, so they have no ``damage`` column.
    """
    folders = [data_dir] if isinstance(data_dir, str) else data_dir
    columns = INPUT_TABLES[name].names[1:]
    for folder in folders:
        if exists(spark, f"{folder}/{name}.parquet"):
            break
        for extension, reader in (("csv", read_csv_feed), ("json", read_json_feed)):
            if exists(spark, f"{folder}/{name}.{extension}"):
                return reader(spark, f"{folder}/{name}.{extension}", columns)
    return read_table(spark, data_dir, name)


def read_csv_feed(
    spark: SparkSession,
    location: str,
    columns: Sequence[str],
    max_record_lines: int = MAX_RECORD_LINES,
) -> DataFrame:
    """Read CSV files in the library's dialect. The header must include all ``columns``, in any order.

    A record is flagged as corrupt if it has the wrong number of fields or a quote that is not closed within
    ``max_record_lines``; subsequent lines are parsed normally. Multiline values are supported, and large files
    are still split across tasks. Mismatched headers fail the job.
    """

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        records_df = assemble_records(lines_df, max_record_lines)
        text = col("text")
        fields = col("fields")
        header = _parse_header(records_df, location)
        if missing := [name for name in columns if name not in header]:
            raise MissingColumnsError(
                f"{location} lacks the columns {', '.join(missing)}"
            )
        if duplicates := [
            name for name in ["line_id", *columns] if header.count(name) > 1
        ]:
            raise ValueError(
                f"the header of {location} repeats {', '.join(duplicates)}"
            )
        parsed_df = records_df.filter(~col("is_header")).withColumn(
            "fields", split_record(text, len(header))
        )
        values = {
            name: field_at(fields, header.index(name))
            for name in ["line_id", *columns]
            if name in header
        }
        reason = when(has_unclosed_quote(text), "open_quote").when(
            fields["misfit"].isNotNull(), "field_count"
        )
        return _build_feed_rows(
            parsed_df, values.pop("line_id", lit(None).cast("string")), values, reason
        )

    return run_materialized_stages(read_lines(spark, location), [parse_lines])


def _parse_header(records_df: DataFrame, location: str) -> list[str]:
    """Return the lowercase column names, or an empty list if all files are empty."""
    headers_df = records_df.filter("is_header").select(lower("text")).distinct()
    headers = (next(csv.reader([text])) for (text,) in headers_df.toLocalIterator())
    first_header = next(headers, [])
    if any(header != first_header for header in headers):
        raise ValueError(f"the files of {location} have different headers")
    return first_header


def read_json_feed(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Read JSON Lines files. Numbers keep their original digits, and missing fields are null.

    A line is flagged as corrupt if it is not a JSON object or a column value is neither a string nor a number.
    Blank lines are skipped. Raises ``MissingColumnsError`` if there are objects but a column is absent from them all.
    """
    fields, metrics = col("fields"), Observation()
    df = spark.read.text(location).selectExpr(
        "_metadata.file_path file", "bigint(NULL) line_no", "value text"
    )
    df = with_json_fields(df.filter(col("text").rlike(r"\S")), "text")
    exprs = {name: json_field(fields, name) for name in ["line_id", *columns]}
    has_bad_value = F.exists(
        array(*exprs.values()),
        lambda value: value.isNotNull() & (json_kind(value) == "other"),
    )
    reason = when(fields.isNull(), "malformed").when(has_bad_value, "bad_value")
    values = {name: json_scalar_text(value) for name, value in exprs.items()}

    observed_df = df.observe(
        metrics,
        count(fields).alias("objects"),
        *[count(exprs[c]).alias(c) for c in columns],
    )
    feed_df = materialize(
        _build_feed_rows(observed_df, values.pop("line_id"), values, reason)
    )
    if metrics.get["objects"] and (
        missing := [name for name in columns if not metrics.get[name]]
    ):
        raise MissingColumnsError(f"{location} lacks the columns {', '.join(missing)}")
    return feed_df


def _build_feed_rows(
    df: DataFrame, source_id: Column, values: dict[str, Column], reason: Column
) -> DataFrame:
    reason = coalesce(
        reason,
        when(source_id.isNotNull() & parse_id(source_id).isNull(), "bad_line_id"),
    )
    error_details = struct("file", "line_no", "text", reason.alias("reason"))
    # Generated IDs are negative to avoid collisions with source IDs.
    line_id = coalesce(parse_id(source_id), -1 - monotonically_increasing_id())
    return df.select(
        line_id.alias("line_id"),
        *[value.alias(name) for name, value in values.items()],
        when(reason.isNotNull(), error_details).alias("damage"),
    )
