"""Parse raw text feeds into typed tables and report values that fail to parse."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import DataType, StructType

from claimflow.functions import parsing
from claimflow.functions.missing import concat_matching_names
from claimflow.schemas import CLAIMS, CONTRACTS
from claimflow.sources.parquet import cached, write_table
from claimflow.sources.tables import require_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """Definition of a text feed: its target table, its schema and a parser for each non-string column."""

    name: str
    target: str
    schema: StructType
    parsers: Mapping[str, parsing.Parser]


CONTRACT_FEED = Feed(
    "contract_feed",
    "contracts",
    CONTRACTS,
    {
        "contract_id": parsing.parse_id,
        "insured_period_from": parsing.parse_dotted_date,
        "insured_period_to": parsing.parse_dotted_date,
        "creation_date": parsing.parse_dotted_time,
    },
)
CLAIM_FEED = Feed(
    "claim_feed",
    "claims",
    CLAIMS,
    {
        "contract_id": parsing.parse_id,
        "date_of_loss": parsing.parse_dotted_date,
        "amount": parsing.parse_amount,
        "creation_date": parsing.parse_iso_time,
    },
)


def parse_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each line into typed columns, setting invalid values to null.

    ``bad_columns`` lists the columns that failed to parse. Lines with failures keep their original text in ``raw``.
    """
    columns = feed.schema.names
    require_columns(lines, ["line_id", *columns], feed.name)
    parsed = lines.select(
        "line_id",
        *[
            feed.parsers[name](col(name)).alias(name) if name in feed.parsers else name
            for name in columns
        ],
        struct(*columns).alias("raw"),
    )
    invalid_flags = {
        name: col(name).isNull() & col("raw")[name].isNotNull() for name in feed.parsers
    }
    validated = parsed.select(
        "line_id",
        *columns,
        concat_matching_names(invalid_flags).alias("bad_columns"),
        "raw",
    )
    return validated.withColumn("raw", when(col("bad_columns") != "", col("raw")))


def split_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into accepted rows without the error columns and rejected rows with their raw text."""
    is_valid = col("bad_columns") == ""
    return parsed.filter(is_valid).drop("bad_columns", "raw"), parsed.filter(~is_valid)


def load_feed(lines: DataFrame, feed: Feed, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write a feed's typed table and quarantine table, and return both read back from storage.

    Corrupt CSV or JSON records (non-null ``damage``) are first written to ``damaged_<table>`` with their raw text.
    """
    if "damage" in lines.columns:
        corrupt_path = f"{folder}/damaged_{feed.target}"
        if corrupt_count := write_table(
            lines.filter(isnotnull("damage")).select("damage.*"), corrupt_path
        ).count():
            log.warning(
                "%d lines of %s could not be read; they are in %s",
                corrupt_count,
                feed.name,
                corrupt_path,
            )
        lines = lines.filter(isnull("damage"))
    with cached(parse_feed_lines(lines, feed)) as parsed:
        accepted, rejected = split_lines(parsed)
        return (
            write_table(accepted, f"{folder}/{feed.target}"),
            write_table(rejected, f"{folder}/rejected_{feed.target}"),
        )


def union_feed_lines(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the accepted and rejected lines of a load. ``bad_columns`` is empty for accepted lines."""
    return accepted.withColumn("bad_columns", lit("")).unionByName(rejected.drop("raw"))


def find_invalid_amounts(lines: DataFrame) -> DataFrame:
    """Return the lines whose amount is non-numeric, overflows or is rounded when stored."""
    raw_amount = col("amount")
    parsed_amount = parsing.parse_amount(raw_amount)
    problem = (
        when(~parsing.is_amount(raw_amount), "not_a_number")
        .when(parsed_amount.isNull(), "overflow")
        .when(parsing.has_excess_decimals(raw_amount), "rounded")
    )
    validated = lines.filter(raw_amount.isNotNull()).select(
        "line_id",
        raw_amount.alias("amount_text"),
        problem.alias("problem"),
        parsed_amount.alias("stored_amount"),
    )
    return validated.filter(isnotnull("problem"))


def find_invalid_values(lines: DataFrame, feed: Feed, *types: DataType) -> DataFrame:
    """Return each distinct invalid value in columns of the given types, with its line count and first line id."""
    invalid_values = [
        when(parse(col(name)).isNull(), col(name)).alias(name)
        for name, parse in feed.parsers.items()
        if feed.schema[name].dataType in types
    ]
    return (
        lines.select("line_id", *invalid_values)
        .unpivot("line_id", None, "column_name", "bad_text")
        .filter(isnotnull("bad_text"))
        .groupBy(lit(feed.name).alias("table_name"), "column_name", "bad_text")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
