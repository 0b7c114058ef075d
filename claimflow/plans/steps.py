"""Individual steps of the main jobs, run standalone over a full table.

Each shows the effect of a single rule, which is the quickest way to debug unexpected output or
test a rule on a new source. Each step uses the same code as its parent job.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from claimflow.functions import parsing
from claimflow.functions.claim_ids import id_stem
from claimflow.functions.codes import DEFAULT_LABEL
from claimflow.functions.missing import is_empty_string
from claimflow.functions.times import run_timestamp
from claimflow.operators.loading import with_batch_number, next_batch_number
from claimflow.operators.lookups import parse_replies
from claimflow.operators.matching import filter_matched_claims, pair_with_contracts
from claimflow.operators.transactions import (
    DEFAULT_RULES,
    MappingRules,
    to_transactions,
    transaction_columns,
    transactions_of,
)
from claimflow.schemas import CLAIM_KEY, LEDGER
from claimflow.sources.batches import BatchFolder
from claimflow.sources.csv_files import write_csv
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.json_lines import write_json_lines
from claimflow.sources.parquet import write_table
from claimflow.sources.tables import Folders, read_table, read_tables


def parse_dotted_dates(
    spark: SparkSession, data_dir: Folders, strict: bool = False
) -> DataFrame:
    """Parse the claim feed's loss dates. If ``strict``, invalid values fail the job instead of becoming null."""
    return _parse_column(
        read_table(spark, data_dir, "claim_feed"),
        "date_of_loss",
        parsing.parse_dotted_date,
        strict,
    )


def parse_dotted_timestamps(
    spark: SparkSession, data_dir: Folders, strict: bool = False
) -> DataFrame:
    """Parse the contract feed's creation timestamps."""
    return _parse_column(
        read_table(spark, data_dir, "contract_feed"),
        "creation_date",
        parsing.parse_dotted_time,
        strict,
    )


def parse_iso_timestamps(
    spark: SparkSession, data_dir: Folders, strict: bool = False
) -> DataFrame:
    """Parse the claim feed's creation timestamps."""
    return _parse_column(
        read_table(spark, data_dir, "claim_feed"),
        "creation_date",
        parsing.parse_iso_time,
        strict,
    )


def parse_amounts(
    spark: SparkSession, data_dir: Folders, strict: bool = False
) -> DataFrame:
    """Parse the claim feed's amounts."""
    return _parse_column(
        read_table(spark, data_dir, "claim_feed"),
        "amount",
        parsing.parse_amount,
        strict,
    )


def filter_blank(
    spark: SparkSession,
    data_dir: Folders,
    table: str = "claims",
    column: str = "claim_type",
) -> DataFrame:
    """Return rows where ``column`` is exactly the empty string."""
    return read_table(spark, data_dir, table).filter(is_empty_string(col(column)))


def filter_null(
    spark: SparkSession,
    data_dir: Folders,
    table: str = "ledger",
    column: str = "nse_id",
) -> DataFrame:
    """Return rows where ``column`` is null."""
    return read_table(spark, data_dir, table).filter(isnull(column))


def join_claims_contracts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each claim to the terms of every matching contract row."""
    return pair_with_contracts(*read_tables(spark, data_dir, "claims", "contracts"))


def tag_source_system(
    spark: SparkSession, data_dir: Folders, label: str = DEFAULT_LABEL
) -> DataFrame:
    """Return the reporting label that replaces each claim's policy system."""
    column = transaction_columns(MappingRules(label=label))["contract_source_system"]
    return read_table(spark, data_dir, "claims").select(
        *CLAIM_KEY, column.alias("source_label")
    )


def rename_columns(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rename the contract ID and amount columns to match the transaction schema."""
    return _mapped(spark, data_dir, [], "contract_source_system_id", "conformed_value")


def map_transaction_type(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Map each claim's type code to a transaction type."""
    return _mapped(spark, data_dir, ["claim_type"], "transaction_type")


def classify_direction(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Derive the transaction direction from each claim ID's prefix."""
    return _mapped(spark, data_dir, [], "transaction_direction")


def strip_id_prefix(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Strip the prefix from each claim ID."""
    return read_table(spark, data_dir, "claims").select(
        "claim_id", id_stem(col("claim_id")).alias("stem")
    )


def extract_numeric_id(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the 32-bit integer from each claim ID, or null if there is none."""
    return _mapped(spark, data_dir, [], "source_system_id")


def digest_surrogate_key(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the ``nse_id`` surrogate key for each claim ID."""
    return _mapped(spark, data_dir, [], "nse_id")


def normalize_business_date(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Map each claim's date of loss to its business date."""
    return _mapped(spark, data_dir, ["date_of_loss"], "business_date")


def truncate_creation_time(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Truncate each claim's creation timestamp to whole seconds."""
    return _mapped(spark, data_dir, [], "creation_date")


def stamp_system_time(
    spark: SparkSession, data_dir: Folders, run_time: datetime | None = None
) -> DataFrame:
    """Return each claim's key with the run timestamp."""
    return read_table(spark, data_dir, "claims").select(
        *CLAIM_KEY, run_timestamp(run_time).alias("system_timestamp")
    )


def extract_json_field(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the digest from each recorded key service response."""
    responses = parse_replies(read_table(spark, data_dir, "digest_replies"))
    return responses.select("request_id", "lookup_text", "verdict", "digest")


def assign_batch_id(
    spark: SparkSession, data_dir: Folders, batch_no: int | None = None
) -> DataFrame:
    """Assign one batch number to the whole claims extract, defaulting to the ledger's next batch number."""
    batch_no = (
        next_batch_number(read_table(spark, data_dir, "ledger"))
        if batch_no is None
        else batch_no
    )
    return with_batch_number(read_table(spark, data_dir, "claims"), batch_no)


def append_batch(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batch_no: int | None = None,
) -> DataFrame:
    """Add the matched claims' transactions to ``out_dir/transactions`` as one batch, unexamined.

    Earlier batches stay untouched, and a second run with the same claims changes nothing. Without a
    ``batch_no``, other claims get the number after the last in the ledger and in the folder.
    """
    output = BatchFolder(
        spark, f"{resolve_output_folder(spark, out_dir)}/transactions", LEDGER
    )
    transactions = to_transactions(
        filter_matched_claims(*read_tables(spark, data_dir, "claims", "contracts"))
    )
    output.add_one(
        transactions,
        batch_no,
        lambda: next_batch_number(read_table(spark, data_dir, "ledger")),
    )
    return output.read()


def sink_json(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the transactions as JSON Lines with UTC timestamps, for consumers that do not want local time."""
    return write_json_lines(
        _load_transactions(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/transactions",
        "UTC",
    )


def sink_parquet(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the transactions as Parquet."""
    return write_table(
        _load_transactions(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/transactions",
    )


def sink_csv(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Write the transactions as CSV."""
    return write_csv(
        _load_transactions(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/transactions",
    )


def _parse_column(
    feed: DataFrame, column: str, parser: parsing.Parser, strict: bool
) -> DataFrame:
    parse = parsing.make_strict_parser(parser) if strict else parser
    return feed.select(
        "line_id", col(column).alias("text"), parse(col(column)).alias(column)
    )


def _mapped(
    spark: SparkSession, data_dir: Folders, input_cols: list[str], *output_cols: str
) -> DataFrame:
    columns = transaction_columns(DEFAULT_RULES)
    claims = read_table(spark, data_dir, "claims")
    return claims.select(
        "claim_id", *input_cols, *[columns[name].alias(name) for name in output_cols]
    )


def _load_transactions(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return transactions_of(*read_tables(spark, data_dir, "claims", "contracts"))
