"""Jobs that build transactions from claims and contracts and publish them to downstream consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimflow.functions.times import run_timestamp
from claimflow.operators.appending import append_if_valid
from claimflow.operators.feeds import CLAIM_FEED, CONTRACT_FEED, load_feed
from claimflow.operators.lookups import LookupService, make_recorded_service
from claimflow.operators.matching import pair_with_contracts
from claimflow.operators.publishing import (
    ControlTotals,
    publish_each_system,
    publish_if_valid,
    publish_keyed_by_service,
)
from claimflow.operators.transactions import (
    DEFAULT_RULES,
    MappingRules,
    build_labelled_transactions,
    to_transactions,
    transactions_of,
)
from claimflow.schemas import INPUT_TABLES, LEDGER, TRANSACTIONS
from claimflow.sources.batches import BatchFolder
from claimflow.sources.csv_files import write_csv
from claimflow.sources.feed_files import read_feed
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.json_lines import DEFAULT_ZONE, read_raw_fields, write_json_lines
from claimflow.sources.parquet import materialize
from claimflow.sources.tables import (
    Folders,
    read_with_file_schema,
    read_ledger,
    read_table,
    read_tables,
    require_schema,
)


def build_transactions(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    zone: str = DEFAULT_ZONE,
    run_time: datetime | None = None,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a transaction for each matched claim and contract, and publish the result as JSON Lines.

    Overwrites ``out_dir/transactions`` and returns its rows. Claims without a contract are dropped;
    ``unmatched_claims`` lists them. No validation is performed; use ``validated_publish`` for that.
    """
    claims, contracts = read_tables(spark, data_dir, "claims", "contracts")
    transactions = transactions_of(claims, contracts, rules, run_timestamp(run_time))
    return write_json_lines(
        transactions, f"{resolve_output_folder(spark, out_dir)}/transactions", zone
    )


def validated_publish(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    zone: str = DEFAULT_ZONE,
    totals: ControlTotals | None = None,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate the inputs, build and validate the transactions, and publish them only if no check fails.

    Returns one row per check, each with a ``published`` flag. On failure, ``out_dir/transactions``
    is left unchanged.
    """
    claims, contracts = (
        read_with_file_schema(spark, data_dir, name) for name in ("claims", "contracts")
    )
    result = publish_if_valid(
        claims, contracts, resolve_output_folder(spark, out_dir), totals, rules, zone
    )
    return result.report.drop("expected").withColumn("published", lit(result.published))


def publish_by_source_system(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    zone: str = DEFAULT_ZONE,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate and publish each policy system independently, so one failing source does not block the others.

    Returns the published transactions with their ``run_system``. ``out_dir/checks`` records which
    checks each system failed.
    """
    claims, contracts = read_tables(spark, data_dir, "claims", "contracts")
    return publish_each_system(
        claims, contracts, resolve_output_folder(spark, out_dir), rules, zone
    )


def feeds_to_transactions(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    zone: str = DEFAULT_ZONE,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build and publish transactions from the raw text feeds, writing invalid lines to separate tables.

    Returns the transactions with their source claim and contract line IDs for lineage.
    """
    folder = resolve_output_folder(spark, out_dir)
    claim_lines, contract_lines = (
        read_feed(spark, data_dir, feed.name) for feed in (CLAIM_FEED, CONTRACT_FEED)
    )
    claims, _ = load_feed(claim_lines, CLAIM_FEED, folder)
    contracts, _ = load_feed(contract_lines, CONTRACT_FEED, folder)
    joined = pair_with_contracts(
        claims.withColumnRenamed("line_id", "claim_line_id"),
        contracts.withColumnRenamed("line_id", "contract_line_id"),
    )
    transactions = materialize(
        to_transactions(joined, ["claim_line_id", "contract_line_id"], rules)
    )
    write_json_lines(
        transactions.select(TRANSACTIONS.names), f"{folder}/transactions", zone
    )
    return transactions


def label_by_source_system(
    spark: SparkSession, data_dir: Folders, rules: MappingRules = DEFAULT_RULES
) -> DataFrame:
    """Build transactions for multiple source systems at once, tagging each with its system's reporting label."""
    return build_labelled_transactions(
        *read_tables(spark, data_dir, "claims", "contracts", "source_systems"), rules
    )


def append_validated_deliveries(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    batch_no: int | None = None,
    file_format: str = "parquet",
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Check each delivered claims file, and append those that pass to ``out_dir/transactions``.

    With a ``batch_no``, all deliveries are one run under that number; else each delivered batch is a
    run under its own. The format is ``parquet`` or ``csv``. Failed checks go to ``out_dir/failed_deliveries``.
    Returns the whole folder as read back.
    """
    table_names = ("claim_batches", "deliveries", "contracts")
    arrivals, deliveries, contracts = (
        require_schema(
            read_with_file_schema(spark, data_dir, name), INPUT_TABLES[name], name
        )
        for name in table_names
    )
    return append_if_valid(
        arrivals,
        deliveries,
        contracts,
        resolve_output_folder(spark, out_dir),
        batch_no,
        file_format,
        rules,
    )


def publish_with_service_keys(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    zone: str = DEFAULT_ZONE,
    service: LookupService | None = None,
    rules: MappingRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish transactions with keys from an external service, withholding those whose key is unresolved.

    Overwrites ``out_dir/transactions`` and writes withheld rows, with the reason, to ``out_dir/held``. Returns both
    sets, distinguished by ``published``. If ``service`` is omitted, recorded responses are used.
    """
    service = service or make_recorded_service(
        read_table(spark, data_dir, "digest_replies")
    )
    arrivals, contracts = read_tables(spark, data_dir, "claim_batches", "contracts")
    return publish_keyed_by_service(
        arrivals, contracts, service, resolve_output_folder(spark, out_dir), rules, zone
    )


def export_json(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Export the stored transactions as JSON Lines and return the raw serialized field values."""
    folder = f"{resolve_output_folder(spark, out_dir)}/transactions"
    write_json_lines(
        read_ledger(spark, data_dir, out_dir).select(TRANSACTIONS.names), folder, zone
    )
    return read_raw_fields(spark, folder)


def export_parquet(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Append the ledger's batches to ``out_dir/ledger_parquet``, one directory per batch, and read the export back.

    Historical batches are written first, then the latest batch on its own, as in normal operation. The
    last step is repeated to simulate a scheduler retry. Exported batches are never rewritten; the job
    fails if one has since changed in the ledger.
    """
    ledger = read_ledger(spark, data_dir, out_dir)
    export = BatchFolder(
        spark, f"{resolve_output_folder(spark, out_dir)}/ledger_parquet", LEDGER
    )
    batch_checksums = sorted(export.checksums(ledger).items())
    for run_checksums in (
        batch_checksums[:-1],
        batch_checksums[-1:],
        batch_checksums[-1:],
    ):
        export.add(ledger, dict(run_checksums))
    return export.read()


def export_csv(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Export the ledger losslessly as CSV to ``out_dir/ledger_csv`` and read the export back."""
    return write_csv(
        read_ledger(spark, data_dir, out_dir),
        f"{resolve_output_folder(spark, out_dir)}/ledger_csv",
    )
