"""Run data quality checks on transactions before publishing them."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from claimflow.operators import checks
from claimflow.operators.lookups import LookupService, lookup_text, with_service_keys
from claimflow.operators.matching import compute_join_coverage, filter_matched_claims
from claimflow.operators.transactions import (
    DEFAULT_RULES,
    MappingRules,
    to_transactions,
    transactions_of,
)
from claimflow.schemas import (
    CLAIM_KEY,
    CLAIMS,
    CONTRACT_KEY,
    CONTRACTS,
    OPTIONAL_TRANSACTION_COLUMNS,
    REQUIRED_TRANSACTION_COLUMNS,
    TEXT,
    TRANSACTIONS,
    table,
)
from claimflow.sources.folders import replacing_parts
from claimflow.sources.json_lines import (
    DEFAULT_ZONE,
    json_line,
    read_json_lines,
    write_json_lines,
)
from claimflow.sources.parquet import materialize, write_table
from claimflow.sources.tables import conform_to_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ControlTotals:
    """Expected counts declared by the sender of an extract. Omitted counts are not checked."""

    contract_rows: int | None = None
    blank_contract_types: int | None = None
    claim_rows: int | None = None
    blank_claim_types: int | None = None
    id_matches: int | None = None


@dataclass(frozen=True)
class PublishResult:
    """Whether a run published its output, along with the full check report."""

    published: bool
    report: DataFrame


def check_inputs(
    claims: DataFrame, contracts: DataFrame, totals: ControlTotals | None = None
) -> DataFrame:
    """Check the schema, primary key and any control totals of both inputs as stored, and return the report."""
    totals = totals or ControlTotals()
    contract_checks = [
        checks.schema(contracts, CONTRACTS),
        checks.primary_key(CONTRACT_KEY),
    ]
    claim_checks = [checks.schema(claims, CLAIMS), checks.primary_key(CLAIM_KEY)]
    claims = conform_to_schema(claims, CLAIMS)
    contracts = conform_to_schema(contracts, CONTRACTS)

    if totals.contract_rows is not None:
        contract_checks.append(checks.row_count(totals.contract_rows))
    if totals.blank_contract_types is not None:
        contract_checks.append(
            checks.blank_count("contract_type", totals.blank_contract_types)
        )
    if totals.claim_rows is not None:
        claim_checks.append(checks.row_count(totals.claim_rows))
    if totals.blank_claim_types is not None:
        claim_checks.append(checks.blank_count("claim_type", totals.blank_claim_types))
    report = checks.run_checks(contracts, "contracts", contract_checks)
    report = report.union(checks.run_checks(claims, "claims", claim_checks))

    if totals.id_matches is not None:
        pair_count = coalesce(F.sum("id_pairs"), lit(0))
        check = checks.check_equal(
            "id_matches", "contract_id", pair_count, totals.id_matches
        )
        report = report.union(
            checks.run_checks(
                compute_join_coverage(claims, contracts), "claims", [check]
            )
        )
    return report


def check_transactions(transactions: DataFrame) -> DataFrame:
    """Check the output schema and the nulls in required and optional columns, and return the report."""
    output_checks = [
        checks.schema(transactions, TRANSACTIONS),
        *map(checks.not_null, REQUIRED_TRANSACTION_COLUMNS),
        *map(checks.has_nulls, OPTIONAL_TRANSACTION_COLUMNS),
    ]
    return checks.run_checks(
        conform_to_schema(transactions, TRANSACTIONS), "transactions", output_checks
    )


def publish_if_valid(
    claims: DataFrame,
    contracts: DataFrame,
    folder: str,
    totals: ControlTotals | None = None,
    rules: MappingRules = DEFAULT_RULES,
    time_zone: str = DEFAULT_ZONE,
) -> PublishResult:
    """Replace ``folder/transactions`` if no check fails. The report goes to ``folder/checks``.

    While they can still be published, the transactions are staged before they are checked, so the
    rows that go out are the very rows checked.
    """
    input_report = materialize(check_inputs(claims, contracts, totals))
    transactions = transactions_of(
        conform_to_schema(claims, CLAIMS),
        conform_to_schema(contracts, CONTRACTS),
        rules,
    )
    if checks.get_failed_checks(input_report).isEmpty():
        transactions = materialize(transactions)
    report = write_table(
        input_report.union(check_transactions(transactions)), f"{folder}/checks"
    )
    is_valid = checks.get_failed_checks(report).isEmpty()
    if is_valid:
        write_json_lines(transactions, f"{folder}/transactions", time_zone)
    else:
        log.warning("nothing was published; the failed checks are in %s/checks", folder)
    return PublishResult(is_valid, report)


def publish_each_system(
    claims: DataFrame,
    contracts: DataFrame,
    folder: str,
    rules: MappingRules = DEFAULT_RULES,
    time_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Validate and publish each policy system independently in one pass, and return the published rows.

    A passing system overwrites its partition under ``folder/transactions``; a failing one keeps its existing data.
    Check results for all systems are written to ``folder/checks``. Only systems with valid inputs are transformed.
    """
    group_columns = ["run_system"]
    contracts = contracts.withColumn("run_system", col("source_system")).filter(
        isnotnull("run_system")
    )
    claims = claims.withColumn("run_system", col("contract_source_system"))
    contract_report = checks.run_checks(
        contracts, "contracts", [checks.primary_key(CONTRACT_KEY)], group_columns
    )
    claim_report = checks.run_checks(
        claims, "claims", [checks.primary_key(CLAIM_KEY)], group_columns
    )
    input_report = materialize(
        contract_report.union(
            claim_report.join(contracts.select(group_columns).distinct(), group_columns)
        )
    )

    has_valid_inputs = col("run_system").isin(list(_get_passing_systems(input_report)))
    staged = materialize(
        to_transactions(
            filter_matched_claims(
                claims.filter(has_valid_inputs), contracts.filter(has_valid_inputs)
            ),
            group_columns,
            rules,
        )
    )
    output_report = checks.run_checks(
        staged,
        "transactions",
        list(map(checks.not_null, REQUIRED_TRANSACTION_COLUMNS)),
        group_columns,
    )
    report = write_table(input_report.union(output_report), f"{folder}/checks")
    return _replace_system_folders(
        staged, _get_passing_systems(report), f"{folder}/transactions", time_zone
    )


def _get_passing_systems(report: DataFrame) -> dict[str, bool]:
    """Map each system with no failed checks to whether it has transactions. It gets a partition either way."""
    system_results = report.groupBy("run_system").agg(
        bool_or(col("table_name") == "transactions").alias("has_rows"),
        bool_and(col("status") != "fail").alias("passed"),
    )
    return dict(system_results.filter("passed").drop("passed").collect())


def _replace_system_folders(
    staged: DataFrame, systems: dict[str, bool], folder: str, time_zone: str
) -> DataFrame:
    spark = staged.sparkSession
    valid_transactions = staged.filter(col("run_system").isin(list(systems)))
    with replacing_parts(spark, folder) as staging_path:
        valid_transactions.select(
            "run_system", json_line(TRANSACTIONS.names, time_zone)
        ).write.partitionBy("run_system").text(staging_path)
        # Spark only creates partitions that have rows. Writing a null as CSV creates one with an empty file.
        if empty_systems := [
            system for system, has_rows in systems.items() if not has_rows
        ]:
            placeholders = spark.range(1).select(
                explode(lit(empty_systems)).alias("run_system"),
                lit(None).cast("string"),
            )
            placeholders.write.mode("append").partitionBy("run_system").csv(
                staging_path
            )

    published = read_json_lines(
        spark, folder, table(table(run_system=TEXT), TRANSACTIONS)
    )
    # Partition paths do not distinguish '' from null. run_system is never null, so restore ''.
    return published.fillna({"run_system": ""}).filter(
        col("run_system").isin(list(systems))
    )


def publish_keyed_by_service(
    arrivals: DataFrame,
    contracts: DataFrame,
    service: LookupService,
    folder: str,
    rules: MappingRules = DEFAULT_RULES,
    time_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Replace ``folder/transactions`` with the matched arrivals that the service gives a key.

    The others go to ``folder/held``, with the lookup's outcome as their ``cause``, or ``no_digest`` if a
    good reply held none. If the output fails a check, nothing is published and the run raises.
    """
    unkeyed = to_transactions(
        filter_matched_claims(arrivals, contracts), ["arrival_id", lookup_text()], rules
    ).drop("nse_id")
    staged = materialize(
        with_service_keys(unkeyed, service, folder).withColumn(
            "nse_id", nullif("nse_id", lit(""))
        )
    )
    keyed = staged.filter(isnotnull("nse_id")).select(TRANSACTIONS.names)
    if not checks.get_failed_checks(
        write_table(check_transactions(keyed), f"{folder}/checks")
    ).isEmpty():
        raise RuntimeError(
            f"nothing was published; the failed checks are in {folder}/checks"
        )

    cause = when(col("outcome") == "ok", "no_digest").otherwise(col("outcome"))
    held = write_table(
        staged.filter(isnull("nse_id")).withColumn("cause", cause).drop("outcome"),
        f"{folder}/held",
    )
    published = write_json_lines(keyed, f"{folder}/transactions", time_zone).withColumn(
        "published", lit(True)
    )
    return published.union(held.select(*TRANSACTIONS.names, lit(False)))
