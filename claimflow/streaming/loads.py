"""Streams that ingest incoming claims into the claim and transaction tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, substring_index, when
from pyspark.sql.streaming import DataStreamWriter

from claimflow.functions.money import total
from claimflow.operators.dead_letters import load_or_set_aside
from claimflow.operators.feeds import CLAIM_FEED, split_lines, parse_feed_lines
from claimflow.operators.joins import sample_for_skew
from claimflow.operators.matching import filter_matched_claims
from claimflow.operators.transactions import (
    DEFAULT_RULES,
    MappingRules,
    to_transactions,
)
from claimflow.schemas import (
    CLAIMS,
    INPUT_TABLES,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TRANSACTIONS,
    table,
)
from claimflow.sources.folders import make_folder
from claimflow.sources.ledger import OUTCOMES, REFUSED, Ledger
from claimflow.sources.parquet import cached, read_parquet
from claimflow.streaming.storage import EpochTable, UpsertTable
from claimflow.streaming.stream import Stream


class TransactionStream(Stream):
    """Appends one transaction per matched arrival to ``folder/transactions``, exactly once.

    The contracts that are busy in ``past_claims`` are spread over all tasks.
    """

    _SCHEMA = table(table(arrival_id=LONG, batch_no=INT), TRANSACTIONS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        contracts: DataFrame,
        past_claims: DataFrame | None = None,
        rules: MappingRules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self._contracts = contracts
        self._sample = None if past_claims is None else sample_for_skew(past_claims)
        self._rules = rules

    def read(self) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/transactions")
        return read_parquet(self.spark, f"{self.folder}/transactions", self._SCHEMA)

    def _sink(self, arrivals: DataFrame) -> DataStreamWriter:
        matched = filter_matched_claims(arrivals, self._contracts, self._sample)
        transactions = to_transactions(
            matched, ["arrival_id", "batch_no"], self._rules, current_timestamp()
        )
        return transactions.writeStream.format("parquet").option(
            "path", f"{self.folder}/transactions"
        )


class LedgerStream(Stream):
    """Loads incoming batches into a ledger. Batches must land complete and in ascending order.

    The ledger's journal makes micro-batch retries idempotent. Different rows that reuse a committed batch number are
    dead-lettered and the stream continues. The result is each arrival's outcome, or its batch's rejection reason.
    """

    def __init__(
        self,
        folder: str,
        ledger: Ledger,
        contracts: DataFrame,
        rules: MappingRules = DEFAULT_RULES,
    ):
        super().__init__(ledger.spark, folder)
        self._ledger_folder = ledger.folder
        self._contracts = contracts
        self._rules = rules

    def read(self) -> DataFrame:
        ledger = Ledger(self.spark, self._ledger_folder)
        arrival_columns = ["arrival_id", "batch_no"]
        return (
            ledger.read(OUTCOMES)
            .select(*arrival_columns, "outcome")
            .union(ledger.read(REFUSED).select(*arrival_columns, "reason"))
        )

    def _sink(self, arrivals: DataFrame) -> DataStreamWriter:
        return arrivals.writeStream.foreachBatch(self._load)

    def _load(self, arrivals: DataFrame, epoch: int) -> None:
        load_or_set_aside(
            Ledger(self.spark, self._ledger_folder),
            arrivals,
            self._contracts,
            self._rules,
        )


class ClaimFeedStream(Stream):
    """Parses raw claim lines and routes them to ``claims`` or ``rejected``. The result is their running totals."""

    inputs = (CLAIM_FEED.name,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        parsed_schema = table(table(line_id=LONG), CLAIMS)
        raw_schema = INPUT_TABLES[CLAIM_FEED.name][1:]
        totals_schema = table(
            source_system=TEXT, verdict=TEXT, line_count=LONG, total_amount=MONEY_TOTAL
        )
        self.claims = EpochTable(spark, f"{folder}/claims", parsed_schema)
        self.rejected = EpochTable(
            spark,
            f"{folder}/rejected_claims",
            table(parsed_schema, bad_columns=TEXT, raw=raw_schema),
        )
        self._totals = UpsertTable(
            spark, f"{folder}/totals", totals_schema, _sum_line_totals
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _sink(self, lines: DataFrame) -> DataStreamWriter:
        return lines.writeStream.foreachBatch(self._route)

    def _route(self, lines: DataFrame, epoch: int) -> None:
        is_accepted = col("bad_columns") == ""
        verdict = when(is_accepted, "accepted").otherwise(
            substring_index("bad_columns", ",", 1)
        )
        with cached(parse_feed_lines(lines, CLAIM_FEED)) as parsed:
            accepted, rejected = split_lines(parsed)
            self.claims.write(epoch, accepted)
            self.rejected.write(epoch, rejected)
            increments = parsed.withColumns(
                {
                    "verdict": verdict,
                    "line_count": lit(1),
                    "total_amount": when(is_accepted, col("amount")),
                }
            )
            self._totals.upsert(epoch, increments)


def _sum_line_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("source_system", "verdict").agg(
        F.sum("line_count").alias("line_count"),
        total("total_amount").alias("total_amount"),
    )
