"""Streams that monitor incoming claims: daily totals, late-arriving contracts and threshold alerts."""

import json
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from claimflow.functions.codes import transaction_direction
from claimflow.functions.money import to_total_type, total
from claimflow.functions.times import utc_date
from claimflow.operators.joins import (
    SALTS_PER_PARTITION,
    all_not_null,
    busy_keys,
    build_lookup_table,
    sample_for_skew,
)
from claimflow.operators.matching import with_claim_join_keys, join_contracts
from claimflow.operators.ordered import MAX_GROUP_ROWS, OrderedGroups, RunningTotal
from claimflow.schemas import (
    ARRIVAL_ORDER,
    CLAIM_CONTRACT_KEY,
    CONTRACT_BATCHES,
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    table,
)
from claimflow.sources.folders import (
    create_text,
    exists,
    list_names,
    make_folder,
    read_text,
    scratch_block,
)
from claimflow.sources.parquet import materialize, read_parquet
from claimflow.sources.sizes import get_shuffle_partitions
from claimflow.streaming.storage import EpochTable, CompactingTable, UpsertTable
from claimflow.streaming.stream import Stream

_CONTRACT_KEY_SCHEMA = table(contract_source_system=TEXT, contract_id=LONG)


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


class DailyTotalStream(Stream):
    """Maintains row counts and total amounts per claim day and direction in ``folder/totals``.

    Claims are counted no matter how late they arrive, so there is no watermark; the number of days bounds the state.
    """

    _SCHEMA = table(
        claim_day=DATE,
        transaction_direction=TEXT,
        on_time_rows=LONG,
        on_time_amount=MONEY_TOTAL,
        late_rows=LONG,
        late_amount=MONEY_TOTAL,
    )

    def __init__(self, spark: SparkSession, folder: str, late_after: timedelta):
        super().__init__(spark, folder)
        self._late_after = late_after
        self._totals = EpochTable(spark, f"{folder}/totals", self._SCHEMA)

    def read(self) -> DataFrame:
        return self._totals.read(self._totals.epochs()[-1:])

    def _sink(self, arrivals: DataFrame) -> DataStreamWriter:
        is_late = unix_micros("received_at") - unix_micros(
            "creation_date"
        ) > _to_micros(self._late_after)
        totals = (
            arrivals.filter(isnotnull("creation_date"))
            .groupBy(
                utc_date("creation_date").alias("claim_day"),
                transaction_direction(col("claim_id")).alias("transaction_direction"),
            )
            .agg(
                count_if(~is_late).alias("on_time_rows"),
                total(when(~is_late, col("amount"))).alias("on_time_amount"),
                count_if(is_late).alias("late_rows"),
                total(when(is_late, col("amount"))).alias("late_amount"),
            )
        )
        writer = totals.writeStream.outputMode("complete")
        return writer.foreachBatch(lambda rows, epoch: self._totals.write(epoch, rows))


class LateContractStream(Stream):
    """Joins each claim to changes to its contract received up to ``within`` later, and appends the pairs.

    Each input must land in ascending ``received_at`` order, with a tolerance of ``watermark_delay``. Either may
    run ahead: the watermark follows the slower input, and the state holds only rows that can still match.
    A row that lands behind the watermark cannot be joined, and makes :meth:`catch_up` raise.

    A contract's claims are salted, and its changes are replicated to every salt. Contracts that are hot
    keys in ``past_claims`` are distributed across all tasks; all others get ``spread`` salts, in case they
    become hot later. On restart, newly hot contracts get the higher salt count too, but only for rows
    received after all changes that have already landed.
    """

    inputs = ("claim_batches", "contract_batches")
    _SCHEMA = table(
        arrival_id=LONG,
        change_id=LONG,
        claim_id=TEXT,
        contract_id=LONG,
        contract_type=TEXT,
        wait_seconds=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta,
        past_claims: DataFrame,
        watermark_delay: timedelta = timedelta(hours=1),
        spread: int = 4,
    ):
        super().__init__(spark, folder)
        self._within = within
        self._past_claims = past_claims
        self._disorder = watermark_delay
        self._spread = spread

    def read(self) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/pairs")
        return read_parquet(self.spark, f"{self.folder}/pairs", self._SCHEMA)

    def writer(self, landing_dir: str) -> DataStreamWriter:
        self._note_busy_contracts(f"{landing_dir}/contract_batches")
        return super().writer(landing_dir)

    def _sink(self, arrivals: DataFrame, changes: DataFrame) -> DataStreamWriter:
        num_salts = self._salts()
        claim_salt = pmod(F.hash("arrival_id"), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        claims = self._side(arrivals, claim_salt, "arrival_id", "claim_id").alias(
            "claim"
        )
        contracts = self._side(
            with_claim_join_keys(changes), all_salts, "change_id", "contract_type"
        ).alias("change")

        # The time range condition lets Spark evict state. It is padded by a day because adding days is
        # affected by DST in the session time zone; the gap in microseconds enforces the exact limit.
        claim_time = col("claim.received_at")
        change_time = col("change.received_at")
        gap_micros = col("change.micros") - col("claim.micros")
        pairs = claims.join(
            contracts,
            [
                *[
                    col(f"claim.{name}") == col(f"change.{name}")
                    for name in (*CLAIM_CONTRACT_KEY, "salt")
                ],
                change_time >= claim_time,
                change_time <= claim_time + lit(self._within + timedelta(days=1)),
                gap_micros <= _to_micros(self._within),
            ],
        )
        wait_seconds = floor(gap_micros / _to_micros(timedelta(seconds=1))).alias(
            "wait_seconds"
        )
        pairs = pairs.select(
            "arrival_id",
            "change_id",
            "claim_id",
            "claim.contract_id",
            "contract_type",
            wait_seconds,
        )
        return pairs.writeStream.format("parquet").option(
            "path", f"{self.folder}/pairs"
        )

    def _note_busy_contracts(self, changes_dir: str) -> None:
        """Persist the hot keys and when their extra salts take effect, because the join state depends on both.

        A change matches only earlier claims. So if new salts take effect after the last change that may be in
        the state, every claim with a new salt still finds a replica of each matching change.
        """
        hot_keys = busy_keys(sample_for_skew(self._past_claims), CLAIM_CONTRACT_KEY)
        if not exists(self.spark, f"{self.folder}/salts.json"):
            num_salts = get_shuffle_partitions(self._past_claims) * SALTS_PER_PARTITION
            initial_config = {
                "busy_contracts": hot_keys,
                "busy": max(num_salts, self._spread),
                "others": self._spread,
            }
            create_text(
                self.spark, f"{self.folder}/salts.json", json.dumps(initial_config)
            )
        salt_configs = self._salt_choices()
        if new_hot_keys := sorted(
            set(hot_keys).difference(
                *[config["busy_contracts"] for config in salt_configs]
            )
        ):
            make_folder(self.spark, changes_dir)
            reader = self.spark.read.schema(CONTRACT_BATCHES).option(
                "recursiveFileLookup", True
            )
            changes = reader.parquet(changes_dir)
            new_config = {
                "busy_contracts": new_hot_keys,
                "after": changes.agg(F.max(unix_micros("received_at"))).first()[0],
            }
            create_text(
                self.spark,
                f"{self.folder}/later_salts/{len(salt_configs):06d}.json",
                json.dumps(new_config),
            )

    def _salt_choices(self) -> list[dict]:
        update_files = [
            f"later_salts/{name}"
            for name in list_names(self.spark, f"{self.folder}/later_salts")
        ]
        return [
            json.loads(read_text(self.spark, f"{self.folder}/{name}"))
            for name in ["salts.json", *update_files]
        ]

    def _salts(self) -> Column:
        """Return the number of salts for a row's contract as of the row's ``received_at``."""
        salt_configs = self._salt_choices()
        is_hot_key = lit(False)
        for config in salt_configs:
            is_active = (
                lit(True)
                if config.get("after") is None
                else unix_micros("received_at") > config["after"]
            )
            is_hot_key |= (
                xxhash64(*CLAIM_CONTRACT_KEY).isin(config["busy_contracts"]) & is_active
            )
        return when(is_hot_key, salt_configs[0]["busy"]).otherwise(
            salt_configs[0]["others"]
        )

    def _side(self, rows: DataFrame, salt: Column, *columns: str) -> DataFrame:
        micros = unix_micros("received_at").alias("micros")
        projected = rows.select(
            *CLAIM_CONTRACT_KEY, *columns, "received_at", micros, salt.alias("salt")
        )
        return projected.withWatermark(
            "received_at", f"{self._disorder.total_seconds():.0f} seconds"
        )


class ContractAlertStream(Stream):
    """Appends one alert to ``folder/alerts`` when a contract's running claim total first reaches ``threshold``.

    Batches must land complete and in ascending order. Totals are stored in a table rather than in per-key
    state, because a stateful function would have to process all of a contract's claims in one task.
    """

    _TOTALS = table(_CONTRACT_KEY_SCHEMA, running_total=MONEY_TOTAL, claims_so_far=LONG)
    _ALERTS = table(
        _CONTRACT_KEY_SCHEMA,
        arrival_id=LONG,
        batch_no=INT,
        running_total=MONEY_TOTAL,
        claims_so_far=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: Decimal | int,
        max_group_rows: int = MAX_GROUP_ROWS,
    ):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._max_group_rows = max_group_rows
        self._totals = UpsertTable(
            spark, f"{folder}/totals", self._TOTALS, _sum_contract_totals
        )
        self._alerts = CompactingTable(
            spark, f"{folder}/alerts", self._ALERTS, ["contract_id"]
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _sink(self, arrivals: DataFrame) -> DataStreamWriter:
        valid_claims = arrivals.filter(all_not_null([*CLAIM_CONTRACT_KEY, "amount"]))
        return valid_claims.select(
            *CLAIM_CONTRACT_KEY, *ARRIVAL_ORDER, "amount"
        ).writeStream.foreachBatch(self._advance)

    def _advance(self, arrivals: DataFrame, epoch: int) -> None:
        aggregated = arrivals.groupBy(CLAIM_CONTRACT_KEY).agg(
            total("amount").alias("running_total"),
            count("*").alias("claims_so_far"),
            total(greatest("amount", lit(0))).alias("highest_rise"),
        )
        with scratch_block(self.spark):
            batch_totals = materialize(aggregated)
            candidate_claims = join_contracts(
                arrivals,
                self._within_reach(batch_totals, epoch),
                spread_by="arrival_id",
            )
            self._alerts.append(
                epoch, self._first_crossings(materialize(candidate_claims))
            )
            self._totals.upsert(epoch, batch_totals)

    def _within_reach(self, batch_totals: DataFrame, epoch: int) -> DataFrame:
        """Return the ``start`` totals of contracts that have no alert yet and could reach the threshold in this epoch.

        Only the claims of these contracts need to be sorted.
        """
        prior_totals = self._totals.read(
            before=epoch,
            only=lambda rows: rows.join(batch_totals, CLAIM_CONTRACT_KEY, "left_semi"),
        )
        candidates = (
            batch_totals.select(*CLAIM_CONTRACT_KEY, "highest_rise")
            .join(self._alerts.read(before=epoch), CLAIM_CONTRACT_KEY, "left_anti")
            .join(prior_totals, CLAIM_CONTRACT_KEY, "left")
            .fillna(0, ["running_total", "claims_so_far"])
            .filter(col("running_total") + col("highest_rise") >= self._threshold)
        )
        start = F.max(struct("running_total", "claims_so_far")).alias("start")
        return build_lookup_table(candidates, CLAIM_CONTRACT_KEY, start)

    def _first_crossings(self, arrivals: DataFrame) -> DataFrame:
        contract_groups = OrderedGroups.of(
            arrivals, CLAIM_CONTRACT_KEY, ARRIVAL_ORDER, self._max_group_rows
        )
        running_totals = contract_groups.scan(
            arrivals, rise=RunningTotal(col("amount")), seen=RunningTotal(lit(1))
        )
        return (
            running_totals.withColumn(
                "running_total", to_total_type(col("start.running_total") + col("rise"))
            )
            .withColumn("claims_so_far", col("start.claims_so_far") + col("seen"))
            .filter(col("running_total") >= self._threshold)
            .groupBy(CLAIM_CONTRACT_KEY)
            .agg(
                F.min(struct(*ARRIVAL_ORDER, "running_total", "claims_so_far")).alias(
                    "first"
                )
            )
            .select(*CLAIM_CONTRACT_KEY, "first.*")
        )


def _sum_contract_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(CLAIM_CONTRACT_KEY).agg(
        total("running_total").alias("running_total"),
        F.sum("claims_so_far").alias("claims_so_far"),
    )
