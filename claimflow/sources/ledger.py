"""Ledger storage: a set of Parquet tables with atomic multi-table commits.

A write first stages new parts, which are invisible to readers, and then commits one journal record
listing the live parts and finished batches. Nothing is overwritten or deleted, so a run can stop at
any point and the next one resumes from the latest record. Only one writer is supported at a time: a
commit fails if another writer has committed first.
"""

import copy
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimflow.schemas import (
    CLAIM_BATCHES,
    CLAIMS,
    CONTRACTS,
    INT,
    LEDGER,
    LONG,
    TEXT,
    TIME,
    TRANSACTION_KEY_BY_DIGEST,
    TRANSACTIONS,
    table,
)
from claimflow.sources.bucketed import read_bucketed, write_bucketed
from claimflow.sources.folders import create_text, list_names, read_text
from claimflow.sources.parquet import read_partitions

_FORMAT_VERSION = 2


@dataclass(frozen=True)
class Layer:
    """A ledger table, partitioned by business year if ``yearly`` is set."""

    name: str
    schema: StructType
    yearly: bool = False


# Rows added by a load or a release carry lineage columns: the arrival ID and the batch that delivered it.
STORED_TRANSACTION_SCHEMA = table(LEDGER, arrival_id=LONG, arrived_batch_no=INT)
INCOMING_TRANSACTION_SCHEMA = table(TRANSACTIONS, claim_id=TEXT)

ACTIVE = Layer("active", STORED_TRANSACTION_SCHEMA, yearly=True)
ARCHIVE = Layer("archive", STORED_TRANSACTION_SCHEMA, yearly=True)
QUARANTINE = Layer(
    "quarantine", table(LEDGER, arrival_id=LONG, claim_id=TEXT, reason=TEXT)
)
CLOSED = Layer(
    "closed",
    table(
        QUARANTINE.schema,
        decision_id=LONG,
        decision=TEXT,
        decided_at=TIME,
        outcome=TEXT,
    ),
)
# Duplicates are retained in ``dropped`` so they can replace the original row if it is withdrawn.
OUTCOMES = Layer(
    "outcomes",
    table(
        arrival_id=LONG, batch_no=INT, outcome=TEXT, dropped=INCOMING_TRANSACTION_SCHEMA
    ),
)
KNOWN_CONTRACTS = Layer("contracts", CONTRACTS)
PARKED = Layer("parked", table(table(arrival_id=LONG, batch_no=INT), CLAIMS))
REFUSED = Layer("refused", table(CLAIM_BATCHES, reason=TEXT))
# The key index: the key and payload of every transaction that has a key, bucketed by the key's hash.
KEYS = Layer(
    "keys",
    table(
        [field for field in TRANSACTIONS if field.name != "system_timestamp"],
        key_hash=LONG,
    ),
)

TRANSACTION_LAYERS = (ACTIVE, ARCHIVE)
LAYERS = (
    *TRANSACTION_LAYERS,
    QUARANTINE,
    CLOSED,
    OUTCOMES,
    KNOWN_CONTRACTS,
    PARKED,
    REFUSED,
    KEYS,
)


def key_hash() -> Column:
    return xxhash64(*TRANSACTION_KEY_BY_DIGEST)


def parse_part_year(part: str) -> int | None:
    """Parse the business year from a yearly layer's part path. Return None for the null-date partition."""
    year = part.rpartition("=")[2]
    return int(year) if year.lstrip("-").isdigit() else None


class Ledger:
    """The ledger in ``folder`` as of ``version`` (latest by default). The version is 0 if no ledger exists yet."""

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = folder
        journal_files = (
            list_names(spark, f"{folder}/journal")
            if version is None
            else [_journal_file_name(version)]
        )
        record = (
            json.loads(read_text(spark, f"{folder}/journal/{journal_files[-1]}"))
            if journal_files
            else {}
        )
        if record and record.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"the ledger in {folder} has a layout that this version cannot read"
            )
        self.version: int = record.get("version", 0)
        self.parts: dict[str, list[str]] = record.get("parts", {})
        # Input checksum of each finished batch.
        self.finished_batches: dict[int, str] = dict(record.get("finished_batches", []))
        # Additional job metadata stored with this version.
        self.notes: dict = record.get("notes", {})

    @property
    def key_buckets(self) -> int:
        """The number of buckets in the key index, or 0 if the index is disabled."""
        return self.notes.get("key_buckets", 0)

    @property
    def withdrawals(self) -> dict[int, int]:
        """A mapping from each withdrawn batch to the first version that excludes it."""
        return dict(self.notes.get("withdrawals", []))

    @classmethod
    def open(cls, folder: str, initial_df: DataFrame) -> "Ledger":
        """Open the ledger in ``folder``, initializing it with ``initial_df`` if it does not exist."""
        ledger = cls(initial_df.sparkSession, folder)
        if ledger.version == 0:
            write_batch = LedgerWriteBatch(ledger)
            write_batch.append(ACTIVE, initial_df)
            write_batch.commit()
        return ledger

    def read(self, layer: Layer, parts: list[str] | None = None) -> DataFrame:
        """Read a layer, optionally restricted to the given parts."""
        parts = self.parts.get(layer.name, []) if parts is None else parts
        folder = f"{self.folder}/{layer.name}"
        if layer is KEYS:
            return read_bucketed(
                self.spark, folder, parts, layer.schema, "key_hash", self.key_buckets
            )
        return read_partitions(self.spark, folder, parts, layer.schema)

    def parts_with(self, layer: Layer, condition: Column) -> list[str]:
        """List the parts of a layer that contain rows matching ``condition``."""
        part = regexp_extract(input_file_name(), r".*/(part=.*)/[^/]*$", 1)
        return sorted(
            name
            for (name,) in self.read(layer)
            .filter(condition)
            .select(part)
            .distinct()
            .collect()
        )

    def index_keys(self, num_buckets: int) -> None:
        """Set the key index's bucket count; 0 disables the index. Subsequent commits keep it up to date."""
        if num_buckets != self.key_buckets:
            self.note("key_buckets", num_buckets)

    def note(self, name: str, value: object) -> None:
        """Commit a new version that sets one metadata entry in ``notes``."""
        write_batch = LedgerWriteBatch(self)
        write_batch.notes[name] = value
        write_batch.commit()

    def with_layers(self) -> DataFrame:
        """Return all stored transactions with their lineage columns and ``layer`` name."""
        active_df, archive_df = (
            self.read(layer).withColumn("layer", lit(layer.name))
            for layer in TRANSACTION_LAYERS
        )
        return active_df.union(archive_df)

    def transactions(self) -> DataFrame:
        """Return all stored transactions, both active and archived."""
        return self.with_layers().select(LEDGER.names)

    def transactions_beyond(self, other: "Ledger") -> DataFrame:
        """Return the transactions from parts that are in this version but not in ``other``."""
        active_df, archive_df = (
            self.read(
                layer,
                sorted(
                    set(self.parts.get(layer.name, []))
                    - set(other.parts.get(layer.name, []))
                ),
            )
            for layer in TRANSACTION_LAYERS
        )
        return active_df.union(archive_df).select(LEDGER.names)

    def by_layer(self) -> DataFrame:
        """Return all stored transactions with their ``layer`` and, if archived, their ``archive_year``."""
        archive_year = when(col("layer") == ARCHIVE.name, F.year("business_date"))
        return self.with_layers().select(
            *LEDGER.names, "layer", archive_year.alias("archive_year")
        )

    def superseded_parts(self) -> list[str]:
        """List folders not referenced by this version. Their owner may delete them when no write is in progress."""
        superseded = []
        for layer in set(list_names(self.spark, self.folder)) - {"journal"}:
            live_parts = set(self.parts.get(layer, []))
            for part in (
                set(list_names(self.spark, f"{self.folder}/{layer}")) - live_parts
            ):
                year_parts = {
                    f"{part}/{year}"
                    for year in list_names(self.spark, f"{self.folder}/{layer}/{part}")
                }
                unreferenced = (
                    year_parts - live_parts if year_parts & live_parts else [part]
                )
                superseded += [f"{self.folder}/{layer}/{name}" for name in unreferenced]
        return sorted(superseded)


class LedgerWriteBatch:
    """A group of ledger writes applied atomically by :meth:`commit`.

    With ``same_rows``, the caller guarantees that transactions only move between parts, so the key index stays valid.
    """

    def __init__(self, ledger: Ledger, same_rows: bool = False):
        self._ledger, self._same_rows = ledger, same_rows
        # Pending ledger state, which becomes current on commit.
        self._next = copy.copy(ledger)
        self._next.version = ledger.version + 1
        self._next.parts = self._parts = {
            name: list(parts) for name, parts in ledger.parts.items()
        }
        self._next.finished_batches = self.finished_batches = dict(
            ledger.finished_batches
        )
        self._next.notes = self.notes = dict(ledger.notes)

    def append(self, layer: Layer, df: DataFrame) -> DataFrame:
        """Append rows to a layer and read them back. Missing lineage columns are filled with nulls."""
        part = f"part=v{self._next.version:06d}-{uuid4().hex[:12]}"
        folder = f"{self._ledger.folder}/{layer.name}/{part}"
        new_parts = [part]
        if layer.yearly:
            lineage_defaults = {
                f.name: lit(None).cast(f.dataType)
                for f in STORED_TRANSACTION_SCHEMA[len(LEDGER) :]
                if f.name not in df.columns
            }
            output_df = df.withColumns(lineage_defaults).select(
                *STORED_TRANSACTION_SCHEMA.names,
                F.year("business_date").alias("business_year"),
            )
            # Rebalance to get well-sized files in each year partition instead of one file per task.
            output_df.hint("rebalance", "business_year").write.partitionBy(
                "business_year"
            ).parquet(folder)
            new_parts = [
                f"{part}/{year}" for year in list_names(self._ledger.spark, folder)
            ]
        elif layer is KEYS:
            write_bucketed(
                df.select(layer.schema.names),
                folder,
                "key_hash",
                self._next.key_buckets,
            )
        else:
            df.select(layer.schema.names).write.parquet(folder)
        self._parts.setdefault(layer.name, []).extend(new_parts)
        return self._next.read(layer, new_parts)

    def withdraw(self, layer: Layer, parts: Iterable[str]) -> None:
        """Logically delete parts from a layer. Their files stay on disk."""
        withdrawn = set(parts)
        self._parts[layer.name] = [
            part for part in self._parts.get(layer.name, []) if part not in withdrawn
        ]

    def replace(self, layer: Layer, df: DataFrame) -> DataFrame:
        """Replace a layer's contents with ``df``. The previous files stay on disk."""
        self._parts[layer.name] = []
        return self.append(layer, df)

    def rewrite(
        self,
        layer: Layer,
        condition: Column,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite committed parts with any row matching ``condition``, applying ``transform`` to all their rows."""
        if parts := self._ledger.parts_with(layer, condition):
            self.append(layer, transform(self._ledger.read(layer, parts)))
            self.withdraw(layer, parts)

    def commit(self) -> None:
        self._update_key_index()
        ledger, version = self._ledger, self._next.version
        record = {
            "format": _FORMAT_VERSION,
            "version": version,
            "parts": self._parts,
            "finished_batches": sorted(self.finished_batches.items()),
            "notes": self.notes,
        }
        create_text(
            ledger.spark,
            f"{ledger.folder}/journal/{_journal_file_name(version)}",
            json.dumps(record),
        )
        ledger.version, ledger.parts = version, self._parts
        ledger.finished_batches, ledger.notes = self.finished_batches, self.notes

    def _update_key_index(self) -> None:
        """Index new transactions, or rebuild the index if any parts were removed or the bucket count changed."""
        old, new = self._ledger, self._next
        old_parts, new_parts = (
            {
                part
                for layer in TRANSACTION_LAYERS
                for part in ledger.parts.get(layer.name, [])
            }
            for ledger in (old, new)
        )
        if old.key_buckets == new.key_buckets and (
            self._same_rows or old_parts == new_parts
        ):
            return
        is_append_only = old.key_buckets == new.key_buckets and old_parts <= new_parts
        if not is_append_only:
            self._parts.pop(KEYS.name, None)
        if new.key_buckets:
            transactions_df = (
                new.transactions_beyond(old) if is_append_only else new.transactions()
            )
            keyed_df = transactions_df.filter(col("nse_id") != "").withColumn(
                "key_hash", key_hash()
            )
            self.append(KEYS, keyed_df.select(KEYS.schema.names).distinct())


def _journal_file_name(version: int) -> str:
    return f"{version:09d}.json"
