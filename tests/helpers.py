"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimflow.schemas import INPUT_TABLES


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def contract(contract_id: int | None = 1, **values) -> dict:
    return {
        "source_system": "POL_A",
        "contract_id": contract_id,
        "contract_type": "Primary",
        "insured_period_from": date(2020, 1, 1),
        "insured_period_to": date(2030, 1, 1),
        "creation_date": utc(2019, 12, 1),
        **values,
    }


def claim(
    claim_id: str | None = "CL_1", amount: int | str | None = 10, **values
) -> dict:
    return {
        "source_system": "CLM_A",
        "claim_id": claim_id,
        "contract_source_system": "POL_A",
        "contract_id": 1,
        "claim_type": "2",
        "date_of_loss": date(2024, 5, 1),
        "amount": None if amount is None else Decimal(amount),
        "creation_date": utc(2024, 5, 2),
        **values,
    }


def arrivals(batches: Mapping[int, Iterable[dict]]) -> list[dict]:
    """Flatten claim batches into rows with delivery metadata, assigning arrival IDs in input order."""
    return [
        {
            "arrival_id": batch_no * 1000 + index,
            "batch_no": batch_no,
            "delivery_id": batch_no,
        }
        | {"received_at": utc(2025, 1, batch_no)}
        | row
        for batch_no, claims in batches.items()
        for index, row in enumerate(claims)
    ]


def transaction(
    nse_id: str | None = "key", value: int | str | None = 10, **values
) -> dict:
    return {
        "contract_source_system": "Europe 3",
        "contract_source_system_id": 1,
        "source_system_id": 1,
        "transaction_type": "Corporate",
        "transaction_direction": "COINSURANCE",
        "conformed_value": None if value is None else Decimal(value),
        "business_date": date(2024, 5, 1),
        "creation_date": utc(2024, 5, 2),
        "system_timestamp": utc(2024, 6, 1),
        "nse_id": nse_id,
        "batch_no": 1,
        **values,
    }


def make_arrow_table(schema: StructType | str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table using a Spark schema or the named input table's schema. Missing values are null."""
    spark_schema = INPUT_TABLES[schema] if isinstance(schema, str) else schema
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Add a Parquet file to a stream's landing directory."""
    (folder / name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        folder / name / f"{len(list((folder / name).iterdir()))}.parquet",
    )


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, sorted deterministically by value, with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            pa.field(f.name, pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(f.type)
            else f
        )
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        table.cast(pa.schema(fields))
        .sort_by([(field.name, "ascending") for field in sort_fields])
        .to_pylist()
    )


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns, with nulls last."""
    rows = [tuple(row.values()) for row in records(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = records(actual)
    expected_rows = records(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return conn.sql(sql).to_arrow_table()


def snapshot_files(folder: Path | str) -> dict[str, bytes]:
    """Map each file path to its contents so tests can verify that a run left the directory unchanged."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
