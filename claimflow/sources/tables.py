"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder in a data folder.

A job may be given several data folders, and reads each table from the first one that contains it. If loads
have stored a ledger in a folder, that ledger, including both of its layers, is exposed as the ``ledger`` table.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from claimflow.schemas import INPUT_TABLES
from claimflow.sources.folders import exists
from claimflow.sources.footers import read_file_schemas
from claimflow.sources.ledger import Ledger

Folders = str | Sequence[str]


class MissingColumnsError(ValueError):
    """An input table, or one of its files, is missing required columns."""


class ColumnTypeError(ValueError):
    """An input table, or one of its files, has a column with an unexpected data type."""


def read_with_file_schema(
    spark: SparkSession,
    data_dir: Folders,
    name: str,
    expected: StructType | None = None,
) -> DataFrame:
    """Read a table with the schema stored in its files, for jobs that validate that schema.

    If the file schemas differ, the result exposes the mismatches: a column missing from any file is dropped,
    and a column whose type in any file differs from ``expected`` (by default the declared schema) takes the
    mismatched type. A column whose type varies across files cannot be read and is filled with nulls.
    """
    folder = _find_table_folder(spark, data_dir, name)
    if _has_stored_ledger(spark, folder, name):
        return read_table(spark, folder, name)
    schemas = read_file_schemas(spark, _get_table_path(folder, name))
    if len(schemas) == 1:
        return spark.read.schema(schemas[0]).parquet(_get_table_path(folder, name))
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in expected or INPUT_TABLES[name]
    }
    file_types = list(map(_get_field_types, schemas))
    output_types = {
        column: min(
            (types[column] for types in file_types),
            key=lambda dtype: (dtype == expected_types[column], dtype),
        )
        for column in expected_types
        if all(column in types for types in file_types)
    }
    common_types = {
        column: dtype
        for column, dtype in output_types.items()
        if all(types[column] == dtype for types in file_types)
    }
    read_schema = StructType(
        [field for field in schemas[0] if field.name.lower() in common_types]
    )
    df = spark.read.schema(read_schema).parquet(_get_table_path(folder, name))
    return df.select(
        [
            (col(c) if c in common_types else lit(None).cast(dtype)).alias(c)
            for c, dtype in output_types.items()
        ]
    )


def read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read a table with its declared schema.

    The Parquet reader silently fills missing columns with nulls, so the columns of every file are validated.
    """
    folder = _find_table_folder(spark, data_dir, name)
    schema = INPUT_TABLES[name]
    if _has_stored_ledger(spark, folder, name):
        return Ledger(spark, f"{folder}/ledger").transactions()
    file_types = list(
        map(_get_field_types, read_file_schemas(spark, _get_table_path(folder, name)))
    )
    for types in file_types:
        _check_required_columns(types, schema.names, name)
    conflicting_columns = [
        column
        for column in schema.names
        if len({types[column] for types in file_types}) > 1
    ]
    if conflicting_columns:
        raise ColumnTypeError(
            f"the files of {name} disagree on the types of {', '.join(conflicting_columns)}"
        )
    return (
        spark.read.schema(schema)
        .parquet(_get_table_path(folder, name))
        .select(schema.names)
    )


def read_tables(spark: SparkSession, data_dir: Folders, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_ledger(
    spark: SparkSession, data_dir: Folders, out_dir: str | None
) -> DataFrame:
    """Read the ledger that loads have stored in ``out_dir``, falling back to the input table."""
    has_stored_ledger = out_dir is not None and _has_stored_ledger(
        spark, out_dir, "ledger"
    )
    return read_table(spark, out_dir if has_stored_ledger else data_dir, "ledger")


def find_stored_ledger(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> Ledger | None:
    """Return the ledger that :func:`read_ledger` reads, or None if it reads a plain input table."""
    folders = [_find_table_folder(spark, data_dir, "ledger")]
    ledgers = (
        Ledger(spark, f"{folder}/ledger")
        for folder in ([] if out_dir is None else [out_dir]) + folders
    )
    return next((ledger for ledger in ledgers if ledger.version), None)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    _check_required_columns(get_column_types(df), columns, table_name)


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, raising if any is missing or has a different type."""
    require_columns(df, schema.names, table_name)
    actual_types = get_column_types(df)
    mismatched_columns = [
        field.name
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatched_columns:
        raise ColumnTypeError(
            f"{table_name} has the wrong types for {', '.join(mismatched_columns)}"
        )
    return df.select([col(name).alias(name) for name in schema.names])


def get_column_types(df: DataFrame) -> dict[str, str]:
    """Return the data type of each column, keyed by lowercase column name."""
    return _get_field_types(df.schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, using null for missing columns and values that cannot be cast.

    This lets the remaining checks run and report their results even if schema validation has failed.
    """
    actual_types = get_column_types(df)
    columns = []
    for field in schema:
        value = col(field.name) if field.name in actual_types else lit(None)
        if actual_types.get(field.name) != field.dataType.simpleString():
            value = value.cast("string").try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(columns)


def _get_field_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def _check_required_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], table_name: str
) -> None:
    missing = [column for column in required_columns if column not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def _find_table_folder(spark: SparkSession, data_dir: Folders, name: str) -> str:
    *preferred, fallback = [data_dir] if isinstance(data_dir, str) else data_dir
    matches = (
        folder
        for folder in preferred
        if _has_stored_ledger(spark, folder, name)
        or exists(spark, _get_table_path(folder, name))
    )
    return next(matches, fallback)


def _has_stored_ledger(spark: SparkSession, folder: str, name: str) -> bool:
    return name == "ledger" and Ledger(spark, f"{folder}/ledger").version > 0


def _get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"
