r"""Read and write CSV files with a header, using a dialect that round-trips losslessly.

Quoting follows RFC 4180, and null is encoded as ``\N``. Strings that look like the null marker are
escaped with an extra backslash, so null, '' and all other strings remain distinguishable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_csv, regexp_replace
from pyspark.sql.types import StringType, StructType

from claimflow.sources.folders import replacing

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_ESCAPED_NULL_PATTERN = r"\A\\(\\+N)\z"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable (each is read by a single task), so keep them small.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` once the staged write completes, and return the rows read back from it."""
    writer = _replace_in_string_columns(rows, r"\A(\\+N)\z", r"\\$1").write.options(
        **_CSV_OPTIONS
    )
    with replacing(rows.sparkSession, folder) as staging_dir:
        writer.options(
            timestampFormat=_TIME_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE
        ).csv(staging_dir)
    return read_csv(rows.sparkSession, folder, rows.schema)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files in this dialect using ``schema``. A malformed row or mismatched header fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    rows = reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        folder
    )
    return _unescape_null_markers(rows)


def split_record(record: Column, n_fields: int) -> Column:
    """Parse a record into a struct for :func:`field_at`. ``misfit`` is null if the record has ``n_fields`` fields."""
    schema = ", ".join(
        f"{name} string"
        for name in [*(f"field_{index}" for index in range(n_fields)), "misfit"]
    )
    options = {
        name: value
        for name, value in _CSV_OPTIONS.items()
        if name not in ("header", "lineSep")
    }
    return from_csv(record, schema, options | {"columnNameOfCorruptRecord": "misfit"})


def field_at(fields: Column, index: int) -> Column:
    return regexp_replace(fields[f"field_{index}"], _ESCAPED_NULL_PATTERN, "$1")


def _unescape_null_markers(rows: DataFrame) -> DataFrame:
    return _replace_in_string_columns(rows, _ESCAPED_NULL_PATTERN, "$1")


def _replace_in_string_columns(
    rows: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {
            name: regexp_replace(f"`{name}`", pattern, replacement)
            for name in string_cols
        }
    )
