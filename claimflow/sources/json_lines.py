"""Read and write JSON Lines in the format that downstream consumers expect.

Field names are uppercase, null fields are omitted, and timestamps are in local time with millisecond
precision and a UTC offset.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    nullif,
    regexp_extract,
    size,
    struct,
    to_json,
    try_element_at,
)
from pyspark.sql.types import StructField, StructType

from claimflow.sources.folders import replacing

DEFAULT_ZONE = "Europe/Berlin"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxxxx"


def json_line(columns: list[str], zone: str = DEFAULT_ZONE) -> Column:
    """Serialize ``columns`` to a JSON string in the output format."""
    return to_json(struct(*_uppercase_columns(columns)), _get_json_options(zone))


def write_json_lines(
    rows: DataFrame, folder: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Write ``rows`` to a staging folder, replace ``folder`` on success, and read the result back."""
    with replacing(rows.sparkSession, folder) as staging_dir:
        rows.select(_uppercase_columns(rows.columns)).write.options(
            **_get_json_options(zone)
        ).json(staging_dir)
    return read_json_lines(rows.sparkSession, folder, rows.schema)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read published JSON Lines using ``schema``. A malformed record fails the job."""
    uppercase_schema = StructType(
        [StructField(field.name.upper(), field.dataType) for field in schema]
    )
    df = spark.read.schema(uppercase_schema).option("mode", "FAILFAST").json(folder)
    return df.select([col(name).alias(name) for name in schema.names])


def read_raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw field values from published files to verify the format that consumers depend on."""
    line = col("value")
    fields = from_json(line, "map<string,string>")
    lines_df = spark.read.text(folder).select(line, fields.alias("fields"))

    def get_field(name: str) -> Column:
        return try_element_at("fields", lit(name))

    # Extract the amount with a regex because JSON parsing would reformat the number.
    amount = regexp_extract(line, '[{,]"CONFORMED_VALUE":([^,}]*)', 1)
    return lines_df.select(
        get_field("CONTRACT_SOURCE_SYSTEM_ID")
        .cast("bigint")
        .alias("contract_source_system_id"),
        get_field("NSE_ID").alias("nse_id"),
        nullif(amount, lit("")).alias("conformed_value_text"),
        get_field("BUSINESS_DATE").alias("business_date_text"),
        get_field("CREATION_DATE").alias("creation_date_text"),
        get_field("SYSTEM_TIMESTAMP").alias("system_timestamp_text"),
        size("fields").alias("field_count"),
    )


def _uppercase_columns(columns: list[str]) -> list[Column]:
    return [col(name).alias(name.upper()) for name in columns]


def _get_json_options(zone: str) -> dict[str, str]:
    return {
        "timeZone": zone,
        "timestampFormat": _TIME_FORMAT,
        "ignoreNullFields": "true",
    }
