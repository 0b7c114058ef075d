"""Sizing helpers based on session configuration and optimizer statistics. No data is read."""

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= get_broadcast_threshold(df)


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
