"""Label preparation and holdout folds for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo ``n_folds`` equals ``fold``; false for a null id."""
    return coalesce(
        crc32(col(id_col).cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def get_consistent_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return one row (``id``, ``label`` 0 or 1) per labelled id.

    Rows with a null id or label are dropped, as are ids with conflicting labels.
    """
    binary_labels = labels.select(
        col(id_col).alias("id"),
        (col(label_col).cast("int") != 0).cast("int").alias("label"),
    )
    label_ranges = (
        binary_labels.dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
    )
    return label_ranges.filter(col("label") == col("highest")).drop("highest")
