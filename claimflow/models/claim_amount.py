"""Estimate the typical amount of a claim from its type and context features.

The model is fitted on log amounts, which are approximately normal. It therefore estimates the median
rather than the mean, and is robust to a few very large claims.
"""

import math

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit

from claimflow.functions import codes
from claimflow.models import features
from claimflow.schemas import MONEY
from claimflow.sources.parquet import cached

_LOWEST_LOG = -MONEY.scale * math.log(10)
_HIGHEST_LOG = (MONEY.precision - MONEY.scale) * math.log(10)


def is_labelled() -> Column:
    return coalesce(col("amount") > 0, lit(False))


def train(claims: DataFrame, contracts: DataFrame) -> LinearRegressionModel | None:
    """Train on the claims with a positive amount, or return None if there are none."""
    labelled = claims.filter(is_labelled())
    if labelled.isEmpty():
        return None
    enriched = features.with_contract_terms(labelled, contracts)
    with cached(
        enriched.select(
            _feature_vector().alias("features"), features.log_amount().alias("label")
        )
    ) as train_df:
        return LinearRegression(regParam=1e-4).fit(train_df)


def predict(
    claims: DataFrame, contracts: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``predicted_amount``. The claim's actual amount is not used as a feature."""
    scored = with_typical_amount(features.with_contract_terms(claims, contracts), model)
    return scored.select(*claims.columns, "predicted_amount")


def with_typical_amount(
    claims_with_terms: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``predicted_amount`` to claims already joined to their contract terms. See :func:`predict`."""
    if model is None:
        return claims_with_terms.withColumn(
            "predicted_amount", lit(None).cast("double")
        )
    clamped_log_amount = greatest(
        least("prediction", lit(_HIGHEST_LOG)), lit(_LOWEST_LOG)
    )
    scored = model.transform(
        claims_with_terms.withColumn("features", _feature_vector())
    )
    return scored.select(
        *claims_with_terms.columns, exp(clamped_log_amount).alias("predicted_amount")
    )


def _feature_vector() -> Column:
    return features.as_vector(
        [
            *features.claim_context_features(),
            *features.one_hot_encode(col("claim_type"), codes.TRANSACTION_TYPES),
        ]
    )
