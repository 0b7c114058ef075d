"""Classify claims as corporate or private from their amount and context features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from claimflow.functions import codes
from claimflow.models import features
from claimflow.models.fitting import fit_for_scoring
from claimflow.sources.parquet import cached

_CORPORATE, _PRIVATE = "Corporate", "Private"


def is_labelled() -> Column:
    return codes.transaction_type(col("claim_type")) != codes.UNKNOWN_TYPE


def train(claims: DataFrame, contracts: DataFrame) -> LogisticRegressionModel | None:
    """Train on the claims with a known type, or return None if there are none."""
    labelled = claims.filter(is_labelled())
    if labelled.isEmpty():
        return None
    label = features.to_indicator(
        codes.transaction_type(col("claim_type")) == _CORPORATE
    )
    with cached(
        _with_features(labelled, contracts).select("features", label.alias("label"))
    ) as train_df:
        return fit_for_scoring(
            LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4), train_df
        )


def predict(
    claims: DataFrame, contracts: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``p_corporate`` and ``predicted_type``. The claim's actual type is not used as a feature."""
    if model is None:
        scored = claims.withColumn("p_corporate", lit(0.5))
    else:
        prob = vector_to_array(col("probability"))[1]
        scored = model.transform(_with_features(claims, contracts)).select(
            *claims.columns, prob.alias("p_corporate")
        )
    return scored.withColumn(
        "predicted_type",
        when(col("p_corporate") >= 0.5, _CORPORATE).otherwise(_PRIVATE),
    )


def _with_features(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    vector = features.as_vector(
        [*features.claim_context_features(), *features.number(features.log_amount())]
    )
    return features.with_contract_terms(claims, contracts).withColumn(
        "features", vector
    )
