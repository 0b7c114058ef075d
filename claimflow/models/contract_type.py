"""Predict a contract's type from its insured period and claims history."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    asinh,
    coalesce,
    count,
    datediff,
    get,
    lit,
    log1p,
)

from claimflow.functions import codes
from claimflow.functions.times import utc_date
from claimflow.models import features
from claimflow.models.fitting import fit_for_scoring
from claimflow.operators.matching import with_claim_join_keys
from claimflow.schemas import CLAIM_CONTRACT_KEY, CONTRACTS

# Smoothing pseudo-count that shrinks the feature means of contracts with few claims toward zero.
_PRIOR_CLAIMS = 2
_TYPICAL_LOG_AMOUNT = 8.0


def build_features(contracts: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the contracts whose key occurs exactly once, with a ``features`` vector that excludes the type."""
    value_cols = [
        name for name in CONTRACTS.names if name not in ("source_system", "contract_id")
    ]
    unique_contracts = (
        with_claim_join_keys(contracts)
        .groupBy(CLAIM_CONTRACT_KEY)
        .agg(
            count("*").alias("rows"), *[F.max(name).alias(name) for name in value_cols]
        )
        .filter(F.col("rows") == 1)
    )
    direction = codes.transaction_direction(F.col("claim_id"))
    claim_features = [
        *features.one_hot_encode(direction, codes.DIRECTIONS.values()),
        *features.one_hot_encode(F.col("claim_type"), codes.TRANSACTION_TYPES),
        features.log_amount() - _TYPICAL_LOG_AMOUNT,
        features.log_lag(),
    ]
    means = {
        f"trait_{index}": F.sum(col) / (count(col) + _PRIOR_CLAIMS)
        for index, col in enumerate(claim_features)
    }
    claim_stats = claims.groupBy(CLAIM_CONTRACT_KEY).agg(
        count("*").alias("claims"),
        *[value.alias(name) for name, value in means.items()],
    )
    vector = features.as_vector(
        [
            *features.period_features(),
            *features.number(log1p("claims")),
            *features.number(
                asinh(datediff("insured_period_from", utc_date("creation_date")))
            ),
            *[coalesce(name, lit(0.0)) for name in means],
        ]
    )
    enriched = unique_contracts.join(claim_stats, CLAIM_CONTRACT_KEY, "left")
    return enriched.select(
        F.col("contract_source_system").alias("source_system"),
        "contract_id",
        *value_cols,
        vector.alias("features"),
    )


def is_labelled() -> Column:
    return coalesce(F.col("contract_type").isin(*features.CONTRACT_TYPES), lit(False))


def train(
    contract_features: DataFrame,
) -> tuple[LogisticRegressionModel | None, list[str]]:
    """Train on the contracts with a known type. Return the model and its class names in label order."""
    labelled = contract_features.filter(is_labelled())
    class_names = sorted(
        row.contract_type
        for row in labelled.select("contract_type").distinct().collect()
    )
    if not class_names:
        return None, class_names
    label = (array_position(lit(class_names), F.col("contract_type")) - 1).cast(
        "double"
    )
    estimator = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4)
    return (
        fit_for_scoring(estimator, labelled.select("features", label.alias("label"))),
        class_names,
    )


def predict(
    contract_features: DataFrame,
    model: LogisticRegressionModel | None,
    class_names: list[str],
) -> DataFrame:
    """Return each contract with its most likely type and that type's probability."""
    id_and_type_cols = ["source_system", "contract_id", "contract_type"]
    if model is None:
        return contract_features.select(
            *id_and_type_cols,
            lit(None).cast("string").alias("predicted_type"),
            lit(None).cast("double").alias("confidence"),
        )
    return model.transform(contract_features).select(
        *id_and_type_cols,
        get(lit(class_names), F.col("prediction").cast("int")).alias("predicted_type"),
        array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
