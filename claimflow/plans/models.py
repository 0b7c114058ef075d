"""Jobs that fit a model to the data.

Predictors train on rows created before a cutoff and score all other rows, so the scored rows
that have a label form a holdout set for evaluating the model on unseen data.
"""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from claimflow.models import (
    claim_amount,
    claim_type,
    contract_type,
    segments,
    severity,
    unusual_claims,
    value_limits,
)
from claimflow.models.features import created_before
from claimflow.sources.folders import resolve_output_folder
from claimflow.sources.parquet import materialize
from claimflow.sources.tables import Folders, read_table, read_tables

CLAIM_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
CONTRACT_CUTOFF = datetime(2023, 1, 1, tzinfo=UTC)


def predict_claim_type(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    cutoff: datetime = CLAIM_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify claims as corporate or private, so that a blank type does not have to default to Unknown.

    The model is saved to ``out_dir/claim_type_model``; pass that path as ``model_dir`` to reuse it.
    """
    claims, contracts = read_tables(spark, data_dir, "claims", "contracts")
    is_training = claim_type.is_labelled() & created_before(cutoff)
    if model_dir is None:
        model = claim_type.train(claims.filter(is_training), contracts)
        _save_model(model, f"{resolve_output_folder(spark, out_dir)}/claim_type_model")
    else:
        model = LogisticRegressionModel.load(model_dir)
    return claim_type.predict(claims.filter(~is_training), contracts, model)


def predict_claim_amount(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    cutoff: datetime = CLAIM_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the typical amount for new claims and claims with a missing amount.

    The model is saved to ``out_dir/claim_amount_model``; pass that path as ``model_dir`` to reuse it.
    """
    claims, contracts = read_tables(spark, data_dir, "claims", "contracts")
    is_training = claim_amount.is_labelled() & created_before(cutoff)
    if model_dir is None:
        model = claim_amount.train(claims.filter(is_training), contracts)
        _save_model(
            model, f"{resolve_output_folder(spark, out_dir)}/claim_amount_model"
        )
    else:
        model = LinearRegressionModel.load(model_dir)
    return claim_amount.predict(claims.filter(~is_training), contracts, model)


def predict_contract_type(
    spark: SparkSession, data_dir: Folders, cutoff: datetime = CONTRACT_CUTOFF
) -> DataFrame:
    """Predict the type of new contracts and contracts with a missing type."""
    features = materialize(
        contract_type.build_features(
            *read_tables(spark, data_dir, "contracts", "claims")
        )
    )
    is_training = contract_type.is_labelled() & created_before(cutoff)
    return contract_type.predict(
        features.filter(~is_training),
        *contract_type.train(features.filter(is_training)),
    )


def score_unusual_claims(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank incoming claims for review by an anomaly score based on amount, timing and contract."""
    return unusual_claims.rank_by_anomaly_score(
        *read_tables(spark, data_dir, "claim_batches", "claims", "contracts")
    )


def segment_contracts(
    spark: SparkSession, data_dir: Folders, count: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster the ledger's contracts into segments by frequency, size and reinsurance share."""
    return segments.segment(
        segments.build_contract_profiles(read_table(spark, data_dir, "ledger")),
        count,
        seed,
    )


def balanced_severity_table(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit a multiplicative model of mean value with factors for type, direction and year."""
    return severity.build_severity_table(read_table(spark, data_dir, "ledger"))


def robust_value_limits(
    spark: SparkSession, data_dir: Folders, sigmas: float = 3.0
) -> DataFrame:
    """Compute the plausible value range per type and direction, using sigma clipping to exclude outliers."""
    return value_limits.compute_sigma_clipped_limits(
        read_table(spark, data_dir, "ledger"), sigmas
    )


def _save_model(model: MLWritable | None, path: str) -> None:
    if model is not None:
        model.write().overwrite().save(path)
