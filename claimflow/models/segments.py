"""Cluster contracts into segments by transaction frequency, severity and reinsurance share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, ln, stddev_pop

from claimflow.models import features
from claimflow.schemas import TRANSACTION_CONTRACT_KEY
from claimflow.sources.parquet import materialize

PROFILE = ["log_count", "mean_log_value", "reinsurance_share"]

# A standard deviation below this is floating-point noise from averaging equal values.
_MIN_STDDEV = 1e-12
# Lloyd's algorithm always converges, so the tolerance is the only stopping criterion.
_NO_ITERATION_LIMIT = 2**31 - 1
_CENTRE_TOLERANCE = 0.005


def build_contract_profiles(ledger: DataFrame) -> DataFrame:
    """Compute the three clustering features of each contract from its positive transactions."""
    return (
        ledger.filter(col("conformed_value") > 0)
        .groupBy(TRANSACTION_CONTRACT_KEY)
        .agg(
            ln(count("*")).alias("log_count"),
            avg(ln("conformed_value")).alias("mean_log_value"),
            avg(
                features.to_indicator(col("transaction_direction") == "REINSURANCE")
            ).alias("reinsurance_share"),
        )
    )


def segment(
    profiles: DataFrame, num_segments: int, seed: int, num_runs: int = 2
) -> DataFrame:
    """Add each contract's k-means ``segment``, using the lowest-cost model from ``num_runs`` initializations."""
    profiles = materialize(profiles)
    stddevs = profiles.agg(*[stddev_pop(name).alias(name) for name in PROFILE]).first()
    scaled_features = [
        col(name) / stddevs[name]
        for name in PROFILE
        if (stddevs[name] or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))

    points = profiles.withColumn("features", features.as_vector(scaled_features))
    models = [
        _fit_kmeans(points, num_segments, seed + run, init_steps=2)
        for run in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if len(best_model.clusterCenters()) < num_segments:
        # Initialization can miss a rare point among many duplicates; extra steps sample more candidate centres.
        best_model = _fit_kmeans(
            points, num_segments, seed, init_steps=4 * num_segments
        )
    return best_model.transform(points).drop("features")


def _fit_kmeans(
    points: DataFrame, num_segments: int, seed: int, init_steps: int
) -> KMeansModel:
    estimator = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=init_steps,
        maxIter=_NO_ITERATION_LIMIT,
        tol=_CENTRE_TOLERANCE,
        predictionCol="segment",
    )
    return estimator.fit(points)
