"""Fitting models so that they can score in any session."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from claimflow.sources.folders import create_scratch_folder


def fit_for_scoring(
    estimator: LogisticRegression, examples: DataFrame
) -> LogisticRegressionModel:
    """The fitted model as read back from storage, which leaves its training summary behind.

    That summary can hold the session, which cannot be sent to tasks once it has observed a metric.
    """
    folder = f"{create_scratch_folder(examples.sparkSession)}/model"
    estimator.fit(examples).save(folder)
    return LogisticRegressionModel.load(folder)
