"""Evaluate models on held-out rows or against simple reference implementations."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from claimflow.models import segments
from claimflow.plans import models
from claimflow.schemas import CLAIMS, TRANSACTION_CLASS
from claimflow.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    arrivals,
    assert_same_rows,
    claim,
    contract,
    records,
    run_sql,
    transaction,
    utc,
    values,
    write_inputs,
)

BEFORE_2024 = "creation_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
CLAIM_MODELS = {
    "type": (
        models.predict_claim_type,
        f"claim_type IN ('1', '2') AND {BEFORE_2024}",
        "p_corporate",
    ),
    "amount": (
        models.predict_claim_amount,
        f"amount > 0 AND {BEFORE_2024}",
        "predicted_amount",
    ),
}


@pytest.fixture(scope="module")
def realistic(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["realistic", "awkward"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_claim_type_model_meets_auc_threshold(spark, realistic):
    scored_pdf = (
        models.predict_claim_type(spark, realistic)
        .where("claim_type IN ('1', '2')")
        .toArrow()
        .to_pandas()
    )
    is_corporate = scored_pdf.claim_type == "2"
    mean_rank = scored_pdf.p_corporate.rank()[is_corporate].mean()
    assert (mean_rank - (is_corporate.sum() + 1) / 2) / (~is_corporate).sum() >= 0.8
    assert (
        (scored_pdf.predicted_type == "Corporate") == (scored_pdf.p_corporate >= 0.5)
    ).all()


def test_claim_amount_model_beats_median_baseline(spark, realistic):
    scored_pdf = (
        models.predict_claim_amount(spark, realistic)
        .where("amount > 0")
        .toArrow()
        .to_pandas()
    )
    median_sql = (
        f"SELECT median(amount::DOUBLE) FROM claims WHERE amount > 0 AND {BEFORE_2024}"
    )
    median = run_sql(realistic, median_sql)[0][0].as_py()
    log_actual = np.log(scored_pdf.amount.astype(float))
    assert (log_actual - np.log(scored_pdf.predicted_amount)).abs().mean() <= 0.85 * (
        log_actual - math.log(median)
    ).abs().mean()


def test_contract_type_model_beats_majority_class_baseline(spark, data_root):
    scored_pdf = (
        models.predict_contract_type(spark, f"{data_root}/sf0.1").toArrow().to_pandas()
    )
    labeled_pdf = scored_pdf[
        scored_pdf.contract_type.isin(["Primary", "Treaty", "Facultative", "Pool"])
    ]
    assert (labeled_pdf.contract_type == labeled_pdf.predicted_type).mean() >= (
        labeled_pdf.contract_type == "Primary"
    ).mean() + 0.1
    assert (
        scored_pdf.confidence.between(0.25, 1).all()
        and not scored_pdf.duplicated(["source_system", "contract_id"]).any()
    )


@pytest.mark.parametrize("kind", CLAIM_MODELS)
def test_edge_case_claims_are_scored_once_and_saved_model_reproduces_scores(
    spark, awkward, tmp_path, kind
):
    job, training_filter, score_col = CLAIM_MODELS[kind]
    scored_df = job(spark, awkward, str(tmp_path))
    assert_same_rows(
        scored_df.select(CLAIMS.names),
        run_sql(awkward, f"SELECT * FROM claims WHERE ({training_filter}) IS NOT TRUE"),
    )
    assert all(0 < value < math.inf for value in values(scored_df, score_col))
    assert (
        scored_df.distinct().count()
        == scored_df.select(CLAIMS.names).distinct().count()
    )
    assert_same_rows(
        job(spark, awkward, model_dir=str(tmp_path / f"claim_{kind}_model")), scored_df
    )


def test_predictions_have_no_target_leakage(spark, tmp_path):
    train_rows = [
        claim(f"CL_{n}", 10**n, claim_type="12"[n // 3], creation_date=utc(2020, 1, 1))
        for n in range(6)
    ]
    test_rows = [
        claim(amount=7, claim_type="1"),
        claim(amount=7, claim_type="2"),
        claim(amount=9000, claim_type="2"),
    ]
    data_dir = write_inputs(tmp_path, claims=train_rows + test_rows)
    assert (
        len(
            set(
                values(
                    models.predict_claim_type(spark, data_dir).where("amount = 7"),
                    "p_corporate",
                )
            )
        )
        == 1
    )
    assert (
        len(
            set(
                values(
                    models.predict_claim_amount(spark, data_dir).where(
                        "claim_type = '2'"
                    ),
                    "predicted_amount",
                )
            )
        )
        == 1
    )


def test_type_prediction_works_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    train_rows = [
        claim(f"CL_{n}", 10**n, claim_type="12"[n // 3], creation_date=utc(2020, 1, 1))
        for n in range(6)
    ]
    contracts = [contract(1, contract_type="Pool"), contract(2, contract_type=None)]
    data_dir = write_inputs(
        tmp_path,
        claims=[*train_rows, claim(amount=1), claim(amount=10**5)],
        contracts=contracts,
    )
    scored_df = models.predict_claim_type(spark, data_dir)
    assert values(scored_df, "amount", "predicted_type") == [
        (1, "Private"),
        (10**5, "Corporate"),
    ]
    assert values(
        models.predict_contract_type(spark, data_dir), "contract_id", "predicted_type"
    ) == [(2, "Pool")]


def test_handles_empty_training_set(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, claims=[claim()], contracts=[contract(contract_type="")]
    )
    assert values(
        models.predict_claim_type(spark, data_dir), "p_corporate", "predicted_type"
    ) == [(0.5, "Corporate")]
    assert values(models.predict_claim_amount(spark, data_dir), "predicted_amount") == [
        None
    ]
    assert values(
        models.predict_contract_type(spark, data_dir), "predicted_type", "confidence"
    ) == [(None, None)]
    for job in (
        models.segment_contracts,
        models.balanced_severity_table,
        models.robust_value_limits,
        models.score_unusual_claims,
    ):
        assert job(spark, data_dir).isEmpty()


def test_handles_single_training_example(spark, tmp_path):
    claims = [claim(claim_type="1", creation_date=utc(2020, 1, 1)), claim(amount=None)]
    data_dir = write_inputs(
        tmp_path,
        claims=claims,
        contracts=[contract(1, contract_type="Pool"), contract(2, contract_type=None)],
    )
    assert values(models.predict_claim_type(spark, data_dir), "p_corporate") == [0]
    assert values(models.predict_claim_amount(spark, data_dir), "predicted_amount") == [
        pytest.approx(10)
    ]
    assert values(
        models.predict_contract_type(spark, data_dir), "predicted_type", "confidence"
    ) == [("Pool", 1)]


def test_injected_anomalies_rank_first_with_expected_reasons(
    spark, realistic, tmp_path
):
    history = records(read_table(spark, realistic, "claims"))
    normal_claims = [
        claim(f"CL_{n}", 500 + 40 * n, date_of_loss=date(2024, 4, 1 + n % 28))
        for n in range(100)
    ]
    anomalies = {
        "atypical_amount": claim(amount=5_000_000_000),
        "negative_amount": claim(amount=-800),
        "loss_after_entry": claim(amount=900, date_of_loss=date(2024, 9, 9)),
        "atypical_lag": claim(amount=900, date_of_loss=date(1900, 1, 1)),
        "no_contract": claim(amount=900, contract_id=404),
    }
    contracts = [*records(read_table(spark, realistic, "contracts")), contract()]
    data_dir = write_inputs(
        tmp_path,
        claims=history,
        contracts=contracts,
        claim_batches=arrivals({1: normal_claims, 2: anomalies.values()}),
    )

    ranked = values(
        models.score_unusual_claims(spark, data_dir),
        "rank",
        "score",
        "arrival_id",
        "main_reason",
    )
    assert [row[0] for row in ranked] == list(range(1, 106))
    assert [row[1] for row in ranked] == sorted(
        (row[1] for row in ranked), reverse=True
    )
    assert sorted(row[2:] for row in ranked[:5]) == list(enumerate(anomalies, 2000))


def test_every_edge_case_arrival_gets_finite_score(spark, awkward):
    scores = values(models.score_unusual_claims(spark, awkward), "score")
    assert len(scores) == read_table(spark, awkward, "claim_batches").count()
    assert all(0 <= score < math.inf for score in scores)


def test_segmentation_converges_to_compact_clusters(spark, realistic):
    segments_df = models.segment_contracts(spark, realistic)
    features_sql = """SELECT contract_source_system, contract_source_system_id, ln(count(*)) AS log_count,
                         avg(ln(conformed_value)) AS mean_log_value,
                         avg((transaction_direction IS NOT DISTINCT FROM 'REINSURANCE')::INT) AS reinsurance_share
                  FROM ledger WHERE conformed_value > 0 GROUP BY ALL"""
    assert_same_rows(segments_df.drop("segment"), run_sql(realistic, features_sql))

    segments_pdf = segments_df.toArrow().to_pandas()
    points = segments_pdf[segments.PROFILE] / segments_pdf[segments.PROFILE].std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_squared_distances = squared_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_squared_distances <= squared_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_squared_distances.sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_segmentation_handles_few_distinct_points(spark, tmp_path, distinct_points):
    amounts = [10] * 300 + [11, 12, 10**4, 10**9][: distinct_points - 1]
    ledger = [
        transaction(value=amount, contract_source_system_id=n)
        for n, amount in enumerate(amounts)
    ]
    segments_df = models.segment_contracts(spark, write_inputs(tmp_path, ledger=ledger))
    assert len(set(values(segments_df, "segment"))) == distinct_points


def test_severity_table_is_multiplicative_and_preserves_marginal_totals(spark, data):
    fitted_df = models.balanced_severity_table(spark, data)
    cells_sql = """SELECT transaction_type, transaction_direction, year(business_date) AS business_year,
                      count(*) AS row_count, avg(conformed_value) AS actual_mean
               FROM ledger WHERE conformed_value > 0 AND business_date IS NOT NULL GROUP BY ALL"""
    assert_same_rows(fitted_df.drop("fitted_mean"), run_sql(data, cells_sql))

    fitted_pdf = fitted_df.toArrow().to_pandas()
    design_matrix = pd.get_dummies(
        fitted_pdf[[*TRANSACTION_CLASS, "business_year"]].astype(str)
    ).to_numpy(float)
    totals = [
        design_matrix.T @ (fitted_pdf.row_count * fitted_pdf[col])
        for col in ("fitted_mean", "actual_mean")
    ]
    assert totals[0] == pytest.approx(totals[1], rel=1e-9)
    log_means = np.log(fitted_pdf.fitted_mean.to_numpy())
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_means)[
        0
    ] == pytest.approx(log_means, abs=1e-9)


def test_value_limits_match_reference_sigma_clipping(spark, data):
    log_values_by_group = defaultdict(list)
    for row in records(read_table(spark, data, "ledger").where("conformed_value > 0")):
        log_values_by_group[
            row["transaction_type"], row["transaction_direction"]
        ].append(math.log(row["conformed_value"]))

    actual = records(models.robust_value_limits(spark, data))
    assert len(actual) == len(log_values_by_group)
    for row in actual:
        group = log_values_by_group[
            row["transaction_type"], row["transaction_direction"]
        ]
        inliers, iterations = np.array(group), 0
        while (
            inliers.min() < inliers.max()
            and not (mask := abs(inliers - inliers.mean()) <= 3 * inliers.std()).all()
        ):
            inliers = inliers[mask]
            iterations = iterations + 1
        assert (row["rounds"], row["kept_rows"], row["removed_rows"]) == (
            iterations,
            len(inliers),
            len(group) - len(inliers),
        )
        limits = np.exp(
            [inliers.mean() - 3 * inliers.std(), inliers.mean() + 3 * inliers.std()]
        )
        assert [row["lower_limit"], row["upper_limit"]] == pytest.approx(
            limits, rel=1e-9
        )


def test_value_limits_handle_boundary_cases(spark, tmp_path):
    groups = {
        "one value exactly three deviations out": [5] * 9 + [700],
        "one value further out": [5] * 10 + [700],
        "values a hair apart": [Decimal("1000.00000")] * 30
        + [Decimal("1000.00001")] * 30
        + [Decimal("1000.0002")],
    }
    ledger = [
        transaction(value=amount, transaction_type=name)
        for name, amounts in groups.items()
        for amount in amounts
    ]
    limits_df = models.robust_value_limits(spark, write_inputs(tmp_path, ledger=ledger))
    assert values(limits_df, "transaction_type", "rounds", "removed_rows") == list(
        zip(groups, [0, 1, 1], [0, 1, 1])
    )
