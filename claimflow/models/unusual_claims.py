"""Rank incoming claims by how anomalous they are relative to historical claims.

A claim is scored on three features: amount, timing and contract. Each feature is either regular or in
an anomalous state, such as a loss date after the creation date, with state frequencies estimated from
history. A regular amount or lag is also scored against a log-normal distribution. Both scores are
surprisals (negative log-likelihoods), so they can be summed and compared.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from claimflow.functions.times import reporting_lag
from claimflow.models import claim_amount, features
from claimflow.operators.ordered import OrderedGroups, RunningTotal
from claimflow.sources.parquet import materialize

_REGULAR = "regular"

# Floor on the standard deviation, so a zero-variance history does not produce infinite scores.
_MIN_SPREAD = 0.1


@dataclass(frozen=True)
class _AnomalyFeature:
    oddities: dict[str, Column]
    measure: Column | None = None
    outlier: str = _REGULAR

    def state(self) -> Column:
        return coalesce(
            *[when(condition, name) for name, condition in self.oddities.items()],
            lit(_REGULAR),
        )


def _anomaly_features() -> dict[str, _AnomalyFeature]:
    amount = col("amount")
    loss_date = col("date_of_loss")
    is_outside_cover = (loss_date < col("insured_period_from")) | (
        loss_date > col("insured_period_to")
    )
    return {
        "amount": _AnomalyFeature(
            {
                "no_amount": amount.isNull(),
                "zero_amount": amount == 0,
                "negative_amount": amount < 0,
            },
            features.log_amount() - ln("predicted_amount"),
            "atypical_amount",
        ),
        "timing": _AnomalyFeature(
            {
                "no_date": reporting_lag().isNull(),
                "loss_after_entry": reporting_lag() < 0,
            },
            features.log_lag(),
            "atypical_lag",
        ),
        "contract": _AnomalyFeature(
            {"no_contract": ~col("has_contract"), "outside_cover": is_outside_cover}
        ),
    }


def rank_by_anomaly_score(
    arrivals: DataFrame, history: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return each incoming claim with its per-feature surprisals, total ``score``, ``main_reason`` and ``rank``."""
    model = claim_amount.train(history, contracts)

    def enrich_claims(claims: DataFrame) -> DataFrame:
        return claim_amount.with_typical_amount(
            features.with_contract_terms(claims, contracts), model
        )

    specs = _anomaly_features()
    baselines = (
        enrich_claims(history)
        .agg(*[_baseline_stats(spec).alias(name) for name, spec in specs.items()])
        .first()
    )
    surprisals = {
        name: _surprise(spec, baselines[name].asDict()) for name, spec in specs.items()
    }
    reasons = [
        struct(
            col(f"{name}_surprise").alias("surprise"),
            when(spec.state() == _REGULAR, spec.outlier)
            .otherwise(spec.state())
            .alias("reason"),
        )
        for name, spec in specs.items()
    ]
    scored = materialize(
        enrich_claims(arrivals)
        .withColumns(
            {f"{name}_surprise": surprisal for name, surprisal in surprisals.items()}
        )
        .select(
            "arrival_id",
            "batch_no",
            "claim_id",
            "contract_source_system",
            "contract_id",
            "amount",
            col("predicted_amount").alias("typical_amount"),
            *[f"{name}_surprise" for name in specs],
            sum(col(f"{name}_surprise") for name in specs).alias("score"),
            greatest(*reasons)["reason"].alias("main_reason"),
        )
    )
    # Rank all claims as a single group, which is split into slices if it is too large for one task.
    keyed = scored.withColumns(
        {"everyone": col("arrival_id").isNull(), "calm": -col("score")}
    )
    ranking = OrderedGroups.of(keyed, ["everyone"], ["calm", "arrival_id"])
    return ranking.scan(keyed, rank=RunningTotal(lit(1))).drop("everyone", "calm")


def _baseline_stats(spec: _AnomalyFeature) -> Column:
    """Aggregate the row count per state, and the mean and standard deviation of the feature's measure."""
    measure = lit(0.0) if spec.measure is None else spec.measure
    counts = [
        count_if(spec.state() == state).alias(state)
        for state in (*spec.oddities, _REGULAR)
    ]
    return struct(
        *counts, avg(measure).alias("centre"), stddev_pop(measure).alias("spread")
    )


def _surprise(spec: _AnomalyFeature, baseline: dict[str, float | None]) -> Column:
    # Laplace (add-one) smoothing keeps the surprisal of unseen states finite.
    smoothed_counts = {
        state: baseline[state] + 1 for state in (*spec.oddities, _REGULAR)
    }
    total_count = sum(smoothed_counts.values())
    state_surprisal = coalesce(
        *[
            when(spec.state() == state, math.log(total_count / count))
            for state, count in smoothed_counts.items()
        ]
    )
    if spec.measure is None or baseline["centre"] is None:
        return state_surprisal
    z_score = (spec.measure - baseline["centre"]) / max(baseline["spread"], _MIN_SPREAD)
    return state_surprisal + coalesce(z_score * z_score / 2, lit(0.0))
