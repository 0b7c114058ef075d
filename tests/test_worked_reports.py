"""Tests that check reports against hand-calculated results on small inputs."""

from datetime import date

import pytest

from claimflow.plans import matching, reports, spot_checks
from tests.helpers import (
    arrivals,
    claim,
    contract,
    transaction,
    utc,
    values,
    write_inputs,
)


def test_chain_ladder(spark, tmp_path):
    incremental_amounts = {
        (2022, 2022): 100,
        (2022, 2023): 50,
        (2022, 2024): 30,
        (2023, 2023): 200,
        (2023, 2024): 100,
        (2024, 2024): 80,
    }
    claims = [
        claim(
            amount=amount,
            date_of_loss=date(loss_year, 1, 5),
            creation_date=utc(report_year, 6, 1),
        )
        for (loss_year, report_year), amount in incremental_amounts.items()
    ]
    result = reports.chain_ladder_reserves(spark, write_inputs(tmp_path, claims=claims))
    # The development factors are 450 / 300 from year 1 to 2 and 180 / 150 from year 2 to 3.
    assert values(result, "loss_year", "reported_amount") == [
        (2022, 180),
        (2023, 300),
        (2024, 80),
    ]
    assert [row[1] for row in values(result, "loss_year", "reserve")] == pytest.approx(
        [0, 60, 64]
    )


def test_claim_frequency(spark, tmp_path):
    insured_periods = {
        1: (date(2023, 12, 22), date(2024, 1, 10)),
        2: (date(2024, 1, 1), date(2024, 3, 3)),
    }
    contracts = [
        contract(n, insured_period_from=start, insured_period_to=end)
        for n, (start, end) in insured_periods.items()
    ]
    claims = [claim(date_of_loss=date(2024, 1, day)) for day in (1, 10, 11)]
    result = reports.claim_frequency_by_year(
        spark, write_inputs(tmp_path, contracts=contracts, claims=claims)
    )
    columns = (
        "cover_year",
        "contracts_in_force",
        "exposure_days",
        "claim_rows",
        "frequency",
    )
    assert values(result, *columns) == [(2023, 1, 10, 0, 0), (2024, 2, 73, 2, 10)]


def test_reconciliation(spark, tmp_path):
    claims = [
        claim(amount=10),
        claim(amount=7, contract_id=2),
        claim(amount=None, contract_id=2),
        claim(amount=5, contract_id=3),
    ]
    data_dir = write_inputs(
        tmp_path, contracts=[contract(1), contract(2), contract(2)], claims=claims
    )
    metric_columns = [
        f"{category}_{measure}"
        for category in ("claim", "dropped", "extra", "transaction")
        for measure in ("rows", "amount")
    ]
    assert values(
        matching.reconcile_claims_to_transactions(spark, data_dir), *metric_columns
    ) == [(4, 22, 1, 5, 2, 7, 5, 24)]


def test_monthly_totals(spark, tmp_path):
    june_fields = {"business_date": date(2024, 6, 9)}
    transactions = [
        transaction(value=1),
        transaction(value=2),
        transaction(value=4, **june_fields),
        transaction(value=None, contract_source_system_id=2, **june_fields),
    ]
    result = reports.monthly_transaction_totals(
        spark, write_inputs(tmp_path, ledger=transactions)
    ).filter("depth < 2")
    assert values(
        result, "row_count", "contract_count", "total_value", "largest_value"
    ) == [(2, 1, 3, 2), (2, 2, 4, 4), (4, 2, 7, 4)]


@pytest.mark.parametrize(("declared", "status"), [([2, 1], "pass"), ([1, 2], "fail")])
def test_row_count_ignores_undeclared_deliveries_and_detects_offsetting_errors(
    spark, tmp_path, declared, status
):
    deliveries = [
        {"delivery_id": n, "declared_rows": row_count}
        for n, row_count in enumerate([*declared, None], 1)
    ]
    data_dir = write_inputs(
        tmp_path,
        claim_batches=arrivals(
            {1: [claim()] * 2, 2: [claim()], 3: [claim()], 4: [claim()]}
        ),
        deliveries=deliveries,
    )
    assert values(
        spot_checks.check_row_count(spark, data_dir), "observed", "expected", "status"
    ) == [(3, 3, status)]
