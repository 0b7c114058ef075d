import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimflow.operators.publishing import ControlTotals
from claimflow.operators.transactions import MappingRules
from claimflow.plans import publishing
from claimflow.sources.tables import MissingColumnsError
from tests.helpers import (
    claim,
    contract,
    snapshot_files,
    records,
    utc,
    values,
    write_inputs,
)

# Example dataset: five contracts and seven claims, two of which have no matching contract.
CONTRACTS = [
    contract(contract_id, contract_type=contract_type)
    for contract_id, contract_type in [
        (408124123, "Direct"),
        (46784575, "Direct"),
        (97563756, ""),
        (13767503, "Reinsurance"),
        (656948536, ""),
    ]
]
CLAIMS = [
    claim(
        claim_id,
        amount,
        contract_id=contract_id,
        claim_type=claim_type,
        date_of_loss=loss_date,
    )
    | {"contract_source_system": system, "creation_date": utc(2022, 1, 17, 13, minute)}
    for claim_id, system, contract_id, claim_type, loss_date, amount, minute in [
        ("CL_68545123", "POL_A", 97563756, "2", date(2021, 2, 14), "523.21", 45),
        ("CL_962234", "POL_B", 408124123, "1", date(2021, 1, 30), "52369.0", 46),
        ("CL_895168", "POL_A", 13767503, "", date(2020, 9, 2), "98465", 45),
        ("CX_12066501", "POL_A", 656948536, "2", date(2022, 1, 4), "9000", 45),
        ("RX_9845163", "POL_A", 656948536, "2", date(2015, 6, 4), "11000", 45),
        ("CL_39904634", "POL_A", 656948536, "2", date(2020, 11, 4), "11000", 46),
        ("U_7065313", "POL_A", 46589516, "1", date(2021, 9, 29), "11000", 46),
    ]
]
TRANSACTIONS = [
    (13767503, 895168, "Unknown", "COINSURANCE", "98465.00000", "2020-09-02", 45),
    (97563756, 68545123, "Corporate", "COINSURANCE", "523.21000", "2021-02-14", 45),
    (656948536, 12066501, "Corporate", "UNKNOWN", "9000.00000", "2022-01-04", 45),
    (656948536, 9845163, "Corporate", "REINSURANCE", "11000.00000", "2015-06-04", 45),
    (656948536, 39904634, "Corporate", "COINSURANCE", "11000.00000", "2020-11-04", 46),
]
DIGESTS = {
    895168: "748e1b826108a6b6c3ff14ef2fe4c416",
    68545123: "07abca244fafa528661066f71b52c277",
    12066501: "0a0a2e5df7cd28ab7b6bee3e1a5afdac",
    9845163: "ced6345d78ab4411b8069d87d462d4cb",
    39904634: "0b24a28d3400b45acfdd638bc13e0e29",
}
TOTALS = ControlTotals(
    contract_rows=5,
    blank_contract_types=2,
    claim_rows=7,
    blank_claim_types=1,
    id_matches=6,
)


def read_published_lines(folder: Path) -> list[str]:
    return sorted(
        line
        for file in folder.rglob("part-*")
        for line in file.read_text().splitlines()
        if line
    )


def failed(report_df) -> list[tuple]:
    return values(
        report_df.filter("status = 'fail'"), "table_name", "check_name", "observed"
    )


@pytest.fixture
def example(tmp_path) -> str:
    return write_inputs(tmp_path / "example", contracts=CONTRACTS, claims=CLAIMS)


def test_published_json_matches_expected_output_exactly(spark, example, tmp_path):
    publishing.build_transactions(
        spark, example, str(tmp_path), run_time=utc(2025, 4, 7, 7, 48, 13, 157000)
    )
    assert read_published_lines(tmp_path / "transactions") == sorted(
        f'{{"CONTRACT_SOURCE_SYSTEM":"Europe 3","CONTRACT_SOURCE_SYSTEM_ID":{contract_id},"SOURCE_SYSTEM_ID":{number},'
        f'"TRANSACTION_TYPE":"{transaction_type}","TRANSACTION_DIRECTION":"{direction}","CONFORMED_VALUE":{value},'
        f'"BUSINESS_DATE":"{business_date}","CREATION_DATE":"2022-01-17T14:{minute}:00.000+01:00",'
        f'"SYSTEM_TIMESTAMP":"2025-04-07T09:48:13.157+02:00","NSE_ID":"{DIGESTS[number]}"}}'
        for contract_id, number, transaction_type, direction, value, business_date, minute in TRANSACTIONS
    )


def test_rerun_overwrites_output_with_single_run_timestamp(spark, example, tmp_path):
    first = values(
        publishing.build_transactions(spark, example, str(tmp_path)), "system_timestamp"
    )
    second = values(
        publishing.build_transactions(spark, example, str(tmp_path)), "system_timestamp"
    )
    assert (
        len(second) == 5
        and len(set(first)) == len(set(second)) == 1
        and first[0] < second[0]
    )


def test_applies_custom_mapping_rules(spark, example):
    rules = MappingRules(
        "Asia 1", types={"": "Pending"}, directions={"C": "CEDED", "CL": "NEVER"}
    )
    result_df = publishing.build_transactions(spark, example, rules=rules).filter(
        "source_system_id = 895168"
    )
    assert values(
        result_df, "contract_source_system", "transaction_type", "transaction_direction"
    ) == [("Asia 1", "Pending", "CEDED")]


def test_historical_dates_round_trip_through_local_time_format(spark, tmp_path):
    historical_claim = claim(
        creation_date=utc(1850, 1, 1, 12), date_of_loss=date(1582, 10, 10)
    )
    data_dir = write_inputs(tmp_path, contracts=[contract()], claims=[historical_claim])
    assert values(
        publishing.build_transactions(spark, data_dir), "creation_date", "business_date"
    ) == [(historical_claim["creation_date"], historical_claim["date_of_loss"])]


def test_missing_column_raises_instead_of_reading_as_null(spark, example):
    pq.write_table(
        pq.read_table(f"{example}/claims.parquet").drop_columns("amount"),
        f"{example}/claims.parquet",
    )
    with pytest.raises(MissingColumnsError, match="claims lacks the columns amount"):
        publishing.build_transactions(spark, example)


def test_valid_data_is_published_with_only_has_nulls_warnings(spark, example, tmp_path):
    report = records(
        publishing.validated_publish(spark, example, str(tmp_path), totals=TOTALS)
    )
    assert all(row["published"] for row in report) and len(report) == 14 + 5
    assert {row["check_name"] for row in report if row["status"] != "pass"} == {
        "has_nulls"
    }
    digests = [
        json.loads(line)["NSE_ID"]
        for line in read_published_lines(tmp_path / "transactions")
    ]
    assert sorted(digests) == sorted(DIGESTS.values())


def test_validation_reports_all_failures_and_preserves_previous_output(
    spark, example, tmp_path
):
    publishing.validated_publish(spark, example, str(tmp_path))
    before = snapshot_files(tmp_path / "transactions")
    claims = [*CLAIMS, CLAIMS[2], claim(None, contract_id=13767503)]
    data_dir = write_inputs(
        tmp_path / "bad", contracts=[*CONTRACTS, CONTRACTS[1]], claims=claims
    )

    report_df = publishing.validated_publish(
        spark, data_dir, str(tmp_path), totals=TOTALS
    )
    assert failed(report_df) == [
        ("claims", "blank_count", 2),
        ("claims", "id_matches", 8),
        ("claims", "primary_key", 1),
        ("claims", "row_count", 9),
        ("contracts", "primary_key", 1),
        ("contracts", "row_count", 6),
        ("transactions", "not_null", 1),
    ]
    assert set(values(report_df, "published")) == {False}
    assert snapshot_files(tmp_path / "transactions") == before != {}


def test_validation_reports_schema_mismatch_instead_of_raising(
    spark, example, tmp_path
):
    claims = pq.read_table(f"{example}/claims.parquet").drop_columns("claim_type")
    claims = claims.set_column(
        claims.column_names.index("amount"),
        "AMOUNT",
        claims["amount"].cast(pa.decimal128(20, 5)),
    )
    claims = claims.set_column(
        claims.column_names.index("contract_id"), "contract_id", pa.array(["K-1"] * 7)
    )
    pq.write_table(claims, f"{example}/claims.parquet")

    report_df = publishing.validated_publish(spark, example, str(tmp_path))
    assert failed(report_df) == [("claims", "schema", 3)] and report_df.count() == 14
    assert not (tmp_path / "transactions").exists()


def test_source_systems_are_validated_independently(spark, tmp_path):
    systems = ["good", "turns bad", "falls idle", ""]
    contracts = [contract(source_system=system) for system in systems]
    claims = [claim(amount=1, contract_source_system=system) for system in systems]
    output_dir = tmp_path / "out"
    first_run_df = publishing.publish_by_source_system(
        spark,
        write_inputs(tmp_path / "1", contracts=contracts, claims=claims),
        str(output_dir),
    )
    assert values(first_run_df, "run_system") == sorted(systems)
    before = snapshot_files(output_dir / "transactions" / "run_system=turns bad")

    claims = [
        claim(amount=2, contract_source_system=system)
        for system in ("good", "turns bad", "turns bad", "")
    ]
    second_run_df = publishing.publish_by_source_system(
        spark,
        write_inputs(tmp_path / "2", contracts=contracts, claims=claims),
        str(output_dir),
    )
    assert values(second_run_df, "run_system", "conformed_value") == [
        ("", Decimal(2)),
        ("good", Decimal(2)),
    ]
    assert (
        snapshot_files(output_dir / "transactions" / "run_system=turns bad")
        == before
        != {}
    )
    assert (
        read_published_lines(output_dir / "transactions" / "run_system=falls idle")
        == []
    )
    report_df = spark.read.parquet(str(output_dir / "checks")).filter("status = 'fail'")
    assert values(report_df, "run_system", "table_name", "check_name") == [
        ("turns bad", "claims", "primary_key")
    ]
