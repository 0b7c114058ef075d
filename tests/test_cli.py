from datetime import date
from decimal import Decimal

import pytest

from claimflow import cli
from claimflow.operators.publishing import ControlTotals
from tests.helpers import claim, contract, transaction, utc, values, write_inputs

JOBS = cli.discover_jobs()


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


@pytest.mark.parametrize(
    ("job", "setting", "value"),
    [
        ("archive_transactions", "cutoff=2020-02-03", date(2020, 2, 3)),
        ("build_transactions", "run_time=2020-02-03T04:05", utc(2020, 2, 3, 4, 5)),
        ("stream_contract_alerts", "threshold=0.1", Decimal("0.1")),
        ("parse_amounts", "strict=false", False),
        ("validated_publish", 'totals={"claim_rows": 7}', ControlTotals(claim_rows=7)),
    ],
)
def test_job_options_are_parsed_to_declared_types(job, setting, value):
    assert list(cli.parse_job_options(JOBS[job], [setting]).values()) == [value]


def test_unknown_option_error_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["audit_sample", "--data", "anywhere", "--set", "size=3"])
    assert "it has: rows, seed" in capsys.readouterr().err


def test_exit_code_reflects_publish_outcome(tmp_path):
    arguments = ["validated_publish", "--out", str(tmp_path / "out"), "--data"]
    assert (
        cli.main(
            [*arguments, write_inputs(tmp_path / "bad", contracts=[contract()] * 2)]
        )
        == cli.EXIT_NOT_PUBLISHED
    )
    assert not (tmp_path / "out" / "transactions").exists()
    assert (
        cli.main(
            [
                *arguments,
                write_inputs(
                    tmp_path / "good", contracts=[contract()], claims=[claim()]
                ),
            ]
        )
        == 0
    )
    assert (tmp_path / "out" / "transactions").exists()


def test_report_is_written_under_job_name(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in", ledger=[transaction("a"), transaction("b")]
    )
    assert (
        cli.main(
            [
                "preview_transactions",
                "--data",
                data_dir,
                "--out",
                str(tmp_path),
                "--set",
                "rows=1",
            ]
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "preview_transactions")), "nse_id"
    ) == ["a"]
