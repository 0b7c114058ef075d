"""Tests for on-disk output formats, quarantined records and table versions. All malformed input is synthetic."""

import csv
from types import SimpleNamespace

import pytest

from claimflow.operators.feeds import CLAIM_FEED, parse_feed_lines
from claimflow.plans import history, intake, ledger, publishing
from claimflow.schemas import LEDGER, LONG, TEXT, table
from claimflow.sources import folders
from claimflow.sources.csv_files import write_csv
from claimflow.sources.parquet import replace_batches
from claimflow.sources.tables import MissingColumnsError
from tests.helpers import (
    arrivals,
    assert_same_rows,
    claim,
    contract,
    snapshot_files,
    make_df,
    records,
    transaction,
    utc,
    values,
    write_inputs,
)

TRICKY_TEXTS = [
    *[
        None,
        "",
        " ",
        "\\N",
        "\\\\N",
        "\\N\n",
        "N",
        "\\",
        '"',
        '""',
        '\\"',
        'a,"b"',
        "#x",
        "null",
        "text",
        " x\t",
    ],
    *[
        "\n",
        "\r",
        "a\r\nb",
        "a\rb",
        "a\n\nb\n",
        "\0",
        "a\0b",
        "\ufeffx",
        "保険😀",
        "x" * 50_000,
    ],
]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    schema = table(text=TEXT, id=LONG, last=TEXT)
    df = make_df(
        spark,
        schema,
        [
            {"text": text, "id": index, "last": text}
            for index, text in enumerate(TRICKY_TEXTS)
        ],
    )
    assert_same_rows(write_csv(df.repartition(3), str(tmp_path)), df)


def test_csv_is_readable_by_a_standard_reader(spark, tmp_path):
    texts = ['a,"b"\nc', "a\rb", " x "]
    write_csv(
        make_df(spark, table(text=TEXT), [{"text": text} for text in texts]).coalesce(
            1
        ),
        str(tmp_path),
    )
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["text"], *[[text] for text in texts]]


def test_replace_batches_leaves_earlier_partitions_unchanged(spark, tmp_path):
    replace_batches(
        make_df(spark, LEDGER, [transaction(batch_no=1)]), str(tmp_path), [1]
    )
    files_before = snapshot_files(tmp_path / "batch_no=1")
    for _ in range(2):
        replace_batches(
            make_df(spark, LEDGER, [transaction(batch_no=2)] * 2), str(tmp_path), [2]
        )
    assert values(spark.read.parquet(str(tmp_path)), "batch_no") == [1, 2, 2]
    assert snapshot_files(tmp_path / "batch_no=1") == files_before != {}


def test_rejected_feed_lines_keep_their_raw_text(spark, tmp_path):
    valid = {
        "line_id": 1,
        "claim_id": "CL_1",
        "contract_source_system": "POL_A",
        "contract_id": "01",
        "amount": "1.5",
    }
    invalid = valid | {"line_id": 2, "amount": "1,5", "date_of_loss": "soon"}
    contracts = [
        {"line_id": 1, "source_system": "POL_A", "contract_id": "1"},
        {"line_id": 2, "contract_id": "K-1"},
    ]
    data_dir = write_inputs(
        tmp_path / "in", claim_feed=[valid, invalid], contract_feed=contracts
    )
    publishing.feeds_to_transactions(spark, data_dir, str(tmp_path))

    assert values(
        spark.read.parquet(str(tmp_path / "claims")), "line_id", "contract_id"
    ) == [(1, 1)]
    rejected = spark.read.parquet(str(tmp_path / "rejected_claims"))
    assert values(rejected, "bad_columns", "raw.amount", "raw.date_of_loss") == [
        ("date_of_loss,amount", "1,5", "soon")
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "rejected_contracts")), "raw.contract_id"
    ) == ["K-1"]
    assert values(
        spark.read.json(str(tmp_path / "transactions")), "CONFORMED_VALUE"
    ) == [1.5]


def test_feed_with_missing_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="amount"):
        parse_feed_lines(make_df(spark, "claim_feed", []).drop("amount"), CLAIM_FEED)


def test_rejected_json_lines_keep_their_raw_text(spark, tmp_path):
    key_fields = (
        '"CONTRACT_SOURCE_SYSTEM":"E","CONTRACT_SOURCE_SYSTEM_ID":1,"NSE_ID":"k"'
    )
    lines = [
        f'{{{key_fields},"CONFORMED_VALUE":1.5e2}}',
        f'{{{key_fields},"CONFORMED_VALUE":1.000001}}',
        "{}",
        "{",
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        export_lines=[
            {"line_id": n, "json_line": line} for n, line in enumerate(lines)
        ],
    )
    intake.load_published_json(spark, data_dir, str(tmp_path))
    assert values(
        spark.read.parquet(str(tmp_path / "transactions")), "conformed_value"
    ) == [150]
    assert values(
        spark.read.parquet(str(tmp_path / "rejected_lines")), "status", "json_line"
    ) == [
        ("bad_value", lines[1]),
        ("malformed", "{"),
        ("no_key", "{}"),
    ]


def test_each_monthly_batch_is_written_to_its_own_partition(spark, tmp_path):
    claims = [
        claim("CL_1"),
        claim("CL_2", creation_date=None),
        claim("CL_3", creation_date=utc(2020, 1, 1)),
    ]
    intake.assign_batch_ids(
        spark,
        write_inputs(tmp_path / "in", claims=claims, ledger=[transaction(batch_no=7)]),
        str(tmp_path),
    )
    actual = [
        values(
            spark.read.parquet(str(tmp_path / "claims" / f"batch_no={n}")), "claim_id"
        )
        for n in (8, 9, 10)
    ]
    assert actual == [["CL_3"], ["CL_1"], ["CL_2"]]


@pytest.mark.parametrize(
    ("job", "name", "note"),
    [
        (ledger.compact_ledger, "compacted_ledger", "copies"),
        (ledger.repair_missing_digests, "repaired_ledger", "repair"),
    ],
)
def test_ledger_maintenance_preserves_old_versions_and_is_idempotent(
    spark, tmp_path, job, name, note
):
    rows = [
        transaction(),
        transaction(batch_no=2),
        transaction(None, source_system_id=7),
        transaction("", source_system_id=None),
    ]
    first_run_df = job(spark, write_inputs(tmp_path / "1", ledger=rows), str(tmp_path))
    files_before = snapshot_files(tmp_path / name / "v00001")
    second_run_df = job(
        spark, write_inputs(tmp_path / "2", ledger=records(first_run_df)), str(tmp_path)
    )
    assert_same_rows(
        second_run_df.select(LEDGER.names), first_run_df.select(LEDGER.names)
    )
    assert values(first_run_df, note) != values(second_run_df, note)
    assert snapshot_files(tmp_path / name / "v00001") == files_before != {}


def test_incremental_and_repeated_contract_upserts_match_single_run(spark, tmp_path):
    change_specs = [(2, 1, None), (1, 1, "Pool"), (1, 2, "Treaty"), (2, None, "Pool")]
    changes = [
        contract(
            contract_id,
            contract_type=contract_type,
            change_id=n,
            batch_no=batch_no,
            received_at=utc(2025, 1, 1),
        )
        for n, (batch_no, contract_id, contract_type) in enumerate(change_specs)
    ]

    def upsert(run_name: str, contracts: list[dict], updates: list[dict]) -> list[dict]:
        data_dir = write_inputs(
            tmp_path / run_name, contracts=contracts, contract_batches=updates
        )
        return records(
            history.upsert_contracts(spark, data_dir, str(tmp_path)).drop(
                "merge_action", "last_batch_no"
            )
        )

    expected = upsert("all", [contract(1), contract(3)], changes)
    assert values(
        spark.read.parquet(str(tmp_path / "keyless_contracts")), "change_id"
    ) == [3]
    assert upsert("again", expected, changes) == expected
    assert (
        upsert(
            "second",
            upsert("first", [contract(1), contract(3)], changes[1:3]),
            changes[::3],
        )
        == expected
    )


def test_pending_claims_can_be_retried_in_next_run(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "1",
        claim_batches=arrivals({1: [claim(contract_id=9), claim(contract_id=None)]}),
    )
    history.retry_parked_claims(spark, data_dir, str(tmp_path))
    pending_claims = records(spark.read.parquet(str(tmp_path / "waiting_claims")))
    change = contract(9) | {
        "change_id": 1,
        "batch_no": 2,
        "received_at": utc(2025, 1, 2),
    }
    retried_df = history.retry_parked_claims(
        spark,
        write_inputs(
            tmp_path / "2", claim_batches=pending_claims, contract_batches=[change]
        ),
    )
    assert values(retried_df, "arrival_id", "status", "released_batch_no") == [
        (1000, "released", 2)
    ]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
