"""A rejected batch is dead-lettered with its rejection reason and does not block other batches."""

from claimflow.operators.dead_letters import load_or_set_aside, resubmit_dead_letters
from claimflow.sources.ledger import REFUSED
from claimflow.streaming.loads import LedgerStream
from tests.helpers import (
    arrivals,
    claim,
    contract,
    snapshot_files,
    make_df,
    write_landing_file,
    values,
)
from tests.ledgers import make_load_inputs, build_ledger, reopen_ledger

FIRST_BATCH = [claim("CL_1", 1), claim("CL_2", 2)]
RESENT_BATCH = [claim("CL_1", 1), claim("CL_7", 7)]


def test_stream_dead_letters_changed_batch_and_loads_next_batch(spark, tmp_path):
    ledger = build_ledger(spark, tmp_path / "ledger", {1: FIRST_BATCH})
    contracts = make_df(spark, "contracts", [contract()])
    stream = LedgerStream(str(tmp_path / "stream"), ledger, contracts)
    rows = arrivals({1: RESENT_BATCH, 2: [claim("CL_3", 3)]})
    write_landing_file(
        tmp_path / "landing",
        "claim_batches",
        [row | {"arrival_id": row["arrival_id"] + 50} for row in rows],
    )
    stream.catch_up(str(tmp_path / "landing"))

    ledger = reopen_ledger(ledger)
    assert values(ledger.transactions(), "conformed_value") == [1, 2, 3]
    assert values(ledger.read(REFUSED), "claim_id", "batch_no", "reason") == [
        (claim_id, 1, "changed_batch") for claim_id in ("CL_1", "CL_7")
    ]
    assert values(stream.read().filter("outcome <> 'added'"), "arrival_id") == [
        1050,
        1051,
    ]

    files_before = snapshot_files(ledger.folder)
    load_or_set_aside(ledger, *make_load_inputs(spark, {1: RESENT_BATCH}))
    assert snapshot_files(ledger.folder) == files_before

    for _ in range(2):
        resubmit_dead_letters(ledger, 1, 9, contracts)
    assert values(
        reopen_ledger(ledger).transactions(), "conformed_value", "batch_no"
    ) == [(1, 1), (2, 1), (3, 2), (7, 9)]
    assert reopen_ledger(ledger).read(REFUSED).isEmpty()
