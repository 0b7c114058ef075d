"""The ledger key index stays in sync with every write and avoids a shuffle on the ledger side of a join."""

import re
from datetime import date

from pyspark.sql.functions import upper

from claimflow.operators import conflicts, loading, packing, withdrawal
from claimflow.sources.ledger import KEYS, Ledger, key_hash
from claimflow.sources.parquet import materialize
from claimflow.sources.tables import read_table
from tests.helpers import assert_same_rows, claim, settings, transaction, values
from tests.ledgers import make_load_inputs, build_ledger, reopen_ledger

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def assert_index_up_to_date(ledger: Ledger) -> None:
    ledger = reopen_ledger(ledger)
    keyed_df = (
        ledger.transactions().filter("nse_id <> ''").withColumn("key_hash", key_hash())
    )
    assert_same_rows(ledger.read(KEYS), keyed_df.select(KEYS.schema.names).distinct())


def test_large_load_builds_index_and_later_writes_update_it(
    spark, tmp_path, monkeypatch, capsys
):
    initial_rows = [transaction("old", business_date=date(2020, 1, 1))] * 2 + [
        transaction(None),
        transaction(""),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(loading, "BLOOM_KEYS", 1)
        patch.setattr(loading, "KEYS_PER_BUCKET", 5)
        ledger = build_ledger(
            spark,
            tmp_path / "a ledger",
            {2: [claim("CL_1", 1), claim("CL_2", 2)]},
            opening=initial_rows,
        )
    loading.load_batches(
        ledger,
        *make_load_inputs(
            spark, {3: [claim("CL_1", 1), claim("CL_2", 9), claim("CL_3", 3)]}
        )
    )
    assert (ledger.key_buckets, len(ledger.parts[KEYS.name])) == (2, 3)
    assert values(ledger.transactions().filter("batch_no > 1"), "conformed_value") == [
        1,
        2,
        3,
    ]
    assert_index_up_to_date(ledger)

    hashes_df = materialize(
        ledger.transactions()
        .filter("conformed_value IN (1, 3)")
        .select(key_hash().alias("key_hash"))
    )
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        candidates_df = conflicts.prefilter_stored_rows(ledger, hashes_df)
        candidates_df.explain()
        assert values(candidates_df, "conformed_value") == [1, 3]
    ledger_side_plan = "\n".join(
        re.findall(r"^ *:.*", capsys.readouterr().out, re.MULTILINE)
    )
    assert "Bucketed: true" in ledger_side_plan and not re.search(
        r"Exchange|Sort\b", ledger_side_plan
    )

    index_parts = ledger.parts[KEYS.name]
    loading.archive_before(ledger, "2023-01-01")
    assert ledger.parts[KEYS.name] == index_parts
    packing.compact_small_parts(ledger)
    assert len(ledger.parts[KEYS.name]) == 1
    assert_index_up_to_date(ledger)
    withdrawal.withdraw(ledger, 2)
    assert_index_up_to_date(ledger)
    loading.replace_transactions(
        ledger, ledger.with_layers().withColumn("nse_id", upper("nse_id"))
    )
    assert_index_up_to_date(ledger)

    ledger.index_keys(0)
    assert (
        KEYS.name not in reopen_ledger(ledger).parts
        and spark.catalog.listTables() == []
    )
