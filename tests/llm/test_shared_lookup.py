"""A shared lookup returns the same results whether it is broadcast or read from stored shards."""

import numpy as np
import pytest

from claimflow.llm.shared_lookup import build_shared_lookup
from tests.helpers import settings


@pytest.mark.parametrize(("threshold", "shards"), [("10m", 1), ("-1", 6)])
def test_finds_all_keys_even_with_empty_shards(spark, threshold, shards):
    df = spark.range(-30, 30).selectExpr("3 * id AS key", "id / 2 AS half")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup = build_shared_lookup(df, shard_rows=10)
    query_keys = np.arange(-100, 100)
    found, values = lookup.finder()(query_keys)
    assert lookup.shards == shards and query_keys[found].tolist() == list(
        range(-90, 90, 3)
    )
    assert values["half"].tolist() == (found * query_keys / 6).tolist()
