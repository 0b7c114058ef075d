"""Each source is sampled to within one block of its target, regardless of row order or partitioning."""

from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from claimflow.llm import queries
from claimflow.llm.apportionment import with_global_rank, sainte_lague
from claimflow.llm.mixing import MixConfig, mix_sources, repeat_documents
from tests import helpers
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    keeps_extra_columns,
    make_documents,
    prose,
    collect_rows,
    table,
    split_words,
    write_tables,
)

SIZES = pa.schema({"doc_id": pa.int64(), "source": pa.string(), "size": pa.int64()})
PARTIES = st.lists(st.tuples(st.integers(0, 50), st.integers(0, 30)), max_size=8)


def reference_apportionment(parties: list[tuple[int, int]], seats: int) -> list[int]:
    allocation = [0] * len(parties)
    for _ in range(seats):
        eligible = [
            party
            for party, (weight, cap) in enumerate(parties)
            if weight and allocation[party] < cap
        ]
        if eligible:
            allocation[
                max(
                    eligible,
                    key=lambda party: Fraction(
                        parties[party][0], 2 * allocation[party] + 1
                    ),
                )
            ] += 1
    return allocation


def spark_hash(*values: bytes) -> int:
    state = 42
    for value in values:
        state = xxhash.xxh64_intdigest(value, state)
    return state - (state >> 63 << 64)


def seeded_hash(number: int) -> int:
    return spark_hash(bytes(4), number.to_bytes(8, "little", signed=True))


def make_sizes_df(spark, **sources: list[int]):
    rows = [
        {"source": source, "size": size}
        for source, sizes in sources.items()
        for size in sizes
    ]
    return table(
        spark, [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)], SIZES
    )


@settings(deadline=None)
@given(PARTIES, st.integers(0, 120), st.integers(1, 3))
def test_sainte_lague_matches_highest_quotient_reference(parties, seats, group_size):
    allocation = reference_apportionment(
        [party for party in parties for _ in range(group_size)], seats
    )
    weights = [weight for weight, _ in parties]
    caps = [cap for _, cap in parties]
    expected = [
        sum(allocation[start : start + group_size])
        for start in range(0, len(allocation), group_size)
    ]
    assert (
        sainte_lague(weights, seats, caps, [group_size] * len(parties)).tolist()
        == expected
    )


def test_sainte_lague_scales_to_trillions_of_seats():
    assert sainte_lague(
        [1, 2, 3], 6 * 10**12, [10**13, 10**13, 10**12]
    ).tolist() == [1666666666667, 3333333333333, 10**12]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    result = collect_rows(
        mix_sources(
            make_sizes_df(spark, a=[460], b=[80], c=[10], d=[50]),
            {"a": 1, "b": 2, "c": 3, "d": 0},
        )
    )
    assert {row["source"]: row["target"] for row in result} == {
        "a": 330,
        "b": 240,
        "c": 30,
        "d": 0,
    }


def test_sampled_sizes_match_circular_sampling_reference(spark):
    docs = make_sizes_df(
        spark,
        a=[1 + i * 37 % 200 for i in range(150)],
        b=[5 + i % 90 for i in range(70)] + [200_000],
        c=[9],
    )
    result = collect_rows(
        mix_sources(docs, {"a": 1, "b": 9, "c": 1}, rules=MixConfig(shard_documents=40))
    )
    blocks = round((sum(row["size"] for row in result) - 27) / 16)
    quotas = [*reference_apportionment([(1, blocks), (9, blocks)], blocks), 2]
    expected = Counter()
    for source, quota in zip("abc", quotas):
        source_docs = sorted(
            (seeded_hash(row["doc_id"]), row["doc_id"], row["size"])
            for row in result
            if row["source"] == source
        )
        rings = {}
        for doc_hash, doc_id, size in source_docs:
            rings.setdefault(
                spark_hash(source.encode()) ^ doc_hash % -(-len(source_docs) // 40), []
            ).extend([doc_id] * size)
        rings = sorted(rings.items())
        allocation = reference_apportionment(
            [(len(ring), -(-3 * len(ring) // 16)) for _, ring in rings], quota
        )
        for (shard, ring), shard_blocks in zip(rings, allocation):
            start = seeded_hash(shard) % -(-len(ring) // 16) * 16
            expected.update(
                (ring * 4)[start : start + min(16 * shard_blocks, 3 * len(ring))]
            )
    assert +Counter({row["doc_id"]: row["taken"] for row in result}) == expected


@pytest.mark.parametrize(
    "large", [[100] * 100, []], ids=["beside a large one", "alone"]
)
def test_many_tiny_sources_are_sampled_close_to_target(spark, large):
    docs = make_sizes_df(spark, large=large, **{f"tiny {n}": [5] for n in range(300)})
    result = collect_rows(mix_sources(docs, queries.assign_cyclic_weights(docs)))
    sampled_sizes = Counter()
    for row in result:
        sampled_sizes[row["source"]] += row["taken"]
    assert sampled_sizes == pytest.approx(
        {row["source"]: row["target"] for row in result}, abs=0.5, rel=0.002
    )
    assert sampled_sizes["large"] == pytest.approx(7000 if large else 0, abs=8)


def test_global_rank_is_contiguous_across_partitions(spark):
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = collect_rows(with_global_rank(spark.range(500), desc("id")))
    assert {row["id"] + row["rank"] for row in result} == {499}


def test_mixes_skewed_source_across_shards_with_edge_case_rows(spark):
    rows = [
        {"doc_id": i, "source": "hot", "size": 1 + i * 37 % 200} for i in range(600)
    ]
    rows += [
        {"doc_id": 1000 + i, "source": source, "size": 90}
        for i in range(60)
        for source in (None, "unweighted")
    ]
    rows += [
        {"doc_id": None, "source": "small", "size": size}
        for size in (None, -5, 0, 700, 700)
    ]
    weights = {"hot": 10, None: 1, "small": 5, "absent": 9}
    mixed = mix_sources(
        table(spark, rows, SIZES, clashing=True),
        weights,
        rules=MixConfig(shard_documents=50),
    )
    result = collect_rows(mixed)
    assert len(result) == len(rows) and keeps_extra_columns(result)
    assert all(0 <= row["taken"] <= 3 * max(row["size"] or 0, 0) for row in result)

    total = sum(max(row["size"] or 0, 0) for row in rows)
    targets = {
        "small": 4200,
        "hot": (total - 4200) * 10 / 11,
        None: (total - 4200) / 11,
        "unweighted": 0,
    }
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    for source, target in targets.items():
        assert (
            abs(sum(row["taken"] for row in result if row["source"] == source) - target)
            <= 16
        )
    assert (
        sum(row["taken"] % row["size"] > 0 for row in result if row["source"] == "hot")
        <= 2 * 12
    )
    assert repeat_documents(mixed).count() == sum(row["copies"] for row in result)

    def count_samples(mixed_rows: list[dict]) -> Counter:
        return Counter(
            (row["doc_id"], row["source"], row["taken"]) for row in mixed_rows
        )

    reordered = table(spark, rows[::-1], SIZES).repartition(5)
    assert count_samples(
        collect_rows(
            mix_sources(reordered, weights, rules=MixConfig(shard_documents=50))
        )
    ) == count_samples(result)
    assert count_samples(
        collect_rows(
            mix_sources(reordered, weights, rules=MixConfig(shard_documents=50, seed=1))
        )
    ) != count_samples(result)


def test_cyclic_weights_are_assigned_in_code_point_order(spark, tmp_path):
    sources = ["B", "a", "￿", "😀", None]
    texts = [prose(0, 100_000), *EDGE_CASE_TEXTS]
    rows = [
        row
        for n, source in enumerate(sources)
        for row in make_documents(texts, source, 100 * n)
    ]
    result = collect_by_id(
        queries.source_mix(spark, write_tables(tmp_path, documents=(rows, DOCUMENTS)))
    )
    assert {row["doc_id"]: len(split_words(row["text"])) for row in rows} == {
        i: row["size"] for i, row in result.items()
    }
    size = result[0]["source_size"]
    assert [result[100 * n]["target"] for n in range(5)] == pytest.approx(
        [5 * size * w / 9 for w in (1, 2, 3, 1, 2)]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(mix_sources(table(spark, [], SIZES), {})) == []
