"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration ranks the nodes in a new pseudo-random order, labels every node with the lowest-ranked of
itself and its neighbours, and merges nodes with the same label. The graph shrinks by a constant factor
each time, so even a long chain takes O(log n) iterations, and no iteration collects a component into a
single task. The joins are salted to handle skew from high-degree nodes and large components.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from claimflow.operators.joins import sample_for_skew, spread_join
from claimflow.sources.parquet import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with the ``label`` of its connected component."""
    label_maps = []
    edges = materialize(edges)
    while not edges.isEmpty():
        choices = materialize(_choose_labels(edges, seed=len(label_maps)))
        label_maps.append(choices)
        edges = materialize(_contract_edges(edges, choices))

    labels = (
        label_maps.pop()
        if label_maps
        else edges.select(col("a").alias("node"), col("b").alias("label"))
    )
    for choices in reversed(label_maps):
        final_labels = labels.select(
            col("node").alias("label"), col("label").alias("final")
        )
        joined = spread_join(choices, final_labels, ["label"], "left", spread_by="node")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    min_endpoint = least(rank_endpoint("a"), rank_endpoint("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("label"))


def _contract_edges(edges: DataFrame, choices: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        labels = choices.withColumnRenamed("node", endpoint)
        joined = spread_join(
            relabelled,
            labels,
            [endpoint],
            spread_by=other_endpoint,
            sample=sample_for_skew(edges),
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    non_loop_edges = relabelled.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
