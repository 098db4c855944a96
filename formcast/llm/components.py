"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.tables import materialize_parquet
from formcast.operators.lookup import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node that an edge (a, b) connects to another node.

    Each component is identified by one of its members. Every iteration maps each node to the node with the
    lowest hash among itself and its neighbours. This shrinks any graph by a constant factor on average, so
    even a long path takes a logarithmic number of iterations. No step collects a node's adjacency list, and
    every iteration is materialized.
    """
    mappings = []
    edges = materialize_parquet(_normalize_edges(edges))
    while not mappings or not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        representative = F.min_by("other", F.xxhash64("other", F.lit(len(mappings))))
        mappings.append(
            Lookup(neighbours.groupBy("node").agg(representative.alias("target")))
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = mappings[-1].attach(
                edges.select(F.col(endpoint).alias("node"), other_endpoint), ["node"]
            )
            edges = edges.select(F.col("target").alias(endpoint), other_endpoint)
        edges = materialize_parquet(_normalize_edges(edges))

    members = mappings[0].table.select(
        F.col("node").alias("member"), F.col("target").alias("node")
    )
    for mapping in mappings[1:]:
        members = mapping.attach(members, ["node"], "left").select(
            "member", F.coalesce("target", "node").alias("node")
        )
        members = members if mapping.is_small else materialize_parquet(members)
    return members.select(
        F.col("member").alias("node"), F.col("node").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
