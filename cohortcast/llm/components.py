"""Connected components of a graph given as pairs of ids.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours.  Each step keeps
the components and brings them closer to stars around their smallest node.
Every round is stored, so a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.hot_keys import join_fact
from cohortcast.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``): the
    smallest id that it is connected to.  Nulls and loops link nothing."""
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b"))
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > least").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b"))
        large = large.distinct()
        small = _to_smallest(large)
        edges = _stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                        .union(small.select("a", F.col("least").alias("b"))).filter("a > b"))
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Every edge with ``least``, the smallest of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    return join_fact(edges, least, "a", by="b").select("a", "b", "least")


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct(), "edges")


def _state(edges: DataFrame) -> tuple:
    """Number and fingerprint of the edges: equal when nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
