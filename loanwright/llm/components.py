"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanwright.llm.storage import stored


def _stars(edges: DataFrame, centre: str, leaf: str) -> DataFrame:
    """Link every leaf of a centre to the smallest node next to the centre.

    The minimum is pre-aggregated before the shuffle, and the join back may be split by
    adaptive execution, so a centre with very many leaves needs no single large group.
    """
    lowest = edges.groupBy(centre).agg(F.min(leaf).alias("low")).withColumn("low", F.least("low", centre))
    return edges.join(lowest, centre)


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of an undirected graph with the smallest node that each can reach.

    edges: columns `a` and `b` (bigint), in any direction, repeated or not. Returns `node`
    and `component`; a node without an edge to another node is absent. Large-star and
    small-star steps alternate until no edge changes; each round is written to the shared
    folder, so its lineage stays short and lost executors do not undo it.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(pairs.distinct(), "edges")
    mark = _fingerprint(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        starred = _stars(large, "a", "b")
        small = starred.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            starred.select("a", F.col("low").alias("b"))
        )
        now = stored(small.where("a <> b").distinct(), "edges")
        last, mark = mark, _fingerprint(now)
        if last == mark:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), total).first())
