"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlens.session import work_dir


def _large_star(e: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest one; ``a`` is the larger end."""
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(m, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(low: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    m = low.groupBy("a").agg(F.min("b").alias("m"))
    linked = low.join(m, "a").select(F.col("b").alias("a"), "m")
    return linked.unionByName(m.select("a", "m")).select("a", F.col("m").alias("b"))


def _ordered(e: DataFrame) -> DataFrame:
    return e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
            .filter(F.col("a") != F.col("b")).distinct().checkpoint()


def _all_stars(e: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked to that one alone."""
    ends = e.select(F.col("b").alias("node"), F.lit(1).alias("larger")).unionByName(e.select(F.col("a").alias("node"), F.lit(0).alias("larger")))
    seen = ends.groupBy("node").agg(F.sum("larger").alias("links"), F.min("larger").alias("always"))
    return seen.filter((F.col("links") > 1) | ((F.col("links") == 1) & (F.col("always") == 0))).isEmpty()


def linked_components(edges: DataFrame) -> DataFrame:
    """Component of the nodes that are linked with a smaller one: ``(node, group_id)`` with the smallest member as id.

    ``edges`` has columns ``a`` and ``b``. Alternating large-star and
    small-star rounds (Kiveris et al., 2014) turn every component into a star
    around its smallest node in a logarithmic number of rounds, however long
    its chains are. Each round is checkpointed so lineage stays short; edges
    that are stars from the start take none.
    """
    work_dir(edges.sparkSession)
    e = _ordered(edges)
    while not _all_stars(e):
        e = _ordered(_small_star(_large_star(e)))
    return e.select(F.col("b").alias("node"), F.col("a").alias("group_id"))


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Component of every node: ``(node, group_id)`` with the smallest member as id.

    ``edges`` has columns ``a`` and ``b``, ``nodes`` a column ``node``.
    """
    return nodes.join(linked_components(edges), "node", "left").select("node", F.coalesce("group_id", "node").alias("group_id"))
