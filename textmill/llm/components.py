"""Connected components of a large graph, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from each vertex of ``edges`` (columns ``a`` and ``b``, longs).

    Returns ``vertex`` and ``root``, one row per vertex that has an edge.
    Each round hangs the larger neighbours of every vertex on its smallest
    neighbour, then does the same for the smaller ones, so a chain shrinks
    by a factor each round instead of by one link. A vertex with very many
    neighbours is only ever grouped by a minimum or joined to one row.
    """
    links = reliable_checkpoint(_oriented(edges.select("a", "b")))
    state = _state(links)
    while True:
        links = reliable_checkpoint(_oriented(_hang_smaller(_hang_larger(links))))
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct())


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller vertex."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _hang_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of the vertex and its neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    # Seen from the smaller end b, a is a larger neighbour.
    return links.join(least.toDF("b", "low"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a vertex, and the vertex, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.unionByName(least.select("a", F.col("low").alias("b")))
