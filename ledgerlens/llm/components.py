"""Connected components of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step of the alternating star method over edges (a, b) with a > b.

    The large star ties every larger neighbour of a node to the node's smallest neighbour (or the
    node itself); the small star does so with its smaller neighbours. The minimum is an aggregate
    with a map-side part, so a hub's edges never have to meet in one task.
    """
    if large:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Only a neighbour larger than the node moves, so the edge's own b is the node.
        moved = edges.join(low.withColumnRenamed("u", "b"), "b").select("a", F.col("m").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.a", "e.b")
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Self-loops and rows with a null end are ignored; an edge may occur in either direction and more
    than once. Every round is written to the checkpoint folder, and rounds end when one changes
    nothing, which takes a number of them that grows with the logarithm of the longest path.
    """
    current = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .filter("a > b").distinct())

    def signature(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()

    before = signature(current)
    while before[0]:
        current = materialize(_star(_star(current, large=True), large=False))
        after = signature(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
