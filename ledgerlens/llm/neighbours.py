"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Vectors get one more component that gives all of them the same length, so that the
largest inner product is the smallest distance. Several tables of random Gaussian
projections cut that space into grid cells. A query visits cells in the order in
which they are likely to hold its neighbours, given its own place between the cell
borders, until they promise a fixed chance of success. What the tables find is merged
and ranked by the exact inner product of the original vectors.

Long vectors would press shorter ones into a single cell, so vectors are hashed in bands
of similar length, and a query visits its cells in every band. A query whose cells hold
too few vectors is compared with all of them.

Cells are searched in blocks of bounded size: a crowded cell is split into several
blocks of vectors and of queries, and every pair of such blocks is one small group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import materialize

TABLES, PROJECTIONS, WIDTH = 6, 3, 1.0
# Chance, within one table, that the visited cells hold a neighbour at this distance. Vectors at a right
# angle are that far apart, and any with a positive inner product are nearer, whatever their lengths.
SUCCESS, FAR_DISTANCE = 0.42, 2 ** 0.5
SEED = 5
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 4_000
REACH = 2
_STEPS = np.array(list(product(range(-REACH, REACH + 1), repeat=PROJECTIONS)))
# Cells run from -HALF to HALF - 1 on each axis; projections of unit vectors stay far inside.
HALF = 512


def _cell_numbers(cells: np.ndarray) -> np.ndarray:
    return (cells + HALF) @ (2 * HALF) ** np.arange(PROJECTIONS)


def _normal_share(z: np.ndarray) -> np.ndarray:
    """Approximate share of a standard normal distribution below ``z``."""
    return 0.5 + 0.5 * np.tanh(0.7978845608 * (z + 0.044715 * z ** 3))


def _places(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each table, where the points lie on its axes, in cell widths."""
    rng = np.random.default_rng(SEED)
    for _ in range(TABLES):
        yield points @ rng.normal(size=(points.shape[1], PROJECTIONS)) / WIDTH + rng.random(PROJECTIONS)


def probes(queries: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each query, by table, the cells to visit: most promising first, until their chances add up to SUCCESS."""
    by_table, spread = [], FAR_DISTANCE / WIDTH
    for place in _places(queries):
        cell = np.floor(place).astype(np.int64)
        inside = place - cell
        chance = np.stack([_normal_share((s + 1 - inside) / spread) - _normal_share((s - inside) / spread)
                           for s in range(-REACH, REACH + 1)], axis=2)
        success = np.prod([chance[:, k, _STEPS[:, k] + REACH] for k in range(PROJECTIONS)], axis=0)
        order = np.argsort(-success, axis=1, kind="stable")
        reached = np.cumsum(np.take_along_axis(success, order, axis=1), axis=1)
        by_table.append([_cell_numbers(own + _STEPS[ranks[: np.searchsorted(sums, SUCCESS) + 1]])
                         for own, ranks, sums in zip(cell, order, reached)])
    return map(list, zip(*by_table))


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The ``count`` best vectors of a block for each query of it."""
    vectors, queries = rows[~rows["asks"]], rows[rows["asks"]]
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    vectors = vectors.sort_values("id")
    x, q = np.stack(vectors["vector"]).astype(np.float64), np.stack(queries["vector"]).astype(np.float64)
    ids, asking = vectors["id"].to_numpy(), queries["id"].to_numpy()
    # Equal vectors are scored once, so that they tie exactly and the smaller id wins.
    _, first, kind = np.unique(x.view(f"V{x.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    members = np.argsort(kind, kind="stable")
    starts = np.searchsorted(kind[members], np.arange(len(first) + 1))
    scores = q @ x[first].T
    keep = min(count + 1, len(first))  # one more, as the query itself may be among them
    # Whatever reaches the last kept score takes part, so that ids decide between ties; the slack covers rounding.
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.sqrt((x * x).sum(axis=1).max())
    reached = np.partition(scores, len(first) - keep, axis=1)[:, len(first) - keep] - slack
    near_ids, near_scores = [], []
    for row, least in enumerate(reached):
        near = np.flatnonzero(scores[row] >= least)
        found = np.concatenate([members[starts[k]: min(starts[k + 1], starts[k] + count + 1)] for k in near])
        found = found[ids[found] != asking[row]]
        exact = np.einsum("ij,j->i", x[found], q[row])
        top = np.lexsort((ids[found], -exact))[:count]
        near_ids.append(ids[found[top]])
        near_scores.append(exact[top])
    return pd.DataFrame({"query_id": np.repeat(asking, [len(n) for n in near_ids]), "vec_id": np.concatenate(near_ids),
                         "score": np.concatenate(near_scores)})


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest other vectors found for each query.

    ``is_query`` is a condition on the rows of ``vectors``. Ties go to the smaller id. Null, zero and
    non-finite vectors and rows without an id take no part, nor do vectors of another than the most
    common dimension. A query gets fewer only if there are fewer other vectors.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(
        F.col("id").isNotNull() & usable(F.col("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    size, longest = (common["size"], common["norm"]) if common else (1, 1.0)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x, asks = np.stack(batch["vector"]).astype(np.float64) / longest, batch["asks"].to_numpy(bool)
                # Band 0 holds vectors of more than half the longest length, band 1 of more than a quarter.
                band = np.maximum(np.floor(-np.log2(np.linalg.norm(x, axis=1))), 0).astype(np.int64)
                x *= 2.0 ** band[:, None]
                rest = np.sqrt(np.maximum(1 - (x * x).sum(axis=1), 0))
                own = [_cell_numbers(np.floor(p).astype(np.int64)) for p in _places(np.column_stack([x, rest]))]
                # A query's length doesn't change its ranking; at full length its further component is zero.
                q = x[asks] / np.linalg.norm(x[asks], axis=1, keepdims=True)
                visits = np.full(len(x), None, object)
                visits[asks] = np.fromiter(probes(np.column_stack([q, np.zeros(len(q))])), object, len(q))
                yield batch.assign(band=band, own=list(np.stack(own, axis=1)), visits=visits)

    element = vectors.schema[vector_col].dataType.simpleString()
    stored = materialize(rows.filter(F.size("vector") == size).mapInPandas(
        hashed, f"id long, vector {element}, asks boolean, band long, own array<long>, visits array<array<long>>"))
    members = stored.select("id", "vector", "band", F.posexplode("own").alias("table", "cell"))
    visits = (stored.filter("asks").select("id", "vector", F.posexplode("visits").alias("table", "cells"))
              .select("id", "vector", "table", F.explode("cells").alias("cell")))
    found = materialize(_searched(members, visits, count))
    # A query that found too little is compared with everything, as one large cell.
    wanted = min(count, stored.select("id").distinct().limit(count + 1).count() - 1)
    served = found.groupBy("query_id").count().filter(F.col("count") >= wanted).select(F.col("query_id").alias("id"))
    short = materialize(stored.filter("asks").select("id", "vector").join(served, "id", "left_anti")) if wanted > 0 else None
    if short is None or short.isEmpty():
        return found
    one_cell = [F.lit(0).alias("table"), F.lit(0).cast("long").alias("cell")]
    rest = _searched(stored.select("id", "vector", F.lit(0).cast("long").alias("band"), *one_cell),
                     short.select("id", "vector", *one_cell), count)
    return found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(rest)


def _searched(members: DataFrame, visits: DataFrame, count: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the best of the ``members`` in the cells that each query visits."""
    # Blocks by cell; the grid has a bounded number of cells, whatever the number of vectors.
    blocks = (members.groupBy("table", "band", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("parts"))
              .join(visits.groupBy("table", "cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_parts")),
                    ["table", "cell"]))
    blocks = materialize(blocks)
    blocks = broadcast_if_small(blocks, blocks.count())

    def dealt(df: DataFrame, keys: list[str], own: str, other: str, asks: bool) -> DataFrame:
        """Each row in one of its own side's parts, once for every part of the other side."""
        return (df.join(blocks, keys)
                .withColumn(f"{own}_no", F.pmod(F.xxhash64("id"), F.col(own)))
                .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("table", "band", "cell", "parts_no", "query_parts_no", "id", "vector", F.lit(asks).alias("asks")))

    found = (dealt(members, ["table", "band", "cell"], "parts", "query_parts", False)
             .unionByName(dealt(visits, ["table", "cell"], "query_parts", "parts", True))
             .groupBy("table", "band", "cell", "parts_no", "query_parts_no")
             .applyInPandas(lambda rows: _best(rows, count), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
