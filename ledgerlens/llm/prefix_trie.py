"""Prefix trie of conversations: which openings they share, and how much text that saves.

Every conversation becomes a row of turn ids, two hashes of role and text for each turn.
Rows are dealt over the cluster in lexicographic ranges, so that a node, all conversations
with one opening, is a run of neighbouring rows. Within a range numpy sorts the padded
matrix of ids and marks where neighbours begin to differ; the marks are the nodes' first
rows, and sums between them describe every depth. Only nodes that a border between two
ranges cuts through are put together afterwards.

Equal conversations are counted before they meet, so many copies weigh as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_keys
from ledgerlens.session import materialize

# Turns that one task sorts at a time, and turns side by side in a padded matrix.
SHARD_TURNS, BLOCK = 1 << 20, 32
# Stands for turns after a row's end, and so sorts before all others.
NO_TURN = np.iinfo(np.int64).min
SUMS = ["n_convs", "n_children", "n_leaves", "saved_characters"]
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_characters long, sequence string, cut string, parent_cut string")


class PrefixTrie(NamedTuple):
    """``nodes`` of the trie, and the ``conversations`` with the name of their sequence of turns."""

    nodes: DataFrame
    conversations: DataFrame


class Rows:
    """Distinct sequences of turns of one range, in lexicographic order."""

    def __init__(self, batches: list[pd.DataFrame]):
        table = pd.concat(batches, ignore_index=True)
        self.length = table["lengths"].str.len().to_numpy(np.int64)
        ids, lengths = np.concatenate(table["path"].to_list()).reshape(-1, 2), np.concatenate(table["lengths"].to_list())
        first = np.cumsum(self.length) - self.length
        order = self._sorted(ids, first)
        self.ids, self.characters = ids.astype(np.int64), lengths.astype(np.int64)
        self.length, self.first = self.length[order], first[order]
        self.count, self.conv_id = (table[c].to_numpy(np.int64)[order] for c in ("n", "conv_id"))
        self.sequence = table["sequence"].to_numpy()[order]

    def _blocks(self) -> range:
        return range(0, int(self.length.max()), BLOCK)

    def _padded(self, ids: np.ndarray, first: np.ndarray, rows: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of BLOCK turns from ``at`` on, padded where a row has ended, and which turns there are."""
        places = at + np.arange(BLOCK)
        there = places < self.length[rows, None]
        return np.where(there[:, :, None], ids[np.where(there, first[rows, None] + places, 0)], NO_TURN), there

    def _sorted(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Row numbers in order. Blocks are sorted from the last to the first, each by its turns and then by
        the rank of what follows, so that one very long row does not widen the matrix for all."""
        rank, order = np.zeros(len(first), np.int64), np.arange(len(first))
        for at in reversed(self._blocks()):
            rows = np.flatnonzero(self.length > at)
            turns, _ = self._padded(ids, first, rows, at)
            keys = np.column_stack([turns.reshape(len(rows), -1), rank[rows]])
            order = np.lexsort(keys.T[::-1])
            new = np.ones(len(rows), bool)
            new[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
            rank[rows[order]] = np.cumsum(new)
        return np.argsort(rank, kind="stable")

    def starts(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per block: its rows, which turns they have, and where a row is the first of its node."""
        out, node = [], np.zeros(len(self.first), np.int64)
        for at in self._blocks():
            rows = np.flatnonzero(self.length > at)
            turns, there = self._padded(self.ids, self.first, rows, at)
            new = np.ones((len(rows), BLOCK), bool)
            new[1:] = (turns[1:] != turns[:-1]).any(axis=2)
            new[1:, 0] |= node[rows[1:]] != node[rows[:-1]]
            new = np.logical_or.accumulate(new, axis=1)
            node[rows] = np.cumsum(new[:, -1])
            out.append((rows, there, new & there))
        return out


def _cut_names(ids: np.ndarray, depth: int) -> list[str]:
    """Names of the openings of one row, from the empty one to ``depth`` turns, the same in every range."""
    digest, names = hashlib.md5(usedforsecurity=False), []
    for turn in [b"", *(t.tobytes() for t in ids[:depth])]:
        digest.update(turn)
        names.append(f"{len(names)}-{digest.hexdigest()}")
    return names


def nodes_of_range(rows: Rows, before: int, after: int) -> Iterator[pd.DataFrame]:
    """Nodes of one range. The first and last row share ``before`` and ``after`` turns with the next ranges' rows.

    Nodes that other ranges have too carry a name in ``cut``. Their numbers are this range's part, so made that
    the parts add up: only the range in which a node begins counts it as a child and leaves out one copy of its text.
    """
    n = len(rows.first)
    row_of = lambda i, depth: _cut_names(rows.ids[rows.first[i]:rows.first[i] + depth], depth)
    first_names, last_names = row_of(0, max(before, 0)), row_of(n - 1, max(after, 0))
    # By row: numbers of the nodes one turn deeper, each at its first row.
    children, leaves, saved = (np.zeros(n, np.int64) for _ in range(3))
    below = None

    def level(depth: int, here: np.ndarray, start: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
        """Nodes of ``depth`` over the rows ``here``, of which those at ``start`` begin a node."""
        first = here[start]
        add = lambda values: np.add.reduceat(values[here], start)
        continued = np.zeros(len(first), bool)
        continued[0] = depth <= before and first[0] == 0
        continues = np.zeros(len(first), bool)
        continues[-1] = depth <= after and here[-1] == n - 1
        count, kids = add(rows.count), add(children)
        text = rows.characters[rows.first[first] + depth - 1] if depth else 0
        ended = rows.length[first] == depth
        table = pd.DataFrame({
            "conv_id": np.minimum.reduceat(rows.conv_id[here], start), "depth": depth, "n_convs": count, "n_children": kids,
            "n_leaves": add(leaves) + (ended & (kids == 0) & ~continues), "saved_characters": add(saved) + (count - ~continued) * text,
            "sequence": np.where(ended, rows.sequence[first], None), "cut": None})
        if continued[0]:
            table.loc[0, "cut"] = first_names[depth]
        if continues[-1]:
            table.loc[len(first) - 1, "cut"] = last_names[depth]
        for values, column in ((children, ~continued), (leaves, table["n_leaves"]), (saved, table["saved_characters"])):
            values[here] = 0
            values[first] = column
        return table, first

    def with_parents(table: pd.DataFrame, first: np.ndarray, parents: pd.DataFrame, parent_first: np.ndarray) -> pd.DataFrame:
        parent = parents.iloc[np.searchsorted(parent_first, first, side="right") - 1]
        return table.assign(parent_conv_id=parent["conv_id"].to_numpy(), parent_cut=parent["cut"].to_numpy())

    for at, (here, there, new) in reversed(list(zip(rows._blocks(), rows.starts()))):
        for column in reversed(range(int(there.sum(axis=1).max()))):
            present = there[:, column]
            current = level(at + column + 1, here[present], np.flatnonzero(new[present, column]))
            if below:
                yield with_parents(*below, *current)
            below = current
    before = after = 0  # every range has a part of the root
    root = level(0, np.arange(n), np.zeros(1, np.int64))
    if below:
        yield with_parents(*below, *root)
    yield root[0].assign(parent_conv_id=None, parent_cut=None)


def _shared_turns(a: Column, b: Column) -> Column:
    """Turns that two paths have in common at their start; -1 where there is no other path."""
    different = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.coalesce(F.floor((different - 1) / 2), F.lit(-1)).cast("int")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, lengths, sequence) per conversation: its turn ids, text lengths, and a name for the whole.

    Turns are ordered by ``turn``, null first; equal ones by their content. ``conversations`` (conv_id) may name
    conversations that have no turns. Null roles and texts are empty ones, and rows without conv_id take no part.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    seen = turns.select("conv_id", F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                                            F.length(text).alias("length")).alias("t"))
    if conversations is not None:
        seen = seen.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    path = F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"])))
    return (seen.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select(F.col("conv_id").cast("long"), path.alias("path"), F.col("t.length").alias("lengths"))
            .withColumn("sequence", F.md5(F.array_join("path", ","))))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text); see ``sequences`` for its order and nulls.

    A node stands for one sequence of turns that conversations begin with; the root is the empty one. Its
    ``conv_id`` is the smallest of these conversations, ``n_convs`` their number and ``parent_conv_id`` the parent's
    conv_id. ``n_children``, ``n_leaves`` (nodes without children) and ``saved_characters`` (text that storing every
    node once saves) cover the node's subtree, itself included. ``sequence`` names what its conversations have that end
    there, null if none does. Without conversations there are no nodes. A conversation's ids, 20 bytes a turn, have
    to fit in a task; its texts don't.
    """
    spark = turns.sparkSession
    named = materialize(sequences(turns, conversations))
    distinct = named.groupBy("path", "lengths", "sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    total = named.agg(F.sum(F.size("lengths") + 1)).first()[0] or 0
    shards = max(-(-total // shard_turns), min(spark.sparkContext.defaultParallelism, total // BLOCK), 1)
    # Stored, so that ranges stay as they are while their borders are compared.
    ranged = materialize(distinct.repartitionByRange(int(shards), "path").withColumn("shard", F.spark_partition_id()))
    by_shard = Window.orderBy("shard")
    borders = ranged.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "shard", _shared_turns(F.lag("high").over(by_shard), F.col("low")).alias("before"),
        _shared_turns(F.col("high"), F.lead("low").over(by_shard)).alias("after"))
    shared = {r["shard"]: (r["before"], r["after"]) for r in borders.collect()}
    columns = [field.split()[0] for field in NODE.split(", ")]

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            for table in nodes_of_range(Rows(held), *shared[held[0]["shard"][0]]):
                yield table[columns]

    parts = materialize(ranged.mapInPandas(nodes, NODE))
    cut = materialize(parts.filter("cut IS NOT NULL").groupBy("cut", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("sequence").alias("sequence"), F.max("parent_cut").alias("parent_cut"),
        F.min("parent_conv_id").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in SUMS])
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))))
    whole = parts.filter("cut IS NULL").unionByName(cut).drop("cut")
    parents = cut.select(F.col("cut").alias("parent_cut"), F.col("conv_id").alias("found"))
    below_cut = join_keys(whole.filter("parent_cut IS NOT NULL"), parents, "parent_cut", parents.count())
    out = whole.filter("parent_cut IS NULL").unionByName(
        below_cut.withColumn("parent_conv_id", F.col("found")).drop("found"))
    return PrefixTrie(out.drop("parent_cut"), named.select("conv_id", "sequence"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per run of equal sequences: the digest of its ids, which pass by one after another."""
    name, digest = None, None
    for batch in batches:
        done = []
        for sequence, conv_id in zip(batch["sequence"], batch["conv_id"]):
            if sequence == name:
                digest.update(b",%d" % conv_id)
                continue
            if name is not None:
                done.append((name, digest.hexdigest()))
            name, digest = sequence, hashlib.sha256(b"%d" % conv_id)
        yield pd.DataFrame(done, columns=["sequence", "ends_sha256"])
    if name is not None:
        yield pd.DataFrame({"sequence": [name], "ends_sha256": [digest.hexdigest()]})


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The trie's nodes with ``ends_sha256``: SHA-256 of the ids, ascending and comma-joined, of conversations that end there.

    Spark sorts the ids and a task only streams them, however many conversations are alike.
    """
    digests = (trie.conversations.repartition("sequence").sortWithinPartitions("sequence", "conv_id")
               .mapInPandas(_digests, "sequence string, ends_sha256 string"))
    nothing = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, "sequence", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))).drop("sequence")
