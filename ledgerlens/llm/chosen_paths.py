"""Near-duplicate documents by similarity of their word shingles, found along chosen paths.

Documents are compared by the Jaccard similarity of their sets of shingles. Candidates come
from a forest: in every tree a document follows the smallest hash of its shingles (a minwise
token), which two documents share with a probability equal to their similarity. A node with
few documents is compared exhaustively, by short sketches; a larger one branches again, each
document following two more tokens, so that similar ones hardly ever part. Trees are
independent, and their number follows from the recall wanted.

Equal sets take part once. What looks alike is only tied together, one row for each document
and node, never pair by pair. The full sets of the documents tied together then meet once, in
blocks of bounded size, where every link is confirmed and as few are kept as hold a group together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import materialize, run_folder

SEED = 23
# Share of the least similar linked pairs that the forest finds.
RECALL = 1 - 1e-7
TOKENS, SKETCH_BITS = 48, 512
# Documents that a node may have to be compared exhaustively: some millions of short sketches, which takes less
# than a second. What hasn't come apart after so many levels is alike, and is compared block against block.
NODE_SIZE, LEVELS = 4000, 4
# Sketches estimate a similarity within this many standard deviations.
DEVIATIONS = 5.5
MAX_KEPT_WORDS, TEXTS_AT_ONCE = 1_000_000, 500
COLUMNS_AT_ONCE = 1 << 12
# Shingles that the documents compared in full by one task have together, about.
BLOCK_SHINGLES = 1 << 20
# A document in a node: its number, set size, and the words of its sketch.
MEMBER = 2 + SKETCH_BITS // 64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KEPT_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, SEED)
        return value


@cache
def _constants() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Odd multipliers: for places in a shingle, for tokens, and for sketch bits."""
    odd = np.random.default_rng(SEED).integers(0, 1 << 63, 64 + TOKENS + SKETCH_BITS, np.uint64) * np.uint64(2) + np.uint64(1)
    return odd[:64], odd[64:64 + TOKENS], odd[64 + TOKENS:].astype(np.uint32) | np.uint32(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ h >> np.uint64(29)


def shingle_set(text: str | None, shingle_words: int, hashes: _WordHashes) -> np.ndarray:
    """Hashes of the distinct shingles of a whole text, ascending.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a shingle are one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(shingle_words, len(each))
    total = np.full(len(each) - size + 1, size, np.uint64)
    for place in range(size):
        total = _mixed(total + each[place:len(each) - size + 1 + place] * _constants()[0][place % 64])
    return np.unique(total)


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh128_digest(shingles.tobytes())


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minwise tokens of a set, and a sketch with one bit for each of many more."""
    _, many, few = _constants()
    tokens = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    bits = np.full(SKETCH_BITS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), COLUMNS_AT_ONCE):
        part = shingles[at:at + COLUMNS_AT_ONCE]
        np.minimum(tokens, (part * many[:, None]).min(axis=1), out=tokens)
        np.minimum(bits, ((part >> np.uint64(32)).astype(np.uint32) * few[:, None]).min(axis=1), out=bits)
    odd = (bits * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return tokens.view(np.int64), np.packbits(odd.astype(np.uint8)).view(np.int64)


def similar(sketches: np.ndarray, sizes: np.ndarray, some: np.ndarray, percent: int) -> np.ndarray:
    """Estimated similarity of the documents ``some`` with all, 0 where they can't be as similar as ``percent``."""
    least = percent / 100
    apart = np.bitwise_count(sketches[some, None] ^ sketches).sum(axis=2, dtype=np.int64)
    slack = DEVIATIONS * 2 * math.sqrt((1 + least) / 2 * (1 - least) / 2 / SKETCH_BITS)
    estimate = 1 - 2 * apart / SKETCH_BITS
    smaller, larger = np.minimum(sizes[some, None], sizes), np.maximum(sizes[some, None], sizes)
    return np.where((estimate >= least - slack) & (smaller * 100 >= larger * percent), estimate, 0)


def _ties(members: np.ndarray, percent: int) -> np.ndarray:
    """For each member of a node the first one that a chain of similar sketches leads to, by number."""
    sizes, sketches, n = members[:, 1], members[:, 2:].view(np.uint64), len(members)
    first, waiting = np.arange(n), np.ones(n, bool)
    for start in range(n):
        reached = np.array([start]) if waiting[start] else np.zeros(0, np.int64)
        while len(reached):
            waiting[reached], first[reached] = False, start
            rest, near = np.flatnonzero(waiting), []
            for at in range(0, len(reached) if len(rest) else 0, 64):
                both = np.concatenate([reached[at:at + 64], rest])
                some = np.arange(min(64, len(reached) - at))
                near.append((similar(sketches[both], sizes[both], some, percent)[:, len(some):] > 0).any(axis=0))
            reached = rest[np.any(near, axis=0)] if near else np.zeros(0, np.int64)
    return first


def _links(sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Places of linked ``sets``, ascending arrays, no more than hold each group together."""
    length = np.array(list(map(len, sets)))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(length)
    marked, group, a, b = np.zeros(codes.max() + 1, bool), np.arange(len(sets)), [], []
    for i in range(len(sets) - 1):
        own, rest = codes[ends[i] - length[i]:ends[i]], slice(i + 1, None)
        marked[own] = True
        shared = np.add.reduceat(marked[codes[ends[i]:]], ends[i:-1] - ends[i], dtype=np.int64)
        marked[own] = False
        linked = i + 1 + np.flatnonzero(shared * 100 >= (length[i] + length[rest] - shared) * percent)
        for j in linked[np.unique(group[linked], return_index=True)[1]]:
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                a.append(i)
                b.append(j)
    return a, b


def _children(tokens: Column, node: Column) -> Column:
    """Two tokens that documents of ``node`` follow next; the node decides which."""
    one = lambda n: F.struct(F.xxhash64(node, F.lit(n), F.get(tokens, F.pmod(F.xxhash64(node, F.lit(n)), F.lit(TOKENS)).cast("int"))).alias("node"))
    return F.array(one(0), one(1))


def _compared(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b) that tie together the documents (node, member) of each node, all of them small."""

    def ties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node in batch["members"]:
                node = node.reshape(-1, MEMBER)
                first = _ties(node, percent)
                tied = first != np.arange(len(first))
                if tied.any():
                    yield pd.DataFrame({"a": node[first[tied], 0], "b": node[tied, 0]})

    nodes = rows.groupBy("node").agg(F.array_sort(F.collect_set("member")).alias("members")).filter(F.size("members") > 1)
    return nodes.select(F.flatten("members").alias("members")).mapInPandas(ties, "a long, b long")


def _met_blocks(rows: DataFrame, by: Column, blocks: Column, own: Column) -> DataFrame:
    """``rows`` with ``node`` for every two of the ``blocks`` of ``by``, so that any two rows meet in one of them."""
    met = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.withColumn("node", F.xxhash64(by, F.least("own", "other"), F.greatest("own", "other"))).drop("own", "other")


def tied_documents(sets: DataFrame, percent: int, trees: int) -> DataFrame:
    """(a, b) for documents of ``sets`` (member, tokens) that meet in a node of one of the trees and look alike."""
    rows = sets.select(F.explode(F.transform(F.slice("tokens", 1, trees), lambda t, i: F.xxhash64(i, t))).alias("node"), "member", "tokens")
    found = []
    for level in range(LEVELS):
        large = materialize(rows.groupBy("node").agg(F.count("*").alias("n")).filter(F.col("n") > NODE_SIZE))
        n_large = large.count()
        small = rows.join(broadcast_if_small(large, n_large), "node", "left_anti") if n_large else rows
        found.append(_compared(small.select("node", "member"), percent))
        if not n_large:
            break
        inside = rows.join(broadcast_if_small(large, n_large), "node")
        if level == LEVELS - 1:
            blocks = F.ceil(F.col("n") / (NODE_SIZE // 2)).cast("int")
            own = F.pmod(F.xxhash64(F.col("member")[0]), blocks).cast("int")
            found.append(_compared(_met_blocks(inside, F.col("node"), blocks, own).select("node", "member"), percent))
            break
        rows = materialize(inside.select(F.explode(_children(F.col("tokens"), F.col("node"))).alias("next"), "member", "tokens")
                           .select("next.node", "member", "tokens"))
    return reduce(DataFrame.unionAll, found).distinct()


def full_sets(texts: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(set_id, shingles) for the sets ``wanted`` (set_id, digest, first_id), taken anew from their documents' texts."""

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                sets = [shingle_set(t, shingle_words, hashes) for t in batch["text"].iloc[at:at + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"digest": list(map(_digest, sets)), "shingles": [s.view(np.int64) for s in sets]})

    n = wanted.count()
    ids = broadcast_if_small(wanted.select("first_id").distinct(), n)
    return (texts.join(ids, texts["id"].eqNullSafe(ids["first_id"]), "left_semi").select("text")
            .mapInPandas(sets_of, "digest binary, shingles array<long>")
            .join(broadcast_if_small(wanted.select("digest", "set_id"), n), "digest").select("set_id", "shingles").dropDuplicates(["set_id"]))


def confirmed_links(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) that link the documents of ``clusters`` (set_id, cluster, n_shingles) by their full ``sets``.

    All documents of a cluster are compared, block against block if they are many or long.
    """

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, shingles in zip(batch["ids"], batch["sets"]):
                a, b = _links([s.view(np.uint64) for s in shingles], percent)
                yield pd.DataFrame({"a": ids[a], "b": ids[b]}, dtype=np.int64)

    sizes = clusters.groupBy("cluster").agg(F.greatest(
        F.ceil(2 * F.count("*") / NODE_SIZE), F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("halves"))
    blocks = F.when(F.col("halves") > 2, F.col("halves")).otherwise(1)
    placed = clusters.join(sizes, "cluster")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    met = _met_blocks(placed, F.col("cluster"), blocks, own).select("node", "set_id")
    pair = F.struct("set_id", "shingles")
    return (sets.join(met, "set_id").groupBy("node").agg(F.collect_list(pair).alias("m")).filter(F.size("m") > 1)
            .select(F.col("m.set_id").alias("ids"), F.col("m.shingles").alias("sets")).mapInPandas(links, "a long, b long"))


def link_similar(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                 percent: int = 80, recall: float = RECALL) -> DataFrame:
    """One row per document: id, n_shingles, component_id, and whether it is the one of its component to keep.

    Documents are linked if their sets share at least ``percent`` of all shingles in either. ``component_id`` is the
    smallest id that can be reached over links, and the document with that id is kept. A document without words has
    an empty set, is linked with nothing and kept. Repeated rows get a row each; a null id names a component only if it
    has no other. ``recall`` is the least share of links that the candidates cover; links along which a component
    hangs together several times over make the loss for components smaller still.
    """
    spark = documents.sparkSession
    trees = math.ceil(math.log(1 - recall) / math.log(1 - percent / 100))

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                sets = [shingle_set(t, shingle_words, hashes) for t in part["text"]]
                tokens, sketches = zip(*map(signature, sets))
                yield pd.DataFrame({"id": part["id"], "n_shingles": list(map(len, sets)), "digest": list(map(_digest, sets)),
                                    "tokens": tokens, "sketch": sketches})

    id_type = documents.schema[id_col].dataType.simpleString()
    path, texts = run_folder(spark, "signatures"), documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    (texts.mapInPandas(signed, f"id {id_type}, n_shingles long, digest binary, tokens array<long>, sketch array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    marked = spark.read.parquet(path)

    # One row stands for all documents with its set.
    classes = materialize(marked.filter("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("set_id"), F.min("id").alias("first_id")))
    sets = materialize(marked.join(classes.select(F.col("set_id").alias("row")), "row", "left_semi")
                       .select(F.col("row").alias("set_id"), "n_shingles", "tokens", "sketch"))

    member = F.concat(F.array("set_id", "n_shingles"), "sketch").alias("member")
    ties = connected_components(tied_documents(sets.select(member, "tokens"), percent, trees))
    clusters = materialize(sets.select("set_id", "n_shingles").join(
        ties.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")), "set_id"))
    wanted = materialize(classes.join(clusters.select("set_id"), "set_id"))
    links = materialize(confirmed_links(clusters, full_sets(texts, wanted, shingle_words), percent))
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    named = classes.join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id")).drop("component")
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_set = named.join(names, "group").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (marked.select("id", "n_shingles", "digest").join(of_set, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")))
