"""Near-duplicate documents by SimHash, linked through Golay-code keys.

A document's fingerprint has 64 bits: each is the majority vote of that bit over
the XXH64 hashes of the document's word shingles. Fingerprints that differ in at
most three bits are linked, and linked groups share a component.

Candidate links come from the perfect binary Golay code, whose 4,096 codewords of
23 bits lie so that every 23-bit word is within three bits of exactly one. A
fingerprint is cut into three segments. By pigeonhole, three differing bits leave
two segments with at most one differing bit each. Segments that differ in one bit
always share a key if one side gives the index of its nearest codeword and the
other the indices of all codewords within four bits (one or six of them). A pair
of segments so makes a join key of 24 bits; every match is then verified by its
true bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.session import materialize

SEED = 42
MAX_BITS = 3
# First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of the whole text; 0 where there are no words.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer words than a shingle is
    one shingle. Repeated shingles vote each time; a bit is set by more than half of the votes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in [b" ".join(words)]]
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*parts))
    votes, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter((h for _, h in zip(range(HASHES_AT_ONCE), hashes)), np.uint64)):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def _remainder(word: int) -> int:
    for shift in range(22, 10, -1):
        if word >> shift & 1:
            word ^= GENERATOR << (shift - 11)
    return word


@cache
def _corrections() -> np.ndarray:
    """By syndrome: six bit patterns that turn a word into the codewords within four bits, nearest first.

    A word within two bits of a codeword has no other within four; its row repeats the one pattern.
    """
    found: dict[int, list[int]] = {}
    single = [_remainder(1 << i) for i in range(23)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for i in bits:
                syndrome ^= single[i]
            patterns = found.setdefault(syndrome, [])
            if weight < 4 or patterns[0].bit_count() == 3:
                patterns.append(sum(1 << i for i in bits))
    return np.array([(found[s] * 6)[:6] for s in range(2048)], np.int64)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (0 to 4,095) of the codewords within four bits of each 23-bit word, nearest first, six columns."""
    syndrome = np.zeros(len(words), np.int64)
    for i in range(23):
        syndrome ^= (words >> i & 1) * _remainder(1 << i)
    return (words[:, None] ^ _corrections()[syndrome]) >> 11


def segment_keys(prints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each fingerprint its distinct join keys as the left and as the right side of a pair."""
    unsigned = prints.astype(np.int64).view(np.uint64)
    near = [nearby_codewords((unsigned >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64))
            for at, width in SEGMENTS]
    left, right = [], []
    for n, (a, b) in enumerate(combinations(near, 2)):
        left.append(n << 24 | a[:, :1] << 12 | b)
        right.append(n << 24 | a << 12 | b[:, :1])
    return [[np.unique(r) for r in np.hstack(side)] for side in (left, right)]


def _keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        left, right = segment_keys(batch["print"].to_numpy())
        yield pd.DataFrame({"print": batch["print"], "left": left, "right": right})


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b) with a < b for all pairs of distinct fingerprints ``print`` within three bits."""
    keyed = materialize(prints.mapInPandas(_keys_of, "print bigint, left array<bigint>, right array<bigint>"))
    a = keyed.select(F.col("print").alias("a"), F.explode("left").alias("key"))
    b = keyed.select(F.col("print").alias("b"), F.explode("right").alias("key"))
    return (a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
            .select("a", "b").distinct())


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """One row per document: id, fingerprint (16 hexadecimal digits) and component_id.

    ``component_id`` is the smallest id that can be reached over links, the document's own included.
    Null and wordless texts have fingerprint 0, which links like any other. Repeated rows each get a
    row; a null id is no component's name unless it has no other.
    """

    def prints_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "print": values.view(np.int64)})

    id_type = documents.schema[id_col].dataType.simpleString()
    marked = materialize(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                         .mapInPandas(prints_of, f"id {id_type}, print bigint"))
    distinct = materialize(marked.groupBy("print").agg(F.min("id").alias("first_id")))
    groups = connected_components(linked_fingerprints(distinct.select("print")))
    named = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", F.coalesce("component", "print").alias("component"), "first_id")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(names, "component").select("print", "component_id")
    return marked.join(of_print, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
