"""Token-id files with direct access to any token.

Ids are kept as directly addressable codes: an id is cut into chunks of eight bits.
Level 0 holds the lowest chunk of every id, and a bitmap marks the ids that continue;
level 1 holds the next chunk of those alone, and so on. The place of an id's next
chunk is the number of marks before it, which a directory of counts for every 512
bits answers at once. So token i is read without decoding any other, and frequent
ids (which are small in byte-pair vocabularies) take one chunk.

A store is a Parquet table of segments of whole documents in ascending id order. Each
segment holds its documents' ids and starts and the bytes of its levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import encoder

CHUNK_BITS = 8
# Bits of a continuation bitmap for each entry of its rank directory.
RANK_BITS = 512
# A segment ends with the document that reaches this many tokens.
SEGMENT_TOKENS = 1 << 20
LEVELS = "array<struct<chunks:binary,more:binary,ranks:binary>>"


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of unsigned 32-bit ids: chunk bytes, continuation bitmap and rank directory."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest >= 1 << CHUNK_BITS
        bitmap = np.packbits(more, bitorder="little")
        padded = np.pad(bitmap, (0, -len(bitmap) % (RANK_BITS // 8)))
        counts = np.bitwise_count(padded).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype=np.int64)
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bitmap.tobytes(),
                       "ranks": (np.cumsum(counts) - counts).astype("<u4").tobytes()})
        rest = rest[more] >> CHUNK_BITS
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << CHUNK_BITS
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place``, from one chunk, one bit and one count per level."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (CHUNK_BITS * depth)
        if not level["more"][place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = np.frombuffer(level["more"], np.uint8)[block * RANK_BITS // 8: place >> 3]
        last = level["more"][place >> 3] & ((1 << (place & 7)) - 1)
        place = int(np.frombuffer(level["ranks"], "<u4")[block]) + int(np.bitwise_count(before).sum()) + last.bit_count()
    return value


def write_store(documents: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text", special_as_text: bool = False) -> None:
    """Encode every whole text, append ``end_id`` and write the store at ``path``.

    ``tokenizer`` is the text of a tokenizer file. Null and empty texts hold the end id alone. Rows with
    the same id are all kept, next to each other; null ids come first. ``special_as_text`` is as in ``Encoder``.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encode = TaskContext.get().partitionId(), encoder(definition.value, special_as_text=special_as_text).encode
        ids, lengths, held, size, first = [], [], [], 0, 0

        def segment() -> pd.DataFrame:
            tokens = np.frombuffer(b"".join(held), "<u4")
            return pd.DataFrame({"part": [part], "first": [first], "ids": [ids], "lengths": [lengths],
                                 "levels": [encode_levels(tokens)]})

        for batch in batches:
            for doc, tokens in zip(batch["id"].astype(object).where(batch["id"].notna(), None), encode(batch["text"])):
                ids.append(doc)
                held.append(tokens + end)
                lengths.append(len(tokens) // 4 + 1)
                size += lengths[-1]
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    ids, lengths, held, size, first = [], [], [], 0, first + size
        if ids:
            yield segment()

    id_type = documents.schema[id_col].dataType.simpleString()
    (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInPandas(segments, f"part int, first bigint, ids array<{id_type}>, lengths array<bigint>, levels {LEVELS}")
     .write.parquet(path))


def read_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """(id, start, ids) per document: tokens of all documents before it, and its own as little-endian bytes."""
    store = spark.read.parquet(path)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                tokens = decode_levels(row.levels).astype("<u4").tobytes()
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({"part": row.part, "id": row.ids, "at": starts + row.first,
                                    "ids": [tokens[4 * a:4 * b] for a, b in zip(starts, ends)]})

    id_type = store.schema["ids"].dataType.elementType.simpleString()
    # One row per part file of the store, so the window and the broadcast stay small.
    parts = store.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (store.mapInPandas(documents, f"part int, id {id_type}, at bigint, ids binary")
            .join(F.broadcast(starts), "part")
            .select(F.col("id").alias(id_col), (F.col("before") + F.col("at")).alias("start"), "ids"))


def read_tokens(spark: SparkSession, path: str, wanted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(id, position, token) for the distinct rows of ``wanted`` (id, position): single tokens, without decoding documents.

    Positions count from 0 within a document; those outside it, and ids that the store lacks, give no row. Documents
    with the same id answer each. Only segments that hold a wanted token are looked into.
    """
    store = spark.read.parquet(path)

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame({"id": row.ids, "part": row.part, "first": row.first,
                                    "start": np.cumsum(row.lengths) - row.lengths, "length": row.lengths})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame([(w["id"], w["position"], token_at(row.levels, w["place"])) for w in row.wanted],
                                   columns=["id", "position", "token"])

    id_type = store.schema["ids"].dataType.elementType.simpleString()
    where = store.select("part", "first", "ids", "lengths").mapInPandas(places, f"id {id_type}, part int, first long, start long, length long")
    asked = wanted.select(F.col(id_col).alias("id"), F.col("position").cast("long").alias("position")).distinct()
    # A segment's list is no longer than the segment has tokens.
    found = (asked.join(where, "id").where("position >= 0 AND position < length").groupBy("part", "first")
             .agg(F.collect_list(F.struct("id", "position", (F.col("start") + F.col("position")).alias("place"))).alias("wanted")))
    return (store.select("part", "first", "levels").join(found, ["part", "first"]).select("levels", "wanted")
            .mapInPandas(look_up, f"id {id_type}, position long, token long").withColumnRenamed("id", id_col))
