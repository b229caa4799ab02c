"""Best-fit packing of documents into training sequences of fixed capacity.

Packing is planned over the histogram of piece lengths, which has at most as many
rows as a sequence has tokens, however large the corpus is: lengths are taken from
long to short, and each count of equal pieces goes into the fullest sequences that
still hold it. The plan's slots are then numbered within each length, pieces are
numbered within their length too, and a join on both numbers seats every piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokens import MAX_KEPT, encoder
from ledgerlens.operators.ranking import row_number
from ledgerlens.session import materialize

# Slots of the plan that one row stands for before they are spread over the cluster.
SLOTS_PER_ROW = 10_000
# Documents whose ids a task holds before it hands them on.
DOCUMENTS_AT_ONCE = 1000
PLAN = "length int, first_rank long, count long, first_sequence long, offset int"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows (length, first_rank, count, first_sequence, offset).

    A row seats the pieces of one length with ranks from ``first_rank`` (from 1) on, one in each of
    ``count`` consecutive sequences, all at the same offset.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # tokens left -> runs of sequences (first, count)
    rooms: list[int] = []  # keys of ``room``, ascending
    rows, sequences = [], 0

    def give_back(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, waiting = 1, counts[length]
        while waiting:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, count = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left, first, count = capacity, sequences, -(-waiting // (capacity // length))
                sequences += count
            # A sequence that still holds another piece of this length is the best fit for it.
            each = min(left // length, waiting)
            used = min(count, waiting // each)
            for k in range(each):
                rows.append((length, rank, used, first, capacity - left + k * length))
                rank += used
            waiting -= each * used
            give_back(left - each * length, first, used)
            give_back(left, first + used, count - used)
    return rows


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (piece_key, length, ...) with sequence_id and offset; ``piece_key`` has no value twice.

    Lengths run from 1 to ``capacity``. No piece is cut or left out; an empty table gives an empty one.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(plan_slots(counts, capacity), PLAN)
    steps = F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(SLOTS_PER_ROW).cast("long"))
    slots = (plan.withColumn("from", F.explode(steps)).repartition("length", "first_rank", "from")
             .withColumn("k", F.explode(F.sequence("from", F.least(F.col("from") + SLOTS_PER_ROW, F.col("count")) - 1)))
             .select("length", (F.col("first_rank") + F.col("k")).alias("rank"),
                     (F.col("first_sequence") + F.col("k")).alias("sequence_id"), F.col("offset").cast("long")))
    ranked = row_number(pieces.select("piece_key", "length"), [F.col("piece_key").asc()], "rank", ["length"])
    seats = ranked.join(slots, ["length", "rank"]).select("piece_key", "sequence_id", "offset")
    return pieces.join(seats, "piece_key")


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                 text_col: str = "text", kept_words: int = MAX_KEPT, special_as_text: bool = False) -> DataFrame:
    """(doc, piece, start, length, ids): whole texts as token ids with ``end_id`` after each document.

    Only a document of more than ``capacity`` tokens is cut, from its end: all its pieces are full but
    perhaps the first. ``ids`` are little-endian unsigned 32-bit ids. A null text is an empty one.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition.value, kept_words, special_as_text).encode
        for batch in (b.iloc[at:at + DOCUMENTS_AT_ONCE] for b in batches for at in range(0, len(b), DOCUMENTS_AT_ONCE)):
            rows = []
            for doc, tokens in zip(batch["doc"], encode(batch["text"])):
                tokens += end
                size = len(tokens) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)] if size > capacity else [0, size]
                rows += [(doc, n, a, b - a, tokens[4 * a:4 * b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids"])

    id_type = documents.schema[id_col].dataType.simpleString()
    return (documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
            .mapInPandas(cut, f"doc {id_type}, piece int, start long, length int, ids binary"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                   text_col: str = "text", content: Column | None = None, kept_words: int = MAX_KEPT,
                   special_as_text: bool = False) -> DataFrame:
    """One row per piece: id, piece, start, length, content, sequence_id and offset.

    ``content`` is what to keep of each piece, an expression over ``ids``; by default the ids themselves.
    Repeated rows are packed each. ``kept_words`` is how many words a task remembers the ids of; ``special_as_text`` is as in ``Encoder``.
    """
    content = F.col("ids") if content is None else content
    pieces = materialize(token_pieces(documents, tokenizer, end_id, capacity, id_col, text_col, kept_words, special_as_text)
                         .select("doc", "piece", "start", "length", content.alias("content"),
                                 F.monotonically_increasing_id().alias("piece_key")))
    return pack(pieces, capacity).drop("piece_key").withColumnRenamed("doc", id_col)
