"""Benchmark decontamination by winnowing.

Texts become words; every run of K words is hashed, and of each WINDOW
consecutive hashes only the smallest is kept as a fingerprint. Two texts that
share K + WINDOW - 1 = 10 consecutive words share a whole window and so keep the
same hash: no shared span of that length can be missed. Fingerprints of
documents and benchmark items are joined, and every match is extended along its
diagonal by comparing the words themselves, so hash collisions never count.

A benchmark item of fewer than ten words is one window of its own length. For the
lengths that occur among such items, documents give the hash of every run of that
many words, which is winnowing with a window of one.

All of it is DataFrame expressions. Documents are scanned twice: once for
fingerprints, of which only those that meet an item leave the scan, and once to
extend hits in the few documents that have any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SPAN = 10
K = 5
WINDOW = SPAN - K + 1
# Greatest size of word lists sent to every task, in bytes; larger ones are joined by shuffle.
MAX_BROADCAST_BYTES = 128_000_000
# A fingerprint is a hash above a word position of this many bits.
POSITION_BITS = 28


def words(text: Column) -> Column:
    """Runs of ASCII digits, letters (A-Z lower-cased) and all non-ASCII characters."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(f"({WORD})"), 1)


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, computed once: a lambda variable isn't evaluated again."""
    return F.transform(F.array(value), body)[0]


def fingerprints(word_list: Column, k: int, window: int) -> Column:
    """Distinct winnowed fingerprints: hash bits above the position (from 0) of the first word."""

    def hashed(codes: Column) -> Column:
        runs = F.transform(codes, lambda _, i: F.xxhash64(*[F.get(codes, i + j) for j in range(k)]))
        placed = F.transform(runs, lambda h, i: F.shiftleft(F.shiftright(h, POSITION_BITS), POSITION_BITS)
                             .bitwiseOR(i.cast("long")))
        # Runs that would pass the end of the text are left out.
        whole = F.slice(placed, F.lit(1), F.greatest(F.size(codes) - (k - 1), F.lit(0)))
        if window == 1:
            return whole

        def smallest(p: Column) -> Column:
            least = F.transform(p, lambda _, i: F.least(*[F.get(p, i + j) for j in range(window)]))
            return F.array_distinct(F.slice(least, F.lit(1), F.greatest(F.size(p) - (window - 1), F.lit(0))))

        return _let(whole, smallest)

    return _let(F.transform(word_list, lambda w: F.xxhash64(w)), hashed)


def _seeds(texts: DataFrame, keys: list[str], lengths: list[int]) -> DataFrame:
    """(keys, span, hash, position) for the ten-word span and each shorter length."""
    kinds = [(SPAN, K, WINDOW)] + [(n, n, 1) for n in lengths]

    def of_all_kinds(w: Column) -> Column:
        return F.flatten(F.array(*[
            F.transform(fingerprints(w, k, window), lambda f: F.struct(F.lit(span).alias("span"), f.alias("code")))
            for span, k, window in kinds]))

    return (texts.select(*keys, F.explode(_let(F.col("words"), of_all_kinds)).alias("seed"))
            .select(*keys, "seed.span", F.shiftright("seed.code", POSITION_BITS).alias("hash"),
                    F.col("seed.code").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int").alias("position")))


def _total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.coalesce(F.sum(F.col("bytes") + 64), F.lit(0))).first()[0]


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document: id, n_words, n_hit, items and spans.

    ``items`` holds the sorted distinct ids, as strings, of items of which a window occurs in the
    document; ``spans`` the occurrences (start word from 0, length) and ``n_hit`` the number of words
    inside any of them. A null or empty text has no words. Items without words never occur; an item
    whose id is null marks words but is not listed. Documents with the same id are each judged on
    their own text. An empty benchmark leaves every document clean.
    """
    items = materialize(
        benchmark.select(F.col(item_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("words"))
        .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("item", F.monotonically_increasing_id())
        # About what a row takes in memory: each text in a list has 8 bytes of its own and is padded.
        .withColumn("bytes", sum(F.octet_length(F.array_join(c, "")) + 16 * F.size(c) for c in ("words", "item_ids"))))
    own_span = F.least(F.size("words"), F.lit(SPAN))
    short = [r[0] for r in items.select(own_span).filter(F.size("words") < SPAN).distinct().collect()]

    item_seeds = materialize(
        _seeds(items.withColumn("own_span", own_span), ["item", "own_span"], short)
        .filter("span = own_span").select("item", "span", "hash", F.col("position").alias("at")))
    texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
    # A pair of document and item may meet at several fingerprints of one diagonal.
    met = (_seeds(texts.select("doc", words(F.col("doc_text")).alias("words")), ["doc"], short)
           .join(broadcast_if_small(item_seeds, item_seeds.count()), ["span", "hash"])
           .groupBy("doc", "item").agg(F.collect_set(F.col("position") - F.col("at")).alias("diagonals")))
    met = materialize(
        met.join(broadcast_if_small(items, _total_bytes(items), MAX_BROADCAST_BYTES), "item").groupBy("doc")
        .agg(F.collect_list(F.struct("item_ids", "words", "diagonals")).alias("met"),
             F.sum(F.col("bytes") + 4 * F.size("diagonals")).alias("bytes")))

    def occurrences(own: Column, other: Column) -> Column:
        """Starts in ``own`` of windows of the item ``other`` that lie on one of its diagonals."""
        size = F.least(F.size(other["words"]), F.lit(SPAN))
        last = F.size(other["words"]) - size

        def on_diagonal(d: Column) -> Column:
            first, final = F.greatest(-d, F.lit(0)), F.least(last, F.size(own) - size - d)
            starts = F.when(first <= final, F.sequence(first, final)).otherwise(F.array().cast("array<int>"))
            same = F.filter(starts, lambda j: F.slice(own, d + j + 1, size) == F.slice(other["words"], j + 1, size))
            return F.transform(same, lambda j: F.struct((d + j).alias("start"), size.alias("length")))

        return F.flatten(F.transform(other["diagonals"], on_diagonal))

    def extended(own: Column) -> Column:
        return F.filter(F.transform(F.col("met"), lambda m: F.struct(
            m["item_ids"].alias("item_ids"), occurrences(own, m).alias("spans"))), lambda m: F.size(m["spans"]) > 0)

    doc_words = F.coalesce(F.regexp_count("doc_text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long")
    size, met = _total_bytes(met), met.select(F.col("doc").alias("met_doc"), "met")
    found = (texts.join(broadcast_if_small(met, size, MAX_BROADCAST_BYTES), F.col("doc").eqNullSafe(F.col("met_doc")), "left")
             .select("doc", doc_words.alias("n_words"),
                     F.when(F.col("met").isNotNull(), _let(words(F.col("doc_text")), extended)).alias("hits")))
    spans = F.array_distinct(F.flatten(F.col("hits.spans")))
    covered = F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    none = F.array().cast("array<string>")
    return (found.select(F.col("doc").alias(id_col), "n_words",
                         F.coalesce(F.array_sort(F.array_distinct(F.flatten("hits.item_ids"))), none).alias("items"),
                         F.coalesce(spans, F.array().cast("array<struct<start:int,length:int>>")).alias("spans"))
            .select(id_col, "n_words", F.size(covered).cast("long").alias("n_hit"), "items", "spans"))
