"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.stats import short_key

# Rows of a key table that may be shipped to every executor (about 100 bytes each).
MAX_BROADCAST_ROWS = 2_000_000
# Tasks that share the rows of one key in a shuffle join.
HOT_PARTS = 16


def broadcast_if_small(df: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``n_rows`` (counted by the caller) is within the bound.

    Beyond it the join stays a shuffle join.
    """
    return F.broadcast(df) if n_rows <= max_rows else df


def join_keys(rows: DataFrame, keys: DataFrame, on: str, n_keys: int,
              max_rows: int = MAX_BROADCAST_ROWS, parts: int = HOT_PARTS) -> DataFrame:
    """Inner join of many ``rows``, of which one key may hold a large share, with ``n_keys`` keys.

    Few keys are broadcast. Otherwise the rows of every key are dealt over ``parts`` tasks by their
    own hash, and each key is repeated for all of them; aggregates over the result then combine
    within those tasks before they shuffle on the key.
    """
    if n_keys <= max_rows:
        return rows.join(F.broadcast(keys), on)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    repeated = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [on, "_part"]).drop("_part")


def short_ids(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``legs`` with short keys as acct and counterparty, and the table (acct, name) of what the keys of acct stand for.

    Steps that shuffle all legs several times then move little more than moments and amounts.
    """
    key = short_key(F.col("acct"))
    return (legs.withColumns({"acct": key, "counterparty": short_key(F.col("counterparty"))}),
            legs.select(key.alias("acct"), F.col("acct").alias("name")).distinct())
