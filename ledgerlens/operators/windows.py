"""Point-in-time look-back windows of key sets.

A key set (training keys, or the accounts to score) is joined to the legs on
the account, keeping legs with 1 <= anchor day - leg day <= width. The width is
chosen for the whole set: the configured days if any key of the set has a leg
that close, else the fallback width, else all earlier history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, Params
from ledgerlens.operators.joins import MAX_BROADCAST_ROWS, join_keys

TRAIN, PREDICT = "train", "predict"


def tag_keys(keys: DataFrame, key_set: str) -> DataFrame:
    """Keys of one set as (key_set, acct, event_day, label)."""
    label = F.col("label").cast("int") if "label" in keys.columns else F.lit(None).cast("int")
    return keys.select(F.lit(key_set).alias("key_set"), "acct",
                       F.col("event_day").cast("int").alias("event_day"), label.alias("label"))


def window_widths(day_counts: DataFrame, tagged_keys: DataFrame, n_keys: int,
                  params: Params = DEFAULT) -> DataFrame:
    """Per key set: the chosen width (null is all history) and the legs it keeps.

    ``day_counts`` holds acct, txn_day and n_legs, with any number of rows an account and day: single legs
    will do, as only a few sums a key set leave the tasks that read them.
    """
    w, fb = params.window_days, params.fallback_days
    keys = tagged_keys.select("key_set", "acct", "event_day")
    pairs = (join_keys(day_counts, keys, "acct", n_keys)
             .withColumn("delta", F.col("event_day") - F.col("txn_day"))
             .where(F.col("delta") >= 1))
    per_set = pairs.groupBy("key_set").agg(
        F.min("delta").alias("min_delta"),
        F.sum(F.when(F.col("delta") <= w, F.col("n_legs"))).alias("n_w"),
        F.sum(F.when(F.col("delta") <= fb, F.col("n_legs"))).alias("n_fb"),
        F.sum("n_legs").alias("n_all"),
    )
    sets = tagged_keys.select("key_set").distinct()
    width = (F.when(F.col("min_delta") <= w, F.lit(w))
             .when(F.col("min_delta") <= fb, F.lit(fb)))
    kept = (F.when(F.col("min_delta") <= w, F.col("n_w"))
            .when(F.col("min_delta") <= fb, F.col("n_fb"))
            .otherwise(F.col("n_all")))
    return sets.join(per_set, "key_set", "left").select(
        "key_set", width.cast("int").alias("width"),
        F.coalesce(kept, F.lit(0)).cast("long").alias("window_legs"))


def window_legs(legs: DataFrame, tagged_keys: DataFrame, widths: dict[str, int | None],
                n_keys: int, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every (key, leg) pair inside the key's window, with ``delta_days``."""
    width_col = None
    for key_set, width in widths.items():
        value = F.lit(width if width is not None else 2_147_483_647)
        test = F.col("key_set") == key_set
        width_col = F.when(test, value) if width_col is None else width_col.when(test, value)
    keys = tagged_keys.withColumn("_width", width_col)
    joined = join_keys(legs, keys, "acct", n_keys, max_broadcast_rows)
    delta = F.col("event_day") - F.col("txn_day")
    return (joined.where((delta >= 1) & (delta <= F.col("_width")))
            .withColumn("delta_days", delta.cast("int")).drop("_width"))


def widths_as_dict(widths: DataFrame) -> dict[str, int | None]:
    """Collect the per-set widths (one row per key set)."""
    return {r["key_set"]: r["width"] for r in widths.collect()}
