"""Bursts: runs of an account's transfers in quick succession.

An account's legs are numbered by run with two running totals over time: the latest
moment before each leg tells whether it starts a run, and the starts so far name the
run. Both are split over tasks, so that a busy account isn't sorted in one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.holding import MINUTES_A_DAY
from ledgerlens.operators.joins import short_ids
from ledgerlens.operators.ranking import prefix_sums

GAP_MINUTES = 60
FEWEST_LEGS = 3


def transfer_bursts(legs: DataFrame, gap: int = GAP_MINUTES, fewest: int = FEWEST_LEGS) -> DataFrame:
    """One row per longest run of at least ``fewest`` legs of an account, each at most ``gap`` minutes after the one before.

    ``legs`` have acct, counterparty, txn_date, min_of_day, amt_in and amt_out; those without a time of day are left out.
    ``start_min`` is the minute of the calendar day ``start_date``.
    """
    legs, names = short_ids(legs)
    at = (F.unix_date("txn_date").cast("long") * MINUTES_A_DAY + F.col("min_of_day")).alias("at")
    timed = legs.where(F.col("min_of_day").isNotNull()).select("acct", at, "counterparty", "amt_in", "amt_out")
    # The least of the negated moments is the latest one.
    timed = prefix_sums(timed, [F.col("at").asc()], {}, ["acct"], least={"back": -F.col("at")})
    starts = F.coalesce(F.col("at") + F.col("back_before") > gap, F.lit(True)).cast("long")
    timed = prefix_sums(timed.withColumn("starts", starts), [F.col("at").asc(), F.col("starts").desc()], {"starts": F.col("starts")}, ["acct"])
    runs = timed.groupBy("acct", (F.col("starts_before") + F.col("starts")).alias("run")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("legs"), F.countDistinct("counterparty").alias("counterparties"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum") for c in ("amt_in", "amt_out")])
    return runs.where(F.col("legs") >= fewest).join(names, "acct").select(
        F.col("name").alias("acct"), F.date_from_unix_date(F.floor(F.col("first") / MINUTES_A_DAY).cast("int")).alias("start_date"),
        F.pmod("first", F.lit(MINUTES_A_DAY)).cast("int").alias("start_min"), (F.col("last") - F.col("first")).cast("int").alias("length_min"),
        "legs", "counterparties", "amt_in_sum", "amt_out_sum")
