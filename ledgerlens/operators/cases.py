"""Case files: whom flagged accounts dealt with lately."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import join_keys

CASE_DAYS = 60


def case_files(legs: DataFrame, flagged: DataFrame, last_days: DataFrame, alerted: DataFrame, days: int = CASE_DAYS) -> DataFrame:
    """One row per ``flagged`` account (acct, final_score) and counterparty of its last ``days`` days in the ledger.

    The period ends with the account's last transfer, that day included. Legs without a counterparty form one row, and
    an account's transfers to itself list it as its own counterparty. ``counterparty_alerted`` is 1 for accounts in
    ``alerted``. Accounts that the ledger doesn't know have no rows.
    """
    cases = flagged.join(last_days, "acct")
    recent = join_keys(legs, cases, "acct", cases.count()).where(F.col("txn_day") > F.col("last_txn_day") - days)
    known = alerted.select(F.col("acct").alias("counterparty")).distinct().withColumn("alerted", F.lit(1))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{c}_sum")
    return (recent.groupBy("acct", "final_score", "counterparty")
            .agg(F.count("*").alias("legs"), total("amt_in"), total("amt_out"), F.min("txn_day").alias("first_day"), F.max("txn_day").alias("last_day"))
            .join(known, "counterparty", "left")
            .select("acct", "final_score", "counterparty", "legs", "amt_in_sum", "amt_out_sum", "first_day", "last_day",
                    F.coalesce("alerted", F.lit(0)).alias("counterparty_alerted")))
