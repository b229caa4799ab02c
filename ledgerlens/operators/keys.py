"""Training and prediction keys: who is scored, labeled, and anchored when.

A key is an account with an anchor day; its features only see legs strictly
before the anchor. Positives are alerted accounts anchored at their alert;
unlabeled keys are the most active other ledger accounts, anchored the day
after their last transfer; accounts to score are anchored the same way, or
after the ledger ends when the ledger does not know them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, Params
from ledgerlens.functions.stats import short_key
from ledgerlens.operators.ranking import row_number

# Hard negatives wanted at or below this count are taken with a top-k plan, whose final merge
# holds up to this many rows per input partition in one task; larger cuts use the distributed ranking.
TOP_K_LIMIT = 10_000

HARD_NEGATIVE_ORDER = ["tx_cnt", "uniq_ctp", "bin5_entropy", "amt_abs_std"]


def last_activity_day(legs: DataFrame) -> DataFrame:
    """Latest leg day of every account, payer or payee side."""
    return legs.groupBy("acct").agg(F.max("txn_day").alias("last_txn_day"))


def ledger_last_day(legs: DataFrame) -> DataFrame:
    """One row: the ledger's last leg day and how many distinct days it has."""
    return legs.agg(
        F.max("txn_day").alias("last_txn_day"),
        F.count_distinct("txn_day").alias("n_days"),
    )


def bin_entropy_from_counts(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """-sum p ln p over the counts of each key, with no smoothing; 0 for an empty key.

    Written as ln N - sum(c ln c) / N so that one partial aggregate suffices.
    """
    agg = counts.groupBy(key).agg(
        F.sum(count_col).alias("_n"),
        F.sum(F.col(count_col) * F.log(F.col(count_col))).alias("_s"),
    )
    ent = F.greatest(F.lit(0.0), F.log(F.col("_n")) - F.col("_s") / F.col("_n"))
    return agg.select(key, F.when(F.col("_n") > 0, ent).otherwise(0.0).alias("bin5_entropy"))


def activity_table(legs: DataFrame) -> DataFrame:
    """All-history activity per account: legs, counterparties, amount spread, bin entropy.

    Distinct counterparties and bin counts come from (account, dimension, value)
    counts shuffled on all three keys, so a hub account's counterparties spread
    over many tasks before the per-account sums, which combine map-side. Short keys
    stand for the ids there, as these counts are nearly as many as the legs.
    """
    main = legs.groupBy("acct").agg(
        F.count("*").alias("tx_cnt"),
        F.coalesce(F.stddev_pop(F.abs("txn_amt")), F.lit(0.0)).alias("amt_abs_std"),
    )
    dims = F.array(
        F.struct(F.lit("ctp").alias("dim"), short_key(F.col("counterparty")).alias("value")),
        F.struct(F.lit("bin").alias("dim"), F.col("min5_bin").cast("string").cast("binary").alias("value")),
    )
    pairs = (legs.select(short_key(F.col("acct")).alias("_key"), F.inline(dims)).where(F.col("value").isNotNull())
             .groupBy("_key", "dim", "value").agg(F.count("*").alias("c")))
    is_bin = F.col("dim") == "bin"
    prof = pairs.groupBy("_key").agg(
        F.count_if(F.col("dim") == "ctp").alias("uniq_ctp"),
        F.sum(F.when(is_bin, F.col("c"))).alias("_n"),
        F.sum(F.when(is_bin, F.col("c") * F.log(F.col("c")))).alias("_s"),
    )
    ent = F.greatest(F.lit(0.0), F.log(F.col("_n")) - F.col("_s") / F.col("_n"))
    return (main.withColumn("_key", short_key(F.col("acct"))).join(prof, "_key", "left")
            .select("acct", "tx_cnt", F.coalesce("uniq_ctp", F.lit(0)).cast("long").alias("uniq_ctp"),
                    "amt_abs_std",
                    F.when(F.col("_n") > 0, ent).otherwise(F.lit(0.0)).alias("bin5_entropy")))


def positive_keys(alerts_clean: DataFrame) -> DataFrame:
    """One key per alerted account at its earliest alert day; label 1."""
    return alerts_clean.groupBy("acct").agg(F.min("event_day").cast("int").alias("event_day")).select(
        "acct", "event_day", F.lit(1).alias("label"), F.lit(0).alias("is_unlabeled"))


def unlabeled_pool(last_days: DataFrame, activity: DataFrame, positives: DataFrame) -> DataFrame:
    """Ledger accounts that are not positive keys, with activity and an anchor day."""
    pool = last_days.join(positives.select("acct"), "acct", "left_anti")
    return pool.join(activity, "acct", "left").select(
        "acct",
        (F.col("last_txn_day") + 1).cast("int").alias("event_day"),
        F.coalesce("tx_cnt", F.lit(0)).cast("long").alias("tx_cnt"),
        F.coalesce("uniq_ctp", F.lit(0)).cast("long").alias("uniq_ctp"),
        F.coalesce("bin5_entropy", F.lit(0.0)).alias("bin5_entropy"),
        F.coalesce("amt_abs_std", F.lit(0.0)).alias("amt_abs_std"),
    )


def negatives_needed(n_positive: int, ratio: float = DEFAULT.neg_pos_ratio) -> int:
    """int(max(1, ratio * positives))."""
    return int(max(1, ratio * n_positive))


def hard_negatives(pool: DataFrame, need: int, top_k_limit: int = TOP_K_LIMIT) -> DataFrame:
    """The ``need`` most active pool accounts, ranked 1..need.

    Order: legs, counterparties, rounded bin entropy, rounded amount spread, all
    descending, then the id ascending. Small cuts use a top-k plan; larger ones
    a distributed global ranking, so no single task sorts the pool.
    """
    order = [F.col("tx_cnt").desc(), F.col("uniq_ctp").desc(),
             F.bround("bin5_entropy", 9).desc(), F.bround("amt_abs_std", 9).desc(),
             F.col("acct").asc()]
    if need <= top_k_limit:
        top = pool.orderBy(*order).limit(need)
        ranked = top.withColumn("neg_rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = row_number(pool, order, "neg_rank").where(F.col("neg_rank") <= need)
    return ranked.select(
        "acct", "event_day", F.lit(0).alias("label"), F.lit(1).alias("is_unlabeled"),
        F.col("neg_rank").cast("int").alias("neg_rank"))


def training_keys(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Positives plus hard negatives; the two sets never share an account."""
    cols = ["acct", "event_day", "label", "is_unlabeled"]
    return positives.select(*cols).unionByName(negatives.select(*cols))


def prediction_anchors(predict_clean: DataFrame, last_days: DataFrame,
                       ledger_last: int | None) -> DataFrame:
    """Anchor of every account to score: the day after its last leg, else after the ledger."""
    default = F.lit(ledger_last).cast("int")
    return (predict_clean.select("acct").join(last_days, "acct", "left")
            .select("acct", F.col("last_txn_day").cast("int").alias("last_txn_day"),
                    (F.coalesce("last_txn_day", default) + 1).cast("int").alias("event_day")))


def build_training_keys(legs: DataFrame, alerts_clean: DataFrame,
                        params: Params = DEFAULT) -> dict[str, DataFrame]:
    """Positives, pool, hard negatives and the union, with the needed count."""
    positives = positive_keys(alerts_clean)
    n_pos = positives.count()
    last = last_activity_day(legs)
    pool = unlabeled_pool(last, activity_table(legs), positives)
    negatives = hard_negatives(pool, negatives_needed(n_pos, params.neg_pos_ratio))
    return {
        "positives": positives,
        "pool": pool,
        "negatives": negatives,
        "keys": training_keys(positives, negatives),
        "last_days": last,
    }
