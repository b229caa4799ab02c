"""Windowed behavioural features per key.

Two aggregates over the window legs build every feature:

* an algebraic one per key (counts, sums, moments, maxima, one ``count_if``
  per channel and currency bucket), which Spark combines map-side;
* one over (key, dimension, value) for counterparties, time bins and days,
  followed by how many values share each count, so even a hub account with
  millions of counterparties is a few rows before the shuffle on the key.

The channel and currency profiles are arithmetic on the category counts and
need no pass of their own. Keys with no window leg get zeros everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import CURRENCY_BUCKETS, DEFAULT, Params
from ledgerlens.functions.stats import column, safe_ratio, short_key

KEY = ["key_set", "acct"]

ACTIVITY_COLUMNS = [
    "tx_cnt", "in_cnt", "out_cnt", "amt_in_sum", "amt_out_sum", "amt_abs_mean",
    "amt_abs_std", "amt_max", "active_days", "uniq_ctp", "self_ratio", "ourbank_ratio",
    "night_ratio", "peak_ratio", "net_flow", "in_out_ratio",
]
COUNT_COLUMNS = {"tx_cnt", "in_cnt", "out_cnt", "active_days", "uniq_ctp", "bin5_cnt"}
COUNTERPARTY_COLUMNS = ["ctp_entropy", "ctp_herfindahl"]
TIME_BIN_COLUMNS = ["bin5_cnt", "bin5_top1_ratio", "bin5_entropy"]
BUCKET_COLUMNS = ["channel_type_entropy", "channel_type_top1",
                  "currency_bucket_entropy", "currency_bucket_top1"]


def channel_columns(channels: list[str]) -> tuple[list[str], list[str]]:
    """Count and share columns of the sorted channel codes.

    Column names don't tell upper from lower case, so of codes that differ only in case all but the
    first get a number: ``chan_WEB`` and ``chan_web_2``.
    """
    seen: dict[str, int] = {}
    counts = []
    for v in channels:
        nth = seen[v.lower()] = seen.get(v.lower(), 0) + 1
        counts.append(f"chan_{v}" if nth == 1 else f"chan_{v}_{nth}")
    return counts, [f"chan_pct_{c}" for c in counts]


def currency_columns() -> tuple[list[str], list[str]]:
    counts = [f"ccy_{b}" for b in CURRENCY_BUCKETS]
    return counts, [f"ccy_pct_{c}" for c in counts]


def category_mix_columns(channels: list[str]) -> list[str]:
    cc, cp = channel_columns(channels)
    yc, yp = currency_columns()
    return cc + cp + yc + yp


def feature_columns(channels: list[str]) -> list[str]:
    """All features in output order."""
    return (ACTIVITY_COLUMNS + category_mix_columns(channels) + COUNTERPARTY_COLUMNS
            + TIME_BIN_COLUMNS + BUCKET_COLUMNS)


def count_columns(channels: list[str]) -> set[str]:
    cc, _ = channel_columns(channels)
    yc, _ = currency_columns()
    return COUNT_COLUMNS | set(cc) | set(yc)


def _entropy(counts: list[Column], total: Column, eps: float) -> Column:
    terms = [F.when(c > 0, (c / total) * F.log(c / total + F.lit(eps))).otherwise(0.0) for c in counts]
    s = terms[0]
    for t in terms[1:]:
        s = s + t
    return F.when(total > 0, -s).otherwise(0.0)


def _top_share(counts: list[Column], total: Column) -> Column:
    top = F.greatest(*counts) if len(counts) > 1 else counts[0]
    return F.when(total > 0, top / total).otherwise(0.0)


def algebraic_block(wlegs: DataFrame, channels: list[str]) -> DataFrame:
    """Per key: counts, sums, moments and category counts of the window legs."""
    amt_abs = F.abs("txn_amt")
    cc, _ = channel_columns(channels)
    yc, _ = currency_columns()
    return wlegs.groupBy(*KEY).agg(
        F.count("*").alias("tx_cnt"),
        F.count_if(F.col("amt_in") > 0).alias("in_cnt"),
        F.count_if(F.col("amt_out") > 0).alias("out_cnt"),
        F.sum("amt_in").alias("amt_in_sum"),
        F.sum("amt_out").alias("amt_out_sum"),
        F.avg(amt_abs).alias("amt_abs_mean"),
        F.stddev_pop(amt_abs).alias("amt_abs_std"),
        F.max("txn_amt").alias("amt_max"),
        F.avg((F.col("is_self_txn_num") == 1).cast("double")).alias("self_ratio"),
        F.avg(F.col("is_our_bank").cast("double")).alias("ourbank_ratio"),
        F.avg(F.col("is_night").cast("double")).alias("night_ratio"),
        F.avg(F.col("is_peak").cast("double")).alias("peak_ratio"),
        F.count("counterparty").alias("n_ctp_legs"),
        F.count("min5_bin").alias("n_bin_legs"),
        *[F.count_if(F.col("channel_type") == v).alias(c) for v, c in zip(channels, cc)],
        *[F.count_if(F.col("currency_bucket") == b).alias(c) for b, c in zip(CURRENCY_BUCKETS, yc)],
    )


def distribution_block(wlegs: DataFrame, totals: DataFrame, eps: float) -> DataFrame:
    """Per key: distinct counterparties, days and bins, and the two smoothed profiles.

    Short keys stand for the ids while legs are counted by value.
    """
    by_value = ["key_set", "_key"]
    dims = F.array(
        F.struct(F.lit("ctp").alias("dim"), short_key(F.col("counterparty")).alias("value")),
        F.struct(F.lit("bin").alias("dim"), F.col("min5_bin").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("day").alias("dim"), F.col("txn_day").cast("string").cast("binary").alias("value")),
    )
    pairs = (wlegs.select("key_set", short_key(F.col("acct")).alias("_key"), F.inline(dims)).where(F.col("value").isNotNull())
             .groupBy(*by_value, "dim", "value").agg(F.count("*").alias("c")))
    shared = pairs.groupBy(*by_value, "dim", "c").agg(F.count("*").alias("n"))
    with_totals = shared.join(totals.select(*KEY, short_key(F.col("acct")).alias("_key"), "n_ctp_legs", "n_bin_legs"), by_value)
    dim = F.col("dim")
    total = F.when(dim == "ctp", F.col("n_ctp_legs")).otherwise(F.col("n_bin_legs"))
    p = F.col("c") / total
    term = F.col("n") * p * F.log(p + F.lit(eps))
    return with_totals.groupBy(*KEY).agg(
        F.sum(F.when(dim == "ctp", F.col("n"))).alias("uniq_ctp"),
        F.sum(F.when(dim == "day", F.col("n"))).alias("active_days"),
        F.sum(F.when(dim == "bin", F.col("n"))).alias("bin5_cnt"),
        (-F.sum(F.when(dim == "ctp", term))).alias("ctp_entropy"),
        F.sum(F.when(dim == "ctp", F.col("n") * p * p)).alias("ctp_herfindahl"),
        F.max(F.when(dim == "bin", p)).alias("bin5_top1_ratio"),
        (-F.sum(F.when(dim == "bin", term))).alias("bin5_entropy"),
    )


def window_features(wlegs: DataFrame, keys: DataFrame, channels: list[str],
                    params: Params = DEFAULT, stage=None) -> DataFrame:
    """Every feature for every key of ``keys`` (key_set, acct, ...), zeros for empty windows.

    Counts come out as bigint and the rest as double; ``as_doubles`` casts all.
    ``stage(name, df)``, when given, materialises the per-key algebraic block so
    the distribution block reads its totals instead of joining the legs again.
    """
    eps = params.entropy_eps
    alg = algebraic_block(wlegs, channels)
    if stage is not None:
        alg = stage("window_algebraic", alg)
    dist = distribution_block(wlegs, alg, eps)
    cc, cp = channel_columns(channels)
    yc, yp = currency_columns()
    joined = keys.join(alg, KEY, "left").join(dist, KEY, "left")

    def z(name):
        return F.coalesce(column(name), F.lit(0))

    tx = z("tx_cnt")
    amt_in, amt_out = z("amt_in_sum").cast("double"), z("amt_out_sum").cast("double")
    out: dict[str, Column] = {
        "tx_cnt": tx.cast("long"),
        "in_cnt": z("in_cnt").cast("long"),
        "out_cnt": z("out_cnt").cast("long"),
        "amt_in_sum": amt_in,
        "amt_out_sum": amt_out,
        "amt_abs_mean": z("amt_abs_mean").cast("double"),
        "amt_abs_std": z("amt_abs_std").cast("double"),
        "amt_max": z("amt_max").cast("double"),
        "active_days": z("active_days").cast("long"),
        "uniq_ctp": z("uniq_ctp").cast("long"),
        "self_ratio": z("self_ratio").cast("double"),
        "ourbank_ratio": z("ourbank_ratio").cast("double"),
        "night_ratio": z("night_ratio").cast("double"),
        "peak_ratio": z("peak_ratio").cast("double"),
        "net_flow": amt_in - amt_out,
        "in_out_ratio": safe_ratio(z("in_cnt"), z("out_cnt")),
    }
    for names, shares in ((cc, cp), (yc, yp)):
        for n, s in zip(names, shares):
            out[n] = z(n).cast("long")
            out[s] = safe_ratio(z(n), tx)
    out["ctp_entropy"] = z("ctp_entropy").cast("double") + F.lit(0.0)
    out["ctp_herfindahl"] = z("ctp_herfindahl").cast("double")
    out["bin5_cnt"] = z("bin5_cnt").cast("long")
    out["bin5_top1_ratio"] = z("bin5_top1_ratio").cast("double")
    out["bin5_entropy"] = z("bin5_entropy").cast("double") + F.lit(0.0)
    chan_counts = [z(c) for c in cc]
    ccy_counts = [z(c) for c in yc]
    out["channel_type_entropy"] = _entropy(chan_counts, tx, eps)
    out["channel_type_top1"] = _top_share(chan_counts, tx)
    out["currency_bucket_entropy"] = _entropy(ccy_counts, tx, eps)
    out["currency_bucket_top1"] = _top_share(ccy_counts, tx)
    key_cols = [c for c in keys.columns]
    return joined.select(*key_cols, *[out[c].alias(c) for c in feature_columns(channels)])


def as_doubles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast the feature columns to double, leaving the others."""
    return df.select(*[column(c).cast("double").alias(c) if c in columns else column(c)
                       for c in df.columns])
