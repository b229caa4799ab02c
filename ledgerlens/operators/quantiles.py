"""Exact and approximate quantiles that scale past what one task can hold.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one buffer, which a ledger-wide quantile cannot afford. ``exact_quantiles``
instead brackets each order statistic with ``percentile_approx``, verifies the
bracket with exact counts, narrows it with equal-width histograms while it
holds too many rows, and finally ranks only the rows inside the bracket. Every
step is a distributed aggregate whose result is bounded by the number of
columns and quantiles, so only scalars reach the driver.

Quantiles are linearly interpolated between sorted values at position
q * (n - 1), as NumPy's default does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import column

# Rows allowed inside a verified bracket before it is ranked in one task.
MAX_BRACKET_ROWS = 200_000
HISTOGRAM_BUCKETS = 1024
APPROX_ACCURACY = 10_000


def long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Stack ``cols`` into (feature, value) rows, dropping null values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), column(c).cast("double").alias("value"))
                      for c in cols])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))


def approx_quantiles(df: DataFrame, cols: list[str], qs: list[float],
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """(feature, n, q_0, q_1, ...) with ``percentile_approx`` values.

    The rank error of each value is at most n / accuracy.
    """
    long = long_values(df, cols)
    agg = long.groupBy("feature").agg(
        F.count("*").alias("n"),
        F.percentile_approx("value", list(qs), accuracy).alias("qv"),
    )
    return agg.select("feature", "n", *[F.col("qv")[i].alias(f"q_{i}") for i in range(len(qs))])


def exact_quantiles(df: DataFrame, cols: list[str], qs: list[float],
                    max_bracket_rows: int = MAX_BRACKET_ROWS) -> dict[str, tuple[int, list]]:
    """Exact interpolated quantiles of each column: {col: (n, [value per q])}.

    Columns without a non-null value are left out.
    """
    spark = df.sparkSession
    long = long_values(df, cols)
    eps = 2.0 / APPROX_ACCURACY
    probes = []
    for q in qs:
        probes += [max(0.0, q - eps), min(1.0, q + eps)]
    first = long.groupBy("feature").agg(
        F.count("*").alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile_approx("value", probes, APPROX_ACCURACY).alias("probe"),
    ).collect()

    # A quantile lies between two neighbouring order statistics. Each has its own state, with its rank
    # and current bracket, so that many equal values on either side can't keep a bracket wide.
    states = {}
    for row in first:
        n = row["n"]
        for i, q in enumerate(qs):
            h = q * (n - 1)
            for side, rank in enumerate((math.floor(h), math.ceil(h))):
                states[(row["feature"], 2 * i + side)] = {
                    "n": n, "h": h, "rank": rank,
                    "a": row["probe"][2 * i], "b": row["probe"][2 * i + 1],
                    "vmin": row["vmin"], "vmax": row["vmax"],
                    "below": None, "inside": None,
                }

    def bracket_df(keys):
        rows = [(f, i, float(states[(f, i)]["a"]), float(states[(f, i)]["b"])) for f, i in keys]
        return F.broadcast(spark.createDataFrame(rows, "feature string, qi int, a double, b double"))

    # A column small enough to rank whole needs no bracket: take its full range.
    for st in states.values():
        if st["n"] <= max_bracket_rows:
            st["a"], st["b"], st["below"], st["inside"] = st["vmin"], st["vmax"], 0, st["n"]

    # Verify brackets with exact counts; widen a side to the column's extreme when it misses.
    pending = [k for k, st in states.items() if st["below"] is None]
    for _ in range(3):
        if not pending:
            break
        counts = (
            long.join(bracket_df(pending), "feature")
            .groupBy("feature", "qi")
            .agg(F.count_if(F.col("value") < F.col("a")).alias("below"),
                 F.count_if(F.col("value") <= F.col("b")).alias("upto"))
            .collect()
        )
        got = {(r["feature"], r["qi"]): r for r in counts}
        still = []
        for key in pending:
            st = states[key]
            r = got.get(key)
            below = r["below"] if r else 0
            upto = r["upto"] if r else 0
            ok = True
            if below > st["rank"]:
                st["a"], ok = st["vmin"], False
            if upto <= st["rank"]:
                st["b"], ok = st["vmax"], False
            if ok:
                st["below"], st["inside"] = below, upto - below
            else:
                still.append(key)
        pending = still

    # Narrow brackets that still hold too many rows with equal-width histograms.
    wide = [k for k, st in states.items() if st["inside"] > max_bracket_rows and st["a"] < st["b"]]
    while wide:
        bdf = bracket_df(wide)
        width = (F.col("b") - F.col("a")) / HISTOGRAM_BUCKETS
        bucket = F.least(F.floor((F.col("value") - F.col("a")) / width), F.lit(HISTOGRAM_BUCKETS - 1))
        hist = (
            long.join(bdf, "feature")
            .where((F.col("value") >= F.col("a")) & (F.col("value") <= F.col("b")))
            .groupBy("feature", "qi", bucket.alias("bucket"))
            .agg(F.count("*").alias("cnt"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        per_key: dict = {}
        for r in hist:
            per_key.setdefault((r["feature"], r["qi"]), []).append(r)
        for key in wide:
            st = states[key]
            seen = st["below"]
            new_a = new_b = None
            new_below = None
            for r in sorted(per_key.get(key, []), key=lambda r: r["bucket"]):
                if new_a is None and seen + r["cnt"] > st["rank"]:
                    new_a, new_below = r["lo"], seen
                if new_a is not None and seen + r["cnt"] > st["rank"]:
                    new_b = r["hi"]
                    seen += r["cnt"]
                    break
                seen += r["cnt"]
            st["a"], st["b"], st["below"], st["inside"] = new_a, new_b, new_below, seen - new_below
        wide = [k for k in wide if states[k]["inside"] > max_bracket_rows and states[k]["a"] < states[k]["b"]]

    # A bracket of one value is the answer, however often the value occurs. Rows of the others are
    # ranked; states that ended with the same bracket share one ranking.
    found = {k: st["a"] for k, st in states.items() if st["a"] == st["b"]}
    open_keys = [k for k in states if k not in found]
    brackets = {(f, states[(f, i)]["a"], states[(f, i)]["b"]): i for f, i in open_keys}
    if brackets:
        w = Window.partitionBy("feature", "qi").orderBy("value")
        inside = (
            long.join(bracket_df([(f, i) for (f, _, _), i in brackets.items()]), "feature")
            .where((F.col("value") >= F.col("a")) & (F.col("value") <= F.col("b")))
            .select("feature", "qi", "value", F.row_number().over(w).alias("rn"))
        )
        place = {}
        for f, i in open_keys:
            st = states[(f, i)]
            place[(f, i)] = (f, brackets[(f, st["a"], st["b"])], st["rank"] - st["below"] + 1)
        wanted = F.broadcast(spark.createDataFrame(sorted(set(place.values())), "feature string, qi int, rn int"))
        values = {(r["feature"], r["qi"], r["rn"]): r["value"]
                  for r in inside.join(wanted, ["feature", "qi", "rn"]).collect()}
        found.update({k: values[at] for k, at in place.items()})
    result: dict[str, tuple[int, list]] = {}
    for f, i in states:
        if i % 2 == 0:
            st, v0, v1 = states[(f, i)], found[(f, i)], found[(f, i + 1)]
            result.setdefault(f, (st["n"], [None] * len(qs)))[1][i // 2] = v0 + (st["h"] - st["rank"]) * (v1 - v0)
    return result
