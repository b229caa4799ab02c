"""Exact quantiles and distributed ranking against NumPy and pandas brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerlens.operators.ranking import prefix_sums, row_number


def test_worked_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (-1000.0,)], "x double")
    got = exact_quantiles(df.select(F.abs("x").alias("a")), ["a"], [0.995])
    assert got["a"][0] == 4
    assert abs(got["a"][1][0] - 985.045) < 1e-9


def test_matches_numpy_with_ties_nulls_and_narrowing(spark):
    rng = np.random.default_rng(7)
    heavy = np.round(rng.lognormal(3, 2, 5000), 1)
    ties = rng.integers(0, 5, 5000).astype(float)
    rows = [(float(a), float(b) if i % 7 else None) for i, (a, b) in enumerate(zip(heavy, ties))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    qs = [0.005, 0.03, 0.5, 0.995]
    # A tiny bracket limit forces the approximate bracket, the exact check and the histogram narrowing.
    for limit in (10, 200_000):
        got = exact_quantiles(df, ["a", "b"], qs, max_bracket_rows=limit)
        b_vals = np.array([r[1] for r in rows if r[1] is not None])
        for q, v in zip(qs, got["a"][1]):
            assert abs(v - np.quantile(heavy, q)) < 1e-9 * max(1, abs(v))
        for q, v in zip(qs, got["b"][1]):
            assert abs(v - np.quantile(b_vals, q)) < 1e-12
        assert got["b"][0] == len(b_vals)


def test_all_null_column_is_left_out(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5])
    assert "a" not in got and got["b"][1] == [1.5]


def test_approx_within_rank_error(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=20000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    row = approx_quantiles(df, ["v"], [0.995], 10_000).first()
    s = np.sort(vals)
    below = np.searchsorted(s, row["q_0"], side="left") / len(s)
    upto = np.searchsorted(s, row["q_0"], side="right") / len(s)
    assert below <= 0.996 and upto >= 0.994


def test_row_number_in_groups_matches_pandas(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 3000), "s": rng.integers(0, 50, 3000),
                        "k": [f"id{i:05d}" for i in range(3000)]})
    df = spark.createDataFrame(pdf).repartition(7)
    got = row_number(df, [F.col("s").desc(), F.col("k").asc()], "rn", ["g"]).toPandas()
    exp = pdf.sort_values(["g", "s", "k"], ascending=[True, False, True])
    exp["rn"] = exp.groupby("g").cumcount() + 1
    merged = got.merge(exp, on="k", suffixes=("", "_e"))
    assert len(merged) == 3000 and (merged["rn"] == merged["rn_e"]).all()


def test_prefix_sums_without_groups(spark):
    pdf = pd.DataFrame({"o": range(1000), "v": [i % 13 for i in range(1000)]})
    df = spark.createDataFrame(pdf).repartition(6)
    got = prefix_sums(df, [F.col("o").asc()], {"v": F.col("v")}).toPandas().sort_values("o")
    exp = pdf["v"].cumsum() - pdf["v"]
    assert (got["v_before"].to_numpy() == exp.to_numpy()).all()


def test_quantile_between_two_heavily_tied_values(spark):
    df = spark.createDataFrame([(float(i >= 50),) for i in range(100)], "x double")
    for limit in (10, 1000):
        assert exact_quantiles(df, ["x"], [0.5, 0.1], max_bracket_rows=limit)["x"] == (100, [0.5, 0.0])


def test_rows_move_once_after_they_are_ranged(spark):
    ranked = row_number(spark.range(100).selectExpr("id", "id % 7 AS g"), [F.col("id").asc()], "n", ["g"])
    plan = ranked._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert {r["n"] for r in ranked.where("g = 3").collect()} == set(range(1, 15))
