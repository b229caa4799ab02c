"""Scoring stage: AUC, calibration, flag count, blending and flags."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ledgerlens.config import Params
from ledgerlens.operators import scoring as SC


def _newton_platt(s, y):
    """Minimise sum log(1 + exp(a s + b)) - y (a s + b) + a^2 / 2 by Newton steps."""
    a = b = 0.0
    for _ in range(100):
        z = a * s + b
        p = 1 / (1 + np.exp(-z))
        g = np.array([np.sum((p - y) * s) + a, np.sum(p - y)])
        w = p * (1 - p)
        h = np.array([[np.sum(w * s * s) + 1, np.sum(w * s)], [np.sum(w * s), np.sum(w)]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-13:
            break
    return a, b


def test_platt_matches_newton_solve(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.uniform(size=400), 4)
    y = (rng.uniform(size=400) < s * 0.6).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"prob": s, "label": y}))
    a, b, n = SC.platt_fit(df)
    ea, eb = _newton_platt(s, y.astype(float))
    assert n == 400
    assert abs(a - ea) < 1e-5 and abs(b - eb) < 1e-5


def test_auc_matches_pairwise_count_with_ties(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"prob": np.round(rng.uniform(size=300), 1),
                        "label": rng.integers(0, 2, 300), "fold": rng.integers(1, 4, 300)})
    got = {r["fold"]: r for r in SC.auc_by_fold(spark.createDataFrame(pdf)).collect()}

    def brute(d):
        p, n = d[d.label == 1].prob.to_numpy(), d[d.label == 0].prob.to_numpy()
        return ((p[:, None] > n[None, :]).sum() + 0.5 * (p[:, None] == n[None, :]).sum()) / (len(p) * len(n))

    assert abs(got["all"]["auc"] - brute(pdf)) < 1e-12
    for f in (1, 2, 3):
        assert abs(got[str(f)]["auc"] - brute(pdf[pdf.fold == f])) < 1e-12
        assert got[str(f)]["n_rows"] == int((pdf.fold == f).sum())


def test_auc_is_null_without_both_labels(spark):
    df = spark.createDataFrame([(0.1, 1, 1), (0.2, 1, 1)], "prob double, label int, fold int")
    assert all(r["auc"] is None for r in SC.auc_by_fold(df).collect())


def test_flag_count_rounds_half_to_even_in_doubles():
    assert SC.flag_count(500) == 33
    half = Params(public_negative_share=0.5)
    assert SC.flag_count(5, half) == 2 and SC.flag_count(7, half) == 4
    assert SC.flag_count(0) == 0


def test_blend_and_top_k_flags(spark):
    raw = spark.createDataFrame([(f"a{i}", i / 10) for i in range(10)], "acct string, raw_mean double")
    rank = spark.createDataFrame([(f"a{i}", 0.5) for i in range(10)], "acct string, rank_score double")
    blended = SC.blend(raw, rank, 2.0, -1.0, 0.65)
    rows = {r["acct"]: r for r in blended.collect()}
    m = 1 / (1 + np.exp(-(2.0 * 0.3 - 1.0)))
    assert abs(rows["a3"]["meta_cal"] - m) < 1e-12
    assert abs(rows["a3"]["final_score"] - (0.65 * m + 0.35 * 0.5)) < 1e-12
    flags = {r["acct"]: r["predict"] for r in SC.top_k_flags(SC.rank_scores(blended), 3).collect()}
    assert sum(flags.values()) == 3 and flags["a9"] == flags["a8"] == flags["a7"] == 1


def test_ties_across_the_cut_go_to_the_smaller_id(spark):
    df = spark.createDataFrame([("b", 0.5), ("a", 0.5), ("c", 0.5), ("d", 0.9)],
                               "acct string, final_score double")
    ranked = {r["acct"]: r["score_rank"] for r in SC.rank_scores(df).collect()}
    assert ranked == {"d": 1, "a": 2, "b": 3, "c": 4}


def test_model_score_stage_on_tables(spark, data_dir):
    scores = spark.read.parquet(f"{data_dir}/sf0.01/model_score.parquet")
    staged = SC.blend_model_scores(scores)
    blended = staged["blended"].toPandas()
    assert staged["k"] == SC.flag_count(staged["n_accounts"])
    assert ((blended.final_score - (0.65 * blended.meta_cal + 0.35 * blended.rank_score)).abs() < 1e-12).all()
    assert blended.final_score.between(0, 1).all()
    flags = SC.top_k_flags(SC.rank_scores(staged["blended"]), staged["k"]).toPandas()
    assert flags.predict.sum() == staged["k"] and len(flags) == staged["n_accounts"]
