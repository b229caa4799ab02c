"""Whole jobs and laws that hold for any ledger."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.config import Params
from ledgerlens.operators import features as FT
from ledgerlens.operators import ledger as L
from ledgerlens.operators import windows as W
from ledgerlens.operators.scaling import Manifest
from ledgerlens.plans import jobs
from ledgerlens.plans.pipeline import FeaturePipeline
from ledgerlens.sources import tables as S

SMALL = Params(gbt_max_iter=4, gbt_max_depth=3, gbt_min_instances=2)


def _paths(base):
    return (S.table_path(base, "acct_transaction"), S.table_path(base, "acct_alert"),
            S.table_path(base, "acct_predict"))


def test_legs_laws(spark, data_dir):
    tx = S.read_transactions(spark, f"{data_dir}/sf0.01/acct_transaction.parquet")
    p = FeaturePipeline(tx)
    n_rows = tx.count()
    legs = p.legs
    assert legs.count() <= 2 * n_rows
    both = L.all_legs(p.clean)
    assert both.count() == 2 * n_rows
    sums = both.agg(F.sum("amt_in").alias("i"), F.sum("amt_out").alias("o")).first()
    assert math.isclose(sums["i"], sums["o"], rel_tol=1e-12)


def test_feature_laws(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    tx, al, pr = _paths(base)
    p = FeaturePipeline(S.read_transactions(spark, tx), S.read_alerts(spark, al), S.read_predict_list(spark, pr))
    feats = p.features((W.TRAIN, W.PREDICT)).toPandas()
    cc, cp = FT.channel_columns(p.state.channels)
    yc, yp = FT.currency_columns()
    busy = feats[feats.tx_cnt > 0]
    assert np.allclose(busy[cp].sum(axis=1), 1.0) and np.allclose(busy[yp].sum(axis=1), 1.0)
    assert (busy[cc].sum(axis=1) == busy.tx_cnt).all()
    with_ctp = busy[busy.uniq_ctp > 0]
    assert (with_ctp.ctp_entropy <= np.log(with_ctp.uniq_ctp) + 1e-9).all()
    assert (with_ctp.ctp_herfindahl > 0).all() and (with_ctp.ctp_herfindahl <= 1 + 1e-12).all()
    empty = feats[feats.tx_cnt == 0]
    assert (empty[p.feature_cols].abs().sum(axis=1) == 0).all()
    # Train and predict rows of the same account keep their own anchors.
    assert feats.groupby(["key_set", "acct"]).size().max() == 1


def test_legs_on_or_after_the_anchor_do_not_change_features(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    tx, al, _ = _paths(base)
    raw = S.read_transactions(spark, tx)
    p = FeaturePipeline(raw, S.read_alerts(spark, al))
    first = p.raw_training_features().toPandas().sort_values("acct").reset_index(drop=True)
    keys = p.training_keys.toPandas()
    k = keys.iloc[0]
    # An extra transfer of that key, dated on its anchor day, made up for this test.
    origin = p.state.origin
    import datetime as dt
    day = (origin + dt.timedelta(days=int(k.event_day))).isoformat()
    extra = spark.createDataFrame(
        [(k.acct, "made-up-counterparty", None, day, "10:00", 10.0, "N", "01", "01", "TWD", "01")],
        ", ".join(f"{c} {t}" for c, t in S.TRANSACTION_COLUMNS.items()))
    q = FeaturePipeline(raw.unionByName(extra), S.read_alerts(spark, al), state=p.state)
    q.__dict__["training_keys"] = p.training_keys
    q.__dict__["n_positives"] = p.n_positives
    second = q.raw_training_features().toPandas().sort_values("acct").reset_index(drop=True)
    assert first[["acct", "label", "is_unlabeled"]].equals(second[["acct", "label", "is_unlabeled"]])
    cols = p.feature_cols
    diff = np.abs(first[cols].to_numpy() - second[cols].to_numpy())
    # Floating sums may be added in another order after repartitioning; nothing else may change.
    assert diff.max() <= 1e-9 * max(1.0, np.abs(first[cols].to_numpy()).max()), diff.max()


def test_build_features_writes_tables_and_manifest(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    tx, al, pr = _paths(base)
    built = jobs.build_features(spark, tx, al, pr, f"{scratch}/features")
    manifest = Manifest.read(spark, built["manifest_path"])
    assert manifest == built["manifest"]
    assert manifest.feature_cols == list(built["train"].columns[3:])
    assert list(built["predict"].columns) == ["acct"] + manifest.feature_cols
    assert manifest.window_days == 60 and manifest.neg_pos_ratio == 20.0
    for lo, hi in manifest.caps.values():
        assert lo <= hi
    report = built["report"]
    assert report["train_rows"] == built["train"].count()
    # Inference with the saved manifest reproduces the prediction table and leaves the manifest alone.
    before = sorted(os.listdir(built["manifest_path"]))
    again = jobs.inference_features(spark, tx, pr, f"{scratch}/inference", built["manifest_path"])
    assert sorted(os.listdir(built["manifest_path"])) == before
    a = again.toPandas().sort_values("acct").reset_index(drop=True)
    b = built["predict"].toPandas().sort_values("acct").reset_index(drop=True)
    assert np.allclose(a[manifest.feature_cols].to_numpy(), b[manifest.feature_cols].to_numpy())
    matrix = jobs.training_matrix(spark, built["train_path"], built["manifest_path"]).toPandas()
    assert len(matrix) == report["train_rows"]
    assert set(matrix.weight.round(2)) <= {1.0, 0.3}
    assert all(len(v) == len(manifest.feature_cols) for v in matrix.features)


def test_end_to_end_flags_exactly_k(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    tx, al, pr = _paths(base)
    done = jobs.end_to_end(spark, tx, al, pr, f"{scratch}/run", params=SMALL)
    decisions = done["model"]["decisions"].toPandas()
    n = L.clean_predict_list(S.read_predict_list(spark, pr)).count()
    assert len(decisions) == n and decisions.acct.is_unique
    assert decisions.predict.sum() == done["model"]["k"]
    scores = done["model"]["scores"].toPandas()
    assert scores.final_score.between(0, 1).all()
    assert (scores.final_score - (0.65 * scores.meta_cal + 0.35 * scores.rank_score)).abs().max() < 1e-9


def test_inference_stores_only_legs_of_accounts_to_score(spark, scratch):
    # A made-up ledger whose last transfer is between accounts that aren't to be scored.
    schema = ", ".join(f"{c} {t}" for c, t in S.TRANSACTION_COLUMNS.items())
    rows = [(payer, payee, None, day, "10:00", amount, "N", "01", "01", "TWD", "01") for payer, payee, day, amount in [
        ("a", "b", "2024-01-01", 5.0), (" b", "a", "2024-01-03", 7.0), ("a", "a", "2024-01-04", 1.0), ("c", "d", "2024-01-09", 2.0)]]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/tx")
    spark.createDataFrame([("a ",), ("a",), ("unknown",)], "acct string").write.parquet(f"{scratch}/predict")
    got = jobs.inference_features(spark, f"{scratch}/tx", f"{scratch}/predict", f"{scratch}/out")
    legs = spark.read.parquet(f"{scratch}/out/ingest/legs").select("acct", "counterparty", "txn_day").collect()
    assert sorted(map(tuple, legs)) == [("a", "a", 3), ("a", "a", 3), ("a", "b", 0), ("a", "b", 2)]
    anchors = spark.read.parquet(f"{scratch}/out/stages/anchors").select("acct", "event_day").collect()
    assert sorted(map(tuple, anchors)) == [("a", 4), ("unknown", 9)]
    listed = spark.read.parquet(f"{scratch}/out/ingest/predict").select("acct", "n_rows", "in_ledger").collect()
    assert sorted(map(tuple, listed)) == [("a", 2, 1), ("unknown", 1, 0)]
    assert {r["acct"]: r["tx_cnt"] for r in got.collect()} == {"a": 4.0, "unknown": 0.0}
