"""Whole jobs: ingest, feature build, inference features, model training and scoring.

Each job reads its inputs by path, writes its outputs under an output folder
(replacing them whole, so a rerun after a stop starts clean) and returns the
written tables read back. Stages hand over through written Parquet tables,
which also cut lineage so a lost executor only repeats the current stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, Params
from ledgerlens.functions.stats import column
from ledgerlens.operators import ledger as L
from ledgerlens.operators import model as M
from ledgerlens.operators import scoring as SC
from ledgerlens.operators.features import as_doubles
from ledgerlens.operators.joins import join_keys
from ledgerlens.operators.scaling import Manifest, apply_scaler, fit_scaler
from ledgerlens.operators.windows import PREDICT, TRAIN
from ledgerlens.plans.pipeline import FeaturePipeline
from ledgerlens.session import materialize
from ledgerlens.sources import sinks
from ledgerlens.sources import tables as S

log = logging.getLogger("ledgerlens")


def _p(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


# Ingest ------------------------------------------------------------------
def normalize_ledger(spark: SparkSession, tx_path: str, alert_path: str | None,
                     predict_path: str | None, out_dir: str, fmt: str = "parquet",
                     params: Params = DEFAULT, listed_only: bool = False) -> dict:
    """Clean the three inputs, write legs, alerts, predict list and the ledger state.

    With ``listed_only`` the legs table holds the legs of accounts on the predict list alone.
    """
    tx = S.read_transactions(spark, tx_path, fmt)
    state = L.fit_ledger(tx, params)
    clean = L.clean_transactions(S.spread(tx), state)
    sinks.write_json_document(spark, state.to_dict(), _p(out_dir, "ledger_state"))
    out = {"state": state}
    if alert_path is not None:
        alerts = L.clean_alerts(S.read_alerts(spark, alert_path, fmt), state)
        sinks.write_table(alerts, _p(out_dir, "alerts"))
        out["alerts"] = spark.read.parquet(_p(out_dir, "alerts"))
    if predict_path is not None:
        pred = L.clean_predict_list(S.read_predict_list(spark, predict_path, fmt), clean)
        sinks.write_table(pred, _p(out_dir, "predict"))
        out["predict"] = spark.read.parquet(_p(out_dir, "predict"))
    legs = L.ledger_legs(clean)
    if listed_only:
        listed = out["predict"].select("acct")
        legs = join_keys(legs, listed, "acct", listed.count()).select(*L.LEG_COLUMNS)
    sinks.write_table(legs, _p(out_dir, "legs"))
    out["legs"] = spark.read.parquet(_p(out_dir, "legs"))
    return out


def _pipeline_from_ingest(spark, tx_path, alert_path, predict_path, out_dir, fmt, params):
    # Without alerts no training keys are chosen, so only the accounts to score need their legs.
    listed_only = alert_path is None
    ing = normalize_ledger(spark, tx_path, alert_path, predict_path, _p(out_dir, "ingest"), fmt, params, listed_only)
    tx = S.read_transactions(spark, tx_path, fmt)
    alerts = S.read_alerts(spark, alert_path, fmt) if alert_path else None
    pred = S.read_predict_list(spark, predict_path, fmt) if predict_path else None
    p = FeaturePipeline(tx, alerts, pred, params, state=ing["state"], legs=ing["legs"],
                        workdir=_p(out_dir, "stages"))
    if "alerts" in ing:
        p.__dict__["alerts_clean"] = ing["alerts"]
    if "predict" in ing:
        p.__dict__["predict_clean"] = ing["predict"]
    if listed_only:
        # Accounts that the ledger doesn't know are anchored after its last day, whoever had a leg then.
        p.__dict__["ledger_last"] = L.ledger_legs(p.dated).agg(F.max("txn_day")).first()[0]
    return p


# Feature build -------------------------------------------------------------
def build_features(spark: SparkSession, tx_path: str, alert_path: str, predict_path: str,
                   out_dir: str, fmt: str = "parquet", params: Params = DEFAULT) -> dict:
    """Training keys, windowed features of both key sets, scaling, two tables and a manifest."""
    p = _pipeline_from_ingest(spark, tx_path, alert_path, predict_path, out_dir, fmt, params)
    # Both key sets in one windowed pass; the raw table is the hand-over point.
    raw_path = _p(out_dir, "raw_features")
    sinks.write_table(as_doubles(p.features((TRAIN, PREDICT)), p.feature_cols), raw_path)
    raw = spark.read.parquet(raw_path)
    raw_train = p.raw_training_features(raw)
    raw_pred = p.raw_prediction_features(raw)
    manifest = fit_scaler(raw_train, p.feature_cols, p.state.channels, params)
    train = apply_scaler(raw_train, manifest, ["acct", "label", "is_unlabeled"])
    pred = apply_scaler(raw_pred, manifest, ["acct"])
    sinks.write_table(train, _p(out_dir, "train_features"))
    sinks.write_table(pred, _p(out_dir, "predict_features"))
    manifest.write(spark, _p(out_dir, "manifest"))
    train_rb = spark.read.parquet(_p(out_dir, "train_features"))
    labels = {r["label"]: r["count"] for r in train_rb.groupBy("label").count().collect()}
    report = {"label_counts": labels, "train_rows": sum(labels.values()),
              "predict_rows": spark.read.parquet(_p(out_dir, "predict_features")).count(),
              "widths": p.widths((TRAIN, PREDICT)), "amount_cap": p.state.amount_cap}
    log.info("feature build: %s", report)
    return {
        "train": train_rb,
        "predict": spark.read.parquet(_p(out_dir, "predict_features")),
        "manifest_path": _p(out_dir, "manifest"),
        "raw_path": raw_path,
        "train_path": _p(out_dir, "train_features"),
        "predict_path": _p(out_dir, "predict_features"),
        "manifest": manifest,
        "report": report,
        "pipeline": p,
    }


def inference_features(spark: SparkSession, tx_path: str, predict_path: str, out_dir: str,
                       manifest_path: str | None = None, fmt: str = "parquet",
                       params: Params = DEFAULT) -> DataFrame:
    """Prediction features without alerts; raw, or scaled by a saved manifest (never rewritten)."""
    p = _pipeline_from_ingest(spark, tx_path, None, predict_path, out_dir, fmt, params)
    raw = p.raw_prediction_features()
    if manifest_path is not None:
        raw = apply_scaler(raw, Manifest.read(spark, manifest_path), ["acct"])
    sinks.write_table(raw, _p(out_dir, "predict_features"))
    return spark.read.parquet(_p(out_dir, "predict_features"))


# Model stage ---------------------------------------------------------------
def training_matrix(spark: SparkSession, train_path: str, manifest_path: str,
                    params: Params = DEFAULT) -> DataFrame:
    """(acct, label, weight, fold, features array) from the written table and manifest."""
    table = spark.read.parquet(train_path)
    manifest = Manifest.read(spark, manifest_path)
    cols = manifest.feature_cols or [c for c in table.columns
                                     if c not in ("acct", "label", "is_unlabeled")]
    keys = table.select("acct", "label")
    folds = M.stratified_folds(keys, params.n_folds, params.seed).select("acct", "fold")
    weights = M.pu_weights(keys, params.unlabeled_weight).select("acct", "weight")
    return (table.join(weights, "acct").join(folds, "acct")
            .select("acct", F.col("label").cast("int"), "weight", "fold",
                    F.array(*[column(c).cast("double") for c in cols]).alias("features")))


def prediction_matrix(spark: SparkSession, predict_path: str, manifest_path: str) -> DataFrame:
    table = spark.read.parquet(predict_path)
    manifest = Manifest.read(spark, manifest_path)
    cols = manifest.feature_cols or [c for c in table.columns if c != "acct"]
    aligned = [column(c).cast("double") if c in table.columns else F.lit(0.0) for c in cols]
    return table.select("acct", F.array(*aligned).alias("features"))


def cross_fit(spark: SparkSession, train_path: str, manifest_path: str, params: Params = DEFAULT) -> dict:
    """The fold models, every training row's out-of-fold score, and the AUC report."""
    train = materialize(M.with_vector(training_matrix(spark, train_path, manifest_path, params),
                                      array_col="features"))
    models = M.cross_fit(train, params)
    oof = materialize(M.out_of_fold_scores(train, models))
    return {"train": train, "models": models, "oof": oof, "auc": SC.auc_by_fold(oof, "oof_score", "label", "fold")}


def fit_ensemble(spark: SparkSession, train_path: str, predict_path: str, manifest_path: str,
                 params: Params = DEFAULT) -> dict:
    """Cross-fit, calibrate and band-fit; returns the scores and the fitted pieces."""
    fitted = cross_fit(spark, train_path, manifest_path, params)
    oof = fitted["oof"]
    pred = materialize(M.with_vector(prediction_matrix(spark, predict_path, manifest_path),
                                     array_col="features"))
    slope, intercept, _ = SC.platt_fit(oof, "oof_score", "label")
    raw = M.ensemble_mean(fitted["models"], pred.select("acct", "features"))
    lo, hi = SC.band_bounds(oof, "oof_score", params.band_lo_q, params.band_hi_q)
    band = fitted["train"].join(SC.band_rows(oof, "oof_score", lo, hi).select("acct"), "acct")
    rank = M.band_scores(band, pred.select("acct", "features"), params)
    blended = SC.blend(raw.select("acct", "raw_mean"), rank.select("acct", "rank_score"),
                       slope, intercept, params.blend_weight)
    return {**fitted, "slope": slope, "intercept": intercept, "band": (lo, hi), "blended": blended, "pred": pred}


def write_decisions(spark: SparkSession, blended: DataFrame, out_dir: str,
                    params: Params = DEFAULT) -> dict:
    """Rank, flag the top K, write decisions by acct and scores best first."""
    ranked = SC.rank_scores(blended).persist()
    k = SC.flag_count(ranked.count(), params)
    decisions = SC.top_k_flags(ranked, k)
    sinks.write_table(decisions, _p(out_dir, "decisions"), order_by=["acct"])
    scores = ranked.select("acct", "final_score", "meta_cal", "rank_score", "score_rank")
    sinks.write_table(scores, _p(out_dir, "scores"), order_by=["score_rank"])
    ranked.unpersist()
    return {"k": k, "decisions": spark.read.parquet(_p(out_dir, "decisions")),
            "scores": spark.read.parquet(_p(out_dir, "scores"))}


def train_and_score(spark: SparkSession, train_path: str, predict_path: str, manifest_path: str,
                    out_dir: str, params: Params = DEFAULT) -> dict:
    """The model job: ensemble, AUC report, decisions and scores."""
    fitted = fit_ensemble(spark, train_path, predict_path, manifest_path, params)
    sinks.write_table(fitted["auc"], _p(out_dir, "oof_auc"))
    log.info("out-of-fold AUC: %s", [r.asDict() for r in spark.read.parquet(_p(out_dir, "oof_auc")).collect()])
    written = write_decisions(spark, fitted["blended"], out_dir, params)
    return {**fitted, **written}


def end_to_end(spark: SparkSession, tx_path: str, alert_path: str, predict_path: str,
               out_dir: str, fmt: str = "parquet", params: Params = DEFAULT) -> dict:
    """Feature build, then the model job; the two share only written tables."""
    built = build_features(spark, tx_path, alert_path, predict_path, _p(out_dir, "features"), fmt, params)
    scored = train_and_score(spark, built["train_path"], built["predict_path"],
                             built["manifest_path"], _p(out_dir, "model"), params)
    return {"features": built, "model": scored}


def blend_and_flag(spark: SparkSession, scores_path: str, out_dir: str, fmt: str = "parquet",
                   params: Params = DEFAULT) -> dict:
    """Scoring stage over given per-model probabilities: calibrate, blend, flag top K."""
    scores = S.read_model_scores(spark, scores_path, fmt)
    staged = SC.blend_model_scores(scores, params)
    return write_decisions(spark, staged["blended"], out_dir, params)
