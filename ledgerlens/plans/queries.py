"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding ``acct_transaction``,
``acct_alert``, ``acct_predict`` and ``model_score`` (Parquet), and returns a
DataFrame. Queries that run a whole job write under a fresh folder in the
session's checkpoint folder and return the written result read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, Params
from ledgerlens.functions import text as T
from ledgerlens.functions.stats import column
from ledgerlens.operators import features as FT
from ledgerlens.operators import keys as K
from ledgerlens.operators import ledger as L
from ledgerlens.operators import review as R
from ledgerlens.operators import scoring as SC
from ledgerlens.operators import windows as W
from ledgerlens.operators.cases import case_files
from ledgerlens.operators.quantiles import approx_quantiles
from ledgerlens.operators.scaling import capped_columns, fit_caps, fit_caps_approx, Manifest
from ledgerlens.plans import jobs
from ledgerlens.plans.pipeline import FeaturePipeline
from ledgerlens.session import run_folder
from ledgerlens.sources import sinks
from ledgerlens.sources import tables as S

# Accounts that count as hubs: so many with the most legs.
HUBS = 100
COMPARED_WIDTHS = (30, 60, 90)


def _tx(spark, base):
    return S.read_transactions(spark, S.table_path(base, "acct_transaction"))


def _alerts(spark, base):
    return S.read_alerts(spark, S.table_path(base, "acct_alert"))


def _predict(spark, base):
    return S.read_predict_list(spark, S.table_path(base, "acct_predict"))


def _scores(spark, base):
    return S.read_model_scores(spark, S.table_path(base, "model_score"))


def _pipe(spark, base, alerts=True, predict=True, params: Params = DEFAULT) -> FeaturePipeline:
    return FeaturePipeline(_tx(spark, base), _alerts(spark, base) if alerts else None,
                           _predict(spark, base) if predict else None, params,
                           workdir=run_folder(spark, "stages"))


def _paths(base):
    return (S.table_path(base, "acct_transaction"), S.table_path(base, "acct_alert"),
            S.table_path(base, "acct_predict"))


# Ingest and ledger reports ----------------------------------------------------
def day_index(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ledger date texts with their date and day number."""
    tx = _tx(spark, base)
    _, origin = L.date_kind_and_origin(tx, "txn_date_raw", "txn_date")
    dates = L.parsed_dates(tx)
    return dates.select("txn_date_raw", F.col("iso").alias("txn_date_iso"),
                        F.datediff("iso", F.lit(origin)).cast("int").alias("txn_day"))


def time_of_day_fields(spark: SparkSession, base: str) -> DataFrame:
    """Distinct time texts (null included) with minute of day, bin and flags."""
    times = _tx(spark, base).select("txn_time").distinct()
    m = T.minute_of_day(F.col("txn_time"))
    return times.select("txn_time", m.alias("min_of_day"), T.five_minute_bin(m).alias("min5_bin"),
                        T.night_flag(m).alias("is_night"), T.peak_flag(m).alias("is_peak"))


def amount_cap(spark: SparkSession, base: str) -> DataFrame:
    """The exact 0.995 quantile of |amount| ledger-wide."""
    cap, n = L.amount_cap(_tx(spark, base), DEFAULT.amount_cap_q)
    return spark.createDataFrame([(cap, n)], "cap double, n_amounts bigint")


def approx_amount_cap(spark: SparkSession, base: str) -> DataFrame:
    """The 0.995 quantile of |amount| within a rank error of 0.0001 * n."""
    tx = _tx(spark, base).select(F.abs("txn_amt").alias("abs_amt"))
    q = approx_quantiles(tx, ["abs_amt"], [DEFAULT.amount_cap_q])
    empty = spark.createDataFrame([(None, 0)], "cap double, n_amounts bigint")
    got = q.select(F.col("q_0").alias("cap"), F.col("n").alias("n_amounts"))
    return got.unionByName(empty).orderBy(F.col("n_amounts").desc()).limit(1)


def clean_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Typed, cleaned transfers, one per ledger row."""
    return _pipe(spark, base, False, False).clean


def clean_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alerts with a cleaned id and a day on the ledger's scale."""
    return _pipe(spark, base, True, False).alerts_clean


def clean_predict_list(spark: SparkSession, base: str) -> DataFrame:
    """Distinct cleaned ids to score, their multiplicity and ledger presence."""
    return _pipe(spark, base, False, True).predict_clean


def normalize_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The ingest job; returns the written legs."""
    tx, al, pr = _paths(base)
    return jobs.normalize_ledger(spark, tx, al, pr, run_folder(spark, "normalize"))["legs"]


# Keys ------------------------------------------------------------------------
def last_activity_day(spark: SparkSession, base: str) -> DataFrame:
    return K.last_activity_day(L.ledger_legs(_pipe(spark, base, False, False).dated))


def ledger_last_day(spark: SparkSession, base: str) -> DataFrame:
    return K.ledger_last_day(L.ledger_legs(_pipe(spark, base, False, False).dated))


def activity_table(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, False, False).activity


def approx_counterparty_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct counterparties per account from HyperLogLog sketches (about 1% standard error).

    Sketches of accounts with few counterparties stay small, so millions of them fit an aggregate.
    """
    legs = L.ledger_legs(_pipe(spark, base, False, False).dated)
    return legs.groupBy("acct").agg(
        F.count("*").alias("tx_cnt"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("counterparty", 14)), F.lit(0)).cast("long").alias("uniq_ctp_approx"))


def positive_keys(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, True, False).positives


def unlabeled_pool(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, True, False).pool


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, True, False).negatives


def training_keys(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, True, False).training_keys


def prediction_anchors(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, False, True).anchors


def key_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that are both training keys and accounts to score."""
    p = _pipe(spark, base)
    t = p.training_keys.select("acct", "label", F.col("event_day").alias("train_event_day"))
    a = p.anchors.select("acct", F.col("event_day").alias("predict_event_day"))
    return t.join(a, "acct")


# Windows and features ----------------------------------------------------------
def training_window_legs(spark: SparkSession, base: str) -> DataFrame:
    p = _pipe(spark, base, True, False)
    return p.window_legs((W.TRAIN,)).select(*L.LEG_COLUMNS, "event_day", "label", "delta_days")


def prediction_window_legs(spark: SparkSession, base: str) -> DataFrame:
    p = _pipe(spark, base, False, True)
    return p.window_legs((W.PREDICT,)).select(*L.LEG_COLUMNS, "event_day", "delta_days")


def window_width(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base).widths_table((W.TRAIN, W.PREDICT))


def _window_counts(p: FeaturePipeline, key_sets: tuple[str, ...]) -> DataFrame:
    """Every key of the sets with the number of legs in its window (0 when empty)."""
    counts = (p.window_legs(key_sets).groupBy("key_set", "acct")
              .agg(F.count("*").alias("n_legs")))
    return (p.tagged(key_sets).join(counts, ["key_set", "acct"], "left")
            .withColumn("n_legs", F.coalesce("n_legs", F.lit(0))))


def empty_window_keys(spark: SparkSession, base: str) -> DataFrame:
    """Per key set and label: keys, keys with an empty window, and window legs."""
    keys = _window_counts(_pipe(spark, base), (W.TRAIN, W.PREDICT))
    return keys.groupBy("key_set", "label").agg(
        F.count("*").alias("n_keys"),
        F.count_if(F.col("n_legs") == 0).alias("n_empty"),
        F.sum("n_legs").cast("long").alias("n_window_legs"))


def _train_block(spark, base, cols):
    p = _pipe(spark, base, True, False)
    feats = p.features((W.TRAIN,))
    return feats.select("acct", *map(column, cols(p)))


def activity_features(spark: SparkSession, base: str) -> DataFrame:
    return _train_block(spark, base, lambda p: FT.ACTIVITY_COLUMNS)


def category_mix(spark: SparkSession, base: str) -> DataFrame:
    return _train_block(spark, base, lambda p: FT.category_mix_columns(p.state.channels))


def counterparty_profile(spark: SparkSession, base: str) -> DataFrame:
    return _train_block(spark, base, lambda p: FT.COUNTERPARTY_COLUMNS)


def time_bin_profile(spark: SparkSession, base: str) -> DataFrame:
    return _train_block(spark, base, lambda p: FT.TIME_BIN_COLUMNS)


def bucket_profile(spark: SparkSession, base: str) -> DataFrame:
    return _train_block(spark, base, lambda p: FT.BUCKET_COLUMNS)


def alerted_window_activity(spark: SparkSession, base: str) -> DataFrame:
    """Activity of each alerted account over the 60 days before its alert (no fallback)."""
    p = _pipe(spark, base, True, False)
    keys = W.tag_keys(p.positives, "alerted")
    n = p.n_positives
    wl = W.window_legs(p.legs, keys, {"alerted": p.params.window_days}, n)
    feats = FT.window_features(wl, keys, p.state.channels, p.params)
    return feats.select("acct", "event_day", *FT.ACTIVITY_COLUMNS)


def raw_training_features(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, True, False).raw_training_features()


def feature_review(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: how well it alone tells labels apart, and how far accounts to score differ from training rows."""
    p = _pipe(spark, base)
    feats = p.stage("reviewed", p.features((W.TRAIN, W.PREDICT)))
    return R.feature_review(p.raw_training_features(feats), p.raw_prediction_features(feats), p.feature_cols)


def window_features_by_width(spark: SparkSession, base: str) -> DataFrame:
    """All raw features of every training key over 30, 60 and 90 days, to compare look-back widths.

    An empty window isn't widened: its features are 0.
    """
    p = _pipe(spark, base, True, False)
    widths = {str(days): days for days in COMPARED_WIDTHS}
    keys = p.stage("keys_by_width", reduce(
        DataFrame.unionByName, [W.tag_keys(p.training_keys, name) for name in widths]))
    legs = W.window_legs(p.legs, keys, widths, len(widths) * p.key_count((W.TRAIN,)))
    feats = FT.window_features(legs, keys, p.state.channels, p.params, stage=p.stage)
    return FT.as_doubles(feats.select("acct", F.col("key_set").cast("int").alias("width"), "label",
                                      *[column(c) for c in p.feature_cols]), p.feature_cols)


def raw_prediction_features(spark: SparkSession, base: str) -> DataFrame:
    return _pipe(spark, base, False, True).raw_prediction_features()


def anchor_gap_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Per label: keys, keys with a leg the day before the anchor, empty keys, mean gap."""
    p = _pipe(spark, base, True, False)
    wl = p.window_legs((W.TRAIN,))
    gaps = wl.groupBy("acct").agg(F.min("delta_days").alias("gap"))
    keys = p.training_keys.select("acct", "label").join(gaps, "acct", "left")
    return keys.groupBy("label").agg(
        F.count("*").alias("n_keys"),
        F.count_if(F.col("gap") == 1).alias("n_day_before"),
        F.count_if(F.col("gap").isNull()).alias("n_empty"),
        F.avg("gap").alias("mean_min_gap"))


def label_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Training keys per label and how many of them have an empty window."""
    keys = _window_counts(_pipe(spark, base, True, False), (W.TRAIN,))
    return keys.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count("*").alias("n_keys"), F.count_if(F.col("n_legs") == 0).alias("n_empty"))


# Scaling and the feature job ---------------------------------------------------
def feature_caps(spark: SparkSession, base: str) -> DataFrame:
    p = _pipe(spark, base, True, False)
    raw = p.stage("raw_training", p.raw_training_features())
    caps = fit_caps(raw, capped_columns(p.state.channels), DEFAULT.cap_lo_q, DEFAULT.cap_hi_q)
    return spark.createDataFrame([(k, v[0], v[1]) for k, v in caps.items()],
                                 "feature string, lo double, hi double")


def approx_feature_caps(spark: SparkSession, base: str) -> DataFrame:
    p = _pipe(spark, base, True, False)
    raw = p.raw_training_features()
    return fit_caps_approx(raw, capped_columns(p.state.channels), DEFAULT.cap_lo_q, DEFAULT.cap_hi_q)


def _built(spark, base):
    tx, al, pr = _paths(base)
    return jobs.build_features(spark, tx, al, pr, run_folder(spark, "features"))


def build_features(spark: SparkSession, base: str) -> DataFrame:
    return _built(spark, base)["train"]


def prediction_features(spark: SparkSession, base: str) -> DataFrame:
    return _built(spark, base)["predict"]


def feature_manifest(spark: SparkSession, base: str) -> DataFrame:
    built = _built(spark, base)
    return Manifest.read(spark, built["manifest_path"]).to_frame(spark)


def inference_features(spark: SparkSession, base: str) -> DataFrame:
    tx, _, pr = _paths(base)
    return jobs.inference_features(spark, tx, pr, run_folder(spark, "inference"))


def manifest_scaled_inference(spark: SparkSession, base: str) -> DataFrame:
    built = _built(spark, base)
    tx, _, pr = _paths(base)
    return jobs.inference_features(spark, tx, pr, run_folder(spark, "inference"),
                                   manifest_path=built["manifest_path"])


def training_matrix(spark: SparkSession, base: str) -> DataFrame:
    built = _built(spark, base)
    return jobs.training_matrix(spark, built["train_path"], built["manifest_path"])


# Scoring stage on model_score ------------------------------------------------------
def fold_auc(spark: SparkSession, base: str) -> DataFrame:
    train = _scores(spark, base).where(F.col("split") == "train")
    return SC.auc_by_fold(train, "prob", "label", "fold")


def platt_calibration(spark: SparkSession, base: str) -> DataFrame:
    slope, intercept, n = SC.platt_fit(_scores(spark, base).where(F.col("split") == "train"))
    return spark.createDataFrame([(slope, intercept, n)], "slope double, intercept double, n_rows bigint")


def fold_ensemble(spark: SparkSession, base: str) -> DataFrame:
    return SC.fold_ensemble(_scores(spark, base))


def _band(spark, base):
    train = _scores(spark, base).where(F.col("split") == "train")
    lo, hi = SC.band_bounds(train, "prob", DEFAULT.band_lo_q, DEFAULT.band_hi_q)
    return lo, hi, SC.band_rows(train, "prob", lo, hi).select("acct", "label", "prob")


def score_band_rows(spark: SparkSession, base: str) -> DataFrame:
    return _band(spark, base)[2]


def band_label_mix(spark: SparkSession, base: str) -> DataFrame:
    lo, hi, rows = _band(spark, base)
    return rows.agg(
        F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"),
        F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1).alias("n_pos"),
        F.when(F.min("label") == F.max("label"), F.min("label")).cast("int").alias("single_label"))


def band_mean_scores(spark: SparkSession, base: str) -> DataFrame:
    return SC.band_mean_scores(_scores(spark, base))


def flag_count(spark: SparkSession, base: str) -> DataFrame:
    scores = _scores(spark, base)
    n = scores.where(F.col("split") == "test").select("acct").distinct().count()
    return spark.createDataFrame([(n, DEFAULT.flag_rate, SC.flag_count(n))],
                                 "n_accounts bigint, rate double, k bigint")


def blended_scores(spark: SparkSession, base: str) -> DataFrame:
    return SC.blend_model_scores(_scores(spark, base))["blended"]


def ranked_scores(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "blend")
    return jobs.blend_and_flag(spark, S.table_path(base, "model_score"), out)["scores"]


def top_k_flags(spark: SparkSession, base: str) -> DataFrame:
    staged = SC.blend_model_scores(_scores(spark, base))
    return SC.top_k_flags(SC.rank_scores(staged["blended"]), staged["k"])


def blend_and_flag(spark: SparkSession, base: str) -> DataFrame:
    out = run_folder(spark, "blend")
    return jobs.blend_and_flag(spark, S.table_path(base, "model_score"), out)["decisions"]


def _cross_fitted(spark, base):
    built = _built(spark, base)
    return jobs.cross_fit(spark, built["train_path"], built["manifest_path"])


def early_stopping_rounds(spark: SparkSession, base: str) -> DataFrame:
    """Per fold: rounds kept, rounds fitted and the held-out AUC at the kept round."""
    fitted = _cross_fitted(spark, base)
    rows = [(fm.fold, fm.rounds, len(fm.aucs), fm.aucs[fm.rounds - 1]) for fm in fitted["models"]]
    return spark.createDataFrame(rows, "fold int, best_rounds int, fitted_rounds int, valid_auc double")


def out_of_fold_scores(spark: SparkSession, base: str) -> DataFrame:
    return _cross_fitted(spark, base)["oof"]


def cross_validated_auc(spark: SparkSession, base: str) -> DataFrame:
    return _cross_fitted(spark, base)["auc"]


def band_ranker(spark: SparkSession, base: str) -> DataFrame:
    built = _built(spark, base)
    fitted = jobs.fit_ensemble(spark, built["train_path"], built["predict_path"], built["manifest_path"])
    return fitted["blended"].select("acct", "rank_score")


def train_and_score(spark: SparkSession, base: str) -> DataFrame:
    built = _built(spark, base)
    out = run_folder(spark, "model")
    done = jobs.train_and_score(spark, built["train_path"], built["predict_path"],
                                built["manifest_path"], out)
    return done["scores"].select("acct", "final_score", "meta_cal", "rank_score")


def end_to_end(spark: SparkSession, base: str) -> DataFrame:
    tx, al, pr = _paths(base)
    done = jobs.end_to_end(spark, tx, al, pr, run_folder(spark, "end_to_end"))
    return done["model"]["decisions"]


def flagged_case_files(spark: SparkSession, base: str) -> DataFrame:
    """Whom each flagged account dealt with in its last 60 days, how much, and which of them were alerted."""
    staged, p = SC.blend_model_scores(_scores(spark, base)), _pipe(spark, base, True, False)
    flags = SC.top_k_flags(SC.rank_scores(staged["blended"]), staged["k"]).where("predict = 1")
    flagged = p.stage("flagged", flags.join(staged["blended"].select("acct", "final_score"), "acct").select("acct", "final_score"))
    return case_files(p.legs, flagged, p.last_days, p.positives)
