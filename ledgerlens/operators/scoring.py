"""Scoring stage: AUC, Platt calibration, ensembling, blending and top-K flags.

Everything here consumes per-account probabilities. Ranks and AUC use the
distributed prefix sums of ``ranking`` rather than a window over all rows, so
the number of accounts to score is not bounded by one task.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, Params
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.ranking import prefix_sums, row_number

FOLD_MODEL_PREFIX = "fold_"
BAND_MODEL_PREFIX = "band_"


def roc_auc(df: DataFrame, score: str, label: str, group: str) -> DataFrame:
    """(group, n_rows, n_pos, auc) with ties counted one half; null without both labels.

    AUC = sum over scores of positives x (negatives below + half the negatives tied),
    divided by positives x negatives: one distributed pass over distinct scores.
    """
    counts = df.groupBy(group, score).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    ranked = prefix_sums(counts, [F.col(score).asc()], {"neg": F.col("neg")}, [group])
    contrib = F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))
    per = ranked.groupBy(group).agg(
        F.sum("n").alias("n_rows"), F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"), F.sum(contrib).alias("c"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("c") / (F.col("n_pos") * F.col("n_neg")))
    return per.select(group, F.col("n_rows").cast("long"), F.col("n_pos").cast("long"),
                      auc.cast("double").alias("auc"))


def auc_by_fold(df: DataFrame, score: str = "prob", label: str = "label",
                fold: str = "fold") -> DataFrame:
    """AUC per fold (as text) and for 'all' rows pooled; a row without a fold counts only in 'all'."""
    rows = df.select(score, label, F.explode(F.array(F.col(fold).cast("string"), F.lit("all"))).alias("fold"))
    return roc_auc(rows.where(F.col("fold").isNotNull()), score, label, "fold")


def beaten_share(rows: DataFrame, others: DataFrame, score: str, group: str) -> DataFrame:
    """``rows`` with ``beats_share``: the share of the group's ``others`` that score lower, equal ones counting one half.

    It is null where the group has no others.
    """
    counts = (others.select(group, score, F.lit(1).alias("n")).unionByName(rows.select(group, score, F.lit(0).alias("n")))
              .groupBy(group, score).agg(F.sum("n").alias("n")))
    ranked = prefix_sums(counts, [F.col(score).asc()], {"n": F.col("n")}, [group])
    below = ranked.select(group, score, (F.col("n_before") + F.col("n") / 2).alias("_below"))
    total = others.groupBy(group).agg(F.count("*").alias("_total"))
    return (rows.join(below, [group, score]).join(total, group, "left")
            .withColumn("beats_share", F.col("_below") / F.col("_total")).drop("_below", "_total"))


def platt_fit(df: DataFrame, score: str = "prob", label: str = "label") -> tuple[float, float, int]:
    """(slope, intercept, n) minimising the logistic loss on the raw score plus slope^2 / 2.

    MLlib's objective is the mean loss plus regParam / 2 * slope^2 on the
    unstandardised slope with a free intercept, so regParam = 1 / n.
    """
    rows = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    n = rows.count()
    vec = VectorAssembler(inputCols=["s"], outputCol="x").transform(rows)
    lr = LogisticRegression(featuresCol="x", labelCol="y", regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12)
    model = lr.fit(vec)
    return float(model.coefficients[0]), float(model.intercept), n


def sigmoid(c):
    return 1.0 / (1.0 + F.exp(-c))


def fold_ensemble(scores: DataFrame) -> DataFrame:
    """(acct, raw_mean, n_models): mean of the fold models' probabilities per test account."""
    rows = scores.where((F.col("split") == "test") & F.col("model").startswith(FOLD_MODEL_PREFIX))
    return rows.groupBy("acct").agg(F.avg("prob").alias("raw_mean"), F.count("*").alias("n_models"))


def band_mean_scores(scores: DataFrame) -> DataFrame:
    """(acct, rank_score): mean of the band models' probabilities per test account."""
    rows = scores.where((F.col("split") == "test") & F.col("model").startswith(BAND_MODEL_PREFIX))
    return rows.groupBy("acct").agg(F.avg("prob").alias("rank_score"))


def band_bounds(train: DataFrame, score: str, lo_q: float, hi_q: float) -> tuple[float | None, float | None]:
    """Exact interpolated lo and hi quantiles of the out-of-fold scores."""
    got = exact_quantiles(train.select(score), [score], [lo_q, hi_q])
    if score not in got:
        return None, None
    return got[score][1][0], got[score][1][1]


def band_rows(train: DataFrame, score: str, lo: float | None, hi: float | None) -> DataFrame:
    """Training rows whose score lies in [lo, hi], both ends included."""
    if lo is None:
        return train.limit(0)
    return train.where(F.col(score).between(lo, hi))


def flag_count(n_accounts: int, params: Params = DEFAULT) -> int:
    """K = n * clamp(rate + shift, 0, 1) in doubles, rounded half to even."""
    share = min(1.0, max(0.0, params.flag_rate + params.flag_shift))
    return int(round(n_accounts * share))


def blend(raw: DataFrame, rank: DataFrame, slope: float, intercept: float,
          weight: float = DEFAULT.blend_weight) -> DataFrame:
    """(acct, raw_mean, meta_cal, rank_score, final_score) per account."""
    meta = sigmoid(F.lit(slope) * F.col("raw_mean") + F.lit(intercept))
    return (raw.select("acct", "raw_mean").join(rank.select("acct", "rank_score"), "acct", "left")
            .select("acct", "raw_mean", meta.alias("meta_cal"), "rank_score")
            .withColumn("final_score", F.lit(weight) * F.col("meta_cal")
                        + F.lit(1.0 - weight) * F.col("rank_score")))


def rank_scores(blended: DataFrame) -> DataFrame:
    """Adds score_rank: 1 for the best final_score, ties to the smaller acct."""
    ranked = row_number(blended, [F.col("final_score").desc_nulls_last(), F.col("acct").asc()], "score_rank")
    return ranked.withColumn("score_rank", F.col("score_rank").cast("int"))


def top_k_flags(ranked: DataFrame, k: int) -> DataFrame:
    """predict = 1 for the first k ranks, else 0."""
    return ranked.select("acct", (F.col("score_rank") <= k).cast("int").alias("predict"))


def blend_model_scores(scores: DataFrame, params: Params = DEFAULT) -> dict:
    """The scoring stage over a table of per-model probabilities."""
    train = scores.where(F.col("split") == "train")
    slope, intercept, n = platt_fit(train)
    blended = blend(fold_ensemble(scores), band_mean_scores(scores), slope, intercept,
                    params.blend_weight)
    n_accounts = scores.where(F.col("split") == "test").select("acct").distinct().count()
    return {"slope": slope, "intercept": intercept, "n_train": n, "blended": blended,
            "k": flag_count(n_accounts, params), "n_accounts": n_accounts}
