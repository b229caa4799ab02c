"""Review of features before training: separation of labels, and drift towards the accounts to score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.stats import column
from ledgerlens.operators.ranking import prefix_sums

# Values are compared after rounding to so many decimals.
DECIMALS = 6
COUNTS = ["positive", "negative", "train", "predict"]


def feature_review(train: DataFrame, predict: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: label_auc, drift, train_mean and predict_mean.

    ``label_auc`` is the chance that a row with label 1 has a larger value than one with label 0, ties counting one
    half. ``drift`` is the largest distance between the distributions of training rows and of rows to score (the
    two-sample Kolmogorov-Smirnov statistic). Both are null where a side has no rows.

    All features are reviewed at once: rows become counts of equal values first, and running totals over the
    values are taken in ranges, so neither many rows nor many different values meet in one task.
    """
    values = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), column(f).cast("double").alias("value")) for f in features]))
    flag = lambda condition: condition.cast("long")
    sides = [train.select("label", F.lit(1).alias("side"), values), predict.select(F.lit(None).cast("int").alias("label"), F.lit(0).alias("side"), values)]
    rows = sides[0].unionByName(sides[1]).select(
        "feature", "value", flag(F.coalesce(F.col("label") == 1, F.lit(False))).alias("positive"),
        flag(F.coalesce(F.col("label") == 0, F.lit(False))).alias("negative"), flag(F.col("side") == 1).alias("train"),
        flag(F.col("side") == 0).alias("predict"))
    counts = rows.groupBy("feature", F.round("value", DECIMALS).alias("rounded")).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.sum(F.col("value") * F.col("train")).alias("train_sum"),
        F.sum(F.col("value") * F.col("predict")).alias("predict_sum"))
    ranked = prefix_sums(counts, [F.col("rounded").asc()], {c: F.col(c) for c in ("negative", "train", "predict")}, ["feature"])

    totals = ranked.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in COUNTS],
                                           *[F.sum(c).alias(f"all_{c}") for c in ("train_sum", "predict_sum")])
    share = lambda c: F.try_divide(F.col(f"{c}_before") + F.col(c), F.col(f"all_{c}"))
    above = F.col("positive") * (F.col("negative_before") + F.col("negative") / 2)
    found = ranked.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.try_divide(F.sum(above), F.first(F.col("all_positive").cast("double") * F.col("all_negative"))).alias("label_auc"),
        F.max(F.abs(share("train") - share("predict"))).alias("drift"),
        F.first(F.try_divide("all_train_sum", "all_train")).alias("train_mean"),
        F.first(F.try_divide("all_predict_sum", "all_predict")).alias("predict_mean"))
    named = train.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(found, "feature", "left")
