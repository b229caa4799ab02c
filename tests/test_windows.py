"""Look-back windows: both join paths agree, and widths can be compared."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlens.operators import features as FT
from ledgerlens.operators import ledger as L
from ledgerlens.operators import windows as W
from ledgerlens.operators.keys import activity_table
from ledgerlens.plans import queries as Q


def _legs(spark):
    """A made-up ledger in which one account has most of the legs."""
    return spark.range(600).select(
        F.when(F.col("id") % 4 == 0, F.concat(F.lit("a"), (F.col("id") % 5).cast("string"))).otherwise("hub").alias("acct"),
        F.when(F.col("id") % 11 > 0, (F.col("id") % 37).cast("string")).alias("counterparty"),
        (F.col("id") % 100).cast("int").alias("txn_day"),
        F.lit(1.0).alias("txn_amt"), F.lit(1.0).alias("amt_in"), F.lit(0.0).alias("amt_out"),
        F.lit(0).alias("is_self_txn_num"), F.lit(1).alias("is_our_bank"), F.lit("01").alias("channel_type"),
        F.lit("TWD").alias("currency_bucket"), F.lit(600).alias("min_of_day"),
        (F.col("id") % 7 * 5).cast("int").alias("min5_bin"), F.lit(0).alias("is_night"),
        F.lit(1).alias("is_peak")).select(*L.LEG_COLUMNS)


def test_shuffle_join_spreads_the_hub_and_changes_no_feature(spark):
    legs = _legs(spark)
    keys = W.tag_keys(spark.createDataFrame([("hub", 90, 1), ("a0", 80, 0), ("gone", 50, 0)],
                                            "acct string, event_day int, label int"), "train")
    few = W.window_legs(legs, keys, {"train": 60}, 3)
    many = W.window_legs(legs, keys, {"train": 60}, 3, max_broadcast_rows=0)
    assert sorted(few.collect(), key=str) == sorted(many.select(*few.columns).collect(), key=str)
    rows = [FT.window_features(w, keys, ["01", "UNK"]).toPandas().sort_values("acct").round(9).values.tolist()
            for w in (few, many)]
    assert rows[0] == rows[1]


def test_profiles_of_a_small_window(spark):
    # Counterparties 1, 1, 2 and none: shares 2/3 and 1/3.
    legs = _legs(spark).limit(1).drop("counterparty").join(
        spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "counterparty string")).withColumn("acct", F.lit("x"))
    keys = W.tag_keys(spark.createDataFrame([("x", 10, 1)], "acct string, event_day int, label int"), "train")
    got = FT.window_features(W.window_legs(legs, keys, {"train": 60}, 1), keys, ["01"]).first()
    assert (got["tx_cnt"], got["uniq_ctp"], got["active_days"], got["bin5_cnt"]) == (4, 2, 1, 1)
    assert abs(got["ctp_herfindahl"] - 5 / 9) < 1e-9
    assert abs(got["ctp_entropy"] - 0.636514168) < 1e-6


def test_an_empty_window_widens_for_the_whole_set(spark):
    days = spark.createDataFrame([("a", 10, 3), ("b", 5, 2)], "acct string, txn_day int, n_legs bigint")

    def width(a_day: int, b_day: int):
        keys = W.tag_keys(spark.createDataFrame([("a", a_day), ("b", b_day)], "acct string, event_day int"), "predict")
        return tuple(W.window_widths(days, keys, 2).first()[1:])

    assert width(70, 500) == (60, 3)
    assert width(71, 95) == (90, 5)
    assert width(101, 96) == (None, 5)


def test_features_by_width(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    wide = Q.window_features_by_width(spark, base).toPandas()
    usual = Q.raw_training_features(spark, base).toPandas().set_index("acct").sort_index()
    by_width = {w: g.set_index("acct").sort_index() for w, g in wide.groupby("width")}
    assert sorted(by_width) == [30, 60, 90] and len(wide) == 3 * len(usual)
    for name in ("tx_cnt", "uniq_ctp", "active_days", "chan_01", "ccy_TWD"):
        assert (by_width[30][name] <= by_width[60][name]).all() and (by_width[60][name] <= by_width[90][name]).all()
    shared = [c for c in usual.columns if c in by_width[60].columns]
    assert ((usual[shared] - by_width[60][shared]).abs() < 1e-6).all().all()


def test_values_are_counted_by_short_keys(spark):
    keys = W.tag_keys(spark.createDataFrame([("hub", 90, 1)], "acct string, event_day int, label int"), "train")
    legs = W.window_legs(_legs(spark), keys, {"train": 60}, 1)
    for counted in (FT.distribution_block(legs, FT.algebraic_block(legs, ["01"]), 1e-12), activity_table(_legs(spark))):
        plan = counted._jdf.queryExecution().optimizedPlan().toString()
        assert "unhex(md5(cast(counterparty" in plan and "AS _key" in plan
