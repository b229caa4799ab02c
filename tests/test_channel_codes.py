"""Channel codes become feature names whatever characters they hold."""

from __future__ import annotations

from ledgerlens.functions.stats import column
from ledgerlens.operators.features import channel_columns
from ledgerlens.operators.ledger import channel_vocabulary
from ledgerlens.operators.scaling import align_columns, fit_caps


def test_codes_that_differ_only_in_case_get_their_own_columns():
    counts, shares = channel_columns(["1.5", "WEB", "web"])
    assert counts == ["chan_1.5", "chan_WEB", "chan_web_2"]
    assert len({c.lower() for c in counts + shares}) == 6


def test_names_with_dots_are_scaled(spark):
    df = spark.createDataFrame([(1.0,), (3.0,)], "v double").withColumnRenamed("v", "chan_1.5")
    assert fit_caps(df, ["chan_1.5"], 0.0, 1.0) == {"chan_1.5": (1.0, 3.0)}
    assert align_columns(df, ["chan_1.5", "chan_2.5"], []).agg({"`chan_1.5`": "sum"}).first()[0] == 4.0
    assert df.select(column("chan_1.5")).count() == 2


def test_any_number_of_codes(spark):
    tx = spark.range(1001).selectExpr("CAST(id AS string) AS channel_type")
    assert len(channel_vocabulary(tx)) == 1002
