"""Case files on a small ledger, and a replay that must not know what came later."""

from __future__ import annotations
from ledgerlens.operators.cases import case_files
from ledgerlens.sources.tables import TRANSACTION_COLUMNS


def test_case_files(spark):
    legs = [("a", "x", 1, 9.0, 0.0), ("a", "x", 41, 5.0, 0.0), ("a", "x", 100, None, 0.0), ("a", None, 50, 0.0, 2.0), ("a", "a", 60, 0.0, 1.0),
            ("a", "a", 60, 1.0, 0.0), ("a", "old", 40, 1.0, 0.0), ("b", "x", 3, 0.0, None)]
    got = case_files(spark.createDataFrame(legs, "acct string, counterparty string, txn_day int, amt_in double, amt_out double"),
                     spark.createDataFrame([("a", 0.9), ("b", 0.8), ("gone", 0.7)], "acct string, final_score double"),
                     spark.createDataFrame([("a", 100), ("b", 3)], "acct string, last_txn_day int"), spark.createDataFrame([("x",), ("x",)], "acct string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", 0.9, "x", 2, 5.0, 0.0, 41, 100, 1), ("a", 0.9, None, 1, 0.0, 2.0, 50, 50, 0), ("a", 0.9, "a", 2, 1.0, 1.0, 60, 60, 0),
        ("b", 0.8, "x", 1, 0.0, 0.0, 3, 3, 1)], key=str)
