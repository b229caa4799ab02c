"""Parsing and coding of raw ledger text, on rows built here (odd ones included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import text as T


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_id_strips_unicode_space_and_keeps_case(spark):
    got = _one_col(spark, ["  Ab1 ", "\tX　", "　　", "", None, "a b"], T.clean_id)
    assert got == ["Ab1", "X", None, None, None, "a b"]


def test_edge_space_detection(spark):
    got = _one_col(spark, [" a", "a\t", "a", "a　", "a b"], T.has_edge_space)
    assert got == [True, True, False, True, False]


def test_date_forms_and_calendar_check(spark):
    values = ["2024-01-05", "20240131", "2024/1/5", "2024/12/31", "2024-02-30", "2024-02-29",
              "31/01/2024", "TBD", "", "2024-1-5", "1200", None]
    got = _one_col(spark, values, T.parse_date_text)
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 31), dt.date(2024, 1, 5),
                   dt.date(2024, 12, 31), None, dt.date(2024, 2, 29), None, None, None,
                   None, None, None]


def test_minute_of_day_rules(spark):
    values = ["09:30", "09:30:59", "0930", "930", "25:10:00", "9.30", "noon", "ab:cd",
              "1a30", "N/A", None, "12:", "7:5", "12345", "0000"]
    got = _one_col(spark, values, T.minute_of_day)
    assert got == [570, 570, 570, 930, 1510, None, None, None, None, None, None, None, 425,
                   12345, 0]


def test_bins_and_daypart_flags(spark):
    df = spark.createDataFrame([(m,) for m in [0, 359, 360, 539, 540, 719, 720, 839, 840,
                                               1019, 1020, 1319, 1320, None]], "m int")
    rows = df.select(T.five_minute_bin(F.col("m")), T.night_flag(F.col("m")),
                     T.peak_flag(F.col("m"))).collect()
    assert [r[0] for r in rows] == [0, 355, 360, 535, 540, 715, 720, 835, 840, 1015, 1020,
                                    1315, 1320, None]
    assert [r[1] for r in rows] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0]
    assert [r[2] for r in rows] == [0, 0, 0, 0, 1, 1, 0, 0, 1, 1, 0, 0, 0, 0]


def test_codes(spark):
    assert _one_col(spark, ["Y", "N", "y", "n", "UNK", None], T.self_transfer_code) == [1, 0, -1, -1, -1, -1]
    assert _one_col(spark, ["01", "1", "02", "2", None, "x"], T.in_bank_flag) == [1, 1, 0, 0, 0, 0]
    assert _one_col(spark, ["TWD", "twd", "usd", "JPY", None], T.currency_bucket) == \
        ["TWD", "TWD", "USD", "OTHER", "OTHER"]
    assert _one_col(spark, ["01", None, "UNK", "99"], T.channel_code) == ["01", "UNK", "UNK", "99"]


def test_trailing_newlines_suffixes_and_huge_numbers(spark):
    # Deliberately corrupted values, made up for this test.
    assert _one_col(spark, ["2024-01-05\n", "20240105\n", "2024/1/5\n"], T.parse_date_text) == [None] * 3
    times = ["0930\n", "99999999:00", "99999999999999999999:1", "99999999999", "10:05\n", "10:05:07", "0930"]
    assert _one_col(spark, times, T.minute_of_day) == [None, None, None, None, None, 605, 570]
    assert _one_col(spark, ["01", "1", "1.0", "1d", "1f", "02", "", None], T.in_bank_flag) == [1, 1, 1, 0, 0, 0, 0, 0]
