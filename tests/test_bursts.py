"""Bursts of transfers against a plain loop, in one go and as rows arrive in any order."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.bursts import transfer_bursts
from ledgerlens.operators.joins import short_ids
from ledgerlens.streaming import ledger_stream as ST

LEGS = "acct string, counterparty string, txn_date date, min_of_day int, amt_in double, amt_out double"
FIRST = date(1970, 1, 1)


def plain_loop(legs):
    by_acct, found = {}, {}
    for acct, other, day, minute, came, paid in legs:
        if minute is not None:
            by_acct.setdefault(acct, []).append(((day - FIRST).days * 1440 + minute, other, came or 0, paid or 0))
    for acct, rows in by_acct.items():
        runs = []
        for row in sorted(rows, key=lambda r: r[0]):
            if not runs or row[0] - runs[-1][-1][0] > 60:
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            if len(run) >= 3:
                at = run[0][0]
                found[acct, FIRST + timedelta(days=at // 1440), at % 1440] = (
                    run[-1][0] - at, len(run), len({r[1] for r in run} - {None}), sum(r[2] for r in run), sum(r[3] for r in run))
    return found


def same(table, expected):
    rows = table.collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(got) == len(rows) and got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key


def test_equals_plain_loop(spark):
    rng = random.Random(3)
    legs = [(acct, rng.choice([None, acct, "p", "q", "r"]), FIRST + timedelta(days=rng.randint(-2, days)), rng.choice([None, rng.randint(0, 1500), 600]),
             rng.choice([None, 0.0, 12.5]), rng.choice([None, 7.25]))
            for acct, n, days in [("hub", 2500, 90), *[(f"a{i}", 30, 3) for i in range(60)]] for _ in range(n)]
    expected = plain_loop(legs)
    assert len(expected) > 100
    same(transfer_bursts(spark.createDataFrame(legs, LEGS)), expected)
    same(transfer_bursts(spark.createDataFrame([], LEGS)), {})


def test_late_rows_join_bursts_across_restart(spark, data_dir, scratch):
    """Files arrive with every third row each, so that later ones fill gaps of earlier ones."""
    rows = pq.read_table(f"{data_dir}/sf0.001/acct_transaction.parquet")
    source, out = f"{scratch}/source", f"{scratch}/out"
    os.makedirs(source)
    arrive = lambda i: pq.write_table(rows.take(list(range(i, rows.num_rows, 3))), f"{source}/part-{i}.parquet")
    arrive(2)
    arrive(0)
    ST.run_bursts(spark, source, out, max_files_per_trigger=1)
    arrive(1)
    got = ST.run_bursts(spark, source, out, max_files_per_trigger=1)
    legs = ST.stream_legs(spark.read.parquet(f"{data_dir}/sf0.001/acct_transaction.parquet"))
    expected = plain_loop([tuple(r) for r in legs.select("acct", "counterparty", "txn_date", "min_of_day", "amt_in", "amt_out").collect()])
    assert expected
    same(got, expected)

    # A batch that is repeated after a failure replaces what it had written.
    again = spark.read.parquet(f"{out}/bursts/legs").where("batch_id = 2").drop("batch_id").checkpoint()
    ST.burst_writer(f"{out}/bursts")(again, 2)
    same(ST.read_bursts(spark, f"{out}/bursts"), expected)


def test_legs_are_sorted_by_short_keys(spark):
    legs = spark.createDataFrame([("a" * 64, "b", 1)], "acct string, counterparty string, txn_day int")
    short, names = short_ids(legs)
    assert len(short.first()["acct"]) == 16 and names.first()["name"] == "a" * 64
