"""Streaming jobs: results equal the batch computation, across a stop and restart."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.operators import keys as K
from ledgerlens.streaming import ledger_stream as ST


def _split(src: str, dest: str, parts: int, start: int, stop: int) -> None:
    """Write row slices start..stop-1 of ``parts`` equal slices of ``src`` as files in ``dest``."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(table.slice(i * size, size), f"{dest}/part-{i:03d}.parquet")


def _sorted(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_legs_and_last_activity_survive_restart(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/acct_transaction.parquet"
    source, out = f"{scratch}/source", f"{scratch}/out"
    _split(src, source, 4, 0, 2)
    ST.run_legs(spark, source, out, max_files_per_trigger=1)
    ST.run_last_activity(spark, source, out, max_files_per_trigger=1)
    _split(src, source, 4, 2, 4)
    legs = ST.run_legs(spark, source, out, max_files_per_trigger=1)
    last = ST.run_last_activity(spark, source, out, max_files_per_trigger=1)
    # A third run with nothing new changes nothing.
    legs = ST.run_legs(spark, source, out, max_files_per_trigger=1)

    batch = ST.stream_legs(spark.read.parquet(src))
    assert legs.count() == batch.count()
    key = ["acct", "counterparty", "txn_date", "txn_amt", "min_of_day", "channel_type", "amt_in"]
    assert _sorted(legs, key).equals(_sorted(batch, key))
    expected = batch.groupBy("acct").agg(F.max("txn_date").alias("last_txn_date"),
                                         F.count("*").alias("n_legs"))
    assert _sorted(last, ["acct"]).equals(_sorted(expected.select(*last.columns), ["acct"]))
    snapshot = ST.compact_keyed_table(spark, f"{out}/last_activity", ["acct"], f"{scratch}/snapshot")
    assert _sorted(snapshot, ["acct"]).equals(_sorted(last, ["acct"]))


def test_alert_upsert_keeps_earliest_date(spark, data_dir, scratch):
    src = f"{data_dir}/odd/acct_alert.parquet"
    if not os.path.exists(src):
        src = f"{data_dir}/sf0.01/acct_alert.parquet"
    source, out = f"{scratch}/alerts", f"{scratch}/out"
    _split(src, source, 3, 0, 1)
    ST.run_alert_upsert(spark, source, out, max_files_per_trigger=1)
    _split(src, source, 3, 1, 3)
    got = ST.run_alert_upsert(spark, source, out, max_files_per_trigger=1)
    expected = ST.alert_aggregate(spark.read.parquet(src))
    assert _sorted(got, ["acct"]).equals(_sorted(expected.select(*got.columns), ["acct"]))


def test_activity_table_from_stream_equals_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/acct_transaction.parquet"
    source, out = f"{scratch}/source", f"{scratch}/out"
    _split(src, source, 3, 0, 2)
    ST.run_activity_table(spark, source, out, max_files_per_trigger=1)
    _split(src, source, 3, 2, 3)
    got = _sorted(ST.run_activity_table(spark, source, out, max_files_per_trigger=1), ["acct"])
    legs = ST.stream_legs(spark.read.parquet(src)).withColumnRenamed("txn_date", "txn_day")
    exp = _sorted(K.activity_table(legs), ["acct"])
    assert got.acct.tolist() == exp.acct.tolist()
    assert (got.tx_cnt == exp.tx_cnt).all() and (got.uniq_ctp == exp.uniq_ctp).all()
    pd.testing.assert_series_equal(got.amt_abs_std, exp.amt_abs_std, rtol=1e-9, atol=1e-9)
    pd.testing.assert_series_equal(got.bin5_entropy, exp.bin5_entropy, rtol=1e-9, atol=1e-12)


def test_activity_batches_keep_no_state_and_add_up(spark, scratch):
    """Made-up legs: what a batch writes depends on its own rows, and a repeated batch counts once."""
    legs = lambda *rows: spark.createDataFrame(list(rows), "acct string, counterparty string, txn_amt double, min5_bin int")
    write = ST.activity_writer(f"{scratch}/activity")
    write(legs(("a", "b", -0.1, 3), ("a", "b", 0.1, 3), ("c", None, None, None)), 0)
    later = legs(("a", "d", 0.1, 4), ("a", "b", 0.1, 3), ("e", "a", 1e9, 5))
    write(later, 1)
    write(later, 1)
    assert spark.read.parquet(f"{scratch}/activity/accounts/batch_id=1").count() == 2
    write(legs(("e", "a", 1e9 + 2, 5)), 2)
    got = {r["acct"]: r for r in ST.read_activity(spark, f"{scratch}/activity").collect()}
    assert {k: (r["tx_cnt"], r["uniq_ctp"]) for k, r in got.items()} == {"a": (4, 2), "c": (1, 0), "e": (2, 1)}
    assert got["a"]["amt_abs_std"] < 1e-12 and got["c"]["amt_abs_std"] == 0 and abs(got["e"]["amt_abs_std"] - 1) < 1e-9
    assert abs(got["a"]["bin5_entropy"] - 0.5623351446188083) < 1e-12 and got["c"]["bin5_entropy"] == got["e"]["bin5_entropy"] == 0


def test_screening_reports_each_dealing_once(spark, scratch):
    """Made-up accounts: a dealing counts from the first alert date on, also when its row arrives late or after a stop."""
    columns = list(ST.TRANSACTION_COLUMNS)
    rows = [(" bad", "a", "2024-01-05", 10.0), ("a", "bad\t", "2024-01-03", 20.0), ("a", "bad", "20240104", None), ("a", "bad", "2024-01-04", 5.0),
            ("a", "bad", "2024-01-04", 5.0), ("bad", "bad", "2024-02-01", 1.0), ("a", "BAD", "2024-02-01", 1.0), ("a", "b", "2024-02-01", 2.0), ("bad", "a", None, 3.0)]
    table = [{"from_acct": a, "to_acct": b, "txn_date_raw": d, "txn_amt": m} for a, b, d, m in rows]
    frame = pd.DataFrame(table, columns=columns)
    schema = ", ".join(f"{c} {t}" for c, t in ST.TRANSACTION_COLUMNS.items())
    write = lambda part, name: spark.createDataFrame(
        [tuple(None if pd.isna(v) else v for v in r) for r in part.itertuples(index=False)], schema).coalesce(1).write.parquet(f"{scratch}/{name}")
    spark.createDataFrame([("bad ", "2024-01-09"), ("bad", "2024-01-04"), ("bad", "2024-01-04"), (None, "2024-01-01")], "acct string, event_date_raw string") \
        .withColumn("event_date", F.lit(None).cast("int")).write.parquet(f"{scratch}/alerts")

    os.makedirs(f"{scratch}/source")
    for n, part in enumerate([frame[:4], frame[4:]]):
        write(part, f"part{n}")
        for name in os.listdir(f"{scratch}/part{n}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/part{n}/{name}", f"{scratch}/source/{n}-{name}")
        got = ST.run_screening(spark, f"{scratch}/source", f"{scratch}/alerts", f"{scratch}/out", max_files_per_trigger=1)
    hits = sorted((r["acct"], str(r["txn_date"]), r["days_since_alert"], r["amt_in"] or 0, r["amt_out"] or 0) for r in got.collect())
    assert hits == [("a", "2024-01-04", 0, 0, 0), ("a", "2024-01-04", 0, 0, 5), ("a", "2024-01-04", 0, 0, 5), ("a", "2024-01-05", 1, 10, 0),
                    ("bad", "2024-02-01", 28, 0, 1), ("bad", "2024-02-01", 28, 1, 0)]
