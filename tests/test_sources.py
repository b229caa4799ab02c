"""Readers: a CSV export reads like the Parquet table, by column name and with codes kept as text."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import ledger as L
from ledgerlens.sources import tables as S


def test_csv_export_cleans_like_parquet(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/acct_transaction.parquet"
    parquet = S.read_transactions(spark, src)
    # Written with columns in another order and one unknown column, which the reader must ignore.
    cols = list(reversed(parquet.columns))
    (parquet.select(*cols, F.lit("x").alias("unused")).coalesce(1)
     .write.option("header", True).option("emptyValue", "").csv(f"{scratch}/tx_csv"))
    csv = S.read_transactions(spark, f"{scratch}/tx_csv", fmt="csv")
    assert csv.columns == parquet.columns
    state = L.fit_ledger(parquet)
    a = L.clean_transactions(parquet, state).drop("txn_amt")
    b = L.clean_transactions(csv, state).drop("txn_amt")
    # Empty texts become null in a CSV round trip, so compare the coded columns that do not keep raw text.
    keep = ["txn_day", "min_of_day", "min5_bin", "is_night", "is_peak", "is_self_txn_num",
            "from_is_our_bank", "to_is_our_bank", "currency_bucket"]
    assert a.select(*keep).exceptAll(b.select(*keep)).count() == 0
    assert b.select(*keep).exceptAll(a.select(*keep)).count() == 0


def test_missing_optional_column_reads_as_null(spark, scratch):
    rows = [("a", "b", "2024-01-02", "01")]
    spark.createDataFrame(rows, "from_acct string, to_acct string, txn_date_raw string, channel_type string") \
        .write.parquet(f"{scratch}/tx")
    tx = S.read_transactions(spark, f"{scratch}/tx")
    row = tx.first()
    assert row["txn_time"] is None and row["txn_amt"] is None and row["channel_type"] == "01"


def test_ledger_without_ids_is_refused(spark, scratch):
    spark.createDataFrame([("x",)], "txn_date_raw string").write.parquet(f"{scratch}/bad")
    try:
        S.read_transactions(spark, f"{scratch}/bad")
    except ValueError as e:
        assert "required" in str(e)
    else:
        raise AssertionError("a ledger without id columns was accepted")
