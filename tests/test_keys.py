"""Key selection: both ranking paths of the hard-negative cut agree, ties included."""

from __future__ import annotations

from ledgerlens.operators import keys as K


def test_top_k_and_distributed_ranking_agree(spark):
    # A made-up pool with many ties on every sort key, so the id decides.
    rows = [(f"acct{i:04d}", 10 + i % 3, i % 7, i % 4, float(i % 5) / 3, float(i % 2) / 7)
            for i in range(500)]
    pool = spark.createDataFrame(rows, "acct string, event_day int, tx_cnt bigint, uniq_ctp bigint, "
                                       "bin5_entropy double, amt_abs_std double").repartition(6)
    small = K.hard_negatives(pool, 120, top_k_limit=1_000).toPandas().sort_values("neg_rank")
    large = K.hard_negatives(pool, 120, top_k_limit=0).toPandas().sort_values("neg_rank")
    assert small.acct.tolist() == large.acct.tolist()
    assert small.neg_rank.tolist() == list(range(1, 121))
    everyone = K.hard_negatives(pool, 800, top_k_limit=0).toPandas()
    assert len(everyone) == 500


def test_negatives_needed():
    assert K.negatives_needed(0) == 1
    assert K.negatives_needed(3) == 60


def test_ledger_with_numeric_dates_only(spark):
    """Without any date text the numbers count, for transfers and alerts alike."""
    from ledgerlens.config import DEFAULT
    from ledgerlens.operators import ledger as L
    from ledgerlens.sources.tables import TRANSACTION_COLUMNS

    schema = ", ".join(f"{c} {t}" for c, t in TRANSACTION_COLUMNS.items())
    row = {"from_acct": "a", "to_acct": "b", "txn_date": 5, "txn_amt": 2.0}
    tx = spark.createDataFrame([tuple(row.get(c) for c in TRANSACTION_COLUMNS)], schema)
    state = L.fit_ledger(tx, DEFAULT)
    assert state.date_kind == "number"
    assert {(r["acct"], r["txn_day"]) for r in L.ledger_legs(L.clean_transactions(tx, state)).collect()} == {("a", 5), ("b", 5)}
    alerts = spark.createDataFrame([("a", None, 7)], "acct string, event_date_raw string, event_date int")
    assert [tuple(r) for r in L.clean_alerts(alerts, state).collect()] == [("a", 7)]
