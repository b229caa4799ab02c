"""Early warning and reasons for scores: laws of both jobs, and plain recomputation of what they derive."""

from __future__ import annotations

import random

from ledgerlens.config import Params
from ledgerlens.operators.scoring import beaten_share
from ledgerlens.plans import jobs

SMALL = Params(gbt_first_rounds=4, gbt_max_iter=4, gbt_rounds=4, gbt_max_depth=3, gbt_min_instances=2)


def _inputs(data_dir):
    return [f"{data_dir}/sf0.001/{name}.parquet" for name in ("acct_transaction", "acct_alert", "acct_predict")]


def test_beaten_share_counts_ties_one_half(spark):
    rng = random.Random(3)
    rows = [(i, rng.randrange(4), rng.randrange(6) / 5) for i in range(60)]
    others = [(rng.randrange(3), rng.randrange(6) / 5) for _ in range(80)]
    got = beaten_share(spark.createDataFrame(rows, "id int, fold int, score double"),
                       spark.createDataFrame(others, "fold int, score double"), "score", "fold").collect()
    assert len(got) == len(rows)
    for row in got:
        same = [s for fold, s in others if fold == row["fold"]]
        want = sum((s < row["score"]) + (s == row["score"]) / 2 for s in same) / len(same) if same else None
        assert row["beats_share"] == want or abs(row["beats_share"] - want) < 1e-12
