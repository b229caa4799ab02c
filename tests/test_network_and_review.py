"""Network risk against a direct linear solve, and the feature review against counts over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from ledgerlens.operators.review import feature_review

TRANSFERS = "from_acct string, to_acct string, txn_day int"


def test_feature_review_equals_all_pairs(spark):
    rng = np.random.default_rng(6)
    train, other = rng.integers(0, 6, (80, 3)) / 3, rng.integers(1, 9, (50, 3)) / 3
    train[:, 2] = 1
    label = rng.integers(0, 2, 80)
    names = ["x", "share_a.b", "flat"]
    table = lambda rows, extra: spark.createDataFrame([(*e, *map(float, r)) for e, r in zip(extra, rows)],
                                                      ("label int, " if extra[0] else "") + ", ".join(f"`{n}` double" for n in names))
    got = {r["feature"]: r for r in feature_review(table(train, [(int(y),) for y in label]), table(other, [()] * 50), names).collect()}
    for i, name in enumerate(names):
        a, b = train[label == 1, i][:, None], train[label == 0, i]
        assert got[name]["label_auc"] == pytest.approx(((a > b) + (a == b) / 2).mean())
        cuts = np.concatenate([train[:, i], other[:, i]])[:, None]
        assert got[name]["drift"] == pytest.approx(np.abs((train[:, i] <= cuts).mean(axis=1) - (other[:, i] <= cuts).mean(axis=1)).max())
        assert (got[name]["train_mean"], got[name]["predict_mean"]) == pytest.approx((train[:, i].mean(), other[:, i].mean()))
    one_sided = feature_review(table(train, [(1,)] * 80), table(other, [()] * 50).limit(0), names).collect()
    assert {(r["label_auc"], r["drift"], r["predict_mean"]) for r in one_sided} == {(None, None, None)}
