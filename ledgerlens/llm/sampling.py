"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 40


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are no more; a row's hash decides, so every run takes the same.

    A filter needs no sort, and no task or driver has to see more rows than are kept.
    """
    total = rows.count()
    return rows if total <= size else rows.filter(F.pmod(F.xxhash64(key), F.lit(STEPS)) < STEPS * size // total)
