"""Null-safe numeric expressions used by the feature and scaling operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """The column of exactly this name, which may hold dots or other marks."""
    return F.col("`" + name.replace("`", "``") + "`")


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; a null value stays null and a missing bound is skipped."""
    out = c
    if lo is not None:
        out = F.when(out.isNotNull() & (out < F.lit(lo)), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out.isNotNull() & (out > F.lit(hi)), F.lit(hi)).otherwise(out)
    return out


def log1p_pos(c: Column) -> Column:
    """ln(1 + max(x, 0))."""
    return F.log1p(F.greatest(c, F.lit(0.0)))


def signed_log1p(c: Column) -> Column:
    """sign(x) * ln(1 + |x|)."""
    return F.signum(c) * F.log1p(F.abs(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 or either side is null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into null so that comparisons and sums skip it."""
    return F.when(~F.isnan(c), c)


def short_key(c: Column) -> Column:
    """A key of 16 bytes in place of a long text, for grouping and joining: equal texts have equal keys, others different ones."""
    return F.unhex(F.md5(c))
