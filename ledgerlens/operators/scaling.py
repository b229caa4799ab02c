"""Feature scaling fitted on training rows: quantile caps, then log transforms.

``FeatureScaler`` is fitted once (one exact-quantile computation over all
capped columns together) and applied as a single projection, to training and
prediction rows alike. Its state is the manifest that later scoring jobs read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import CAPPED_BASE, DEFAULT, LOG_COLS, SIGNED_LOG_COLS, Params
from ledgerlens.functions.stats import clip, column, log1p_pos, signed_log1p
from ledgerlens.operators.features import channel_columns, currency_columns
from ledgerlens.operators.quantiles import approx_quantiles, exact_quantiles


def capped_columns(channels: list[str]) -> list[str]:
    """Count and amount columns that are clipped: base columns plus category counts."""
    cc, _ = channel_columns(channels)
    yc, _ = currency_columns()
    return CAPPED_BASE + cc + yc


def fit_caps(raw: DataFrame, columns: list[str], lo_q: float, hi_q: float) -> dict[str, tuple]:
    """Exact interpolated (lo, hi) per column; all-null columns are left out."""
    got = exact_quantiles(raw.select(*map(column, columns)), columns, [lo_q, hi_q])
    return {c: (got[c][1][0], got[c][1][1]) for c in columns if c in got}


def fit_caps_approx(raw: DataFrame, columns: list[str], lo_q: float, hi_q: float,
                    accuracy: int = 10_000) -> DataFrame:
    """(feature, lo, hi) from ``percentile_approx``, rank error at most m / accuracy."""
    q = approx_quantiles(raw.select(*map(column, columns)), columns, [lo_q, hi_q], accuracy)
    return q.select("feature", F.col("q_0").alias("lo"), F.col("q_1").alias("hi"))


@dataclass
class Manifest:
    """Fitted state a scoring job needs to rebuild the training columns."""

    feature_cols: list[str]
    window_days: int
    neg_pos_ratio: float
    caps: dict[str, list[float | None]] = field(default_factory=dict)
    log_cols: list[str] = field(default_factory=lambda: list(LOG_COLS))
    signed_log_cols: list[str] = field(default_factory=lambda: list(SIGNED_LOG_COLS))

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = ("feature_cols array<string>, window_days int, neg_pos_ratio double, "
                  "caps map<string,array<double>>, log_cols array<string>, "
                  "signed_log_cols array<string>")
        row = (self.feature_cols, self.window_days, float(self.neg_pos_ratio),
               {k: [None if v is None else float(v) for v in b] for k, b in self.caps.items()},
               self.log_cols, self.signed_log_cols)
        return spark.createDataFrame([row], schema)

    def write(self, spark: SparkSession, path: str) -> None:
        """One JSON document (a one-row Spark JSON folder) at ``path``, replaced whole."""
        self.to_frame(spark).coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        schema = ("feature_cols array<string>, window_days int, neg_pos_ratio double, "
                  "caps map<string,array<double>>, log_cols array<string>, "
                  "signed_log_cols array<string>")
        row = spark.read.schema(schema).json(path).first()
        return cls(list(row["feature_cols"] or []), row["window_days"], row["neg_pos_ratio"],
                   {k: list(v) for k, v in (row["caps"] or {}).items()},
                   list(row["log_cols"] or []), list(row["signed_log_cols"] or []))


def fit_scaler(raw_train: DataFrame, feature_cols: list[str], channels: list[str],
               params: Params = DEFAULT) -> Manifest:
    """Fit caps on the raw training rows and return the manifest."""
    cols = [c for c in capped_columns(channels) if c in feature_cols]
    caps = fit_caps(raw_train, cols, params.cap_lo_q, params.cap_hi_q)
    return Manifest(list(feature_cols), params.window_days, float(params.neg_pos_ratio),
                    {k: [v[0], v[1]] for k, v in caps.items()})


def align_columns(df: DataFrame, feature_cols: list[str], keep: list[str]) -> DataFrame:
    """Training column order; missing columns become 0.0 and extra ones are dropped."""
    present = set(df.columns)
    return df.select(*keep, *[
        (column(c).cast("double") if c in present else F.lit(0.0)).alias(c) for c in feature_cols
    ])


def apply_scaler(df: DataFrame, manifest: Manifest, keep: list[str]) -> DataFrame:
    """Align, clip to the caps, then apply the log and signed-log transforms."""
    aligned = align_columns(df, manifest.feature_cols, keep)
    log_cols, signed = set(manifest.log_cols), set(manifest.signed_log_cols)
    out = []
    for c in manifest.feature_cols:
        e = column(c)
        if c in manifest.caps:
            lo, hi = manifest.caps[c]
            e = clip(e, lo, hi)
        e = F.coalesce(e, F.lit(0.0))
        if c in log_cols:
            e = log1p_pos(e)
        elif c in signed:
            e = signed_log1p(e)
        out.append(e.alias(c))
    return aligned.select(*keep, *out)
