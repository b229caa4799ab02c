"""The feature pipeline as one object that builds each stage once, lazily.

``FeaturePipeline`` holds the raw inputs and derives, on first use, every
intermediate table of the feature build: cleaned transfers, legs, keys,
windows and features. Each stage is a lazy DataFrame; only scalars (the
ledger's fitted state, counts, widths) are collected. Whole jobs may swap the
legs for a written table so later stages read Parquet instead of re-parsing
raw text.
"""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT, Params
from ledgerlens.operators import features as FT
from ledgerlens.operators import keys as K
from ledgerlens.operators import ledger as L
from ledgerlens.operators import windows as W
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import spread


class FeaturePipeline:
    """Lazily built stages of the feature job over one ledger."""

    def __init__(self, tx: DataFrame, alerts: DataFrame | None = None,
                 predict: DataFrame | None = None, params: Params = DEFAULT,
                 state: L.LedgerState | None = None, legs: DataFrame | None = None,
                 workdir: str | None = None):
        self.tx = tx
        self.alerts = alerts
        self.predict = predict
        self.params = params
        self._state = state
        self._legs = legs
        self.workdir = workdir

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a stage output as Parquet under the work folder and read it back.

        Later plans then start from a Parquet scan instead of the whole lineage,
        and a lost executor repeats only the stage it was running.
        """
        if self.workdir is None:
            return df
        path = f"{self.workdir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(path)
        return df.sparkSession.read.parquet(path)

    # Ingest -------------------------------------------------------------
    @cached_property
    def state(self) -> L.LedgerState:
        return self._state or L.fit_ledger(self.tx, self.params, self.dates)

    @cached_property
    def dates(self) -> L.LedgerState:
        """What the ledger fixes for days alone; neither the amount cap nor the channels are computed."""
        return self._state or L.LedgerState(*L.date_kind_and_origin(self.tx, "txn_date_raw", "txn_date"), None, 0)

    @cached_property
    def clean(self) -> DataFrame:
        return L.clean_transactions(spread(self.tx), self.state)

    @cached_property
    def legs(self) -> DataFrame:
        if self._legs is not None:
            return self._legs
        return self.stage("legs", L.ledger_legs(self.clean))

    @cached_property
    def dated(self) -> DataFrame:
        """Cleaned transfers for what reads accounts and days alone; amounts aren't clipped."""
        return L.clean_transactions(spread(self.tx), dataclasses.replace(self.dates, amount_cap=None))

    @cached_property
    def alerts_clean(self) -> DataFrame:
        if self.alerts is None:
            raise ValueError("this run has no alerts")
        return L.clean_alerts(self.alerts, self.dates)

    @cached_property
    def predict_clean(self) -> DataFrame:
        if self.predict is None:
            raise ValueError("this run has no predict list")
        return L.clean_predict_list(self.predict, L.clean_accounts(self.tx))

    # Keys ---------------------------------------------------------------
    @cached_property
    def last_days(self) -> DataFrame:
        return self.stage("last_days", K.last_activity_day(self.legs))

    @cached_property
    def ledger_last(self) -> int | None:
        return K.ledger_last_day(self.legs).first()["last_txn_day"]

    @cached_property
    def activity(self) -> DataFrame:
        return K.activity_table(self.legs)

    @cached_property
    def positives(self) -> DataFrame:
        return self.stage("positives", K.positive_keys(self.alerts_clean))

    @cached_property
    def n_positives(self) -> int:
        return self.positives.count()

    @cached_property
    def pool(self) -> DataFrame:
        return K.unlabeled_pool(self.last_days, self.activity, self.positives)

    @cached_property
    def need(self) -> int:
        return K.negatives_needed(self.n_positives, self.params.neg_pos_ratio)

    @cached_property
    def negatives(self) -> DataFrame:
        return K.hard_negatives(self.pool, self.need)

    @cached_property
    def training_keys(self) -> DataFrame:
        return self.stage("training_keys", K.training_keys(self.positives, self.negatives))

    @cached_property
    def anchors(self) -> DataFrame:
        return self.stage("anchors", K.prediction_anchors(self.predict_clean, self.last_days,
                                                          self.ledger_last))

    # Windows ------------------------------------------------------------
    def tagged(self, key_sets: tuple[str, ...]) -> DataFrame:
        parts = []
        if W.TRAIN in key_sets:
            parts.append(W.tag_keys(self.training_keys, W.TRAIN))
        if W.PREDICT in key_sets:
            parts.append(W.tag_keys(self.anchors, W.PREDICT))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def key_count(self, key_sets: tuple[str, ...]) -> int:
        n = 0
        if W.TRAIN in key_sets:
            n += self.n_positives + self.need
        if W.PREDICT in key_sets:
            n += self.n_predict
        return n

    @cached_property
    def n_predict(self) -> int:
        return self.predict_clean.count()

    def widths_table(self, key_sets: tuple[str, ...]) -> DataFrame:
        return W.window_widths(self.legs.select("acct", "txn_day", F.lit(1).alias("n_legs")), self.tagged(key_sets),
                               self.key_count(key_sets), self.params)

    def widths(self, key_sets: tuple[str, ...]) -> dict[str, int | None]:
        cache = self.__dict__.setdefault("_widths", {})
        missing = [k for k in key_sets if k not in cache]
        if missing:
            cache.update(W.widths_as_dict(self.widths_table(tuple(missing))))
        return {k: cache[k] for k in key_sets}

    def window_legs(self, key_sets: tuple[str, ...]) -> DataFrame:
        return W.window_legs(self.legs, self.tagged(key_sets), self.widths(key_sets),
                             self.key_count(key_sets))

    # Features -----------------------------------------------------------
    def features(self, key_sets: tuple[str, ...]) -> DataFrame:
        """Raw features of every key of the sets, one row per (key_set, acct)."""
        keys = self.tagged(key_sets)
        return FT.window_features(self.window_legs(key_sets), keys, self.state.channels, self.params,
                                  stage=lambda name, df: self.stage(f"{name}_{'_'.join(key_sets)}", df))

    @property
    def feature_cols(self) -> list[str]:
        return FT.feature_columns(self.state.channels)

    def raw_training_features(self, feats: DataFrame | None = None) -> DataFrame:
        feats = feats if feats is not None else self.features((W.TRAIN,))
        keys = self.training_keys.select("acct", "is_unlabeled")
        rows = feats.where(F.col("key_set") == W.TRAIN).join(keys, "acct")
        out = rows.select("acct", F.col("label").cast("int").alias("label"),
                          F.col("is_unlabeled").cast("int"), *self.feature_cols)
        return FT.as_doubles(out, self.feature_cols)

    def raw_prediction_features(self, feats: DataFrame | None = None) -> DataFrame:
        feats = feats if feats is not None else self.features((W.PREDICT,))
        out = feats.where(F.col("key_set") == W.PREDICT).select("acct", *self.feature_cols)
        return FT.as_doubles(out, self.feature_cols)
