"""Ingest: typed, cleaned transfers, the two account-side legs of each transfer,
cleaned alerts and the de-duplicated list of accounts to score.

The fitted state of a ledger (which date column it uses, its first valid
date, the amount cap and the channel vocabulary) is computed once by
``fit_ledger`` with a handful of distributed aggregates and then applied to
every table as plain column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import CHANNEL_UNKNOWN, DEFAULT, Params
from ledgerlens.functions import text as T
from ledgerlens.functions.stats import clip
from ledgerlens.operators.joins import MAX_BROADCAST_ROWS
from ledgerlens.operators.quantiles import exact_quantiles

LEG_COLUMNS = [
    "acct", "counterparty", "txn_day", "txn_amt", "amt_in", "amt_out",
    "is_self_txn_num", "is_our_bank", "channel_type", "currency_bucket",
    "min_of_day", "min5_bin", "is_night", "is_peak",
]


@dataclass
class LedgerState:
    """What the ledger fixes for every later step."""

    date_kind: str                 # "text" (txn_date_raw) or "number" (txn_date)
    origin: dt.date | None         # earliest valid date when date_kind is "text"
    amount_cap: float | None       # clip bound of |amount|; None means no clipping
    n_amounts: int                 # non-null amounts the cap was computed from
    channels: list[str] = field(default_factory=list)

    def to_dict(self) -> dict:
        return {
            "date_kind": self.date_kind,
            "origin": self.origin.isoformat() if self.origin else None,
            "amount_cap": self.amount_cap,
            "n_amounts": self.n_amounts,
            "channels": list(self.channels),
        }

    @classmethod
    def from_dict(cls, d: dict) -> "LedgerState":
        origin = dt.date.fromisoformat(d["origin"]) if d.get("origin") else None
        return cls(d["date_kind"], origin, d.get("amount_cap"), d.get("n_amounts", 0),
                   list(d.get("channels", [])))


def date_kind_and_origin(df: DataFrame, raw: str, plain: str,
                         default: str | None = None) -> tuple[str, dt.date | None]:
    """Pick the table's date column and, for text dates, its earliest valid date.

    The text column is used whenever it holds any value, else the numeric one;
    the choice is made once for the whole table, never row by row. With neither
    holding a value, ``default`` is returned if given, else the call fails.
    """
    row = df.agg(
        F.count(raw).alias("n_raw"),
        F.count(plain).alias("n_plain"),
        F.min(T.parse_date_text(F.col(raw))).alias("origin"),
    ).first()
    if row["n_raw"] > 0:
        return "text", row["origin"]
    if row["n_plain"] > 0:
        return "number", None
    if default is not None:
        return default, None
    raise ValueError(f"neither {raw} nor {plain} holds a value")


def parsed_dates(df: DataFrame, raw: str = "txn_date_raw") -> DataFrame:
    """Distinct date texts with their parsed calendar date (null when invalid)."""
    return (df.where(F.col(raw).isNotNull()).groupBy(raw).count()
            .select(raw, T.parse_date_text(F.col(raw)).alias("iso")))


def day_number(kind: str, origin: dt.date | None, raw: str, plain: str) -> F.Column:
    """Day number of a row on the ledger's scale (day 0 is the earliest valid date)."""
    if kind == "text":
        if origin is None:
            return F.lit(None).cast("int")
        return F.datediff(T.parse_date_text(F.col(raw)), F.lit(origin)).cast("int")
    return F.col(plain).cast("int")


def amount_cap(tx: DataFrame, q: float = DEFAULT.amount_cap_q) -> tuple[float | None, int]:
    """Exact q-quantile of |txn_amt| over every row with an amount, and their number."""
    got = exact_quantiles(tx.select(F.abs("txn_amt").alias("abs_amt")), ["abs_amt"], [q])
    if "abs_amt" not in got:
        return None, 0
    n, vals = got["abs_amt"]
    return vals[0], n


def channel_vocabulary(tx: DataFrame) -> list[str]:
    """Every channel code of the ledger (missing read as UNK), UNK always included, sorted."""
    rows = tx.select(T.channel_code(F.col("channel_type")).alias("v")).distinct().collect()
    return sorted({r["v"] for r in rows} | {CHANNEL_UNKNOWN})


def fit_ledger(tx: DataFrame, params: Params = DEFAULT, dates: LedgerState | None = None) -> LedgerState:
    """Compute the ledger's date scale, unless ``dates`` has it, its amount cap and channel vocabulary."""
    kind, origin = (dates.date_kind, dates.origin) if dates else date_kind_and_origin(tx, "txn_date_raw", "txn_date")
    cap, n = amount_cap(tx, params.amount_cap_q)
    return LedgerState(kind, origin, cap, n, channel_vocabulary(tx))


def clean_accounts(tx: DataFrame) -> DataFrame:
    """Only the cleaned ids of payer and payee, for which nothing has to be known of the ledger."""
    return tx.select(*[T.clean_id(F.col(c)).alias(c) for c in ("from_acct", "to_acct")])


def clean_transactions(tx: DataFrame, state: LedgerState) -> DataFrame:
    """Typed, cleaned transfers: one row per ledger row, bad values as nulls."""
    m = T.minute_of_day(F.col("txn_time"))
    amt = F.col("txn_amt")
    if state.amount_cap is not None:
        amt = clip(amt, -state.amount_cap, state.amount_cap)
    return tx.select(
        T.clean_id(F.col("from_acct")).alias("from_acct"),
        T.clean_id(F.col("to_acct")).alias("to_acct"),
        day_number(state.date_kind, state.origin, "txn_date_raw", "txn_date").alias("txn_day"),
        m.alias("min_of_day"),
        T.five_minute_bin(m).alias("min5_bin"),
        T.night_flag(m).alias("is_night"),
        T.peak_flag(m).alias("is_peak"),
        amt.cast("double").alias("txn_amt"),
        T.self_transfer_code(F.col("is_self_txn")).alias("is_self_txn_num"),
        T.in_bank_flag(F.col("from_acct_type")).alias("from_is_our_bank"),
        T.in_bank_flag(F.col("to_acct_type")).alias("to_is_our_bank"),
        T.currency_bucket(F.col("currency_type")).alias("currency_bucket"),
        T.channel_code(F.col("channel_type")).alias("channel_type"),
    )


def all_legs(clean: DataFrame, day_col: str = "txn_day") -> DataFrame:
    """Two legs per transfer, before any row is dropped (payer first, then payee)."""
    shared = [day_col, "txn_amt", "is_self_txn_num", "channel_type", "currency_bucket",
              "min_of_day", "min5_bin", "is_night", "is_peak"]
    zero = F.lit(0.0)

    def side(acct, ctp, amt_in, amt_out, bank, name):
        return F.struct(
            F.col(acct).alias("acct"), F.col(ctp).alias("counterparty"),
            amt_in.alias("amt_in"), amt_out.alias("amt_out"),
            F.col(bank).alias("is_our_bank"), F.lit(name).alias("side"),
            *[F.col(c) for c in shared],
        )

    legs = clean.select(F.inline(F.array(
        side("from_acct", "to_acct", zero, F.col("txn_amt"), "from_is_our_bank", "payer"),
        side("to_acct", "from_acct", F.col("txn_amt"), zero, "to_is_our_bank", "payee"),
    )))
    cols = [day_col if c == "txn_day" else c for c in LEG_COLUMNS]
    return legs.select(*cols, "side")


def ledger_legs(clean: DataFrame) -> DataFrame:
    """Legs with an account and a day; a leg with no counterparty stays."""
    return with_account_and_day(all_legs(clean)).select(*LEG_COLUMNS)


def with_account_and_day(legs: DataFrame) -> DataFrame:
    """The legs that later steps can use."""
    return legs.where(F.col("acct").isNotNull() & F.col("txn_day").isNotNull())


def alerts_with_day(alerts: DataFrame, state: LedgerState) -> DataFrame:
    """Every alert row with its cleaned id and its day on the ledger's scale (maybe null)."""
    kind, _ = date_kind_and_origin(alerts, "event_date_raw", "event_date", state.date_kind)
    if kind != state.date_kind:
        raise ValueError("ledger and alerts hold different kinds of dates")
    return alerts.select(
        T.clean_id(F.col("acct")).alias("acct"),
        day_number(kind, state.origin, "event_date_raw", "event_date").alias("event_day"),
    )


def clean_alerts(alerts: DataFrame, state: LedgerState) -> DataFrame:
    """Alert rows with a cleaned account and a day; repeats stay."""
    return alerts_with_day(alerts, state).where(
        F.col("acct").isNotNull() & F.col("event_day").isNotNull())


def ledger_accounts(clean: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct cleaned ids on either side of any ledger row, whatever its date; only those in ``among``, a small table, if given."""
    ids = clean.select(F.explode(F.array("from_acct", "to_acct")).alias("acct")).where(F.col("acct").isNotNull())
    if among is not None:
        ids = ids.join(F.broadcast(among.select("acct")), "acct", "left_semi")
    return ids.distinct()


def clean_predict_list(pred: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Distinct cleaned ids to score with their input multiplicity and ledger presence.

    A list of bounded size is sent to the tasks that read the ledger, so that ids which aren't on it are never shuffled.
    """
    ids = (pred.select(T.clean_id(F.col("acct")).alias("acct"))
           .where(F.col("acct").isNotNull())
           .groupBy("acct").agg(F.count("*").alias("n_rows")))
    if clean is None:
        return ids
    n_ids = ids.count()
    known = ledger_accounts(clean, ids if n_ids <= MAX_BROADCAST_ROWS else None).withColumn("in_ledger", F.lit(1))
    return (ids.join(known, "acct", "left")
            .select("acct", "n_rows", F.coalesce("in_ledger", F.lit(0)).alias("in_ledger")))
