"""Scans of the raw tables: select by column name, then cast to declared types.

Inputs may be Parquet or CSV. CSV is read with every column as text, so that
codes such as ``01`` or ``0930`` keep their leading zeros; columns a file lacks
are added as typed nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.stats import nan_to_null

# Raw ledger columns and the types the jobs read them as.
TRANSACTION_COLUMNS = {
    "from_acct": "string",
    "to_acct": "string",
    "txn_date": "int",
    "txn_date_raw": "string",
    "txn_time": "string",
    "txn_amt": "double",
    "is_self_txn": "string",
    "from_acct_type": "string",
    "to_acct_type": "string",
    "currency_type": "string",
    "channel_type": "string",
}
ALERT_COLUMNS = {"acct": "string", "event_date": "int", "event_date_raw": "string"}
PREDICT_COLUMNS = {"acct": "string"}
MODEL_SCORE_COLUMNS = {
    "acct": "string",
    "split": "string",
    "fold": "int",
    "label": "int",
    "model": "string",
    "prob": "double",
}
# Tokens a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

REQUIRED_TRANSACTION = ("from_acct", "to_acct")


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in folder ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def _read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def _typed(raw: DataFrame, columns: dict[str, str], fmt: str) -> DataFrame:
    present = set(raw.columns)
    out = []
    for name, dtype in columns.items():
        if name in present:
            c = F.col(name)
            if fmt == "csv":
                c = F.when(~c.isin(*CSV_NULL_TOKENS), c)
                c = c.try_cast(dtype) if dtype != "string" else c
            elif dict(raw.dtypes)[name] != dtype:
                c = c.try_cast(dtype)
            if dtype == "double":
                c = nan_to_null(c)
        else:
            c = F.lit(None).cast(dtype)
        out.append(c.alias(name))
    return raw.select(*out)


def read_table(spark: SparkSession, path: str, columns: dict[str, str], fmt: str = "parquet",
               required: tuple[str, ...] = ()) -> DataFrame:
    """Read ``path`` and return exactly ``columns`` with their declared types."""
    raw = _read_raw(spark, path, fmt)
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: required column(s) missing: {', '.join(missing)}")
    return _typed(raw, columns, fmt)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A small export in one file with one row group would otherwise parse in a
    single task. A large ledger already scans in many partitions and is left
    alone, so this never adds a shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw ledger; repeated rows stay, since each is a real transfer."""
    raw = _read_raw(spark, path, fmt)
    missing = [c for c in REQUIRED_TRANSACTION if c not in raw.columns]
    if missing or not ({"txn_date", "txn_date_raw"} & set(raw.columns)):
        raise ValueError(f"{path}: ledger lacks a required column (ids and a date column)")
    return _typed(raw, TRANSACTION_COLUMNS, fmt)


def read_alerts(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """Alert rows; with no path, an empty table of the same schema."""
    if path is None:
        schema = ", ".join(f"{k} {v}" for k, v in ALERT_COLUMNS.items())
        return spark.createDataFrame([], schema)
    return read_table(spark, path, ALERT_COLUMNS, fmt, required=("acct",))


def read_predict_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The accounts to score; only the id column is read."""
    return read_table(spark, path, PREDICT_COLUMNS, fmt, required=("acct",))


def read_model_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per (account, split, model) probabilities written by a model stage."""
    return read_table(spark, path, MODEL_SCORE_COLUMNS, fmt, required=("acct", "prob"))
