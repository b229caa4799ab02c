"""Writers of job outputs. Every write replaces its target whole."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

# Ids that look random take half the room that they need with Spark's default.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", order_by: list | None = None) -> None:
    """Write ``df`` to ``path``, replacing what was there.

    With ``order_by`` the rows are globally sorted first (range-partitioned),
    so reading the part files in name order yields that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer = writer.option("compression", COMPRESSION) if fmt == "parquet" else writer
        writer.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.format(fmt).load(path)


def write_json_document(spark: SparkSession, doc: dict, path: str) -> None:
    """Store one small JSON document as a one-row text table at ``path``."""
    spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def read_json_document(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])
