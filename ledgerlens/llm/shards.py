"""Shards of a corpus in random order, by an external shuffle in two passes.

The first pass scatters documents by seeded hashes: to a shard, and within it to one
of several buckets that each fit in memory. The second pass shuffles every bucket by
Fisher-Yates with a seed of its own and writes it. Read bucket after bucket, a shard
is in uniformly random order, and no task ever holds more than a bucket.

A document's shard is the one with the highest hash of id and shard number, so it
depends on the id and the number of shards alone, and a further shard takes its share
of documents from all others without moving any between them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.operators.joins import broadcast_if_small

SEED = 17
BUCKET_BYTES = 16 << 20
OWN_COLUMNS = {"shard", "bucket", "position", "first", "slot"}


def shard_of(key: Column, shards: int) -> Column:
    """Number of the shard, from 0, whose hash with ``key`` is the highest."""
    numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    return F.array_max(F.transform(numbers, lambda s: F.struct(F.xxhash64(F.lit(SEED), key, s).alias("h"), s.alias("s"))))["s"]


def _without_clashes(documents: DataFrame) -> DataFrame:
    """``documents`` with underscores after column names that the shard table needs for itself."""
    taken = OWN_COLUMNS | {name.lower() for name in documents.columns}
    for name in documents.columns:
        if name.lower() in OWN_COLUMNS:
            fresh = f"{name}_"
            while fresh.lower() in taken:
                fresh += "_"
            taken.add(fresh.lower())
            documents = documents.withColumnRenamed(name, fresh)
    return documents


def write_shards(documents: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = BUCKET_BYTES) -> StructType:
    """Write all columns and rows of ``documents`` in shuffled shards at ``path``; returns the table's schema.

    The table is partitioned by ``shard`` and has ``bucket`` and ``position`` beside the documents'
    columns. A document column with a name in ``OWN_COLUMNS`` gets an underscore at its end. Equal ids share a shard, as do all null ids.
    """
    documents = _without_clashes(documents)
    total = documents.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 8)).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    # All rows of one id may be too many for a bucket, so the text takes part in choosing it.
    bucket = F.pmod(F.xxhash64(F.lit(SEED + 1), id_col, F.xxhash64(text_col)), F.lit(buckets)).cast("int")
    placed = documents.select("*", shard_of(F.col(id_col), shards).alias("shard"), bucket.alias("bucket"))

    def shuffled(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in any order; sorted first, they end up in the same order every time.
        rows = rows.sort_values([id_col, text_col], kind="stable")
        order = np.random.default_rng([SEED, *map(int, key)]).permutation(len(rows))
        return rows.iloc[order].assign(position=np.arange(len(rows)))

    schema = StructType([*placed.schema, StructField("position", LongType())])
    (placed.groupBy("shard", "bucket").applyInPandas(shuffled, schema)
     .sortWithinPartitions("shard", "bucket", "position").write.partitionBy("shard").parquet(path))
    return schema


def read_shards(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The written table with ``slot``, the place in the shard from 0, for bucket and position.

    ``schema`` is what ``write_shards`` returned; a table without any rows can't be read without it.
    """
    table = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    sizes = table.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    return (table.join(broadcast_if_small(starts, starts.count()), ["shard", "bucket"])
            .withColumn("slot", F.col("first") + F.col("position")).drop("bucket", "position", "first"))
