"""Global order statistics without funnelling a table through one task.

A window with no partition key, or one partitioned by a two-valued label,
sorts everything in a single task. ``prefix_sums`` range-partitions the rows on
the sort order instead, checkpoints them so that partition contents are fixed,
adds up each (partition, group) slice, turns the slice totals into offsets
with a window whose groups hold one row per partition, and finishes with a
running sum inside each range partition. Row numbers and ranks are prefix sums
of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

_POS_BITS = 33


def prefix_sums(df: DataFrame, order: list[Column], values: dict[str, Column],
                group_cols: list[str] | None = None, keep_index: str | None = None,
                least: dict[str, Column] | None = None) -> DataFrame:
    """Add ``<name>_before`` columns: the sum of each value over earlier rows of the group.

    For the values in ``least`` it is their minimum instead, null on a group's first row.
    ``order`` must be a total order within each group (end it with a unique key)
    so the result does not depend on partitioning.
    """
    group_cols, least = list(group_cols or []), least or {}
    full_order = [F.col(g).asc() for g in group_cols] + list(order)
    combine = {**{n: F.sum for n in values}, **{n: F.min for n in least}}
    staged = df
    for name, expr in {**values, **least}.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    sorted_df = (
        staged.repartitionByRange(*full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_pos", _POS_BITS))
    )
    sorted_df = materialize(sorted_df)
    slice_keys = ["_part"] + group_cols
    totals = sorted_df.groupBy(*slice_keys).agg(
        *[total(f"_v_{n}").alias(f"_t_{n}") for n, total in combine.items()]
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    ) if group_cols else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *slice_keys,
        *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in values],
        *[F.min(f"_t_{n}").over(earlier).alias(f"_o_{n}") for n in least],
        F.count("*").over(earlier).alias("_o_slices"),
    ).where("_o_slices > 0")
    within = Window.partitionBy(*slice_keys).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only the first group of a partition can have begun in an earlier one, so there is at most one
    # offset a partition. Group keys may be null; match them null-safely.
    right = F.broadcast(offsets.withColumnsRenamed({k: f"_o_{k}" for k in slice_keys}))
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in slice_keys]
    out = sorted_df.join(right, cond, "left")
    for n in values:
        out = out.withColumn(
            f"{n}_before",
            F.coalesce(f"_o_{n}", F.lit(0)) + F.coalesce(F.sum(f"_v_{n}").over(within), F.lit(0)),
        )
    for n in least:
        out = out.withColumn(f"{n}_before", F.least(f"_o_{n}", F.min(f"_v_{n}").over(within)))
    drop = [c for c in out.columns if c.startswith(("_v_", "_t_", "_o_"))] + ["_part"]
    if keep_index:
        out = out.withColumnRenamed("_pos", keep_index)
    else:
        drop.append("_pos")
    return out.drop(*drop)


def row_number(df: DataFrame, order: list[Column], name: str,
               group_cols: list[str] | None = None) -> DataFrame:
    """1-based position of each row in ``order`` within its group."""
    out = prefix_sums(df, order, {"_one": F.lit(1).cast("long")}, group_cols)
    return out.withColumn(name, F.col("_one_before") + 1).drop("_one_before")
