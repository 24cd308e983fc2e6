"""Ordered scans that stay distributed: positions within groups and carry-forward of values.

A plain window partitioned by a group puts the whole group in one task, and
an unpartitioned window puts everything in one task.  These helpers range-
partition by (group, order) instead, compute each partition's local result,
and fix it up with a tiny per-partition summary, so a hot group is spread
over as many tasks as its size needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars, materialise


def _ordered(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows in range partitions, saved with the number of their partition and their place in the scan.

    Spark draws the bounds of ranges from a sample and merges small partitions,
    so two steps that each deal the rows would number them differently. They
    read this copy instead.
    """
    place = F.monotonically_increasing_id()  # counts up within a partition, whose number is in the upper 31 bits
    return (df.repartitionByRange(*(keys + order)).sortWithinPartitions(*(keys + order)).withColumn("_place", place)
            .withColumn("_part", F.shiftright("_place", 33)).transform(materialise))


def row_positions(df: DataFrame, order: Sequence[str], group: Sequence[str] = (), out: str = "_pos") -> DataFrame:
    """Zero-based position of each row within its group by ``order`` (which must be a total order)."""
    keys, order = list(group), list(order)
    if not keys:
        df = df.withColumn("_grp", F.lit(0))
        keys = ["_grp"]
    parted = _ordered(df, keys, order)
    # A group's rows are consecutive within a partition, so their places give their order there.
    counts = parted.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_place").alias("_first"))
    earlier = F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The offsets table has about one row per (range partition, group); AQE
    # broadcasts it when it is small and shuffles it otherwise.
    offsets = counts.select("_part", *keys, (earlier - F.col("_first")).alias("_offset"))
    out_df = (parted.join(offsets, ["_part"] + keys)
              .withColumn(out, F.col("_place") + F.col("_offset"))
              .drop("_part", "_place", "_offset"))
    return out_df.drop("_grp") if "_grp" in out_df.columns else out_df


def last_before(df: DataFrame, group: Sequence[str], order: str, value: Column, out: str) -> DataFrame:
    """The last non-null ``value`` among earlier rows of the same group (strictly before, by ``order``)."""
    keys = list(group)
    parted = _ordered(df.withColumn("_val", value), keys, [order])
    w_local = Window.partitionBy("_part", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local_last", F.last("_val", ignorenulls=True).over(w_local))
    summary = (parted.filter(F.col("_val").isNotNull()).groupBy("_part", *keys)
               .agg(F.max_by("_val", order).alias("_part_last")))
    # Partitions with no non-null value of their own still inherit from earlier ones.
    spine = parted.select("_part", *keys).distinct().join(summary, ["_part"] + keys, "left")
    spine = spine.withColumn("_carry", F.last("_part_last", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    return (local.join(spine.select("_part", *keys, "_carry"), ["_part"] + keys, "left")
            .withColumn(out, F.coalesce("_local_last", "_carry"))
            .drop("_part", "_place", "_val", "_local_last", "_carry"))


def exact_quantile_positions(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """Rows with their zero-based rank by ``value`` and the group's non-null count ``_n``."""
    keys = list(group)
    rows = df.filter(F.col(value).isNotNull())
    rows = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranked = row_positions(rows, [value, "_tie"], keys)
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if keys else \
        rows.agg(F.count(F.lit(1)).alias("_n"))
    if keys:
        return ranked.join(F.broadcast(counts), keys).drop("_tie")
    return attach_scalars(ranked, counts).drop("_tie")
