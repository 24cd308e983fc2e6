"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (global statistics) to every row.

    The one-row side is broadcast on a constant key, so the fact side is
    neither shuffled nor multiplied.
    """
    key = "__scalar_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. within each partition by ``order`` and keep the first ``n``.

    Filtering directly on ``row_number`` lets Spark plan a per-partition
    group limit before the window, so only n rows per key survive early.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if n is not None:
        out = out.filter(F.col(rank_col) <= n)
    return out


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over all cores, three tasks for each.

    For costly work per row after a shuffle: Spark sizes tasks by their bytes,
    so a few megabytes of text would keep a few cores busy for long.
    """
    return df.repartition(3 * df.sparkSession.sparkContext.defaultParallelism)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Used instead of in-memory caching for intermediates that several steps
    read: the copy survives executor loss, cuts the lineage, and does not
    hold executor memory after the job.
    """
    from basketflow.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
