"""Pair co-occurrence counts without emitting every pair of every basket.

Rows (group, item) are partitioned by group and sorted; each task turns a
chunk of whole groups into a 0/1 group-by-item matrix and multiplies it with
its own transpose, emitting one partial count per item pair per chunk.
Spark then sums the partial counts with a map-side combine.  A group with
hundreds of items costs one matrix row instead of a quadratic row fan-out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000


def _pairs_from_chunk(groups: np.ndarray, items: np.ndarray) -> pd.DataFrame:
    g_codes, _ = pd.factorize(groups)
    i_codes, i_uniques = pd.factorize(items)
    m = np.zeros((g_codes.max() + 1, len(i_uniques)), dtype=np.float32)
    m[g_codes, i_codes] = 1.0
    co = m.T @ m
    a, b = np.nonzero(np.triu(co, k=1))
    ia, ib = np.asarray(i_uniques)[a], np.asarray(i_uniques)[b]
    lo = np.minimum(ia, ib)
    hi = np.maximum(ia, ib)
    return pd.DataFrame({"item_a": lo.astype(np.int64), "item_b": hi.astype(np.int64),
                         "shared": co[a, b].astype(np.int64)})


def _partition_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        # Hold back the last group: its rows may continue in the next batch.
        last = pdf["grp"].iloc[-1]
        done = pdf[pdf["grp"] != last]
        carry = pdf[pdf["grp"] == last]
        if len(done) >= CHUNK_ROWS or (len(done) and len(carry) > CHUNK_ROWS):
            yield _pairs_from_chunk(done["grp"].to_numpy(), done["item"].to_numpy())
        elif len(done):
            carry = pdf
    if carry is not None and not carry.empty:
        yield _pairs_from_chunk(carry["grp"].to_numpy(), carry["item"].to_numpy())


def cooccurrence(rows: DataFrame, group_col: str, item_col: str, partitions: int | None = None) -> DataFrame:
    """Number of groups holding both items, for every item pair (item_a < item_b) with one.

    ``rows`` must hold distinct (group, item) pairs with long item ids.
    """
    base = rows.select(F.col(group_col).alias("grp"), F.col(item_col).cast("long").alias("item"))
    spread = base.repartition(partitions, "grp") if partitions else base.repartition("grp")
    partial = spread.sortWithinPartitions("grp").mapInPandas(
        _partition_pairs, "item_a long, item_b long, shared long")
    return partial.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))
