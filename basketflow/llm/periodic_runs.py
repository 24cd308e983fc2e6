"""Finding stretches of words that repeat with a fixed period, as in looping or templated text.

The search builds a dictionary of basic factors: for widths 1, 2, 4, ... every
factor of that many words gets a number, equal factors the same one. Where
neighbouring factors all recur after the same distance, that distance is a period.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

BLOCK_WORDS = 200_000
_RUNS = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))


def runs_in(words: np.ndarray, least_length: int = 6, least_periods: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal periodic stretch of ``words`` (numbers that stand for words).

    A stretch counts from ``least_length`` words and ``least_periods`` (at least 3) periods.

    With a factor at least as long as the smallest period q, the next occurrence
    inside a run is exactly q words on. So at the first width >= q, the places of a
    run whose successor is q away are neighbours, and the last of them with its
    factor and that distance ends where the run ends: each run is met once.
    Factors that occur once can't be part of longer ones that recur, and drop out.
    """
    size, width, found = len(words), 1, []
    at = np.arange(size)
    names = words.astype(np.int64)
    while len(at) and width // 2 * least_periods < size:
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        alike = names[1:] == names[:-1]
        number = np.cumsum(np.append(False, ~alike))
        distance = np.zeros(size + 1, np.int64)
        distance[at[:-1][alike]] = np.diff(at)[alike]
        distance[(distance <= width // 2) | (distance > width)] = 0
        edges = np.flatnonzero(np.diff(distance, prepend=0))
        first, end = edges[distance[edges] > 0], edges[1:][distance[edges[:-1]] > 0]
        period = distance[first]
        length = end - first - 1 + width + period
        kept = length >= np.maximum(least_length, least_periods * period)
        found.append((first[kept], length[kept], period[kept]))
        recurs = np.append(alike, False) | np.append(False, alike)
        name_of = np.full(size + width, -1)
        name_of[at[recurs]] = number[recurs]
        at = np.sort(at[recurs])
        at = at[name_of[at + width] >= 0]
        names = name_of[at] * size + name_of[at + width]
        width *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _block(texts: list[list[bytes]], least_length: int, least_periods: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each list of words, and its words without repetitions as one text."""
    sizes = np.array([len(words) for words in texts])
    begin = np.cumsum(sizes) - sizes
    known = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    number = known.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # Words of different texts get different numbers, so no run crosses from one text into the next.
    start, length, period = runs_in(np.repeat(np.arange(len(texts)), sizes) * len(known.dictionary) + number, least_length, least_periods)
    owner = np.searchsorted(begin, start, "right") - 1
    change = np.zeros(len(number) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    stays = np.cumsum(change[:-1]) == 0
    collapsed = [b" ".join(words if stays[a:a + n].all() else compress(words, stays[a:a + n].tolist()))
                 for words, a, n in zip(texts, begin.tolist(), sizes.tolist(), strict=True)]
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - begin[owner], length, period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.binary()).cast(pa.string())


def find_periodic_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """Adds ``runs`` (start, length, period), sorted by start and period, and ``collapsed_text`` to ``docs``.

    Words are separated by ASCII white space and compared exactly; a run is a
    maximal stretch of at least ``least_length`` words and ``least_periods`` of its
    smallest period, numbered from word 0. ``collapsed_text`` holds the words by
    single blanks, where each run keeps only its first period. Null, empty and
    blank texts have no runs and collapse to an empty text; repeated rows each get
    their result. Texts are taken whole, in the task that reads them, without a
    shuffle. Columns named like the added ones are replaced; an empty table stays empty.
    """
    docs = docs.drop("runs", "collapsed_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            at, held, size = 0, [], 0
            for row, text in enumerate(texts, 1):
                held.append((text.as_py() or b"").split())
                size += len(held[-1])
                if size >= BLOCK_WORDS or row == batch.num_rows:
                    part = batch.slice(at, row - at)
                    runs, collapsed = _block(held, least_length, least_periods)
                    yield part.append_column("runs", runs).append_column("collapsed_text", collapsed)
                    at, held, size = row, [], 0

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("runs", _RUNS), StructField("collapsed_text", StringType())]))


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``find_periodic_runs``: how many runs, the one with most periods, and digests of all runs and of the collapsed text.

    Ties go to the smaller start, then period; without a run, start, length, period and exponent_milli are null.
    """
    def better(best, r):
        return F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)

    none = F.lit(None).cast(_RUNS.elementType)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", F.aggregate("runs", none, better))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256")))
