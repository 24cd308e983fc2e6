"""Packing of tokenised documents into fixed-length training sequences.

The packer is a grouping genetic algorithm: a solution is a set of filled bins,
and crossover hands over whole well-filled bins. Pieces are dealt into blocks of
a few thousand; each block is evolved on several islands, which pass their best
solution to a neighbour between epochs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.storage import stored
from basketflow.llm.tokens import token_pieces

BLOCK_PIECES = 4096
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6


def best_fit(lengths: list[int], items: list[int], bin_of: np.ndarray, fill: list[int], capacity: int) -> None:
    """Put each item, in the given order, into the fullest bin with room for it, or into a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for b, filled in enumerate(fill):
        if filled < capacity:
            by_room[capacity - filled].append(b)
            rooms |= 1 << (capacity - filled)
    for i in items:
        length = lengths[i]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        fill[b] += length
        bin_of[i] = b
        if room > length:
            by_room[room - length].append(b)
            rooms |= 1 << (room - length)


class Evolution:
    """One island: a population of solutions for one block of pieces."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: int):
        self.lengths, self.capacity = lengths, capacity
        self.listed = lengths.tolist()
        self.random = np.random.default_rng(seed)

    def fresh(self, noise: float) -> np.ndarray:
        """Best fit of the pieces from long to short, with lengths blurred for variety."""
        order = np.argsort(-self.lengths * (1 + noise * self.random.random(len(self.lengths))), kind="stable")
        bin_of = np.zeros(len(self.lengths), np.int32)
        best_fit(self.listed, order.tolist(), bin_of, [], self.capacity)
        return bin_of

    def fitness(self, bin_of: np.ndarray) -> tuple[int, float]:
        """Fewer bins first; then fuller full bins, which leave usable room in the rest."""
        fill = np.bincount(bin_of, self.lengths)
        return -len(fill), float(np.square(fill / self.capacity).sum())

    def _refit(self, bin_of: np.ndarray, loose: np.ndarray) -> np.ndarray:
        """Keep the bins of all other pieces and best-fit the loose ones."""
        out = np.full(len(bin_of), -1, np.int32)
        kept = ~loose
        _, out[kept] = np.unique(bin_of[kept], return_inverse=True)
        fill = np.bincount(out[kept], self.lengths[kept]).astype(int).tolist() if kept.any() else []
        items = np.flatnonzero(loose)
        items = items[np.argsort(-self.lengths[items], kind="stable")]
        best_fit(self.listed, items.tolist(), out, fill, self.capacity)
        return out

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins of the donor; bins that hold a piece twice go, and their other pieces are refitted."""
        fill = np.bincount(donor, self.lengths)
        good = np.flatnonzero(fill >= np.median(fill))
        chosen = self.random.choice(good, max(1, len(good) // 8), replace=False)
        injected = np.isin(donor, chosen)
        hit = np.isin(receiver, receiver[injected])
        child = np.where(injected, donor + receiver.max() + 1, receiver)
        return self._refit(child, hit & ~injected)

    def mutation(self, bin_of: np.ndarray) -> np.ndarray:
        """Empty the least filled bins and a few random ones."""
        fill = np.bincount(bin_of, self.lengths)
        count = max(2, len(fill) // 20)
        emptied = np.concatenate([np.argsort(fill)[:count], self.random.integers(0, len(fill), count)])
        return self._refit(bin_of, np.isin(bin_of, emptied))

    def run(self, settlers: list[np.ndarray]) -> np.ndarray:
        """Evolve from the given solutions and fresh ones; the best solution found."""
        population = settlers + [self.fresh(0.3 * k / POPULATION) for k in range(POPULATION - len(settlers))]
        bound = -math.ceil(self.lengths.sum() / self.capacity)
        for _ in range(GENERATIONS):
            population.sort(key=self.fitness, reverse=True)
            if self.fitness(population[0])[0] == bound:
                break
            a, b = self.random.permutation(POPULATION // 2 + 1)[:2]
            population[-1] = self.crossover(population[a], population[b])
            population[-2] = self.mutation(population[a])
        return max(population, key=self.fitness)


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "island", "lengths", "settlers"]).to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                island = Evolution(lengths, capacity, seed=row["block"] * 1009 + row["island"] * 31 + epoch)
                best = island.run([np.array(s, np.int32) for s in row["settlers"]])
                bins, filled = island.fitness(best)
                yield pa.record_batch({
                    "block": pa.array([row["block"]], pa.int64()), "island": pa.array([row["island"]], pa.int32()),
                    "bins": pa.array([-bins], pa.int32()), "filled": pa.array([filled], pa.float64()),
                    "solution": pa.array([best.tolist()], pa.list_(pa.int32()))})
    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces (``piece_row`` unique, ``length`` 1 to ``capacity``) to as few sequences as possible.

    Returns piece_row, sequence_id (the smallest piece_row in the sequence) and
    offset, the tokens before the piece in its sequence. Sequences have no gaps
    and may end short. No rows in give no rows out.
    """
    spark = pieces.sparkSession
    whole = pieces.filter(F.col("length") == capacity)
    parts = pieces.filter(F.col("length") < capacity)
    blocks = max(1, math.ceil(parts.count() / BLOCK_PIECES))
    tasks = min(blocks * ISLANDS, max(4 * spark.sparkContext.defaultParallelism,
                                      int(spark.conf.get("spark.sql.shuffle.partitions"))))
    dealt = stored(parts.groupBy(F.pmod(F.xxhash64("piece_row"), F.lit(blocks)).alias("block"))
                   .agg(F.sort_array(F.collect_list(F.struct("length", "piece_row"))).alias("items")))
    lengths = dealt.select("block", F.col("items.length").alias("lengths"),
                           F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    none = F.array().cast("array<array<int>>")
    states = None
    for epoch in range(EPOCHS):
        if states is None:
            islands = lengths.withColumn("settlers", none)
        else:
            settlers = (states.select("block", "solution", F.explode(F.array(
                F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island"))
                .groupBy("block", "island").agg(F.collect_list("solution").alias("settlers")))
            islands = lengths.join(settlers, ["block", "island"])
        states = stored(islands.repartition(tasks, "block", "island")
                        .mapInArrow(_epoch(capacity, epoch),
                                    "block long, island int, bins int, filled double, solution array<int>"))
    best = states.groupBy("block").agg(F.max_by("solution", F.struct(-F.col("bins"), "filled")).alias("solution"))
    placed = (dealt.join(best, "block")
              .select("block", F.inline(F.arrays_zip("items", "solution")))
              .select("items.length", "items.piece_row", F.struct("block", "solution").alias("bin"))
              .groupBy("bin").agg(F.sort_array(F.collect_list(F.struct("piece_row", "length"))).alias("held")))
    before = F.aggregate(F.slice("held.length", 1, F.col("pos")), F.lit(0).cast("long"), lambda a, x: a + x)
    return (placed.select("held", F.posexplode("held").alias("pos", "one"))
            .select(F.col("one.piece_row").alias("piece_row"), F.col("held")[0]["piece_row"].alias("sequence_id"),
                    before.alias("offset"))
            .unionByName(whole.select("piece_row", F.col("piece_row").alias("sequence_id"),
                                      F.lit(0).cast("long").alias("offset"))))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document is its
    text's ids followed by ``end_id``; null and empty texts have that id alone.
    Only documents longer than a sequence are cut. Returns one row per piece:
    doc_id, piece, start, length, ids_crc32 (of the little-endian 32-bit ids),
    sequence_id and offset. Repeated rows are packed like any others. For the
    ids themselves, join ``token_pieces`` on doc_id and piece.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id)
                    .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
                    .withColumn("piece_row", F.monotonically_increasing_id()))
    return (pieces.join(pack(pieces.select("piece_row", "length"), capacity), "piece_row")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"))
