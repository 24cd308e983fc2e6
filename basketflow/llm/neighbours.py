"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates unit vectors pseudo-randomly (three rounds of random signs and
a fast Hadamard transform) and names a bucket after the nearest signed axis. A
query looks into the buckets of its several nearest axes in every table, and all
vectors found there are ranked by their exact distance. Queries that meet fewer
vectors than they are due, as in small tables, are compared with all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.arrays import sorted_groups
from basketflow.llm.storage import stored

SLICE_ROWS = 200_000
QUERY_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = x.shape[1], 1
    while half < width:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), width)
        half *= 2
    return x


def axis_scores(vectors: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """Per vector, its coordinate along each signed axis after the table's rotation; the largest names the bucket."""
    width = 1 << max(0, math.ceil(math.log2(vectors.shape[1])))
    rotated = np.zeros((len(vectors), width))
    rotated[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([seed, table, width]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        rotated = hadamard(rotated * flips) / math.sqrt(width)
    return np.concatenate([rotated, -rotated], 1)


def usable(embedding: Column) -> Column:
    """True for vectors that have a direction: no null, infinite or NaN component, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


_PLACED = "width int, table int, code int, part int, is_query boolean, vec_id long, vector binary"


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, query flags and vectors of a batch, for one vector width at a time."""
    column = batch.column("embedding")
    widths = column.value_lengths().to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        part = batch.take(pa.array(rows))
        vectors = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield (part.column("vec_id").to_numpy(zero_copy_only=False),
               part.column("is_query").to_numpy(zero_copy_only=False), vectors.reshape(len(rows), width))


def _bucket_sizes(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, vectors in _by_width(batch):
                for table in range(tables):
                    codes, counts = np.unique(axis_scores(vectors, table).argmax(1), return_counts=True)
                    yield pa.record_batch({
                        "width": pa.array(np.full(len(codes), vectors.shape[1]), pa.int32()),
                        "table": pa.array(np.full(len(codes), table), pa.int32()),
                        "code": pa.array(codes, pa.int32()), "n": pa.array(counts, pa.int64())})
    return run


def _placed(tables: int, probes: int, slices: dict[tuple[int, int, int], int]):
    """Each vector in its bucket of every table, and each query in the buckets that it looks into."""
    def rows(ids, vectors, table, codes, parts, is_query) -> pa.RecordBatch:
        width = vectors.shape[1]
        offsets = np.arange(len(ids) + 1, dtype=np.int32) * (8 * width)
        return pa.record_batch({
            "width": pa.array(np.full(len(ids), width), pa.int32()), "table": pa.array(np.full(len(ids), table), pa.int32()),
            "code": pa.array(codes, pa.int32()), "part": pa.array(parts, pa.int32()),
            "is_query": pa.array(np.full(len(ids), is_query)), "vec_id": pa.array(ids, pa.int64()),
            "vector": pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(vectors))])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, is_query, vectors in _by_width(batch):
                for table in range(tables):
                    scores = axis_scores(vectors, table)
                    codes = scores.argmax(1)
                    split = np.array([slices[vectors.shape[1], table, c] for c in range(scores.shape[1])])
                    yield rows(ids, vectors, table, codes, np.arange(len(ids)) % np.maximum(split[codes], 1), False)
                    asked = np.flatnonzero(is_query)
                    looked = np.argsort(-scores[asked], axis=1, kind="stable")[:, :probes]
                    copies = split[looked].ravel()
                    of = np.repeat(np.repeat(asked, looked.shape[1]), copies)
                    part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    yield rows(ids[of], vectors[of], table, np.repeat(looked.ravel(), copies), part, True)
    return run


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, the ids and exact Euclidean distances of its k nearest vectors with another id, ties to smaller ids."""
    squares = np.square(vectors).sum(1)
    for at in range(0, len(queries), 64):
        block = queries[at:at + 64]
        rough = squares - 2 * block @ vectors.T + np.square(block).sum(1)[:, None]
        rough[query_ids[at:at + 64, None] == ids] = np.inf
        for q, query_id, row in zip(block, query_ids[at:at + 64], rough, strict=True):
            limit = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            slack = 1e-9 * (1 + squares.max(initial=0) + np.square(q).sum())
            close = np.flatnonzero((row <= limit + slack) & np.isfinite(row))
            distance = np.sqrt(np.square(vectors[close] - q).sum(1))
            order = np.lexsort((ids[close], distance))[:k]
            yield int(query_id), ids[close][order], distance[order]


def _ranked(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["width", "table", "code", "part"]):
            flags = group.column("is_query").to_numpy()
            if not flags.any() or flags.all():
                continue
            vectors = np.frombuffer(b"".join(group.column("vector").to_pylist())).reshape(len(flags), -1)
            ids = group.column("vec_id").to_numpy()
            found = list(nearest(vectors[flags], ids[flags], vectors[~flags], ids[~flags], k))
            yield pa.record_batch({
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                "vec_id": pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                "score": pa.array(np.concatenate([d for _, _, d in found]), pa.float64())})
    return run


def _as_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a given code and part in the form that ``_ranked`` takes."""
    for batch in batches:
        vectors = [np.array(v, np.float64) for v in batch.column("embedding").to_pylist()]
        yield pa.record_batch({
            "width": pa.array([len(v) for v in vectors], pa.int32()), "table": pa.array(np.zeros(len(vectors), np.int32)),
            **{c: batch.column(c) for c in ("code", "part", "is_query", "vec_id")},
            "vector": pa.array([v.tobytes() for v in vectors], pa.binary())})


def _compared(placed: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors of each query in every bucket that it shares with others."""
    bucket = ["width", "table", "code", "part"]
    return (placed.repartition(*bucket).sortWithinPartitions(*bucket)
            .mapInArrow(_ranked(k), "query_id long, vec_id long, score double"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 10, tables: int = 12, probes: int = 8) -> DataFrame:
    """The ``k`` nearest vectors of each query vector among all others: query_id, rank, vec_id, score.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is
    the Euclidean distance between the original vectors in double precision;
    ties go to the smaller vec_id. Vectors without a direction (null, all zero,
    or with a null or non-finite component), and rows without an id, take no
    part. Only vectors of one width are compared. Repeated rows count once, and
    rows with the query's id are never its neighbours.

    A query gets fewer than ``k`` rows only if there are no more candidates.

    More tables or probes find more neighbours and compare more vectors. Buckets
    over 200,000 rows are split into slices that each see the bucket's queries.
    """
    rows = (embeddings.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")))
    # At most tables x signed axes rows for each vector width.
    sizes = (rows.mapInArrow(_bucket_sizes(tables), "width int, table int, code int, n long")
             .groupBy("width", "table", "code").agg(F.sum("n").alias("n")).collect())
    slices: dict[tuple[int, int, int], int] = {}
    for width in {row["width"] for row in sizes}:
        axes = 2 << max(0, math.ceil(math.log2(width)))
        slices |= {(width, t, c): 0 for t in range(tables) for c in range(axes)}
    slices |= {(r["width"], r["table"], r["code"]): math.ceil(r["n"] / SLICE_ROWS) for r in sizes}
    found = stored(_best(_compared(rows.mapInArrow(_placed(tables, probes, slices), _PLACED), k), k))
    full = found.groupBy("query_id").count().filter(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = stored(rows.filter("is_query").select("vec_id", "embedding").join(full, "vec_id", "left_anti"))
    waiting = short.count()
    if not waiting:
        return found
    # Each block of queries meets every slice of the rows; widths are kept apart in _as_vectors.
    query_blocks, row_slices = -(-waiting // QUERY_ROWS), -(-sum(r["n"] for r in sizes if r["table"] == 0) // SLICE_ROWS)
    block, part = F.pmod(F.hash("vec_id"), F.lit(query_blocks)), F.pmod(F.xxhash64("vec_id"), F.lit(row_slices)).cast("int")
    asked = short.select("vec_id", "embedding", F.lit(True).alias("is_query"), block.alias("code"),
                         F.explode(F.sequence(F.lit(0), F.lit(row_slices - 1))).alias("part"))
    others = rows.select("vec_id", "embedding", F.lit(False).alias("is_query"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("code"), part.alias("part"))
    rest = _best(_compared(asked.unionByName(others).mapInArrow(_as_vectors, _PLACED), k), k)
    return found.join(full, found["query_id"] == full["vec_id"], "left_semi").unionByName(rest)
