"""Dealing documents into shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.storage import stored

STEP_BITS = 8
HASH_BITS = 120


def _prefix(depth: Column | int) -> Column:
    return F.substring(F.col("bits"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def shard_documents(docs: DataFrame, most_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add to each document its shard: ``shard`` (hash prefix as bits), ``depth`` (their number) and ``n_bytes``.

    All rows and columns are kept, so shards can be written by partitioning on ``shard``.

    The directory starts as one bucket; only a bucket over ``most_bytes`` of text
    is split, on the next bit of its rows' hashes, until every shard fits. A
    single document over the limit has a shard of its own. The first 60 bits
    come from the key, so rows of one key stay together unless they alone exceed
    a shard; the next 60 come from the row. Null texts have no bytes, and null
    keys hash like any other key. Columns of the same names are replaced.
    """
    def bits(*columns: Column) -> Column:
        return F.substring(F.lpad(F.conv(F.hex(F.xxhash64(*columns)), 16, 2), 64, "0"), 5, 60)

    given = docs.drop("shard", "depth", "n_bytes")
    # The given columns travel in a struct, so that no name clashes with those used here.
    rows = stored(given.select(F.struct(*[F.col(f"`{c}`") for c in given.columns]).alias("given"),
                               F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                               F.monotonically_increasing_id().alias("row")))
    hashed = stored(rows.select("row", "n_bytes", F.concat(bits(F.lit("key"), F.col(f"given.`{key}`")), bits(F.col("row"))).alias("bits")))
    placed, open_rows, depth = None, hashed, 0
    while True:
        # Sizes of all buckets one step of bits deeper; a bucket has at most 2^8 of these cells.
        cells = open_rows.groupBy(_prefix(depth + STEP_BITS).alias("cell")).agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n"))
        fits = []
        for d in range(depth, depth + STEP_BITS + 1):
            bucket = Window.partitionBy(F.substring("cell", 1, depth), F.substring("cell", 1, d))
            cells = cells.withColumn(f"fits_{d}", (F.sum("size").over(bucket) <= most_bytes) | (F.sum("n").over(bucket) == 1))
            fits.append(F.when(F.col(f"fits_{d}"), d))
        cells = stored(cells.select("cell", F.coalesce(*fits).alias("depth")))
        dealt = open_rows.withColumn("cell", _prefix(depth + STEP_BITS)).join(cells, "cell")
        done = dealt.filter(F.col("depth").isNotNull()).select("row", _prefix(F.col("depth")).alias("shard"), "depth")
        placed = done if placed is None else placed.unionByName(done)
        depth += STEP_BITS
        open_rows = dealt.filter(F.col("depth").isNull()).select("row", "n_bytes", "bits")
        if depth < HASH_BITS and not cells.filter(F.col("depth").isNull()).isEmpty():
            continue
        # Rows whose hashes are equal to the last bit are told apart by their numbers.
        alone = open_rows.select("row", F.concat("bits", F.lpad(F.bin("row"), 64, "0")).alias("shard"), F.lit(HASH_BITS + 64).alias("depth"))
        return (rows.join(placed.unionByName(alone), "row").select("given.*", "n_bytes", "shard", "depth"))
