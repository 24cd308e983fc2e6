"""Removing lines that many documents share, such as menus and footers.

Two Bloom filters, for lines seen in one document and in at least two, are built
where the texts are read and merged in segments. Only lines that the second one
suspects are shuffled, to count them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.arrays import sorted_groups
from basketflow.llm.storage import stored

SEGMENT_BITS = 1 << 20
HELD_KEYS = 2_000_000


def line_keys(text: bytes | None) -> list[bytes]:
    """Every line without ASCII white space at its ends and with A-Z in lower case; one empty line for null."""
    return [line.strip().lower() for line in (text or b"").split(b"\n")]


def _places(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """The two bits of each key in a filter of ``filter_bits`` (a power of two, at most 2^32), one row per key."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes, hashes >> np.uint64(32)], 1) & np.uint64(filter_bits - 1)


def _seen(filter_bits: int):
    """The bits set by a task's documents, by segment: those set once, and those set more often."""
    def pack(keys: list[bytes]) -> pa.RecordBatch:
        places, times = np.unique(_places(keys, filter_bits), return_counts=True)
        segment = (places // SEGMENT_BITS).astype(np.int32)
        cuts = np.append(np.flatnonzero(np.diff(segment, prepend=-1)), len(places)).tolist()
        inside = (places % SEGMENT_BITS).astype(np.uint32)
        rows = [(inside[a:b][times[a:b] == 1].tobytes(), inside[a:b][times[a:b] > 1].tobytes()) for a, b in zip(cuts, cuts[1:])]
        return pa.record_batch({"segment": pa.array(segment[cuts[:-1]]), "once": pa.array([r[0] for r in rows], pa.binary()),
                                "again": pa.array([r[1] for r in rows], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                held += {key for key in line_keys(text.as_py()) if key}
                if len(held) > HELD_KEYS:
                    yield pack(held)
                    held = []
        if held:
            yield pack(held)
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of lines seen at least twice, for each segment that has any."""
    for group in sorted_groups(batches, ["segment"]):
        once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
        for seen, again in zip(group.column("once"), group.column("again"), strict=True):
            seen, again = (np.frombuffer(x.as_py(), np.uint32) for x in (seen, again))
            twice[seen[once[seen]]] = True
            once[seen] = True
            once[again] = twice[again] = True
        yield pa.record_batch({"segment": group.column("segment")[:1].combine_chunks(), "bits": pa.array([np.packbits(twice).tobytes()])})


def repeated_line_filter(docs: DataFrame, filter_bits: int) -> np.ndarray:
    """A Bloom filter of ``filter_bits`` bits that holds every line found in at least two rows of ``docs``."""
    segments = (docs.select("text").mapInArrow(_seen(filter_bits), "segment int, once binary, again binary")
                .repartition("segment").sortWithinPartitions("segment").mapInArrow(_merged, "segment int, bits binary"))
    bits = np.zeros((-(-filter_bits // SEGMENT_BITS), SEGMENT_BITS // 8), np.uint8)
    for row in segments.collect():  # as large as the filter together, however many lines there are
        bits[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _suspects(text: Column, repeated: Broadcast, filter_bits: int) -> Column:
    """Per text, its lines that the filter holds: place, key, and whether the key is new in the text."""
    kind = "array<struct<line:int,first:boolean,key:string>>"

    def run(texts: pa.Array) -> pa.Array:
        bits = repeated.value
        found = [line_keys(text.as_py()) for text in texts.cast(pa.binary())]
        at = _places([key for keys in found for key in keys], filter_bits)
        held = ((bits[at >> np.uint64(3)] >> (7 - (at & np.uint64(7)).astype(np.uint8))) & 1).all(1).tolist()
        out, start = [], 0
        for keys in found:
            seen: set[bytes] = set()
            rows = []
            for line, (key, suspected) in enumerate(zip(keys, held[start:start + len(keys)], strict=True)):
                if suspected and key:
                    rows.append({"line": line, "first": key not in seen, "key": key.decode()})
                    seen.add(key)
            out.append(rows)
            start += len(keys)
        return pa.array(out, pa.list_(pa.struct({"line": pa.int32(), "first": pa.bool_(), "key": pa.string()})))

    return F.arrow_udf(run, kind)(text)


def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    kept = []
    for text, lines in zip(texts.cast(pa.binary()), gone.to_pylist(), strict=True):
        drop = set(lines)
        kept.append(b"\n".join(line for i, line in enumerate(text.as_py().split(b"\n")) if i not in drop))
    return pa.array(kept, pa.binary()).cast(pa.string())


def drop_common_lines(docs: DataFrame, least_documents: int = 10, keep_first: bool = False, filter_bits: int = 1 << 28) -> DataFrame:
    """Remove lines that at least ``least_documents`` (two or more) rows of ``docs`` hold, in all of them.

    Lines are compared without white space at their ends and without the case of
    A-Z; empty ones always stay. With ``keep_first``, a common line stays at its
    first place: in the row with the smallest doc_id (null first), at its first line
    there. Keeps all rows and columns and adds n_lines (before), n_dropped and
    kept_text, which replace columns of those names. A null text counts as one
    empty line and gives an empty text. Repeated rows count as documents of their
    own. Very long texts are taken whole; an empty table stays empty.

    ``filter_bits`` (a power of two, 2^20 to 2^32) bounds what each worker and the
    driver hold. Some 4 bits per line keep false suspects rare; with fewer, more
    lines are shuffled, and results stay the same.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_line_filter(docs, filter_bits))
    # The given columns travel in a struct, so that no name clashes with those used here.
    given = docs.drop("n_lines", "n_dropped", "kept_text")
    rows = stored(given.select(F.struct(*[F.col(f"`{c}`") for c in given.columns]).alias("given"), F.monotonically_increasing_id().alias("row"))
                  .withColumn("suspects", _suspects(F.col("given.text"), repeated, filter_bits))
                  .withColumn("suspected", F.size("suspects") > 0))
    suspects = rows.filter("suspected").select("row", "given.doc_id", F.explode("suspects").alias("s")).select("row", "doc_id", "s.*")
    place = F.struct("doc_id", "row", "line")
    # Written out, so that the join below reads both sides from plain shuffles and Spark can split the rows of a very common line.
    common = stored(suspects.groupBy("key").agg(F.count_if("first").alias("n"), F.min(place).alias("place"))
                    .filter(F.col("n") >= least_documents).select("key", "place"))
    gone = suspects.join(common, "key")
    if keep_first:
        gone = gone.filter((F.col("row") != F.col("place.row")) | (F.col("line") != F.col("place.line")))
    gone = gone.groupBy("row").agg(F.collect_list("line").alias("gone"))
    # Texts without a suspected line aren't moved.
    settled = rows.filter("suspected").join(gone, "row", "left").unionByName(rows.filter("not suspected"), allowMissingColumns=True)
    text = F.coalesce("given.text", F.lit(""))
    return settled.select(
        "given.*", (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("gone").isNull(), text).otherwise(F.arrow_udf(_without, "string")(text, F.coalesce("gone", F.array().cast("array<int>")))).alias("kept_text"))
