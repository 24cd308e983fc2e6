"""Removing long byte passages that occur earlier in a corpus.

Every window of ``length`` bytes has an anchor: the smallest hash among the short
grams inside it. Neighbouring windows mostly share theirs and form a run, and
equal windows always have equal anchors, wherever they stand. So runs are brought
together by anchor. Runs with equal bytes are settled by hash; of the others,
only those that share an anchor are compared as text, by a Burrows-Wheeler
transform of a bounded block and breadth-first backward extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.arrays import prefix_sums, row_chunks, span_hashes, text_buffer
from basketflow.llm.names import keeps_private_columns
from basketflow.llm.storage import stored

GRAM = 32
BLOCK_BYTES = 1 << 20
LARGE_ANCHOR = 20_000
_RUN = "anchor long, content long, doc_id long, doc_key long, start long, windows long"


def window_anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    least, span = grams, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def text_runs(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor, as arrays: row, start in the row's bytes, number of windows, anchor, hash of the run's bytes."""
    data, starts = text_buffer(column)
    for lo, hi in row_chunks(starts):
        part, at = data[starts[lo]:starts[hi]], starts[lo:hi + 1] - starts[lo]
        if len(part) < length:
            continue
        sums = prefix_sums(part)
        place = np.arange(len(part) - GRAM + 1)
        grams = span_hashes(sums, place, place + GRAM)
        anchors = window_anchors(grams, length - GRAM + 1)
        last = at[1:] - length + 1  # first place of each row where no window fits any more
        # A run also ends where its anchor's first occurrence leaves the window, so no run holds two equal windows.
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1,
                                         np.flatnonzero(grams[:len(anchors)] == anchors) + 1, at[:-1], last[last > 0], [len(anchors)]]))
        cuts = cuts[cuts <= len(anchors)]
        first, end = cuts[:-1], cuts[1:]
        row = np.searchsorted(at, first, "right") - 1
        fits = first < last[row]
        first, end, row = first[fits], end[fits], row[fits]
        yield (row + lo, first - at[row], end - first, anchors[first].view(np.int64),
               span_hashes(sums, first, end + length - 1).view(np.int64))


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, windows, anchor, content in text_runs(batch.column("text"), length):
                of = batch.select(["doc_id", "doc_key"]).take(pa.array(row))
                yield pa.record_batch({"anchor": pa.array(anchor), "content": pa.array(content), "doc_id": of.column("doc_id"),
                                       "doc_key": of.column("doc_key"), "start": pa.array(start, pa.int64()),
                                       "windows": pa.array(windows, pa.int64())})
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From runs sorted by anchor, content and place: those with an earlier equal run (``repeated``), and the first
    of each content where an anchor has several. All others are unique and go."""
    held: pa.RecordBatch | None = None  # the first run of the last anchor, while no other content was seen
    anchor = content = place = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, contents, keys, starts = (batch.column(c).to_numpy() for c in ("anchor", "content", "doc_key", "start"))
        new_anchor = np.append(anchors[0] != anchor, anchors[1:] != anchors[:-1])
        new_content = new_anchor | np.append(contents[0] != content, contents[1:] != contents[:-1])
        opening = np.maximum.accumulate(np.where(new_anchor, np.arange(len(anchors)), -1))
        # Equal rows of the table have runs at one place; the first run's own copies aren't repeats of it.
        first = np.maximum.accumulate(np.where(new_content, np.arange(len(anchors)), -1))
        own = (keys == keys[first]) & (starts == starts[first])
        if first[0] < 0:
            own[first < 0] = (keys[first < 0] == place[0]) & (starts[first < 0] == place[1])
        further = np.flatnonzero(new_content & ~new_anchor)
        if held is not None and (opening[further] == -1).any():
            yield held.append_column("repeated", pa.array([False]))
            held = None
        compared = np.unique(np.concatenate([further, opening[further]]))
        compared = compared[compared >= 0]
        for rows, repeated in ((np.flatnonzero(~new_content & ~own), True), (compared, False)):
            yield batch.take(pa.array(rows)).append_column("repeated", pa.array(np.full(len(rows), repeated)))
        anchor, content = anchors[-1], contents[-1]
        place = (keys[first[-1]], starts[first[-1]]) if first[-1] >= 0 else place
        if opening[-1] >= 0:
            held = None if (compared == opening[-1]).any() else batch.slice(int(opening[-1]), 1)


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``text``, whether its ``length`` bytes also start at an earlier place.

    Suffixes are sorted by their first bytes. Then common prefixes are found by
    increasing value: the border between two neighbouring suffixes gets value
    v + 1 when their texts without the first byte, one step of the transform
    away, have a border of value v between them. Borders still open at ``length``
    join equal windows. Byte 255, which no text holds, separates texts.
    """
    size = len(text)
    padded = np.concatenate([text, np.full(8, 255, np.uint8)]).astype(np.uint64)
    key = np.zeros(size, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + size]
    depth = 8
    while True:
        order = np.argsort(key)
        ordered = key[order]
        group = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if depth >= length or group[-1] == size - 1:
            break
        rank = np.empty(size, np.int64)
        rank[order] = group + 1
        key = rank * (size + 2)
        key[:size - depth] += rank[depth:]
        depth *= 2
    row_of = np.zeros(size + 1, np.int32)
    row_of[order] = np.arange(size, dtype=np.int32)
    following = row_of[order + 1]  # where each suffix goes without its first byte
    bordered = np.append(True, text[order[1:]] != text[order[:-1]])
    before = np.empty(size, np.int32)
    # Neighbours that are equal as far as they were sorted have no border below ``length``.
    alike = np.append(False, ordered[1:] == ordered[:-1])
    open_rows = np.flatnonzero(~bordered & ~alike).astype(np.int32)
    low = np.minimum(following[open_rows - 1], following[open_rows])
    high = np.maximum(following[open_rows - 1], following[open_rows])
    for _ in range(length - 1):
        np.cumsum(bordered, out=before)
        found = before[high] != before[low]
        closed = np.count_nonzero(found)
        if not closed:
            break
        bordered[open_rows[found]] = True
        if 20 * closed > len(open_rows):
            open_rows, low, high = open_rows[~found], low[~found], high[~found]
    opening = np.flatnonzero(bordered)
    earliest = np.minimum.reduceat(order, opening)
    repeated = np.zeros(size, bool)
    repeated[order] = order != np.repeat(earliest, np.diff(np.append(opening, size)))
    return repeated


def _passages(length: int):
    """The bytes of each wanted run; for runs of large anchors, a row with the hash of every single window instead."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column("text"))
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "doc_key", "wanted")]
            for i, (doc_id, doc_key, wanted) in enumerate(zip(*columns, strict=True)):
                text = data[starts[i]:starts[i + 1]]
                single = [w for w in wanted if w["large"]]
                rows = [(w["anchor"], 0, w["start"], w["windows"], text[w["start"]:w["start"] + w["windows"] + length - 1].tobytes())
                        for w in wanted if not w["large"]]
                if single:
                    at = np.concatenate([np.arange(w["start"], w["start"] + w["windows"]) for w in single])
                    hashes = span_hashes(prefix_sums(text), at, at + length).view(np.int64).tolist()
                    rows += [(h, h, a, 1, None) for h, a in zip(hashes, at.tolist(), strict=True)]
                anchor, content, start, windows, passage = zip(*rows, strict=True)
                yield pa.record_batch({
                    "anchor": pa.array(anchor, pa.int64()), "content": pa.array(content, pa.int64()),
                    "doc_id": pa.array([doc_id] * len(rows), pa.int64()), "doc_key": pa.array([doc_key] * len(rows), pa.int64()),
                    "start": pa.array(start, pa.int64()), "windows": pa.array(windows, pa.int64()),
                    "passage": pa.array(passage, pa.binary())})
    return run


def _compared(length: int):
    """Runs of windows that start earlier too, from passages sorted by anchor and place; whole anchors fill a block."""
    def resolve(rows: list[dict]) -> pa.RecordBatch:
        ends = np.cumsum([len(r["passage"]) + 1 for r in rows])
        repeated = repeated_windows(np.frombuffer(b"\xff".join(r["passage"] for r in rows) + b"\xff", np.uint8), length)
        out = []
        for row, end in zip(rows, ends.tolist(), strict=True):
            first = end - len(row["passage"]) - 1
            flags = np.concatenate([[False], repeated[first:first + row["windows"]], [False]])
            edges = np.flatnonzero(flags[1:] != flags[:-1]).tolist()
            out += [(row["doc_id"], row["doc_key"], row["start"] + a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        columns = list(zip(*out, strict=True)) or [[]] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "doc_key", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > BLOCK_BYTES and row["anchor"] != rows[-1]["anchor"]:
                    yield resolve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["passage"])
        if rows:
            yield resolve(rows)
    return run


def _cut(length: int):
    """Each row with its text's remaining bytes and the counts of what was removed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_buffer(batch.column("text"))
            sizes = np.diff(starts)
            removed, spans, kept = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
            copies, found = batch.column("_copy").to_pylist(), batch.column("_repeats").to_pylist()
            for i, (copy, repeats) in enumerate(zip(copies, found, strict=True)):
                text = data[starts[i]:starts[i + 1]]
                if copy > 1 and len(text) >= length:
                    repeats = [{"start": 0, "windows": len(text) - length + 1}]
                if repeats:
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, [r["start"] for r in repeats], 1)
                    np.add.at(change, [r["start"] + r["windows"] + length - 1 for r in repeats], -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed[i] = gone.sum()
                    spans[i] = np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]
                    text = text[~gone]
                kept.append(text.tobytes())
            out = batch.drop_columns(["_copy", "_repeats"])
            for name, values in (("n_bytes", pa.array(sizes)), ("n_removed", pa.array(removed)), ("n_spans", pa.array(spans)),
                                 ("kept_bytes", pa.array(kept, pa.binary()))):
                out = out.append_column(name, values)
            yield out
    return run


@keeps_private_columns
def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte that a ``length``-byte string covers which also starts earlier.

    Earlier means in a row with a smaller doc_id, or before in the same text;
    overlapping strings count. Texts are judged as given, not by what is left,
    and strings never cross texts. Keeps all rows and columns of ``docs`` and
    adds n_bytes, n_removed, n_spans (removed stretches) and kept_bytes, which
    may end inside a character; columns of these names are replaced. Null texts
    are empty. Rows that share a doc_id come in the order of a hash of their
    text; of equal rows, one keeps its text. A null doc_id comes first.
    """
    from pyspark.sql import Window
    from pyspark.sql.types import BinaryType, LongType, StructField, StructType

    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes")
    keyed = docs.withColumn("_doc_key", F.xxhash64("doc_id", "text"))
    texts = keyed.select("doc_id", F.col("_doc_key").alias("doc_key"), "text")
    place = ["doc_id", "doc_key", "start"]
    by_content = ["anchor", "content", *place]
    # Equal rows give equal runs; they count once here and are told apart at the end.
    settled = stored(texts.mapInArrow(_runs(length), _RUN).repartition("anchor").sortWithinPartitions(*by_content)
                     .mapInArrow(_settle, _RUN + ", repeated boolean"))
    compared = settled.filter("not repeated")
    large = compared.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > LARGE_ANCHOR).select("anchor", F.lit(True).alias("large"))
    wanted = (compared.join(large, "anchor", "left")
              .groupBy("doc_key").agg(F.collect_list(F.struct("anchor", "start", "windows", F.coalesce("large", F.lit(False)).alias("large"))).alias("wanted")))
    passages = stored(texts.dropDuplicates(["doc_key"]).join(wanted, "doc_key").select("doc_id", "doc_key", "text", "wanted")
                      .mapInArrow(_passages(length), _RUN + ", passage binary"))
    alike = (passages.filter("passage is not null").repartition("anchor").sortWithinPartitions("anchor", *place)
             .mapInArrow(_compared(length), "doc_id long, doc_key long, start long, windows long"))
    single = (passages.filter("passage is null").drop("passage").repartition("anchor").sortWithinPartitions(*by_content)
              .mapInArrow(_settle, _RUN + ", repeated boolean"))
    repeats = (alike.select("doc_key", "start", "windows")
               .unionByName(single.filter("repeated").select("doc_key", "start", "windows"))
               .unionByName(settled.filter("repeated").select("doc_key", "start", "windows"))
               .groupBy(F.col("doc_key").alias("_doc_key")).agg(F.collect_list(F.struct("start", "windows")).alias("_repeats")))
    copy = F.row_number().over(Window.partitionBy("_doc_key").orderBy("_doc_key"))
    added = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept_bytes", BinaryType())]
    return (keyed.withColumn("_copy", copy).join(repeats, "_doc_key", "left").drop("_doc_key")
            .mapInArrow(_cut(length), StructType([*docs.schema.fields, *added])))
