"""Exact similarity join of documents on word shingles.

Two documents are linked when their shingle sets overlap enough. Three relations
between sets save work without losing a link:

- Equal sets are one class, compared once.
- Shingles are ordered rare first. Sets that link share one of their first
  shingles, so only these enter the inverted lists. All members of a list are
  compared by way of one leader, first by their sizes and a few parity bits,
  which skip most sets before any whole set moves.
- Sets that may be linked form a family with a centre, from which each differs
  little. The overlap of two members follows from their differences, whose
  lists are sorted by set size and entered at the first size that can link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.arrays import mix, shingle_sets, sorted_groups
from basketflow.llm.components import connected_components
from basketflow.llm.names import keeps_private_columns
from basketflow.llm.storage import stored

SKETCH_BITS = 18
SKETCH_PARTS = 16
FAMILY_BLOCK = 2000


def _counted(shingle: int):
    """Tasks' counts of shingles by hash slot, in a few binary rows each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            pending: list[np.ndarray] = []
            for tokens in shingle_sets(batch.column("text"), shingle):
                pending.append(tokens)
                if len(pending) == 2000:
                    counts += _slots(pending)
                    pending = []
            if pending:
                counts += _slots(pending)
        parts = np.split(counts, SKETCH_PARTS)
        yield pa.record_batch({"part": pa.array(range(SKETCH_PARTS), pa.int32()),
                               "counts": pa.array([p.tobytes() for p in parts], pa.binary())})
    return run


def _slots(sets: list[np.ndarray]) -> np.ndarray:
    tokens = np.concatenate(sets)
    return np.bincount((tokens & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64), minlength=1 << SKETCH_BITS)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            values = np.frombuffer(counts, np.int64)
            totals[part] = totals[part] + values if part in totals else values
    yield pa.record_batch({"part": pa.array(list(totals), pa.int32()),
                           "counts": pa.array([c.tobytes() for c in totals.values()], pa.binary())})


def frequency_levels(docs: DataFrame, shingle: int) -> np.ndarray:
    """A level per hash slot, from 0 for ordinary shingles up for ones in very many documents.

    The table has a fixed size (2^18 slots) whatever the number of documents.
    It only decides the order of shingles, which changes speed and never results.
    """
    rows = (docs.select("text").mapInArrow(_counted(shingle), "part int, counts binary")
            .repartition(SKETCH_PARTS, "part").mapInArrow(_summed, "part int, counts binary").collect())
    counts = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.int64)
    for row in rows:
        counts[row["part"]] = np.frombuffer(bytes(row["counts"]), np.int64)
    usual = 2 * np.median(counts) + 16
    return np.ceil(np.log2(np.maximum(counts.ravel() / usual, 1))).astype(np.uint8)


def _signed(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64)


def parity_bits(tokens: np.ndarray) -> bytes:
    """One bit for each slot of a small table: whether an odd number of the set's values fall into it.

    Two such tables differ in at most as many bits as the sets differ in values.
    The table has more bits than the set has values, so unrelated sets differ
    in far more bits than linked ones may.
    """
    slots = max(256, 1 << len(tokens).bit_length())
    odd = np.bincount(((tokens >> np.uint64(40)) & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _indexed(shingle: int, percent: int, levels: np.ndarray):
    """Per document: set size, two hashes of the set, and the first shingles in rare-first order."""
    mask = np.uint64((1 << SKETCH_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, first, parity = [], [], [], [], []
            for tokens in shingle_sets(batch.column("text"), shingle):
                n = len(tokens)
                size.append(n)
                one.append(int(tokens.sum(dtype=np.uint64).view(np.int64)))
                two.append(int(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
                keep = n + (-percent * n // 100) + 1 if n else 0
                order = np.argsort(levels[(tokens & mask).astype(np.int64)], kind="stable")[:keep]
                first.append(_signed(tokens[order]))
                parity.append(parity_bits(tokens))
            lengths = np.cumsum([0, *map(len, first)])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "doc_key": batch.column("doc_key"),
                "n_shingles": pa.array(size, pa.int64()), "set_one": pa.array(one, pa.int64()),
                "set_two": pa.array(two, pa.int64()), "parity": pa.array(parity, pa.binary()),
                "first": pa.ListArray.from_arrays(pa.array(lengths, pa.int32()),
                                                  pa.array(np.concatenate([*first, np.zeros(0, np.int64)])))})
    return run


def possible_links(sizes: np.ndarray, parities: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets that may be linked, judging by their sizes and parity bits.

    Sets of close sizes have tables of the same width or of twice the width,
    which are folded onto the narrower one.
    """
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    tables = [np.frombuffer(parities[i], np.uint64) for i in order]
    widths = np.array([len(t) for t in tables])
    group = np.arange(len(order))
    edges = []
    for width in np.unique(widths):
        first, own, end = np.searchsorted(widths, [width, width + 1, 2 * width + 1])
        bits = np.stack([np.bitwise_xor.reduce(t.reshape(-1, width), axis=0) for t in tables[first:end]])
        for i in range(first, min(own, end - 1)):
            high = min(end, np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
            both = sizes[i] + sizes[i + 1:high]
            apart = np.bitwise_count(bits[i + 1 - first:high - first] ^ bits[i - first]).sum(1, dtype=np.int64)
            near = np.flatnonzero((100 * (both - apart) >= percent * (both + apart)) & (group[i + 1:high] != group[i])) + i + 1
            if len(near):
                joined, at = np.unique(group[near], return_index=True)
                edges += [(int(order[i]), int(order[j])) for j in near[at]]
                group[np.isin(group, joined)] = group[i]
    return edges


def _possible(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, ["leader", "part"]):
            if group.num_rows > 1:
                ids = group.column("set_id").to_pylist()
                for i, j in possible_links(group.column("n_shingles").to_numpy(), group.column("parity").to_pylist(), percent):
                    a.append(ids[i])
                    b.append(ids[j])
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _led(percent: int):
    """From list entries sorted by shingle and set: each list's first set as leader of all its sets.

    Lists of one set go, and so do lists of two whose sizes rule out a link.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, 0, 0)  # shingle, set and size of the open list's first entry
        for batch in batches:
            if not batch.num_rows:
                continue
            token, set_id, size = (np.append(before if before is not None else ~batch.column(c)[0].as_py(), batch.column(c).to_numpy())
                                   for c, before in zip(("token", "set_id", "n_shingles"), last, strict=True))
            opens = np.append(True, token[1:] != token[:-1])
            first = np.maximum.accumulate(np.where(opens, np.arange(len(token)), 0))
            # An entry is the whole rest of a two-set list if it follows the first one and another list begins after it.
            pair = ~opens & np.append(False, opens[:-1]) & np.append(opens[1:], False)
            pair[:2] = False  # the entry held over from the last batch may not be its list's latest
            fits = 100 * np.minimum(size, size[first]) >= percent * np.maximum(size, size[first])
            rows = np.flatnonzero(~opens & (fits | ~pair))
            yield pa.record_batch({"leader": pa.array(np.concatenate([set_id[first[rows]]] * 2)),
                                   "set_id": pa.array(np.concatenate([set_id[rows], set_id[first[rows]]]))})
            last = (token[first[-1]], set_id[first[-1]], size[first[-1]])
    return run


def _family_rows(shingle: int):
    """The shingle set of each wanted document, once for every family block that it is in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = zip(*(batch.column(c).to_pylist() for c in ("set_id", "set_one", "places")), strict=True)
            out: list[tuple] = []
            held = 0
            for tokens, (set_id, one, places) in zip(shingle_sets(batch.column("text"), shingle), wanted, strict=True):
                if int(tokens.sum(dtype=np.uint64).view(np.int64)) != one:
                    continue  # another text under the same key
                for place in places:
                    out.append((place["leader"], place["part"], set_id, tokens.tobytes()))
                    held += tokens.nbytes
                if held > 1 << 24:
                    yield _family_batch(out)
                    out, held = [], 0
            yield _family_batch(out)
    return run


def _family_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    return pa.record_batch({"leader": pa.array(columns[0], pa.int64()), "part": pa.array(columns[1], pa.int64()),
                            "set_id": pa.array(columns[2], pa.int64()), "tokens": pa.array(columns[3], pa.binary())})


def link_family(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect exactly the sets (sorted, distinct values) that chains of links connect.

    With a centre c and differences D(x) = x xor c, two sets differ in
    |D(x)| + |D(y)| - 2 |D(x) and D(y)| values. If two linked sets share no
    difference, both are linked to the centre. So it is enough to look up the
    differences of sets that are not.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    centre = len(order) // 2
    deltas = [np.setxor1d(sets[i], sets[order[centre]], assume_unique=True) for i in order]
    apart = np.array([len(d) for d in deltas])

    def linked(total: np.ndarray, differing: np.ndarray) -> np.ndarray:
        return 100 * (total - differing) >= percent * (total + differing)

    near = linked(sizes + sizes[centre], apart)
    parent = np.where(near, centre, np.arange(len(order)))
    edges = [(order[i], order[centre]) for i in np.flatnonzero(near) if i != centre]
    if near.all():
        return edges

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    values, token = np.unique(np.concatenate(deltas), return_inverse=True)
    key = np.sort(token * len(order) + np.repeat(np.arange(len(order)), apart))
    for x in np.flatnonzero(~near):
        low = np.searchsorted(sizes, -(-percent * sizes[x] // 100))
        high = np.searchsorted(sizes, 100 * sizes[x] // percent, "right")
        lists = np.searchsorted(values, deltas[x]) * len(order)
        starts, ends = np.searchsorted(key, lists + low), np.searchsorted(key, lists + high)
        counts = ends - starts
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(key[at] % len(order), minlength=len(order))
        hits = (shared > 0) & linked(sizes + sizes[x], apart + apart[x] - 2 * shared)
        hits[x] = False
        for y in np.flatnonzero(hits):
            a, b = root(x), root(y)
            if a != b:
                parent[a] = b
                edges.append((order[x], order[y]))
    return edges


def _family_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in sorted_groups(batches, ["leader", "part"]):
            members = dict(zip(group.column("set_id").to_pylist(), group.column("tokens").to_pylist(), strict=True))
            ids = list(members)
            for i, j in link_family([np.frombuffer(t, np.uint64) for t in members.values()], percent):
                a.append(ids[i])
                b.append(ids[j])
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _grouped(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per row: doc_id, doc_key, row, n_shingles, component (null without shingles) and component_id."""
    docs = docs.select("doc_id", "text").withColumn("doc_key", F.xxhash64("doc_id", "text"))
    levels = frequency_levels(docs, shingle)
    rows = stored(docs.mapInArrow(_indexed(shingle, percent, levels),
                                  "doc_id long, doc_key long, n_shingles long, set_one long, set_two long, parity binary, first array<long>")
                  .withColumn("row", F.monotonically_increasing_id()))
    classes = stored(rows.filter("n_shingles > 0").groupBy("set_one", "set_two")
                     .agg(F.min(F.struct("row", "doc_key")).alias("of"), F.min("doc_id").alias("least_id"))
                     .select("set_one", "set_two", F.col("of.row").alias("set_id"), F.col("of.doc_key").alias("doc_key"), "least_id"))
    sets = (docs.join(_families(rows, classes, percent), "doc_key").select("text", "set_id", "set_one", "places")
            .mapInArrow(_family_rows(shingle), "leader long, part long, set_id long, tokens binary"))
    edges = (sets.repartition("leader", "part").sortWithinPartitions("leader", "part")
             .mapInArrow(_family_links(percent), "a long, b long"))
    members = connected_components(edges)
    named = (classes.join(members, F.col("set_id") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_set = named.join(least, "component").select("set_one", "set_two", "component", "component_id")
    return (rows.join(by_set, ["set_one", "set_two"], "left")
            .select("doc_id", "doc_key", "row", "n_shingles", "component",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))


def jaccard_components(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, n_shingles (distinct shingles), component_id (the
    smallest doc_id reachable over links). Words are lower-cased (A-Z) runs
    without white space. A text with fewer than ``shingle`` words has its whole
    sequence as its only shingle. Null, empty and blank texts have no shingle
    and stay alone. Repeated rows each get a row; a null doc_id takes part but
    never names a component, unless no other member has an id.
    """
    return _grouped(docs, shingle, percent).select("doc_id", "n_shingles", "component_id")


@keeps_private_columns
def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of ``jaccard_components``: the one with the smallest doc_id.

    Rows without words are in no group and all stay.
    """
    grouped = stored(_grouped(docs, shingle, percent))
    first = (grouped.filter("component is not null").groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row", "doc_key")).alias("first")).select(F.col("first.doc_key").alias("_doc_key")))
    wordless = grouped.filter("component is null").select(F.col("doc_key").alias("_doc_key")).distinct()
    kept = first.withColumn("_single", F.lit(True)).unionByName(wordless.withColumn("_single", F.lit(False)))
    copy = F.row_number().over(Window.partitionBy("_doc_key").orderBy("_doc_key"))
    return (docs.withColumn("_doc_key", F.xxhash64("doc_id", "text")).join(kept, "_doc_key").withColumn("_copy", copy)
            .filter(~F.col("_single") | (F.col("_copy") == 1)).select(*docs.columns))


def _in_blocks(groups: DataFrame, key: str) -> DataFrame:
    """Add ``part`` to rows of ``key`` and ``set_id``: 0, or for groups larger than a block every pair of blocks with the row's own.

    So all pairs of a group's rows meet, and no task holds more than two blocks.
    """
    sizes = groups.groupBy(key).agg(F.ceil(F.count("*") / FAMILY_BLOCK).alias("blocks")).filter("blocks > 1")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(block, other) * F.col("blocks") + F.greatest(block, other))
    return (groups.join(sizes, key, "left")
            .withColumn("part", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))))
            .drop("blocks"))


def _families(rows: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Per class that may be linked to another: the family blocks in which it is compared."""
    entries = (rows.join(classes.select("set_id"), F.col("row") == F.col("set_id"), "left_semi")
               .select(F.explode("first").alias("token"), F.col("row").alias("set_id"), "n_shingles"))
    lists = stored(entries.repartition("token").sortWithinPartitions("token", "set_id")
                   .mapInArrow(_led(percent), "leader long, set_id long").distinct())
    measured = _in_blocks(lists, "leader").join(rows.select(F.col("row").alias("set_id"), "n_shingles", "parity"), "set_id")
    possible = (measured.repartition("leader", "part").sortWithinPartitions("leader", "part")
                .mapInArrow(_possible(percent), "a long, b long"))
    families = connected_components(possible).select(F.col("component").alias("leader"), F.col("node").alias("set_id"))
    return (_in_blocks(families, "leader").groupBy("set_id").agg(F.collect_list(F.struct("leader", "part")).alias("places"))
            .join(classes.select("set_id", "set_one", "doc_key"), "set_id"))
