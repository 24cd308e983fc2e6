"""Exact results of the Jaccard join and of passage removal, against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.jaccard_join import drop_near_copies, jaccard_components, link_family
from basketflow.llm.repeats import remove_repeats, repeated_windows
from tests.llm.rows import made_up_documents, no_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def components(sets, percent):
    """Component number of each set, by comparing all pairs."""
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85), (1, 50)])
def test_jaccard_components_match_all_pairs(spark, size, percent):
    docs = made_up_documents(spark)
    rows = docs.collect()
    sets = [shingles(r["text"], size) for r in rows]
    group = components(sets, percent)
    least = {}
    for row, g in zip(rows, group):
        if row["doc_id"] is not None:
            least[g] = min(least.get(g, row["doc_id"]), row["doc_id"])
    expected = Counter((r["doc_id"], len(s), least.get(g) if s else r["doc_id"]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, jaccard_components(docs, size, percent).collect())) == expected


def test_one_row_of_each_group_stays(spark):
    docs = made_up_documents(spark)
    rows = docs.collect()
    sets = [shingles(r["text"], 5) for r in rows]
    groups = {g for g, s in zip(components(sets, 80), sets) if s}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups) + sum(not s for s in sets)
    assert jaccard_components(no_documents(spark)).count() == 0


def test_family_links_keep_components_of_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.choice(10_000, 200, replace=False)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(150, 200), replace=False), rng.integers(20_000, 20_050, rng.integers(0, 30))]))
            .astype(np.uint64) for _ in range(80)]
    group = components([frozenset(s.tolist()) for s in sets], 85)
    found = list(range(len(sets)))
    for a, b in link_family(sets, 85):
        old, new = found[a], found[b]
        found = [new if g == old else g for g in found]
    assert len({(g, f) for g, f in zip(group, found)}) == len(set(group)) == len(set(found)) > 1


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    rows = connected_components(edges.unionByName(spark.createDataFrame([(1001, 1000)], "a long, b long"))).collect()
    assert {r["component"] for r in rows if r["node"] < 1000} == {1} and len(rows) == 202


@pytest.mark.parametrize("length", [3, 8, 30])
def test_repeated_windows_match_a_set_of_seen_strings(length):
    text = np.random.default_rng(length).choice(np.frombuffer(b"ab", np.uint8), 700)
    text = np.concatenate([text, [255], text[100:400], [255]]).astype(np.uint8)
    found, seen = repeated_windows(text, length), set()
    for i in range(len(text) - length + 1):
        window = text[i:i + length].tobytes()
        if b"\xff" not in window:
            assert found[i] == (window in seen)
            seen.add(window)


def test_removed_bytes_match_a_set_of_seen_strings(spark):
    docs = made_up_documents(spark)
    rows = docs.withColumn("key", F.xxhash64("doc_id", "text")).collect()
    rows.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["key"]))
    seen, expected = set(), Counter()
    for row in rows:
        text = (row["text"] or "").encode()
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 99):
            if text[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(text[i:i + 100])
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        expected[row["doc_id"], len(text), int(gone.sum()), kept] += 1
    found = remove_repeats(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    got = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept_bytes"])) for r in found.collect())
    assert got == expected
    assert remove_repeats(no_documents(spark)).count() == 0
