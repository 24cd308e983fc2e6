"""Periodic runs, common lines and spelling variants against brute force on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketflow.llm.common_lines import drop_common_lines
from basketflow.llm.periodic_runs import find_periodic_runs, run_summary, runs_in
from basketflow.llm.spelling import spelling_variants
from tests.llm.rows import made_up_documents, no_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_trying_every_period(words, least_length=6, least_periods=4):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_periods * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def test_periodic_runs_match_trying_every_period():
    rng = random.Random(4)
    for _ in range(2000):
        words = []
        while len(words) < rng.randint(0, 60):
            words += [rng.randint(0, 2) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
        start, length, period = runs_in(np.array(words, np.int64))
        assert list(zip(start.tolist(), period.tolist(), length.tolist(), strict=True)) == runs_by_trying_every_period(words)


def test_runs_collapse_to_their_first_period(spark):
    texts = ["x " + "a b " * 5 + "c\td", "go\ngo go go go go go", "a b a b a b", None, "", " \n ", "la " * 50_000 + "end"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(0, texts[0], "kept")], "doc_id long, text string, best string")
    found = find_periodic_runs(docs.withColumn("runs", F.lit(1)))
    assert sorted((r["doc_id"], r["collapsed_text"], r["best"]) for r in found.collect()) == sorted(
        (i, t, "kept") for i, t in [(0, "x a b c d"), (0, "x a b c d"), (1, "go"), (2, "a b a b a b"), (3, ""), (4, ""), (5, ""), (6, "la end")])
    rows = {r["doc_id"]: tuple(r)[1:6] for r in run_summary(found).collect()}
    assert rows[0] == (1, 1, 10, 2, 5000) and rows[1] == (1, 0, 7, 1, 7000) and rows[2] == rows[3] == (0, None, None, None, None)
    assert run_summary(find_periodic_runs(no_documents(spark))).count() == 0


def line_key(line):
    return re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line).translate({i: i + 32 for i in range(65, 91)})


@pytest.mark.parametrize("filter_bits", [1 << 20, 1 << 28])
def test_common_lines_match_plain_counting(spark, filter_bits):
    lines = ["Menu", " menu\t", "MENU", "É", "é", "home | help", "", "  ", "three times"]
    rng = random.Random(8)
    docs = made_up_documents(spark).select("doc_id", "text").collect()
    texts = [(r["doc_id"], r["text"]) for r in docs] + [(100 + i, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for i in range(40)]
    counts = Counter(key for _, text in texts for key in {line_key(line) for line in (text or "").split("\n")})
    expected = Counter()
    for doc_id, text in texts:
        found = (text or "").split("\n")
        kept = [line for line in found if not line_key(line) or counts[line_key(line)] < 4]
        expected[doc_id, len(found), len(found) - len(kept), "\n".join(kept)] += 1
    given = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"row": F.lit("r"), "given": F.lit("g"), "n_dropped": F.lit("n")})
    left = drop_common_lines(given.repartition(5), least_documents=4, filter_bits=filter_bits)
    assert Counter(map(tuple, left.select("doc_id", "n_lines", "n_dropped", "kept_text").collect())) == expected
    assert left.filter("row = 'r' and given = 'g'").count() == len(texts)
    assert drop_common_lines(no_documents(spark)).count() == 0


def test_a_common_line_can_stay_where_it_comes_first(spark):
    docs = spark.createDataFrame([(2, "b\nsame"), (1, "a\nSame \nsame"), (3, "same"), (4, None)], "doc_id long, text string").repartition(3)
    left = drop_common_lines(docs, least_documents=2, keep_first=True)
    assert {r["doc_id"]: r["kept_text"] for r in left.collect()} == {1: "a\nSame ", 2: "b", 3: "", 4: ""}


def test_spelling_variants_match_comparing_all_words(spark):
    rng = random.Random(6)
    texts = [r["text"] for r in made_up_documents(spark).select("text").collect()]
    for base in ("lettuce", "Ünited", "banana", "bananas", "x" * 300):
        for _ in range(60):
            word, at = base, rng.randrange(min(len(base), 8))
            edit = rng.random()
            word = word[:at] + word[at + 1:] if edit < 0.2 else word[:at] + rng.choice("abÀ") + word[at + (edit < 0.3):] if edit < 0.4 else word
            texts.append(f"1{word}2{word.upper() if word.isascii() else word}×")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    close, forms = defaultdict(list), {}
    for a in words:
        close[a] = [b for b in words if near(a, b)]
        best = min(close[a], key=lambda b: (-words[b], b), default=None)
        if best and words[best] >= 2 * words[a]:
            forms[a] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    expected = {(w, forms.get(w), root(w), n, len(close[w]), words.get(forms.get(w))) for w, n in words.items()}
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = [tuple(r) for r in spelling_variants(docs, least_length=4, least_count=2).collect()]
    assert len(forms) > 10 and len(found) == len(expected) and set(found) == expected
    assert spelling_variants(no_documents(spark)).count() == 0
