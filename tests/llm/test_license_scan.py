"""License notices against a plain search, on made-up texts."""

import random

from basketflow.llm.license_scan import license_summary, quotes, scan_licenses

DOCS = "doc_id long, text string"


def labels(spark, texts, **options):
    found = license_summary(scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS), **options))
    return {r.doc_id: r["labels"] for r in found.collect()}


def test_words_must_stand_in_the_order_of_the_notice(spark):
    notice = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
    halves = notice.split(" ")[10:] + notice.split(" ")[:10]
    texts = ["Some rights reserved. All rights belong to the band", "(c) the band. All rights reserved.", " ".join(halves),
             notice.replace("binary", "compiled binary"), "all rights reserved " * 3000, "", None]
    assert labels(spark, texts) == {0: "", 1: "proprietary", 2: "", 3: "bsd", 4: "proprietary", 5: "", 6: ""}
    scanned = scan_licenses(spark.createDataFrame([(1, texts[4])], DOCS)).first()
    assert [m.word for m in scanned.matches] == list(range(0, 9000, 3))
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_own_license_texts(spark):
    templates = spark.createDataFrame([("House Rules, second edition", "house", True), ("keep this notice with every copy you hand on", "notice", False),
                                       ("one", "short", True), (None, "none", None)], "text string, label string, exact boolean")
    texts = ["the house rules second edition", "the house rules, edition", "Keep this notice with each copy you hand on", "one mit license"]
    assert labels(spark, texts, templates=templates) == {0: "house", 1: "", 2: "notice", 3: ""}


def longest(hits, drift):
    """The most hits in order that any chain has, by trying each continuation."""
    known = {}

    def after(i):
        if i not in known:
            at, place = hits[i]
            known[i] = 1 + max((after(j) for j, (later, p) in enumerate(hits)
                                if later > at and p > place and abs((later - p) - (at - place)) <= drift), default=0)
        return known[i]
    return max(map(after, range(len(hits))), default=0)


def test_quotes_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(400):
        template = rng.choices("abcd", k=rng.randint(3, 9))
        text = rng.choices("abcde", k=5) + [w for w in template if rng.random() < 0.9] + rng.choices("abcd", k=rng.randint(0, 20))
        hits = [(i, p) for i in range(len(text) - 1) for p in range(len(template) - 1) if text[i:i + 2] == template[p:p + 2]]
        diagonals = [{"diagonal": d, "places": [p for i, p in hits if i - p == d]} for d in {i - p for i, p in hits}]
        most = longest(hits, 2)
        assert max((n for _, n in quotes(diagonals, 1, 2)), default=0) == most
        assert not quotes(diagonals, most + 1, 2)
