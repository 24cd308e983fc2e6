"""Finding license names and notices in documents by diagonal voting.

Every pair of neighbouring words of a template is looked up among all word pairs
of all documents. A hit votes for the diagonal "place in the document minus place
in the template"; a notice shows as many votes on one or a few close diagonals.
Close diagonals are merged, and then the words must follow each other in the template's order.
"""

from __future__ import annotations

from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.expressions import let, words
from basketflow.llm.storage import stored

# Names whose words must stand together, and their labels.
PHRASES = [
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
]
# Opening sentences of public licenses and short notices, found also with small changes.
NOTICES = [
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("all rights reserved", "proprietary"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation", "gpl"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at", "apache"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
]
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def known_templates(spark: SparkSession) -> DataFrame:
    """The names and notices above as a table (text, label, exact)."""
    rows = [*((text, label, True) for text, label in PHRASES), *((text, label, False) for text, label in NOTICES)]
    return spark.createDataFrame(rows, "text string, label string, exact boolean")


def template_pairs(templates: DataFrame) -> DataFrame:
    """The templates' neighbouring words: pair, template, label, exact, place, and how many pairs the template has.

    They are written once, so that Spark knows their size when it joins them.
    """
    numbered = templates.select(F.monotonically_increasing_id().alias("template"), "label", F.coalesce("exact", F.lit(False)).alias("exact"),
                                F.transform(words(F.col("text"), SEPARATORS), F.lower).alias("found")).filter(F.size("found") > 1)
    pairs = F.transform(F.slice("found", 1, F.size("found") - 1), lambda w, i: F.xxhash64(w, F.get("found", i + 1)))
    return stored(numbered.select("template", "label", "exact", (F.size("found") - 1).alias("pairs"), F.posexplode(pairs).alias("place", "pair")))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, least_coverage: float = 0.7, drift: int = 3) -> DataFrame:
    """Where documents name or quote a license: one row per input row, with doc_id, n_words and ``matches``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    letters, digits and non-ASCII characters, compared in lower case. ``templates``
    (text, label, exact) are the names and license texts to look for, of two words
    or more; without it, well-known ones are taken. ``matches`` lists label, exact,
    word (the first matching word's place, from 0) and coverage (the share of the
    template's word pairs found). Exact templates match only in full, at every
    place; the others match from ``least_coverage``, with their words in order and
    up to ``drift`` words added or left out between neighbouring parts. Null and
    empty texts have no words; repeated rows are scanned one by one.
    """
    # Lower-casing letters outside ASCII changes no match of ASCII templates, and word borders stay.
    lowered = F.transform(words(F.col("text"), SEPARATORS), F.lower)
    scanned = let(lowered, lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.transform(found, lambda w, i: F.xxhash64(w, F.get(found, i + 1))).alias("pairs")))
    pairs = (docs.select("doc_id", scanned.alias("scanned")).withColumn("row", F.monotonically_increasing_id())
             .select("row", "doc_id", "scanned.n_words",
                     # The first entry stands for the document itself, so that one without any match keeps a row.
                     F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "scanned.pairs")).alias("at", "pair")))
    known = template_pairs(known_templates(docs.sparkSession) if templates is None else templates)
    votes = (pairs.join(known, "pair", "left").filter(F.col("template").isNotNull() | (F.col("at") == 0))
             .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs", (F.col("at") - 1 - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    diagonals = F.collect_list(F.when(F.col("template").isNotNull(), F.struct("diagonal", "places")))
    least = F.ceil(least_coverage * F.col("pairs")).cast("int")
    # Most texts share only a few common pairs with a notice; these have too few places for a match.
    hopeful = ~F.col("exact") & (F.size(F.array_distinct(F.flatten(F.transform("diagonals", lambda d: d["places"])))) >= least)
    quoted = F.arrow_udf(_spans(drift), "array<struct<word:int,found:int>>")(F.when(hopeful, F.col("diagonals")), least)
    named = F.transform(F.filter("diagonals", lambda d: F.size(d["places"]) == F.col("pairs")),
                        lambda d: F.struct(d["diagonal"].alias("word"), F.size(d["places"]).alias("found")))
    matches = F.transform(F.when(F.col("exact"), named).otherwise(F.col("quoted")), lambda s: F.struct(
        F.col("label"), F.col("exact"), s["word"].cast("long").alias("word"), (s["found"] / F.col("pairs")).alias("coverage")))
    return (votes.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "pairs").agg(diagonals.alias("diagonals"))
            .withColumn("quoted", quoted)
            .groupBy("row", "doc_id", "n_words").agg(F.flatten(F.collect_list(matches)).alias("matches")).drop("row"))


def _spans(drift: int):
    """An Arrow function from diagonals and the least number of pairs to verified spans."""
    def run(diagonals: pa.Array, least: pa.Array) -> pa.Array:
        found = [None if votes is None else [{"word": word, "found": n} for word, n in quotes(votes, enough, drift)]
                 for votes, enough in zip(diagonals.to_pylist(), least.to_pylist())]
        return pa.array(found, pa.list_(pa.struct([("word", pa.int32()), ("found", pa.int32())])))

    return run


def quotes(diagonals: list[dict], least: int, drift: int) -> list[tuple[int, int]]:
    """Where at least ``least`` word pairs of a template follow each other in its order: (first word, number of pairs).

    Diagonals at most ``drift`` apart are merged, and only merged ones with enough
    different places are searched. Of quotes that overlap, the fullest is returned.
    """
    merged: list[list[dict]] = []
    for vote in sorted(diagonals, key=itemgetter("diagonal")):
        if merged and vote["diagonal"] - merged[-1][-1]["diagonal"] <= drift:
            merged[-1].append(vote)
        else:
            merged.append([vote])
    spans = []
    for votes in merged:
        if len({place for vote in votes for place in vote["places"]}) >= least:
            hits = sorted((vote["diagonal"] + place, place) for vote in votes for place in vote["places"])
            spans += [span for span in _longest_chains(hits, drift) if span[2] >= least]
    best: list[tuple[int, int, int]] = []
    for span in sorted(spans, key=itemgetter(1)):
        if not best or span[0] > best[-1][1]:
            best.append(span)
        elif span[2] > best[-1][2]:
            best[-1] = span
    return [(start, n) for start, _, n in best]


def _longest_chains(hits: list[tuple[int, int]], drift: int) -> list[tuple[int, int, int]]:
    """For each hit (word, place) the longest chain of hits in order that ends there: (first word, last word, hits)."""
    chains: list[tuple[int, int, int]] = []
    for i, (at, place) in enumerate(hits):
        start, n = at, 1
        for j in range(i - 1, -1, -1):
            before, earlier = hits[j]
            if at - before > place + drift:  # further back, no hit is within the allowed drift
                break
            if before < at and earlier < place and abs((at - before) - (place - earlier)) <= drift and chains[j][2] >= n:
                start, n = chains[j][0], chains[j][2] + 1
        chains.append((start, at, n))
    return chains


def license_summary(scanned: DataFrame) -> DataFrame:
    """Per document: how often and where license names stand, all labels found, and the best coverage as score."""
    exact = F.filter("matches", lambda m: m["exact"])
    places = F.transform(exact, lambda m: m["word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return scanned.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))
