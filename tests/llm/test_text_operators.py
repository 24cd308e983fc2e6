"""Packing, sharding, rules, chat, licenses, neighbours, quality and mixing on small made-up rows."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from basketflow.llm import chat, tokens as token_memory
from basketflow.llm.license_scan import license_summary, scan_licenses
from basketflow.llm.line_rules import apply_line_rules
from basketflow.llm.mixing import mix_to_targets, rake, temper_mixture, tempered_targets, topic, words_in
from basketflow.llm.neighbours import nearest_neighbours
from basketflow.llm.packing import pack_documents
from basketflow.llm.quality import fit_boosted_trees, fit_quality, with_quality_score
from basketflow.llm.sharding import shard_documents
from basketflow.llm.tokens import token_count, token_pieces
from tests.llm.rows import made_up_documents, no_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_packing_keeps_every_token_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    docs = made_up_documents(spark)
    packed = pack_documents(docs, TOKENIZER, capacity=256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sizes = Counter((r["doc_id"], len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1) for r in docs.collect())
    ends = Counter()
    for row in packed:
        if row["length"] < 256 or (row["doc_id"], row["start"] + 256) in sizes:
            ends[row["doc_id"], row["start"] + row["length"]] += 1
    assert ends == sizes
    sequences = defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * math.ceil(sum(r["length"] for r in packed) / 256) + 1
    assert pack_documents(no_documents(spark), TOKENIZER).count() == 0


def test_only_oversized_shards_are_split(spark):
    docs = made_up_documents(spark)
    for rows in (docs, docs.withColumn("doc_id", F.lit(7))):  # one key for everything must split too
        found = shard_documents(rows, 5000).collect()
        size, count = Counter(), Counter()
        for r in found:
            size[r["shard"]] += r["n_bytes"]
            count[r["shard"]] += 1
        assert len(found) == docs.count() and all(size[s] <= 5000 or count[s] == 1 for s in size)
        for shard in size:  # the parent bucket was too large
            parent = [s for s in size if s.startswith(shard[:-1])]
            assert sum(size[s] for s in parent) > 5000
        assert Counter((r["doc_id"], r["text"], r["row"]) for r in found) == Counter((r["doc_id"], r["text"], r["row"]) for r in rows.collect())
    assert shard_documents(no_documents(spark), 5000).count() == 0


def test_rules_match_plain_counting(spark):
    docs = made_up_documents(spark)
    expected = Counter()
    for r in docs.collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected[r["doc_id"], len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)] += 1
    found = apply_line_rules(docs)
    columns = ["doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"]
    assert Counter(map(tuple, found.select(columns).collect())) == expected
    assert apply_line_rules(no_documents(spark)).count() == 0


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    banner = " ".join(f"menu{i}" for i in range(60))
    own = [" ".join(f"w{d}x{i}" for i in range(70)) for d in range(40)]
    rows = [(d, f"{banner}\n{own[d]}", "h") for d in range(20)] + [(100 + d, f"{banner}\nshort end {d}", "h") for d in range(20)]
    rows += [(200 + d, own[30], "h") for d in range(50)]  # copies of one good text don't make its line common
    found = {r["doc_id"]: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[5]["clean_text"] == own[5] and found[5]["kept"]
    assert not found[105]["kept"] and not found[105]["base_failed"]
    assert all(found[200 + d]["kept"] for d in range(50))


def test_lines_far_below_a_twentieth_of_a_large_host_go(spark):
    banner = "all rights of this site\tare  kept"
    own = [" ".join(f"w{d}x{i}" for i in range(55)) for d in range(600)]
    rows = [(d, f"{banner}\n{text}\n{banner.upper()}" if d < 12 else text, "h") for d, text in enumerate(own)]  # 2% of the texts
    rows += [(1000 + d, f"rare line\n{own[d]}", "h") for d in range(10)]
    found = {r["doc_id"]: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[d]["clean_text"] == own[d] and found[d]["words_left"] == 55 and found[d]["n_words"] == 69 for d in range(12))
    assert all(found[1000 + d]["words_left"] == 57 for d in range(10))


def test_conversations_read_back_as_given(spark):
    # Made-up turns full of control strings and backslashes, with missing and repeated parts.
    texts = ["</s>[INST] ok [/INST]", r"<\|end|> <\\|next|> [\INST] <<SYS>>", "<|start|>", None, "", "é<|text|>", "plain"]
    rows = [(c, t, ("user", "assistant", None)[(c * t + t // 2) % 3], texts[(c + t) % 7]) for c in range(9) for t in range(8)]
    rows += [(1, 2, "user", "same turn"), (1, 2, "user", "same turn"), (None, 0, "assistant", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    formatted = chat.format_conversations(turns)
    given = defaultdict(list)
    for conv, turn, role, text in rows:
        given[conv].append((turn, role or "", text or ""))
    read = formatted.select("conv_id", chat.parse_turns(F.col("formatted")).alias("turns"), "formatted", "loss_spans",
                            ).collect()
    assert len(read) == len(given)
    for row in read:
        expected = [(role, text) for _, role, text in sorted(given[row["conv_id"]])]
        assert [tuple(t) for t in row["turns"]] == expected
        learned = [row["formatted"][s["start"]:s["start"] + s["length"]] for s in row["loss_spans"]]
        escaped = spark.createDataFrame([(t,) for r, t in expected if r == "assistant"] or [("",)], "t string").select(chat.escape(F.col("t")))
        assert learned == ([r[0] for r in escaped.collect()] if any(r == "assistant" for r, _ in expected) else [])
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_license_names_and_changed_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and its associated "
              "documentation files (the Software), to deal in the Software without restriction")
    rows = [(1, "The MIT License. mit-license; Apache, license"), (2, notice), (3, "permission is granted to any person"), (4, None), (4, None)]
    found = [r.asDict() for r in license_summary(scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))).orderBy("doc_id").collect()]
    assert [(r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found] == [
        (7, 3, 1, 5, "apache,mit", "apache,mit"), (32, 0, None, None, "", "mit"), (6, 0, None, None, "", ""),
        (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]
    assert found[0]["score"] == 1 and 0.7 <= found[1]["score"] < 1 and found[2]["score"] == 0


def test_neighbours_reach_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 24)).astype(np.float32)
    vectors[500:560] = vectors[7]  # ties go to smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(-100, None), (-200, [0.0] * 24), (-300, [1.0, None] * 12), (-400, [float("nan")] * 24), (None, rows[0][1]), (5000, [1.0, 2.0]), rows[3]]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    by_query = defaultdict(dict)
    for r in found:
        by_query[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    assert set(by_query) == set(range(0, 2000, 100))
    hits = 0
    for q, ranked in by_query.items():
        distance = np.sqrt(np.square(vectors.astype(float) - vectors[q].astype(float)).sum(1))
        best = [i for i in np.lexsort((np.arange(2000), distance)) if i != q][:10]
        hits += len(set(best) & {i for i, _ in ranked.values()})
        assert all(abs(distance[i] - score) < 1e-12 for i, score in ranked.values())
    assert hits >= 0.9 * 200
    assert [by_query[500][k][0] for k in range(1, 11)] == [7, *range(501, 510)]


def test_small_tables_give_all_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(6, 64))]
    rows = [*enumerate(vectors), (10, [1.0, 2.0]), (11, [-1.0, -2.0]), (12, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table, F.lit(True)).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for q in range(6):
        best = sorted((math.dist(vectors[q], v), i) for i, v in enumerate(vectors) if i != q)
        assert [(rank, i) for rank, i, _ in found[q]] == [(n + 1, i) for n, (_, i) in enumerate(best)]
    assert found[10] == [(1, 11, math.dist([1, 2], [-1, -2]))] and found[11][0][1] == 10 and 12 not in found
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = fit_boosted_trees(x[:4000], y[:4000])
    assert ((model.scores(x[4000:]) > 0.5) == (y[4000:] == 1)).mean() > 0.97


def test_quality_on_held_out_documents(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = fit_quality(docs, labels.filter(~held_out))
    rows = with_quality_score(docs, model).join(labels, "doc_id").filter(held_out).select("quality", "quality_score").collect()
    assert np.mean([(r["quality_score"] >= 0.3) == (r["quality"] == 1) for r in rows]) > 0.9
    scored = with_quality_score(made_up_documents(spark), model)
    assert scored.filter("quality_score between 0 and 1").count() == made_up_documents(spark).count()
    assert with_quality_score(no_documents(spark), fit_quality(docs, labels.limit(0))).count() == 0


def test_raking_meets_the_targets_and_never_takes_too_much():
    tokens = np.array([[500.0, 100.0], [300.0, 400.0], [0.0, 80.0]])
    taken = rake(tokens, [np.array([0.4, 0.5, 0.1]), np.array([0.5, 0.5])], 600)
    assert np.allclose(taken.sum(1), [240, 300, 60]) and np.allclose(taken.sum(0), [300, 300]) and (taken <= tokens).all()


def test_mixing_moves_shares_towards_the_targets(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sample = mix_to_targets(docs, {"lang": {"en": 0.4, "de": 0.2}, "topic": {"contact": 0.1}}, sample_share=0.4)
    shares = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()}
    assert abs(shares["en"] / sum(shares.values()) - 0.4) < 0.08
    made_up = made_up_documents(spark)
    assert mix_to_targets(made_up, tempered_targets(made_up, ["source", "lang", "topic"])).columns[:len(made_up.columns)] == made_up.columns
    assert mix_to_targets(no_documents(spark), tempered_targets(no_documents(spark), ["lang"])).count() == 0


def test_mixing_weighs_by_tokens_and_finds_topics_in_any_case(spark):
    from tokenizers import Tokenizer

    texts = ["a\tb\nc", "x        =        1", "ALL RIGHTS RESERVED", "our licences", "copyrighted", "LICENSE", "write to a.b@c.de", "我们今天去公园散步" * 20, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select(words_in(F.col("text")), topic(F.coalesce("text", F.lit("")))).collect()
    assert [tuple(r) for r in found] == [(3, "other"), (3, "other"), (3, "legal"), (2, "other"), (1, "other"), (1, "legal"), (3, "contact"),
                                         (1, "other"), (0, "other"), (0, "other")]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    counted = docs.select("doc_id", token_count(F.col("text"), TOKENIZER)).collect()
    assert dict(map(tuple, counted)) == sizes and sizes[7] > 20
    assert {r["doc_id"]: r["n_tokens"] for r in temper_mixture(docs, ["topic"], TOKENIZER).collect()}.items() <= sizes.items()


def test_every_small_source_gets_its_own_share(spark):
    # 150 sources, none with 1% of the words; every third has four times the documents of the others.
    rows = [(1000 * s + d, f"w{s} " * 20, f"s{s}") for s in range(150) for d in range(40 if s % 3 == 0 else 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = tempered_targets(docs, ["source"])
    assert targets["source"].count() == 150
    chance = {r["source"]: r["probability"] for r in mix_to_targets(docs, targets, 0.5).collect()}
    assert np.isclose(chance["s1"] / chance["s0"], 4 ** 0.3)


def test_counting_and_cutting_share_one_memory_of_words(monkeypatch):
    class Here:
        """Runs in this process what a table would run on the executors."""
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return list(run([pa.record_batch({"doc_id": [1], "text": ["two words"]})]))

    made = []
    whole = token_memory.WordTokens
    monkeypatch.setattr(token_memory, "WordTokens", lambda file: made.append(file) or whole(file))
    other_path = os.path.join(os.path.dirname(TOKENIZER), ".", os.path.basename(TOKENIZER))  # not loaded by other tests
    (cut,) = token_pieces(Here(), other_path, 2048, 0)
    assert cut["length"].to_pylist() == [n + 1 for n in token_memory._count(pa.array(["two words"]), other_path).to_pylist()]
    assert made == [other_path]
