"""Side tables, saved versions, expired copies and streamed recommendations. All rows here are made up for the tests."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from basketflow.operators import modelling, reviews, text
from basketflow.plans import clusters, orders, recommend, sentiment
from basketflow.sources import sinks
from basketflow.sources.tables import IOS_REVIEWS, read_table
from basketflow.streaming.recommendations import recommendation_stream_refresh


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_copies_expire_when_runs_are_a_week_apart(spark, tmp_path):
    path = str(tmp_path / "copies")
    df = spark.createDataFrame([(1, "x")], "customer_id long, v string")
    for day in (dt.date(2024, 12, 1), dt.date(2024, 12, 2), dt.date(2024, 12, 9)):
        sinks.snapshot_results(df, path, day)
    assert [r.run_date for r in spark.read.parquet(path).collect()] == [dt.date(2024, 12, 9)]


def test_side_tables_are_saved(spark, small_dir, tmp_path):
    out = str(tmp_path)
    scaled = orders.density_scale(spark, small_dir, out)
    stats = spark.read.parquet(os.path.join(out, "density_stats"))
    assert {"item", "mu", "sigma", "rho"} <= set(stats.columns)
    assert stats.count() == scaled.select("item").distinct().count()
    bands = clusters.rfm_clusters(spark, small_dir, output_dir=out)
    saved = spark.read.parquet(os.path.join(out, "rfm_cluster_stats"))
    assert saved.filter("feature = 'm'").count() == bands.select("m_cluster").distinct().count()
    mark = orders.high_water_mark(spark, small_dir, out)
    assert rows(mark) == rows(spark.read.parquet(os.path.join(out, "high_water_mark"))) and mark.count() == 1


def test_latest_saved_topics_are_assigned(spark, small_dir, tmp_path):
    size = len(read_table(spark, small_dir, "review_vectors").filter("vec IS NOT NULL").first()["vec"])
    for version, topic in (("v2024-01-31", 3), ("v2024-02-29", 7)):
        centre = spark.createDataFrame([(topic, [0.0] * size, 1e9)], "topic int, centre array<double>, radius double")
        centre.write.parquet(str(tmp_path / version / "centres"))
    assert modelling.latest_version(spark, str(tmp_path)) == "v2024-02-29"
    latest = sentiment.topic_assign_job(spark, small_dir, str(tmp_path))
    assert {r.topic for r in latest.collect()} == {7}
    older = sentiment.topic_assign_job(spark, small_dir, str(tmp_path), "v2024-01-31")
    assert {r.topic for r in older.collect()} == {3}


def test_streamed_files_give_the_lists_of_all_lines(spark, small_dir, tmp_path):
    feed, state = tmp_path / "feed", str(tmp_path / "state")
    feed.mkdir()
    lines = pq.read_table(os.path.join(small_dir, "order_lines.parquet")).sort_by("loaded_at")
    third = len(lines) // 3 + 1
    for i in range(3):
        pq.write_table(lines.slice(i * third, third), feed / f"order_lines-{i}.parquet")
        if i == 0:
            recommendation_stream_refresh(spark, str(feed), state)
    streamed = recommendation_stream_refresh(spark, str(feed), state)
    assert streamed.count() > 0
    assert rows(streamed) == rows(recommend.item_based_recommend(spark, small_dir).select(*streamed.columns))


def test_dictionary_of_any_size(spark):
    words = spark.range(60_000).select(F.lit("dictionary").alias("kind"), F.concat(F.lit("w"), "id").alias("term"))
    lexicon = words.unionByName(spark.createDataFrame([("filler", "w2"), ("stop", "the")], "kind string, term string"))
    docs = spark.createDataFrame([("a", ["w9", "zz", "w1", "w2", "w9"]), ("b", ["zz"]), ("c", [])],
                                 "review_id string, tokens array<string>")
    assert rows(text.keep_dictionary_words(docs, "review_id", lexicon)) == [("a", ["w9", "w1", "w9"])]
    assert text.lexicon_set(lexicon, "stop") == ["the"]


def test_lemmas_of_any_size(spark):
    forms = spark.range(200_000).select(F.lit("lemma").alias("kind"), F.concat(F.lit("w"), "id", F.lit("s")).alias("term"),
                                        F.concat(F.lit("w"), "id").alias("replacement"))
    lexicon = forms.unionByName(spark.createDataFrame([("lemma", "w1s", "a"), ("lemma", "w2s", None), ("stop", "the", None)], "kind string, term string, replacement string"))
    docs = spark.createDataFrame([("a", ["w9s", "zz", "w1s", "w9s", "w2s"]), ("b", ["zz"]), ("c", [])], "review_id string, tokens array<string>")
    assert rows(text.lemmatise(docs, "review_id", lexicon)) == [("a", ["w9", "zz", "a", "w9", "w2"]), ("b", ["zz"]), ("c", [])]
    assert text.lexicon_set(lexicon, "stop") == ["the"]


def test_the_number_of_clusters_does_not_follow_the_corpus(spark):
    # Made-up vectors in four corners; only one corner has enough reviews for a topic.
    corners = [[0.0, 0.0], [0.0, 9.0], [9.0, 0.0], [9.0, 9.0]]
    data = [(f"r{i}", "shop", "android", "2024-01", 1, "late", corners[0 if i < 60 else i % 3 + 1]) for i in range(75)]
    corpus = spark.createDataFrame(data, "review_key string, app string, platform string, month string, rating int, text string, vec array<double>")
    assigned, centres = sentiment.fit_topics(corpus, clusters=4)
    assert {r["topic"]: r["count"] for r in assigned.groupBy("topic").count().collect()} == {0: 60, -1: 15}
    assert [r["centre"] for r in centres.collect()] == [corners[0]]
    assert {r["topic"] for r in sentiment.fit_topics(corpus.limit(30), clusters=4)[0].collect()} == {-1}


def test_customers_with_returns_only_keep_a_vector(spark):
    baskets = spark.createDataFrame([(1, "x", "tea", 3.0), (1, "x", "milk", 1.0), (2, "x", "tea", -2.0)],
                                    "customer_id long, cohort string, item string, quantity double")
    got = {r.customer_id: r.vec for r in clusters._share_vectors(baskets, ["milk", "tea"]).collect()}
    assert got == {1: [0.25, 0.75], 2: [0.0, 0.0]}


def test_share_features_hold_only_bought_items(spark):
    catalog = [f"item {i:03}" for i in range(300)]
    baskets = spark.createDataFrame([(1, "x", catalog[7], 3.0), (1, "x", catalog[250], 1.0), (2, "x", catalog[0], -2.0)],
                                    "customer_id long, cohort string, item string, quantity double")
    got = {r.customer_id: r.features for r in clusters._share_features(baskets, catalog).collect()}
    assert got == {1: SparseVector(300, {7: 0.75, 250: 0.25}), 2: SparseVector(300, {})}
    assert all(isinstance(v, SparseVector) for v in got.values())


def test_developer_responses_are_flat(spark):
    ios = spark.createDataFrame(
        [("t", "ann", False, "ok", "2024-01-01 00:00:00", 4, (5, "thanks", "2024-01-02"), "shop"),
         ("t", "bob", False, "no", "2024-01-01 00:00:00", 1, None, "shop")], IOS_REVIEWS)
    assert rows(reviews.developer_responses(ios).select("user_name", "response_id", "response_body")) == [("ann", 5, "thanks")]
