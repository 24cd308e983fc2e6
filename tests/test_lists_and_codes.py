"""Reshaped recommendation lists, segment shares, channel codes, scoring ids and files for other programs, on made-up rows."""

import datetime as dt
import glob
import os

import re

from pyspark.sql import functions as F

from basketflow.operators.ranking import ranking_metrics
from basketflow.operators import features, recommend
from basketflow.plans import ranking, reviews
from basketflow.sources import sinks
from basketflow.sources.tables import ORDER_LINES


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ranks_to_long_keeps_gaps(spark):
    wide = spark.createDataFrame([(1, 10, None, "L", 10), (2, None, None, "M", None), (3, None, 7, None, 8)],
                                 "customer_id long, fav_1 long, fav_2 long, fav_size string, cfib_3 long")
    long = recommend.ranks_to_long(wide)
    assert rows(long) == [(1, "cfib", 3, 10), (1, "fav", 1, 10), (3, "cfib", 3, 8), (3, "fav", 2, 7)]
    back = long.groupBy("customer_id").agg(*[F.max(F.when((F.col("list") == name) & (F.col("rank") == rank), F.col("product_id")))
                                             for name, rank in (("fav", 1), ("fav", 2), ("cfib", 3))])
    assert rows(back) == [(1, 10, None, 10), (3, None, 7, 8)]


def test_listed_values_get_their_codes(spark):
    df = spark.createDataFrame([("in_store",), ("kiosk",), ("In_Store",), (None,)], "c string")
    assert [r[0] for r in df.select(features.encode_category(F.col("c"), {"in_store": 1})).collect()] == ["1", "kiosk", "In_Store", None]
    assert [r[0] for r in df.select(features.encode_category(F.col("c"), {})).collect()] == ["in_store", "kiosk", "In_Store", None]


def test_ids_to_score(spark, tmp_path):
    lines = [{"line_id": i, "customer_id": c, "product_id": p} for i, (c, p) in enumerate([(3, 9), (3, 9), (12, None), (None, 8), (5, 9)])]
    spark.createDataFrame([tuple(line.get(f.name) for f in ORDER_LINES) for line in lines], ORDER_LINES).write.parquet(str(tmp_path / "order_lines.parquet"))
    assert rows(ranking.scoring_population(spark, str(tmp_path))) == [("item", "8"), ("item", "9"), ("user", "12"), ("user", "3"), ("user", "5")]
    assert rows(ranking.scoring_population(spark, str(tmp_path), users=["x", "x", 3], most_users=1)) == [("item", "8"), ("item", "9"), ("user", "3")]
    assert rows(ranking.scoring_population(spark, str(tmp_path), users=[1], items=[])) == [("user", "1")]


def test_utf16_files_lose_nothing(spark, small_dir, tmp_path):
    texts = ["a\tb\\t\\", "\r\n\x0b\x85\u2028", "", " \"quoted\" 'x' ", None, "\\N", "\\e", "#đ😀", "\\"]
    df = spark.createDataFrame([(i, t, dt.datetime(2024, 1, 1, 2, 3, 4, 567891) if i else None) for i, t in enumerate(texts)],
                               "i int, text string, at timestamp_ntz").repartition(3)
    path = str(tmp_path / "out")
    for _ in range(2):
        back = sinks.tsv_roundtrip(df, path, "UTF-16")
        assert back.schema.simpleString() == df.schema.simpleString() and rows(back) == rows(df)
    files = glob.glob(os.path.join(path, "*.csv"))
    assert files and all(open(f, encoding="utf-16", newline="\n").readline() == "i\ttext\tat\n" for f in files)
    reviews_back = reviews.tsv_roundtrip(spark, small_dir, str(tmp_path))
    given = reviews.table(spark, small_dir, "android_reviews").select(*reviews_back.columns).distinct()
    assert rows(reviews_back) == rows(given)


def test_days_of_served_lists_are_not_broadcast(spark):
    served = spark.createDataFrame([(1, "2024-01-01", "user_based", 1, 7)], "customer_id long, served_on string, list_kind string, rank int, product_id long")
    lines = spark.createDataFrame([(1, "2024-01-28", 7), (1, "2024-01-29", 8)], "customer_id long, order_date string, product_id long")
    products = spark.createDataFrame([(7,), (8,)], "product_id long")
    metrics = ranking_metrics(served.withColumn("served_on", F.col("served_on").cast("date")),
                              lines.withColumn("order_date", F.col("order_date").cast("date")), products)
    assert [tuple(r) for r in metrics.collect()] == [("user_based", 1, 0.2, 1.0, 1.0, 0.5)]
    plan = metrics._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[customer_id#\d+L?, order_date#\d+\]", plan)
