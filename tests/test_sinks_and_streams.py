"""Round trips of sinks and restart behaviour of the streaming jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from basketflow.sources import sinks


def test_snapshots_keep_three_days(spark, tmp_path):
    path = str(tmp_path / "snaps")
    df = spark.createDataFrame([(1, "x")], "customer_id long, v string")
    start = dt.date(2024, 12, 1)
    for i in range(6):
        sinks.snapshot_results(df, path, start + dt.timedelta(days=i))
    sinks.snapshot_results(df, path, start + dt.timedelta(days=5))
    live = sinks.read_snapshots(spark, path, start + dt.timedelta(days=5))
    days = sorted(r.run_date for r in live.select("run_date").collect())
    assert days == [start + dt.timedelta(days=i) for i in (2, 3, 4, 5)]


def test_partition_overwrite_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "hist")
    a = spark.createDataFrame([("k1", "2024-11", 0.1), ("k2", "2024-12", 0.2)], "review_key string, month string, score double")
    sinks.overwrite_partitions(a, path, ["month"])
    b = spark.createDataFrame([("k3", "2024-12", 0.3)], "review_key string, month string, score double")
    sinks.overwrite_partitions(b, path, ["month"])
    sinks.overwrite_partitions(b, path, ["month"])
    got = sorted((r.review_key, r.month) for r in spark.read.parquet(path).collect())
    assert got == [("k1", "2024-11"), ("k3", "2024-12")]


def test_tsv_roundtrip_keeps_quotes_and_line_breaks(spark, tmp_path):
    # Made-up review texts with awkward characters for the round trip.
    rows = [("r1", 'quote " inside'), ("r2", "two\nlines\tand tab"), ("r3", None)]
    df = spark.createDataFrame(rows, "review_key string, text string")
    back = sinks.tsv_roundtrip(df, str(tmp_path / "tsv"), encoding="UTF-8")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_review_stream_matches_batch_and_survives_restart(spark, small_dir, tmp_path):
    from basketflow.streaming.reviews import review_count_stream
    state = str(tmp_path / "state")
    first = review_count_stream(spark, small_dir, state)
    again = review_count_stream(spark, small_dir, state)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    from basketflow.sources.tables import read_table
    batch = (read_table(spark, small_dir, "android_reviews")
             .filter(F.col("content").isNotNull() & (F.col("content") != ""))
             .withColumn("month", F.date_format("at", "yyyy-MM"))
             .dropDuplicates(["user_name", "month", "content"]))
    assert first.agg(F.sum("reviews")).first()[0] == batch.count()


def test_streams_read_tables_that_are_folders_of_files(spark, tmp_path):
    from basketflow.sources.tables import ANDROID_REVIEWS
    from basketflow.streaming.reviews import review_count_stream
    # Made-up reviews: three texts of one user, one of them twice.
    at = dt.datetime(2024, 5, 1)
    rows = [(f"r{i}", "user", None, text, score, 0, None, at, None, None, "app") for i, (text, score) in enumerate([("a", 1), ("b", 2), ("c", 3), ("c", 3)])]
    spark.createDataFrame(rows, ANDROID_REVIEWS).repartition(3).write.parquet(str(tmp_path / "data" / "android_reviews.parquet"))
    found = review_count_stream(spark, str(tmp_path / "data"), str(tmp_path / "state"))
    assert list(map(tuple, found.collect())) == [("app", "2024-05", 3, 2.0)]
