"""Monthly review counts maintained from the review feed read as a stream."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import shared_dir
from basketflow.sources.tables import ANDROID_REVIEWS
from basketflow.streaming.common import file_stream, path_exists, write_batch

KEY = ["user_name", "month", "content"]


def _dedupe_batch(spark: SparkSession, seen_path: str):
    """foreachBatch body: keep each (user, month, text) once, first arrival wins.

    Every key ever kept lives in a month- and batch-partitioned table, which
    is the deduplication state: it is never aged out, so no row is lost to
    lateness, and a replayed batch only rewrites its own partitions.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(F.col("content").isNotNull() & (F.col("content") != ""))
                .withColumn("month", F.date_format("at", "yyyy-MM")))
        firsts = rows.groupBy(*KEY).agg(F.min(F.struct("at", "review_id", "app", "score")).alias("_f")) \
            .select(*KEY, "_f.at", "_f.review_id", "_f.app", "_f.score")
        if path_exists(spark, seen_path):
            months = [r["month"] for r in firsts.select("month").distinct().collect()]
            prior = (spark.read.parquet(seen_path)
                     .filter(F.col("month").isin(months) & (F.col("batch_id") < batch_id)).select(*KEY))
            firsts = firsts.join(prior, KEY, "left_anti")
        write_batch(firsts.withColumn("batch_id", F.lit(batch_id)), seen_path, ["month", "batch_id"])
    return run


def review_count_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drain the review feed as a stream; return reviews and mean rating per (app, month).

    Restarting with the same ``state_dir`` resumes from its checkpoint.
    """
    state_dir = state_dir or shared_dir(spark, f"review-stream-{uuid.uuid4().hex[:8]}")
    seen_path = os.path.join(state_dir, "kept_reviews")
    stream = file_stream(spark, data_dir, "android_reviews", ANDROID_REVIEWS)
    query = (stream.writeStream.foreachBatch(_dedupe_batch(spark, seen_path))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    kept = spark.read.parquet(seen_path)
    return kept.groupBy("app", "month").agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_rating"))
