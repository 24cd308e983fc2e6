"""Item-based recommendations kept current from the purchase stream."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.frames import materialise
from basketflow.operators import cleaning, features, recommend
from basketflow.session import shared_dir
from basketflow.sources.sinks import side_table
from basketflow.sources.tables import ORDER_LINES
from basketflow.streaming.common import file_stream, path_exists, write_batch


def item_based_over(lines_raw: DataFrame, n: int = 5) -> DataFrame:
    main = cleaning.main_lines(cleaning.conform_orders(lines_raw))
    matrix = features.customer_item_matrix(main).transform(materialise)
    pairs = recommend.similar_item_pairs(features.item_shares(matrix))
    return recommend.item_based_recommend(matrix, recommend.item_neighbours(pairs), n)


def _store_batch(spark: SparkSession, lines_path: str):
    """foreachBatch body: keep each new line once, in a partition that a replayed batch overwrites."""
    def run(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["line_id"])
        if path_exists(spark, lines_path):
            prior = spark.read.parquet(lines_path).filter(F.col("batch_id") < batch_id).select("line_id")
            new = new.join(prior, "line_id", "left_anti")
        write_batch(new.withColumn("batch_id", F.lit(batch_id)), lines_path, ["batch_id"])
    return run


def recommendation_stream_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Drain the purchase stream, then refresh the item-based lists of its customers over all lines.

    A new line can change what goes with an item for everyone who buys it, so
    lists are made once after the drain and not per micro-batch; a customer
    left without recommendations loses the old list.  A stopped run goes on
    from the stream's checkpoint.
    """
    state_dir = state_dir or shared_dir(spark, f"rec-stream-{uuid.uuid4().hex[:8]}")
    lines_path = os.path.join(state_dir, "lines")
    query = (file_stream(spark, data_dir, "order_lines", ORDER_LINES)
             .writeStream.foreachBatch(_store_batch(spark, lines_path))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, lines_path):
        return spark.createDataFrame([], "customer_id long, rank int, item string, score double")
    recs = item_based_over(spark.read.parquet(lines_path).drop("batch_id"))
    return side_table(recs.select("customer_id", "rank", "item", "score"), "results", state_dir)
