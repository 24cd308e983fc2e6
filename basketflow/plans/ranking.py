"""Interaction export and the implicit-feedback personalised ranking model."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars, materialise, top_n
from basketflow.functions.scan import row_positions
from basketflow.operators.recommend import latest_lists
from basketflow.plans.common import conformed, raw_lines, table
from basketflow.plans.recommend import item_tags
from basketflow.session import shared_dir

EPOCH = "1970-01-01 00:00:00"


def interactions(lines: DataFrame, days: int = 180) -> DataFrame:
    """Quantity per (user, item, epoch second) over the trailing ``days`` before the latest date."""
    latest = lines.agg(F.max("order_date").alias("_latest"))
    recent = attach_scalars(lines, latest).filter(F.col("order_date") >= F.date_sub("_latest", days))
    seconds = F.timestamp_diff("SECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("order_ts"))
    return (recent.groupBy(F.col("customer_id").alias("user_id"), F.col("product_id").alias("item_id"),
                           seconds.alias("ts"))
            .agg(F.sum("quantity").alias("quantity"))
            .select("user_id", "item_id", F.col("ts").cast("long"), "quantity"))


def interaction_export_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           days: int = 180) -> DataFrame:
    """Write interactions and the tagged catalog as headed CSV under one folder, read back and check counts."""
    inter = interactions(conformed(spark, data_dir), days).transform(materialise)
    catalog = item_tags(spark, data_dir)
    folder = output_dir or shared_dir(spark, f"interaction-export-{uuid.uuid4().hex[:8]}")
    inter.write.mode("overwrite").option("header", True).csv(os.path.join(folder, "interactions"))
    catalog.write.mode("overwrite").option("header", True).csv(os.path.join(folder, "catalog"))
    back = (spark.read.option("header", True).option("pathGlobFilter", "part-*.csv")
            .schema(inter.schema).csv(os.path.join(folder, "interactions")))
    back_catalog = (spark.read.option("header", True).option("pathGlobFilter", "part-*.csv")
                    .schema(catalog.schema).csv(os.path.join(folder, "catalog")))
    expected, got = inter.count(), back.count()
    if expected != got or catalog.count() != back_catalog.count():
        raise RuntimeError(f"export check failed: wrote {expected} interactions, read {got}")
    return back


def _index(ids: DataFrame, col: str, out: str) -> DataFrame:
    """Dense int index 0.. for distinct ids, from a distributed ordered scan."""
    return row_positions(ids.select(col).distinct(), [col], [], out).withColumn(out, F.col(out).cast("int"))


def fit_ranking(inter: DataFrame, seed: int = 7, rank: int = 16, max_iter: int = 10):
    """ALS with implicit preferences on positive summed quantities; returns (model, user index, item index)."""
    totals = (inter.groupBy("user_id", "item_id").agg(F.sum("quantity").alias("q"))
              .filter(F.col("q") > 0)).transform(materialise)
    users = _index(totals, "user_id", "u").transform(materialise)
    items = _index(totals, "item_id", "i").transform(materialise)
    data = totals.join(users, "user_id").join(items, "item_id")
    als = ALS(userCol="u", itemCol="i", ratingCol="q", implicitPrefs=True, rank=rank, maxIter=max_iter,
              regParam=0.1, alpha=1.0, seed=seed, coldStartStrategy="drop", nonnegative=False)
    return als.fit(data), users, items


def top_products(model: ALSModel, users: DataFrame, items: DataFrame, n: int = 25) -> DataFrame:
    recs = model.recommendForAllUsers(n).select("u", F.explode("recommendations").alias("r")) \
        .select("u", F.col("r.i").alias("i"), F.col("r.rating").cast("double").alias("score"))
    named = recs.join(users, "u").join(items, "i").select(
        F.col("user_id").alias("customer_id"), F.col("item_id").alias("product_id"), "score")
    return top_n(named, ["customer_id"], [F.col("score").desc(), F.col("product_id")], n).select(
        "customer_id", "rank", "product_id", "score")


def personalised_ranking_job(spark: SparkSession, data_dir: str, n: int = 25, model_root: str | None = None) -> DataFrame:
    """Top-n products per customer from an implicit-feedback model fitted on exported interactions."""
    inter = interactions(conformed(spark, data_dir))
    model, users, items = fit_ranking(inter)
    root = model_root or shared_dir(spark, f"ranking-{uuid.uuid4().hex[:8]}")
    version = f"v{dt.date.today()}"
    model.write().overwrite().save(os.path.join(root, version, "als"))
    users.write.mode("overwrite").parquet(os.path.join(root, version, "users"))
    items.write.mode("overwrite").parquet(os.path.join(root, version, "items"))
    return top_products(model, users, items, n)


def rerank_served_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each latest served list reordered by the ranking model's score; unknown products last."""
    model, users, items = fit_ranking(interactions(conformed(spark, data_dir)))
    uf = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("_uf")).join(users, "u")
    itf = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("_if")).join(items, "i")
    lists = latest_lists(table(spark, data_dir, "served_recs")).filter(F.col("product_id").isNotNull())
    dot = F.aggregate(F.zip_with("_uf", "_if", lambda a, b: a * b), F.lit(0.0).cast("float"), lambda acc, x: acc + x)
    scored = (lists.join(uf.select(F.col("user_id").alias("customer_id"), "_uf"), "customer_id", "left")
              .join(itf.select(F.col("item_id").alias("product_id"), "_if"), "product_id", "left")
              .withColumn("score", F.when(F.col("_uf").isNotNull() & F.col("_if").isNotNull(), dot.cast("double"))))
    ranked = top_n(scored, ["customer_id", "list_kind"], [F.col("score").desc_nulls_last(), F.col("rank")], None,
                   "_new")
    return ranked.select("customer_id", "list_kind", F.col("_new").alias("rank"), "product_id", "score")


def scoring_population(spark: SparkSession, data_dir: str, users: Sequence[str] | None = None, items: Sequence[str] | None = None,
                       most_users: int | None = None) -> DataFrame:
    """The users and items to ask a ranking service about: all that occur in the purchase lines, or the given ids.

    ``most_users`` keeps that many users, the smallest ids as text first.
    """
    given = [(kind, str(i)) for kind, ids in (("user", users), ("item", items)) if ids is not None for i in ids]
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("id"))
                      for kind, column, ids in (("user", "customer_id", users), ("item", "product_id", items)) if ids is None])
    rows = spark.createDataFrame(given, "kind string, id string")
    if users is None or items is None:
        rows = rows.unionByName(raw_lines(spark, data_dir).select(F.explode(found).alias("_found")).select("_found.*"))
    rows = rows.filter(F.col("id").isNotNull()).distinct()
    if most_users is None:
        return rows
    return rows.filter("kind = 'item'").unionByName(rows.filter("kind = 'user'").orderBy("id").limit(most_users))
