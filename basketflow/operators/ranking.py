"""Evaluation of served recommendation lists against later purchases."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars


def hit_rate_at_n(served: DataFrame, lines: DataFrame, max_n: int = 19) -> DataFrame:
    """Per purchase day, list kind and N: share of buyers holding a list who bought a top-N product.

    The list in force on a day is found with a running ``last`` over each
    customer's merged timeline of purchase days and list dates (an as-of
    join without a range join), so work per customer is linear in its days.
    """
    lists = served.dropDuplicates(["customer_id", "served_on", "list_kind", "rank"])
    first_served = lists.agg(F.min("served_on").alias("_first"))
    buys = (attach_scalars(lines.select("customer_id", "order_date", "product_id"), first_served)
            .filter(F.col("order_date") >= F.col("_first")).drop("_first"))
    days = buys.select("customer_id", "order_date").distinct()
    kinds = lists.select("customer_id", "list_kind").distinct()
    # Timeline rows: purchase days (once per kind the customer has lists of) and list dates.
    day_rows = days.join(kinds, "customer_id").select(
        "customer_id", "list_kind", F.col("order_date").alias("_d"), F.lit(1).alias("_is_day"),
        F.lit(None).cast("date").alias("_list_on"))
    list_rows = lists.select("customer_id", "list_kind", F.col("served_on").alias("_d"),
                             F.lit(0).alias("_is_day"), F.col("served_on").alias("_list_on")).distinct()
    w = (Window.partitionBy("customer_id", "list_kind").orderBy("_d", "_is_day")
         .rowsBetween(Window.unboundedPreceding, 0))
    timeline = (day_rows.unionByName(list_rows)
                .withColumn("served_on", F.last("_list_on", ignorenulls=True).over(w))
                .filter((F.col("_is_day") == 1) & F.col("served_on").isNotNull())
                .select("customer_id", "list_kind", F.col("_d").alias("order_date"), "served_on"))
    ranked = lists.filter(F.col("product_id").isNotNull()).select(
        "customer_id", "list_kind", "served_on", "rank", "product_id")
    hits = (timeline.join(buys, ["customer_id", "order_date"])
            .join(ranked, ["customer_id", "list_kind", "served_on", "product_id"])
            .groupBy("customer_id", "list_kind", "order_date").agg(F.min("rank").alias("_hit_rank")))
    per_buyer = timeline.join(hits, ["customer_id", "list_kind", "order_date"], "left")
    hist = (per_buyer.groupBy("order_date", "list_kind", "_hit_rank")
            .agg(F.count(F.lit(1)).alias("_c")))
    spread = hist.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(max_n))))
    out = (spread.groupBy(F.col("order_date").alias("purchase_date"), "list_kind", "n")
           .agg(F.sum("_c").alias("buyers"),
                F.sum(F.when(F.col("_hit_rank") <= F.col("n"), F.col("_c")).otherwise(0)).alias("hits")))
    return out.select("purchase_date", "list_kind", F.col("n").cast("int").alias("n"),
                      F.col("buyers").cast("long").alias("buyers"), F.col("hits").cast("long").alias("hits"),
                      (F.col("hits") / F.col("buyers")).alias("hit_rate"))


def ranking_metrics(served: DataFrame, lines: DataFrame, products: DataFrame, k: int = 5,
                    window_days: int = 28) -> DataFrame:
    """Precision@k, NDCG@k, MRR and catalog coverage per list kind.

    Purchases are matched to a list through its ``window_days`` calendar
    days, expanded as equi-join keys, so no range join is needed.
    """
    rows = served.dropDuplicates(["customer_id", "served_on", "list_kind", "rank"])
    heads = rows.select("customer_id", "served_on", "list_kind").distinct()
    days = heads.withColumn("order_date", F.explode(F.sequence(
        F.col("served_on"), F.date_add("served_on", window_days - 1))))
    bought = lines.select("customer_id", "order_date", "product_id").distinct()
    # Spark takes a list's days for as small as the list and would send all of them to every executor.
    in_window = (days.hint("merge").join(bought, ["customer_id", "order_date"])
                 .select("customer_id", "served_on", "list_kind", "product_id").distinct())
    n_bought = in_window.groupBy("customer_id", "served_on", "list_kind").agg(
        F.count(F.lit(1)).alias("_bought"))
    rel = (rows.filter((F.col("rank") <= k) & F.col("product_id").isNotNull())
           .join(in_window, ["customer_id", "served_on", "list_kind", "product_id"])
           .groupBy("customer_id", "served_on", "list_kind")
           .agg(F.count(F.lit(1)).alias("_rel"),
                F.sum(F.lit(1.0) / F.log2(F.col("rank") + 1)).alias("_dcg"),
                F.min("rank").alias("_first")))
    ideal_terms = [1.0 / math.log2(i + 1) for i in range(1, k + 1)]
    cum = [sum(ideal_terms[:i]) for i in range(0, k + 1)]
    ideal = F.try_element_at(F.array(*[F.lit(v) for v in cum]), (F.least(F.col("_bought"), F.lit(k)) + 1).cast("int"))
    per_list = (heads.join(rel, ["customer_id", "served_on", "list_kind"], "left")
                .join(n_bought, ["customer_id", "served_on", "list_kind"], "left")
                .fillna({"_rel": 0, "_dcg": 0.0, "_bought": 0})
                .withColumn("_p", F.col("_rel") / F.lit(float(k)))
                .withColumn("_ndcg", F.when(F.col("_bought") == 0, F.lit(0.0)).otherwise(F.col("_dcg") / ideal))
                .withColumn("_rr", F.when(F.col("_first").isNull(), F.lit(0.0))
                            .otherwise(F.lit(1.0) / F.col("_first"))))
    n_products = products.agg(F.count(F.lit(1)).alias("_catalog"))
    coverage = (rows.filter(F.col("product_id").isNotNull()).groupBy("list_kind")
                .agg(F.countDistinct("product_id").alias("_served")))
    summary = per_list.groupBy("list_kind").agg(
        F.count(F.lit(1)).alias("lists"), F.avg("_p").alias("precision_at_5"),
        F.avg("_ndcg").alias("ndcg_at_5"), F.avg("_rr").alias("mrr"))
    return (attach_scalars(summary.join(coverage, "list_kind", "left"), n_products)
            .select("list_kind", "lists", "precision_at_5", "ndcg_at_5", "mrr",
                    (F.coalesce(F.col("_served"), F.lit(0)) / F.col("_catalog")).alias("coverage")))

