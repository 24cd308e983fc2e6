"""Cleaning of raw till lines into canonical purchase lines.

All operators are narrow transformations or keyed aggregations; the only
shuffles are on line_id (deduplication) and on customer keys.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars
from basketflow.functions.scan import row_positions
from basketflow.functions.text import blank_to_null, fold_accents, normalise_channel, strip_outer_space

CONFORMED_COLUMNS = ["line_id", "order_id", "customer_id", "order_date", "order_ts", "channel",
                     "store_id", "product_id", "item", "size", "category_id", "quantity", "amount",
                     "is_main"]

# Non-product lines: exact names and name tokens of bags, cups, toppings, vouchers and fees.
DEFAULT_EXACT_NON_PRODUCTS = ("Túi Giấy", "Ly Giữ Nhiệt")
DEFAULT_NON_PRODUCT_TOKENS = ("Topping", "Voucher", "Phí")

# Name tokens of foods sold without a size.
DEFAULT_SIZELESS_TOKENS = ("Bánh", "Muffin", "Bagel", "Cookie", "Xôi", "Hạt")


def conform_orders(raw: DataFrame) -> DataFrame:
    """One typed row per line id with day dates, normalised channel, trimmed item and size.

    Replayed copies of a line are identical, so any one of them is kept.
    Lines without a customer or a product are removed.
    """
    # Copies of a line are identical, so dropping incomplete lines before the
    # line-id shuffle is equivalent and keeps them out of the exchange.
    return (
        raw.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .dropDuplicates(["line_id"])
        .select(
            "line_id", "order_id", "customer_id",
            F.to_date("order_ts").alias("order_date"),
            "order_ts",
            normalise_channel("channel").alias("channel"),
            "store_id", "product_id",
            strip_outer_space("item_name").alias("item"),
            blank_to_null("size").alias("size"),
            "category_id", "quantity", "amount", "is_main",
        )
    )


def conform_report(raw: DataFrame) -> DataFrame:
    """Rows dropped per reason by conform_orders, as one row of counts."""
    distinct_lines = raw.dropDuplicates(["line_id"])
    totals = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    reasons = distinct_lines.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("product_id").isNull()).alias("no_product"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()).alias("kept"),
    )
    return attach_scalars(totals, reasons).select(
        "raw_rows", (F.col("raw_rows") - F.col("distinct_lines")).alias("replayed_copies"),
        "no_customer", "no_product", "kept")


def main_lines(conformed: DataFrame) -> DataFrame:
    """Lines flagged as products (is_main = 1; NULL is not 1)."""
    return conformed.filter(F.col("is_main") == 1)


def non_product_pattern(tokens: Sequence[str]) -> str:
    """Regex: a token preceded only by letters, digits, underscore, space and . , - ( )."""
    alternatives = "|".join(re.escape(t) for t in tokens)
    return r"^[\p{L}\p{Nd}_ .,()\-]*(?:" + alternatives + ")"


def filter_main_items(df: DataFrame, exact: Sequence[str] = DEFAULT_EXACT_NON_PRODUCTS,
                      tokens: Sequence[str] = DEFAULT_NON_PRODUCT_TOKENS,
                      item_col: str = "item") -> DataFrame:
    """Drop lines whose item is a listed non-product name or carries a non-product token."""
    item = F.col(item_col)
    dropped = item.isin(list(exact))
    if tokens:
        dropped = dropped | item.rlike(non_product_pattern(tokens))
    return df.filter(~F.coalesce(dropped, F.lit(False)))


def sizeless_pattern(tokens: Sequence[str]) -> str:
    return "(?:" + "|".join(re.escape(t) for t in tokens) + ")"


def impute_size(df: DataFrame, sizeless_tokens: Sequence[str] = DEFAULT_SIZELESS_TOKENS) -> DataFrame:
    """Fill a missing size with the greatest size seen for the same (item, product_id).

    Size-less foods (names holding a size-less token) keep NULL.  The fill
    values are a pre-aggregated table of one row per (item, product_id), so
    the join never moves more than the catalog's worth of keys.
    """
    sizes = (df.filter(F.col("size").isNotNull())
             .groupBy("item", "product_id").agg(F.max("size").alias("_fill_size")))
    sizeless = F.col("item").rlike(sizeless_pattern(sizeless_tokens))
    needs = F.col("size").isNull() & ~F.coalesce(sizeless, F.lit(False))
    joined = df.join(sizes, ["item", "product_id"], "left")
    filled = F.when(needs, F.col("_fill_size")).otherwise(F.col("size"))
    return (joined
            .withColumn("imputed", F.when(needs & F.col("_fill_size").isNotNull(), 1).otherwise(0))
            .withColumn("size", filled)
            .drop("_fill_size"))


def item_folds(conformed: DataFrame) -> DataFrame:
    """Each distinct item with its accent-free form and its line count."""
    return (conformed.groupBy("item").agg(F.count(F.lit(1)).alias("lines"))
            .select("item", fold_accents("item").alias("item_folded"), "lines"))


def drop_invalid_lines(conformed: DataFrame) -> DataFrame:
    """Remove customers with any line lacking a category, then lines with negative amounts."""
    bad_customers = conformed.filter(F.col("category_id").isNull()).select("customer_id").distinct()
    return (conformed.join(bad_customers, "customer_id", "left_anti")
            .filter(F.col("amount") >= 0))


def abnormal_customers(lines: DataFrame, max_daily: int = 6, period: int = 1) -> DataFrame:
    """Per customer: the busiest day's distinct orders, purchase days and the abnormal flags.

    A customer is abnormal with at least ``max_daily`` distinct orders on one
    day, or with purchase days >= floor(span / period), span being the days
    between the earliest and latest order date of all input lines.
    """
    daily = (lines.groupBy("customer_id", "order_date")
             .agg(F.countDistinct("order_id").alias("orders")))
    per_customer = daily.groupBy("customer_id").agg(
        F.max("orders").cast("int").alias("max_daily_orders"),
        F.count(F.lit(1)).cast("int").alias("purchase_days"))
    span = lines.agg(F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"))
    limit = F.floor(F.col("_span") / F.lit(period))
    return (attach_scalars(per_customer, span)
            .withColumn("busy_day", (F.col("max_daily_orders") >= max_daily).cast("int"))
            .withColumn("every_day", (F.col("purchase_days") >= limit).cast("int"))
            .withColumn("abnormal", F.greatest("busy_day", "every_day"))
            .select("customer_id", "max_daily_orders", "purchase_days", "busy_day", "every_day",
                    "abnormal"))


def drop_abnormal_customers(lines: DataFrame, max_daily: int = 6, period: int = 1) -> DataFrame:
    """Input lines of customers that abnormal_customers does not flag."""
    flagged = abnormal_customers(lines, max_daily, period).filter("abnormal = 1").select("customer_id")
    return lines.join(flagged, "customer_id", "left_anti")


def customer_census(lines: DataFrame, max_daily: int = 6, period: int = 1) -> DataFrame:
    """Total, one-purchase, repeat and abnormal customer counts, as one row."""
    flags = abnormal_customers(lines, max_daily, period)
    return flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("purchase_days") == 1).alias("one_purchase"),
        F.count_if(F.col("purchase_days") >= 2).alias("repeat"),
        F.count_if(F.col("abnormal") == 1).alias("abnormal"))


def date_window(df: DataFrame, date_col: str, start=None, end=None, trailing_days: int | None = None) -> DataFrame:
    """Keep [start, end] dates, or dates within ``trailing_days`` of the latest date."""
    out = df
    if start is not None:
        out = out.filter(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.filter(F.col(date_col) <= F.lit(end).cast("date"))
    if trailing_days is not None:
        latest = out.agg(F.max(date_col).alias("_latest"))
        out = (attach_scalars(out, latest)
               .filter(F.col(date_col) >= F.date_sub("_latest", trailing_days)).drop("_latest"))
    return out


def balanced_groups(customers: DataFrame, limit: int = 10000) -> DataFrame:
    """Split cohorts of more than ``limit`` customers into near-equal numbered groups.

    Input: (customer_id, cohort) with one row per customer.  Positions come
    from a per-cohort running count computed over sorted ranges: Spark ranks
    customer ids within each cohort by a range partitioning, so no cohort is
    ever gathered into one task.
    """
    cohort = F.coalesce(F.col("cohort"), F.lit("none"))
    base = customers.select("customer_id", cohort.alias("cohort"))
    sizes = base.groupBy("cohort").agg(F.count(F.lit(1)).alias("_n"))
    ranked = row_positions(base, ["customer_id"], ["cohort"], "_pos")
    g = F.ceil(F.col("_n") / F.lit(limit))
    q = F.floor(F.col("_n") / g)
    rem = F.col("_n") - q * g
    # The first `rem` groups have q + 1 members, the rest q.
    pos = F.col("_pos")
    big_span = rem * (q + 1)
    idx = F.when(pos < big_span, F.floor(pos / (q + 1))).otherwise(rem + F.floor((pos - big_span) / q)) + 1
    return (ranked.join(F.broadcast(sizes), "cohort")
            .withColumn("group_name", F.when(F.col("_n") <= limit, F.col("cohort"))
                        .otherwise(F.concat(F.col("cohort"), F.lit("_"), idx.cast("long").cast("string"))))
            .select("customer_id", "cohort", "group_name"))


def high_water_mark(conformed: DataFrame, raw: DataFrame) -> DataFrame:
    """One row: latest conformed order date, latest load time over all raw rows, conformed line count."""
    a = conformed.agg(F.max("order_date").alias("mark_date"), F.count(F.lit(1)).alias("lines"))
    b = raw.agg(F.max("loaded_at").alias("loaded_through"))
    return attach_scalars(a, b).select("mark_date", "loaded_through", "lines")
