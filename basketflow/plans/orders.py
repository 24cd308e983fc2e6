"""Order-cleaning and customer-feature queries over the order_lines table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.frames import materialise
from basketflow.functions.hashing import keyed_fraction
from basketflow.operators import cleaning, features
from basketflow.plans.common import DEFAULT_AS_OF, conformed, customer_cohorts, mains, raw_lines
from basketflow.sources.sinks import side_table


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical purchase lines: one row per line id, typed and dated by day."""
    return conformed(spark, data_dir).select(*cleaning.CONFORMED_COLUMNS)


def conform_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped per reason while conforming the raw lines: replayed copies, no customer, no product."""
    return cleaning.conform_report(raw_lines(spark, data_dir))


def filter_main_items(spark: SparkSession, data_dir: str, exact=cleaning.DEFAULT_EXACT_NON_PRODUCTS,
                      tokens=cleaning.DEFAULT_NON_PRODUCT_TOKENS) -> DataFrame:
    """Lines left after dropping bags, cups, toppings, vouchers and fees."""
    return (cleaning.filter_main_items(conformed(spark, data_dir), exact, tokens)
            .select("line_id", "customer_id", "item", "quantity"))


def impute_size(spark: SparkSession, data_dir: str, sizeless_tokens=cleaning.DEFAULT_SIZELESS_TOKENS) -> DataFrame:
    """Every line with its size, missing drink sizes filled from the same item and product."""
    return (cleaning.impute_size(conformed(spark, data_dir), sizeless_tokens)
            .select("line_id", "item", "product_id", "size", "imputed"))


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct item name with its accent-free form and line count."""
    return cleaning.item_folds(conformed(spark, data_dir))


def drop_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of customers whose every line has a category, without negative amounts."""
    return (cleaning.drop_invalid_lines(conformed(spark, data_dir))
            .select("line_id", "customer_id", "category_id", "amount"))


def valid_lines(spark: SparkSession, data_dir: str, until=None) -> DataFrame:
    return cleaning.drop_invalid_lines(conformed(spark, data_dir, until))


def drop_abnormal_customers(spark: SparkSession, data_dir: str, max_daily: int = 6, period: int = 1) -> DataFrame:
    """Per customer: busiest day's orders, purchase days and the abnormal flags."""
    return cleaning.abnormal_customers(valid_lines(spark, data_dir), max_daily, period)


def cleaned_lines(spark: SparkSession, data_dir: str, max_daily: int = 6, period: int = 1, until=None) -> DataFrame:
    """Valid lines of customers that are not abnormal: the forecast models' input, optionally without lines after ``until``."""
    return cleaning.drop_abnormal_customers(valid_lines(spark, data_dir, until), max_daily, period)


def customer_census(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total, one-purchase, repeat and abnormal customer counts."""
    return cleaning.customer_census(features.until(valid_lines(spark, data_dir), as_of))


def balanced_groups(spark: SparkSession, data_dir: str, limit: int = 10000) -> DataFrame:
    """Member cohorts split into near-equal numbered groups of at most ``limit`` customers."""
    buyers = conformed(spark, data_dir).select("customer_id").distinct()
    with_cohort = buyers.join(customer_cohorts(spark, data_dir), "customer_id", "left")
    return cleaning.balanced_groups(with_cohort, limit)


def high_water_mark(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How far purchase data has been processed: latest order date and load time, line count.

    The mark is saved as table ``high_water_mark``; call it once a run's results are written.
    """
    raw = raw_lines(spark, data_dir)
    return side_table(cleaning.high_water_mark(cleaning.conform_orders(raw), raw), "high_water_mark", output_dir)


def customer_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed quantity per customer and item over main lines."""
    return features.customer_item_matrix(mains(spark, data_dir))


def item_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positive item total's share of the customer's total."""
    return features.item_shares(features.customer_item_matrix(mains(spark, data_dir)))


def density_scale(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Density-scaled customer-item values and each item's absent-cell value.

    The statistics per item are saved as table ``density_stats``, to scale later customers alike.
    """
    matrix = features.customer_item_matrix(mains(spark, data_dir)).transform(materialise)
    return features.density_scale(matrix, side_table(features.density_stats(matrix), "density_stats", output_dir))


def density_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reusable per-item side table of density_scale."""
    return features.density_stats(features.customer_item_matrix(mains(spark, data_dir)))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category quantity of each customer, min-max scaled over all customers."""
    return features.minmax_scale(conformed(spark, data_dir))


def rfm(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and money per customer at ``as_of``."""
    return features.rfm(conformed(spark, data_dir, as_of), as_of)


def standard_scale(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Z-scored recency, frequency and money."""
    return features.standard_scale(features.rfm(conformed(spark, data_dir, as_of), as_of))


def purchase_gaps(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer purchase day with the gap since the previous one."""
    return features.purchase_gaps(features.until(conformed(spark, data_dir, as_of), as_of))


def gap_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whole-day mean and deviation of each customer's purchase gaps."""
    return features.gap_stats(purchase_gaps(spark, data_dir, as_of))


def weekly_series(spark: SparkSession, data_dir: str, anchor=None, length: int = 52) -> DataFrame:
    """Each customer's weekly quantity series back from the anchor (default latest date)."""
    return features.weekly_series(conformed(spark, data_dir), anchor, length)


def correlation_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pearson correlations among r, f, m, gap_mean and gap_sd."""
    lines = conformed(spark, data_dir, as_of)
    both = features.rfm(lines, as_of).join(
        features.gap_stats(features.purchase_gaps(features.until(lines, as_of))), "customer_id")
    return features.correlation_matrix(both, ["r", "f", "m", "gap_mean", "gap_sd"])


def customer_holdout(spark: SparkSession, data_dir: str, fraction: float = 0.10, seed: int = 0) -> DataFrame:
    """Repeatable hold-out flag per customer from an MD5 of id and seed."""
    customers = conformed(spark, data_dir).select("customer_id").distinct()
    return customers.select("customer_id",
                            (keyed_fraction("customer_id", seed) < fraction).cast("int").alias("holdout"))


def store_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, customers and lines per store, day and channel (a NULL store is its own group).

    Stores are skewed; the distinct counts are planned by Spark as a two-step
    aggregate over (store, day, channel, id), which spreads a busy store's
    rows before they are counted.
    """
    lines = conformed(spark, data_dir)
    return lines.groupBy("store_id", "order_date", "channel").agg(
        F.sum("amount").alias("revenue"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"))


CHANNEL_CODES = {"in_store": 1, "pickup": 2, "delivery_app": 3, "delivery_partner": 4}


def encode_category(spark: SparkSession, data_dir: str, codes: Mapping[str, str | int] = CHANNEL_CODES) -> DataFrame:
    """Each sales channel with its code for the forecast models (itself if it has none) and its number of lines."""
    return (conformed(spark, data_dir).groupBy("channel").agg(F.count(F.lit(1)).alias("lines"))
            .select("channel", features.encode_category(F.col("channel"), codes).alias("code"), "lines"))
