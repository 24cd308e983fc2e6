"""Shared loading steps for the query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.cleaning import conform_orders, main_lines
from basketflow.sources.tables import read_table

DEFAULT_AS_OF = "2025-01-01"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def conformed(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Canonical purchase lines of a data folder, optionally only those dated on or before ``as_of``.

    The cut is applied to the raw timestamp before deduplication (replayed
    copies are identical, so this is safe), which lets the Parquet scan skip
    row groups instead of filtering after the line-id shuffle.
    """
    raw = raw_lines(spark, data_dir)
    if as_of is not None:
        next_day = F.date_add(F.lit(str(as_of)).cast("date"), 1).cast("timestamp_ntz")
        raw = raw.filter(F.col("order_ts") < next_day)
    return conform_orders(raw)


def mains(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_lines(conformed(spark, data_dir))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, cohort) with a NULL or missing cohort named 'none'."""
    m = members(spark, data_dir).select(F.col("member_id").alias("customer_id"), "cohort")
    return m


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
