"""Jobs that compare customers at two dates or follow them over time."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from basketflow.functions.frames import materialise
from basketflow.operators import churn, customers, features, lifecycle
from basketflow.plans.common import DEFAULT_AS_OF, conformed, table
from basketflow.sources.sinks import publish_table, side_table


def _purchase_days(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    """Customer days up to ``as_of``, written once for the flags of several dates."""
    return features.purchase_days(conformed(spark, data_dir, as_of)).transform(materialise)


def churn_notification_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, previous=None, output_dir: str | None = None) -> DataFrame:
    """Customers whose churn stage got worse since ``previous`` (default a week before), with a phone number and e-mail.

    With ``output_dir`` the list is published under its date; a rerun replaces it.
    """
    previous = previous or dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=7)
    days = _purchase_days(spark, data_dir, as_of)
    worse = lifecycle.worsened_customers(churn.churn_flags(days, as_of), churn.churn_flags(days, previous))
    found = worse.join(lifecycle.latest_contacts(table(spark, data_dir, "identity_links")), "customer_id", "left")
    if output_dir:
        path = os.path.join(output_dir, "churn_notifications", f"as_of={as_of}")
        publish_table(found, path)
        return spark.read.parquet(path)
    return found


def churn_lookup_drift(spark: SparkSession, data_dir: str, frozen_at="2024-07-01", as_of=DEFAULT_AS_OF) -> DataFrame:
    """The return-time lookup at two dates, and the customers that the older one would flag differently."""
    days = _purchase_days(spark, data_dir, max(str(frozen_at), str(as_of)))
    frozen, now = (churn.return_time_lookup(features.purchase_gaps(features.until(days, date))).transform(materialise) for date in (frozen_at, as_of))
    return lifecycle.lookup_drift(frozen, now, churn.churn_flags(days, as_of, frozen), churn.churn_flags(days, as_of, now))


def churn_flag_followup(spark: SparkSession, data_dir: str, as_of="2024-07-01", days: int = 180) -> DataFrame:
    """How many customers of each churn stage came back within ``days``."""
    flags = churn.churn_flags(conformed(spark, data_dir, as_of), as_of)
    return lifecycle.flag_followup(flags, conformed(spark, data_dir), as_of, days)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and revenue in each month after the first purchase, by month of first purchase."""
    return lifecycle.cohort_retention(conformed(spark, data_dir))


def rfm_segment_migration(spark: SparkSession, data_dir: str, before="2024-10-01", after=DEFAULT_AS_OF) -> DataFrame:
    """Customers that moved between marketing segments from one date to another, and what they spent in between."""
    def segments(date) -> DataFrame:
        rfm = features.rfm(conformed(spark, data_dir, date), date).transform(materialise)
        return customers.rfm_segments(rfm).select("customer_id", "segment").join(rfm.select("customer_id", "m"), "customer_id")

    return lifecycle.segment_migration(segments(before), segments(after))


def person_orders_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Purchases per person instead of per account; every line is saved with its person as table ``person_lines``."""
    groups = customers.identity_groups(table(spark, data_dir, "members"), table(spark, data_dir, "identity_links"))
    lines = side_table(lifecycle.with_person(conformed(spark, data_dir), groups), "person_lines", output_dir)
    return lifecycle.person_orders(lines)
