"""Churn stages over time, segment moves and persons with several accounts, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators import lifecycle
from basketflow.plans import lifecycle as jobs

FLAGS = "customer_id long, purchase_days int, recency int, alert int, critical int, churn int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_worse_stages_are_reported(spark):
    now = spark.createDataFrame([(1, 2, 9, 1, 1, 1), (2, 2, 8, 1, 0, 0), (3, 2, 7, 1, 0, 0), (4, 2, 6, 0, 0, 0), (5, 1, 5, 1, 1, 0)], FLAGS)
    before = spark.createDataFrame([(1, 2, 2, 1, 1, 0), (2, 2, 1, 1, 0, 0), (3, 2, 0, 1, 1, 0), (4, 2, 0, 1, 0, 0)], FLAGS)
    assert rows(lifecycle.worsened_customers(now, before)) == [(1, "critical", "churn", 9), (5, "none", "critical", 5)]
    assert lifecycle.worsened_customers(now, now).count() == 0


def test_latest_contact_that_is_not_empty(spark):
    links = [(1, 7, "phone", "+84 90-1", dt.datetime(2024, 1, 1)), (2, 7, "phone", "0902", dt.datetime(2024, 1, 2)),
             (3, 7, "phone", "84903", dt.datetime(2024, 1, 2)), (4, 7, "phone", "n/a", dt.datetime(2024, 1, 3)),
             (5, 8, "email", " A@B.c", dt.datetime(2024, 1, 1)), (6, 8, "device", "x", dt.datetime(2024, 1, 1)), (7, 9, "cookie", "y", dt.datetime(2024, 1, 1))]
    table = spark.createDataFrame(links, "link_id long, member_id long, kind string, value string, seen_at timestamp")
    assert rows(lifecycle.latest_contacts(table)) == [(7, "0903", None), (8, None, "a@b.c")]


def test_notifications_of_a_date_are_replaced(spark, small_dir, tmp_path):
    first = rows(jobs.churn_notification_job(spark, small_dir, output_dir=str(tmp_path)))
    assert first and {r[0] for r in first} and rows(jobs.churn_notification_job(spark, small_dir, output_dir=str(tmp_path))) == first
    assert jobs.churn_notification_job(spark, small_dir, previous="2025-01-01", output_dir=str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "churn_notifications")).count() == 0


def test_lookups_of_one_date_do_not_drift(spark, small_dir):
    same = jobs.churn_lookup_drift(spark, small_dir, "2025-01-01")
    assert same.count() > 0 and same.filter("change_days != 0 or reflagged != 0 or gaps_now != gaps_frozen").count() == 0
    moved = jobs.churn_lookup_drift(spark, small_dir)
    assert moved.filter("gaps_now < gaps_frozen or reflagged > customers").count() == 0
    assert moved.filter("days_frozen is null and days_now is not null").count() > 0


def test_follow_up_counts_purchases_only(spark):
    flags = spark.createDataFrame([(1, 2, 9, 1, 1, 1), (2, 2, 9, 1, 1, 1), (3, 2, 9, 1, 1, 1), (4, 1, 1, 0, 0, 0)], FLAGS)
    day = dt.date(2024, 7, 1)
    lines = [(1, day, 1.0), (1, day + dt.timedelta(10), 1.0), (1, day + dt.timedelta(4), 2.0), (2, day + dt.timedelta(3), -1.0),
             (3, day + dt.timedelta(11), 1.0), (4, day + dt.timedelta(1), 0.0)]
    found = lifecycle.flag_followup(flags, spark.createDataFrame(lines, "customer_id long, order_date date, quantity double"), day, 10)
    assert rows(found) == rows(spark.createDataFrame([("none", 1, 0, 0.0, None), ("alert", 0, 0, None, None), ("critical", 0, 0, None, None),
                                                      ("churn", 3, 1, 1 / 3, 4.0)], "a string, b int, c int, d double, e double"))


def test_segment_moves_add_up(spark, small_dir):
    schema = "customer_id long, segment string, m long"
    before = spark.createDataFrame([(1, "loyal", 10), (2, "loyal", 20)], schema)
    after = spark.createDataFrame([(1, "loyal", 15), (2, "lost", 18), (3, "new", 5)], schema)
    assert rows(lifecycle.segment_migration(before, after)) == [("loyal", "lost", 1, 0.5, -2), ("loyal", "loyal", 1, 0.5, 5), ("none", "new", 1, 1.0, 5)]
    same = jobs.rfm_segment_migration(spark, small_dir, "2025-01-01")
    assert same.filter("segment_before != segment_after or amount != 0 or share != 1").count() == 0 < same.count()


def test_accounts_of_one_person_are_counted_together(spark, small_dir, tmp_path):
    day = dt.date(2024, 1, 1)
    lines = spark.createDataFrame([(1, 10, day, 5), (2, 11, day, 7), (2, 12, day + dt.timedelta(1), -2), (9, 13, day, 1)],
                                  "customer_id long, order_id long, order_date date, amount long")
    groups = spark.createDataFrame([(1, 1, 2), (2, 1, 2), (3, 3, 1)], "member_id long, group_id long, group_size long")
    found = lifecycle.person_orders(lifecycle.with_person(lines, groups))
    assert rows(found) == [(1, 2, 3, 2, day, day + dt.timedelta(1), 10), (9, 1, 1, 1, day, day, 1)]
    people = jobs.person_orders_job(spark, small_dir, str(tmp_path))
    saved = spark.read.parquet(str(tmp_path / "person_lines"))
    assert people.agg(F.sum("accounts"), F.sum("amount")).first()[:] == saved.agg(F.countDistinct("customer_id"), F.sum("amount")).first()[:]
