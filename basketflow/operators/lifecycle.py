"""How customers move over time: churn stages, first-purchase cohorts and marketing segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.customers import normalise_contact

STAGES = ["none", "alert", "critical", "churn"]


def churn_stage() -> Column:
    """The worst flag of a churn flags row that is set."""
    return F.when(F.col("churn") == 1, "churn").when(F.col("critical") == 1, "critical").when(F.col("alert") == 1, "alert").otherwise("none")


def worsened_customers(flags: DataFrame, earlier: DataFrame) -> DataFrame:
    """Customers whose churn stage in ``flags`` is worse than in ``earlier``; those missing there had none."""
    severity = F.array(*map(F.lit, STAGES))
    before = earlier.select("customer_id", churn_stage().alias("previous_stage"))
    return (flags.select("customer_id", churn_stage().alias("stage"), "recency").join(before, "customer_id", "left")
            .withColumn("previous_stage", F.coalesce("previous_stage", F.lit("none")))
            .filter(F.array_position(severity, F.col("stage")) > F.array_position(severity, F.col("previous_stage")))
            .select("customer_id", "previous_stage", "stage", "recency"))


def latest_contacts(links: DataFrame) -> DataFrame:
    """Each member's phone number and e-mail seen last, normalised; empty values don't count."""
    clean = (links.filter(F.col("kind").isin("phone", "email"))
             .select("member_id", "kind", "seen_at", "link_id", normalise_contact(F.col("kind"), F.col("value")).alias("_value"))
             .filter(F.col("_value") != ""))
    seen = F.struct("seen_at", "link_id")
    return clean.groupBy(F.col("member_id").alias("customer_id")).agg(*[
        F.max_by(F.when(F.col("kind") == kind, F.col("_value")), F.when(F.col("kind") == kind, seen)).alias(kind) for kind in ("phone", "email")])


def lookup_drift(frozen: DataFrame, now: DataFrame, flags_frozen: DataFrame, flags_now: DataFrame) -> DataFrame:
    """Return-time lookups side by side, with the customers of each purchase-day count whose flags depend on which one is used."""
    names = ["alert", "critical", "churn"]
    other = flags_frozen.select("customer_id", F.struct(*names).alias("_frozen"))
    moved = (flags_now.join(other, "customer_id").groupBy(F.col("purchase_days").alias("n"))
             .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.struct(*names) != F.col("_frozen")).alias("reflagged")))
    sides = (frozen.select("n", F.col("gaps").alias("gaps_frozen"), F.col("return_days").alias("days_frozen"))
             .join(now.select("n", F.col("gaps").alias("gaps_now"), F.col("return_days").alias("days_now")), "n", "full"))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps_frozen", "gaps_now", "customers", "reflagged")]
    return sides.join(moved, "n", "left").select(
        "n", *zero[:2], "days_frozen", "days_now", (F.col("days_now") - F.col("days_frozen")).alias("change_days"), *zero[2:])


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: the cohort's size, how many bought, their share and what they spent."""
    months = (lines.filter(F.col("quantity") > 0).groupBy("customer_id", F.trunc("order_date", "month").alias("_month"))
              .agg(F.sum("amount").alias("_amount")))
    # A customer has at most one row per month here.
    placed = months.withColumn("_first", F.min("_month").over(Window.partitionBy("customer_id")))
    cells = placed.groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active"), F.sum("_amount").alias("amount"))
    whole, cohort = Window.partitionBy(), Window.partitionBy("_first")  # over cells: at most months x months
    sizes = (cells.withColumns({"_last": F.max("_month").over(whole), "customers": F.max(F.when(F.col("_month") == F.col("_first"), F.col("active"))).over(cohort)})
             .select("_first", "_last", "customers").distinct())
    spine = sizes.select("_first", "customers", F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("_month"))
    return (spine.join(cells, ["_first", "_month"], "left")
            .select(F.date_format("_first", "yyyy-MM").alias("first_month"), F.months_between("_month", "_first").cast("int").alias("months_since"),
                    "customers", F.coalesce("active", F.lit(0)).alias("active"), (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("share"),
                    F.coalesce("amount", F.lit(0)).alias("amount")))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers and money between each pair of segments; both tables have customer_id, segment and m (money so far)."""
    earlier = before.select("customer_id", F.col("segment").alias("segment_before"), F.col("m").alias("_m"))
    pairs = (after.join(earlier, "customer_id", "left")
             .groupBy(F.coalesce("segment_before", F.lit("none")).alias("segment_before"), F.col("segment").alias("segment_after"))
             .agg(F.count(F.lit(1)).alias("customers"), (F.sum("m") - F.coalesce(F.sum("_m"), F.lit(0))).cast("long").alias("amount")))
    total = F.sum("customers").over(Window.partitionBy("segment_before"))
    return pairs.select("segment_before", "segment_after", "customers", (F.col("customers") / total).alias("share"), "amount")


def flag_followup(flags: DataFrame, lines: DataFrame, as_of, days: int) -> DataFrame:
    """Per churn stage at ``as_of``: how many customers bought within ``days`` after it, and how long that took on average."""
    cut = F.lit(str(as_of)).cast("date")
    back = (lines.filter((F.col("quantity") > 0) & (F.col("order_date") > cut) & (F.col("order_date") <= F.date_add(cut, days)))
            .groupBy("customer_id").agg(F.datediff(F.min("order_date"), cut).alias("_wait")))
    found = (flags.select("customer_id", churn_stage().alias("stage")).join(back, "customer_id", "left").groupBy("stage")
             .agg(F.count(F.lit(1)).alias("_customers"), F.count("_wait").alias("_returned"), F.avg("_wait").alias("mean_wait")))
    stages = flags.sparkSession.createDataFrame([(s,) for s in STAGES], "stage string")
    customers, returned = (F.coalesce(c, F.lit(0)) for c in ("_customers", "_returned"))
    return stages.join(found, "stage", "left").select(
        "stage", customers.alias("customers"), returned.alias("returned"), F.when(customers > 0, returned / customers).alias("return_rate"), "mean_wait")


def with_person(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines with the ``person_id`` of their account's identity group; accounts outside any group are persons of their own."""
    person = groups.select(F.col("member_id").alias("customer_id"), "group_id")
    return (lines.join(person, "customer_id", "left").withColumn("person_id", F.coalesce("group_id", "customer_id")).drop("group_id"))


def person_orders(lines: DataFrame) -> DataFrame:
    """Accounts, orders, purchase days and money of each person."""
    return lines.groupBy("person_id").agg(
        F.countDistinct("customer_id").alias("accounts"), F.countDistinct("order_id").alias("orders"),
        F.countDistinct("order_date").cast("int").alias("purchase_days"), F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"), F.sum("amount").alias("amount"))
