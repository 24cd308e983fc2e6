"""Next-purchase forecasting: cohorts, labels, training samples and activity streaks.

Split dates are a handful of scalars derived from the data's first and
last dates, so they are inlined as literals.  Every per-customer step then
works on the customer-day table, whose size per customer is bounded by the
number of calendar days, and the split a customer qualifies at is found in
closed form from its purchase days instead of rescanning per split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars, materialise, top_n


def _day_columns(valid: Column) -> list[Column]:
    """Amount, and the store and channel of the earliest line, over the valid lines of a group."""
    line = F.struct("order_ts", "line_id", "store_id", "channel")
    return [F.sum(F.when(valid, F.col("amount"))).alias("amount"), F.min(F.when(valid, line)).alias("_first")]


def customer_days(lines: DataFrame) -> DataFrame:
    """One row per (customer_id, order_date): the day's amount, and the store and channel of its earliest line."""
    return (lines.groupBy("customer_id", "order_date").agg(*_day_columns(F.lit(True)))
            .select("customer_id", "order_date", "amount", "_first.store_id", "_first.channel"))


def valid_customer_days(conformed: DataFrame, max_daily: int = 6, period: int = 1) -> DataFrame:
    """``customer_days`` of the customers that the forecast models use, in one pass over all lines.

    Leaves out customers with a line that has no category, lines with negative
    amounts, and customers who order ``max_daily`` times on a day or buy on every
    ``period``-th day of the data's span. Lines are summed by order and by day
    before anything is grouped by customer, so no account is too large for a task.
    """
    valid = F.col("amount") >= 0
    by_order = conformed.groupBy("customer_id", "order_date", "order_id").agg(
        F.bool_or(F.col("category_id").isNull()).alias("_unclear"), *_day_columns(valid))
    by_day = by_order.groupBy("customer_id", "order_date").agg(
        F.bool_or("_unclear").alias("_unclear"), F.sum("amount").alias("amount"), F.min("_first").alias("_first"),
        F.count("_first").alias("_orders"))
    whole = Window.partitionBy("customer_id")
    days = (by_day.withColumns({"_unclear": F.bool_or("_unclear").over(whole), "_busiest": F.max("_orders").over(whole),
                                "_days": F.count_if(F.col("_orders") > 0).over(whole)})
            .filter(~F.col("_unclear") & (F.col("_orders") > 0)).transform(materialise))
    span = days.agg(F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"))
    usual = (F.col("_busiest") < max_daily) & (F.col("_days") < F.floor(F.col("_span") / F.lit(period)))
    return (attach_scalars(days, span).filter(usual)
            .select("customer_id", "order_date", "amount", "_first.store_id", "_first.channel"))


def date_bounds(days: DataFrame) -> tuple[dt.date, dt.date]:
    row = days.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).first()
    return row["a"], row["b"]


def repeat_cohort(days: DataFrame, split) -> DataFrame:
    """Customers with >= 2 purchase days on or before ``split``; training when they bought after it."""
    cut = F.lit(split).cast("date")
    per = days.groupBy("customer_id").agg(
        F.count_if(F.col("order_date") <= cut).cast("int").alias("days_before"),
        F.count_if(F.col("order_date") > cut).cast("int").alias("days_after"))
    return (per.filter(F.col("days_before") >= 2)
            .withColumn("training", (F.col("days_after") >= 1).cast("int")))


def bucket_class(d: F.Column, horizon: int, bucket: int) -> F.Column:
    return F.least(F.ceil(d / F.lit(bucket)), F.lit(-(-horizon // bucket))).cast("int")


def next_purchase_label(days: DataFrame, split, horizon: int = 150, bucket: int = 30) -> DataFrame:
    """Days from the last purchase on or before ``split`` to the first after it, and its class."""
    cut = F.lit(split).cast("date")
    per = days.groupBy("customer_id").agg(
        F.max(F.when(F.col("order_date") <= cut, F.col("order_date"))).alias("last_before"),
        F.min(F.when(F.col("order_date") > cut, F.col("order_date"))).alias("first_after"),
        F.count_if(F.col("order_date") <= cut).alias("_before"))
    lab = per.filter((F.col("_before") >= 2) & F.col("first_after").isNotNull())
    d = F.datediff("first_after", "last_before")
    return lab.select("customer_id", "last_before", "first_after", d.cast("int").alias("d"),
                      F.datediff(cut, "last_before").cast("int").alias("r"),
                      bucket_class(d, horizon, bucket).alias("class"))


def repeat_features(days: DataFrame, as_of) -> DataFrame:
    """Features at ``as_of`` of customers with at least two purchase days: r, f, m, gap_mean and gap_sd.

    ``days`` has one row per customer and purchase day, so one aggregate after the gap window gives them all.
    """
    cut = F.lit(as_of).cast("date")
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(by_day))
    return (days.filter(F.col("order_date") <= cut).withColumn("_gap", gap).groupBy("customer_id")
            .agg(F.datediff(cut, F.max("order_date")).cast("int").alias("r"), F.count(F.lit(1)).cast("int").alias("f"),
                 F.sum("amount").alias("m"), F.bround(F.avg("_gap"), 0).cast("int").alias("gap_mean"),
                 F.bround(F.coalesce(F.stddev_samp("_gap"), F.lit(0.0)), 0).cast("int").alias("gap_sd"))
            .filter(F.col("f") >= 2))


def backward_splits(first: dt.date, last: dt.date, back: int = 60, step: int = 50, margin: int = 60) -> list[dt.date]:
    out = []
    s = last - dt.timedelta(days=back)
    while s > first + dt.timedelta(days=margin):
        out.append(s)
        s -= dt.timedelta(days=step)
    return out


def backward_samples(days: DataFrame, back: int = 60, step: int = 50, horizon: int = 150,
                     bucket: int = 30) -> DataFrame:
    """One sample per repeat customer at the latest backward split where they qualify.

    A customer qualifies at s when its second purchase day is <= s and its
    last purchase day is > s, so the latest qualifying split is picked from
    the split list by those two dates alone.
    """
    first, last = date_bounds(days)
    splits = backward_splits(first, last, back, step)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gapped = days.withColumn("gap_days", F.datediff("order_date", F.lag("order_date").over(w))) \
        .withColumn("_n", F.row_number().over(w))
    bounds = gapped.groupBy("customer_id").agg(
        F.min(F.when(F.col("_n") == 2, F.col("order_date"))).alias("_second"),
        F.max("order_date").alias("_last"))
    if not splits:
        return days.sparkSession.createDataFrame(
            [], "customer_id long, split_date date, r int, f int, m long, gap_mean int, gap_sd int, d int, class int")
    split_arr = F.array(*[F.lit(s) for s in splits])
    chosen = bounds.withColumn("split_date", F.array_max(F.filter(
        split_arr, lambda s: (s >= F.col("_second")) & (s < F.col("_last"))))).filter(F.col("split_date").isNotNull())
    j = gapped.join(chosen.select("customer_id", "split_date"), "customer_id")
    before = F.col("order_date") <= F.col("split_date")
    per = j.groupBy("customer_id", "split_date").agg(
        F.max(F.when(before, F.col("order_date"))).alias("_lb"),
        F.min(F.when(~before, F.col("order_date"))).alias("_fa"),
        F.count_if(before).cast("int").alias("f"), F.sum(F.when(before, F.col("amount"))).alias("m"),
        F.avg(F.when(before, F.col("gap_days"))).alias("_gm"),
        F.stddev_samp(F.when(before, F.col("gap_days"))).alias("_gs"))
    d = F.datediff("_fa", "_lb")
    return per.select("customer_id", "split_date", F.datediff("split_date", "_lb").cast("int").alias("r"), "f", "m",
                      F.bround("_gm", 0).cast("int").alias("gap_mean"),
                      F.bround(F.coalesce("_gs", F.lit(0.0)), 0).cast("int").alias("gap_sd"),
                      d.cast("int").alias("d"), bucket_class(d, horizon, bucket).alias("class"))


def first_purchase_samples(days: DataFrame, offset: int = 20, step: int = 14, horizon: int = 150,
                           bucket: int = 30) -> DataFrame:
    """Samples at the earliest forward split with one purchase day on or before it and one after.

    The split is first_date + offset + step x j for the smallest j whose
    split falls on or after the first purchase day; it qualifies when it is
    before the second purchase day and not after the last data date.
    """
    first, last = date_bounds(days)
    start = first + dt.timedelta(days=offset)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    ranked = days.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= 2)
    per = ranked.groupBy("customer_id").agg(
        F.min(F.when(F.col("_n") == 1, F.struct("order_date", "amount", "store_id", "channel"))).alias("_f"),
        F.min(F.when(F.col("_n") == 2, F.col("order_date"))).alias("_second"))
    first_day = F.col("_f.order_date")
    j = F.greatest(F.ceil(F.datediff(first_day, F.lit(start)) / F.lit(step)), F.lit(0))
    split = F.date_add(F.lit(start), (j * step).cast("int"))
    out = (per.filter(F.col("_second").isNotNull())
           .withColumn("split_date", split)
           .filter((F.col("split_date") < F.col("_second")) & (F.col("split_date") <= F.lit(last))))
    d = F.datediff("_second", first_day)
    return out.select("customer_id", "split_date", F.datediff("split_date", first_day).cast("int").alias("r"),
                      d.cast("int").alias("d"), bucket_class(d, horizon, bucket).alias("class"),
                      F.col("_f.amount").alias("first_amount"), F.col("_f.store_id").alias("store_id"),
                      F.col("_f.channel").alias("channel"))


def single_purchase_features(days: DataFrame, as_of) -> DataFrame:
    """m, r, store and channel for customers with exactly one purchase day on or before ``as_of``."""
    cut = F.lit(as_of).cast("date")
    per = days.filter(F.col("order_date") <= cut).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min(F.struct("order_date", "amount", "store_id", "channel")).alias("_f"))
    return (per.filter(F.col("_n") == 1)
            .select("customer_id", F.col("_f.order_date").alias("purchase_date"),
                    F.datediff(cut, "_f.order_date").cast("int").alias("r"), F.col("_f.amount").alias("m"),
                    F.col("_f.store_id").alias("store_id"), F.col("_f.channel").alias("channel")))


def period_lengths(first: dt.date, last: dt.date) -> list[int]:
    weeks = ((last - first).days + 1) // 7
    return list(range(1, weeks // 4))


def activity_periods(days: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Distinct (customer, g, period) with a purchase; period 0 ends at the last data date."""
    first, last = date_bounds(days)
    lengths = period_lengths(first, last) if lengths is None else lengths
    if not lengths:
        return days.sparkSession.createDataFrame([], "customer_id long, g int, period int")
    # A customer's days in order: a day is the first of its period unless the day before it lies in
    # the same one. So periods are told apart one row at a time, and no task holds the many rows that
    # a customer's days make for all lengths. Later steps reuse the partitioning by customer.
    back = F.datediff(F.lit(last), "order_date")
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    seen = days.select("customer_id", back.alias("_back"), F.lag(back, 1, -1).over(by_day).alias("_before"))

    def period(since: str) -> Column:
        return F.floor(F.col(since) / (F.col("g") * 7)).cast("int")

    return (seen.withColumn("g", F.explode(F.array(*[F.lit(g) for g in lengths])))
            .filter(~period("_back").eqNullSafe(period("_before")))
            .select("customer_id", "g", period("_back").alias("period")))


def period_counts(days: DataFrame, lengths: list[int] | None = None) -> DataFrame:
    """Number of periods (oldest to 0) per period length g."""
    first, last = date_bounds(days)
    lengths = period_lengths(first, last) if lengths is None else lengths
    rows = [(g, (last - first).days // (7 * g) + 1) for g in lengths]
    return days.sparkSession.createDataFrame(rows, "g int, periods int")


def _runs(activity: DataFrame) -> DataFrame:
    """Per (customer, g): lengths of the islands of consecutive active periods, newest first.

    One grouped aggregate over each (customer, g)'s sorted period list (at
    most the number of periods long), so no window sort is needed and the
    customer partitioning of the activity rows is reused.
    """
    per = activity.groupBy("customer_id", "g").agg(F.array_sort(F.collect_list("period")).alias("_p"))
    init = F.struct(F.array().cast("array<int>").alias("lens"), F.lit(0).alias("cur"), F.lit(-2).alias("prev"))

    def step(acc, x):
        cont = x == acc["prev"] + 1
        return F.struct(F.when(cont | (acc["cur"] == 0), acc["lens"]).otherwise(F.array_append(acc["lens"], acc["cur"]))
                        .alias("lens"),
                        F.when(cont, acc["cur"] + 1).otherwise(F.lit(1)).alias("cur"), x.alias("prev"))

    lens = F.aggregate("_p", init, step, lambda acc: F.array_append(acc["lens"], acc["cur"]))
    return per.select("customer_id", "g", lens.alias("lengths"), (F.try_element_at("_p", F.lit(1)) == 0).alias("at_zero"))


def current_streak(activity: DataFrame) -> DataFrame:
    """Consecutive active periods from period 0 backwards, per (customer, g), when >= 1."""
    return (_runs(activity).filter("at_zero")
            .select("customer_id", "g", F.col("lengths")[0].cast("int").alias("streak")))


def streak_continuation(activity: DataFrame, counts: DataFrame) -> DataFrame:
    """Per g and k: closed runs of length >= k and > k, and p = runs_gt / runs_ge.

    Closed runs of positive length are activity islands not touching period
    0; every inactive period closes exactly one run, so zero-length runs are
    the inactive periods left over.
    """
    runs = _runs(activity)
    closed = F.when(F.col("at_zero"), F.slice("lengths", 2, F.size("lengths"))).otherwise(F.col("lengths"))
    per_cust = (runs.select("g", closed.alias("_closed"),
                            F.aggregate("lengths", F.lit(0), lambda a, x: a + x).alias("_active"))
                .join(F.broadcast(counts), "g")
                .withColumn("_zero", F.col("periods") - F.col("_active") - F.size("_closed")))
    # One row per (g, run length): closed islands plus the zero-length runs.
    lens = per_cust.select("g", F.explode("_closed").alias("L")).groupBy("g", "L").agg(F.count(F.lit(1)).alias("cnt"))
    zeros = per_cust.groupBy("g").agg(F.sum("_zero").alias("cnt")).withColumn("L", F.lit(0))
    allh = (lens.unionByName(zeros.select("g", "L", "cnt")).groupBy("g", "L").agg(F.sum("cnt").alias("cnt"))
            .filter(F.col("cnt") > 0))
    maxl = allh.groupBy("g").agg(F.max("L").alias("_max"))
    spine = maxl.select("g", F.explode(F.sequence(F.lit(0), F.col("_max"))).alias("k"))
    joined = spine.join(allh, "g")
    out = joined.groupBy("g", "k").agg(
        F.sum(F.when(F.col("L") >= F.col("k"), F.col("cnt")).otherwise(0)).cast("long").alias("runs_ge"),
        F.sum(F.when(F.col("L") > F.col("k"), F.col("cnt")).otherwise(0)).cast("long").alias("runs_gt"))
    return out.select(F.col("g").cast("int").alias("g"), F.col("k").cast("int").alias("k"), "runs_ge", "runs_gt",
                      (F.col("runs_gt") / F.col("runs_ge")).alias("p"))


def streak_forecast(streaks: DataFrame, continuation: DataFrame, tolerance: int = 14) -> DataFrame:
    """From streaks of >= 2 periods (g <= 2E/7 + 1), pick the g whose streak most likely continues."""
    max_g = (2 * tolerance) // 7 + 1
    cands = streaks.filter((F.col("g") <= max_g) & (F.col("streak") >= 2))
    probs = continuation.select("g", F.col("k").alias("streak"), "p")
    scored = cands.join(F.broadcast(probs), ["g", "streak"], "left").withColumn("p", F.coalesce("p", F.lit(0.0)))
    best = top_n(scored, ["customer_id"], [F.col("p").desc(), F.col("g")], 1, "_r")
    return best.select("customer_id", "g", "p", F.floor(F.col("g") * 7 / 2).cast("int").alias("forecast_day"),
                       F.lit(0).alias("from_day"), (F.col("g") * 7).cast("int").alias("to_day"),
                       F.lit(3).alias("cus_type"))


def decode_forecast(predicted: F.Column, r: F.Column, bucket: int = 30) -> F.Column:
    """Days from now to the forecast: (class - 1) x B - r + floor(B / 2)."""
    return ((predicted - 1) * bucket - r + bucket // 2).cast("int")


def tolerance_accuracy(scored: DataFrame, bucket: int = 30, tolerance: int = 14) -> DataFrame:
    """Share of forecasts within ``tolerance`` days of the true return, overall and per class."""
    f = decode_forecast(F.col("predicted"), F.col("r"), bucket)
    hit = (F.abs(f - (F.col("d") - F.col("r"))) <= tolerance).cast("int")
    rows = scored.withColumn("_hit", hit)
    per = rows.groupBy(F.col("predicted").cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum("_hit").cast("long").alias("hits"))
    overall = rows.agg(F.count(F.lit(1)).alias("samples"), F.sum("_hit").cast("long").alias("hits")) \
        .select(F.lit(None).cast("int").alias("predicted"), "samples", "hits")
    return per.unionByName(overall).withColumn("accuracy", F.col("hits") / F.col("samples"))

