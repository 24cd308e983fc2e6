"""Customer features shared by churn, recommendation and forecasting.

Per-customer windows always run on pre-aggregated customer-day or
customer-item rows, so a very large account (a walk-in account can hold a
tenth of all lines) contributes at most one row per day or item to a window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars


def until(lines: DataFrame, as_of, date_col: str = "order_date") -> DataFrame:
    return lines.filter(F.col(date_col) <= F.lit(as_of).cast("date"))


def purchase_days(lines: DataFrame) -> DataFrame:
    """One row per (customer_id, order_date) with its line count and amount."""
    return lines.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Purchase days with days since the previous one (NULL first) and the gap ordinal (0 first)."""
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return (purchase_days(lines)
            .withColumn("gap_days", F.datediff("order_date", F.lag("order_date").over(w)))
            .withColumn("gap_no", (F.row_number().over(w) - 1).cast("int"))
            .select("customer_id", "order_date", "gap_days", "gap_no", "lines", "amount"))


def gap_stats(gaps: DataFrame) -> DataFrame:
    """Gap count, mean and sample deviation (0 for one gap), rounded half to even."""
    return (gaps.filter(F.col("gap_days").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).cast("int").alias("gaps"),
                 F.bround(F.avg("gap_days"), 0).cast("int").alias("gap_mean"),
                 F.bround(F.coalesce(F.stddev_samp("gap_days"), F.lit(0.0)), 0).cast("int").alias("gap_sd")))


def rfm(lines: DataFrame, as_of) -> DataFrame:
    """Recency (days to as_of), frequency (distinct days) and money (summed amount) per customer."""
    cut = F.lit(as_of).cast("date")
    return (until(lines, as_of).groupBy("customer_id")
            .agg(F.datediff(cut, F.max("order_date")).cast("int").alias("r"),
                 F.countDistinct("order_date").cast("int").alias("f"),
                 F.sum("amount").alias("m")))


def weekly_series(lines: DataFrame, anchor=None, length: int = 52) -> DataFrame:
    """Quantity per 7-day block back from ``anchor`` as an oldest-first array of ``length``.

    The anchor defaults to the latest order date.  Blocks are aggregated
    first, so each customer's array is built from at most ``length`` rows.
    """
    if anchor is None:
        anchor_df = lines.agg(F.max("order_date").alias("_anchor"))
    else:
        anchor_df = lines.sparkSession.range(1).select(F.lit(anchor).cast("date").alias("_anchor"))
    blocks = (attach_scalars(lines, anchor_df)
              .filter(F.col("order_date") <= F.col("_anchor"))
              .withColumn("_block", F.floor(F.datediff("_anchor", "order_date") / 7).cast("int"))
              .filter(F.col("_block") < length)
              .groupBy("customer_id", "_block").agg(F.sum("quantity").alias("_q")))
    by_block = blocks.groupBy("customer_id").agg(F.map_from_entries(
        F.collect_list(F.struct("_block", "_q"))).alias("_m"))
    series = F.transform(F.sequence(F.lit(length - 1), F.lit(0), F.lit(-1)),
                         lambda b: F.coalesce(F.try_element_at(F.col("_m"), b), F.lit(0.0)))
    return by_block.select("customer_id", series.alias("series"))


def customer_item_matrix(main: DataFrame, item_col: str = "item") -> DataFrame:
    """Summed quantity per (customer, item); refunds net out, so totals may be 0 or negative."""
    return (main.groupBy("customer_id", F.col(item_col).alias("item"))
            .agg(F.sum("quantity").alias("quantity")))


def item_shares(matrix: DataFrame) -> DataFrame:
    """Share of each positive item total in the customer's positive total."""
    pos = matrix.filter(F.col("quantity") > 0)
    totals = pos.groupBy("customer_id").agg(F.sum("quantity").alias("_total"))
    return (pos.join(totals, "customer_id")
            .withColumn("share", F.col("quantity") / F.col("_total")).drop("_total"))


ALPHA = 2.25


def density_stats(matrix: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Per item: mu, sample sigma and rho over all customers, absent cells counted as 0.

    Sums run over occurring cells only; the implicit zeros are added back
    arithmetically from the customer count, so no dense matrix is built.
    """
    n_df = matrix.agg(F.countDistinct("customer_id").cast("double").alias("_c"))
    sums = matrix.groupBy("item").agg(
        F.sum("quantity").alias("_s1"), F.sum(F.col("quantity") ** 2).alias("_s2"),
        F.count(F.lit(1)).alias("_k"))
    stats = attach_scalars(sums, n_df)
    mu = F.col("_s1") / F.col("_c")
    # Sample variance with the zeros included: (sum x^2 - C mu^2) / (C - 1).
    var = F.when(F.col("_c") > 1, (F.col("_s2") - F.col("_c") * mu * mu) / (F.col("_c") - 1))
    stats = (stats.withColumn("mu", mu)
             .withColumn("sigma", F.sqrt(F.greatest(var, F.lit(0.0)))))
    # rho: customers with x in [mu - a sigma, mu + a sigma], zeros included.
    lo = F.col("mu") - alpha * F.col("sigma")
    hi = F.col("mu") + alpha * F.col("sigma")
    within = (matrix.join(stats.select("item", "mu", "sigma"), "item")
              .groupBy("item").agg(F.count_if((F.col("quantity") >= lo) & (F.col("quantity") <= hi))
                                   .alias("_inside")))
    zero_inside = (F.lit(0.0) >= lo) & (F.lit(0.0) <= hi)
    out = (stats.join(within, "item", "left")
           .withColumn("rho", (F.coalesce(F.col("_inside"), F.lit(0))
                               + F.when(zero_inside, F.col("_c") - F.col("_k")).otherwise(0)) / F.col("_c"))
           .select("item", "mu", "sigma", "rho", F.col("_c").alias("customers")))
    return out


def density_value(x, mu, sigma, rho, alpha: float = ALPHA):
    """(x - mu + a mu) / (2 a sigma) x rho, and 0 when sigma is 0."""
    return F.when(sigma == 0, F.lit(0.0)).otherwise(
        (x - mu + alpha * mu) / (2 * alpha * sigma) * rho)


def density_scale(matrix: DataFrame, stats: DataFrame | None = None, alpha: float = ALPHA) -> DataFrame:
    """Scaled customer-item values plus each item's value for an absent cell (zero_value).

    Items missing from ``stats`` (unseen when the stats were fitted) are dropped.
    """
    stats = density_stats(matrix, alpha) if stats is None else stats
    mu, sigma, rho = F.col("mu"), F.col("sigma"), F.col("rho")
    return (matrix.join(stats, "item")
            .select("customer_id", "item", F.col("quantity").alias("x"),
                    density_value(F.col("quantity"), mu, sigma, rho, alpha).alias("scaled"),
                    density_value(F.lit(0.0), mu, sigma, rho, alpha).alias("zero_value")))


def minmax_stats(values: DataFrame, key: str, value: str = "x", population: DataFrame | None = None) -> DataFrame:
    """Min and max of ``value`` per ``key`` with absent (customer, key) cells counted as 0."""
    customers = (population if population is not None else values.select("customer_id").distinct())
    n_df = customers.agg(F.count(F.lit(1)).alias("_c"))
    agg = values.groupBy(key).agg(F.min(value).alias("_min"), F.max(value).alias("_max"),
                                  F.count(F.lit(1)).alias("_k"))
    has_zero = F.col("_k") < F.col("_c")
    return (attach_scalars(agg, n_df)
            .select(key,
                    F.when(has_zero, F.least("_min", F.lit(0.0))).otherwise(F.col("_min")).alias("min"),
                    F.when(has_zero, F.greatest("_max", F.lit(0.0))).otherwise(F.col("_max")).alias("max")))


def minmax_scale(lines: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Quantity per (customer, category) scaled to [0, 1] over all customers; constant gives 0."""
    x = (lines.filter(F.col("category_id").isNotNull())
         .groupBy("customer_id", "category_id").agg(F.sum("quantity").alias("x")))
    stats = minmax_stats(x, "category_id") if stats is None else stats
    span = F.col("max") - F.col("min")
    return (x.join(stats, "category_id")
            .select("customer_id", "category_id", "x",
                    F.when(span == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("min")) / span).alias("scaled")))


def standard_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return df.agg(*aggs)


def standard_scale(df: DataFrame, cols: Sequence[str] = ("r", "f", "m"), stats: DataFrame | None = None,
                   key: str = "customer_id") -> DataFrame:
    """Z-scores with population deviation; 0 where the deviation is 0."""
    stats = standard_stats(df, cols) if stats is None else stats
    joined = attach_scalars(df, stats)
    outs = [F.col(key)]
    for c in cols:
        sd = F.col(f"{c}_sd")
        outs.append(F.when(sd == 0, F.lit(0.0))
                    .otherwise((F.col(c) - F.col(f"{c}_mean")) / sd).alias(f"{c}_z"))
    return joined.select(*outs)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair in one aggregate; NULL for a constant column."""
    cols = list(cols)
    pairs = [(a, b) for a in cols for b in cols]
    aggs = [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"{a}__{b}") for a, b in pairs]
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{a}__{b}").alias("corr"))
        for a, b in pairs]))
    out = row.select(stack.alias("_p")).select("_p.*")
    # Spark returns NaN for a zero-variance column; report NULL instead.
    return out.withColumn("corr", F.when(F.isnan("corr"), F.lit(None)).otherwise(F.col("corr")))


def month_keys(start, end) -> list[str]:
    """Calendar months 'yyyy-MM' from ``start`` up to, not including, ``end`` (dates or 'yyyy-MM...')."""
    sy, sm = int(str(start)[:4]), int(str(start)[5:7])
    ey, em = int(str(end)[:4]), int(str(end)[5:7])
    out = []
    y, m = sy, sm
    while (y, m) < (ey, em):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def fill_months(df: DataFrame, keys: Sequence[str], start, end, period_col: str = "month") -> DataFrame:
    """Every (keys, month) in [start, end) for the key combinations present in ``df``.

    The month list comes from the parameters, not the data, so it is a
    fixed-size literal exploded beside each key (no join).
    """
    months = month_keys(start, end)
    return (df.select(*keys).distinct()
            .withColumn(period_col, F.explode(F.array(*[F.lit(m) for m in months]))))


def encode_category(column: Column, codes: Mapping[str, str | int]) -> Column:
    """The code of each listed value as text; other values stay as they are."""
    listed = F.create_map(*[F.lit(str(x)) for pair in codes.items() for x in pair]) if codes else F.lit(None).cast("map<string,string>")
    return F.coalesce(F.try_element_at(listed, column), column)
