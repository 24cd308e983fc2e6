"""Member-level jobs: identity groups, imputation, outliers, RFM bands, retention and profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.frames import attach_scalars, materialise
from basketflow.functions.hashing import keyed_md5
from basketflow.functions.scan import exact_quantile_positions, last_before, row_positions


def normalise_contact(kind: F.Column, value: F.Column) -> F.Column:
    """Phones: digits only with a leading 84 turned into 0; e-mails trimmed and lower-cased."""
    digits = F.regexp_replace(value, r"[^0-9]", "")
    phone = F.when(digits.startswith("84"), F.concat(F.lit("0"), digits.substr(F.lit(3), F.length(digits)))).otherwise(digits)
    return (F.when(kind == "phone", phone)
            .when(kind == "email", F.lower(F.trim(value)))
            .otherwise(value))


def identity_edges(links: DataFrame, max_members: int = 50) -> DataFrame:
    """Edges member -> smallest member sharing a normalised contact value.

    Values shared by more than ``max_members`` members (kiosk devices and
    the like) are ignored.  A star per value links its members without
    emitting every pair.
    """
    norm = links.select("member_id", "kind", normalise_contact(F.col("kind"), F.col("value")).alias("_v"))
    groups = norm.groupBy("kind", "_v").agg(F.countDistinct("member_id").alias("_n"), F.min("member_id").alias("_hub"))
    ok = groups.filter((F.col("_n") >= 2) & (F.col("_n") <= max_members))
    return (norm.join(ok, ["kind", "_v"]).filter(F.col("member_id") != F.col("_hub"))
            .select(F.col("member_id").alias("src"), F.col("_hub").alias("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, by min-label propagation with pointer jumping.

    Each round is a join and an aggregate; the label table is checkpointed
    every round so the plan stays short and a lost executor only replays
    one round.  Stops when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.transform(materialise)
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).transform(materialise)
    while True:
        via_edges = (both.join(labels.withColumnRenamed("id", "dst"), "dst")
                     .groupBy(F.col("src").alias("id")).agg(F.min("label").alias("_cand")))
        updated = (labels.join(via_edges, "id", "left")
                   .select("id", F.least("label", F.coalesce("_cand", "label")).alias("label")))
        # Pointer jumping: adopt the label of your label.
        jumped = (updated.join(updated.select(F.col("id").alias("label"), F.col("label").alias("_l2")), "label", "left")
                  .select("id", F.least("label", F.coalesce("_l2", "label")).alias("label"))).transform(materialise)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id").filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def identity_groups(members: DataFrame, links: DataFrame, max_members: int = 50) -> DataFrame:
    """member_id, group_id (smallest member of the group) and group_size for every member."""
    nodes = (members.select(F.col("member_id").alias("id"))
             .unionByName(links.select(F.col("member_id").alias("id"))).distinct())
    labels = connected_components(nodes, identity_edges(links, max_members))
    in_members = members.select(F.col("member_id").alias("id")).distinct()
    labelled = in_members.join(labels, "id")
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, "label").select(F.col("id").alias("member_id"), F.col("label").alias("group_id"),
                                                "group_size")


def impute_members(members: DataFrame, low: int = 1920, high: int = 2012) -> DataFrame:
    """Gender as F / M / unknown; invalid birth years from the nearest smaller member id of the same store."""
    g = F.lower(F.trim(F.col("gender")))
    gender = F.when(g.isin("f", "female"), "F").when(g.isin("m", "male"), "M").otherwise("unknown")
    valid = F.col("birth_year").between(low, high)
    base = members.select("member_id", "home_store_id", "birth_year", gender.alias("gender_filled"))
    with_store = base.filter(F.col("home_store_id").isNotNull())
    donors = last_before(with_store, ["home_store_id"], "member_id",
                         F.when(valid, F.col("birth_year")), "_donor")
    donor_col = donors.select("member_id", "_donor")
    out = base.join(donor_col, "member_id", "left")
    own = F.when(valid, F.col("birth_year"))
    return out.select("member_id", "gender_filled",
                      F.coalesce(own, F.col("_donor")).cast("int").alias("birth_year_filled"),
                      F.when(own.isNull() & F.col("_donor").isNotNull(), 1).otherwise(0).alias("imputed"))


def linear_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """One row with the linearly interpolated quantiles q_<p> of ``value`` (exact, distributed)."""
    ranked = exact_quantile_positions(df, value)
    cols = []
    for p in probs:
        h = (F.col("_n") - 1) * p
        lo, hi = F.floor(h), F.ceil(h)
        name = f"q{int(round(p * 100))}"
        cols += [F.min(F.when(F.col("_pos") == lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(F.col("_pos") == hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(h - lo).alias(f"_{name}_frac")]
    need = F.lit(False)
    for p in probs:
        h = (F.col("_n") - 1) * p
        need = need | (F.col("_pos") == F.floor(h)) | (F.col("_pos") == F.ceil(h))
    agg = ranked.filter(need).agg(*cols)
    outs = []
    for p in probs:
        name = f"q{int(round(p * 100))}"
        lo, hi, fr = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        outs.append((lo.cast("double") + (hi.cast("double") - lo.cast("double")) * fr).alias(name))
    return agg.select(*outs)


def nearest_rank_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = ()) -> DataFrame:
    """Smallest value whose cumulative share reaches p (position ceil(p x n), 1-based), per group."""
    keys = list(group)
    ranked = exact_quantile_positions(df, value, keys)
    cols, need = [], F.lit(False)
    for p in probs:
        target = F.greatest(F.ceil(F.col("_n") * F.lit(p)), F.lit(1)) - 1
        need = need | (F.col("_pos") == target)
        cols.append(F.min(F.when(F.col("_pos") == target, F.col(value))).alias(f"p{int(round(p * 100))}"))
    picked = ranked.filter(need)
    return picked.groupBy(*keys).agg(*cols) if keys else picked.agg(*cols)


def flag_outliers(lines: DataFrame) -> DataFrame:
    """Order totals with three-sigma and 1.5 x IQR outlier flags."""
    totals = lines.groupBy("order_id").agg(F.sum("amount").alias("total")).transform(materialise)
    stats = totals.agg(F.avg("total").alias("_mu"), F.stddev_pop("total").alias("_sd"))
    quarts = linear_quantiles(totals, "total", [0.25, 0.75])
    scal = attach_scalars(stats, quarts)
    iqr = F.col("q75") - F.col("q25")
    return (attach_scalars(totals, scal)
            .select("order_id", "total",
                    (F.abs(F.col("total") - F.col("_mu")) > 3 * F.col("_sd")).cast("int").alias("z_outlier"),
                    ((F.col("total") < F.col("q25") - 1.5 * iqr) | (F.col("total") > F.col("q75") + 1.5 * iqr))
                    .cast("int").alias("iqr_outlier")))


def information_value(population: DataFrame, features: Sequence[str], target: str = "churn") -> DataFrame:
    """Rate, weight of evidence and information value per feature value (NULL as 'none')."""
    parts = []
    for feat in features:
        parts.append(population.select(F.lit(feat).alias("feature"),
                                       F.coalesce(F.col(feat).cast("string"), F.lit("none")).alias("value"),
                                       F.col(target).alias("_y")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    grp = rows.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("customers"),
                                               F.sum("_y").cast("long").alias("churned"))
    tot = grp.groupBy("feature").agg(F.sum("churned").alias("_tc"), F.sum(F.col("customers") - F.col("churned")).alias("_tn"))
    j = grp.join(tot, "feature").withColumn("_nc", F.col("customers") - F.col("churned"))
    woe = F.when((F.col("_nc") == 0) | (F.col("churned") == 0), F.lit(None)).otherwise(
        F.log((F.col("_nc") / F.col("_tn")) / (F.col("churned") / F.col("_tc"))))
    j = j.withColumn("woe", woe).withColumn(
        "_part", F.when(F.col("woe").isNull(), F.lit(0.0))
        .otherwise((F.col("_nc") / F.col("_tn") - F.col("churned") / F.col("_tc")) * F.col("woe")))
    iv = j.groupBy("feature").agg(F.sum("_part").alias("iv"))
    return j.join(iv, "feature").select("feature", "value", "customers", "churned",
                                        (F.col("churned") / F.col("customers")).alias("rate"), "woe", "iv")


def rebalance(rows: DataFrame, label: str = "churn", key: str = "customer_id", seed: int = 0) -> DataFrame:
    """All rows of the smaller class plus as many of the larger, smallest MD5 of '<key>:<seed>' first."""
    labelled = rows.filter(F.col(label).isNotNull()).select(key, label)
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    small = counts.agg(F.min("_c").alias("_m"), F.min_by(label, F.col("_c")).alias("_small"))
    ranked = row_positions(labelled.withColumn("_h", keyed_md5(key, seed)), ["_h", key], [label], "_pos")
    j = attach_scalars(ranked, small)
    return j.filter((F.col(label) == F.col("_small")) | (F.col("_pos") < F.col("_m"))).select(key, label)


def stratified_split(rows: DataFrame, key: str, label: str, seed: int = 0,
                     fractions: tuple[float, float] = (0.7, 0.15)) -> DataFrame:
    """Per label: the first round(0.7 n) rows by MD5 order to train, the next round(0.15 n) to validation."""
    ranked = row_positions(rows.withColumn("_h", keyed_md5(key, seed)), ["_h", key], [label], "_pos")
    n = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.join(F.broadcast(n), label)
    a = F.bround(F.col("_n") * fractions[0], 0)
    b = F.bround(F.col("_n") * fractions[1], 0)
    split = F.when(F.col("_pos") < a, "train").when(F.col("_pos") < a + b, "validation").otherwise("test")
    return j.select(key, label, split.alias("split"))


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Quintile bands of r, f, m from nearest-rank cuts and the marketing segment names."""
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = None
    for c in ("r", "f", "m"):
        q = nearest_rank_quantiles(rfm, c, probs).select(*[F.col(f"p{int(p * 100)}").alias(f"{c}_c{i}")
                                                          for i, p in enumerate(probs)])
        cuts = q if cuts is None else attach_scalars(cuts, q)
    j = attach_scalars(rfm, cuts)

    def below(c):
        return sum((F.col(f"{c}_c{i}") < F.col(c)).cast("int") for i in range(4))

    out = j.select("customer_id", "f", (5 - below("r")).cast("int").alias("r_band"),
                   (1 + below("f")).cast("int").alias("f_band"), (1 + below("m")).cast("int").alias("m_band"))
    r, f = F.col("r_band"), F.col("f_band")
    seg = (F.when((r >= 4) & (f >= 4), "champions").when(f >= 4, "loyal")
           .when((r >= 4) & (F.col("f") == 1), "new").when((r <= 2) & (f >= 3), "at_risk")
           .when(r == 1, "lost").otherwise("other"))
    return out.select("customer_id", "r_band", "f_band", "m_band", seg.alias("segment"))


def retention_and_clv(lines: DataFrame, discount: float = 0.01) -> DataFrame:
    """Monthly churn and retention of active customers, and margin x r / (1 + d - r)."""
    active = lines.select("customer_id", F.trunc("order_date", "month").alias("_m"), "amount") \
        .groupBy("customer_id", "_m").agg(F.sum("amount").alias("_amt"))
    per_month = active.groupBy("_m").agg(F.count(F.lit(1)).alias("end_customers"), F.sum("_amt").alias("_rev"))
    prev = active.select("customer_id", F.add_months("_m", 1).alias("_m"))
    retained = active.join(prev, ["customer_id", "_m"]).groupBy("_m").agg(F.count(F.lit(1)).alias("_kept"))
    starts = per_month.select(F.add_months("_m", 1).alias("_m"), F.col("end_customers").alias("start_customers"))
    j = (per_month.join(starts, "_m", "left").join(retained, "_m", "left")
         .fillna({"start_customers": 0, "_kept": 0}))
    start, end = F.col("start_customers"), F.col("end_customers")
    new = end - F.col("_kept")
    churn = F.when(start == 0, F.lit(None)).otherwise((start + new - end) / start)
    j = j.withColumn("new_customers", new).withColumn("churn_rate", churn) \
        .withColumn("retention", F.lit(1.0) - F.col("churn_rate")) \
        .withColumn("_margin", F.col("_rev") / end)
    clv = F.col("_margin") * F.col("retention") / (F.lit(1.0 + discount) - F.col("retention"))
    return j.select(F.date_format("_m", "yyyy-MM").alias("month"), F.col("start_customers").cast("long"),
                    F.col("new_customers").cast("long"), F.col("end_customers").cast("long"), "churn_rate",
                    "retention", clv.alias("clv"))


NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, distinct values, repeated whole rows and nearest-rank quartiles."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(cols)], *[
        F.countDistinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(cols)])
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    numeric = [c for c in cols if isinstance(df.schema[c].dataType, NUMERIC)]
    long_vals = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric])).alias("_x")) \
        .select("_x.*")
    quarts = nearest_rank_quantiles(long_vals, "v", [0.25, 0.5, 0.75], ["column_name"]).select(
        "column_name", F.col("p25").alias("q1"), F.col("p50").alias("median"), F.col("p75").alias("q3"))
    base = attach_scalars(counts, distinct_rows)
    per_col = base.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"n_{i}").alias("nulls"),
                 F.col(f"d_{i}").alias("distinct_values"),
                 (F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"))
        for i, c in enumerate(cols)])).alias("_c")).select("_c.*")
    return per_col.join(F.broadcast(quarts), "column_name", "left").select(
        "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"), F.col("distinct_values").cast("long"),
        F.col("repeated_rows").cast("long"), "q1", "median", "q3")


