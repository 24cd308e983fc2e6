"""Next-purchase models: train, forecast windows, tolerance accuracy and pseudo-labelling."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.frames import materialise, top_n
from basketflow.operators import features, forecast, modelling
from basketflow.plans.common import DEFAULT_AS_OF
from basketflow.plans.orders import cleaned_lines
from basketflow.session import shared_dir

HORIZON, BUCKET, TOLERANCE = 150, 30, 14
REPEAT_FEATURES = ["r_cluster", "f_cluster", "m_cluster", "gap_mean", "gap_sd"]
FIRST_FEATURES = ["r_cluster", "m_cluster", "cat_cluster"]


def fit_centres(df: DataFrame, specs: list[tuple[str, bool]], k: int = 8) -> DataFrame:
    """Ordered 1-D k-means centres (feature, cluster, centre) for each (column, descending) spec."""
    parts = []
    for col, desc in specs:
        assigned, side = modelling.kmeans_1d(df.select(col).distinct(), col, k, descending=desc)
        parts.append(side.select("feature", "cluster", F.col("mean").alias("centre")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_centres(df: DataFrame, centres: DataFrame, cols: list[str], key: str = "customer_id") -> DataFrame:
    """Nearest stored centre per feature (ties to the lower cluster); fan-out is k rows per feature."""
    out = df
    for col in cols:
        c = centres.filter(F.col("feature") == col).select("cluster", "centre")
        near = (df.select(key, col).join(F.broadcast(c), how="inner")
                .withColumn("_d", F.abs(F.col(col) - F.col("centre"))))
        # The centre table has at most k rows per feature, so the fan-out is bounded by k.
        best = top_n(near, [key], [F.col("_d"), F.col("cluster")], 1, "_r").select(
            key, F.col("cluster").cast("int").alias(f"{col}_cluster"))
        out = out.join(best, key, "left")
    return out


def first_day_categories(lines: DataFrame) -> DataFrame:
    """Min-max scaled category quantities of each customer's first purchase day only."""
    first = lines.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    day1 = lines.join(first, "customer_id").filter(F.col("order_date") == F.col("_first"))
    return day1


def _category_cluster(day1: DataFrame, k: int = 8, stats=None, model=None, vocab=None):
    from pyspark.ml.clustering import KMeans, KMeansModel
    from basketflow.plans.clusters import dense_vectors
    x = (day1.filter(F.col("category_id").isNotNull()).groupBy("customer_id", "category_id")
         .agg(F.sum("quantity").alias("x")))
    stats = features.minmax_stats(x, "category_id") if stats is None else stats
    scaled = features.minmax_scale(day1, stats)
    vocab = vocab or sorted(r["category_id"] for r in stats.select("category_id").collect())
    vecs = dense_vectors(scaled, "customer_id", "category_id", "scaled", vocab).withColumn(
        "features", modelling.array_to_vector("vec"))
    if model is None:
        n = vecs.select("vec").distinct().count()
        model = KMeans(k=max(2, min(k, n)), seed=11, featuresCol="features", predictionCol="cat_cluster",
                       maxIter=30).fit(vecs)
    assigned = model.transform(vecs).select("customer_id", F.col("cat_cluster").cast("int"))
    all_customers = day1.select("customer_id").distinct()
    return (all_customers.join(assigned, "customer_id", "left").fillna({"cat_cluster": -1}),
            stats, model, vocab)


def _repeat_rows(lines: DataFrame, centres=None):
    samples = forecast.backward_samples(forecast.customer_days(lines).transform(materialise), horizon=HORIZON, bucket=BUCKET).transform(materialise)
    centres = fit_centres(samples, [("r", True), ("f", False), ("m", False)]).transform(materialise) if centres is None else centres
    rows = assign_centres(samples, centres, ["r", "f", "m"]).withColumn("label", F.col("class").cast("double"))
    return rows.transform(materialise), centres


def _first_rows(lines: DataFrame):
    samples = forecast.first_purchase_samples(forecast.customer_days(lines).transform(materialise), horizon=HORIZON, bucket=BUCKET).transform(materialise)
    centres = fit_centres(samples.withColumnRenamed("first_amount", "m"), [("r", True), ("m", False)]).transform(materialise)
    cat, stats, model, vocab = _category_cluster(first_day_categories(lines))
    rows = (assign_centres(samples.withColumnRenamed("first_amount", "m"), centres, ["r", "m"])
            .join(cat, "customer_id", "left").fillna({"cat_cluster": -1})
            .withColumn("label", F.col("class").cast("double")))
    return rows.transform(materialise), centres, (stats, model, vocab)


def _evaluate(rows: DataFrame, cols: list[str], algorithm: str, seed: int):
    split = modelling.stratified_holdout(rows, "customer_id", "class", 0.2, seed, "_test").transform(materialise)
    train = split.filter("_test = 0")
    model = modelling.fit_model(train, cols, "label", algorithm, multiclass=True, scale=False)
    scored = (model.transform(split.filter("_test = 1"))
              .withColumn("predicted", F.col("prediction").cast("int")))
    return model, scored


def class_accuracy(scored: DataFrame) -> DataFrame:
    return forecast.tolerance_accuracy(scored, BUCKET, TOLERANCE)


def next_purchase_train_job(spark: SparkSession, data_dir: str, model_root: str | None = None,
                            algorithm: str = "forest", seed: int = 0, until=None) -> DataFrame:
    """Fit repeat-customer and first-purchase models, evaluate on held-out customers, refit, save.

    With ``until``, later lines are as if they weren't there.

    Returns per model and predicted class the held-out samples, hits within
    the tolerance and accuracy; these accuracies are stored with the models.
    """
    lines = cleaned_lines(spark, data_dir, until=until).transform(materialise)
    rep_rows, rep_centres = _repeat_rows(lines)
    _, rep_scored = _evaluate(rep_rows, REPEAT_FEATURES, algorithm, seed)
    rep_acc = class_accuracy(rep_scored).withColumn("model", F.lit("repeat"))
    rep_model = modelling.fit_model(rep_rows, REPEAT_FEATURES, "label", algorithm, multiclass=True, scale=False)
    first_rows, first_centres, (cat_stats, cat_model, vocab) = _first_rows(lines)
    _, first_scored = _evaluate(first_rows, FIRST_FEATURES, algorithm, seed)
    first_acc = class_accuracy(first_scored).withColumn("model", F.lit("first"))
    first_model = modelling.fit_model(first_rows, FIRST_FEATURES, "label", algorithm, multiclass=True, scale=False)
    latest = lines.agg(F.max("order_date")).first()[0]
    version = f"v{latest}"
    acc = rep_acc.unionByName(first_acc).withColumn("version", F.lit(version))
    root = model_root or shared_dir(spark, f"next-purchase-{uuid.uuid4().hex[:8]}")
    vocab_df = spark.createDataFrame([(i, int(c)) for i, c in enumerate(vocab)], "position int, category_id int")
    modelling.save_version(spark, root, version, {"repeat": rep_model, "first": first_model},
                           {"accuracy": acc, "repeat_centres": rep_centres, "first_centres": first_centres,
                            "category_stats": cat_stats, "category_vocabulary": vocab_df},
                           {"horizon": HORIZON, "bucket": BUCKET, "tolerance": TOLERANCE, "root": root})
    cat_model.write().overwrite().save(f"{root}/{version}/models/category_kmeans")
    return spark.read.parquet(f"{root}/{version}/tables/accuracy").select(
        "model", "predicted", "samples", "hits", "accuracy", "version")


def next_purchase_forecast_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, model_root: str | None = None,
                               version: str | None = None, output_dir: str | None = None, until=None) -> DataFrame:
    """Forecast day and date window of each eligible customer's next purchase, merged with streaks.

    With ``until``, later lines are as if they weren't there.
    """
    from pyspark.ml.clustering import KMeansModel
    lines = cleaned_lines(spark, data_dir, until=until).transform(materialise)
    if model_root is None:
        model_root = shared_dir(spark, f"next-purchase-{uuid.uuid4().hex[:8]}")
        next_purchase_train_job(spark, data_dir, model_root, until=until)
    version = version or modelling.latest_version(spark, model_root)
    models, tables, _ = modelling.load_version(
        spark, model_root, version, ["repeat", "first"],
        ["accuracy", "repeat_centres", "first_centres", "category_stats", "category_vocabulary"])
    cat_model = KMeansModel.load(f"{model_root}/{version}/models/category_kmeans")
    vocab = [r["category_id"] for r in tables["category_vocabulary"].orderBy("position").collect()]
    cut = F.lit(as_of).cast("date")
    hist = features.until(lines, as_of)
    gaps = features.purchase_gaps(hist)
    rfm = features.rfm(hist, as_of)
    repeat = (rfm.filter(F.col("f") >= 2).join(features.gap_stats(gaps), "customer_id")
              .transform(lambda d: assign_centres(d, tables["repeat_centres"], ["r", "f", "m"])))
    rep_pred = models["repeat"].transform(repeat).select(
        "customer_id", "r", F.col("prediction").cast("int").alias("predicted"), F.lit(2).alias("cus_type"))
    single = forecast.single_purchase_features(forecast.customer_days(hist), as_of)
    cat, _, _, _ = _category_cluster(first_day_categories(hist), stats=tables["category_stats"], model=cat_model,
                                     vocab=vocab)
    single_rows = (assign_centres(single, tables["first_centres"], ["r", "m"])
                   .join(cat, "customer_id", "left").fillna({"cat_cluster": -1}))
    one_pred = models["first"].transform(single_rows).select(
        "customer_id", "r", F.col("prediction").cast("int").alias("predicted"), F.lit(1).alias("cus_type"))
    acc = tables["accuracy"].filter(F.col("predicted").isNotNull())
    acc_rep = acc.filter(F.col("model") == "repeat").select("predicted", F.col("accuracy").alias("_acc"), F.lit(2).alias("cus_type"))
    acc_one = acc.filter(F.col("model") == "first").select("predicted", F.col("accuracy").alias("_acc"), F.lit(1).alias("cus_type"))
    model_rows = (rep_pred.unionByName(one_pred)
                  .join(F.broadcast(acc_rep.unionByName(acc_one)), ["predicted", "cus_type"], "left")
                  .withColumn("accuracy", F.coalesce("_acc", F.lit(0.0)))
                  .withColumn("day", forecast.decode_forecast(F.col("predicted"), F.col("r"), BUCKET))
                  .select("customer_id", "day", (F.col("day") - TOLERANCE).alias("from_day"),
                          (F.col("day") + TOLERANCE).alias("to_day"), "accuracy", "cus_type"))
    activity = forecast.activity_periods(hist).transform(materialise)
    streak = forecast.streak_forecast(forecast.current_streak(activity),
                                      forecast.streak_continuation(activity, forecast.period_counts(hist)), TOLERANCE)
    streak_rows = streak.select("customer_id", F.col("forecast_day").alias("_s_day"), F.col("from_day").alias("_s_from"),
                                F.col("to_day").alias("_s_to"), F.col("p").alias("_s_acc"))
    merged = model_rows.join(streak_rows, "customer_id", "left")
    use_streak = F.col("_s_day").isNotNull() & ~(F.col("accuracy") > F.col("_s_acc"))

    def pick(a, b):
        return F.when(use_streak, F.col(b)).otherwise(F.col(a))

    out = merged.select(
        "customer_id", cut.alias("pred_standing_date"), pick("day", "_s_day").cast("int").alias("nextpurchase_day_pred"),
        pick("from_day", "_s_from").cast("int").alias("from_day"), pick("to_day", "_s_to").cast("int").alias("to_day"),
        pick("accuracy", "_s_acc").alias("accuracy"),
        F.when(use_streak, F.lit(3)).otherwise(F.col("cus_type")).cast("int").alias("cus_type"))
    out = out.withColumn("from_date", F.date_add(cut, F.col("from_day"))).withColumn(
        "to_date", F.date_add(cut, F.col("to_day")))
    out = out.select("customer_id", "pred_standing_date", "nextpurchase_day_pred", "from_day", "to_day", "from_date",
                     "to_date", "accuracy", "cus_type")
    if output_dir:
        out.write.mode("overwrite").parquet(output_dir)
        return spark.read.parquet(output_dir)
    return out


def tolerance_accuracy(spark: SparkSession, data_dir: str, algorithm: str = "forest", seed: int = 0) -> DataFrame:
    """Share of held-out repeat-model forecasts within 14 days of the true return, per predicted class."""
    rows, _ = _repeat_rows(cleaned_lines(spark, data_dir).transform(materialise))
    _, scored = _evaluate(rows, REPEAT_FEATURES, algorithm, seed)
    return class_accuracy(scored)


def pseudo_label(spark: SparkSession, data_dir: str, min_f1: float = 0.55, algorithm: str = "forest",
                 seed: int = 0) -> DataFrame:
    """Label repeat customers with no later purchase, keep classes predicted with F1 > min_f1, refit.

    Returns per class the held-out F1 before, whether it was kept, the
    pseudo-labelled rows added and the held-out tolerance accuracy after.
    """
    lines = cleaned_lines(spark, data_dir).transform(materialise)
    rows, centres = _repeat_rows(lines)
    model, scored = _evaluate(rows, REPEAT_FEATURES, algorithm, seed)
    report = modelling.classification_report(scored.select(F.col("class").alias("actual"), "predicted"))
    f1 = {r["class"]: r["f1"] for r in report.collect() if r["class"].isdigit()}
    kept = [int(c) for c, v in f1.items() if v > min_f1]
    last = lines.agg(F.max("order_date")).first()[0]
    days = forecast.customer_days(lines)
    cohort = forecast.repeat_cohort(days, last).filter(F.col("training") == 0).select("customer_id")
    hist = lines.join(cohort, "customer_id", "left_semi")
    gaps = features.purchase_gaps(hist)
    unl = (features.rfm(hist, last).join(features.gap_stats(gaps), "customer_id")
           .transform(lambda d: assign_centres(d, centres, ["r", "f", "m"])))
    labelled = model.transform(unl).withColumn("class", F.col("prediction").cast("int"))
    added = labelled.filter(F.col("class").isin(kept) if kept else F.lit(False)) \
        .withColumn("label", F.col("class").cast("double")).select("customer_id", *REPEAT_FEATURES, "label", "class")
    split = modelling.stratified_holdout(rows, "customer_id", "class", 0.2, seed, "_test").transform(materialise)
    train = split.filter("_test = 0").select("customer_id", *REPEAT_FEATURES, "label", "class").unionByName(added)
    refit = modelling.fit_model(train, REPEAT_FEATURES, "label", algorithm, multiclass=True, scale=False)
    after = class_accuracy(refit.transform(split.filter("_test = 1")).withColumn(
        "predicted", F.col("prediction").cast("int")))
    added_counts = added.groupBy(F.col("class").alias("predicted")).agg(F.count(F.lit(1)).alias("pseudo_rows"))
    f1_rows = spark.createDataFrame([(int(c), float(v), int(int(c) in kept)) for c, v in f1.items()],
                                    "predicted int, f1_before double, kept int")
    return (f1_rows.join(added_counts, "predicted", "left").join(
        after.filter(F.col("predicted").isNotNull()).select("predicted", F.col("accuracy").alias("accuracy_after")),
        "predicted", "left").fillna({"pseudo_rows": 0}))
