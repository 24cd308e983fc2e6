"""Model training helpers, evaluation tables and repeatable splits on Spark ML.

Fitted state is a ``PipelineModel`` plus small Parquet side tables, saved
together under a dated version folder.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler, VectorSizeHint
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars, materialise
from basketflow.functions.hashing import keyed_md5
from basketflow.functions.scan import row_positions


def classifier(algorithm: str = "logistic", label: str = "label", features: str = "features", seed: int = 7,
               multiclass: bool = False):
    """A Spark ML classifier by name: logistic, tree, forest, bayes, gbt or svm."""
    if algorithm == "logistic":
        return LogisticRegression(labelCol=label, featuresCol=features, maxIter=50, regParam=0.01)
    if algorithm == "tree":
        return DecisionTreeClassifier(labelCol=label, featuresCol=features, maxDepth=8, seed=seed)
    if algorithm == "forest":
        return RandomForestClassifier(labelCol=label, featuresCol=features, maxDepth=8, numTrees=50, seed=seed)
    if algorithm == "bayes":
        return NaiveBayes(labelCol=label, featuresCol=features, modelType="multinomial")
    if algorithm in ("gbt", "svm"):
        base = (GBTClassifier(featuresCol=features, maxIter=30, maxDepth=5, seed=seed) if algorithm == "gbt"
                else LinearSVC(featuresCol=features, maxIter=50))
        if multiclass:
            return OneVsRest(classifier=base, labelCol=label, featuresCol=features)
        return base.setLabelCol(label)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def feature_pipeline(cols: Sequence[str], array_col: str | None = None, scale: bool = True,
                     array_size: int | None = None) -> list:
    """Stages that assemble numeric columns (and an optional array column) into scaled features."""
    target = "_raw" if scale else "features"
    stages: list = []
    if array_col and not cols:
        stages.append(SQLTransformer(statement=f"SELECT *, _arr_vec AS {target} FROM __THIS__"))
    else:
        inputs = list(cols)
        if array_col:
            stages.append(VectorSizeHint(inputCol="_arr_vec", size=array_size, handleInvalid="error"))
            inputs.append("_arr_vec")
        stages.append(VectorAssembler(inputCols=inputs, outputCol=target, handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True))
    return stages


def with_array_vector(df: DataFrame, array_col: str | None) -> DataFrame:
    return df.withColumn("_arr_vec", array_to_vector(F.col(array_col))) if array_col else df


def fit_model(train: DataFrame, cols: Sequence[str], label: str, algorithm: str = "logistic",
              array_col: str | None = None, multiclass: bool = False, scale: bool = True,
              array_size: int | None = None) -> PipelineModel:
    """Fit feature assembly, scaling (statistics from these rows only) and a classifier."""
    stages = feature_pipeline(cols, array_col, scale, array_size) + [classifier(algorithm, label, multiclass=multiclass)]
    return Pipeline(stages=stages).fit(with_array_vector(train, array_col))


def fit_regression(train: DataFrame, cols: Sequence[str], label: str, algorithm: str = "gbt", seed: int = 7) -> PipelineModel:
    """Fit a regression of ``label`` on numeric columns: gbt, forest or linear.

    Boosted trees never fit their own rows worse than the mean does: the first
    tree starts from the mean, and each further one only lowers the squared error.
    """
    options = {"labelCol": label, "featuresCol": "features"}
    models = {"gbt": lambda: GBTRegressor(maxDepth=4, maxIter=30, seed=seed, **options),
              "forest": lambda: RandomForestRegressor(maxDepth=8, numTrees=50, seed=seed, **options),
              "linear": lambda: LinearRegression(regParam=0.0, **options)}
    return Pipeline(stages=[*feature_pipeline(cols, scale=False), models[algorithm]()]).fit(train)


def regression_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row with the number of rows, R squared (null if all values are equal) and the mean absolute error."""
    squared = F.sum((F.col(actual) - F.col(predicted)) * (F.col(actual) - F.col(predicted)))
    spread = F.var_pop(actual) * F.count(F.lit(1))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.when(spread > 0, 1 - squared / spread).alias("r2"),
                      F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mean_error"))


def balanced_folds(df: DataFrame, key: str, label: str, folds: int, seed: int = 0) -> DataFrame:
    """Adds ``fold``: rows shuffled by a hash of ``key``, each label dealt evenly over the folds."""
    ranked = row_positions(df.withColumn("_h", keyed_md5(key, seed)), ["_h", key], [label])
    return ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_h", "_pos")


def binary_scores(predicted: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with support, accuracy, and precision, recall and f1 of label 1 (0 where they are undefined)."""
    right, found = F.col(label) == F.col(prediction), F.col(prediction) == 1
    counts = predicted.agg(F.count(F.lit(1)).alias("support"), F.count_if(right).alias("_right"), F.count_if(right & found).alias("_hits"),
                           F.count_if(found).alias("_found"), F.count_if(F.col(label) == 1).alias("_wanted"))

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    hits, named, wanted = F.col("_hits"), F.col("_found"), F.col("_wanted")
    return counts.select("support", share(F.col("_right"), F.col("support")).alias("accuracy"), share(hits, named).alias("precision"),
                         share(hits, wanted).alias("recall"), share(2 * hits, named + wanted).alias("f1"))


def positive_score(model: PipelineModel, df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Model output with ``score`` = probability of class 1 (or the raw prediction when none)."""
    out = model.transform(with_array_vector(df, array_col))
    if "probability" in out.columns:
        return out.withColumn("score", vector_to_array("probability")[1])
    return out.withColumn("score", F.col("prediction").cast("double"))


def stratified_holdout(df: DataFrame, key: str, label: str, fraction: float, seed: int = 0,
                       out: str = "held") -> DataFrame:
    """Flag the first round(fraction x n) rows of each label by MD5 of '<key>:<seed>' as held out."""
    ranked = row_positions(df.withColumn("_h", keyed_md5(key, seed)), ["_h", key], [label], "_pos")
    n = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.join(F.broadcast(n), label)
            .withColumn(out, (F.col("_pos") < F.bround(F.col("_n") * fraction, 0)).cast("int"))
            .drop("_h", "_pos", "_n"))


def threshold_sweep(scored: DataFrame, metric: str = "accuracy", label: str = "label",
                    score: str = "score") -> DataFrame:
    """Metric of 'score > t' for each t on the grid, with the first best threshold chosen.

    Scores are bucketed to the grid once; counts above each threshold come
    from a cumulative sum over the (at most 100) buckets.
    """
    step = 0.01 if metric == "accuracy" else 0.05
    n_steps = int(round(1 / step))
    spark = scored.sparkSession
    grid = spark.range(n_steps).select((F.col("id") * F.lit(step)).alias("threshold"), F.col("id").cast("int").alias("_i"))
    rows = scored.select(F.col(label).cast("int").alias("_y"), F.col(score).cast("double").alias("_s"))
    # The bucket is the last threshold below the score, found by comparing with the thresholds themselves.
    thresholds = F.array(*(F.lit(round(i * step, 2)) for i in range(n_steps)))
    bucket = F.size(F.filter(thresholds, lambda t: F.col("_s") > t)) - 1
    hist = rows.groupBy(bucket.cast("int").alias("_b")).agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg"))
    totals = rows.agg(F.count_if(F.col("_y") == 1).alias("_P"), F.count_if(F.col("_y") == 0).alias("_N"))
    pairs = grid.join(F.broadcast(hist), F.col("_b") >= F.col("_i"), "left")
    above = pairs.groupBy("threshold", "_i").agg(F.coalesce(F.sum("_pos"), F.lit(0)).alias("_tp"),
                                                 F.coalesce(F.sum("_neg"), F.lit(0)).alias("_fp"))
    j = attach_scalars(above, totals)
    tn = F.col("_N") - F.col("_fp")
    if metric == "accuracy":
        value = (F.col("_tp") + tn) / (F.col("_P") + F.col("_N"))
    else:
        prec = F.when(F.col("_tp") + F.col("_fp") == 0, 0.0).otherwise(F.col("_tp") / (F.col("_tp") + F.col("_fp")))
        rec = F.when(F.col("_P") == 0, 0.0).otherwise(F.col("_tp") / F.col("_P"))
        value = F.when(prec + rec == 0, 0.0).otherwise(2 * prec * rec / (prec + rec))
    # The grid has at most 100 rows, so a whole-table window over it is cheap.
    everything = Window.partitionBy()
    j = j.withColumn("value", value.cast("double")).withColumn("_best", F.max("value").over(everything))
    j = j.withColumn("_first", F.min(F.when(F.col("value") == F.col("_best"), F.col("_i"))).over(everything))
    return j.select(F.round("threshold", 2).alias("threshold"), "value",
                    (F.col("_i") == F.col("_first")).cast("int").alias("chosen"))


def classification_report(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    rows = scored.select(F.col(actual).cast("string").alias("_a"), F.col(predicted).cast("string").alias("_p"))
    classes = rows.select(F.col("_a").alias("class")).union(rows.select(F.col("_p").alias("class"))).distinct()
    tp = rows.filter(F.col("_a") == F.col("_p")).groupBy(F.col("_a").alias("class")).agg(F.count(F.lit(1)).alias("_tp"))
    sup = rows.groupBy(F.col("_a").alias("class")).agg(F.count(F.lit(1)).alias("support"))
    pc = rows.groupBy(F.col("_p").alias("class")).agg(F.count(F.lit(1)).alias("_pc"))
    per = (classes.join(tp, "class", "left").join(sup, "class", "left").join(pc, "class", "left")
           .fillna({"_tp": 0, "support": 0, "_pc": 0}))
    prec = F.when(F.col("_pc") == 0, 0.0).otherwise(F.col("_tp") / F.col("_pc"))
    rec = F.when(F.col("support") == 0, 0.0).otherwise(F.col("_tp") / F.col("support"))
    per = per.withColumn("precision", prec).withColumn("recall", rec).withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") == 0, 0.0)
        .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    per = per.select("class", "precision", "recall", "f1", F.col("support").cast("long")).transform(materialise)
    n = rows.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_a") == F.col("_p")).alias("_ok"))
    acc = n.select(F.lit("accuracy").alias("class"), *[(F.col("_ok") / F.col("_n")).alias(c)
                                                       for c in ("precision", "recall", "f1")],
                   F.col("_n").cast("long").alias("support"))
    macro = per.agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.sum("support").cast("long").alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("class"),
                       *[(F.sum(F.col(c) * F.col("support")) / F.sum("support")).alias(c) for c in ("precision", "recall", "f1")],
                       F.sum("support").cast("long").alias("support"))
    return per.unionByName(acc).unionByName(macro).unionByName(weighted)


def score_distribution(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 10) -> DataFrame:
    """Rows per (label, equal-width score bin), zero-filled; the last bin also holds 1.0."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(F.col(label).cast("int").alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
    labels = scored.select(F.col(label).cast("int").alias("label")).distinct()
    spine = labels.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (spine.join(counts, ["label", "bin"], "left")
            .select("label", "bin", F.coalesce("_c", F.lit(0)).cast("long").alias("rows")))


def kmeans_1d(df: DataFrame, col: str, k: int = 8, seed: int = 1, descending: bool = False):
    """One-dimensional k-means on ``col``; clusters renumbered 0..k-1 by centre (ascending or descending).

    Returns (assignments with ``<col>_cluster``, side table of mean, sd and ratio per cluster).
    """
    distinct = df.select(col).distinct().count()
    kk = max(1, min(k, distinct))
    vec = df.withColumn("_v", array_to_vector(F.array(F.col(col).cast("double"))))
    spark = df.sparkSession
    if kk == 1:
        assigned = vec.withColumn("_c", F.lit(0))
        order = spark.createDataFrame([(0, 0)], "_c int, cluster int")
    else:
        model = KMeans(k=kk, seed=seed, featuresCol="_v", predictionCol="_c", maxIter=50).fit(vec)
        centres = sorted(((float(c[0]), i) for i, c in enumerate(model.clusterCenters())), reverse=descending)
        order = spark.createDataFrame([(i, rank) for rank, (_, i) in enumerate(centres)], "_c int, cluster int")
        assigned = model.transform(vec)
    out = assigned.join(F.broadcast(order), "_c").withColumn(f"{col}_cluster", F.col("cluster").cast("int")) \
        .drop("_c", "_v", "cluster")
    side = out.groupBy(F.col(f"{col}_cluster").alias("cluster")).agg(
        F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")).withColumn(
        "ratio", F.when(F.col("mean") == 0, F.lit(None)).otherwise(F.col("sd") / F.col("mean"))) \
        .withColumn("feature", F.lit(col))
    return out, side


def save_version(spark: SparkSession, root: str, version: str, models: dict[str, PipelineModel],
                 tables: dict[str, DataFrame], meta: dict) -> str:
    """Save models and side tables under root/version and write a small JSON manifest."""
    base = os.path.join(root, version)
    for name, model in models.items():
        model.write().overwrite().save(os.path.join(base, "models", name))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(base, "tables", name))
    manifest = spark.createDataFrame([(json.dumps(meta, default=str),)], "meta string")
    manifest.coalesce(1).write.mode("overwrite").json(os.path.join(base, "manifest"))
    return base


def latest_version(spark: SparkSession, root: str) -> str:
    """The newest of the dated versions (``v`` and an ISO date) below ``root``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return max(name for name in (f.getPath().getName() for f in found) if name.startswith("v"))


def load_version(spark: SparkSession, root: str, version: str, model_names: Sequence[str],
                 table_names: Sequence[str]) -> tuple[dict, dict, dict]:
    base = os.path.join(root, version)
    models = {n: PipelineModel.load(os.path.join(base, "models", n)) for n in model_names}
    tables = {n: spark.read.parquet(os.path.join(base, "tables", n)) for n in table_names}
    meta = json.loads(spark.read.json(os.path.join(base, "manifest")).first()["meta"])
    return models, tables, meta


def accuracy(df: DataFrame, a: str, b: str) -> Column:
    return F.avg((F.col(a) == F.col(b)).cast("double"))
