"""Clustering queries: RFM bands, category clusters, cohort segments and k sweeps."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.functions.frames import materialise

from basketflow.operators import features, modelling, segmentation
from basketflow.operators.cleaning import main_lines
from basketflow.plans.common import DEFAULT_AS_OF, conformed, customer_cohorts
from basketflow.plans.segments import baskets as cohort_baskets
from basketflow.session import shared_dir
from basketflow.sources.sinks import side_table


def rfm_clusters_frame(rfm: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Separate 1-D k-means on r (numbered by descending mean), f and m (ascending)."""
    out = rfm
    sides = []
    for col, desc in (("r", True), ("f", False), ("m", False)):
        out, side = modelling.kmeans_1d(out, col, k, descending=desc)
        sides.append(side)
    side = sides[0].unionByName(sides[1]).unionByName(sides[2])
    return out.select("customer_id", "r_cluster", "f_cluster", "m_cluster"), side


def rfm_clusters(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 8,
                 output_dir: str | None = None) -> DataFrame:
    """Eight ordered recency, frequency and money bands per customer.

    Each band's mean, deviation and their ratio are saved as table ``rfm_cluster_stats``.
    """
    rfm = features.rfm(conformed(spark, data_dir), as_of).transform(materialise)
    bands, stats = rfm_clusters_frame(rfm, k)
    side_table(stats, "rfm_cluster_stats", output_dir)
    return bands


def dense_vectors(values: DataFrame, key: str | list[str], dim: str, value: str, vocab: list) -> DataFrame:
    """One dense array per key over a fixed, bounded vocabulary (absent cells 0)."""
    names, keys = [str(v) for v in vocab], [key] if isinstance(key, str) else key

    def filled(dims: pa.Array, cells: pa.Array) -> pa.Array:
        """Arrays of a whole batch at once, so the cost of a key doesn't grow with vocabulary times cells."""
        at = pc.fill_null(pc.index_in(dims.flatten(), pa.array(names, pa.string())), -1).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(dims)), pc.list_value_length(dims).to_numpy(zero_copy_only=False))
        out = np.zeros((len(dims), len(names)))
        known = at >= 0
        out[row[known], at[known]] = pc.fill_null(cells.flatten(), 0.0).to_numpy(zero_copy_only=False)[known]
        return pa.ListArray.from_arrays(pa.array(np.arange(len(dims) + 1) * len(names), pa.int32()), pa.array(out.ravel()))

    pairs = values.select(*keys, F.struct(F.col(dim).cast("string").alias("d"), F.col(value).cast("double").alias("v")).alias("_cell"))
    per = pairs.groupBy(*keys).agg(F.collect_list("_cell").alias("_cells"))
    return per.select(*keys, F.arrow_udf(filled, "array<double>")("_cells.d", "_cells.v").alias("vec"))


def category_clusters(spark: SparkSession, data_dir: str, k: int = 8, model_root: str | None = None) -> DataFrame:
    """Customers clustered on min-max scaled category quantities; vocabulary, stats and centres saved."""
    lines = conformed(spark, data_dir)
    x = (lines.filter(F.col("category_id").isNotNull()).groupBy("customer_id", "category_id")
         .agg(F.sum("quantity").alias("x"))).transform(materialise)
    stats = features.minmax_stats(x, "category_id").transform(materialise)
    scaled = features.minmax_scale(lines, stats)
    vocab = sorted(r["category_id"] for r in stats.select("category_id").collect())
    vecs = dense_vectors(scaled, "customer_id", "category_id", "scaled", vocab).withColumn(
        "features", modelling.array_to_vector("vec")).transform(materialise)
    distinct = vecs.select("vec").distinct().count()
    kk = max(1, min(k, distinct))
    if kk == 1:
        return vecs.select("customer_id", F.lit(0).alias("cluster"))
    model = KMeans(k=kk, seed=3, featuresCol="features", predictionCol="cluster", maxIter=30).fit(vecs)
    root = model_root or shared_dir(spark, f"category-clusters-{uuid.uuid4().hex[:8]}")
    model.write().overwrite().save(f"{root}/kmeans")
    stats.write.mode("overwrite").parquet(f"{root}/minmax_stats")
    spark.createDataFrame([(i, int(c)) for i, c in enumerate(vocab)], "position int, category_id int") \
        .write.mode("overwrite").parquet(f"{root}/vocabulary")
    return model.transform(vecs).select("customer_id", F.col("cluster").cast("int"))


def _share_vectors(baskets: DataFrame, vocab: list[str]) -> DataFrame:
    """Item shares of every customer and cohort; customers without a positive total get zeros."""
    pos = baskets.filter(F.col("quantity") > 0)
    shares = features.item_shares(pos.select("customer_id", "item", "quantity"))
    cells = baskets.select("customer_id", "cohort").distinct().join(shares, "customer_id", "left")
    return dense_vectors(cells, ["customer_id", "cohort"], "item", "share", vocab)


def _share_features(baskets: DataFrame, vocab: list[str]) -> DataFrame:
    """Customers and cohorts with their item shares as ``features``, saved for many passes.

    A customer buys few of the catalog's items. The assembler stores such
    vectors sparse, so saving and comparing them takes a small part of what
    dense ones would.
    """
    dense = _share_vectors(baskets, vocab).withColumn("_dense", modelling.array_to_vector("vec"))
    sparse = VectorAssembler(inputCols=["_dense"], outputCol="features").transform(dense)
    return sparse.select("customer_id", "cohort", "features").transform(materialise)


def _fit_cohort(vecs: DataFrame, k: int, seed: int = 5) -> DataFrame:
    if k <= 1:
        return vecs.select("customer_id", F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=1000, tol=1e-6).fit(vecs)
    return model.transform(vecs).select("customer_id", F.col("cluster").cast("int"))


def fit_segments(bask: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cluster each cohort's customers on item shares: (labelled customers, clustered customers' baskets with their cluster).

    Cohorts are few and named by the members table, so one k-means is fitted
    per cohort (concurrently, each a distributed Spark job).
    """
    spark = bask.sparkSession
    refunds = segmentation.refund_customers(bask)
    ks = {r["cohort"]: r["k"] for r in segmentation.choose_k(bask).collect()}
    vocab = sorted(r["item"] for r in bask.select("item").distinct().collect())
    live = bask.join(refunds.select("customer_id"), "customer_id", "left_anti")
    vecs = _share_features(live, vocab)

    def run(cohort):
        return _fit_cohort(vecs.filter(F.col("cohort") == cohort), ks[cohort]).withColumn("cohort", F.lit(cohort))

    with ThreadPoolExecutor(max_workers=4) as pool:
        parts = list(pool.map(run, sorted(ks)))
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("cohort", T.StringType())])
    assigned = spark.createDataFrame([], schema)
    for p in parts:
        assigned = assigned.unionByName(p)
    assigned = assigned.transform(materialise)
    profile_rows = live.join(assigned, ["customer_id", "cohort"])
    labels = segmentation.label_profiles(profile_rows, ["cohort", "cluster"]).withColumnRenamed(
        "segment_type", "cluster_type").withColumnRenamed("segment_label", "cluster_label")
    k_rows = spark.createDataFrame([(c, int(k)) for c, k in ks.items()], "cohort string, _k int")
    refund_rows = (refunds.join(F.broadcast(k_rows), "cohort", "left")
                   .select("customer_id", "cohort", F.coalesce("_k", F.lit(1)).alias("cluster"),
                           "cluster_type", "cluster_label"))
    customers = (assigned.join(labels, ["cohort", "cluster"], "left")
                 .select("customer_id", "cohort", "cluster", "cluster_type", "cluster_label")
                 .unionByName(refund_rows))
    return customers, profile_rows


def segmentation_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per cohort: cluster customers on item shares, label clusters by dominant products, publish."""
    bask = cohort_baskets(spark, data_dir).transform(materialise)
    customers, profile_rows = fit_segments(bask)
    favs = segmentation.basket_favourites(bask)
    out = customers.join(favs, "customer_id", "left").select(
        "customer_id", "cohort", "cluster", "cluster_type", "cluster_label", *[f"fav_{i}" for i in range(1, 8)])
    if output_dir:
        out.write.mode("overwrite").parquet(f"{output_dir}/customer_segments")
        summary = out.groupBy("cohort", "cluster", "cluster_label").agg(F.count(F.lit(1)).alias("customers"))
        summary.write.mode("overwrite").parquet(f"{output_dir}/segment_summary")
        profiles = (profile_rows.groupBy("cohort", "cluster", "item").agg(F.sum("quantity").alias("quantity")))
        profiles.write.mode("overwrite").parquet(f"{output_dir}/cluster_profiles")
        return spark.read.parquet(f"{output_dir}/customer_segments")
    return out


def save_segments(spark: SparkSession, data_dir: str, mark, model_root: str) -> None:
    """Fit segments on the main lines up to ``mark`` and save them as the version of that date."""
    main = main_lines(conformed(spark, data_dir, mark))
    bask = segmentation.cohort_baskets(main, customer_cohorts(spark, data_dir)).transform(materialise)
    customers, clustered = fit_segments(bask)
    modelling.save_version(spark, model_root, f"v{mark}", {}, segmentation.segment_tables(bask, customers.transform(materialise), clustered), {"mark": mark})


def segment_assign_job(spark: SparkSession, data_dir: str, mark="2024-10-01", model_root: str | None = None) -> DataFrame:
    """Place customers whose first purchase is after ``mark`` in the segments saved for that date, without fitting again.

    Without ``model_root`` the segments are first fitted and saved.
    """
    if model_root is None:
        model_root = shared_dir(spark, f"segments-{uuid.uuid4().hex[:8]}")
        save_segments(spark, data_dir, mark, model_root)
    _, saved, _ = modelling.load_version(spark, model_root, f"v{mark}", [], ["cohorts", "segments"])
    main = main_lines(conformed(spark, data_dir))
    new = main.groupBy("customer_id").agg(F.min("order_date").alias("_first")).filter(F.col("_first") > F.lit(str(mark)).cast("date"))
    bask = segmentation.cohort_baskets(main.join(new, "customer_id", "left_semi"), customer_cohorts(spark, data_dir))
    return segmentation.assign_segments(bask.transform(materialise), saved["cohorts"], saved["segments"])


def top_products_with_others(spark: SparkSession, data_dir: str, segments: str | None = None) -> DataFrame:
    """Each segment's four largest products and one total for the others, for the segments saved at ``segments`` or made anew."""
    clusters = spark.read.parquet(segments) if segments else segmentation_job(spark, data_dir)
    return segmentation.top_products_with_others(cohort_baskets(spark, data_dir), clusters)


def k_sweep(spark: SparkSession, data_dir: str, ks: range = range(2, 25), seed: int = 5) -> DataFrame:
    """Within-cluster squared error and silhouette for k = 2..24 in each cohort."""
    bask = cohort_baskets(spark, data_dir).transform(materialise)
    vocab = sorted(r["item"] for r in bask.select("item").distinct().collect())
    live = bask.join(segmentation.refund_customers(bask).select("customer_id"), "customer_id", "left_anti")
    vecs = _share_features(live, vocab)
    sizes = {r["cohort"]: r["n"] for r in vecs.groupBy("cohort").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Every fit reads its cohort many times, so each cohort is saved by itself.
    cohorts = {c: vecs.filter(F.col("cohort") == c).select("features").transform(materialise) for c in sorted(sizes)}
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction")

    def run(task):
        cohort, k = task
        data = cohorts[cohort]
        model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(data)
        cost = model.summary.trainingCost
        sil = evaluator.evaluate(model.transform(data)) if len(set(model.summary.clusterSizes)) > 0 else None
        return (cohort, k, float(cost), float(sil) if sil is not None else None)

    tasks = [(c, k) for c in sorted(sizes) for k in ks if k < sizes[c]]
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(run, tasks))
    return spark.createDataFrame(rows, "cohort string, k int, cost double, silhouette double")


def with_principal_components(df: DataFrame, vec_col: str, out_col: str, k: int) -> DataFrame:
    """Project standardised vectors on the top-k eigenvectors of their correlation matrix.

    The correlation matrix is computed distributed and is d x d for d input
    dimensions (a parameter, not data size); its eigendecomposition runs on
    the driver and the projection is a literal expression on the executors.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.stat import Correlation, Summarizer

    corr = np.nan_to_num(Correlation.corr(df, vec_col).first()[0].toArray())
    np.fill_diagonal(corr, 1.0)
    _, vecs = np.linalg.eigh(corr)
    top = vecs[:, ::-1][:, :k]
    stats = df.select(Summarizer.mean(F.col(vec_col)).alias("m"), Summarizer.std(F.col(vec_col)).alias("s")).first()
    means, sds = stats["m"].toArray(), stats["s"].toArray()
    x = vector_to_array(F.col(vec_col))
    z = [F.when(F.lit(float(sds[i])) == 0, F.lit(0.0)).otherwise((x[i] - float(means[i])) / float(sds[i]))
         for i in range(len(means))]
    comps = [sum(z[i] * float(top[i, j]) for i in range(len(means))) for j in range(top.shape[1])]
    return df.withColumn(out_col, modelling.array_to_vector(F.array(*comps)))


def tune_model(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 0) -> DataFrame:
    """Grid search of churn-model settings over stratified folds, with and without PCA."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    from basketflow.plans.churn import churn_training_set
    from basketflow.functions.hashing import keyed_md5
    from basketflow.functions.scan import row_positions

    rows = (churn_training_set(spark, data_dir).filter(F.col("churn").isNotNull())
            .select("customer_id", F.col("churn").cast("double").alias("label"),
                    modelling.array_to_vector("series").alias("raw")))
    ranked = row_positions(rows.withColumn("_h", keyed_md5("customer_id", seed)), ["_h", "customer_id"], ["label"])
    data = ranked.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_h", "_pos").transform(materialise)
    results = []
    data = with_principal_components(data, "raw", "pca", 8).transform(materialise)
    for use_pca in (False, True):
        source = "pca" if use_pca else "raw"
        scaler = StandardScaler(inputCol=source, outputCol="scaled", withMean=True, withStd=True)
        lr = LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=50)
        grid = ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1]).build()
        cv = CrossValidator(estimator=Pipeline(stages=[scaler, lr]), estimatorParamMaps=grid,
                            evaluator=BinaryClassificationEvaluator(labelCol="label"), foldCol="fold", parallelism=4)
        model = cv.fit(data)
        for params, metric in zip(grid, model.avgMetrics):
            results.append((use_pca, float(list(params.values())[0]), float(metric)))
    best = max(results, key=lambda r: r[2])
    return spark.createDataFrame([(int(p), r, m, int((p, r, m) == best)) for p, r, m in results],
                                 "pca int, reg_param double, mean_auc double, best int")


