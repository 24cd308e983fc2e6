"""Sentiment and topic jobs over the clean review table, and the monthly report."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import attach_scalars, materialise, spread, top_n
from basketflow.operators import modelling, report, sentiment, text
from basketflow.plans.common import table
from basketflow.plans.customers import single_labels
from basketflow.plans.reviews import clean_reviews, negative_corpus
from basketflow.session import shared_dir
from basketflow.sources.sinks import overwrite_partitions


def _lex(spark, data_dir) -> sentiment.Lexicon:
    return sentiment.Lexicon(table(spark, data_dir, "lexicon"))


def labelled_reviews(spark: SparkSession, data_dir: str, lex: sentiment.Lexicon) -> DataFrame:
    """Clean reviews with the weak label, replaced by the hand label where it is unambiguous."""
    docs = clean_reviews(spark, data_dir).transform(spread)
    signals = sentiment.with_signals(docs, "text", lex)
    weak = signals.withColumn("_votes", sentiment.weak_votes(signals, F.col("rating")))
    hand = single_labels(table(spark, data_dir, "review_labels")).select(
        F.col("review_id").alias("review_key"), F.col("label").alias("_hand"))
    return (weak.join(hand, "review_key", "left")
            .withColumn("label", F.coalesce(F.col("_hand"), (F.col("_votes") >= 2).cast("int")))
            .select("review_key", "text", "rating", "month", "app", "platform", "label", "positive_hits", "negative_hits", "compound"))


def _fit_negativity(spark: SparkSession, data_dir: str, seed: int = 0):
    """Fit the negativity model; return (model, vocabulary, scored held-out reviews, lexicon, features of all reviews)."""
    lex = _lex(spark, data_dir)
    rows = labelled_reviews(spark, data_dir, lex).transform(materialise)
    split = modelling.stratified_holdout(rows, "review_key", "label", 0.2, seed, "_test").transform(spread).transform(materialise)
    train = split.filter("_test = 0")
    vocab = text.tfidf_fit(train.select("review_key", "text"), "review_key", lex.stop).transform(materialise)
    kept = ["review_key", "month", "app", "platform", "rating", "label", "features"]
    feats = sentiment.feature_rows(split, vocab, lex).select(*kept, "_test").transform(materialise)
    # Reviews without a label are in no part of the split.
    unlabelled = sentiment.feature_rows(rows.filter(F.col("label").isNull()), vocab, lex)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = lr.fit(feats.filter("_test = 0").withColumn("label", F.col("label").cast("double")))
    return model, vocab, sentiment.negativity(model, feats.filter("_test = 1")), lex, feats.select(*kept).unionByName(unlabelled.select(*kept))


def train_sentiment(spark: SparkSession, data_dir: str, seed: int = 0):
    """Fit the negativity model; return (model, vocabulary, held-out report, lexicon)."""
    model, vocab, held, lex, _ = _fit_negativity(spark, data_dir, seed)
    rep = modelling.classification_report(held.select(F.col("label").alias("actual"),
                                                      F.col("negative").alias("predicted")))
    per_class = rep.filter(F.col("class").isin("0", "1")).select(
        F.expr("try_cast(class AS INT)").alias("label"), "precision", "recall", "f1", "support")
    return model, vocab, per_class, lex


def hand_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and score of the hand-labelled reviews that the negativity model was not fitted on."""
    _, _, held, _, _ = _fit_negativity(spark, data_dir)
    hand = single_labels(table(spark, data_dir, "review_labels")).select(F.col("review_id").alias("review_key"), F.col("label").alias("_hand"))
    return held.join(hand, "review_key").select(F.col("_hand").alias("label"), "score").transform(materialise)


def threshold_sweep(spark: SparkSession, data_dir: str, metric: str = "accuracy") -> DataFrame:
    """Accuracy (or F1) of the negativity model on hand labels at each threshold."""
    return modelling.threshold_sweep(hand_label_scores(spark, data_dir), metric)


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the negativity model's scores per hand label."""
    return modelling.score_distribution(hand_label_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the negativity model on hand labels at threshold 0.5."""
    return modelling.classification_report(hand_label_scores(spark, data_dir).select(
        F.col("label").alias("actual"), (F.col("score") > 0.5).cast("int").alias("predicted")))


def sentiment_train_job(spark: SparkSession, data_dir: str, model_root: str | None = None, seed: int = 0) -> DataFrame:
    """Train the review negativity model and save it with its frozen vocabulary and idf weights."""
    model, vocab, per_class, _ = train_sentiment(spark, data_dir, seed)
    version = f"v{dt.date.today()}"
    root = model_root or shared_dir(spark, f"sentiment-{uuid.uuid4().hex[:8]}")
    base = os.path.join(root, version)
    model.write().overwrite().save(os.path.join(base, "model"))
    vocab.write.mode("overwrite").parquet(os.path.join(base, "vocabulary"))
    per_class.write.mode("overwrite").parquet(os.path.join(base, "report"))
    return spark.read.parquet(os.path.join(base, "report"))


COMPARED = {"naive_bayes": "bayes", "random_forest": "forest", "support_vector": "svm", "logistic_regression": "logistic"}


def sentiment_model_comparison_job(spark: SparkSession, data_dir: str, seed: int = 0, model_root: str | None = None) -> DataFrame:
    """Compare four kinds of classifier on the same held-out reviews; the one with the highest f1 is fitted on all reviews and saved.

    The vocabulary that they are compared with comes from the training reviews
    alone. Model, vocabulary and comparison are saved under a dated version.
    """
    lex = _lex(spark, data_dir)
    rows = labelled_reviews(spark, data_dir, lex).withColumn("label", F.col("label").cast("double")).transform(materialise)

    def features(vocab: DataFrame, reviews: DataFrame) -> DataFrame:
        # Multinomial naive Bayes takes no negative numbers, so the valence becomes a yes or no.
        rows = sentiment.feature_rows(reviews, vocab, lex).drop("features").withColumn("_negative", (F.col("compound") < -0.05).cast("double"))
        return (VectorAssembler(inputCols=["tfidf", "_negative", "neg_vote"], outputCol="features").transform(rows)
                .select("review_key", "label", "features", *(c for c in reviews.columns if c == "_test")).transform(materialise))

    split = modelling.stratified_holdout(rows, "review_key", "label", 0.2, seed, "_test").transform(spread).transform(materialise)
    vocab = text.tfidf_fit(split.filter("_test = 0").select("review_key", "text"), "review_key", lex.stop).transform(materialise)
    feats = features(vocab, split)
    scores = {}
    for name, kind in COMPARED.items():
        model = modelling.classifier(kind, seed=seed).fit(feats.filter("_test = 0"))
        scores[name] = modelling.binary_scores(model.transform(feats.filter("_test = 1"))).first()
    best = min(scores, key=lambda name: (-scores[name].f1, name))
    vocab = text.tfidf_fit(rows.select("review_key", "text"), "review_key", lex.stop).transform(materialise)
    chosen = modelling.classifier(COMPARED[best], seed=seed).fit(features(vocab, rows))
    compared = spark.createDataFrame([(name, *score, int(name == best)) for name, score in scores.items()],
                                     "algorithm string, support long, accuracy double, precision double, recall double, f1 double, chosen int")
    root = model_root or shared_dir(spark, f"sentiment-comparison-{uuid.uuid4().hex[:8]}")
    base = modelling.save_version(spark, root, f"v{dt.date.today()}", {best: chosen}, {"vocabulary": vocab, "comparison": compared}, {"algorithm": best})
    return spark.read.parquet(os.path.join(base, "tables", "comparison"))


def _last_complete_month(run_date: str) -> str:
    d = dt.date.fromisoformat(run_date)
    first = d.replace(day=1)
    prev = first - dt.timedelta(days=1)
    return f"{prev.year:04d}-{prev.month:02d}"


def score_features(model, feats: DataFrame) -> DataFrame:
    return sentiment.negativity(model, feats).select("review_key", "month", "app", "platform", "rating", "score",
                                                     "negative")


def score_reviews(model, vocab: DataFrame, lex: sentiment.Lexicon, docs: DataFrame) -> DataFrame:
    return score_features(model, sentiment.feature_rows(docs, vocab, lex))


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review scored by a model fitted on the same data."""
    model, _, _, _, feats = _fit_negativity(spark, data_dir)
    return score_features(model, feats).transform(materialise)


def sentiment_scoring_job(spark: SparkSession, data_dir: str, run_date: str = "2025-01-01",
                          model_root: str | None = None, version: str | None = None,
                          history_dir: str | None = None) -> DataFrame:
    """Score the last complete month with a saved model and write it into the history table."""
    lex = _lex(spark, data_dir)
    if model_root is None:
        model_root = shared_dir(spark, f"sentiment-{uuid.uuid4().hex[:8]}")
        sentiment_train_job(spark, data_dir, model_root)
    base = os.path.join(model_root, version or modelling.latest_version(spark, model_root))
    model = LogisticRegressionModel.load(os.path.join(base, "model"))
    vocab = spark.read.parquet(os.path.join(base, "vocabulary"))
    month = _last_complete_month(run_date)
    docs = clean_reviews(spark, data_dir).filter(F.col("month") == month)
    scored = score_reviews(model, vocab, lex, docs)
    if history_dir:
        overwrite_partitions(scored, history_dir, ["month"])
        return spark.read.parquet(history_dir).filter(F.col("month") == month).select(
            "review_key", "month", "app", "platform", "rating", "score", "negative")
    return scored


def append_scored_month(spark: SparkSession, data_dir: str, run_date: str = "2025-01-01",
                        history_dir: str | None = None) -> DataFrame:
    """Write the scored last complete month into a month-partitioned history, replacing that month only.

    Without a history folder, one is made in the shared folder and filled
    with every earlier month first.
    """
    scored = scored_reviews(spark, data_dir)
    month = _last_complete_month(run_date)
    cols = ["review_key", "month", "app", "platform", "score"]
    if history_dir is None:
        history_dir = shared_dir(spark, f"scored-history-{uuid.uuid4().hex[:8]}")
        overwrite_partitions(scored.filter(F.col("month") < month).select(*cols), history_dir, ["month"])
    new = scored.filter(F.col("month") == month).select(*cols)
    overwrite_partitions(new, history_dir, ["month"])
    return spark.read.parquet(history_dir).select(*cols)


def monthly_sentiment(spark: SparkSession, data_dir: str, start: str = "2021-01", end: str = "2025-01") -> DataFrame:
    """Negative and positive counts and sentiment indices per app, platform and month."""
    return report.monthly_sentiment(scored_reviews(spark, data_dir), start, end)


def sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative share and sentiment index per app and platform."""
    return report.sentiment_index(scored_reviews(spark, data_dir))


def topic_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative reviews that have a sentence vector."""
    vecs = table(spark, data_dir, "review_vectors").select(F.col("review_id").alias("review_key"), "vec")
    return negative_corpus(spark, data_dir).join(vecs, "review_key")


def fit_topics(corpus: DataFrame, clusters: int = 30, min_size: int = 40, seed: int = 13, far_sd: float = 2.0):
    """K-means on review vectors; far members and small clusters become topic -1.

    ``clusters`` is the same for every corpus size, so a small corpus can end
    with outliers only.  A review is far when its distance to its
    centre exceeds that cluster's mean distance plus ``far_sd`` deviations.
    Surviving topics are renumbered 0.. by size.  Returns (assignments,
    centres with radius).
    """
    spark = corpus.sparkSession
    data = corpus.withColumn("features", array_to_vector(F.col("vec").cast("array<double>"))).transform(materialise)
    if clusters < 2:
        model_centres = [data.agg(*[F.avg(F.col("vec")[i]) for i in range(len(data.first()["vec"]))]).first()]
        centres = [[float(x) for x in model_centres[0]]]
        data = data.withColumn("_c", F.lit(0))
    else:
        model = KMeans(k=clusters, seed=seed, featuresCol="features", predictionCol="_c", maxIter=100).fit(data)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
        data = model.transform(data)
    cdf = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "_c int, centre array<double>")
    dist = F.sqrt(F.aggregate(F.zip_with(F.col("vec").cast("array<double>"), "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    with_d = data.join(F.broadcast(cdf), "_c").withColumn("_dist", dist)
    stats = with_d.groupBy("_c").agg(F.avg("_dist").alias("_m"), F.stddev_pop("_dist").alias("_s"))
    radius = stats.select("_c", (F.col("_m") + far_sd * F.coalesce("_s", F.lit(0.0))).alias("radius"))
    with_r = with_d.join(radius, "_c").withColumn("_far", F.col("_dist") > F.col("radius"))
    sizes = with_r.filter(~F.col("_far")).groupBy("_c").agg(F.count(F.lit(1)).alias("_size"))
    keep = sizes.filter(F.col("_size") >= min_size)
    renum = keep.withColumn("topic", (F.row_number().over(Window.orderBy(F.col("_size").desc(), F.col("_c"))) - 1)
                            .cast("int"))
    assigned = (with_r.join(F.broadcast(renum.select("_c", "topic")), "_c", "left")
                .withColumn("topic", F.when(F.col("_far") | F.col("topic").isNull(), F.lit(-1)).otherwise(F.col("topic")))
                .select("review_key", "app", "platform", "month", "rating", "text", "topic"))
    kept_centres = (cdf.join(renum.select("_c", "topic"), "_c").join(radius, "_c")
                    .select("topic", "centre", "radius"))
    return assigned, kept_centres


def topic_keywords_frame(assigned: DataFrame, stop: list[str], top: int = 15) -> DataFrame:
    """Class-based TF-IDF of 1-3-grams per topic: sqrt(tf / topic total) x ln(1 + A / f)."""
    counts = text.term_counts(assigned.select("review_key", "text"), "review_key", stop, 1, 3)
    per_topic = (counts.join(assigned.select("review_key", "topic"), "review_key")
                 .groupBy("topic", "term").agg(F.sum("tf").alias("tf")))
    totals = per_topic.groupBy("topic").agg(F.sum("tf").alias("_total"))
    avg_total = totals.agg(F.avg("_total").alias("_A"))
    freq = per_topic.groupBy("term").agg(F.sum("tf").alias("_f"))
    w = (attach_scalars(per_topic.join(totals, "topic").join(freq, "term"), avg_total)
         .withColumn("weight", F.sqrt(F.col("tf") / F.col("_total")) * F.log(1 + F.col("_A") / F.col("_f"))))
    return w.select("topic", "term", "weight")


def topic_keywords_top(weights: DataFrame, top: int = 15) -> DataFrame:
    ranked = top_n(weights, ["topic"], [F.col("weight").desc(), F.col("term")], top)
    return ranked.select("topic", "rank", F.regexp_replace("term", " ", "_").alias("keyword"), "weight")


def topic_train_job(spark: SparkSession, data_dir: str, model_root: str | None = None) -> DataFrame:
    """Fit topics on negative reviews, name them by keywords, map to curated groups and save."""
    corpus = topic_corpus(spark, data_dir)
    assigned, centres = fit_topics(corpus)
    assigned = assigned.transform(materialise)
    stop = text.lexicon_set(table(spark, data_dir, "lexicon"), "stop")
    kw = topic_keywords_top(topic_keywords_frame(assigned, stop))
    kw_lists = kw.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "keyword"))).alias("_k")) \
        .select("topic", F.transform("_k", lambda x: x["keyword"]).alias("keywords"))
    groups = table(spark, data_dir, "topic_groups").select("topic", "group_name")
    counts = assigned.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"))
    out = (counts.join(kw_lists, "topic", "left").join(F.broadcast(groups), "topic", "left")
           .withColumn("group_name", F.when(F.col("topic") == -1, F.lit("outlier")).otherwise(F.col("group_name")))
           .select("topic", "reviews", "keywords", "group_name"))
    root = model_root or shared_dir(spark, f"topics-{uuid.uuid4().hex[:8]}")
    version = f"v{dt.date.today()}"
    centres.write.mode("overwrite").parquet(os.path.join(root, version, "centres"))
    kw.write.mode("overwrite").parquet(os.path.join(root, version, "keywords"))
    out.write.mode("overwrite").parquet(os.path.join(root, version, "topics"))
    return spark.read.parquet(os.path.join(root, version, "topics"))


def assign_topics(corpus: DataFrame, centres: DataFrame, groups: DataFrame) -> DataFrame:
    """Nearest stored centre (ties smaller topic), or -1 beyond its radius; group name attached.

    The centre table holds at most the fitted number of topics, so it is broadcast.
    """
    dist = F.sqrt(F.aggregate(F.zip_with(F.col("vec").cast("array<double>"), "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    near = corpus.select("review_key", "vec").join(F.broadcast(centres), how="inner").withColumn("_d", dist)
    best = top_n(near, ["review_key"], [F.col("_d"), F.col("topic")], 1, "_r")
    out = best.select("review_key", F.when(F.col("_d") > F.col("radius"), F.lit(-1)).otherwise(F.col("topic"))
                      .cast("int").alias("topic"))
    missing = corpus.select("review_key").join(out, "review_key", "left_anti").withColumn("topic", F.lit(-1))
    return (out.unionByName(missing).join(F.broadcast(groups.select("topic", "group_name")), "topic", "left")
            .withColumn("group_name", F.when(F.col("topic") == -1, F.lit("outlier")).otherwise(F.col("group_name")))
            .select("review_key", "topic", "group_name"))


def _trained_topics(spark, data_dir):
    corpus = topic_corpus(spark, data_dir).transform(materialise)
    _, centres = fit_topics(corpus)
    return corpus, centres.transform(materialise)


def topic_assign_job(spark: SparkSession, data_dir: str, model_root: str | None = None, version: str | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Assign each negative review to its nearest saved topic or the outlier topic, with its group.

    Reads the latest version below ``model_root`` unless one is named.
    Without a model folder, topics are first trained from the same data.
    """
    if model_root is None:
        model_root = shared_dir(spark, f"topics-{uuid.uuid4().hex[:8]}")
        topic_train_job(spark, data_dir, model_root)
    version = version or modelling.latest_version(spark, model_root)
    centres = spark.read.parquet(os.path.join(model_root, version, "centres"))
    corpus = topic_corpus(spark, data_dir).transform(materialise)
    out = assign_topics(corpus, centres, table(spark, data_dir, "topic_groups"))
    if output_dir:
        out.write.mode("overwrite").parquet(os.path.join(output_dir, "topic_assignments"))
        summary = out.groupBy("topic").agg(F.count(F.lit(1)).alias("reviews"))
        share = out.agg(F.avg((F.col("topic") != -1).cast("double")).alias("non_outlier_share"))
        attach_scalars(summary, share).orderBy(F.col("reviews").desc()).write.mode("overwrite").parquet(
            os.path.join(output_dir, "topic_summary"))
        return spark.read.parquet(os.path.join(output_dir, "topic_assignments"))
    return out


def _assigned_corpus(spark, data_dir):
    corpus, centres = _trained_topics(spark, data_dir)
    topics = assign_topics(corpus, centres, table(spark, data_dir, "topic_groups"))
    return corpus.join(topics.select("review_key", "topic"), "review_key")


def topic_keywords(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Top class-TF-IDF keywords of each assigned topic (outliers included)."""
    stop = text.lexicon_set(table(spark, data_dir, "lexicon"), "stop")
    return topic_keywords_top(topic_keywords_frame(_assigned_corpus(spark, data_dir), stop), top)


def topic_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of topics' keyword weights and each topic's nearest topic.

    Topics number at most 30, so the per-term topic pairs are bounded.
    """
    stop = text.lexicon_set(table(spark, data_dir, "lexicon"), "stop")
    w = topic_keywords_frame(_assigned_corpus(spark, data_dir), stop).filter(F.col("topic") != -1).transform(materialise)
    norms = w.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("_n"))
    a = w.select(F.col("topic").alias("topic_a"), "term", F.col("weight").alias("_wa"))
    b = w.select(F.col("topic").alias("topic_b"), "term", F.col("weight").alias("_wb"))
    dots = (a.join(b, "term").filter(F.col("topic_a") != F.col("topic_b"))
            .groupBy("topic_a", "topic_b").agg(F.sum(F.col("_wa") * F.col("_wb")).alias("_dot")))
    topics = norms.select("topic")
    pairs = (topics.select(F.col("topic").alias("topic_a"))
             .join(topics.select(F.col("topic").alias("topic_b")), F.col("topic_a") != F.col("topic_b")))
    na = norms.select(F.col("topic").alias("topic_a"), F.col("_n").alias("_na"))
    nb = norms.select(F.col("topic").alias("topic_b"), F.col("_n").alias("_nb"))
    cos = (pairs.join(dots, ["topic_a", "topic_b"], "left").join(na, "topic_a").join(nb, "topic_b")
           .withColumn("cosine", F.coalesce(F.col("_dot"), F.lit(0.0)) / (F.col("_na") * F.col("_nb"))))
    best = top_n(cos, ["topic_a"], [F.col("cosine").desc(), F.col("topic_b")], None, "_r")
    return best.select("topic_a", "topic_b", "cosine", (F.col("_r") == 1).cast("int").alias("nearest"))


def topic_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-rated reviews per topic group and month: count, mean rating, mean sentiment."""
    scores = scored_reviews(spark, data_dir)
    corpus, centres = _trained_topics(spark, data_dir)
    topics = assign_topics(corpus, centres, table(spark, data_dir, "topic_groups"))
    return report.topic_month_summary(clean_reviews(spark, data_dir), topics, scores)


def monthly_report_job(spark: SparkSession, data_dir: str, start: str = "2021-01", run_date: str = "2025-01-01",
                       output_dir: str | None = None) -> DataFrame:
    """Per app, platform and complete month: reviews, mean rating, negative reviews and sentiment index."""
    reviews = clean_reviews(spark, data_dir).transform(materialise)
    end = run_date[:7]
    scores = scored_reviews(spark, data_dir)
    ratings = report.monthly_ratings(reviews, start, end)
    sent = report.monthly_sentiment(scores, start, end).select(
        "app", "platform", "month", F.col("negative").alias("negative_reviews"), F.col("index_all").alias("sentiment_index"))
    out = ratings.join(sent, ["app", "platform", "month"], "left").select(
        "app", "platform", "month", "reviews", "mean_rating",
        F.coalesce("negative_reviews", F.lit(0)).cast("long").alias("negative_reviews"), "sentiment_index")
    if output_dir:
        report.review_overview(reviews, run_date).write.mode("overwrite").parquet(os.path.join(output_dir, "review_overview"))
        report.rating_shares(reviews, _months_ago(run_date, 12), run_date).write.mode("overwrite").parquet(
            os.path.join(output_dir, "rating_shares"))
        report.monthly_sentiment(scores, start, end).write.mode("overwrite").parquet(
            os.path.join(output_dir, "monthly_sentiment"))
        corpus, centres = _trained_topics(spark, data_dir)
        topics = assign_topics(corpus, centres, table(spark, data_dir, "topic_groups"))
        report.topic_month_summary(reviews, topics, scores).write.mode("overwrite").parquet(
            os.path.join(output_dir, "topic_month_summary"))
        out.write.mode("overwrite").parquet(os.path.join(output_dir, "monthly_report"))
        return spark.read.parquet(os.path.join(output_dir, "monthly_report"))
    return out


def _months_ago(run_date: str, n: int) -> str:
    y, m = int(run_date[:4]), int(run_date[5:7])
    total = y * 12 + m - 1 - n
    return f"{total // 12:04d}-{total % 12 + 1:02d}-01"


def labelled_text_classifier_job(spark: SparkSession, data_dir: str, seed: int = 0,
                                 model_root: str | None = None) -> DataFrame:
    """Logistic head on supplied review vectors against hand labels; every vectorised review scored."""
    vecs = table(spark, data_dir, "review_vectors").withColumn(
        "features", array_to_vector(F.col("vec").cast("array<double>")))
    labels = single_labels(table(spark, data_dir, "review_labels"))
    rows = vecs.join(labels, "review_id")
    split = modelling.stratified_holdout(rows, "review_id", "label", 0.2, seed, "_test").transform(materialise)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)
    model = lr.fit(split.filter("_test = 0").withColumn("label", F.col("label").cast("double")))
    test = model.transform(split.filter("_test = 1"))
    acc = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"))
    root = model_root or shared_dir(spark, f"vector-head-{uuid.uuid4().hex[:8]}")
    model.write().overwrite().save(os.path.join(root, "model"))
    acc.write.mode("overwrite").parquet(os.path.join(root, "test_accuracy"))
    scored = model.transform(vecs).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("review_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))
