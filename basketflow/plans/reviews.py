"""Review landing, text-rule and report queries over the two store feeds."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.frames import materialise

from basketflow.operators import report, reviews, text
from basketflow.plans.common import table
from basketflow.session import shared_dir
from basketflow.sources import sinks
from basketflow.sources.sinks import publish_table


def _feeds(spark, data_dir):
    return table(spark, data_dir, "android_reviews"), table(spark, data_dir, "ios_reviews")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    android, ios = _feeds(spark, data_dir)
    return reviews.ingest_reviews(android, ios, table(spark, data_dir, "lexicon"))


def review_ingest_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """One clean review table from both feeds: unified, dated, spam-free, one row per review.

    With ``output_dir`` the clean table is written partitioned by month,
    rows with unparseable dates to a quarantine table, and developers'
    responses to a flat table of their own.
    """
    android, ios = _feeds(spark, data_dir)
    clean = reviews.ingest_reviews(android, ios, table(spark, data_dir, "lexicon"))
    if output_dir:
        quarantine = reviews.quarantined_reviews(reviews.union_reviews(android, ios))
        publish_table(quarantine, os.path.join(output_dir, "review_quarantine"))
        publish_table(reviews.developer_responses(ios), os.path.join(output_dir, "developer_responses"))
        publish_table(clean, os.path.join(output_dir, "reviews"), partition_by=["month"])
        return spark.read.parquet(os.path.join(output_dir, "reviews")).select(*reviews.UNIFIED_COLUMNS)
    return clean


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per user, month and text across both stores, the earliest."""
    android, ios = _feeds(spark, data_dir)
    dated = reviews.dated_reviews(reviews.union_reviews(android, ios))
    return reviews.dedupe_reviews(dated).drop("review_key")


def drop_spam_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The removed spam rows with the reason each was removed."""
    android, ios = _feeds(spark, data_dir)
    dated = reviews.dated_reviews(reviews.union_reviews(android, ios))
    prefixes, users = reviews.spam_terms(table(spark, data_dir, "lexicon"))
    return (reviews.spam_reasons(dated, prefixes, users).filter(F.col("reason").isNotNull())
            .select("review_key", "user_name", "platform", "reason"))


def _lexicon(spark, data_dir):
    """The lexicon's rules, read once per query."""
    return text.collect_lexicon(table(spark, data_dir, "lexicon"))


def _android_text(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "android_reviews").dropDuplicates(["review_id"])


def expand_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased review text with contractions expanded."""
    rules = text.lexicon_map(_lexicon(spark, data_dir), "contraction")
    rows = _android_text(spark, data_dir).filter(F.col("content").isNotNull())
    return rows.select("review_id", text.expand_contractions(F.lower("content"), rules).alias("text"))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned word tokens without stop words, negations kept."""
    lex = _lexicon(spark, data_dir)
    stop, negs = text.lexicon_set(lex, "stop"), text.lexicon_set(lex, "negation")
    return expand_contractions(spark, data_dir).select(
        "review_id", text.clean_tokens(F.col("text"), stop, negs).alias("tokens"))


def lemmatise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens replaced by their lemma from the lexicon."""
    return text.lemmatise(clean_tokens(spark, data_dir), "review_id", table(spark, data_dir, "lexicon"))


def keep_dictionary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary tokens only, fillers dropped, empty reviews removed."""
    return text.keep_dictionary_words(lemmatise(spark, data_dir), "review_id", table(spark, data_dir, "lexicon"))


def correct_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case clean text with slang words and pairs replaced."""
    slang = text.lexicon_map(_lexicon(spark, data_dir), "slang")
    rows = _android_text(spark, data_dir).filter(F.col("content").isNotNull() & (F.col("content") != ""))
    return text.correct_slang(rows.select("review_id", "content"), "content", slang).select("review_id", "text")


def _slang_tokens(spark, data_dir) -> DataFrame:
    return correct_slang(spark, data_dir).select(
        "review_id", F.filter(F.split("text", " "), lambda t: t != "").alias("_tokens"))


def count_lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative and profane word and pair hits per review."""
    lex = _lexicon(spark, data_dir)
    kinds = {k: text.lexicon_set(lex, k) for k in ("positive", "negative", "profanity")}
    toks = F.col("_tokens")
    return _slang_tokens(spark, data_dir).select(
        "review_id", F.size(toks).cast("int").alias("tokens"),
        text.count_hits(toks, kinds["positive"]).alias("positive_hits"),
        text.count_hits(toks, kinds["negative"]).alias("negative_hits"),
        text.count_hits(toks, kinds["profanity"]).alias("profanity_hits"))


def opinion_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """(positive - negative - 2 x profane hits) / tokens per review."""
    hits = count_lexicon_hits(spark, data_dir)
    score = (F.col("positive_hits") - F.col("negative_hits") - 2 * F.col("profanity_hits")) / F.col("tokens")
    return hits.select("review_id", F.when(F.col("tokens") == 0, F.lit(None)).otherwise(score).alias("score"))


def valence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based compound, positive, negative and neutral shares per review."""
    lex = _lexicon(spark, data_dir)
    scored = text.valence(_slang_tokens(spark, data_dir), "_tokens", text.lexicon_weights(lex, "valence"),
                          text.lexicon_weights(lex, "booster"), text.lexicon_set(lex, "negation"))
    return scored.select("review_id", "compound", "pos", "neg", "neu")


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-or-not votes from rating, lexicon hits and valence, with a soft label."""
    hits = count_lexicon_hits(spark, data_dir)
    val = valence_score(spark, data_dir).select("review_id", "compound")
    ratings = _android_text(spark, data_dir).select("review_id", "score")
    j = hits.join(val, "review_id").join(ratings, "review_id")
    votes = ((F.col("score") <= 3).cast("int")
             + ((F.col("negative_hits") > 0) & (F.col("positive_hits") == 0)).cast("int")
             + (F.col("compound") < -0.05).cast("int"))
    return j.select("review_id", votes.cast("int").alias("votes"), (votes >= 2).cast("int").alias("label"),
                    (votes / F.lit(3.0)).alias("soft_label"))


def tfidf_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """TF-IDF weights of 1- to 5-word terms over the clean review texts."""
    docs = clean_reviews(spark, data_dir).select("review_key", "text").transform(materialise)
    stop = text.lexicon_set(_lexicon(spark, data_dir), "stop")
    vocab = text.tfidf_fit(docs, "review_key", stop).transform(materialise)
    if output_dir:
        publish_table(vocab, os.path.join(output_dir, "tfidf_vocabulary"))
    return text.tfidf_transform(docs, "review_key", vocab, stop)


def negative_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-rated reviews lower-cased, contractions expanded, stripped to words, spaces and commas."""
    rules = text.lexicon_map(_lexicon(spark, data_dir), "contraction")
    low = clean_reviews(spark, data_dir).filter(F.col("rating") < 3)
    stripped = text.strip_to_words(text.expand_contractions(F.lower("text"), rules))
    return (low.select("review_key", "app", "platform", "month", "rating", stripped.alias("text"))
            .filter(F.col("text") != ""))


def rising_complaints(spark: SparkSession, data_dir: str, run_date: str = "2025-01-01", top: int = 20) -> DataFrame:
    """Words and phrases that rose most in each app's negative reviews in the last complete month before ``run_date``."""
    last = dt.date.fromisoformat(str(run_date)).replace(day=1) - dt.timedelta(days=1)
    stop = text.lexicon_set(_lexicon(spark, data_dir), "stop")
    return text.rising_terms(negative_corpus(spark, data_dir), stop, f"{last:%Y-%m}", top)


def review_overview(spark: SparkSession, data_dir: str, end: str = "2025-01-01") -> DataFrame:
    """Review count and mean rating, all time and over the last twelve complete months."""
    return report.review_overview(clean_reviews(spark, data_dir), end)


def monthly_ratings(spark: SparkSession, data_dir: str, start: str = "2021-01", end: str = "2025-01") -> DataFrame:
    """Monthly review count and mean rating with empty months shown."""
    return report.monthly_ratings(clean_reviews(spark, data_dir), start, end)


def rating_shares(spark: SparkSession, data_dir: str, start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """Count and share of each star rating per app and platform."""
    return report.rating_shares(clean_reviews(spark, data_dir), start, end)


def read_rating_comments(ratings: DataFrame) -> DataFrame:
    """In-app ratings that have a comment, in the review jobs' columns, from the rating system's table."""
    comment = F.col("RATING_COMMENT")
    return (ratings.filter(comment.isNotNull() & ~comment.isin("", "nan"))
            .select(F.col("USER_NAME").alias("user_name"), comment.alias("review"), F.col("RATING_POINT").alias("rating")))


def tsv_roundtrip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Reviews handed to other programs as tab-separated UTF-16 files, as read back from these files."""
    path = os.path.join(output_dir or shared_dir(spark, f"reviews-{uuid.uuid4().hex[:8]}"), "reviews_tsv")
    rows = _android_text(spark, data_dir).select("review_id", "user_name", "content", "score", "at", "app")
    return sinks.tsv_roundtrip(rows, path, "UTF-16")
