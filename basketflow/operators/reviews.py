"""Landing of the two app-store review feeds into one clean review table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.text import fold_accents

UNIFIED_COLUMNS = ["review_key", "user_name", "text", "rating", "review_ts", "month", "app", "platform"]


def parse_store_date(col: str) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss', or a 17-character 'yy-MM-dd HH:mm:ss' read with '20' prefixed."""
    c = F.col(col)
    full = F.when(F.length(c) == 17, F.concat(F.lit("20"), c)).otherwise(c)
    return F.when(full.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                  F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss"))).cast("timestamp_ntz")


def union_reviews(android: DataFrame, ios: DataFrame) -> DataFrame:
    """Both feeds on one schema with a parsed timestamp; rows keep unparseable dates as NULL."""
    a = android.select(
        F.col("review_id").alias("review_key"), "user_name", F.col("content").alias("text"),
        F.col("score").alias("rating"), F.col("at").cast("timestamp_ntz").alias("review_ts"), "app",
        F.lit("android").alias("platform"), F.col("at").cast("string").alias("raw_date"))
    i = ios.select(
        F.lit(None).cast("string").alias("review_key"), "user_name", F.col("review").alias("text"), "rating",
        parse_store_date("date").alias("review_ts"), "app", F.lit("ios").alias("platform"),
        F.col("date").alias("raw_date"))
    return a.unionByName(i).withColumn("month", F.date_format("review_ts", "yyyy-MM"))


def developer_responses(ios: DataFrame) -> DataFrame:
    """Answered iOS reviews with the response's fields as columns ``response_*``."""
    fields = ios.schema["developer_response"].dataType.fieldNames()
    return (ios.filter(F.col("developer_response").isNotNull())
            .select("app", "user_name", "date", F.col("review").alias("text"),
                    *[F.col(f"developer_response.{f}").alias(f"response_{f}") for f in fields]))


def has_text(col: str = "text") -> F.Column:
    return F.col(col).isNotNull() & (F.trim(F.regexp_replace(F.col(col), r"\s", " ")) != "")


def dated_reviews(unified: DataFrame) -> DataFrame:
    """Rows with text and a parsed date; iOS rows get a key from user, month and text."""
    ok = unified.filter(has_text() & F.col("review_ts").isNotNull())
    ios_key = F.concat(F.lit("ios-"), F.sha2(F.concat_ws("\u0001", "user_name", "month", "text"), 256).substr(1, 24))
    return ok.withColumn("review_key", F.coalesce(F.col("review_key"), ios_key))


def quarantined_reviews(unified: DataFrame) -> DataFrame:
    """Rows with text whose date could not be parsed."""
    return unified.filter(has_text() & F.col("review_ts").isNull())


def _spam_key(col: str) -> F.Column:
    return F.lower(fold_accents(F.regexp_replace(F.col(col), r"^\s+", "")))


def spam_reasons(reviews: DataFrame, prefixes: list[str], users: list[str]) -> DataFrame:
    """Each review with its spam reason ('text', 'user', 'anonymous') or NULL."""
    pfx = [p.lower() for p in prefixes]
    usr = [u.lower() for u in users]

    def starts(col):
        key = _spam_key(col)
        conds = [F.startswith(key, F.lit(p)) for p in pfx]
        return F.coalesce(reduce(lambda x, y: x | y, conds), F.lit(False)) if conds else F.lit(False)

    anon = F.coalesce(_spam_key("user_name").isin(usr), F.lit(False)) if usr else F.lit(False)
    reason = (F.when(starts("text"), F.lit("text"))
              .when(starts("user_name"), F.lit("user"))
              .when(anon, F.lit("anonymous")))
    return reviews.withColumn("reason", reason)


def spam_terms(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    """Folded spam prefixes and spam user names from the (fixed, small) lexicon table."""
    rows = (lexicon.filter(F.col("kind").isin("spam_prefix", "spam_user"))
            .select("kind", F.lower(fold_accents(F.col("term"))).alias("term")).distinct().collect())
    return ([r.term for r in rows if r.kind == "spam_prefix"], [r.term for r in rows if r.kind == "spam_user"])


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (user_name, month, text): the earliest, then by platform and review_key.

    A min over a struct is a plain aggregate with a map-side combine, so a
    group of many copies never gathers in one task.
    """
    best = F.min(F.struct("review_ts", "platform", "review_key", "app", "rating")).alias("_best")
    return (reviews.groupBy("user_name", "month", "text")
            .agg(best, F.count(F.lit(1)).alias("count"))
            .select("user_name", "month", "text", "_best.review_ts", "_best.platform", "_best.app",
                    "_best.rating", "_best.review_key", "count"))


def ingest_reviews(android: DataFrame, ios: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Unified, dated, spam-free reviews with one row per (user, month, text)."""
    dated = dated_reviews(union_reviews(android, ios))
    prefixes, users = spam_terms(lexicon)
    clean = spam_reasons(dated, prefixes, users).filter(F.col("reason").isNull()).drop("reason")
    return dedupe_reviews(clean).select(*UNIFIED_COLUMNS)
