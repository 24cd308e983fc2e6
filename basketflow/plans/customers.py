"""Member-level queries: identity groups, imputation, outliers, segments and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import churn, customers, features, recommend
from basketflow.plans.churn import churn_training_set
from basketflow.plans.common import DEFAULT_AS_OF, conformed, raw_lines, table


def identity_resolution(spark: SparkSession, data_dir: str, max_members: int = 50) -> DataFrame:
    """Accounts of one person grouped through shared contact points."""
    return customers.identity_groups(table(spark, data_dir, "members"), table(spark, data_dir, "identity_links"),
                                     max_members)


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender marker and donor birth years for members."""
    return customers.impute_members(table(spark, data_dir, "members"))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals flagged by the three-sigma and 1.5 IQR rules."""
    return customers.flag_outliers(conformed(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn rate, weight of evidence and information value of cohort and gender."""
    flags = churn.churn_flags(features.until(conformed(spark, data_dir), as_of), as_of).select("customer_id", "churn")
    pop = flags.join(table(spark, data_dir, "members").select(F.col("member_id").alias("customer_id"), "cohort",
                                                              "gender"), "customer_id")
    return customers.information_value(pop, ["cohort", "gender"], "churn")


def rebalance(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Churn training customers under-sampled to equal class counts."""
    return customers.rebalance(churn_training_set(spark, data_dir), "churn", "customer_id", seed)


def single_labels(labels: DataFrame) -> DataFrame:
    """Reviews whose hand labels all agree, with that label."""
    return (labels.groupBy("review_id").agg(F.countDistinct("label").alias("_n"), F.min("label").alias("label"))
            .filter(F.col("_n") == 1).select("review_id", "label"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Hand-labelled reviews split 70/15/15 per label."""
    return customers.stratified_split(single_labels(table(spark, data_dir, "review_labels")), "review_id", "label", seed)


def rfm_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """RFM quintile bands and marketing segment names."""
    return customers.rfm_segments(features.rfm(conformed(spark, data_dir), as_of))


def retention_and_clv(spark: SparkSession, data_dir: str, discount: float = 0.01) -> DataFrame:
    """Monthly churn, retention and a simple lifetime value."""
    return customers.retention_and_clv(conformed(spark, data_dir), discount)


def customer_360(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One profile row per member joining identity group, RFM, churn flags, top item and last purchase."""
    lines = conformed(spark, data_dir)
    members = table(spark, data_dir, "members")
    groups = customers.identity_groups(members, table(spark, data_dir, "identity_links")).select("member_id", "group_id")
    rfm = features.rfm(lines, as_of).withColumnRenamed("customer_id", "member_id")
    flags = (churn.churn_flags(features.until(lines, as_of), as_of)
             .select(F.col("customer_id").alias("member_id"), "alert", "critical", "churn"))
    top = (recommend.favourite_items(features.customer_item_matrix(lines.filter(F.col("is_main") == 1)), 1)
           .select(F.col("customer_id").alias("member_id"), F.col("item").alias("top_item")))
    last = lines.groupBy(F.col("customer_id").alias("member_id")).agg(F.max("order_date").alias("last_order_date"))
    return (members.select("member_id", "cohort").join(groups, "member_id", "left").join(rfm, "member_id", "left")
            .join(flags, "member_id", "left").join(top, "member_id", "left").join(last, "member_id", "left")
            .select("member_id", "cohort", "group_id", "r", "f", "m", "alert", "critical", "churn", "top_item",
                    "last_order_date"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, repeated and quartile profile of every raw purchase-line column."""
    return customers.profile_columns(raw_lines(spark, data_dir))


