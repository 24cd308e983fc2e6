"""Declared schemas for every input table and a reader that applies them.

Reading with a declared schema keeps types stable from run to run (no
inference pass over the files) and lets Catalyst prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("line_id", T.LongType()), ("order_id", T.LongType()), ("customer_id", T.LongType()),
    ("order_ts", _NTZ), ("loaded_at", _NTZ), ("channel", T.StringType()),
    ("store_id", T.LongType()), ("product_id", T.LongType()), ("item_name", T.StringType()),
    ("size", T.StringType()), ("category_id", T.IntegerType()), ("quantity", T.DoubleType()),
    ("amount", T.LongType()), ("is_main", T.IntegerType()),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()), ("item_name", T.StringType()), ("size", T.StringType()),
    ("category_id", T.IntegerType()), ("category_name", T.StringType()),
    ("list_price", T.LongType()), ("launched_on", T.DateType()), ("retired_on", T.DateType()),
)

# The ingredient and style flags, in the order tags are listed.
FLAG_COLUMNS = ["coffee", "tea", "cocoa", "dairy", "fruit", "syrup", "foam", "jelly",
                "blended", "served_hot", "served_iced", "pastry", "savoury", "vegan"]

PRODUCT_FLAGS = _schema(("item_name", T.StringType()),
                        *[(name, T.IntegerType()) for name in FLAG_COLUMNS])

MEMBERS = _schema(
    ("member_id", T.LongType()), ("cohort", T.StringType()), ("joined_at", _NTZ),
    ("home_store_id", T.LongType()), ("birth_year", T.IntegerType()), ("gender", T.StringType()),
)

IDENTITY_LINKS = _schema(
    ("link_id", T.LongType()), ("member_id", T.LongType()), ("kind", T.StringType()),
    ("value", T.StringType()), ("seen_at", _NTZ),
)

SERVED_RECS = _schema(
    ("customer_id", T.LongType()), ("served_on", T.DateType()), ("list_kind", T.StringType()),
    ("rank", T.IntegerType()), ("product_id", T.LongType()),
)

ANDROID_REVIEWS = _schema(
    ("review_id", T.StringType()), ("user_name", T.StringType()), ("user_image", T.StringType()),
    ("content", T.StringType()), ("score", T.IntegerType()), ("thumbs_up", T.IntegerType()),
    ("app_version", T.StringType()), ("at", _NTZ), ("reply_content", T.StringType()),
    ("replied_at", _NTZ), ("app", T.StringType()),
)

DEVELOPER_RESPONSE = _schema(("id", T.LongType()), ("body", T.StringType()),
                             ("modified", T.StringType()))

IOS_REVIEWS = _schema(
    ("title", T.StringType()), ("user_name", T.StringType()), ("is_edited", T.BooleanType()),
    ("review", T.StringType()), ("date", T.StringType()), ("rating", T.IntegerType()),
    ("developer_response", DEVELOPER_RESPONSE), ("app", T.StringType()),
)

REVIEW_LABELS = _schema(
    ("review_id", T.StringType()), ("label", T.IntegerType()), ("annotator", T.StringType()),
    ("labelled_at", _NTZ),
)

REVIEW_VECTORS = _schema(
    ("review_id", T.StringType()), ("encoder", T.StringType()),
    ("vec", T.ArrayType(T.FloatType())),
)

LEXICON = _schema(("kind", T.StringType()), ("term", T.StringType()),
                  ("replacement", T.StringType()), ("weight", T.DoubleType()))

TOPIC_GROUPS = _schema(("topic", T.IntegerType()), ("group_name", T.StringType()),
                       ("group_content", T.StringType()))

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "product_flags": PRODUCT_FLAGS,
    "members": MEMBERS,
    "identity_links": IDENTITY_LINKS,
    "served_recs": SERVED_RECS,
    "android_reviews": ANDROID_REVIEWS,
    "ios_reviews": IOS_REVIEWS,
    "review_labels": REVIEW_LABELS,
    "review_vectors": REVIEW_VECTORS,
    "lexicon": LEXICON,
    "topic_groups": TOPIC_GROUPS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
