"""Text cleaning for translation and the store of translations. All texts are made up for the tests."""

import datetime as dt
import os
import unicodedata

import pytest
from basketflow.plans import reviews
from basketflow.sources.tables import ANDROID_REVIEWS

LEXICON = [("slang", "u", "you"), ("slang", "thx", "thanks u"), ("slang", "u too", "same"), ("slang", "u too", "the same"),
           ("slang", "gone", ""), ("slang", "empty", None), ("stop", "the", None)]


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "id int, text string")


@pytest.fixture
def review_dir(spark, tmp_path):
    """Three texts, one of them twice."""
    rows = [(f"r{i}", f"user{i}", "", text, 5, 0, "", dt.datetime(2024, 5, 1 + i), None, None, "shop")
            for i, text in enumerate(["Tốt", "tốt", "Tốt", "quá  chậm"])]
    spark.createDataFrame(rows, ANDROID_REVIEWS).write.parquet(str(tmp_path / "data" / "android_reviews.parquet"))
    for name, schema in (("ios_reviews", "title string, user_name string, is_edited boolean, review string, date string, rating int, "
                          "developer_response struct<id:bigint,body:string,modified:string>, app string"),
                         ("lexicon", "kind string, term string, replacement string, weight double")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    return str(tmp_path / "data")


def test_ratings_without_comment_go(spark):
    given = [("a", "good", 5), ("a", "good", 5), ("b", None, 1), ("c", "", 1), ("d", "nan", 2), (None, "  ", None), ("e", "NaN", 3)]
    found = reviews.read_rating_comments(spark.createDataFrame(given, "USER_NAME string, RATING_COMMENT string, RATING_POINT int"))
    assert found.columns == ["user_name", "review", "rating"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([given[0], given[1], given[5], given[6]], key=str)
