"""Backtests of lists and forecasts, on made-up rows and on the small tables."""

import datetime as dt

from basketflow.operators import text
from basketflow.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_review_counts_a_term_once(spark):
    reviews = spark.createDataFrame([("a", "2024-12", "app crash crash crash"), ("a", "2024-12", "fine"), ("a", "2024-11", "app fine"),
                                     ("a", "2023-11", "crash"), ("b", "2024-01", "crash")], "app string, month string, text string")
    assert rows(text.rising_terms(reviews, ["app"], "2024-12", 2)) == [("a", 1, "crash", 1, 0, 0.5), ("a", 2, "crash crash", 1, 0, 0.5)]
