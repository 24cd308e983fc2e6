"""Fold ensemble and regression of return days, on the small tables and on made-up rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from basketflow.operators import modelling


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_folds_share_out_every_class(spark):
    df = spark.createDataFrame([(i, i % 3 if i < 50 else 7) for i in range(61)], "customer_id long, class int")
    dealt = modelling.balanced_folds(df, "customer_id", "class", 5)
    for label in (0, 1, 2, 7):
        sizes = [dealt.filter((F.col("class") == label) & (F.col("fold") == f)).count() for f in range(5)]
        assert sum(sizes) == df.filter(F.col("class") == label).count() and max(sizes) - min(sizes) <= 1
    assert rows(dealt) == rows(modelling.balanced_folds(df.repartition(7), "customer_id", "class", 5))


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 5.0)], "d int, p double")
    row = modelling.regression_metrics(df, "d", "p").first()
    assert row["rows"] == 3 and abs(row["r2"] - (1 - 4 / 2)) < 1e-9 and abs(row["mean_error"] - 2 / 3) < 1e-9
    assert modelling.regression_metrics(df.limit(1), "d", "p").first()["r2"] is None
