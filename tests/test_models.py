"""Fitted-model jobs: repeatable splits, ordered clusters, evaluation tables and save/load."""

import random

from pyspark.sql import functions as F

from basketflow.operators import modelling


def test_stratified_holdout_keeps_label_shares(spark):
    rows = [(i, 1 if i % 4 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "customer_id long, label int")
    held = modelling.stratified_holdout(df, "customer_id", "label", 0.2, seed=0, out="h")
    counts = {(r.label, r.h): r["count"] for r in held.groupBy("label", "h").count().collect()}
    assert counts[(1, 1)] == 50 and counts[(0, 1)] == 150
    again = modelling.stratified_holdout(df, "customer_id", "label", 0.2, seed=0, out="h")
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, again.collect()))


def test_threshold_sweep_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 3)) for _ in range(300)] + [(1, 1.0), (0, 0.0)]
    df = spark.createDataFrame(rows, "label int, score double")
    got = {round(r.threshold, 2): (r.value, r.chosen) for r in modelling.threshold_sweep(df, "accuracy").collect()}
    best, first = -1.0, None
    for i in range(100):
        t = i / 100
        acc = sum((s > t) == (y == 1) for y, s in rows) / len(rows)
        assert abs(got[round(t, 2)][0] - acc) < 1e-12
        if acc > best + 1e-15:
            best, first = acc, round(t, 2)
    assert [t for t, (_, c) in got.items() if c == 1] == [first]


def test_scores_on_a_threshold_are_not_above_it(spark):
    df = spark.createDataFrame([(0, 0.07), (0, 0.14), (1, 0.28), (1, 0.9)], "label int, score double")
    got = {r.threshold: r.value for r in modelling.threshold_sweep(df, "accuracy").collect()}
    assert (got[0.07], got[0.14], got[0.28]) == (0.75, 1.0, 0.75)


def test_evaluation_uses_hand_labels(spark, sf_dir):
    from basketflow.plans import sentiment
    scores = sentiment.hand_label_scores(spark, sf_dir)
    labelled = spark.read.parquet(f"{sf_dir}/review_labels.parquet").select("review_id").distinct().count()
    assert 0 < scores.count() < labelled
    assert scores.filter("label not in (0, 1) or score not between 0 and 1").count() == 0


def test_classification_report(spark):
    rows = [(1, 1), (1, 0), (0, 0), (0, 0), (2, 1)]
    df = spark.createDataFrame(rows, "actual int, predicted int")
    rep = {r["class"]: r for r in modelling.classification_report(df).collect()}
    assert rep["0"].precision == 2 / 3 and rep["0"].recall == 1.0
    assert rep["1"].precision == 0.5 and rep["1"].recall == 0.5
    assert rep["2"].precision == 0.0 and rep["2"].f1 == 0.0 and rep["2"].support == 1
    assert rep["accuracy"].precision == 0.6 and rep["accuracy"].support == 5


def test_score_distribution_zero_filled(spark):
    df = spark.createDataFrame([(0, 0.05), (1, 1.0), (1, 0.95)], "label int, score double")
    out = {(r.label, r.bin): r.rows for r in modelling.score_distribution(df).collect()}
    assert len(out) == 20 and out[(1, 9)] == 2 and out[(0, 0)] == 1 and out[(0, 9)] == 0


def test_rfm_clusters_are_ordered_intervals(spark, sf_dir):
    from basketflow.plans.clusters import rfm_clusters
    from basketflow.plans.orders import rfm
    clusters = rfm_clusters(spark, sf_dir).join(rfm(spark, sf_dir), "customer_id").cache()
    for col, desc in (("r", True), ("f", False), ("m", False)):
        spans = sorted((r.c, r.lo, r.hi) for r in clusters.groupBy(F.col(f"{col}_cluster").alias("c"))
                       .agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect())
        bounds = [(lo, hi) for _, lo, hi in spans]
        ordered = bounds if not desc else bounds[::-1]
        for (lo1, hi1), (lo2, hi2) in zip(ordered, ordered[1:]):
            assert hi1 < lo2
