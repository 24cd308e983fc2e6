"""Distributed helpers checked against brute force on small rows the test builds, odd rows included."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.functions.scan import last_before, row_positions
from basketflow.operators.cooccurrence import cooccurrence


def test_row_positions_match_window_with_a_hot_group(spark):
    rnd = random.Random(3)
    # One group holds most rows; others are tiny.
    rows = [("hot", i) for i in range(3000)] + [(f"g{j}", rnd.randint(0, 10 ** 6)) for j in range(200)]
    df = spark.createDataFrame(rows, "grp string, id long").repartition(7)
    got = row_positions(df, ["id"], ["grp"], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy("id")) - 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_row_positions_lose_no_row_of_wide_rows(spark):
    # The wide rows fill more partitions than the keys alone, whose small partitions are merged.
    wide = F.array_repeat(F.rand(3), 40).alias("values")
    df = spark.range(150_000).select("id", (F.col("id") % 3).alias("grp"), F.sha2(F.col("id").cast("string"), 256).alias("h"), wide)
    got = row_positions(df, ["h", "id"], ["grp"]).groupBy("grp").agg(F.countDistinct("_pos"), F.min("_pos"), F.max("_pos"))
    assert sorted(map(tuple, got.collect())) == [(g, 50_000, 0, 49_999) for g in range(3)]


def test_last_before_matches_window(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["s1", "s2", "s3"]), i, rnd.choice([None, None, rnd.randint(1950, 2000)]))
            for i in range(2000)]
    df = spark.createDataFrame(rows, "store string, id long, v int").repartition(5)
    got = last_before(df, ["store"], "id", F.col("v"), "prev").select("store", "id", "prev")
    w = Window.partitionBy("store").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("store", "id", F.last("v", ignorenulls=True).over(w).alias("prev"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_cooccurrence_matches_all_pairs(spark):
    rnd = random.Random(7)
    rows = set()
    for c in range(400):
        k = 60 if c == 0 else rnd.randint(0, 6)  # one very large basket
        for item in rnd.sample(range(80), k):
            rows.add((c, item))
    df = spark.createDataFrame(sorted(rows), "customer long, item long")
    got = {(r.item_a, r.item_b): r.shared for r in cooccurrence(df, "customer", "item", 4).collect()}
    baskets = {}
    for c, i in rows:
        baskets.setdefault(c, set()).add(i)
    want = {}
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_balanced_groups_split_large_cohorts(spark):
    from basketflow.operators.cleaning import balanced_groups
    rows = [(i, "loyal") for i in range(1, 26)] + [(100 + i, None) for i in range(3)]
    out = {r.customer_id: r.group_name for r in balanced_groups(
        spark.createDataFrame(rows, "customer_id long, cohort string"), limit=10).collect()}
    sizes = {}
    for g in out.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert sizes == {"loyal_1": 9, "loyal_2": 8, "loyal_3": 8, "none": 3}
    assert out[1] == "loyal_1" and out[25] == "loyal_3"


def test_sample_prototypes_per_stratum_counts(spark, sf_dir):
    from basketflow.operators import features
    from basketflow.plans.common import mains
    from basketflow.plans.recommend import sample_prototypes
    target = 100
    out = sample_prototypes(spark, sf_dir, target=target)
    matrix = features.customer_item_matrix(mains(spark, sf_dir))
    n = matrix.select("customer_id").distinct().count()
    best = matrix.withColumn("_b", F.max("quantity").over(Window.partitionBy("customer_id")))
    sizes = {r.item: r["count"] for r in best.filter(F.col("quantity") == F.col("_b")).groupBy("item").count().collect()}
    step = n // target
    got = {r.stratum: r["count"] for r in out.groupBy("stratum").count().collect()}
    assert out.select("customer_id").distinct().count() == out.count()
    assert all(got[s] <= sizes[s] // step for s in got)
    assert sum(got.values()) <= sum(s // step for s in sizes.values())


def test_identity_groups_follow_long_chains(spark):
    from basketflow.operators.customers import connected_components
    nodes = spark.range(300)
    edges = spark.range(299).selectExpr("id + 1 as src", "id as dst")
    assert {r.label for r in connected_components(nodes, edges).collect()} == {0}


def test_user_based_lists_add_up_the_neighbours_items(spark):
    from basketflow.operators.recommend import user_based_recommend
    matrix = spark.createDataFrame([(1, "a", 9.0), (2, "a", 1.0), (2, "c", 2.0), (3, "b", 2.0), (3, "a", 4.0), (4, "d", 50.0)],
                                   "customer_id long, item string, quantity double")
    near = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 4)], "customer_id long, rank int, neighbour_id long")
    favourites = spark.createDataFrame([(1, "a")], "customer_id long, item string")
    got = user_based_recommend(matrix, near, favourites, n=3, k=2).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, "b", 2.0), (1, 2, "c", 2.0)]
