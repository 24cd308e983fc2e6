"""Small hand-worked cases for the business rules."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow.operators import features, forecast, recommend, text


def d(s):
    return dt.date.fromisoformat(s)


def _matrix(spark):
    rows = [(1, "tea", 5.0), (1, "coffee", 4.0), (1, "cake", 1.0), (2, "tea", 3.0), (2, "coffee", 3.0),
            (3, "tea", 6.0), (3, "cake", 2.0), (4, "tea", 1.0), (4, "cake", 1.0)]
    return spark.createDataFrame(rows, "customer_id long, item string, quantity double")


def test_similar_pairs_and_item_based_lists(spark):
    matrix = _matrix(spark)
    pairs = recommend.similar_item_pairs(features.item_shares(matrix))
    assert [tuple(r) for r in pairs.collect()] == [("coffee", "tea", 7.0, 8.0, 2)]
    recs = recommend.item_based_recommend(matrix, recommend.item_neighbours(pairs), 5)
    got = sorted((r.customer_id, r.rank, r.item) for r in recs.collect())
    assert got == [(3, 1, "coffee"), (4, 1, "coffee")]


def test_item_based_never_recommends_bought_items(spark, sf_dir):
    from basketflow.plans.common import mains
    main = mains(spark, sf_dir)
    matrix = features.customer_item_matrix(main)
    recs = recommend.item_based_recommend(matrix, recommend.item_neighbours(
        recommend.similar_item_pairs(features.item_shares(matrix))))
    assert recs.join(matrix, ["customer_id", "item"]).count() == 0


def test_bucket_classes_and_decoding(spark):
    df = spark.createDataFrame([(1,), (30,), (31,), (400,)], "d int")
    classes = [r[0] for r in df.select(forecast.bucket_class(F.col("d"), 150, 30)).collect()]
    assert classes == [1, 1, 2, 5]
    one = spark.createDataFrame([(2, 10)], "predicted int, r int")
    day = one.select(forecast.decode_forecast(F.col("predicted"), F.col("r"), 30).alias("x")).first()["x"]
    assert (day, day - 14, day + 14) == (35, 21, 49)


def test_streak_runs(spark):
    patterns = {1: "1101011", 2: "0111001"}
    rows = []
    for cust, bits in patterns.items():
        n = len(bits)
        for pos, bit in enumerate(bits):
            if bit == "1":
                rows.append((cust, 1, n - 1 - pos))
    activity = spark.createDataFrame(rows, "customer_id long, g int, period int")
    counts = spark.createDataFrame([(1, 7)], "g int, periods int")
    cont = {r.k: r.p for r in forecast.streak_continuation(activity, counts).collect()}
    assert [round(cont[k], 6) for k in range(4)] == [round(3 / 5, 6), round(2 / 3, 6), 0.5, 0.0]
    streaks = {r.customer_id: r.streak for r in forecast.current_streak(activity).collect()}
    assert streaks == {1: 2, 2: 1}


def test_slang_correction(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("r1", "Thank u, app v2!")], "review_id string, content string")
    slang = {"u": "you", "thank you": "thanks"}
    out = text.correct_slang(df, "content", slang).first()["text"]
    assert out == "thanks app"


def test_contractions_apply_longest_first(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("can’t won't",)], "t string")
    rules = {"n't": " not", "can't": "cannot", "won't": "will not"}
    assert df.select(text.expand_contractions(F.col("t"), rules)).first()[0] == "cannot will not"


def test_clean_tokens_keep_negations(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("Không ngon!! 2 ly, a 🙂 not good",)], "t string")
    toks = df.select(text.clean_tokens(F.col("t"), ["không", "not", "a"], ["không"])).first()[0]
    assert toks == ["không", "ngon", "ly", "good"]


def test_pairs_of_favourites_are_scored_without_dealing_them_anew(spark):
    favs = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "customer_id long, rank int, item string")
    pairs = spark.createDataFrame([("a", "b", 9, 9.0, 9.0), ("a", "c", 3, 6.0, 6.0), ("b", "d", 5, 9.0, 9.0), ("b", "c", 8, 9.0, 9.0)],
                                  "item_a string, item_b string, customer_count long, qty_a double, qty_b double")
    found = recommend.pair_scored_recommend(favs.repartition(4, "customer_id"), pairs)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "c", 7), (1, 2, "d", 6), (2, 1, "b", 7), (2, 2, "a", 7)]
    after_join = found._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin", 1)[0]
    assert "hashpartitioning(customer_id#" not in after_join


def test_periods_are_told_apart_without_grouping(spark):
    rows = [(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-01-15"), (1, None), (None, "2024-01-16"), (2, "2024-01-03"), (2, "2024-01-17")]
    days = spark.createDataFrame(rows, "customer_id long, order_date string").withColumn("order_date", F.col("order_date").cast("date"))
    found = forecast.activity_periods(days, [1, 2])
    expected = {(1, 1, 2), (1, 1, 0), (1, 2, 1), (1, 2, 0), (1, 1, None), (1, 2, None), (None, 1, 0), (None, 2, 0),
                (2, 1, 2), (2, 1, 0), (2, 2, 1), (2, 2, 0)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected
    # A grouping would hold a customer's days once for every period length.
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_long_word_lists_are_looked_up_by_hash(spark):
    docs = spark.createDataFrame([("r1", "stop7 good coffee stop3")], "review_key string, text string")
    terms = text.with_terms(docs, [f"stop{i}" for i in range(40)], 1, 2)
    assert terms.first()["_terms"] == ["good", "coffee", "good coffee"]
    assert "INSET" in terms._jdf.queryExecution().optimizedPlan().toString()


def test_word_pairs_are_found_by_their_first_word(spark):
    assert text.heads(["so good", "bad", "not so good"]) == ["not", "not so", "so"]
    # Made-up texts: a pair, its first word alone, and neither.
    docs = spark.createDataFrame([(1, "so good tea"), (2, "so bad"), (3, "good tea"), (4, "")], "id long, text string")
    fixed = text.correct_slang(docs, "text", {"so good": "great"}, "fixed")
    hits = fixed.withColumn("hits", text.count_hits(F.split("text", " "), ["so good", "tea"]))
    assert {r.id: (r.fixed, r.hits) for r in hits.collect()} == {1: ("great tea", 2), 2: ("so bad", 0), 3: ("good tea", 1), 4: ("", 0)}
