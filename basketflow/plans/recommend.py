"""Recommendation queries: favourites, pairs, neighbours, lists and their evaluation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import materialise, top_n
from basketflow.functions.hashing import keyed_md5
from basketflow.functions.scan import row_positions
from basketflow.operators import features, recommend
from basketflow.operators.cooccurrence import cooccurrence
from basketflow.operators.neighbours import knn_join, sparse_vectors
from basketflow.plans.common import conformed, mains, table
from basketflow.sources.sinks import publish_table, record_run, snapshot_results
from basketflow.sources.tables import FLAG_COLUMNS


def _matrix(spark, data_dir):
    return features.customer_item_matrix(mains(spark, data_dir))


def favourite_items(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Each customer's top seven items by total quantity."""
    return recommend.favourite_items(_matrix(spark, data_dir), k)


def favourite_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most bought size."""
    return recommend.favourite_size(mains(spark, data_dir))


def similar_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs bought in similar large amounts, with voter counts."""
    return recommend.similar_item_pairs(features.item_shares(_matrix(spark, data_dir)))


def adjacent_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older pair rule over adjacent positions of the share ranking."""
    return recommend.adjacent_item_pairs(features.item_shares(_matrix(spark, data_dir)))


def item_neighbours(spark: SparkSession, data_dir: str, cap: int = 21) -> DataFrame:
    """Most voted partners per item, capped per direction."""
    return recommend.item_neighbours(similar_item_pairs(spark, data_dir), cap)


def _of(rows: DataFrame, customers: DataFrame | None) -> DataFrame:
    """The rows of ``customers`` only, or all."""
    return rows if customers is None else rows.join(customers, "customer_id", "left_semi")


def item_based_lists(matrix: DataFrame, n: int = 5, customers: DataFrame | None = None) -> DataFrame:
    """Item-based lists of ``customers`` (default all), from the item pairs of everybody."""
    pairs = recommend.similar_item_pairs(features.item_shares(matrix))
    return recommend.item_based_recommend(_of(matrix, customers), recommend.item_neighbours(pairs), n)


def item_based_recommend(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """New items that are frequent partners of each customer's top items."""
    return item_based_lists(_matrix(spark, data_dir), n)


def pair_scored_recommend(spark: SparkSession, data_dir: str, k: int = 7, n: int = 5) -> DataFrame:
    """Older item-based rule scoring pairs by favourite ranks."""
    matrix = _matrix(spark, data_dir)
    pairs = recommend.similar_item_pairs(features.item_shares(matrix))
    return recommend.pair_scored_recommend(recommend.favourite_items(matrix, k), pairs, k, n)


def customer_vectors(scaled: DataFrame) -> DataFrame:
    """Sparse vectors of density-scaled values offset by each item's absent-cell value.

    Distances between these equal distances between the dense scaled
    vectors, because the per-item offset cancels in every difference.
    """
    cells = scaled.select("customer_id", "item", (F.col("scaled") - F.col("zero_value")).alias("value"))
    return sparse_vectors(cells)


def nearest_customers(spark: SparkSession, data_dir: str, k: int = 70) -> DataFrame:
    """The k nearest other customers by Euclidean distance of density-scaled item vectors."""
    vecs = customer_vectors(features.density_scale(_matrix(spark, data_dir))).transform(materialise)
    pairs = knn_join(vecs, vecs, k)
    return pairs.select(F.col("query_id").alias("customer_id"), "rank",
                        F.col("ref_id").alias("neighbour_id"), "distance")


def user_based_lists(matrix: DataFrame, favourites: DataFrame, n: int = 5, k: int = 70,
                     customers: DataFrame | None = None) -> DataFrame:
    """User-based lists of ``customers`` (default all), whose neighbours are sought among everybody."""
    vecs = customer_vectors(features.density_scale(matrix)).transform(materialise)
    asked = vecs if customers is None else vecs.join(customers.select(F.col("customer_id").alias("id")), "id", "left_semi")
    near = knn_join(asked, vecs, k).select(F.col("query_id").alias("customer_id"), "rank",
                                           F.col("ref_id").alias("neighbour_id"))
    return recommend.user_based_recommend(matrix, near, favourites, n, k)


def user_based_recommend(spark: SparkSession, data_dir: str, n: int = 5, k: int = 70) -> DataFrame:
    """Items most bought by nearest neighbours, minus the customer's favourites."""
    matrix = _matrix(spark, data_dir).transform(materialise)
    return user_based_lists(matrix, recommend.favourite_items(matrix, 7), n, k)


def resolve_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite items mapped to product ids in the customer's favourite size."""
    main = mains(spark, data_dir)
    matrix = features.customer_item_matrix(main)
    return recommend.resolve_product_ids(recommend.favourite_items(matrix, 7),
                                         recommend.favourite_size(main), table(spark, data_dir, "products"))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest served lists without products that have become favourites."""
    favs = recommend.favourite_items(_matrix(spark, data_dir), 7)
    return recommend.refresh_recommendations(table(spark, data_dir, "served_recs"), favs,
                                             table(spark, data_dir, "products"))


def interleave_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Served user-based and item-based lists merged alternately without repeats."""
    return recommend.interleave_recommendations(table(spark, data_dir, "served_recs"), n)


def _wide(ranked: DataFrame, prefix: str, n: int, value: str = "product_id") -> DataFrame:
    """Ranked rows to exactly n columns prefix_1..prefix_n; missing ranks stay NULL."""
    return ranked.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("rank") == i, F.col(value))).alias(f"{prefix}_{i}") for i in range(1, n + 1)])


def recommendation_table(lines: DataFrame, products: DataFrame, n: int = 5, only: DataFrame | None = None) -> DataFrame:
    """One row per customer with favourites: favourite, item-based and user-based product ids.

    ``only`` (customer_id) names the customers to make lists for. Their rows are
    the same as in the table of all customers, and the search for neighbours,
    which costs most, grows with their number.
    """
    main = lines.filter(F.col("is_main") == 1)
    matrix = features.customer_item_matrix(main).transform(materialise)
    favs = recommend.favourite_items(_of(matrix, only), 7)
    sizes = recommend.favourite_size(_of(main, only))
    ib = item_based_lists(matrix, n, only)
    ub = user_based_lists(matrix, favs, n, 70, only)
    fav_ids = _wide(recommend.resolve_product_ids(favs, sizes, products), "fav", 7)
    ib_ids = _wide(recommend.resolve_product_ids(ib.filter(F.col("rank") <= n), sizes, products), "cfib", n)
    ub_ids = _wide(recommend.resolve_product_ids(ub.filter(F.col("rank") <= n), sizes, products), "cfub", n)
    customers = favs.select("customer_id").distinct()
    out = (customers.join(fav_ids, "customer_id", "left")
           .join(sizes.select("customer_id", F.col("size").alias("fav_size")), "customer_id", "left")
           .join(ib_ids, "customer_id", "left").join(ub_ids, "customer_id", "left"))
    cols = (["customer_id"] + [f"fav_{i}" for i in range(1, 8)] + ["fav_size"]
            + [f"cfib_{i}" for i in range(1, n + 1)] + [f"cfub_{i}" for i in range(1, n + 1)])
    return out.select(*cols)


def recommendation_table_job(spark: SparkSession, data_dir: str, run_date: str | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Publish one recommendation row per customer; keep dated copies and the high-water mark."""
    lines = conformed(spark, data_dir)
    result = recommendation_table(lines, table(spark, data_dir, "products"))
    if output_dir:
        mark = lines.agg(F.max("order_date")).first()[0]
        run = run_date or str(mark)
        publish_table(result, os.path.join(output_dir, "recommendations"))
        published = spark.read.parquet(os.path.join(output_dir, "recommendations"))
        snapshot_results(published, os.path.join(output_dir, "recommendation_snapshots"), run)
        record_run(spark, os.path.join(output_dir, "recommendation_mark"), mark_date=str(mark))
        return published
    return result


def ranks_to_long(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    """One row per recommended product, from the recommendation table saved at ``published`` or made anew."""
    wide = spark.read.parquet(published) if published else recommendation_table_job(spark, data_dir)
    return recommend.ranks_to_long(wide)


def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog product with its pipe-joined ingredient and style tags."""
    flags = table(spark, data_dir, "product_flags")
    products = table(spark, data_dir, "products")
    tags = F.concat_ws("|", *[F.when(F.col(c) == 1, F.lit(c)) for c in FLAG_COLUMNS])
    tagged = flags.select(F.col("item_name").alias("_flag_item"), tags.alias("tags"))
    return (products.join(F.broadcast(tagged), F.col("item_name") == F.col("_flag_item"), "left")
            .select("product_id", "item_name", "size", "tags"))


def related_items(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Products most often bought by the same customers, by cosine of buyer sets."""
    buyers = (conformed(spark, data_dir).groupBy("customer_id", "product_id")
              .agg(F.sum("quantity").alias("_q")).filter(F.col("_q") > 0)
              .select("customer_id", "product_id")).transform(materialise)
    sizes = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    shared = cooccurrence(buyers, "customer_id", "product_id")
    both = (shared.select(F.col("item_a").alias("product_id"), F.col("item_b").alias("related_id"), "shared")
            .unionByName(shared.select(F.col("item_b").alias("product_id"),
                                       F.col("item_a").alias("related_id"), "shared")))
    na = sizes.select("product_id", F.col("_n").alias("_na"))
    nb = sizes.select(F.col("product_id").alias("related_id"), F.col("_n").alias("_nb"))
    scored = (both.join(na, "product_id").join(nb, "related_id")
              .withColumn("sim", F.col("shared") / F.sqrt(F.col("_na") * F.col("_nb"))))
    return (top_n(scored, ["product_id"], [F.col("sim").desc(), F.col("related_id")], n)
            .select("product_id", "rank", "related_id", "sim", F.col("shared").alias("shared_buyers")))


def lookalike_customers(spark: SparkSession, data_dir: str, target: str = "champions", k: int = 1000) -> DataFrame:
    """Non-members of a target cohort closest in purchase taste to it (top k)."""
    vecs = customer_vectors(features.density_scale(_matrix(spark, data_dir))).transform(materialise)
    seeds_ids = (table(spark, data_dir, "members").filter(F.col("cohort") == target)
                 .select(F.col("member_id").alias("id")))
    seeds = vecs.join(seeds_ids, "id", "left_semi")
    others = vecs.join(seeds_ids, "id", "left_anti")
    nearest = knn_join(others, seeds, 1, exclude_self=False)
    best = nearest.orderBy("distance", "query_id").limit(k)
    w = Window.orderBy("distance", "query_id")
    return best.select(F.col("query_id").alias("customer_id"), F.row_number().over(w).cast("int").alias("rank"),
                       F.col("ref_id").alias("nearest_seed"), "distance")


def cold_start_recommend(spark: SparkSession, data_dir: str, mark: str = "2024-12-01") -> DataFrame:
    """New customers copy the served list of their nearest established customer, minus favourites."""
    main = mains(spark, data_dir)
    cut = F.lit(mark).cast("date")
    served = table(spark, data_dir, "served_recs")
    user_lists = recommend.latest_lists(served.filter(F.col("list_kind") == "user_based"))
    first = main.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    listed = user_lists.select("customer_id").distinct()
    established = first.filter(F.col("_first") <= cut).join(listed, "customer_id", "left_semi")
    newcomers = first.filter(F.col("_first") > cut).select("customer_id")
    est_matrix = features.customer_item_matrix(
        main.filter(F.col("order_date") <= cut).join(established, "customer_id", "left_semi"))
    stats = features.density_stats(est_matrix)
    new_matrix = features.customer_item_matrix(main.join(newcomers, "customer_id", "left_semi"))
    est_vecs = customer_vectors(features.density_scale(est_matrix, stats)).transform(materialise)
    new_vecs = customer_vectors(features.density_scale(new_matrix, stats))
    # Newcomers whose every item is unseen still have a (zero) vector.
    new_vecs = (newcomers.select(F.col("customer_id").alias("id"))
                .join(new_vecs, "id", "left")
                .select("id", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                        F.coalesce("vals", F.array().cast("array<double>")).alias("vals")))
    donors = knn_join(new_vecs, est_vecs, 1, exclude_self=False).select(
        F.col("query_id").alias("customer_id"), F.col("ref_id").alias("donor_id"))
    copied = donors.join(user_lists.select(F.col("customer_id").alias("donor_id"), "rank", "product_id"),
                         "donor_id")
    names = F.broadcast(table(spark, data_dir, "products").select("product_id", F.col("item_name").alias("_name")))
    favs = recommend.favourite_items(new_matrix, 7).select("customer_id", F.col("item").alias("_name"),
                                                           F.lit(1).alias("_fav"))
    kept = (copied.join(names, "product_id", "left").join(favs, ["customer_id", "_name"], "left")
            .filter(F.col("_fav").isNull()))
    return (top_n(kept, ["customer_id"], [F.col("rank")], None, "_new")
            .select("customer_id", F.col("_new").alias("rank"), "product_id", "donor_id"))


def sample_prototypes(spark: SparkSession, data_dir: str, target: int = 80000, seed: int = 0) -> DataFrame:
    """A stratified, repeatable sample of customers by their top item, bounded by ``target``."""
    matrix = _matrix(spark, data_dir)
    top = Window.partitionBy("customer_id")
    strata = (matrix.withColumn("_best", F.max("quantity").over(top))
              .filter(F.col("quantity") == F.col("_best"))
              .select("customer_id", F.col("item").alias("stratum")))
    n_customers = matrix.select("customer_id").distinct().count()
    if n_customers <= target:
        return top_n(strata, ["customer_id"], [F.col("stratum")], 1, "_r").select("customer_id", "stratum")
    step = n_customers // target
    sizes = strata.groupBy("stratum").agg(F.count(F.lit(1)).alias("_s"))
    # Positions within a stratum come from a range-partitioned scan, so a stratum
    # holding a large share of customers is still spread over many tasks.
    ranked = row_positions(strata.withColumn("_h", keyed_md5("customer_id", seed)), ["_h", "customer_id"],
                           ["stratum"], "_pos")
    picked = ranked.join(sizes, "stratum").filter(F.col("_pos") < F.floor(F.col("_s") / step))
    return top_n(picked, ["customer_id"], [F.col("stratum")], 1, "_r").select("customer_id", "stratum")


def neighbour_vote_recommend(spark: SparkSession, data_dir: str, k: int = 10, n: int = 5,
                             target: int = 80000) -> DataFrame:
    """Lists for any customer from votes of the k nearest prototypes' served lists (unscaled vectors).

    At distance 0 the single nearest prototype's list is used; otherwise each
    of the k lists gives N + 2 - rank points per product.  Bought products
    are removed and the top ``n`` kept.
    """
    matrix = _matrix(spark, data_dir)
    served = recommend.latest_lists(table(spark, data_dir, "served_recs").filter(F.col("list_kind") == "user_based"))
    protos = sample_prototypes(spark, data_dir, target).join(served.select("customer_id").distinct(),
                                                           "customer_id", "left_semi")
    vecs = sparse_vectors(matrix.select("customer_id", "item", F.col("quantity").alias("value"))).transform(materialise)
    proto_vecs = vecs.join(protos.select(F.col("customer_id").alias("id")), "id", "left_semi").transform(materialise)
    near = knn_join(vecs, proto_vecs, k, exclude_self=False)
    exact = near.filter((F.col("rank") == 1) & (F.col("distance") == 0)).select("query_id")
    voters = (near.join(exact, "query_id", "left_anti")
              .unionByName(near.join(exact, "query_id", "left_semi").filter(F.col("rank") == 1)))
    lists = served.filter(F.col("product_id").isNotNull()).select(
        F.col("customer_id").alias("ref_id"), F.col("rank").alias("_lrank"), "product_id")
    votes = (voters.join(lists, "ref_id")
             .groupBy(F.col("query_id").alias("customer_id"), "product_id")
             .agg(F.sum(F.lit(n + 2) - F.col("_lrank")).cast("double").alias("votes")))
    bought = conformed(spark, data_dir).select("customer_id", "product_id").distinct()
    fresh = votes.join(bought, ["customer_id", "product_id"], "left_anti")
    return (top_n(fresh, ["customer_id"], [F.col("votes").desc(), F.col("product_id")], n)
            .select("customer_id", "rank", "product_id", "votes"))


def recommendation_hit_rate(spark: SparkSession, data_dir: str, max_n: int = 19) -> DataFrame:
    """Per purchase day, list kind and N: share of list-holding buyers who bought a top-N product."""
    from basketflow.operators.ranking import hit_rate_at_n
    return hit_rate_at_n(table(spark, data_dir, "served_recs"), conformed(spark, data_dir), max_n)


def ranking_metrics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Precision, NDCG, reciprocal rank and coverage of served lists over the next four weeks."""
    from basketflow.operators.ranking import ranking_metrics as metrics
    return metrics(table(spark, data_dir, "served_recs"), conformed(spark, data_dir),
                   table(spark, data_dir, "products"), k)
