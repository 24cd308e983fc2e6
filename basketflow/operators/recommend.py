"""Favourites, item pairs and item-based / user-based recommendation lists.

Everything is keyed by customer or by item.  Per-customer windows run on
the customer-item matrix (at most one row per catalog item per customer),
and pair generation is limited to the few items that pass a share filter,
so no customer, however large, produces more than a handful of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import materialise, top_n


def favourite_items(matrix: DataFrame, k: int = 7) -> DataFrame:
    """Top ``k`` items per customer by positive total quantity, ties by item."""
    pos = matrix.filter(F.col("quantity") > 0)
    return (top_n(pos, ["customer_id"], [F.col("quantity").desc(), F.col("item")], k)
            .select("customer_id", "rank", "item", "quantity"))


def favourite_size(main: DataFrame) -> DataFrame:
    """The size with the largest positive summed quantity per customer, ties by size."""
    sums = (main.filter(F.col("size").isNotNull())
            .groupBy("customer_id", "size").agg(F.sum("quantity").alias("quantity"))
            .filter(F.col("quantity") > 0))
    return (top_n(sums, ["customer_id"], [F.col("quantity").desc(), F.col("size")], 1)
            .select("customer_id", "size", "quantity"))


def similar_item_pairs(shares: DataFrame, min_share: float = 0.2, max_diff: float = 0.3,
                       min_qty: float = 2.0) -> DataFrame:
    """Pairs bought in similar large amounts; each customer votes for one pair.

    Only items with share >= ``min_share`` can pair (at most 1 / min_share per
    customer), so the per-customer self-join is tiny even for huge accounts.
    """
    big = shares.filter(F.col("share") >= min_share).select("customer_id", "item", "quantity")
    a = big.select("customer_id", F.col("item").alias("item_a"), F.col("quantity").alias("qty_a"))
    b = big.select("customer_id", F.col("item").alias("item_b"), F.col("quantity").alias("qty_b"))
    low = F.least("qty_a", "qty_b")
    cands = (a.join(b, "customer_id").filter(F.col("item_a") < F.col("item_b"))
             .withColumn("_low", low)
             .filter((F.col("_low") >= min_qty)
                     & (F.abs(F.col("qty_a") - F.col("qty_b")) / F.col("_low") <= max_diff)))
    votes = top_n(cands, ["customer_id"], [F.col("_low").desc(), F.col("item_a"), F.col("item_b")], 1)
    return merge_pair_stats(votes.select("item_a", "item_b", "qty_a", "qty_b",
                                         F.lit(1).cast("long").alias("customer_count")))


def merge_pair_stats(*parts: DataFrame) -> DataFrame:
    """Add up pair tables built on disjoint customer sets."""
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return (df.groupBy("item_a", "item_b")
            .agg(F.sum("qty_a").alias("qty_a"), F.sum("qty_b").alias("qty_b"),
                 F.sum("customer_count").cast("long").alias("customer_count")))


def adjacent_item_pairs(shares: DataFrame, min_share: float = 0.2, max_diff: float = 0.3,
                        min_qty: float = 2.0) -> DataFrame:
    """Older rule: the first adjacent pair in the share ranking with close shares."""
    w = Window.partitionBy("customer_id").orderBy(F.col("share").desc(), F.col("item"))
    ranked = (shares.withColumn("_pos", F.row_number().over(w))
              .withColumn("_next_item", F.lead("item").over(w))
              .withColumn("_next_share", F.lead("share").over(w))
              .withColumn("_next_qty", F.lead("quantity").over(w)))
    h, l = F.col("share"), F.col("_next_share")
    ok = ranked.filter(l.isNotNull() & (l >= min_share) & ((h - l) / (l + F.lit(0.000001)) <= max_diff))
    first = top_n(ok, ["customer_id"], [F.col("_pos")], 1)
    swap = F.col("item") > F.col("_next_item")
    pairs = first.select(
        F.when(swap, F.col("_next_item")).otherwise(F.col("item")).alias("item_a"),
        F.when(swap, F.col("item")).otherwise(F.col("_next_item")).alias("item_b"),
        F.when(swap, F.col("_next_qty")).otherwise(F.col("quantity")).alias("qty_a"),
        F.when(swap, F.col("quantity")).otherwise(F.col("_next_qty")).alias("qty_b"),
    ).filter(F.col("qty_a") >= min_qty)
    return merge_pair_stats(pairs.withColumn("customer_count", F.lit(1).cast("long")))


def item_neighbours(pairs: DataFrame, cap: int = 21) -> DataFrame:
    """Both directions of each pair, keeping the top ``cap`` per item within each direction."""
    d1 = pairs.select(F.col("item_a").alias("item"), F.col("item_b").alias("neighbour"),
                      "customer_count", F.col("qty_b").alias("neighbour_qty"))
    d2 = pairs.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbour"),
                      "customer_count", F.col("qty_a").alias("neighbour_qty"))
    order = [F.col("customer_count").desc(), F.col("neighbour")]
    keep = [top_n(d, ["item"], order, cap, "_r").drop("_r") for d in (d1, d2)]
    return keep[0].unionByName(keep[1])


def item_based_recommend(matrix: DataFrame, neighbours: DataFrame, n: int = 5, seeds: int = 5) -> DataFrame:
    """New items that are frequent partners of each customer's top items.

    Seeds are favourites 1..``seeds`` weighted by how many seeds have a
    quantity <= theirs.  Candidates are scored by summed weight, votes and
    partner quantity; the first 3n are kept, items ever bought are removed,
    and ranks 1..2n remain.
    """
    favs = favourite_items(matrix, seeds)
    w_le = Window.partitionBy("customer_id").orderBy("quantity").rangeBetween(Window.unboundedPreceding, 0)
    seeded = favs.withColumn("_weight", F.count(F.lit(1)).over(w_le))
    cands = (seeded.join(neighbours, "item")
             .groupBy("customer_id", F.col("neighbour").alias("item"))
             .agg(F.sum("_weight").cast("double").alias("score"),
                  F.sum("customer_count").alias("_votes"), F.sum("neighbour_qty").alias("_nqty")))
    best = Window.partitionBy("customer_id")
    shifted = cands.withColumn("score", F.col("score") - F.max("score").over(best) + F.lit(5.0))
    order = [F.col("score").desc(), F.col("_votes").desc(),
             (F.col("_nqty") / F.col("_votes")).desc(), F.col("item")]
    first = top_n(shifted, ["customer_id"], order, 3 * n, "_pos")
    bought = matrix.select("customer_id", "item")
    fresh = first.join(bought, ["customer_id", "item"], "left_anti")
    return (top_n(fresh, ["customer_id"], [F.col("_pos")], 2 * n)
            .select("customer_id", "rank", "item", "score"))


def pair_scored_recommend(favourites: DataFrame, pairs: DataFrame, k: int = 7, n: int = 5) -> DataFrame:
    """Older rule: favourites give K - i + 1 points to pairs holding them; emit the other member.

    Favourites are dealt by customer already. The pairs, at most the square of
    the catalog, are broadcast to them, so the many pairs that a customer's
    favourites stand in are added up and ranked where they are made.
    """
    favs = favourites.filter(F.col("rank") <= k).select(
        "customer_id", F.col("item").alias("_fav"), (F.lit(k) - F.col("rank") + 1).alias("_pts"))
    keyed = pairs.select("item_a", "item_b", "customer_count", "qty_a", "qty_b")
    sides = (keyed.withColumn("_fav", F.col("item_a")).withColumn("_first", F.lit(1))
             .unionByName(keyed.withColumn("_fav", F.col("item_b")).withColumn("_first", F.lit(0))))
    scored = (favs.join(F.broadcast(sides), "_fav")
              .groupBy("customer_id", "item_a", "item_b", "customer_count", "qty_a", "qty_b")
              .agg(F.sum("_pts").cast("long").alias("points"), F.count(F.lit(1)).alias("_favs"),
                   F.max("_first").alias("_first"))
              .filter(F.col("_favs") == 1)
              .withColumn("item", F.when(F.col("_first") == 1, F.col("item_b")).otherwise(F.col("item_a"))))
    order = [F.col("points").desc(), F.col("customer_count").desc(),
             ((F.col("qty_a") + F.col("qty_b")) / F.col("customer_count")).desc(), F.col("item_a"), F.col("item_b")]
    firsts = top_n(scored, ["customer_id", "item"], order, 1, "_occ")
    return top_n(firsts, ["customer_id"], order, n).select("customer_id", "rank", "item", "points")


def user_based_recommend(matrix: DataFrame, neighbours: DataFrame, favourites: DataFrame,
                         n: int = 5, k: int = 70) -> DataFrame:
    """Items most bought by the nearest neighbours, top ``n``, minus the customer's favourites.

    A neighbour's purchases travel as one short row of item numbers and
    quantities, and are taken apart only where the customer's sums are made.
    """
    near = neighbours.filter(F.col("rank") <= k).select("customer_id", "neighbour_id")
    # One row per item of the catalog, whatever the number of customers.
    numbers = matrix.select(F.col("item").alias("_item")).distinct().withColumn("_number", F.row_number().over(Window.orderBy("_item"))).transform(materialise)
    theirs = (matrix.join(F.broadcast(numbers), F.col("item").eqNullSafe(F.col("_item"))).groupBy(F.col("customer_id").alias("neighbour_id"))
              .agg(F.collect_list(F.struct("_number", "quantity")).alias("_all"))
              .select("neighbour_id", F.col("_all._number").alias("_numbers"), F.col("_all.quantity").alias("_quantities")))
    bought = near.join(theirs, "neighbour_id").select("customer_id", "_numbers", "_quantities").repartition("customer_id")
    sums = (bought.select("customer_id", F.inline(F.arrays_zip("_numbers", "_quantities")))
            .groupBy("customer_id", "_numbers").agg(F.sum("_quantities").alias("neighbour_quantity"))
            .filter(F.col("neighbour_quantity") > 0))
    # Items are numbered in their order, so ties go to the same one.
    top = top_n(sums, ["customer_id"], [F.col("neighbour_quantity").desc(), F.col("_numbers")], n, "_pos")
    top = top.join(F.broadcast(numbers), F.col("_numbers") == F.col("_number")).select("customer_id", F.col("_item").alias("item"), "neighbour_quantity", "_pos")
    favs = favourites.select("customer_id", "item")
    kept = top.join(favs, ["customer_id", "item"], "left_anti")
    return (top_n(kept, ["customer_id"], [F.col("_pos")], None)
            .select("customer_id", "rank", "item", "neighbour_quantity"))


def resolve_product_ids(ranked: DataFrame, sizes: DataFrame, products: DataFrame) -> DataFrame:
    """Map (customer, rank, item) to the product id in the customer's favourite size.

    Size defaults to 'M' without a favourite; an item sold only size-less
    maps to its smallest size-less id; otherwise the rank stays with NULL.
    The catalog is a fixed-size table, so it is broadcast.
    """
    sized = (products.filter(F.col("size").isNotNull())
             .groupBy(F.col("item_name").alias("_s_item"), F.col("size").alias("_s_size"))
             .agg(F.min("product_id").alias("_sized_id")))
    sizeless = (products.filter(F.col("size").isNull())
                .groupBy(F.col("item_name").alias("_p_item")).agg(F.min("product_id").alias("_plain_id")))
    with_size = (ranked.join(sizes.select("customer_id", F.col("size").alias("_fav_size")), "customer_id", "left")
                 .withColumn("size", F.coalesce(F.col("_fav_size"), F.lit("M"))))
    out = (with_size
           .join(F.broadcast(sized), (F.col("item") == F.col("_s_item")) & (F.col("size") == F.col("_s_size")),
                 "left")
           .join(F.broadcast(sizeless), F.col("item") == F.col("_p_item"), "left")
           .withColumn("product_id", F.coalesce("_sized_id", "_plain_id")))
    return out.select("customer_id", "rank", "item", "size", "product_id")


def interleave_recommendations(served: DataFrame, n: int = 10) -> DataFrame:
    """Alternate user-based and item-based ranks into one list without repeats."""
    rows = (served.dropDuplicates(["customer_id", "served_on", "list_kind", "rank"])
            .filter(F.col("product_id").isNotNull() & F.col("list_kind").isin("user_based", "item_based")))
    kind_order = F.when(F.col("list_kind") == "user_based", 0).otherwise(1)
    keyed = rows.withColumn("_seq", F.col("rank") * 2 + kind_order)
    firsts = top_n(keyed, ["customer_id", "served_on", "product_id"], [F.col("_seq")], 1, "_occ")
    return (top_n(firsts, ["customer_id", "served_on"], [F.col("_seq")], n, "position")
            .select("customer_id", "served_on", "position", "product_id", "list_kind"))


def latest_lists(served: DataFrame) -> DataFrame:
    """Rows of the latest served_on per (customer, list_kind), copies removed."""
    rows = served.dropDuplicates(["customer_id", "served_on", "list_kind", "rank"])
    latest = rows.groupBy("customer_id", "list_kind").agg(F.max("served_on").alias("served_on"))
    return rows.join(latest, ["customer_id", "list_kind", "served_on"])


def refresh_recommendations(served: DataFrame, favourites: DataFrame, products: DataFrame) -> DataFrame:
    """Drop products that became favourites from each latest list and close the gaps."""
    lists = latest_lists(served)
    names = F.broadcast(products.select("product_id", F.col("item_name").alias("_name")))
    favs = favourites.select("customer_id", F.col("item").alias("_name"), F.lit(1).alias("_fav"))
    marked = (lists.join(names, "product_id", "left")
              .join(favs, ["customer_id", "_name"], "left")
              .filter(F.col("_fav").isNull()))
    return (top_n(marked, ["customer_id", "list_kind"], [F.col("rank")], None, "_new")
            .select("customer_id", "list_kind", "served_on", F.col("_new").alias("rank"), "product_id"))


def ranks_to_long(table: DataFrame, lists: Sequence[str] = ("fav", "cfib", "cfub")) -> DataFrame:
    """One row per filled column ``<list>_<rank>`` of a one-row-per-customer table: customer_id, list, rank, product_id."""
    ranked = [c for c in table.columns if c.rpartition("_")[0] in lists and c.rpartition("_")[2].isdigit()]
    name = F.split("_column", "_")
    return (table.unpivot("customer_id", ranked, "_column", "product_id").filter(F.col("product_id").isNotNull())
            .select("customer_id", name[0].alias("list"), name[1].cast("int").alias("rank"), "product_id"))
