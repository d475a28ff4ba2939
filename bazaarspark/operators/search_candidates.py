"""The first products that each search finds, without forming pairs of searches and products.

Products are numbered in each order that searches ask for and cut into blocks of
consecutive numbers. A block meets many searches at a time, first to count what
each finds there. The counts tell the tier that answers a search and the few
blocks that hold its first products; only these are asked again, for the products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position
from bazaarspark.functions.thetajoin import word_contains_join
from bazaarspark.session import briefly_checkpointed, checkpointed

BLOCK = 1 << 16
#: Searches that meet a block in one task.
SEARCHES_AT_ONCE = 50_000
SORT_FIELDS = ("created_at", "price", "ratings", "name")
TIERS = ("hard_and_soft", "soft", "hard")
_BOUNDS = ("min_price", "max_price", "min_ratings")


def _found(searches: pa.Table, products: pa.Table):
    """For each search, the products (in their order) that its three tiers find: all conditions and a term, a term, all conditions."""
    words = products["words"].combine_chunks()
    word, place = pc.list_flatten(words).to_numpy(zero_copy_only=False), pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
    order = np.argsort(word, kind="stable")
    known, first = np.unique(word[order], return_index=True)
    places = dict(zip(known.tolist(), np.split(place[order], first[1:])))
    price, rating, stock = (products[c].to_numpy() for c in ("price", "ratings", "stock"))
    for terms, low, high, least, in_stock in zip(*(searches[c].to_pylist() for c in ("words", *_BOUNDS, "in_stock"))):
        soft, passes = np.zeros(len(products), bool), np.ones(len(products), bool)
        for term in terms or ():
            if term in places:
                soft[places[term]] = True
        # A missing number passes no comparison.
        for wanted, numbers, sign in ((low, price, 1), (high, price, -1), (least, rating, 1)):
            if wanted is not None:
                passes &= numbers >= wanted if sign > 0 else numbers <= wanted
        if in_stock:
            passes &= stock > 0
        limited = in_stock or any(x is not None for x in (low, high, least))
        yield soft & passes, soft, passes if limited else np.zeros(len(products), bool)


def _count(searches: pa.Table, products: pa.Table) -> pa.Table:
    counts = np.array([[np.count_nonzero(x) for x in found] for found in _found(searches, products)], np.int64).reshape(-1, 3)
    return pa.table({"search": searches["search"], "block": searches["block"], "counts": pa.array(list(counts), pa.list_(pa.int64()))}).filter(
        pa.array(counts.any(axis=1)))


def _take(searches: pa.Table, products: pa.Table) -> pa.Table:
    products = products.sort_by("number")
    ids, taken = products["product_id"].to_numpy(), []
    for found, tier, most, rising in zip(_found(searches, products), *(searches[c].to_pylist() for c in ("tier", "most", "rising"))):
        at = np.flatnonzero(found[tier])
        taken.append(ids[at[:most] if rising else at[::-1][:most]])
    return pa.table({"search": searches["search"], "step": searches["step"], "ids": pa.array(taken, pa.list_(pa.int64()))})


def candidate_lists(intents: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """One row per query that finds products: query_id, tier and product_ids, its first ``k`` products in its order.

    Repeated rows of a query are copies. Descending order is the exact reverse
    of ascending order, in which missing values come last and ties go by id.
    """
    field = F.when(F.col("sort_by").isin(*SORT_FIELDS), F.col("sort_by")).otherwise("created_at")
    wanted = ["terms", *_BOUNDS, "in_stock", "field", "rising"]
    queries = intents.dropDuplicates(["query_id"]).select(
        "query_id", F.array_sort(F.array_distinct("terms")).alias("terms"), *[F.col(c).cast("double").alias(c) for c in _BOUNDS],
        F.coalesce(F.col("availability") == "in-stock", F.lit(False)).alias("in_stock"), field.alias("field"),
        F.coalesce(F.col("sort_order") == "asc", F.lit(False)).alias("rising"))
    queries = checkpointed(queries.withColumn("signature", F.sha2(F.to_json(F.struct(*wanted)), 256)))
    # Searches and terms are numbered once and written, so that every later step sees the same numbers.
    searches = checkpointed(queries.drop("query_id").dropDuplicates(["signature"]).withColumn("search", F.monotonically_increasing_id()))
    terms = searches.select("search", F.explode("terms").alias("term")).where("term <> ''")
    words = checkpointed(terms.select("term").distinct().withColumn("word", F.monotonically_increasing_id()))
    asked = checkpointed(searches.drop("terms", "signature").join(
        terms.join(words, "term").groupBy("search").agg(F.collect_list("word").alias("words")), "search", "left"))

    texts = products.select(F.col("id").alias("product_id"), F.explode(F.array("name", "description", "category", "specifications")).alias("text"))
    hits = word_contains_join(texts.where("text is not null"), "text", words.select("term"), "term").join(words, "term")
    offered = checkpointed(products.select(F.col("id").alias("product_id"), *[F.col(c).cast("double").alias(c) for c in ("price", "ratings", "stock")])
                           .join(hits.groupBy("product_id").agg(F.collect_list("word").alias("words")), "product_id", "left"))
    # At most one row for each of the four fields.
    parts = {row.field: -(-row["count"] // SEARCHES_AT_ONCE) for row in searches.groupBy("field").count().collect()} or {"created_at": 1}
    placed = None
    for name, copies in parts.items():
        numbered = global_position(products.select(F.col("id").alias("product_id"), F.col(name).alias("value")),
                                   [F.col("value").asc_nulls_last(), F.col("product_id").asc()], "number")
        numbered = numbered.select("product_id", "number", F.lit(name).alias("of_field"), F.lit(copies).alias("copies"))
        placed = numbered if placed is None else placed.unionByName(numbered)
    blocks = (placed.join(offered, "product_id").withColumn("of_block", F.floor((F.col("number") - 1) / BLOCK))
                    .withColumn("of_part", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
                    .groupBy("of_field", "of_part", "of_block"))
    copies = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("field")]
    asked = asked.withColumn("part", F.pmod(F.xxhash64("search"), copies).cast("int"))

    last = max(0, (products.count() - 1) // BLOCK)
    every = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    counts = every.groupBy("field", "part", "block").cogroup(blocks).applyInArrow(_count, "search long, block long, counts array<long>")
    step = F.when(F.col("rising"), F.col("block")).otherwise(-F.col("block"))
    of_search = Window.partitionBy("search")
    sums = [F.sum(F.col("counts")[i]).over(of_search) for i in range(3)]
    tier = F.when(sums[0] > 0, 0).when(sums[1] > 0, 1).otherwise(2)
    before = F.sum("size").over(of_search.orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    with briefly_checkpointed(counts) as counted:
        chosen = checkpointed(counted.join(asked.select("search", "rising"), "search").withColumn("step", step).withColumn("tier", tier)
                              .withColumn("size", F.col("counts")[F.col("tier")]).withColumn("most", F.lit(k) - F.coalesce(before, F.lit(0)))
                              .where("size > 0 and most > 0").select("search", "block", "step", "tier", "most"))
    taken = (asked.join(chosen, "search").groupBy("field", "part", "block").cogroup(blocks)
                  .applyInArrow(_take, "search long, step long, ids array<long>")
                  .groupBy("search").agg(F.array_sort(F.collect_list(F.struct("step", "ids"))).alias("steps"))
                  .select("search", F.flatten("steps.ids").alias("product_ids")))
    tiers = chosen.select("search", F.element_at(F.array(*map(F.lit, TIERS)), F.col("tier") + 1).alias("tier")).distinct()
    return (queries.select("query_id", "signature").join(searches.select("signature", "search"), "signature")
                   .join(taken.join(tiers, "search"), "search").select("query_id", "tier", "product_ids"))
