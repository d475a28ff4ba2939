"""How far searches had to relax, and how many products they found, however many that is.

Products are numbered in blocks of 32768. What a search term finds in a block
is one bitmap, and so is the union of all terms of a search, so no pairs of
searches and products are formed. Each block of products then meets these
bitmaps, a bounded number of searches at a time, and tests the price, rating and
stock conditions on all its products at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position
from bazaarspark.functions.thetajoin import word_contains_join
from bazaarspark.session import checkpointed

#: Bits of a bitmap, which Spark's bitmap functions fix.
BLOCK = 32_768
#: Searches whose bitmaps are held at a time, 4 KB each.
SEARCHES_AT_ONCE = 4_000
CONDITIONS = ("min_price", "max_price", "min_ratings", "in_stock")


def _count_block(key: tuple, searches: pd.DataFrame, products: pd.DataFrame) -> pd.DataFrame:
    """Products of one block that each search finds by all conditions and a term, by a term, and by conditions."""
    place = products["place"].to_numpy(np.int64)
    price, rating, stock = (products[c].to_numpy(float) for c in ("price", "ratings", "stock"))
    counts = np.zeros((len(searches), 3), np.int64)
    for row, (found, low, high, least, in_stock) in enumerate(zip(searches["found"], *(searches[c] for c in CONDITIONS))):
        passes = np.ones(len(place), bool)
        # A missing number passes no comparison.
        for wanted, test in ((low, price >= low), (high, price <= high), (least, rating >= least)):
            if not np.isnan(wanted):
                passes &= test
        if in_stock:
            passes &= stock > 0
        if found is not None:
            soft = np.unpackbits(np.frombuffer(found, np.uint8), bitorder="little")[place].astype(bool)
            counts[row, :2] = (soft & passes).sum(), soft.sum()
        counts[row, 2] = passes.sum()
    return pd.DataFrame({"search": searches["search"], "both": counts[:, 0], "soft": counts[:, 1], "hard": counts[:, 2]})


def search_tiers(intents: DataFrame, products: DataFrame) -> DataFrame:
    """One row per query: the first tier that finds a product, and how many it finds.

    ``intents`` has query_id, terms, min_price, max_price, min_ratings and
    availability; repeated rows are copies. Tiers: 'hard_and_soft' (all conditions
    and a term), 'soft_only' (a term), 'hard_only' (all conditions, if there are any), 'none'.
    """
    in_stock = F.coalesce(F.col("availability") == "in-stock", F.lit(False))
    queries = intents.dropDuplicates(["query_id"]).select(
        "query_id", F.array_sort(F.array_distinct(F.coalesce("terms", F.array().cast("array<string>")))).alias("terms"),
        *[F.col(c).cast("double").alias(c) for c in CONDITIONS[:3]], in_stock.alias("in_stock"))
    queries = checkpointed(queries.withColumn("search", F.sha2(F.to_json(F.struct("terms", *CONDITIONS)), 256)))
    searches = checkpointed(queries.drop("query_id").dropDuplicates(["search"]))
    numbered = checkpointed(global_position(products.select("id", "name", "description", "category", "specifications", "price", "ratings", "stock"),
                                            [F.col("id")], "number"))
    texts = numbered.select("number", F.explode(F.array("name", "description", "category", "specifications")).alias("text")).where("text is not null")
    terms = searches.select("search", F.explode("terms").alias("term")).where("term <> ''")
    found = (word_contains_join(texts, "text", terms.select("term"), "term")
             .groupBy("term", F.bitmap_bucket_number("number").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    united = terms.join(found, "term").groupBy("search", "block").agg(F.bitmap_or_agg("bits").alias("found"))

    blocks = numbered.select(F.bitmap_bucket_number("number").alias("block"), F.bitmap_bit_position("number").alias("place"),
                             *[F.col(c).cast("double").alias(c) for c in ("price", "ratings", "stock")])
    # Every search meets every block, for its conditions may find products where its terms don't.
    parts = max(1, -(-searches.count() // SEARCHES_AT_ONCE))
    part = F.pmod(F.xxhash64("search"), F.lit(parts)).cast("int").alias("part")
    every = searches.select("search", *CONDITIONS).join(F.broadcast(blocks.groupBy("block").agg(F.count("*").alias("_size"))), F.lit(True)).drop("_size")
    asked = every.join(united, ["search", "block"], "left").select(F.col("block").alias("of_block"), "search", "found", *CONDITIONS, part)
    copied = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    counted = (asked.groupBy("of_block", "part").cogroup(copied.groupBy("block", "part"))
                    .applyInPandas(_count_block, "search string, both long, soft long, hard long")
                    .groupBy("search").agg(*[F.sum(c).alias(c) for c in ("both", "soft", "hard")]))
    has_any = F.col("min_price").isNotNull() | F.col("max_price").isNotNull() | F.col("min_ratings").isNotNull() | F.col("in_stock")
    tier = (F.when(F.col("both") > 0, "hard_and_soft").when(F.col("soft") > 0, "soft_only")
             .when(has_any & (F.col("hard") > 0), "hard_only").otherwise("none"))
    count = F.when(F.col("both") > 0, F.col("both")).when(F.col("soft") > 0, F.col("soft")).when(has_any, F.col("hard"))
    return queries.join(counted, "search", "left").select("query_id", tier.alias("tier"), F.coalesce(count, F.lit(0)).cast("long").alias("candidate_count"))
