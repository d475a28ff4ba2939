"""Catalog listings: filters, searches, sorts, paging and per-key top-k.

Sorting follows the shop's database: NULLs come first in descending sorts and
last in ascending ones, and every sort ends in the product id so positions are
deterministic. Review counts are aggregated per product before they are
joined; for short top-k lists only the reviews of the listed products are
counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.jsontext import is_json
from bazaarspark.functions.ranking import global_position, page_of, position_within, top_k, top_k_per_key
from bazaarspark.functions.rules import paid, wall_clock
from bazaarspark.functions.text import contains_pattern
from bazaarspark.operators.promotions import flash_sale_at

SORTABLE = ("price", "ratings", "name", "created_at", "stock", "total_sold")


def review_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per product: (product_id, review_count)."""
    return reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))


def with_review_count(df: DataFrame, reviews: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``review_count`` (0 when none) to rows keyed by a product id."""
    counts = review_counts(reviews).withColumnRenamed("product_id", id_col)
    return (df.join(counts, id_col, "left")
              .withColumn("review_count", F.coalesce(F.col("review_count"), F.lit(0)).cast("long")))


def with_review_count_of_few(df: DataFrame, reviews: DataFrame, id_col: str = "id") -> DataFrame:
    """``with_review_count`` for a short list: only its products' reviews are counted."""
    wanted = df.select(F.col(id_col).alias("product_id")).distinct()
    few = reviews.join(F.broadcast(wanted), "product_id", "left_semi")
    return with_review_count(df, few, id_col)


def sort_order(column: str, descending: bool, tiebreak: str = "id") -> list[Column]:
    """Database-style sort: NULLs first descending, last ascending; tie by id alike."""
    if descending:
        return [F.col(column).desc_nulls_first(), F.col(tiebreak).desc()]
    return [F.col(column).asc_nulls_last(), F.col(tiebreak).asc()]


def paged(df: DataFrame, order: list[Column], per_page: int, total: bool = True) -> DataFrame:
    """Add position, page and (optionally) the total row count."""
    ranked = global_position(df, order, "position", "total" if total else None)
    return ranked.withColumn("page", page_of(F.col("position"), per_page))


def browse_products(products: DataFrame, reviews: DataFrame, category: str | None = None,
                    min_price=None, max_price=None, min_rating=None,
                    availability: str | None = None, sort_by: str = "created_at",
                    order: str = "desc", per_page: int = 12) -> DataFrame:
    """Filtered, sorted and paged catalog listing with review counts.

    Filters are ANDed: category substring ignoring case, inclusive price
    range, minimum rating, and availability ('in-stock' above 5 units,
    'limited' 1 to 5, 'out-of-stock' 0).
    """
    cond = F.lit(True)
    if category:
        cond = cond & F.col("category").ilike(contains_pattern(category))
    if min_price is not None:
        cond = cond & (F.col("price") >= F.lit(min_price))
    if max_price is not None:
        cond = cond & (F.col("price") <= F.lit(max_price))
    if min_rating is not None:
        cond = cond & (F.col("ratings") >= F.lit(min_rating))
    if availability == "in-stock":
        cond = cond & (F.col("stock") > 5)
    elif availability == "limited":
        cond = cond & F.col("stock").between(1, 5)
    elif availability == "out-of-stock":
        cond = cond & (F.col("stock") == 0)
    if sort_by not in SORTABLE[:4]:
        sort_by = "created_at"
    rows = products.filter(cond).select("id", "name", "price", "category", "ratings", "stock", "created_at")
    listed = paged(with_review_count(rows, reviews), sort_order(sort_by, order != "asc"), per_page)
    return listed.select("id", "name", "price", "category", "ratings", "stock", "review_count",
                         "position", "page", "total")


def search_products(products: DataFrame, reviews: DataFrame, q: str, per_page: int = 12) -> DataFrame:
    """Case-insensitive substring search of name, description or category.

    ``%`` and ``_`` in the search text act as wildcards, as they always have
    for shoppers. Newest first.
    """
    text = (q or "").strip()
    if not text:
        raise ValueError("search text is blank")
    pattern = contains_pattern(text)
    hit = (F.col("name").ilike(pattern) | F.col("description").ilike(pattern)
           | F.col("category").ilike(pattern))
    rows = products.filter(hit).select("id", "name", "category", "created_at")
    listed = paged(with_review_count(rows, reviews), sort_order("created_at", True), per_page, total=False)
    return listed.select("id", "name", "category", "created_at", "review_count", "position", "page")


def product_performance(products: DataFrame, reviews: DataFrame, users: DataFrame,
                        orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Admin product table: review counts, paid units sold and creator name.

    Sorted by the raw units sum descending, so never-sold products (no paid
    line, a NULL sum) lead, as they do in the shop's admin table.
    """
    paid_orders = orders.filter(paid()).select(F.col("id").alias("order_id"))
    sold = (order_items.join(paid_orders, "order_id", "left_semi")
                       .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("raw_sold"))
                       .withColumnRenamed("product_id", "id"))
    creators = users.select(F.col("id").alias("created_by"), F.col("name").alias("created_by_name"))
    rows = (with_review_count(products.select("id", "name", "vendor_id", "price", "stock", "created_by"), reviews)
            .join(sold, "id", "left")
            .join(creators, "created_by", "left"))
    ranked = global_position(rows, [F.col("raw_sold").desc_nulls_first(), F.col("id").asc()])
    return ranked.select("id", "name", "vendor_id", "price", "stock", "review_count",
                         F.coalesce(F.col("raw_sold"), F.lit(0)).cast("long").alias("total_sold"),
                         "created_by_name", "position")


def category_summary(products: DataFrame) -> DataFrame:
    """Per stored category text: count, mean rating (0 if none), price range."""
    groups = products.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.avg(F.col("ratings").cast("double")), F.lit(0.0)).alias("avg_rating"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    ranked = global_position(groups, [F.col("product_count").desc(), F.col("category").asc_nulls_last()])
    return ranked.select("category", "product_count", "avg_rating", "min_price", "max_price", "position")


def featured_products(products: DataFrame, reviews: DataFrame, k: int = 8) -> DataFrame:
    """Best-rated in-stock products (rating 4 or more), newest first among equals."""
    candidates = products.filter((F.col("stock") > 0) & (F.col("ratings") >= 4)).select(
        "id", "name", "ratings", "created_at")
    head = top_k(candidates, [F.col("ratings").desc_nulls_first(), F.col("created_at").desc_nulls_first(),
                              F.col("id").asc()], k)
    return with_review_count_of_few(head, reviews).select(
        "id", "name", "ratings", "created_at", "review_count", "position")


def new_arrivals(products: DataFrame, reviews: DataFrame, as_of: dt.datetime, days: int = 30,
                 k: int = 8) -> DataFrame:
    """Newest products created within ``days`` of ``as_of``, whatever their stock."""
    since = wall_clock(as_of - dt.timedelta(days=days))
    candidates = products.filter(F.col("created_at") >= since).select("id", "name", "created_at", "stock")
    head = top_k(candidates, [F.col("created_at").desc_nulls_first(), F.col("id").desc()], k)
    return with_review_count_of_few(head, reviews).select(
        "id", "name", "created_at", "stock", "review_count", "position")


def related_products(products: DataFrame, reviews: DataFrame, k: int = 8) -> DataFrame:
    """For every product, up to ``k`` best-rated others in exactly its category.

    Only the best ``k + 1`` products of each category can appear in any list,
    so each product meets at most ``k + 1`` candidates; the full self-join by
    category is never formed.
    """
    order = [F.col("ratings").desc_nulls_first(), F.col("id").asc()]
    listed = products.filter(F.col("category").isNotNull()).select("id", "category", "ratings")
    leaders = top_k_per_key(listed, ["category"], order, k + 1, "leader_rank").select(
        F.col("category"), F.col("id").alias("related_id"), F.col("ratings"), "leader_rank")
    pairs = (listed.select(F.col("id").alias("product_id"), "category")
                   .join(leaders, "category")
                   .filter(F.col("related_id") != F.col("product_id")))
    ranked = top_k_per_key(pairs, ["product_id"], [F.col("leader_rank").asc()], k)
    return with_review_count(ranked, reviews, "related_id").select(
        "product_id", "position", "related_id", "ratings", "review_count")


def product_documents(products: DataFrame, reviews: DataFrame, users: DataFrame, flash_sales: DataFrame,
                      as_of: dt.datetime) -> DataFrame:
    """Product page rows: each product with each of its reviews, newest first, and the sale running now.

    One row per product and review, however many reviews there are, with its
    position (created_at, then id, descending) and the reviewer's name and
    avatar; a product without reviews has one row with NULL review columns.
    The flash sale is the active one with start <= as_of <= end (earliest
    end, then lowest id), NULL when none runs. The long description stays in
    the products table.
    """
    placed = position_within(reviews.select(F.col("id").alias("review_id"), "product_id", "user_id", "created_at"),
                             ["product_id"], [F.col("created_at").desc_nulls_first(), F.col("review_id").desc()], "review_position")
    texts = reviews.select(F.col("id").alias("review_id"), "rating", "comment", F.col("images").alias("review_images"))
    reviewer = users.select(F.col("id").alias("user_id"), F.col("name").alias("reviewer_name"), F.col("avatar").alias("reviewer_avatar"))
    shown = (placed.join(texts, "review_id").join(reviewer, "user_id", "left")
                   .withColumnRenamed("product_id", "id").withColumnRenamed("created_at", "reviewed_at"))
    probes = products.select(F.col("id").alias("product_id"), wall_clock(as_of).alias("at"))
    sale = (flash_sale_at(probes, flash_sales, "product_id", "at")
            .select(F.col("product_id").alias("id"), "flash_sale_id", "discount_percent"))
    pages = with_review_count(products.select("id", "name", "price", "category", "ratings", "stock", "vendor_id"), reviews)
    return pages.join(sale, "id", "left").join(shown, "id", "left").select(
        "id", "name", "price", "category", "ratings", "stock", "vendor_id", "review_count", "flash_sale_id", "discount_percent",
        "review_position", "review_id", "rating", "comment", "review_images", "reviewed_at", "reviewer_name", "reviewer_avatar")


def product_specifications(products: DataFrame) -> dict[str, DataFrame]:
    """Every product's specifications as name and value rows.

    Specifications are JSON text: a list of objects with ``key`` and
    ``value``, or one object whose members are the names and values (of a
    repeated name the last counts). Text is kept as stored, numbers and
    booleans as their JSON text; a list or object inside a value is written anew
    without white space or final zeros. Returns ``result`` and ``unreadable``: the
    products whose specifications are no complete JSON value.
    """
    text = F.col("specifications")
    read = F.coalesce(is_json(text), F.lit(False))
    rows = products.select(F.col("id").alias("product_id"), "specifications", read.alias("_read"))
    # Numbers are put in quotes, or parsing would shorten 1.50 to 1.5; \G steps over whole strings.
    # Lists and objects inside values are taken from the text without those quotes.
    quoted = F.regexp_replace(text, r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')
    stored = lambda quoted, plain: F.when(quoted.rlike(r"^[\[{]"), plain).otherwise(quoted)
    start = F.regexp_extract(text, r"^\s*(.)", 1)
    listed = (rows.filter(F.col("_read") & (start == "["))
                  .select("product_id", F.explode(F.arrays_zip(F.from_json(quoted, "array<string>").alias("q"), F.from_json(text, "array<string>").alias("t"))).alias("_entry"))
                  .filter(F.col("_entry.q").rlike(r"^\s*\{"))
                  .select("product_id", *[F.from_json(f"_entry.{c}", "key string, value string").alias(c) for c in "qt"])
                  .select("product_id", F.col("q.key").alias("name"), stored(F.col("q.value"), F.col("t.value")).alias("value"))
                  .filter(F.col("name").isNotNull()))
    members = (rows.filter(F.col("_read") & (start == "{"))
                   .select("product_id", F.posexplode(F.arrays_zip(*[F.map_entries(F.from_json(x, "map<string,string>")).alias(c)
                                                                     for c, x in (("q", quoted), ("t", text))])).alias("_at", "_e"))
                   .groupBy("product_id", F.col("_e.q.key").alias("name"))
                   .agg(F.max_by(F.struct(stored(F.col("_e.q.value"), F.col("_e.t.value")).alias("value")), "_at").alias("_last"))
                   .select("product_id", "name", F.col("_last.value").alias("value")))
    return {"result": listed.unionByName(members).distinct(),
            "unreadable": rows.filter(~F.col("_read") & text.isNotNull()).select("product_id", "specifications")}
