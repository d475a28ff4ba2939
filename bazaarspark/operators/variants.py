"""Product variants: enriched listings, facets, matching and admission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position, position_within, rank_in_small_groups
from bazaarspark.functions.rules import blank

VARIANT_COLUMNS = ("id", "product_id", "sku", "size", "color", "price", "stock", "is_default")
from bazaarspark.session import checkpointed


def variant_catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variants with their product's name, description and category.

    ``position_in_product`` ranks a product's variants default first, then
    oldest; ``global_position`` is the store-wide newest-first listing.
    """
    product = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                              F.col("description").alias("product_description"),
                              F.col("category").alias("product_category"))
    rows = variants.select(*VARIANT_COLUMNS, "created_at").join(product, "product_id")
    in_product = position_within(
        rows, ["product_id"],
        [F.coalesce(F.col("is_default"), F.lit(False)).desc(), F.col("created_at").asc_nulls_last(),
         F.col("id").asc()], "position_in_product")
    listed = global_position(in_product, [F.col("created_at").desc_nulls_first(), F.col("id").desc()],
                             "global_position")
    return listed.select(*VARIANT_COLUMNS, "product_name", "product_description", "product_category",
                         "position_in_product", "global_position")


def _facet_figures():
    return [F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("total_stock"),
            F.min("price").alias("min_price"), F.max("price").alias("max_price")]


def size_facets(variants: DataFrame) -> DataFrame:
    """Per product and exact size text: stock, price range and variant count."""
    groups = (variants.filter(F.col("size").isNotNull())
                      .groupBy("product_id", "size")
                      .agg(*_facet_figures(), F.count(F.lit(1)).alias("variant_count")))
    # A product has few distinct sizes once aggregated.
    return rank_in_small_groups(groups, ["product_id"], [F.col("size").asc()]).select(
        "product_id", "size", "total_stock", "min_price", "max_price", "variant_count", "position")


def color_facets(variants: DataFrame, sizes: tuple = (None, "M")) -> DataFrame:
    """Per product and exact colour, overall (size_filter NULL) and within each given size."""
    coloured = variants.filter(F.col("color").isNotNull())
    parts = []
    for size in sizes:
        rows = coloured if size is None else coloured.filter(F.col("size") == F.lit(size))
        parts.append(rows.groupBy("product_id", "color").agg(*_facet_figures())
                         .withColumn("size_filter", F.lit(size).cast("string")))
    facets = parts[0]
    for extra in parts[1:]:
        facets = facets.unionByName(extra)
    return rank_in_small_groups(facets, ["size_filter", "product_id"], [F.col("color").asc()]).select(
        "size_filter", "product_id", "color", "total_stock", "min_price", "max_price", "position")


def variant_defaults(variants: DataFrame) -> DataFrame:
    """At most one default per product: the latest default choice wins, none promoted.

    The winner per product comes from a partial aggregate (skew-safe); rows
    then learn their flag by a join on the variant id alone.
    """
    winners = (variants.filter(F.col("is_default"))
                       .groupBy("product_id")
                       .agg(F.max_by("id", F.struct("created_at", "id")).alias("id"))
                       .select("id", F.lit(True).alias("wins")))
    stored = F.coalesce(F.col("is_default"), F.lit(False))
    resolved = F.coalesce(F.col("wins"), F.lit(False))
    return (variants.select("id", "product_id", "is_default").join(winners, "id", "left")
                    .select("id", "product_id", resolved.alias("is_default"),
                            (resolved != stored).alias("changed")))


def attribute_keys(variants: DataFrame) -> DataFrame:
    """The keys under which each variant (id, product_id, size, color) is found: both attributes, or either alone.

    NULL in a key stands for an attribute that wasn't asked for.
    """
    keys = F.array_distinct(F.array(F.struct("size", "color"), F.struct("size", F.lit(None).cast("string").alias("color")),
                                    F.struct(F.lit(None).cast("string").alias("size"), "color")))
    others = [c for c in variants.columns if c not in ("size", "color")]
    return (variants.select(*others, F.explode(keys).alias("_key")).select(*others, "_key.*")
                    .where("size is not null or color is not null"))


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return ((left["product_id"] == right["product_id"]) & left["size"].eqNullSafe(right["size"])
            & left["color"].eqNullSafe(right["color"]))


def match_variants(requests: DataFrame, variants: DataFrame) -> DataFrame:
    """Resolve (product, size, colour) requests to the lowest-id matching variant.

    An omitted attribute matches anything; omitting both is rejected
    ('no_attributes'); no match is 'not_found'. Variants are first reduced to
    the lowest id per key, so a request meets one row however many variants
    its product has.
    """
    req = requests.select("request_id", "product_id", "size", "color")
    lowest = (attribute_keys(variants.select("id", "product_id", "size", "color"))
              .groupBy("product_id", "size", "color").agg(F.min("id").alias("variant_id")))
    reason = (F.when(req["size"].isNull() & req["color"].isNull(), F.lit("no_attributes"))
               .when(F.col("variant_id").isNull(), F.lit("not_found")))
    return req.join(lowest, _same_key(req, lowest), "left").select(
        "request_id", req["product_id"], "variant_id", reason.alias("reject_reason"))


def admit_variants(feed: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Admit new variants in feed order against the snapshot and earlier accepted rows.

    Checks, first failure wins: 'missing_field' (price or stock missing),
    'product_not_found', 'duplicate_variant' (size or colour given and an
    existing or earlier accepted variant of the product matches under the
    matching rule), 'sku_taken' (the sku is held by the snapshot or an earlier
    accepted row). '' in size, colour or sku means NULL.

    Rows are decided in rounds. A row is refused once an accepted one before
    it holds its key or sku, and accepted once no undecided one before it
    could. The first undecided row can always be decided, so the rounds end;
    each is written to the shared checkpoint folder.
    """
    def nul(c):
        return F.when(blank(F.col(c)), None).otherwise(F.col(c)).alias(c)

    known = products.select(F.col("id").alias("product_id")).distinct().withColumn("known", F.lit(True))
    skus = variants.where("sku is not null").select("sku").distinct().withColumn("sku_stored", F.lit(True))
    stored = (attribute_keys(variants.select("product_id", "size", "color")).distinct().withColumn("key_stored", F.lit(True)))
    rows = feed.select("feed_id", "product_id", nul("size"), nul("color"), nul("sku"), "price", "stock")
    rows = rows.join(known, "product_id", "left").join(skus, "sku", "left")
    reason = (F.when(F.col("price").isNull() | F.col("stock").isNull(), F.lit("missing_field"))
               .when(F.col("known").isNull(), F.lit("product_not_found"))
               .when(F.col("key_stored"), F.lit("duplicate_variant")))
    state = checkpointed(rows.join(stored, _same_key(rows, stored), "left").select(
        "feed_id", rows["product_id"], rows["size"], rows["color"], "sku", F.coalesce("sku_stored", F.lit(False)).alias("sku_stored"),
        reason.alias("reason"), F.lit(False).alias("accepted")))

    accepted, open_ = F.col("accepted"), F.col("reason").isNull() & ~F.col("accepted") & ~F.col("sku_stored")
    first = lambda prefix: [F.min(F.when(accepted, F.col("feed_id"))).alias(f"{prefix}_taken"),
                            F.min(F.when(open_, F.col("feed_id"))).alias(f"{prefix}_open")]
    before = lambda name: F.coalesce(F.col(name) < F.col("feed_id"), F.lit(False))
    while not state.where("reason is null and not accepted").isEmpty():
        could = state.where(accepted | open_)
        by_key = attribute_keys(could.drop("sku")).groupBy("product_id", "size", "color").agg(*first("key"))
        by_sku = could.where("sku is not null").groupBy("sku").agg(*first("sku"))
        left = state.where("reason is null and not accepted").drop("reason", "accepted")
        held = left.join(by_key, _same_key(left, by_key), "left").select(left["*"], "key_taken", "key_open").join(by_sku, "sku", "left")
        waits = before("key_open") | (before("sku_open") & ~before("sku_taken") & ~F.col("sku_stored"))
        reason = (F.when(before("key_taken"), F.lit("duplicate_variant"))
                   .when(~before("key_open") & (F.col("sku_stored") | before("sku_taken")), F.lit("sku_taken")))
        decided = held.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull() & ~waits)
        state = checkpointed(state.where("reason is not null or accepted").unionByName(decided.select(*state.columns)))
    return state.select("feed_id", "accepted", F.col("reason").alias("reject_reason"))
