"""Loading raw extracts and feeds: conforming, validation, quarantine and admission."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.rules import blank
from bazaarspark.functions.text import trim_all
from bazaarspark.operators import quality
from bazaarspark.operators.maintenance import conform_products

# Columns that must be present in every row of each table, beyond the rules in ``quality``.
REQUIRED = {
    "users": ("id", "name", "email"),
    "vendor_accounts": ("id", "user_id", "store_name", "business_email"),
    "products": ("id",),
    "product_variants": ("id", "product_id", "price", "stock"),
    "shop_orders": ("id",),
    "order_items": ("id", "order_id", "product_id", "quantity", "price", "image", "title"),
    "payments": ("id", "order_id", "payment_type", "payment_status"),
    "reviews": ("id", "product_id", "user_id", "rating", "comment"),
    "coupons": ("id", "code", "discount_type", "discount_value", "valid_until", "created_by"),
    "flash_sales": ("id", "product_id", "discount_percent", "start_time", "end_time"),
}


def table_rules(name: str, df: DataFrame, as_of) -> list[Column]:
    """Every column rule of one table: its specific rules plus required columns."""
    rules = [F.when(F.col(c).isNull(), F.struct(F.lit(f"{c}_missing").alias("rule"),
                                                F.lit(None).cast("string").alias("value")))
             for c in REQUIRED.get(name, ())]
    if name == "products":
        rules += quality.product_rules(df)
    elif name == "shop_orders":
        rules += quality.order_rules(df, as_of)
    elif name == "flash_sales":
        rules.append(F.when(F.coalesce(F.col("end_time") <= F.col("start_time"), F.lit(False)),
                            F.struct(F.lit("end_not_after_start").alias("rule"),
                                     F.col("end_time").cast("string").alias("value"))))
    return rules


def validate_table(name: str, df: DataFrame, as_of) -> dict[str, DataFrame]:
    """Conform an extract to the current layout and split it into clean and quarantined rows."""
    if name == "products":
        df = conform_products(df)
    return quality.split_clean(df, table_rules(name, df, as_of))


def tag_quality(name: str, df: DataFrame, as_of) -> DataFrame:
    """Conform an extract and add ``quality`` ('clean' or 'quarantine') and its ``broken_rules``."""
    if name == "products":
        df = conform_products(df)
    broken = F.transform(F.array_compact(F.array(*table_rules(name, df, as_of))), lambda v: v["rule"])
    return (df.withColumn("broken_rules", broken)
              .withColumn("quality", F.when(F.size("broken_rules") == 0, F.lit("clean"))
                          .otherwise(F.lit("quarantine"))))


def ingest_products(feed: DataFrame) -> DataFrame:
    """Admit new product listings.

    Required: name, description and category (neither NULL nor ''), price
    and stock (0 is valid). Image links are trimmed, blank ones dropped, and
    each becomes {url, public_id} with a bare-link id 'url_<feed id>_<n>'.
    Specifications default to '[]'. Rejected rows keep NULL images and
    specifications.
    """
    missing = (blank(F.col("name")) | blank(F.col("description")) | blank(F.col("category"))
               | F.col("price").isNull() | F.col("stock").isNull())
    reason = F.when(missing, F.lit("missing_field"))
    urls = F.filter(F.transform(F.coalesce(F.col("image_urls"), F.array().cast("array<string>")), trim_all),
                    lambda u: u.isNotNull() & (u != ""))
    images = F.transform(urls, lambda u, i: F.struct(
        u.alias("url"),
        F.concat(F.lit("url_"), F.col("feed_id").cast("string"), F.lit("_"), (i + 1).cast("string"))
        .alias("public_id")))
    specs = F.coalesce(F.col("specifications"), F.lit("[]"))
    ok = reason.isNull()
    return feed.select("*", reason.alias("reject_reason"),
                       F.when(ok, images).alias("images"),
                       F.when(ok, specs).alias("clean_specifications"))


def authorize_changes(changes: DataFrame, users: DataFrame, vendors: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Audit a product change log (product_id, seq, user_id, action).

    'unknown_user' if the user does not exist; 'admin' for role 'Admin',
    allowed anything. Others need an active vendor account
    ('not_active_vendor'); to update or delete, one of their active vendor
    accounts must own the product ('not_owner'); then 'vendor'.
    """
    people = users.select(F.col("id").alias("user_id"), "role").dropDuplicates(["user_id"]) \
                  .withColumn("_known", F.lit(True))
    active = vendors.filter(F.col("status") == "active").select("user_id", F.col("id").alias("vendor_id"))
    has_active = active.select("user_id").distinct().withColumn("_active", F.lit(True))
    owner = products.select(F.col("id").alias("product_id"), F.col("vendor_id"))
    owns = (active.join(owner, "vendor_id").select("user_id", "product_id").distinct()
                  .withColumn("_owns", F.lit(True)))
    rows = (changes.join(people, "user_id", "left").join(has_active, "user_id", "left")
                   .join(owns, ["user_id", "product_id"], "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_user"))
               .when(F.coalesce(F.col("role") == "Admin", F.lit(False)), F.lit("admin"))
               .when(F.col("_active").isNull(), F.lit("not_active_vendor"))
               .when(F.col("action").isin("update", "delete") & F.col("_owns").isNull(), F.lit("not_owner"))
               .otherwise(F.lit("vendor")))
    return rows.select("product_id", "seq", "user_id", "action", reason.isin("admin", "vendor").alias("allowed"),
                       reason.alias("reason"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
