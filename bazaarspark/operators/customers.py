"""Customers: directory, sign-up merges, wishlists and address books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position, page_of, position_within, rank_in_small_groups
from bazaarspark.functions.rules import blank
from bazaarspark.operators.catalog import with_review_count

# Columns of a saved address that must be present.
ADDRESS_REQUIRED = ("full_name", "phone", "address_line1", "city", "state", "zip")
DEFAULT_COUNTRY = "India"


def customer_directory(users: DataFrame, per_page: int = 10) -> DataFrame:
    """Customer accounts (role 'User'), newest first, paged, with the total count.

    Only public profile columns are returned; credentials never leave the table.
    """
    rows = users.filter(F.col("role") == "User").select("id", "name", "email", "avatar", "created_at")
    ranked = global_position(rows, [F.col("created_at").desc_nulls_first(), F.col("id").asc()], "position", "total")
    return ranked.select("id", "name", "email", "avatar", "created_at", "position",
                         page_of(F.col("position"), per_page).alias("page"), "total")


def merge_users(users: DataFrame, signups: DataFrame) -> DataFrame:
    """Resolve sign-ups (signup_id, email, provider) against accounts by exact email.

    A 'direct' sign-up with a known email is 'rejected'; a federated one is
    'linked' to the lowest account id holding that email; otherwise the
    sign-up 'created' a new account (user_id NULL until it is written).
    """
    holders = (users.filter(F.col("email").isNotNull())
                    .groupBy("email").agg(F.min("id").alias("holder")))
    rows = signups.join(holders, "email", "left")
    outcome = (F.when(F.col("holder").isNotNull() & (F.col("provider") == "direct"), F.lit("rejected"))
                .when(F.col("holder").isNotNull(), F.lit("linked"))
                .otherwise(F.lit("created")))
    return rows.select("signup_id", "provider", outcome.alias("outcome"),
                       F.when(outcome == "linked", F.col("holder")).alias("user_id"))


def merge_wishlists(actions: DataFrame, products: DataFrame, wishlists: DataFrame | None = None) -> DataFrame:
    """Replay wishlist actions (user_id, product_id, action, at) into the saved pairs.

    Actions apply by time, removes and clears before adds at equal times.
    A pair survives if its last add comes after its last remove and after
    its user's last clear; ``added_at`` is the first add after the later of
    the two, so a repeated add keeps the first row. Adds of unknown products
    are ignored. Everything is per-pair and per-user aggregation.
    """
    known = products.select(F.col("id").alias("product_id"))
    acts = actions.select("user_id", "product_id", "action", "at")
    if wishlists is not None:
        acts = acts.unionByName(wishlists.select("user_id", "product_id", F.lit("add").alias("action"),
                                                 F.col("created_at").alias("at")))
    adds = acts.filter(F.col("action") == "add").join(known, "product_id", "left_semi")
    removes = acts.filter(F.col("action") == "remove")
    clears = (acts.filter(F.col("action") == "clear").groupBy("user_id")
                  .agg(F.max("at").alias("last_clear")))
    last_remove = removes.groupBy("user_id", "product_id").agg(F.max("at").alias("last_remove"))
    cutoffs = (adds.select("user_id", "product_id").distinct()
                   .join(last_remove, ["user_id", "product_id"], "left")
                   .join(clears, "user_id", "left")
                   .select("user_id", "product_id",
                           F.greatest("last_remove", "last_clear").alias("cutoff")))
    return (adds.join(cutoffs, ["user_id", "product_id"])
                .filter(F.col("cutoff").isNull() | (F.col("at") >= F.col("cutoff")))
                .groupBy("user_id", "product_id").agg(F.min("at").alias("added_at")))


def wishlist_report(wishlists: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each user's saved products with product fields and review count, newest first."""
    product = products.select(F.col("id").alias("product_id"), "name", "price", "stock")
    rows = with_review_count(wishlists.select("user_id", "product_id", "added_at").join(product, "product_id"),
                             reviews, "product_id")
    ranked = position_within(rows, ["user_id"], [F.col("added_at").desc_nulls_first(), F.col("product_id").asc()])
    return ranked.select("user_id", "product_id", "added_at", "name", "price", "stock", "review_count", "position")


def in_wishlist(pairs: DataFrame, wishlists: DataFrame, key: str) -> DataFrame:
    """Flag each (user, product) row as saved in a wishlist or not; NULL ids are never saved."""
    saved = wishlists.select("user_id", "product_id").distinct().withColumn("_saved", F.lit(True))
    return (pairs.join(saved, ["user_id", "product_id"], "left")
                 .select(key, "user_id", "product_id", F.coalesce("_saved", F.lit(False)).alias("saved")))


def address_book(feed: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """Admit new addresses and list each user's book, default first, then newest.

    Required fields must be present; the country defaults to India. A user's
    first accepted address becomes the default unless the user already has
    addresses. Rejected rows keep NULL country, default flag and position.
    """
    missing = F.lit(False)
    for f in ADDRESS_REQUIRED:
        missing = missing | blank(F.col(f))
    rows = feed.withColumn("reject_reason", F.when(missing, F.lit("missing_field")))
    ok = rows.filter(F.col("reject_reason").isNull())
    first = ok.groupBy("user_id").agg(F.min("seq").alias("_first_seq"))
    if addresses is not None:
        has_book = addresses.select("user_id").distinct().withColumn("_has_book", F.lit(True))
        first = first.join(has_book, "user_id", "left").filter(F.col("_has_book").isNull()).drop("_has_book")
    accepted = (ok.join(first, "user_id", "left")
                  .withColumn("is_default", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False)))
                  .withColumn("country", F.coalesce(F.col("country"), F.lit(DEFAULT_COUNTRY))))
    # One user's address book is small.
    listed = rank_in_small_groups(accepted, ["user_id"],
                                  [F.col("is_default").desc(), F.col("at").desc_nulls_first(),
                                   F.col("address_id").desc()])
    rejected = rows.filter(F.col("reject_reason").isNotNull()).select(
        "address_id", "user_id", "reject_reason", F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("boolean").alias("is_default"), F.lit(None).cast("int").alias("position"))
    return listed.select("address_id", "user_id", "reject_reason", "country", "is_default", "position") \
                 .unionByName(rejected)
