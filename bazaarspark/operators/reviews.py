"""Reviews and returns: verified-purchase admission, merges, ratings and return requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position
from bazaarspark.functions.rules import RETURN_DECISIONS, blank
from bazaarspark.functions.stats import mean_2dp


def paid_purchases(orders: DataFrame, order_items: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs bought in an order whose payment row is 'Paid'."""
    paid_orders = (orders.select(F.col("id").alias("order_id"), F.col("buyer_id").alias("user_id"))
                         .join(payments.filter(F.col("payment_status") == "Paid").select("order_id"),
                               "order_id", "left_semi"))
    return (order_items.select("order_id", "product_id").join(paid_orders, "order_id")
                       .select("user_id", "product_id").distinct())


def verified_reviews(feed: DataFrame, orders: DataFrame, order_items: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Tag each review with ``reject_reason``: rating or comment missing, or not a verified buyer.

    A comment of white space alone is accepted; only NULL or '' is missing.
    """
    bought = paid_purchases(orders, order_items, payments).withColumn("_bought", F.lit(True))
    rows = feed.join(bought, ["user_id", "product_id"], "left")
    reason = (F.when(F.col("rating").isNull() | blank(F.col("comment")), F.lit("missing_field"))
               .when(F.col("_bought").isNull(), F.lit("not_verified_buyer")))
    return rows.withColumn("reject_reason", reason).drop("_bought")


def merge_reviews(admitted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert on (product_id, user_id): the latest review's content over the first review's id and date.

    Content (rating, comment, images) comes from the latest review by
    created_at, then id; the merged row keeps the id and created_at of the
    earliest review of the pair. One aggregate per pair.
    """
    cols = ["id", "product_id", "user_id", "rating", "comment", "created_at", "images"]
    both = admitted.select(*cols)
    if existing is not None:
        both = existing.select(*cols).unionByName(both)
    latest = F.struct("created_at", "id")
    merged = both.groupBy("product_id", "user_id").agg(
        F.min_by(F.struct("id", "created_at"), latest).alias("first"),
        F.max_by(F.struct("rating", "comment", "images"), latest).alias("last"))
    return merged.select(F.col("first.id").alias("id"), "product_id", "user_id", "last.rating", "last.comment",
                         F.col("first.created_at").alias("created_at"), "last.images")


def product_ratings(merged: DataFrame) -> DataFrame:
    """Per product: merged review count and mean rating rounded half-up to 2 places."""
    return merged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        mean_2dp(F.col("rating")).cast("decimal(3,2)").alias("rating"))


def recompute_ratings(products: DataFrame, ratings: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Products with ratings recomputed for touched products (all rated ones by default).

    A touched product whose last review is gone gets NULL.
    """
    touched = touched if touched is not None else ratings.select("product_id")
    touched = touched.select(F.col("product_id").alias("id")).distinct().withColumn("_touched", F.lit(True))
    new = ratings.select(F.col("product_id").alias("id"), F.col("rating").alias("_new"))
    return (products.join(touched, "id", "left").join(new, "id", "left")
                    .withColumn("ratings", F.when(F.col("_touched").isNotNull(), F.col("_new"))
                                .otherwise(F.col("ratings")).cast("decimal(3,2)"))
                    .drop("_touched", "_new"))


def refresh_product_ratings(reviews: DataFrame, orders: DataFrame, order_items: DataFrame,
                            payments: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Admit verified reviews, merge one per (product, user) and recompute ratings.

    Returns ``ratings`` (per product with a merged review), ``reviews`` (the
    merged table), ``products`` (with new ratings) and ``rejected``.
    """
    judged = verified_reviews(reviews, orders, order_items, payments)
    admitted = judged.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    merged = merge_reviews(admitted)
    ratings = product_ratings(merged)
    return {"ratings": ratings, "reviews": merged, "products": recompute_ratings(products, ratings),
            "rejected": judged.filter(F.col("reject_reason").isNotNull())}


def admit_returns(feed: DataFrame, orders: DataFrame, returns: DataFrame | None = None) -> DataFrame:
    """Admit return requests (request_id, order_id, user_id, reason) in request order.

    Checks: 'missing_field', 'order_not_found', 'not_owner', 'not_delivered'
    (status not exactly 'Delivered'), 'already_requested' (an earlier
    accepted request, or any stored return, even a rejected one). The other
    checks depend only on the request and its order, so the accepted request
    of an order is the first that passes them: one aggregate, no sequential
    pass.
    """
    order = orders.select(F.col("id").alias("order_id"), "buyer_id", "order_status", F.lit(True).alias("_found"))
    rows = feed.join(order, "order_id", "left")
    static = (F.when(F.col("order_id").isNull() | blank(F.col("reason")), F.lit("missing_field"))
               .when(F.col("_found").isNull(), F.lit("order_not_found"))
               .when(~F.col("user_id").eqNullSafe(F.col("buyer_id")), F.lit("not_owner"))
               .when(~F.coalesce(F.col("order_status") == "Delivered", F.lit(False)), F.lit("not_delivered")))
    rows = rows.withColumn("_static", static)
    firsts = (rows.filter(F.col("_static").isNull()).groupBy("order_id")
                  .agg(F.min("request_id").alias("_first")))
    rows = rows.join(firsts, "order_id", "left")
    earlier = F.col("_first") < F.col("request_id")
    if returns is not None:
        stored = returns.select("order_id").distinct().withColumn("_stored", F.lit(True))
        rows = rows.join(stored, "order_id", "left")
        earlier = earlier | F.col("_stored").isNotNull()
    reason = F.coalesce(F.col("_static"), F.when(F.coalesce(earlier, F.lit(False)), F.lit("already_requested")))
    return rows.select("request_id", "order_id", "user_id", "reason", reason.alias("reject_reason"),
                       F.when(reason.isNull(), F.lit("Pending")).alias("status"),
                       F.when(reason.isNull(), F.lit(0).cast("decimal(10,2)")).alias("refund_amount"))


def resolve_returns(returns: DataFrame, decisions: DataFrame) -> dict[str, DataFrame]:
    """Apply admin decisions (return_id, seq, status, refund_amount) to returns.

    A decision naming an unknown return or a status other than Approved,
    Rejected or Refunded is rejected. The highest-seq valid decision sets the
    status and the refund (0 when not given; not capped by the order total).
    Returns ``returns`` (the new table) and ``decisions`` with a reject_reason.
    """
    known = returns.select(F.col("return_id")).distinct().withColumn("_known", F.lit(True))
    judged = decisions.join(known, "return_id", "left").withColumn(
        "reject_reason",
        F.when(F.col("_known").isNull(), F.lit("return_not_found"))
         .when(~F.coalesce(F.col("status").isin(*RETURN_DECISIONS), F.lit(False)), F.lit("invalid_status")))
    last = (judged.filter(F.col("reject_reason").isNull())
                  .groupBy("return_id")
                  .agg(F.max_by(F.struct("status", "refund_amount"), "seq").alias("d")))
    updated = (returns.join(last, "return_id", "left")
                      .withColumn("status", F.coalesce(F.col("d.status"), F.col("status")))
                      .withColumn("refund_amount",
                                  F.when(F.col("d").isNotNull(), F.coalesce(F.col("d.refund_amount"), F.lit(0)))
                                   .otherwise(F.col("refund_amount")).cast("decimal(10,2)"))
                      .drop("d"))
    return {"returns": updated, "decisions": judged.drop("_known")}


def returns_report(returns: DataFrame, users: DataFrame, orders: DataFrame, status: str | None = None) -> DataFrame:
    """Returns with the customer's name and email and the order total, newest first."""
    rows = returns if status is None else returns.filter(F.col("status") == F.lit(status))
    people = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                          F.col("email").alias("user_email"))
    totals = orders.select(F.col("id").alias("order_id"), F.col("total_price").alias("order_total"))
    joined = rows.join(people, "user_id").join(totals, "order_id")
    ranked = global_position(joined, [F.col("created_at").desc_nulls_first(), F.col("return_id").asc()])
    return ranked.select("return_id", "status", "user_name", "user_email", "order_total", "created_at", "position")
