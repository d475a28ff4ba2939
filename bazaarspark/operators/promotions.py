"""Coupons and flash sales: listings, checks, discounts and redemptions.

Coupon and flash-sale tables are small dimensions next to orders; joins
against them are equi-joins (on the upper-cased code or the product id)
with a residual time condition, so Catalyst can broadcast them when their
measured size allows and shuffle-join them otherwise.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.money import percent_of
from bazaarspark.functions.ranking import global_position
from bazaarspark.functions.rules import blank, wall_clock
from bazaarspark.functions.timejoin import within_intervals


def _at(as_of: dt.datetime):
    return wall_clock(as_of)


def under_limit() -> "F.Column":
    """No usage limit, or used fewer times than it (a limit of 0 is exhausted)."""
    return F.col("usage_limit").isNull() | (F.col("used_count") < F.col("usage_limit"))


def coupon_status(coupons: DataFrame, users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Admin coupon list with creator name, availability and validity flags, newest first."""
    creators = users.select(F.col("id").alias("created_by"), F.col("name").alias("created_by_name"))
    rows = coupons.join(creators, "created_by").select(
        "id", "code", "is_active", "created_by_name", under_limit().alias("is_available"),
        (F.col("valid_until") > _at(as_of)).alias("is_valid"), "created_at")
    ranked = global_position(rows, [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    return ranked.select("id", "code", "is_active", "created_by_name", "is_available", "is_valid", "position")


def available_coupons(coupons: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Coupons a shopper can use at ``as_of``: active, unexpired, under their limit."""
    rows = coupons.filter(F.col("is_active") & (F.col("valid_until") > _at(as_of)) & under_limit())
    ranked = global_position(rows.select("id", "code", "discount_type", "discount_value", "valid_until",
                                         "created_at"),
                             [F.col("created_at").desc_nulls_first(), F.col("id").asc()])
    return ranked.select("id", "code", "discount_type", "discount_value", "valid_until", "position")


def coupon_discount(cart_total, discount_type, value, cap) -> "F.Column":
    """The discount a coupon gives on a cart total.

    A percentage is capped by the coupon's maximum unless that is NULL or 0;
    a fixed value is not capped; neither exceeds the total. Rounded half-up.
    """
    pct = percent_of(cart_total, value)
    capped = F.when(cap.isNull() | (cap == 0), pct).otherwise(F.least(pct, cap))
    raw = F.when(discount_type == "percentage", capped).otherwise(value)
    return F.round(F.least(raw, cart_total), 2).cast("decimal(12,2)")


def apply_coupons(requests: DataFrame, coupons: DataFrame, coupon_usage: DataFrame | None = None) -> DataFrame:
    """Check coupon codes against carts; compute discount and final total, consuming nothing.

    Requests carry (request_id, user_id, cart_total, code, at). Checks, first
    failure wins: 'missing_input' (blank code or zero total),
    'invalid_or_expired' (no active coupon with that code ignoring case and
    ``valid_until`` after ``at``; of several, the lowest id), 'minimum_not_met',
    'limit_reached' (a limit other than 0 is reached), and, when a usage table
    is given, 'already_used' by this user.
    """
    req = requests.select("request_id", "user_id", "cart_total", "code", "at")
    live = coupons.filter(F.col("is_active")).select(
        F.upper("code").alias("ucode"), F.col("id").alias("cid"), F.col("valid_until"))
    matched = (req.select("request_id", F.upper("code").alias("ucode"), "at")
                  .join(live, "ucode")
                  .filter(F.col("valid_until") > F.col("at"))
                  .groupBy("request_id").agg(F.min("cid").alias("cid")))
    terms = coupons.select(F.col("id").alias("cid"), "discount_type", "discount_value", "min_purchase_amount",
                           "max_discount_amount", "usage_limit", "used_count")
    rows = req.join(matched, "request_id", "left").join(terms, "cid", "left")
    used = F.lit(False)
    if coupon_usage is not None:
        usage = (coupon_usage.select(F.col("coupon_id").alias("cid"), "user_id").distinct()
                             .withColumn("used_before", F.lit(True)))
        rows = rows.join(usage, ["cid", "user_id"], "left")
        used = F.col("used_before").isNotNull()
    reason = (F.when(blank(F.col("code")) | F.col("cart_total").isNull() | (F.col("cart_total") == 0),
                     F.lit("missing_input"))
               .when(F.col("cid").isNull(), F.lit("invalid_or_expired"))
               .when(F.col("cart_total") < F.col("min_purchase_amount"), F.lit("minimum_not_met"))
               .when(F.col("usage_limit").isNotNull() & (F.col("usage_limit") != 0)
                     & (F.col("used_count") >= F.col("usage_limit")), F.lit("limit_reached"))
               .when(used, F.lit("already_used")))
    discount = coupon_discount(F.col("cart_total"), F.col("discount_type"), F.col("discount_value"),
                               F.col("max_discount_amount"))
    ok = reason.isNull()
    return rows.select("request_id", "user_id", F.when(ok, F.col("cid")).alias("coupon_id"),
                       reason.alias("reject_reason"),
                       F.when(ok, discount).alias("discount"),
                       F.when(ok, (F.col("cart_total") - discount).cast("decimal(12,2)")).alias("final_total"))


def admit_coupons(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Admit new coupon definitions in id order.

    Checks: 'missing_field' (code, type, value or expiry missing),
    'code_exists' (the upper-cased code equals that of an existing coupon or
    of an accepted feed row with a lower id), 'invalid_percentage' (above
    100). Within one upper-cased code the accepted row is the first complete,
    valid one, so acceptance needs one aggregate per code, not a sequential
    pass. Accepted codes are stored upper-case; a missing minimum becomes 0,
    and a cap or limit of 0 becomes NULL.
    """
    missing = (blank(F.col("code")) | F.col("discount_type").isNull() | F.col("discount_value").isNull()
               | F.col("valid_until").isNull())
    bad_pct = (F.col("discount_type") == "percentage") & (F.col("discount_value") > 100)
    rows = feed.withColumn("ucode", F.upper("code")).withColumn("_missing", missing) \
               .withColumn("_bad_pct", F.coalesce(bad_pct, F.lit(False)))
    holders = (rows.filter(~F.col("_missing") & ~F.col("_bad_pct"))
                   .groupBy("ucode").agg(F.min("id").alias("holder")))
    rows = rows.join(holders, "ucode", "left")
    taken = F.col("holder") < F.col("id")
    if existing is not None:
        known = existing.select(F.upper("code").alias("ucode")).distinct().withColumn("known", F.lit(True))
        rows = rows.join(known, "ucode", "left")
        taken = taken | F.col("known").isNotNull()
    reason = (F.when(F.col("_missing"), F.lit("missing_field"))
               .when(F.coalesce(taken, F.lit(False)), F.lit("code_exists"))
               .when(F.col("_bad_pct"), F.lit("invalid_percentage")))
    ok = reason.isNull()
    return rows.select(
        F.col("id").alias("coupon_id"), reason.alias("reject_reason"),
        F.when(ok, F.col("ucode")).alias("code"),
        F.when(ok, F.coalesce("min_purchase_amount", F.lit(Decimal("0.00")))).cast("decimal(10,2)")
        .alias("min_purchase_amount"),
        F.when(ok, F.nullif("max_discount_amount", F.lit(0))).cast("decimal(10,2)").alias("max_discount_amount"),
        F.when(ok, F.nullif("usage_limit", F.lit(0))).cast("int").alias("usage_limit"))


def record_redemptions(coupons: DataFrame, coupon_usage: DataFrame, feed: DataFrame,
                       orders: DataFrame) -> dict[str, DataFrame]:
    """Record redemptions once per (user, coupon, order) and raise used counts.

    A redemption counts when its coupon and order exist and its discount is
    not 0; a triple already in the usage table, or repeated in the feed,
    counts once. The usage limit is not checked again. Returns ``usage``
    (the new usage rows), ``coupons`` (with raised ``used_count``) and
    ``summary`` (coupon_id, redemptions, used_count).
    """
    triple = ["user_id", "coupon_id", "order_id"]
    known_coupons = coupons.select(F.col("id").alias("coupon_id"))
    known_orders = orders.select(F.col("id").alias("order_id"))
    valid = (feed.filter(F.col("discount_applied") != 0)
                 .join(known_coupons, "coupon_id", "left_semi")
                 .join(known_orders, "order_id", "left_semi"))
    fresh = (valid.groupBy(*triple).agg(F.first("discount_applied").alias("discount_applied"),
                                        F.min("used_at").alias("used_at"))
                  .join(coupon_usage.select(*triple), triple, "left_anti"))
    counts = fresh.groupBy("coupon_id").agg(F.count(F.lit(1)).alias("redemptions"))
    raised = (coupons.join(counts.withColumnRenamed("coupon_id", "id"), "id", "left")
                     .withColumn("redemptions", F.coalesce("redemptions", F.lit(0)).cast("long"))
                     .withColumn("new_used_count",
                                 (F.coalesce(F.col("used_count"), F.lit(0)) + F.col("redemptions")).cast("long")))
    summary = raised.select(F.col("id").alias("coupon_id"), "redemptions",
                            F.col("new_used_count").alias("used_count"))
    snapshot = raised.withColumn("used_count", F.col("new_used_count").cast("int")).drop(
        "redemptions", "new_used_count")
    return {"usage": fresh, "coupons": snapshot, "summary": summary}


def flash_sale_prices(flash_sales: DataFrame, products: DataFrame, as_of: dt.datetime,
                      active_only: bool = True) -> DataFrame:
    """Flash sales running at ``as_of`` (end exclusive), with exact sale prices, ending soonest first.

    With ``active_only`` off, every sale of a known product, newest first.
    """
    at = _at(as_of)
    rows = flash_sales
    if active_only:
        rows = rows.filter(F.col("is_active") & (F.col("start_time") <= at) & (at < F.col("end_time")))
    joined = rows.select(F.col("id").alias("flash_sale_id"), "product_id", "discount_percent", "end_time",
                         "created_at").join(
        products.select(F.col("id").alias("product_id"), "name", "price"), "product_id")
    sale_price = F.round(percent_of(F.col("price"), F.lit(100) - F.col("discount_percent")), 2).cast("decimal(9,2)")
    joined = joined.withColumn("sale_price", sale_price)
    order = ([F.col("end_time").asc_nulls_last(), F.col("flash_sale_id").asc()] if active_only
             else [F.col("created_at").desc_nulls_first(), F.col("flash_sale_id").desc()])
    return global_position(joined, order).select(
        "flash_sale_id", "product_id", "name", "price", "discount_percent", "sale_price", "end_time", "position")


def flash_sale_at(probes: DataFrame, flash_sales: DataFrame, probe_key: str, time_col: str) -> DataFrame:
    """For each (product, time) probe, the active sale covering that time, both ends inclusive.

    An interval join, split over time so that a product with many sales and
    probes is spread over several tasks. Of overlapping sales the earliest
    ending, then the lowest id, wins. Probes without a sale keep NULLs.
    """
    sales = flash_sales.filter(F.col("is_active")).select(
        F.col("id").alias("flash_sale_id"), "product_id", "discount_percent", "start_time", "end_time")
    held = within_intervals(probes.select(probe_key, "product_id", time_col), sales, "product_id", time_col, "start_time", "end_time")
    # Every probe adds a row without a sale, which the minimum passes over.
    found = held.select(probe_key, F.struct("end_time", "flash_sale_id", "discount_percent").alias("w"))
    return (found.unionByName(probes.select(probe_key), allowMissingColumns=True)
                 .groupBy(probe_key).agg(F.min("w").alias("w"))
                 .select(probe_key, "w.flash_sale_id", "w.discount_percent", "w.end_time"))


def admit_flash_sales(feed: DataFrame, products: DataFrame) -> DataFrame:
    """Validate flash sale definitions; overlapping sales of a product are allowed."""
    known = products.select(F.col("id").alias("product_id")).distinct().withColumn("known", F.lit(True))
    rows = feed.join(known, "product_id", "left")
    reason = (F.when(F.col("product_id").isNull() | F.col("discount_percent").isNull()
                     | F.col("start_time").isNull() | F.col("end_time").isNull(), F.lit("missing_field"))
               .when(F.col("end_time") <= F.col("start_time"), F.lit("end_not_after_start"))
               .when(F.col("known").isNull(), F.lit("product_not_found"))
               .when((F.col("discount_percent") <= 0) | (F.col("discount_percent") > 100),
                     F.lit("invalid_percentage")))
    return rows.select(F.col("id").alias("flash_sale_id"), reason.alias("reject_reason"))
