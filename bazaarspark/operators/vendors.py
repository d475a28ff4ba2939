"""Vendor ledger: commission split, balances, reports, payouts and onboarding.

Every vendor figure derives from one ledger of vendor sales: each finalized
order line of a product that belongs to a vendor, with the sale split into
commission and vendor earnings at the vendor's rate. Reports aggregate the
ledger per vendor (and product, month or category) before joining any
attribute, and per-vendor top-k lists use window-group limits so that a
vendor holding a large share of all sales never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.functions.money import commission, earnings, line_amount, sum_money, vendor_rate
from bazaarspark.functions.ranking import global_position, rank_in_small_groups, top_k_per_key
from bazaarspark.functions.rules import VENDOR_DECISIONS, blank, wall_clock
from bazaarspark.operators.dashboard import month_label, month_of

LEDGER_COLUMNS = ("order_item_id", "vendor_id", "order_id", "product_id", "quantity", "sale_amount",
                  "commission_rate", "commission_amount", "vendor_earnings", "payout_status", "sale_date")


def vendor_sales(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                 vendors: DataFrame) -> DataFrame:
    """The vendor sales ledger.

    One row per order line whose order exists and has left 'Pending' and
    whose product has a vendor, whatever the vendor's status. The vendor's
    commission rate is frozen on the row (0 when missing); commission and
    earnings are each rounded half-up to the cent.
    """
    finalized = (orders.filter(F.col("order_status") != "Pending")
                       .select(F.col("id").alias("order_id"), F.col("created_at").alias("sale_date")))
    owner = (products.filter(F.col("vendor_id").isNotNull())
                     .select(F.col("id").alias("product_id"), "vendor_id")
                     .join(vendors.select(F.col("id").alias("vendor_id"),
                                          F.col("commission_rate").alias("stored_rate")),
                           "vendor_id", "left")
                     .withColumn("commission_rate", vendor_rate(F.col("stored_rate"))))
    lines = order_items.select(F.col("id").alias("order_item_id"), "order_id", "product_id", "quantity", "price")
    sale = line_amount(F.col("price"), F.col("quantity"))
    return (lines.join(finalized, "order_id").join(owner, "product_id")
                 .select("order_item_id", "vendor_id", "order_id", "product_id", "quantity",
                         sale.cast("decimal(12,2)").alias("sale_amount"),
                         F.col("commission_rate").cast("decimal(5,2)").alias("commission_rate"),
                         commission(sale, F.col("commission_rate")).alias("commission_amount"),
                         earnings(sale, F.col("commission_rate")).alias("vendor_earnings"),
                         F.lit("pending").alias("payout_status"), "sale_date"))


def vendor_dashboard(vendors: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Per vendor: listed products, distinct orders, sales, earnings and stored balances."""
    listed = (products.filter(F.col("vendor_id").isNotNull())
                      .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("product_count")))
    figures = sales.groupBy("vendor_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("sale_amount").alias("total_sales"),
        F.sum("vendor_earnings").alias("total_earnings"))
    zero = F.lit(0).cast("long")
    return (vendors.select(F.col("id").alias("vendor_id"), "store_name", "pending_balance", "paid_balance")
                   .join(listed, "vendor_id", "left").join(figures, "vendor_id", "left")
                   .select("vendor_id", "store_name",
                           F.coalesce("product_count", zero).alias("product_count"),
                           F.coalesce("order_count", zero).alias("order_count"),
                           F.coalesce("total_sales", F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
                           F.coalesce("total_earnings", F.lit(0)).cast("decimal(22,2)").alias("total_earnings"),
                           "pending_balance", "paid_balance"))


def vendor_balances(vendors: DataFrame, new_sales: DataFrame, new_payouts: DataFrame | None = None,
                    settlements: DataFrame | None = None) -> DataFrame:
    """Roll balances forward from signed ledger entries.

    pending = opening pending + new earnings - requested payouts + failed payouts;
    paid = opening paid + completed payouts. Payout frames carry
    (vendor_id, amount) and settlements also ``status``.
    """
    entries = new_sales.select("vendor_id", F.col("vendor_earnings").alias("earned"),
                               F.lit(0).cast("decimal(12,2)").alias("pending_delta"),
                               F.lit(0).cast("decimal(12,2)").alias("paid_delta"))
    if new_payouts is not None:
        entries = entries.unionByName(new_payouts.select(
            "vendor_id", F.lit(0).cast("decimal(12,2)").alias("earned"),
            (-F.col("amount")).cast("decimal(12,2)").alias("pending_delta"),
            F.lit(0).cast("decimal(12,2)").alias("paid_delta")))
    if settlements is not None:
        entries = entries.unionByName(settlements.select(
            "vendor_id", F.lit(0).cast("decimal(12,2)").alias("earned"),
            F.when(F.col("status") == "failed", F.col("amount")).otherwise(0).cast("decimal(12,2)")
            .alias("pending_delta"),
            F.when(F.col("status") == "completed", F.col("amount")).otherwise(0).cast("decimal(12,2)")
            .alias("paid_delta")))
    moves = entries.groupBy("vendor_id").agg(F.sum("earned").alias("earned"),
                                             F.sum("pending_delta").alias("pending_delta"),
                                             F.sum("paid_delta").alias("paid_delta"))
    zero = F.lit(0)
    out = vendors.select(F.col("id").alias("vendor_id"), "pending_balance", "paid_balance").join(
        moves, "vendor_id", "left")
    paid_balance = F.col("paid_balance") if settlements is None else \
        (F.col("paid_balance") + F.coalesce("paid_delta", zero)).cast("decimal(22,2)")
    return out.select(
        "vendor_id",
        F.coalesce("earned", zero).cast("decimal(22,2)").alias("new_earnings"),
        (F.col("pending_balance") + F.coalesce("earned", zero) + F.coalesce("pending_delta", zero))
        .cast("decimal(22,2)").alias("pending_balance"),
        paid_balance.alias("paid_balance"))


def vendor_monthly_earnings(sales: DataFrame, as_of: dt.datetime, months: int = 6) -> DataFrame:
    """Earnings per vendor and calendar month from midnight ``months`` months before ``as_of``."""
    since = F.add_months(F.lit(as_of.date()), -months).cast("timestamp_ntz")
    return (sales.filter(F.col("sale_date") >= since)
                 .groupBy("vendor_id", month_of(F.col("sale_date")).alias("month"))
                 .agg(sum_money(F.col("vendor_earnings")).alias("earnings"),
                      F.count(F.lit(1)).alias("sales_count"))
                 .select("vendor_id", "month", month_label(F.col("month")).alias("label"),
                         "earnings", "sales_count"))


def vendor_top_products(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Each vendor's best-selling products by units, with their earnings."""
    per_product = sales.groupBy("vendor_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        sum_money(F.col("vendor_earnings")).alias("total_earnings"))
    top = top_k_per_key(per_product, ["vendor_id"], [F.col("units").desc(), F.col("product_id").asc()], k)
    return (top.join(products.select(F.col("id").alias("product_id"), "name"), "product_id", "left")
               .select("vendor_id", "position", "product_id", "name", "units", "total_earnings"))


def vendor_category_earnings(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Earnings and units per vendor and exact category text, largest first."""
    per_product = sales.groupBy("product_id").agg(
        F.sum("vendor_earnings").alias("earned"), F.sum("quantity").alias("units"))
    per_category = (per_product.join(products.select(F.col("id").alias("product_id"), "vendor_id", "category"),
                                     "product_id")
                               .groupBy("vendor_id", "category")
                               .agg(sum_money(F.col("earned")).alias("earnings"),
                                    F.sum("units").cast("long").alias("units")))
    # A vendor sells in few categories once aggregated.
    return rank_in_small_groups(per_category, ["vendor_id"],
                                [F.col("earnings").desc(), F.col("category").asc_nulls_last()]).select(
        "vendor_id", "category", "earnings", "units", "position")


def vendor_recent_sales(sales: DataFrame, products: DataFrame, as_of: dt.datetime, days: int = 30,
                        k: int = 10) -> DataFrame:
    """Each vendor's latest sales since midnight ``days`` days before ``as_of``'s date."""
    since = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    recent = sales.filter(F.col("sale_date") >= wall_clock(since))
    top = top_k_per_key(recent, ["vendor_id"],
                        [F.col("sale_date").desc_nulls_first(), F.col("order_item_id").desc()], k)
    return (top.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                     "product_id", "left")
               .select("vendor_id", "position", "order_item_id", "product_name", "quantity",
                       F.col("vendor_earnings").alias("earnings"), F.col("sale_date").alias("order_date")))


def approx_vendor_order_counts(sales: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Approximate distinct orders per vendor, exact for small vendors.

    A HyperLogLog++ sketch per vendor (about 1% standard error, so far
    inside 5% for any realistic number of vendors) keeps the aggregate
    bounded however many orders a vendor has. Vendors whose estimate is
    below ``1.5 * exact_below`` are recounted exactly from their distinct
    (vendor, order) pairs, which covers every vendor with at most
    ``exact_below`` orders.
    """
    approx = sales.groupBy("vendor_id").agg(
        F.approx_count_distinct("order_id", rsd).alias("approx"),
        F.count(F.lit(1)).alias("sales_count"))
    small = approx.filter(F.col("approx") < int(1.5 * exact_below)).select("vendor_id")
    exact = (sales.join(small, "vendor_id", "left_semi")
                  .groupBy("vendor_id").agg(F.count_distinct("order_id").alias("exact")))
    return (approx.join(exact, "vendor_id", "left")
                  .select("vendor_id",
                          F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("approx_order_count"),
                          "sales_count"))


def vendor_directory(vendors: DataFrame, users: DataFrame, status: str | None = None) -> DataFrame:
    """Vendors with their owner's name and email, newest first."""
    rows = vendors if status is None else vendors.filter(F.col("status") == F.lit(status))
    owners = users.select(F.col("id").alias("user_id"), F.col("name").alias("owner_name"),
                          F.col("email").alias("owner_email"))
    joined = rows.select(F.col("id").alias("vendor_id"), "user_id", "store_name", "status",
                         "commission_rate", "created_at").join(owners, "user_id")
    ranked = global_position(joined, [F.col("created_at").desc_nulls_first(), F.col("vendor_id").asc()])
    return ranked.select("vendor_id", "store_name", "status", "commission_rate", "owner_name",
                         "owner_email", "position")


def storefronts(vendors: DataFrame, products: DataFrame) -> DataFrame:
    """Each active vendor's public fields and its in-stock product ids, newest first.

    The product list is one vendor's shelf; it is built from (created_at, id)
    pairs only, and vendors without in-stock products get an empty list.
    """
    shelf = (products.filter((F.col("stock") > 0) & F.col("vendor_id").isNotNull())
                     .groupBy("vendor_id")
                     .agg(F.sort_array(F.collect_list(F.struct("created_at", "id")), asc=False).alias("items")))
    active = vendors.filter(F.col("status") == "active").select(
        F.col("id").alias("vendor_id"), "store_name", "store_description", "store_logo")
    ids = F.coalesce(F.transform("items", lambda x: x["id"]), F.array().cast("array<bigint>"))
    return (active.join(shelf, "vendor_id", "left")
                  .select("vendor_id", "store_name", "store_description", "store_logo",
                          ids.alias("products"), F.size(ids).alias("product_count")))


def admit_payouts(requests: DataFrame, vendors: DataFrame) -> DataFrame:
    """Admit payout requests per vendor in ``seq`` order against the pending balance.

    Checks: 'invalid_amount' (amount not above 0), 'vendor_not_active',
    'insufficient_balance' (above what remains). Only accepted requests lower
    the remaining balance, so a later, smaller request can still pass; this
    is a fold, not a running sum, done with ``aggregate`` over each vendor's
    requests of the run in order.
    """
    vend = vendors.select(F.col("id").alias("vendor_id"), "status", "pending_balance")
    per_vendor = (requests.select("vendor_id", "seq", "amount")
                          .groupBy("vendor_id")
                          .agg(F.sort_array(F.collect_list(F.struct("seq", "amount"))).alias("reqs"))
                          .join(vend, "vendor_id", "left"))
    start = F.struct(F.col("pending_balance").cast("decimal(22,2)").alias("bal"),
                     F.array().cast("array<struct<seq:int,amount:decimal(12,2),reason:string,"
                                    "bal:decimal(22,2)>>").alias("out"))

    def step(acc, r):
        reason = (F.when(F.coalesce(r["amount"] <= 0, F.lit(True)), F.lit("invalid_amount"))
                   .when(F.coalesce(F.col("status") != "active", F.lit(True)), F.lit("vendor_not_active"))
                   .when(F.coalesce(r["amount"] > acc["bal"], F.lit(True)), F.lit("insufficient_balance")))
        bal = F.when(reason.isNull(), acc["bal"] - r["amount"]).otherwise(acc["bal"]).cast("decimal(22,2)")
        out = F.concat(acc["out"], F.array(F.struct(r["seq"].cast("int").alias("seq"),
                                                    r["amount"].cast("decimal(12,2)").alias("amount"),
                                                    reason.alias("reason"), bal.alias("bal"))))
        return F.struct(bal.alias("bal"), out.alias("out"))

    done = per_vendor.select("vendor_id", F.inline(F.aggregate("reqs", start, step)["out"]))
    return done.select("vendor_id", "seq", "amount", F.col("reason").isNull().alias("accepted"),
                       F.col("reason").alias("reject_reason"),
                       F.col("bal").cast("decimal(12,2)").alias("balance_after"))


def settle_payouts(payouts: DataFrame, decisions: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """Apply admin decisions to pending payouts and mark the sales they pay.

    Only the first valid decision ('completed' or 'failed', by ``seq``) on a
    payout that is still pending counts. A completed payout marks as paid each
    pending sale of its vendor whose own earnings do not exceed the payout
    amount (each sale alone, not a running total). When several completed
    payouts of a vendor could claim a sale, the earliest decided wins; a later
    payout no larger than an earlier one can claim nothing and is skipped
    before the join, which keeps the fan-out per sale small.

    Decisions may carry transaction_id, notes, at and admin_id, which are
    stamped on the payouts they decide.

    Returns ``payouts`` (one row per payout with the counts) and ``sales``
    (the ledger with payout status and payout id).
    """
    valid = decisions.filter(F.col("status").isin("completed", "failed"))
    stamps = [c for c in ("transaction_id", "notes", "at", "admin_id") if c in decisions.columns]
    first = valid.groupBy("payout_id").agg(
        F.min_by(F.struct("seq", "status", *stamps), F.col("seq")).alias("d"))
    decided = (payouts.join(first, "payout_id", "left")
                      .withColumn("final_status",
                                  F.when((F.col("status") == "pending") & F.col("d").isNotNull(),
                                         F.col("d.status")).otherwise(F.col("status")))
                      .withColumn("decided_seq", F.col("d.seq")))
    completed = decided.filter((F.col("final_status") == "completed") & (F.col("status") == "pending"))
    # Earlier completed payouts of the vendor that are at least as large shadow this one.
    claim_order = F.struct("decided_seq", "payout_id")
    w = Window.partitionBy("vendor_id").orderBy(F.col("decided_seq"), F.col("payout_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    effective = (completed.withColumn("prior_max", F.max("amount").over(w))
                          .filter(F.col("prior_max").isNull() | (F.col("amount") > F.col("prior_max")))
                          .select("payout_id", "vendor_id", "amount", claim_order.alias("claim")))
    pending_sales = sales.filter(F.col("payout_status") == "pending")
    claims = (pending_sales.select("order_item_id", "vendor_id", "vendor_earnings")
                           .join(effective, "vendor_id")
                           .filter(F.col("vendor_earnings") <= F.col("amount"))
                           .groupBy("order_item_id")
                           .agg(F.min_by("payout_id", "claim").alias("paid_by"),
                                F.first("vendor_earnings").alias("vendor_earnings")))
    marked = claims.groupBy(F.col("paid_by").alias("payout_id")).agg(
        F.count(F.lit(1)).alias("sales_marked"), F.sum("vendor_earnings").alias("earnings_marked"))
    result = (decided.join(marked, "payout_id", "left")
                     .select("payout_id", "vendor_id", F.col("final_status").alias("status"),
                             F.coalesce("sales_marked", F.lit(0)).cast("long").alias("sales_marked"),
                             F.coalesce("earnings_marked", F.lit(0)).cast("decimal(22,2)")
                             .alias("earnings_marked"),
                             *[F.when(F.col("status") == "pending", F.col(f"d.{c}")).alias(
                                 {"at": "processed_at", "admin_id": "processed_by"}.get(c, c)) for c in stamps]))
    ledger = (sales.join(claims.select("order_item_id", "paid_by"), "order_item_id", "left")
                   .withColumn("payout_status",
                               F.when(F.col("paid_by").isNotNull(), F.lit("paid")).otherwise(F.col("payout_status")))
                   .withColumnRenamed("paid_by", "payout_id"))
    return {"payouts": result, "sales": ledger}


def payout_report(payouts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Payout requests with store name and business email, newest request first."""
    store = vendors.select(F.col("id").alias("vendor_id"), "store_name", "business_email")
    joined = payouts.select("payout_id", "vendor_id", "amount", "requested_at").join(store, "vendor_id")
    ranked = global_position(joined, [F.col("requested_at").desc_nulls_first(), F.col("payout_id").asc()])
    return ranked.select("payout_id", "vendor_id", "amount", "requested_at", "store_name",
                         "business_email", "position")


def admit_vendor_applications(applications: DataFrame, vendors: DataFrame) -> DataFrame:
    """Seller applications: store name and email required, one vendor per user.

    Accepted applications start 'pending' at a 10% commission, unverified.
    Of several applications by one user in the feed, the first is judged and
    the others are 'already_vendor'.
    """
    existing = vendors.select("user_id").distinct().withColumn("has_vendor", F.lit(True))
    # Arrival order when the feed carries one; otherwise one application per user is judged.
    order_cols = ["seq", "user_id"] if "seq" in applications.columns else ["user_id"]
    apps = applications.withColumn("_order", F.struct(*order_cols))
    firsts = apps.groupBy("user_id").agg(F.min("_order").alias("_first"))
    judged = apps.join(existing, "user_id", "left").join(firsts, "user_id", "left")
    reason = (F.when(blank(F.col("store_name")) | blank(F.col("business_email")), F.lit("missing_field"))
               .when(F.col("has_vendor").isNotNull() | (F.col("_order") != F.col("_first")),
                     F.lit("already_vendor")))
    return judged.select("user_id", reason.alias("reject_reason"),
                         F.when(reason.isNull(), F.lit("pending")).alias("status"),
                         F.when(reason.isNull(), F.lit(10).cast("decimal(5,2)")).alias("commission_rate"),
                         F.when(reason.isNull(), F.lit(False)).alias("is_verified"),
                         "store_name", "business_email")


def apply_vendor_decisions(vendors: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply admin decisions; only activation stamps approval and may change the rate.

    Decisions carry (vendor_id, seq, status, commission_rate, admin_id, at).
    Valid statuses are 'active', 'rejected' and 'suspended' (exact case); the
    last valid decision sets the status, the last activation sets
    approved_at and approved_by, and the last activation with a rate sets it.
    """
    valid = decisions.filter(F.col("status").isin(*VENDOR_DECISIONS))
    is_active = F.col("status") == "active"
    folded = valid.groupBy("vendor_id").agg(
        F.max_by("status", "seq").alias("new_status"),
        F.max_by(F.when(is_active, F.struct("at", "admin_id")), F.when(is_active, F.col("seq"))).alias("approval"),
        F.max_by(F.when(is_active, F.col("commission_rate")),
                 F.when(is_active & F.col("commission_rate").isNotNull(), F.col("seq"))).alias("new_rate"))
    out = vendors.withColumnRenamed("id", "vendor_id").join(folded, "vendor_id", "left")
    return out.select(
        "vendor_id",
        F.coalesce("new_status", "status").alias("status"),
        F.coalesce("new_rate", "commission_rate").cast("decimal(5,2)").alias("commission_rate"),
        F.coalesce(F.col("approval.at"), F.col("approved_at")).alias("approved_at"),
        F.coalesce(F.col("approval.admin_id"), F.col("approved_by")).alias("approved_by"))
