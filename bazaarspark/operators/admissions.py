"""The tables that follow from judged feeds: new rows for accepted requests, and new snapshots.

Each function takes a feed, what was decided on it and the table concerned.
``APPENDED`` names the key by which new rows of each growing table are told, so
that ``sources.sinks.publish_changes`` adds them once however often a job runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import global_position
from bazaarspark.operators.ingest import ingest_products
from bazaarspark.session import checkpointed
from bazaarspark.sources.tables import SCHEMAS

APPENDED = {
    "new_products": ["id"], "new_variants": ["id"], "new_users": ["email"], "new_vendor_accounts": ["user_id"], "returns": ["order_id"],
    "vendor_payouts": ["vendor_id", "seq"], "orders": ["id"], "order_items": ["id"], "shipping_info": ["order_id"], "payments": ["order_id"],
    "outbox": ["order_id", "kind"], "sale_alerts": ["user_id", "product_id"],
}


def table_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the columns and types of a shop table; columns that it lacks are NULL."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def with_new_ids(df: DataFrame, stored: DataFrame, order: list[Column]) -> DataFrame:
    """Number rows by ``order``, going on after the highest id of ``stored``."""
    last = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_last"))
    return global_position(df, order, "_position").crossJoin(F.broadcast(last)).withColumn("id", F.col("_last") + F.col("_position")).drop("_last", "_position")


def admitted_products(feed: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Judge a feed of listings; accepted ones become product rows with new ids, the others stay with their reason."""
    judged = checkpointed(ingest_products(feed).drop("specifications").withColumnRenamed("clean_specifications", "specifications"))
    accepted = with_new_ids(judged.where("reject_reason is null"), products, [F.col("feed_id")])
    return {"result": judged, "new_products": table_rows(accepted, "products"), "rejected_products": judged.where("reject_reason is not null")}


def admitted_coupons(feed: DataFrame, judged: DataFrame) -> DataFrame:
    """The coupons table made of the accepted rows of a feed, as judged by ``promotions.admit_coupons``; new coupons are active and unused."""
    ok = judged.where("reject_reason is null").drop("reject_reason").withColumnRenamed("coupon_id", "id").dropDuplicates(["id"])
    given = feed.drop(*[c for c in ok.columns if c != "id"]).dropDuplicates(["id"])
    return table_rows(given.join(ok, "id").withColumn("used_count", F.lit(0)).withColumn("is_active", F.lit(True)), "coupons")


def admitted_variants(feed: DataFrame, judged: DataFrame) -> DataFrame:
    """Variant rows for the accepted rows of a feed; '' in size, colour or sku is NULL."""
    accepted = feed.join(judged.where("accepted").select("feed_id"), "feed_id", "left_semi").withColumnRenamed("feed_id", "id")
    blanks = {c: F.nullif(F.col(c), F.lit("")) for c in ("size", "color", "sku")}
    return table_rows(accepted.withColumns(blanks).withColumn("is_default", F.lit(False)), "product_variants")


def admitted_users(signups: DataFrame, judged: DataFrame, users: DataFrame) -> DataFrame:
    """One account with a new id for each email that created one, with the sign-up's name and avatar where it has them."""
    created = signups.join(judged.where("outcome = 'created'").select("signup_id"), "signup_id", "left_semi")
    first = created.groupBy("email").agg(F.min_by(F.struct(*created.columns), "signup_id").alias("_first")).select("_first.*")
    return table_rows(with_new_ids(first, users, [F.col("email").asc_nulls_last()]).withColumn("role", F.lit("User")), "users")


def admitted_vendors(judged: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor rows with new ids and empty balances for accepted applications."""
    accepted = with_new_ids(judged.where("reject_reason is null"), vendors, [F.col("user_id")])
    balances = {c: F.lit(0) for c in ("total_sales", "total_commission", "pending_balance", "paid_balance")}
    return table_rows(accepted.withColumns(balances), "vendor_accounts")


def admitted_payouts(judged: DataFrame, vendors: DataFrame) -> dict[str, DataFrame]:
    """Pending payouts for accepted requests, and the vendors with what is left of their pending balance."""
    payouts = judged.where("accepted").select("vendor_id", "seq", "amount", F.lit("pending").alias("status"))
    left = judged.groupBy("vendor_id").agg(F.max_by(F.struct("balance_after"), "seq").alias("_left"))
    return {"vendor_payouts": payouts, "vendor_accounts": with_balances(vendors, left.select("vendor_id", "_left.balance_after"), "balance_after")}


def with_balances(vendors: DataFrame, balances: DataFrame, column: str = "pending_balance") -> DataFrame:
    """The vendor table with the pending balances of ``balances`` (vendor_id and ``column``)."""
    new = balances.select(F.col("vendor_id").alias("id"), F.struct(column).alias("_new"))
    pending = F.when(F.col("_new").isNotNull(), F.col(f"_new.{column}")).otherwise(F.col("pending_balance"))
    return table_rows(vendors.join(new, "id", "left").withColumn("pending_balance", pending), "vendor_accounts")
