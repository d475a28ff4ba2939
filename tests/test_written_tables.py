"""Tables that jobs leave behind, read back after running twice. All feeds are made up for the tests."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from bazaarspark.operators.admissions import (APPENDED, admitted_coupons, admitted_payouts, admitted_products, admitted_users, admitted_variants,
                                              admitted_vendors)
from bazaarspark.operators.customers import merge_users
from bazaarspark.operators.orders import checkout_tables
from bazaarspark.operators.promotions import admit_coupons
from bazaarspark.operators.variants import admit_variants
from bazaarspark.operators.vendors import admit_payouts, admit_vendor_applications
from bazaarspark.session import briefly_checkpointed, checkpoint_dir
from bazaarspark.sources.sinks import append_new, publish_changes, read_appended, read_current
from bazaarspark.sources.tables import SCHEMAS, read_table


def rows(spark, table, *given):
    """Rows of a shop table from the named values; all others are NULL."""
    return spark.createDataFrame([tuple(g.get(f.name) for f in SCHEMAS[table].fields) for g in given], SCHEMAS[table])


def test_keys_are_appended_once(spark, tmp_path):
    target, batch = str(tmp_path), spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id long, v string")
    assert read_appended(spark, target, "t") is None
    for _ in range(2):
        append_new(batch, target, "t", ["id"])
    append_new(spark.createDataFrame([(2, "x"), (3, "e")], "id long, v string"), target, "t", ["id"])
    assert sorted((r.id or 0 for r in read_appended(spark, target, "t").collect())) == [0, 1, 2, 3]
    # A batch that was written but never logged stays invisible.
    batch.withColumn("id", F.col("id") + 10).write.parquet(f"{target}/t/b-unfinished")
    assert read_appended(spark, target, "t").count() == 4


def test_checkout_writes_each_order_once(spark, tmp_path):
    place = {c: "x" for c in ("full_name", "state", "city", "country", "address", "pincode", "phone")}
    carts = rows(spark, "carts", {"id": 10, "buyer_id": 1, "payment_intent_id": "pi_1", **place}, {"id": 11, "buyer_id": 2, **place}, {"id": 12, "buyer_id": 2})
    lines = rows(spark, "cart_items", {"id": 1, "cart_id": 10, "product_id": 5, "quantity": 2}, {"id": 2, "cart_id": 11, "product_id": 5, "quantity": 1})
    products = rows(spark, "products", {"id": 5, "name": "Lamp", "price": Decimal("10.00"), "stock": 3})
    for _ in range(2):
        judged = publish_changes(checkout_tables(carts, lines, products), str(tmp_path), "priced_carts", APPENDED)
    assert {r.cart_id: r.reject_reason for r in judged.collect()} == {10: None, 11: None, 12: "missing_shipping"}
    orders = {r.id: (r.total_price, r.order_status) for r in read_appended(spark, str(tmp_path), "orders").collect()}
    assert orders == {10: (Decimal("26.00"), "Pending"), 11: (Decimal("14.00"), "Pending")}
    assert [r.charge_minor for r in read_appended(spark, str(tmp_path), "payments").collect()] == [2600]
    assert read_appended(spark, str(tmp_path), "order_items").count() == read_appended(spark, str(tmp_path), "shipping_info").count() == 2
    assert [r.cart_id for r in read_current(spark, str(tmp_path), "rejected_carts").collect()] == [12]


def test_listings_and_coupons(spark):
    products = rows(spark, "products", {"id": 7, "name": "Old"})
    feed = spark.createDataFrame([(1, "Lamp", "Bright", Decimal("9.00"), "Home", 0, [" u "], None), (2, "", "x", None, "Home", 1, None, None)],
                                 "feed_id long, name string, description string, price decimal(7,2), category string, stock int, "
                                 "image_urls array<string>, specifications string")
    out = admitted_products(feed, products)
    new = out["new_products"].collect()
    assert [(r.id, r.name, r.images[0].url, r.specifications) for r in new] == [(8, "Lamp", "u", "[]")]
    assert [(r.feed_id, r.reject_reason) for r in out["rejected_products"].collect()] == [(2, "missing_field")]
    assert out["new_products"].schema.simpleString() == SCHEMAS["products"].simpleString() and out["result"].count() == 2
    coupons = rows(spark, "coupons", {"id": 1, "code": "ab", "discount_type": "fixed", "discount_value": Decimal(5), "usage_limit": 0}, {"id": 2, "code": "AB"})
    coupons = coupons.withColumn("valid_until", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    stored = admitted_coupons(coupons, admit_coupons(coupons)).collect()
    assert [(r.id, r.code, r.usage_limit, r.used_count, r.discount_value) for r in stored] == [(1, "AB", None, 0, Decimal(5))]


def test_variants_accounts_and_vendors(spark):
    variants = rows(spark, "product_variants", {"id": 1, "product_id": 5, "size": "M"})
    feed = spark.createDataFrame([(2, 5, "M", "", None, Decimal(1), 1), (3, 5, "L", "", "", Decimal(1), 1)],
                                 "feed_id long, product_id long, size string, color string, sku string, price decimal(10,2), stock int")
    new = admitted_variants(feed, admit_variants(feed, variants, rows(spark, "products", {"id": 5}))).collect()
    assert [(r.id, r.size, r.color, r.sku) for r in new] == [(3, "L", None, None)]
    users = rows(spark, "users", {"id": 4, "email": "a@x.org"})
    signups = spark.createDataFrame([(1, "a@x.org", "direct", "A"), (2, "b@x.org", "direct", "B"), (3, "b@x.org", "federated", "C")],
                                    "signup_id long, email string, provider string, name string")
    accounts = admitted_users(signups, merge_users(users, signups), users).collect()
    assert [(r.id, r.email, r.name, r.role) for r in accounts] == [(5, "b@x.org", "B", "User")]
    vendors = rows(spark, "vendor_accounts", {"id": 9, "user_id": 4, "status": "active", "pending_balance": Decimal(10)}, {"id": 10, "pending_balance": Decimal(1)})
    applications = spark.createDataFrame([(4, "S", "a@x.org"), (5, "T", "b@x.org")], "user_id long, store_name string, business_email string")
    assert [(r.id, r.user_id, r.status, r.pending_balance) for r in admitted_vendors(admit_vendor_applications(applications, vendors), vendors).collect()] == [
        (11, 5, "pending", Decimal(0))]
    requests = spark.createDataFrame([(9, 1, Decimal(6)), (9, 2, Decimal(6)), (9, 3, Decimal(4))], "vendor_id long, seq int, amount decimal(12,2)")
    out = admitted_payouts(admit_payouts(requests, vendors), vendors)
    assert sorted(r.seq for r in out["vendor_payouts"].collect()) == [1, 3]
    assert {r.id: r.pending_balance for r in out["vendor_accounts"].collect()} == {9: Decimal(0), 10: Decimal(1)}


def test_order_documents_keep_all_columns(spark, sf001):
    from bazaarspark.plans.orders import order_documents_job

    assert {f.name for f in SCHEMAS["shop_orders"].fields} < {*order_documents_job(spark, sf001).columns}
    assert read_table(spark, sf001, "shop_orders").columns == [f.name for f in SCHEMAS["shop_orders"].fields]


def test_brief_checkpoints_leave_no_files(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.rglob("*"))
    with briefly_checkpointed(spark.range(100).withColumn("half", F.col("id") / 2)) as stored:
        assert stored.agg(F.sum("half")).first()[0] == 2475 and set(folder.rglob("*.parquet")) - before
    assert set(folder.rglob("*")) == before
