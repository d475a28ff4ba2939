"""Snapshot jobs: cascades leave no orphans, publishing round-trips, money rounds half-up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bazaarspark.functions.money import commission, earnings
from bazaarspark.functions.stats import mean_2dp
from bazaarspark.operators import maintenance, quality
from bazaarspark.operators.promotions import coupon_discount
from bazaarspark.plans.publishing import ORDER_SNAPSHOT_SCHEMA, write_monthly_order_snapshot
from bazaarspark.sources.constraints import DELETE_ORDER
from bazaarspark.sources.sinks import publish, read_current
from bazaarspark.sources.tables import read_table


def test_cascade_leaves_no_orphans(spark, sf001):
    tables = {t: read_table(spark, sf001, t) for t in DELETE_ORDER}
    keys = tables["users"].filter(F.col("id") % 7 == 0).select(F.col("id").alias("key"))
    before = quality.key_violations(tables).filter(F.col("kind") == "orphan").count()
    after = maintenance.cascade_delete(tables, "users", keys)
    snapshot = {t: after[t] for t in DELETE_ORDER}
    assert quality.key_violations(snapshot).filter(F.col("kind") == "orphan").count() <= before
    gone = {r.key for r in keys.collect()}
    assert not gone & {r.id for r in snapshot["users"].collect()}
    assert not gone & {r.buyer_id for r in snapshot["shop_orders"].collect()}
    assert not gone & {r.approved_by for r in snapshot["vendor_accounts"].collect()}


def test_publish_replaces_and_round_trips(spark, tmp_path):
    target = str(tmp_path / "tables")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string")
    publish(first, target, "t")
    assert sorted(tuple(r) for r in read_current(spark, target, "t").collect()) == [(1, "a"), (2, "b"), (2, "b")]
    publish(spark.createDataFrame([(3, "c")], "id long, v string"), target, "t")
    assert [tuple(r) for r in read_current(spark, target, "t").collect()] == [(3, "c")]


def test_monthly_snapshot_reads_back_every_row(spark, odd, tmp_path):
    target = str(tmp_path / "snap")
    write_monthly_order_snapshot(spark, odd, target)
    written = read_current(spark, target, "shop_orders", ORDER_SNAPSHOT_SCHEMA).drop("month")
    original = read_table(spark, odd, "shop_orders")
    assert written.exceptAll(original).count() == 0 and original.exceptAll(written).count() == 0


def test_money_rounding_half_up(spark):
    rows = [(Decimal("2.01"), Decimal("50.00")), (Decimal("0.05"), Decimal("10.00")),
            (Decimal("1.25"), Decimal("0.00")), (Decimal("99999.99"), Decimal("12.50"))]
    df = spark.createDataFrame(rows, "sale decimal(12,2), rate decimal(5,2)")
    got = [(r.c, r.e) for r in df.select(commission(F.col("sale"), F.col("rate")).alias("c"),
                                         earnings(F.col("sale"), F.col("rate")).alias("e")).collect()]
    assert got == [(Decimal("1.01"), Decimal("1.01")), (Decimal("0.01"), Decimal("0.05")),
                   (Decimal("0.00"), Decimal("1.25")), (Decimal("12500.00"), Decimal("87499.99"))]


def test_mean_rounds_exact_ties_up(spark):
    # 3.145 is not exact in binary floating point; the mean must still round up.
    df = spark.createDataFrame([(Decimal("3.14"),), (Decimal("3.15"),), (None,)], "r decimal(3,2)")
    assert df.agg(mean_2dp(F.col("r")).alias("m")).first().m == Decimal("3.15")
    empty = spark.createDataFrame([(None,)], "r decimal(3,2)")
    assert empty.agg(mean_2dp(F.col("r")).alias("m")).first().m is None


def test_coupon_discount_caps(spark):
    rows = [(Decimal("1000.00"), "percentage", Decimal("10.00"), Decimal("50.00")),
            (Decimal("1000.00"), "percentage", Decimal("10.00"), Decimal("0.00")),
            (Decimal("30.00"), "fixed", Decimal("50.00"), Decimal("5.00")),
            (Decimal("10.05"), "percentage", Decimal("50.00"), None)]
    df = spark.createDataFrame(rows, "t decimal(10,2), k string, v decimal(10,2), cap decimal(10,2)")
    got = [r.d for r in df.select(coupon_discount(F.col("t"), F.col("k"), F.col("v"), F.col("cap"))
                                  .alias("d")).collect()]
    assert got == [Decimal("50.00"), Decimal("100.00"), Decimal("30.00"), Decimal("5.03")]


def test_patches_latest_named_value_wins(spark):
    snap = spark.createDataFrame([(1, Decimal("5.00"), 3, "a"), (2, Decimal("6.00"), 4, "b")],
                                 "id long, price decimal(7,2), stock int, icon string")
    patches = spark.createDataFrame(
        [(1, 1, ["price"], Decimal("9.00"), None, None), (1, 2, ["icon"], None, None, None),
         (1, 3, ["price", "stock"], None, 8, None), (9, 1, ["price"], Decimal("1.00"), None, None)],
        "id long, seq int, set_fields array<string>, price decimal(7,2), stock int, icon string")
    out = {r.id: (r.price, r.stock, r.icon) for r in
           maintenance.apply_patches(snap, patches, "id", ["price", "stock", "icon"]).collect()}
    assert out == {1: (None, 8, None), 2: (Decimal("6.00"), 4, "b")}


def test_delete_rows_reports_missing_keys(spark):
    snap = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    keys = spark.createDataFrame([(2,), (2,), (7,), (None,)], "key long")
    out = maintenance.delete_rows(snap, keys, "id")
    assert {tuple(r) for r in out["report"].collect()} == {(2, True), (7, False)}
    assert sorted(r.id for r in out["survivors"].collect()) == [1, 3]


def test_return_notifications(spark):
    from bazaarspark.operators.orders import return_notifications
    # Made-up customers and returns for the test.
    users = spark.createDataFrame([(1, "Asha", "asha@example.test"), (2, "Ravi", "ravi@example.test")],
                                  "id long, name string, email string")
    orders = spark.createDataFrame([(123456789012, Decimal("10.00")), (55, Decimal("5.00"))],
                                   "id long, total_price decimal(10,2)")
    returns = spark.createDataFrame(
        [(1, 123456789012, 1, "Pending", Decimal("0.00")), (2, 55, 2, "Refunded", Decimal("6.00")),
         (3, 55, 9, "Approved", Decimal("0.00"))],
        "return_id long, order_id long, user_id long, status string, refund_amount decimal(10,2)")
    got = {r.return_id: (r.kind, r.short_id, r.refund) for r in return_notifications(returns, users, orders).collect()}
    assert got == {1: ("return_requested", "12345678", None), 2: ("return_refunded", "55", Decimal("6.00"))}
