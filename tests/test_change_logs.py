"""Address and record changes against plain replays of their logs, row by row."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bazaarspark.operators.addresses import saved_addresses
from bazaarspark.operators.edits import RECORD_IDS, apply_record_changes
from bazaarspark.sources.tables import SCHEMAS, read_table

FIELDS = ("full_name", "phone", "address_line1", "city", "state", "zip")


def replayed(rows) -> tuple[dict, int]:
    """(user, address) -> fields, default flag and position; and the number of rows that did nothing."""
    books, defaults, ignored = {}, {}, 0
    for r in sorted(rows, key=lambda r: r.id):
        book = books.setdefault(r.user_id, {})
        if r.action == "add" and all(r[f] for f in FIELDS) and r.address_id not in book:
            book[r.address_id] = tuple(r[f] for f in FIELDS) + (r.country or "India",)
            if r.is_default or len(book) == 1:
                defaults[r.user_id] = r.address_id
        elif r.action == "set_default" and r.address_id in book:
            defaults[r.user_id] = r.address_id
        elif r.action == "delete" and r.address_id in book:
            del book[r.address_id]
            if defaults[r.user_id] == r.address_id:
                defaults[r.user_id] = next(reversed(book), None)
        else:
            ignored += 1
    found = {}
    for user, book in books.items():
        order = sorted(reversed(book), key=lambda a: a != defaults[user])
        found |= {(user, a): (*book[a], a == defaults[user], n + 1) for n, a in enumerate(order)}
    return found, ignored


def check(changes) -> None:
    out = saved_addresses(changes)
    want, ignored = replayed(changes.collect())
    assert {(r.user_id, r.address_id): tuple(r)[2:] for r in out["result"].collect()} == want
    assert out["addresses"].count() == len(want) and out["ignored"].count() == ignored
    assert out["ignored"].where("reason is null").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_addresses_equal_a_replay(spark, data_root, folder):
    check(read_table(spark, f"{data_root}/{folder}", "address_changes"))


def test_one_user_with_a_third_of_the_log(spark):
    # Made-up changes: few addresses, so that all of them are deleted and added again many times.
    n = F.col("id")
    pick = lambda salt, k: F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(k))
    changes = spark.range(9000).select(
        "id", F.when(n % 3 == 0, 1).otherwise(2 + pick(1, 900)).cast("long").alias("user_id"), pick(2, 6).alias("address_id"),
        F.element_at(F.array(*map(F.lit, ["add", "add", "add", "delete", "delete", "set_default", "other"])), (1 + pick(3, 7)).cast("int")).alias("action"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"), *[F.when(pick(f, 40) > 0, F.lit("x")).alias(f) for f in FIELDS],
        F.when(n % 2 == 0, "").alias("country"), (pick(4, 9) == 0).alias("is_default"))
    check(changes)
    # Without chosen defaults every user is replayed from the start.
    check(changes.where("action <> 'set_default'").withColumn("is_default", F.lit(None).cast("boolean")))
    check(changes.limit(0))


def test_each_rule_for_blank_values(spark):
    tables = {t: spark.createDataFrame([(1,) + (None,) * (len(SCHEMAS[t]) - 1), (2,) + (None,) * (len(SCHEMAS[t]) - 1)], SCHEMAS[t]) for t in RECORD_IDS}
    edits = [
        ("variant_id", 1, '{"size": "M", "color": "Red", "price": 499.5, "stock": 3, "note": "x"}'),
        ("variant_id", 1, '{"size": "", "color": null, "material": 0, "price": null, "stock": 0}'),
        ("variant_id", 1, '{"size": "0", "stock": "many", "price": 123456789012}'),
        ("coupon_id", 1, '{"discount_value": 5, "usage_limit": 7, "min_purchase_amount": 10, "valid_until": "2026-01-31 18:00:00"}'),
        ("coupon_id", 1, '{"discount_value": 0, "usage_limit": null, "min_purchase_amount": 0, "is_active": false, "valid_until": "soon"}'),
        ("vendor_id", 2, '{"store_name": "", "store_description": "", "business_phone": null, "business_email": {"a": 1}}'),
        ("flash_sale_id", 1, '{"discount_percent": 0, "is_active": true, "start_time": null}'),
        ("flash_sale_id", 9, '{"discount_percent": 5}'), (None, None, '{"size": "S"}'), ("variant_id", 1, '{"size": "S"'), ("variant_id", 1, ""), ("variant_id", 1, "[1]"),
        ("coupon_id", 2, "{}")]
    log = spark.createDataFrame([(n, *[i if c == column else None for c in RECORD_IDS.values()], None, text) for n, (column, i, text) in enumerate(edits)],
                                SCHEMAS["record_changes"])
    out = apply_record_changes(log, tables)
    assert {tuple(r) for r in out["result"].collect()} == {
        ("product_variants", 1, "size", "0", 2), ("product_variants", 1, "color", "Red", 0), ("product_variants", 1, "price", "499.50", 0),
        ("product_variants", 1, "stock", "0", 1), ("coupons", 1, "discount_value", "5.00", 3), ("coupons", 1, "usage_limit", None, 4),
        ("coupons", 1, "min_purchase_amount", "0.00", 4), ("coupons", 1, "is_active", "false", 4), ("coupons", 1, "valid_until", "2026-01-31 18:00:00", 3),
        ("vendor_accounts", 2, "store_description", "", 5), ("vendor_accounts", 2, "business_phone", None, 5),
        ("flash_sales", 1, "discount_percent", "0.00", 6), ("flash_sales", 1, "is_active", "true", 6)}
    variant = out["product_variants"].where("id = 1").first()
    assert (variant.size, variant.color, variant.price, variant.stock) == ("0", "Red", Decimal("499.50"), 0)
    assert out["coupons"].where("id = 1").first().valid_until == datetime(2026, 1, 31, 18)
    reasons = {(r.change_id, r.column_name): r.reason for r in out["ignored"].collect()}
    assert reasons == {(0, "note"): "unknown_column", **{(1, c): "blank" for c in ("size", "color", "material", "price")}, (2, "stock"): "wrong_type",
                       (2, "price"): "wrong_type", (4, "discount_value"): "blank", (4, "valid_until"): "wrong_type", (5, "store_name"): "blank",
                       (5, "business_email"): "wrong_type", (6, "start_time"): "blank", (7, "discount_percent"): "unknown_record", (8, "size"): "no_record",
                       (9, None): "not_an_object", (10, None): "not_an_object", (11, None): "not_an_object", (12, None): "no_columns"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_value_of_every_logged_column(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    tables = {t: read_table(spark, source, t) for t in RECORD_IDS}
    ids = {t: {r.id for r in df.select("id").collect()} for t, df in tables.items()}
    want = {}
    never = {"min_purchase_amount", "max_discount_amount", "usage_limit", "store_description", "business_phone", "business_address"}
    for r in read_table(spark, source, "record_changes").orderBy("id").collect():
        try:
            changes = json.loads(r.changes)
        except ValueError:
            continue
        for table, column in RECORD_IDS.items():
            for name, value in changes.items() if r[column] in ids[table] and r[column] is not None else []:
                any_value = name in never or (table == "coupons" and name == "is_active")
                null_only = name in {"price", "stock", "discount_percent", "start_time", "end_time", "is_active"}
                if name != "note" and (any_value or value is not None and (null_only or value not in ("", 0))):
                    want[table, r[column], name] = r.id
    out = apply_record_changes(read_table(spark, source, "record_changes"), tables)
    assert {(r.table_name, r.record_id, r.column_name): r.change_id for r in out["result"].collect()} == want
    assert all(out[t].count() == tables[t].count() for t in RECORD_IDS)
