"""Data-quality jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import quality as ops
from bazaarspark.plans.dashboard import AS_OF
from bazaarspark.plans.publishing import published
from bazaarspark.sources.constraints import KEYED_TABLES
from bazaarspark.sources.tables import read_table


def product_row_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken rules of product rows; writes the clean rows and the others with their rules."""
    products = read_table(spark, source_dir, "products")
    return published(spark, "product-quality", ops.split_clean(products, ops.product_rules(products)) | {"result": ops.product_row_violations(products)})


PRODUCT_ROW_VIOLATIONS_SQL = """
WITH r AS (
  SELECT id, [
    CASE WHEN name IS NULL THEN {'rule': 'name_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN length(name) > 255 THEN {'rule': 'name_too_long', 'value': name} END,
    CASE WHEN description IS NULL THEN {'rule': 'description_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN price IS NULL THEN {'rule': 'price_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN price < 0 THEN {'rule': 'price_negative', 'value': CAST(price AS VARCHAR)} END,
    CASE WHEN category IS NULL THEN {'rule': 'category_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN length(category) > 100 THEN {'rule': 'category_too_long', 'value': category} END,
    CASE WHEN ratings < 0 OR ratings > 5 THEN {'rule': 'rating_out_of_range', 'value': CAST(ratings AS VARCHAR)} END,
    CASE WHEN stock IS NULL THEN {'rule': 'stock_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN stock < 0 THEN {'rule': 'stock_negative', 'value': CAST(stock AS VARCHAR)} END,
    CASE WHEN created_by IS NULL THEN {'rule': 'creator_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN length(icon) > 50 THEN {'rule': 'icon_too_long', 'value': icon} END,
    CASE WHEN specifications IS NOT NULL AND NOT json_valid(specifications)
         THEN {'rule': 'specifications_not_json', 'value': specifications} END
  ] AS rules FROM products)
SELECT id AS product_id, x.rule, x.value FROM (SELECT id, unnest(list_filter(rules, lambda v: v IS NOT NULL)) AS x FROM r)
"""


def order_row_violations_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Broken rules of order rows; writes the clean rows and the others with their rules."""
    orders = read_table(spark, source_dir, "shop_orders")
    return published(spark, "order-quality", ops.split_clean(orders, ops.order_rules(orders, as_of)) | {"result": ops.order_row_violations(orders, as_of)})


ORDER_ROW_VIOLATIONS_SQL = """
WITH r AS (
  SELECT id, [
    CASE WHEN buyer_id IS NULL THEN {'rule': 'buyer_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN total_price IS NULL THEN {'rule': 'total_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN tax_price IS NULL THEN {'rule': 'tax_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN shipping_price IS NULL THEN {'rule': 'shipping_missing', 'value': NULL::VARCHAR} END,
    CASE WHEN COALESCE(total_price < 0, false) OR COALESCE(tax_price < 0, false) OR COALESCE(shipping_price < 0, false)
         THEN {'rule': 'amount_negative', 'value': CAST(total_price AS VARCHAR)} END,
    CASE WHEN order_status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled')
         THEN {'rule': 'status_invalid', 'value': order_status} END,
    CASE WHEN paid_at > TIMESTAMP '2025-12-31 12:00:00' THEN {'rule': 'paid_in_future', 'value': CAST(paid_at AS VARCHAR)} END,
    CASE WHEN created_at IS NULL THEN {'rule': 'created_missing', 'value': NULL::VARCHAR} END
  ] AS rules FROM shop_orders)
SELECT id AS order_id, x.rule, x.value FROM (SELECT id, unnest(list_filter(rules, lambda v: v IS NOT NULL)) AS x FROM r)
"""

KEY_TABLES = KEYED_TABLES


def key_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.key_violations({t: read_table(spark, source_dir, t) for t in KEY_TABLES})


def _dup(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'duplicate' AS kind, "
            f"CAST({column} AS VARCHAR) AS key_value, COUNT(*) AS row_count FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1")


def _orphan(child: str, column: str, parent: str) -> str:
    return (f"SELECT '{child}', '{column}', 'orphan', CAST({column} AS VARCHAR), COUNT(*) FROM {child} "
            f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL) "
            f"GROUP BY {column}")


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_dup(t, "id") for t in KEYED_TABLES]
    + [_dup("users", "email"), _dup("coupons", "code"), _dup("payments", "order_id"),
       _dup("payments", "payment_intent_id"), _dup("product_variants", "sku"), _dup("vendor_accounts", "user_id")]
    + [_orphan("shop_orders", "buyer_id", "users"), _orphan("reviews", "user_id", "users"),
       _orphan("vendor_accounts", "user_id", "users"), _orphan("order_items", "order_id", "shop_orders"),
       _orphan("payments", "order_id", "shop_orders"), _orphan("order_items", "product_id", "products"),
       _orphan("reviews", "product_id", "products"), _orphan("flash_sales", "product_id", "products"),
       _orphan("product_variants", "product_id", "products"), _orphan("products", "vendor_id", "vendor_accounts")])
