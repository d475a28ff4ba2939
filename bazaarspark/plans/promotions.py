"""Coupon and flash-sale jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarspark.operators import promotions as ops
from bazaarspark.operators.flash_sales import flash_sale_results
from bazaarspark.plans.dashboard import AS_OF
from bazaarspark.sources.tables import read_table, read_tables


def coupon_status_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ops.coupon_status(read_table(spark, source_dir, "coupons"), read_table(spark, source_dir, "users"),
                             as_of)


COUPON_STATUS_SQL = """
SELECT c.id, c.code, c.is_active, u.name AS created_by_name,
       (c.usage_limit IS NULL OR c.used_count < c.usage_limit) AS is_available,
       c.valid_until > TIMESTAMP '2025-12-31 12:00:00' AS is_valid,
       row_number() OVER (ORDER BY c.created_at DESC NULLS FIRST, c.id) AS position
FROM coupons c JOIN users u ON u.id = c.created_by
"""


def available_coupons_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ops.available_coupons(read_table(spark, source_dir, "coupons"), as_of)


AVAILABLE_COUPONS_SQL = """
SELECT id, code, discount_type, discount_value, valid_until,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position
FROM coupons
WHERE is_active AND valid_until > TIMESTAMP '2025-12-31 12:00:00'
  AND (usage_limit IS NULL OR used_count < usage_limit)
"""


def flash_sale_prices_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ops.flash_sale_prices(read_table(spark, source_dir, "flash_sales"),
                                 read_table(spark, source_dir, "products"), as_of)


FLASH_SALE_PRICES_SQL = """
SELECT f.id AS flash_sale_id, f.product_id, p.name, p.price, f.discount_percent,
       CAST(round(p.price * (100 - f.discount_percent) * 0.01, 2) AS DECIMAL(9,2)) AS sale_price, f.end_time,
       row_number() OVER (ORDER BY f.end_time ASC NULLS LAST, f.id) AS position
FROM flash_sales f JOIN products p ON p.id = f.product_id
WHERE f.is_active AND f.start_time <= TIMESTAMP '2025-12-31 12:00:00' AND TIMESTAMP '2025-12-31 12:00:00' < f.end_time
"""


def order_line_flash_discount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flash sale that was running on each order line's product when it was ordered."""
    lines = read_table(spark, source_dir, "order_items").select(
        F.col("id").alias("order_item_id"), "product_id", "created_at")
    return ops.flash_sale_at(lines, read_table(spark, source_dir, "flash_sales"), "order_item_id", "created_at")


ORDER_LINE_FLASH_DISCOUNT_SQL = """
WITH m AS (
  SELECT oi.id AS order_item_id, f.id AS flash_sale_id, f.discount_percent, f.end_time,
         row_number() OVER (PARTITION BY oi.id ORDER BY f.end_time, f.id) AS rn
  FROM order_items oi JOIN flash_sales f ON f.product_id = oi.product_id AND f.is_active
   AND f.start_time <= oi.created_at AND oi.created_at <= f.end_time)
SELECT oi.id AS order_item_id, m.flash_sale_id, m.discount_percent, m.end_time
FROM order_items oi LEFT JOIN m ON m.order_item_id = oi.id AND m.rn = 1
"""


def flash_sale_results_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each flash sale sold, next to the equally long time just before it."""
    return flash_sale_results(*read_tables(spark, source_dir, "flash_sales", "order_items", "shop_orders"))


FLASH_SALE_RESULTS_SQL = """
WITH l AS (
  SELECT i.product_id, i.created_at, i.quantity, i.price * i.quantity AS amount
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id WHERE o.paid_at IS NOT NULL OR o.order_status <> 'Pending')
SELECT f.id AS flash_sale_id, f.product_id,
       CAST(COALESCE(SUM(l.quantity) FILTER (WHERE l.created_at >= f.start_time), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(l.amount) FILTER (WHERE l.created_at >= f.start_time), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COALESCE(SUM(l.quantity) FILTER (WHERE l.created_at < f.start_time), 0) AS BIGINT) AS units_before,
       CAST(COALESCE(SUM(l.amount) FILTER (WHERE l.created_at < f.start_time), 0) AS DECIMAL(22,2)) AS revenue_before
FROM flash_sales f LEFT JOIN l ON l.product_id = f.product_id AND f.start_time <= f.end_time
 AND l.created_at BETWEEN f.start_time - (f.end_time - f.start_time) AND f.end_time
WHERE f.is_active GROUP BY f.id, f.product_id
"""
