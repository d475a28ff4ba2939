"""Dashboard jobs over a folder of shop extracts, with the SQL each one computes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import dashboard as ops
from bazaarspark.sources.tables import read_table

# Reporting instant used when none is given: the close of the extracts' span.
AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)


def monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.monthly_sales(read_table(spark, source_dir, "shop_orders"))


MONTHLY_SALES_SQL = """
SELECT month, strftime(month, '%b %Y') AS label, sales, order_count FROM (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
         CAST(SUM(total_price) AS DECIMAL(20,2)) AS sales, COUNT(*) AS order_count
  FROM shop_orders
  WHERE (paid_at IS NOT NULL OR order_status <> 'Pending') AND created_at IS NOT NULL
  GROUP BY 1) t
ORDER BY month
"""


def order_status_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_status_counts(read_table(spark, source_dir, "shop_orders"))


ORDER_STATUS_COUNTS_SQL = """
WITH c AS (
  SELECT order_status, COUNT(*) AS n FROM shop_orders
  WHERE paid_at IS NOT NULL OR order_status <> 'Pending' GROUP BY order_status),
a AS (SELECT * FROM (VALUES ('Processing'), ('Shipped'), ('Delivered'), ('Cancelled')) t(order_status))
SELECT COALESCE(a.order_status, c.order_status) AS order_status,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS order_count
FROM a FULL JOIN c ON a.order_status IS NOT DISTINCT FROM c.order_status
"""


def admin_dashboard_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ops.admin_dashboard(read_table(spark, source_dir, "shop_orders"),
                               read_table(spark, source_dir, "users"), as_of)


ADMIN_DASHBOARD_SQL = """
WITH o AS (
  SELECT
    CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS total_revenue,
    CAST(COALESCE(SUM(total_price) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-31'), 0) AS DECIMAL(20,2)) AS today_revenue,
    CAST(COALESCE(SUM(total_price) FILTER (WHERE CAST(created_at AS DATE) = DATE '2025-12-30'), 0) AS DECIMAL(20,2)) AS yesterday_revenue,
    CAST(COALESCE(SUM(total_price) FILTER (WHERE created_at >= TIMESTAMP '2025-12-01 00:00:00'
                                     AND created_at <= TIMESTAMP '2025-12-31 00:00:00'), 0) AS DECIMAL(20,2)) AS this_month_revenue,
    CAST(COALESCE(SUM(total_price) FILTER (WHERE created_at >= TIMESTAMP '2025-11-01 00:00:00'
                                     AND created_at <= TIMESTAMP '2025-11-30 00:00:00'), 0) AS DECIMAL(20,2)) AS last_month_revenue
  FROM shop_orders WHERE paid_at IS NOT NULL OR order_status <> 'Pending'),
u AS (
  SELECT COUNT(*) FILTER (WHERE role = 'User') AS total_users,
         COUNT(*) FILTER (WHERE role = 'User' AND created_at >= TIMESTAMP '2025-12-01 00:00:00') AS new_users_this_month
  FROM users)
SELECT total_revenue, today_revenue, yesterday_revenue, this_month_revenue, last_month_revenue,
       CASE WHEN last_month_revenue = 0 THEN '0%'
            ELSE (CASE WHEN g >= 0 THEN '+' ELSE '' END) || printf('%.2f', g) || '%' END AS growth_label,
       total_users, new_users_this_month
FROM (SELECT *, ROUND((this_month_revenue - last_month_revenue) * 100.0 / NULLIF(last_month_revenue, 0), 2) AS g FROM o) o, u
"""


def top_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.top_sellers(read_table(spark, source_dir, "shop_orders"),
                           read_table(spark, source_dir, "order_items"),
                           read_table(spark, source_dir, "products"))


TOP_SELLERS_SQL = """
WITH lines AS (
  SELECT oi.product_id, SUM(oi.quantity) AS units
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
  WHERE o.paid_at IS NOT NULL OR o.order_status <> 'Pending'
  GROUP BY oi.product_id),
g AS (
  SELECT p.name, p.images, p.category, p.ratings, SUM(l.units) AS units_sold
  FROM lines l JOIN products p ON p.id = l.product_id
  GROUP BY p.name, p.images, p.category, p.ratings)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, name NULLS LAST, category NULLS LAST,
                                ratings NULLS LAST, (images[1]).url NULLS LAST) AS INTEGER) AS position,
       name, category, ratings, (images[1]).url AS image, CAST(units_sold AS BIGINT) AS units_sold
FROM g ORDER BY position LIMIT 5
"""


def low_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.low_stock(read_table(spark, source_dir, "products"))


LOW_STOCK_SQL = """
SELECT id, name, stock, row_number() OVER (ORDER BY stock, id) AS position
FROM products WHERE stock <= 5
"""


def top_paid_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.top_paid_products(read_table(spark, source_dir, "shop_orders"),
                                 read_table(spark, source_dir, "order_items"),
                                 read_table(spark, source_dir, "products"))


TOP_PAID_PRODUCTS_SQL = """
WITH s AS (
  SELECT oi.product_id, SUM(oi.quantity) AS total_sold, SUM(oi.quantity * oi.price) AS revenue
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
  WHERE o.paid_at IS NOT NULL AND oi.product_id IN (SELECT id FROM products)
  GROUP BY oi.product_id)
SELECT CAST(row_number() OVER (ORDER BY s.total_sold DESC, s.product_id) AS INTEGER) AS position,
       s.product_id, p.name, p.price, p.category, (p.images[1]).url AS image,
       CAST(s.total_sold AS BIGINT) AS total_sold, CAST(s.revenue AS DECIMAL(22,2)) AS revenue
FROM s JOIN products p ON p.id = s.product_id
ORDER BY position LIMIT 5
"""


def product_statistics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.product_statistics(read_table(spark, source_dir, "products"),
                                  read_table(spark, source_dir, "reviews"),
                                  read_table(spark, source_dir, "shop_orders"))


# Mean rating rounded half-up exactly: from the sum in cents, with integer arithmetic.
_MEAN_2DP = ("CAST(CASE WHEN COUNT(ratings) > 0 THEN sign(SUM(CAST(ratings * 100 AS BIGINT))) * "
             "floor((2 * abs(SUM(CAST(ratings * 100 AS BIGINT))) + COUNT(ratings)) / (2.0 * COUNT(ratings))) / 100 "
             "END AS DECIMAL(5,2))")

PRODUCT_STATISTICS_SQL = f"""
SELECT * FROM
 (SELECT COUNT(*) AS product_count, CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS total_stock,
         COUNT(*) FILTER (WHERE stock = 0) AS out_of_stock_count,
         COUNT(*) FILTER (WHERE stock BETWEEN 1 AND 5) AS low_stock_count,
         {_MEAN_2DP} AS avg_rating
  FROM products) p,
 (SELECT COUNT(*) AS review_count FROM reviews) r,
 (SELECT CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS paid_revenue
  FROM shop_orders WHERE paid_at IS NOT NULL) o
"""


def vendor_statistics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.vendor_statistics(read_table(spark, source_dir, "products"),
                                 read_table(spark, source_dir, "reviews"),
                                 read_table(spark, source_dir, "shop_orders"),
                                 read_table(spark, source_dir, "order_items"),
                                 read_table(spark, source_dir, "vendor_accounts"))


VENDOR_STATISTICS_SQL = f"""
WITH f AS (
  SELECT vendor_id, COUNT(*) AS product_count, COALESCE(SUM(stock), 0) AS total_stock,
         COUNT(*) FILTER (WHERE stock = 0) AS out_of_stock_count,
         COUNT(*) FILTER (WHERE stock BETWEEN 1 AND 5) AS low_stock_count,
         {_MEAN_2DP} AS avg_rating
  FROM products WHERE vendor_id IS NOT NULL GROUP BY vendor_id),
r AS (
  SELECT p.vendor_id, COUNT(*) AS review_count
  FROM reviews rv JOIN products p ON p.id = rv.product_id GROUP BY p.vendor_id),
s AS (
  SELECT p.vendor_id, SUM(oi.quantity * oi.price) AS paid_revenue
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id JOIN products p ON p.id = oi.product_id
  WHERE o.paid_at IS NOT NULL GROUP BY p.vendor_id)
SELECT v.id AS vendor_id, COALESCE(f.product_count, 0) AS product_count,
       CAST(COALESCE(f.total_stock, 0) AS BIGINT) AS total_stock,
       COALESCE(f.out_of_stock_count, 0) AS out_of_stock_count,
       COALESCE(f.low_stock_count, 0) AS low_stock_count, f.avg_rating,
       COALESCE(r.review_count, 0) AS review_count,
       CAST(COALESCE(s.paid_revenue, 0) AS DECIMAL(22,2)) AS paid_revenue
FROM vendor_accounts v LEFT JOIN f ON f.vendor_id = v.id LEFT JOIN r ON r.vendor_id = v.id
LEFT JOIN s ON s.vendor_id = v.id
"""


def vendor_top_paid_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.vendor_top_paid_products(read_table(spark, source_dir, "shop_orders"),
                                        read_table(spark, source_dir, "order_items"),
                                        read_table(spark, source_dir, "products"))


VENDOR_TOP_PAID_PRODUCTS_SQL = """
WITH s AS (
  SELECT oi.product_id, SUM(oi.quantity) AS total_sold, SUM(oi.quantity * oi.price) AS revenue
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
  WHERE o.paid_at IS NOT NULL GROUP BY oi.product_id),
r AS (
  SELECT p.vendor_id, s.product_id, p.name, p.price, p.category, (p.images[1]).url AS image, s.total_sold, s.revenue,
         row_number() OVER (PARTITION BY p.vendor_id ORDER BY s.total_sold DESC, s.product_id) AS position
  FROM s JOIN products p ON p.id = s.product_id WHERE p.vendor_id IS NOT NULL)
SELECT vendor_id, CAST(position AS INTEGER) AS position, product_id, name, price, category, image,
       CAST(total_sold AS BIGINT) AS total_sold, CAST(revenue AS DECIMAL(22,2)) AS revenue
FROM r WHERE position <= 5
"""
