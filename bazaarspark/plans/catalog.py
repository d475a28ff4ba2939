"""Catalog listing jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import catalog as ops
from bazaarspark.plans.dashboard import AS_OF
from bazaarspark.plans.publishing import published
from bazaarspark.sources.tables import read_table

_REVIEW_COUNTS = "rc AS (SELECT product_id, COUNT(*) AS n FROM reviews GROUP BY product_id)"


def browse_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mobile-phone shelf: 5,000 to 30,000, rated 4 or more, in stock, cheapest first."""
    return ops.browse_products(read_table(spark, source_dir, "products"),
                               read_table(spark, source_dir, "reviews"),
                               category="mobile", min_price=5000, max_price=30000, min_rating=4,
                               availability="in-stock", sort_by="price", order="asc")


BROWSE_PRODUCTS_SQL = f"""
WITH {_REVIEW_COUNTS},
f AS (SELECT id, name, price, category, ratings, stock FROM products
      WHERE category ILIKE '%mobile%' AND price >= 5000 AND price <= 30000 AND ratings >= 4 AND stock > 5)
SELECT f.id, f.name, f.price, f.category, f.ratings, f.stock, COALESCE(rc.n, 0) AS review_count,
       row_number() OVER (ORDER BY f.price, f.id) AS position,
       CAST(ceil(row_number() OVER (ORDER BY f.price, f.id) / 12.0) AS BIGINT) AS page,
       COUNT(*) OVER () AS total
FROM f LEFT JOIN rc ON rc.product_id = f.id
"""


def search_products_job(spark: SparkSession, source_dir: str, q: str = "  Wireless ") -> DataFrame:
    return ops.search_products(read_table(spark, source_dir, "products"),
                               read_table(spark, source_dir, "reviews"), q)


SEARCH_PRODUCTS_SQL = f"""
WITH {_REVIEW_COUNTS},
f AS (SELECT id, name, category, created_at FROM products
      WHERE name ILIKE '%Wireless%' OR description ILIKE '%Wireless%' OR category ILIKE '%Wireless%')
SELECT f.id, f.name, f.category, f.created_at, COALESCE(rc.n, 0) AS review_count,
       row_number() OVER (ORDER BY f.created_at DESC NULLS FIRST, f.id DESC) AS position,
       CAST(ceil(row_number() OVER (ORDER BY f.created_at DESC NULLS FIRST, f.id DESC) / 12.0) AS BIGINT) AS page
FROM f LEFT JOIN rc ON rc.product_id = f.id
"""


def product_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.product_performance(*(read_table(spark, source_dir, t) for t in
                                     ("products", "reviews", "users", "shop_orders", "order_items")))


PRODUCT_PERFORMANCE_SQL = f"""
WITH {_REVIEW_COUNTS},
s AS (SELECT oi.product_id, SUM(oi.quantity) AS raw_sold
      FROM order_items oi WHERE oi.order_id IN (SELECT id FROM shop_orders WHERE paid_at IS NOT NULL)
      GROUP BY oi.product_id)
SELECT p.id, p.name, p.vendor_id, p.price, p.stock, COALESCE(rc.n, 0) AS review_count,
       CAST(COALESCE(s.raw_sold, 0) AS BIGINT) AS total_sold, u.name AS created_by_name,
       row_number() OVER (ORDER BY s.raw_sold DESC NULLS FIRST, p.id) AS position
FROM products p LEFT JOIN rc ON rc.product_id = p.id LEFT JOIN s ON s.product_id = p.id
LEFT JOIN users u ON u.id = p.created_by
"""


def category_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.category_summary(read_table(spark, source_dir, "products"))


CATEGORY_SUMMARY_SQL = """
SELECT category, product_count, avg_rating, min_price, max_price,
       row_number() OVER (ORDER BY product_count DESC, category ASC NULLS LAST) AS position
FROM (SELECT category, COUNT(*) AS product_count,
             COALESCE(AVG(CAST(ratings AS DOUBLE)), 0.0) AS avg_rating,
             MIN(price) AS min_price, MAX(price) AS max_price
      FROM products GROUP BY category) g
"""


def featured_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.featured_products(read_table(spark, source_dir, "products"),
                                 read_table(spark, source_dir, "reviews"))


FEATURED_PRODUCTS_SQL = f"""
WITH {_REVIEW_COUNTS}
SELECT p.id, p.name, p.ratings, p.created_at, COALESCE(rc.n, 0) AS review_count,
       CAST(row_number() OVER (ORDER BY p.ratings DESC NULLS FIRST, p.created_at DESC NULLS FIRST, p.id) AS INTEGER) AS position
FROM products p LEFT JOIN rc ON rc.product_id = p.id
WHERE p.stock > 0 AND p.ratings >= 4
ORDER BY position LIMIT 8
"""


def new_arrivals_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return ops.new_arrivals(read_table(spark, source_dir, "products"),
                            read_table(spark, source_dir, "reviews"), as_of)


NEW_ARRIVALS_SQL = f"""
WITH {_REVIEW_COUNTS}
SELECT p.id, p.name, p.created_at, p.stock, COALESCE(rc.n, 0) AS review_count,
       CAST(row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id DESC) AS INTEGER) AS position
FROM products p LEFT JOIN rc ON rc.product_id = p.id
WHERE p.created_at >= TIMESTAMP '2025-12-01 12:00:00'
ORDER BY position LIMIT 8
"""


def related_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.related_products(read_table(spark, source_dir, "products"),
                                read_table(spark, source_dir, "reviews"))


RELATED_PRODUCTS_SQL = f"""
WITH {_REVIEW_COUNTS},
c AS (SELECT p.id AS product_id, q.id AS related_id, q.ratings,
             row_number() OVER (PARTITION BY p.id ORDER BY q.ratings DESC NULLS FIRST, q.id) AS position
      FROM products p JOIN products q ON p.category = q.category AND p.id <> q.id)
SELECT c.product_id, CAST(c.position AS INTEGER) AS position, c.related_id, c.ratings,
       COALESCE(rc.n, 0) AS review_count
FROM c LEFT JOIN rc ON rc.product_id = c.related_id
WHERE c.position <= 8
"""


def product_documents_job(spark: SparkSession, source_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Product pages: each product with its 20 newest reviews and the flash sale running at ``as_of``."""
    return ops.product_documents(*(read_table(spark, source_dir, t) for t in
                                   ("products", "reviews", "users", "flash_sales")), as_of)


PRODUCT_DOCUMENTS_SQL = f"""
WITH {_REVIEW_COUNTS},
r AS (
  SELECT rv.product_id, rv.id, rv.rating, rv.comment, rv.images, rv.created_at, u.name, u.avatar,
         row_number() OVER (PARTITION BY rv.product_id ORDER BY rv.created_at DESC NULLS FIRST, rv.id DESC) AS n
  FROM reviews rv LEFT JOIN users u ON u.id = rv.user_id),
s AS (
  SELECT f.product_id, f.id AS flash_sale_id, f.discount_percent,
         row_number() OVER (PARTITION BY f.product_id ORDER BY f.end_time, f.id) AS k
  FROM flash_sales f
  WHERE f.is_active AND f.start_time <= TIMESTAMP '2025-12-31 12:00:00'
    AND TIMESTAMP '2025-12-31 12:00:00' <= f.end_time)
SELECT p.id, p.name, p.price, p.category, p.ratings, p.stock, p.vendor_id, COALESCE(rc.n, 0) AS review_count,
       s.flash_sale_id, s.discount_percent, r.n AS review_position, r.id AS review_id, r.rating, r.comment,
       r.images AS review_images, r.created_at AS reviewed_at, r.name AS reviewer_name, r.avatar AS reviewer_avatar
FROM products p LEFT JOIN rc ON rc.product_id = p.id LEFT JOIN r ON r.product_id = p.id
LEFT JOIN s ON s.product_id = p.id AND s.k = 1
"""


def product_specifications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and value rows of every product's specifications; products that can't be read are published apart."""
    return published(spark, "specifications", ops.product_specifications(read_table(spark, source_dir, "products")))
