"""Review jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import reviews as ops
from bazaarspark.plans.publishing import published
from bazaarspark.sources.tables import read_table


def refresh_product_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings recomputed from verified-purchase reviews, one per buyer and product."""
    out = ops.refresh_product_ratings(*(read_table(spark, source_dir, t) for t in
                                        ("reviews", "shop_orders", "order_items", "payments", "products")))
    return published(spark, "product-ratings", out, "ratings")


REFRESH_PRODUCT_RATINGS_SQL = """
WITH bought AS (
  SELECT DISTINCT o.buyer_id AS user_id, oi.product_id
  FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id JOIN payments p ON p.order_id = o.id
  WHERE p.payment_status = 'Paid'),
adm AS (
  SELECT r.* FROM reviews r JOIN bought b ON b.user_id = r.user_id AND b.product_id = r.product_id
  WHERE r.rating IS NOT NULL AND r.comment IS NOT NULL AND r.comment <> ''),
m AS (
  SELECT product_id, rating FROM (
    SELECT product_id, rating,
           row_number() OVER (PARTITION BY product_id, user_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM adm) t WHERE rn = 1)
SELECT product_id, COUNT(*) AS review_count,
       CAST(sign(SUM(CAST(rating * 100 AS BIGINT))) *
            floor((2 * abs(SUM(CAST(rating * 100 AS BIGINT))) + COUNT(rating)) / (2.0 * COUNT(rating))) / 100
            AS DECIMAL(3,2)) AS rating
FROM m GROUP BY product_id
"""
