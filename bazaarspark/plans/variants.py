"""Variant jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import variants as ops
from bazaarspark.sources.tables import read_table


def variant_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.variant_catalog(read_table(spark, source_dir, "product_variants"),
                               read_table(spark, source_dir, "products"))


VARIANT_CATALOG_SQL = """
SELECT v.id, v.product_id, v.sku, v.size, v.color, v.price, v.stock, v.is_default,
       p.name AS product_name, p.description AS product_description, p.category AS product_category,
       CAST(row_number() OVER (PARTITION BY v.product_id ORDER BY COALESCE(v.is_default, false) DESC,
                               v.created_at ASC NULLS LAST, v.id ASC) AS INTEGER) AS position_in_product,
       row_number() OVER (ORDER BY v.created_at DESC NULLS FIRST, v.id DESC) AS global_position
FROM product_variants v JOIN products p ON p.id = v.product_id
"""


def size_facets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.size_facets(read_table(spark, source_dir, "product_variants"))


SIZE_FACETS_SQL = """
SELECT product_id, size, total_stock, min_price, max_price, variant_count,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY size) AS INTEGER) AS position
FROM (SELECT product_id, size, CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS total_stock,
             MIN(price) AS min_price, MAX(price) AS max_price, COUNT(*) AS variant_count
      FROM product_variants WHERE size IS NOT NULL GROUP BY product_id, size) g
"""


def color_facets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.color_facets(read_table(spark, source_dir, "product_variants"), (None, "M"))


COLOR_FACETS_SQL = """
WITH g AS (
  SELECT CAST(NULL AS VARCHAR) AS size_filter, product_id, color,
         CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS total_stock, MIN(price) AS min_price, MAX(price) AS max_price
  FROM product_variants WHERE color IS NOT NULL GROUP BY product_id, color
  UNION ALL
  SELECT 'M', product_id, color, CAST(COALESCE(SUM(stock), 0) AS BIGINT), MIN(price), MAX(price)
  FROM product_variants WHERE color IS NOT NULL AND size = 'M' GROUP BY product_id, color)
SELECT size_filter, product_id, color, total_stock, min_price, max_price,
       CAST(row_number() OVER (PARTITION BY size_filter, product_id ORDER BY color) AS INTEGER) AS position
FROM g
"""


def variant_defaults_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.variant_defaults(read_table(spark, source_dir, "product_variants"))


VARIANT_DEFAULTS_SQL = """
WITH w AS (
  SELECT id FROM (
    SELECT id, row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
    FROM product_variants WHERE is_default) t WHERE rn = 1)
SELECT v.id, v.product_id, (v.id IN (SELECT id FROM w)) AS is_default,
       (v.id IN (SELECT id FROM w)) <> COALESCE(v.is_default, false) AS changed
FROM product_variants v
"""
