"""Customer jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import customers as ops
from bazaarspark.operators.accounts import duplicate_accounts
from bazaarspark.operators.addresses import saved_addresses
from bazaarspark.plans.publishing import published
from bazaarspark.sources.tables import read_table, read_tables


def customer_directory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.customer_directory(read_table(spark, source_dir, "users"))


CUSTOMER_DIRECTORY_SQL = """
SELECT id, name, email, avatar, created_at,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS position,
       CAST(ceil(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) / 10.0) AS BIGINT) AS page,
       COUNT(*) OVER () AS total
FROM users WHERE role = 'User'
"""


def saved_addresses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's current addresses after the log of address changes; writes them and the ignored rows."""
    return published(spark, "addresses", saved_addresses(read_table(spark, source_dir, "address_changes")))


def duplicate_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users linked by shared emails, phones or homes, with their group."""
    return duplicate_accounts(*read_tables(spark, source_dir, "users", "carts", "address_changes"))


DUPLICATE_ACCOUNTS_SQL = r"""
WITH RECURSIVE raw AS (
  SELECT id AS user_id, 'email' AS kind, email AS a, 'x' AS b FROM users
  UNION ALL SELECT buyer_id, 'home', address, pincode FROM carts
  UNION ALL SELECT user_id, 'home', address_line1, zip FROM address_changes
  UNION ALL SELECT buyer_id, 'phone', right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), 'x' FROM carts
  UNION ALL SELECT user_id, 'phone', right(regexp_replace(phone, '[^0-9]', '', 'g'), 10), 'x' FROM address_changes),
plain AS (
  SELECT DISTINCT user_id, kind, lower(regexp_replace(a, '^\s+|\s+$', '', 'g')) AS a, lower(regexp_replace(b, '^\s+|\s+$', '', 'g')) AS b
  FROM raw WHERE user_id IN (SELECT id FROM users)),
c AS (SELECT * FROM plain WHERE a <> '' AND b <> '' AND (kind <> 'phone' OR length(a) = 10)),
e AS (SELECT DISTINCT x.user_id AS u, y.user_id AS v FROM c x JOIN c y USING (kind, a, b)),
r AS (SELECT u, v FROM e UNION SELECT r.u, e.v FROM r JOIN e ON e.u = r.v)
SELECT u AS user_id, MIN(v) AS group_id, COUNT(*) AS accounts FROM r GROUP BY u HAVING COUNT(*) > 1
"""
