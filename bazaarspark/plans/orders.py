"""Order and payment jobs over a folder of shop extracts, with the SQL each computes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import orders as ops
from bazaarspark.operators.admissions import APPENDED
from bazaarspark.plans.publishing import published
from bazaarspark.sources.tables import read_table


def order_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.order_documents(read_table(spark, source_dir, "shop_orders"),
                               read_table(spark, source_dir, "order_items"))


ORDER_DOCUMENTS_SQL = """
WITH l AS (
  SELECT order_id, list({'order_item_id': id, 'product_id': product_id, 'quantity': quantity, 'price': price,
                         'image': image, 'title': title} ORDER BY id, product_id, quantity, price, image, title) AS items
  FROM order_items GROUP BY order_id)
SELECT o.id, o.buyer_id, o.total_price, o.tax_price, o.shipping_price, o.order_status, o.paid_at, o.created_at,
       COALESCE(l.items, []) AS order_items, CAST(len(COALESCE(l.items, [])) AS INTEGER) AS line_count
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id
WHERE o.paid_at IS NOT NULL OR o.order_status <> 'Pending'
"""


def deplete_stock_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock after finalizing the pending orders that the payment events show as paid."""
    orders, payments, events = (read_table(spark, source_dir, t) for t in
                                ("shop_orders", "payments", "payment_events"))
    finalized = ops.pending_orders_paid_online(orders, payments, events)
    return published(spark, "deplete-stock", ops.deplete_stock(
        read_table(spark, source_dir, "products"), read_table(spark, source_dir, "order_items"), finalized))


# Intents with a valid succeeded event, in SQL, shared by the statements below.
SUCCEEDED_INTENTS_CTE = """
ev AS (
  SELECT DISTINCT json_extract_string(payload, '$.data.object.id') AS intent
  FROM payment_events
  WHERE json_valid(payload) AND json_extract_string(payload, '$.type') = 'payment_intent.succeeded')"""

DEPLETE_STOCK_SQL = f"""
WITH {SUCCEEDED_INTENTS_CTE},
fin AS (SELECT DISTINCT o.id FROM shop_orders o JOIN payments p ON p.order_id = o.id
        WHERE o.order_status = 'Pending' AND p.payment_intent_id IN (SELECT intent FROM ev WHERE intent IS NOT NULL)),
q AS (SELECT product_id, SUM(quantity) AS ordered FROM order_items WHERE order_id IN (SELECT id FROM fin)
      GROUP BY product_id HAVING SUM(quantity) > 0)
SELECT q.product_id, CAST(q.ordered AS BIGINT) AS ordered, p.stock AS stock_before,
       CAST(greatest(p.stock - q.ordered, 0) AS BIGINT) AS stock_after,
       CAST(greatest(q.ordered - p.stock, 0) AS BIGINT) AS oversold_units
FROM q JOIN products p ON p.id = q.product_id
"""


def order_notifications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages on orders confirmed, shipped or delivered; each goes to the outbox once per order and kind."""
    messages = ops.order_notifications(*(read_table(spark, source_dir, t) for t in ("shop_orders", "users", "order_items")))
    return published(spark, "notifications", {"outbox": messages, "result": messages}, appended=APPENDED)


ORDER_NOTIFICATIONS_SQL = """
WITH f AS (SELECT order_id, COUNT(*) AS n, SUM(price * quantity) AS amt FROM order_items GROUP BY order_id)
SELECT o.id AS order_id,
       CASE o.order_status WHEN 'Processing' THEN 'confirmed' WHEN 'Shipped' THEN 'shipped' ELSE 'delivered' END AS kind,
       u.email AS recipient_email, u.name AS recipient_name, upper(substr(CAST(o.id AS VARCHAR), 1, 8)) AS short_id,
       COALESCE(f.n, 0) AS line_count, CAST(COALESCE(f.amt, 0) AS DECIMAL(22,2)) AS items_amount, o.total_price
FROM shop_orders o JOIN users u ON u.id = o.buyer_id LEFT JOIN f ON f.order_id = o.id
WHERE o.order_status IN ('Processing', 'Shipped', 'Delivered')
"""


def _checkout(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Publish all tables that checkout writes for the accepted carts, and return one."""
    tables = ops.checkout_tables(*(read_table(spark, source_dir, t) for t in ("carts", "cart_items", "products")))
    return published(spark, "checkout", tables | {"result": tables[table]}, appended=APPENDED)


def order_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """New orders of accepted carts."""
    return _checkout(spark, source_dir, "orders")


def order_line_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """New order lines of accepted carts, at catalog prices."""
    return _checkout(spark, source_dir, "order_items")


def order_shipping_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping rows of accepted carts, as typed."""
    return _checkout(spark, source_dir, "shipping_info")


def order_payment_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending online payments of accepted carts."""
    return _checkout(spark, source_dir, "payments")


# Accepted carts with their totals, shared by the statements below.
ACCEPTED_CARTS_CTE = """
l AS (
  SELECT ci.cart_id, bool_or(p.id IS NULL OR ci.quantity > p.stock) AS bad, SUM(p.price * ci.quantity) AS subtotal
  FROM cart_items ci LEFT JOIN products p ON p.id = ci.product_id GROUP BY ci.cart_id),
c AS (
  SELECT carts.*, CASE WHEN subtotal >= 50 THEN 0 ELSE 2 END AS shipping,
         round(CAST(subtotal AS DECIMAL(20,2)) * 1.18 + CASE WHEN subtotal >= 50 THEN 0 ELSE 2 END) AS total
  FROM carts JOIN l ON l.cart_id = carts.id
  WHERE NOT bad AND full_name <> '' AND state <> '' AND city <> '' AND country <> '' AND address <> ''
    AND pincode <> '' AND phone <> '')"""

ORDER_ROWS_SQL = f"""
WITH {ACCEPTED_CARTS_CTE}
SELECT id, buyer_id, CAST(total AS DECIMAL(20,2)) AS total_price, CAST(0.18 AS DECIMAL(10,2)) AS tax_price,
       CAST(shipping AS DECIMAL(10,2)) AS shipping_price, 'Pending' AS order_status, CAST(NULL AS TIMESTAMP) AS paid_at,
       submitted_at AS created_at
FROM c
"""

ORDER_LINE_ROWS_SQL = f"""
WITH {ACCEPTED_CARTS_CTE}
SELECT ci.id, ci.cart_id AS order_id, ci.product_id, ci.quantity, CAST(p.price AS DECIMAL(10,2)) AS price,
       COALESCE(p.images[1].url, '') AS image, p.name AS title
FROM cart_items ci JOIN c ON c.id = ci.cart_id JOIN products p ON p.id = ci.product_id
"""

ORDER_SHIPPING_ROWS_SQL = f"""
WITH {ACCEPTED_CARTS_CTE}
SELECT id AS order_id, full_name, state, city, country, address, pincode, phone FROM c
"""

ORDER_PAYMENT_ROWS_SQL = f"""
WITH {ACCEPTED_CARTS_CTE}
SELECT id AS order_id, 'Online' AS payment_type, 'Pending' AS payment_status, payment_intent_id,
       CAST(total * 100 AS BIGINT) AS charge_minor
FROM c WHERE payment_intent_id IS NOT NULL
"""


def bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to eight products most often ordered along with each product."""
    return ops.bought_together(read_table(spark, source_dir, "shop_orders"), read_table(spark, source_dir, "order_items"))


BOUGHT_TOGETHER_SQL = """
WITH h AS (
  SELECT DISTINCT oi.order_id, oi.product_id FROM order_items oi JOIN shop_orders o ON o.id = oi.order_id
  WHERE o.paid_at IS NOT NULL OR o.order_status <> 'Pending'),
p AS (
  SELECT a.product_id, b.product_id AS other_id, COUNT(*) AS common_orders
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_orders DESC, other_id) AS position FROM p)
WHERE position <= 8
"""
