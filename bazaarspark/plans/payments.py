"""Payment webhook jobs over a folder of shop extracts, with the SQL each computes.

The streaming jobs read the webhook deliveries as a file stream, run until
the available input is consumed, and write into a fresh folder under the
session's checkpoint directory; the returned DataFrame reads what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators import settlement
from bazaarspark.plans.publishing import published
from bazaarspark.session import shared_work_dir
from bazaarspark.sources.tables import read_table, read_tables
from bazaarspark.streaming import payments as stream

WEBHOOK_TABLES = ("payments", "shop_orders", "order_items", "products", "vendor_accounts")


def parse_payment_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct acting events with their orders; writes the deliveries that can't be applied, with the reason."""
    raw, payments = read_tables(spark, source_dir, "payment_events", "payments")
    return published(spark, "payment-events", {"quarantine": stream.unusable(stream.decode_events(raw), payments),
                                               "result": stream.parse_payment_events(raw, payments)})


def payment_status_by_intent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    work = shared_work_dir(spark, "intent-status")
    stream.run_intent_status(spark, stream.event_stream(spark, source_dir), f"{work}/out", f"{work}/checkpoint")
    return stream.read_intent_status(spark, f"{work}/out").select(
        "payment_intent_id", "status", "event_count", "last_received_at")


def _after_webhook(spark: SparkSession, source_dir: str) -> tuple[str, dict[str, DataFrame]]:
    """Apply the webhook stream: its output folder and the stored tables.

    The stream publishes all tables that follow after each batch; events that
    can't be applied, those of unknown intents among them, go to quarantine.
    """
    tables = {t: read_table(spark, source_dir, t) for t in WEBHOOK_TABLES}
    work = shared_work_dir(spark, "payment-webhook")
    stream.run_webhook(spark, stream.event_stream(spark, source_dir), tables, f"{work}/out", f"{work}/checkpoint")
    stream.run_dead_letters(spark, stream.event_stream(spark, source_dir), tables["payments"], f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out", tables


def payment_webhook_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with an acting event and what it did to their orders; all tables that follow are published per batch."""
    return stream.webhook_result(spark, *_after_webhook(spark, source_dir))


def payment_snapshots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, orders, stock and vendor balances as the webhook stream published them last."""
    return stream.changed_tables(stream.webhook_tables(spark, _after_webhook(spark, source_dir)[0]))


def webhook_dead_letters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Webhook events that could not be applied, with the reason."""
    work = shared_work_dir(spark, "dead-letters")
    stream.run_dead_letters(spark, stream.event_stream(spark, source_dir), read_table(spark, source_dir, "payments"),
                            f"{work}/out", f"{work}/checkpoint")
    return stream.read_dead_letters(spark, f"{work}/out")


def finalize_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pending orders finalized by an online payment or cash on delivery; all tables that follow are published."""
    tables = read_tables(spark, source_dir, "shop_orders", "payments", "payment_events", "order_items", "products",
                         "vendor_accounts")
    return published(spark, "finalized-orders", settlement.finalize_orders(*tables))


def reconcile_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose paid state, payments and provider events disagree."""
    return settlement.reconcile_payments(*read_tables(spark, source_dir, "shop_orders", "payments", "payment_events"))


# Earliest delivery of every valid acting event, shared by the statements below.
ACTING_EVENTS_CTE = """
d AS (
  SELECT event_id, received_at, json_extract_string(payload, '$.type') AS t,
         json_extract_string(payload, '$.data.object.id') AS intent,
         TRY_CAST(json_extract(payload, '$.created') AS BIGINT) AS created
  FROM payment_events WHERE json_valid(payload)),
f AS (
  SELECT event_id, MIN(received_at) AS received_at, arg_min(t, received_at) AS t,
         arg_min(intent, received_at) AS intent, arg_min(created, received_at) AS created
  FROM d WHERE t IN ('payment_intent.succeeded', 'payment_intent.payment_failed') AND intent IS NOT NULL
  GROUP BY event_id)"""

PARSE_PAYMENT_EVENTS_SQL = f"""
WITH {ACTING_EVENTS_CTE}
SELECT f.event_id, f.received_at, f.t AS event_type, f.intent AS payment_intent_id,
       CAST(to_timestamp(f.created) AS TIMESTAMP) AS created_at, p.order_id, p.order_id IS NULL AS unknown_intent
FROM f LEFT JOIN (SELECT payment_intent_id, order_id FROM payments WHERE payment_intent_id IS NOT NULL) p
  ON p.payment_intent_id = f.intent
"""

INTENT_STATUS_CTE = """
s AS (
  SELECT intent, arg_max(t, (received_at, event_id)) AS last_t, COUNT(*) AS event_count,
         MAX(received_at) AS last_received_at,
         MIN(received_at) FILTER (WHERE t = 'payment_intent.succeeded') AS first_success
  FROM f GROUP BY intent)"""

PAYMENT_STATUS_BY_INTENT_SQL = f"""
WITH {ACTING_EVENTS_CTE}, {INTENT_STATUS_CTE}
SELECT intent AS payment_intent_id,
       CASE WHEN last_t = 'payment_intent.succeeded' THEN 'Paid' ELSE 'Failed' END AS status,
       event_count, last_received_at
FROM s
"""

PAYMENT_WEBHOOK_STREAM_SQL = f"""
WITH {ACTING_EVENTS_CTE}, {INTENT_STATUS_CTE}
SELECT p.payment_intent_id, p.order_id,
       CASE WHEN s.last_t = 'payment_intent.succeeded' THEN 'Paid' ELSE 'Failed' END AS payment_status,
       CASE WHEN o.order_status = 'Pending' AND s.first_success IS NOT NULL THEN 'Processing'
            ELSE o.order_status END AS order_status,
       CASE WHEN o.order_status = 'Pending' AND s.first_success IS NOT NULL THEN s.first_success
            ELSE o.paid_at END AS paid_at,
       COALESCE(o.order_status = 'Pending' AND s.first_success IS NOT NULL, false) AS order_finalized
FROM payments p JOIN s ON s.intent = p.payment_intent_id LEFT JOIN shop_orders o ON o.id = p.order_id
"""

SUCCESSES_CTE = """
s AS (
  SELECT json_extract_string(payload, '$.data.object.id') AS intent, received_at,
         json_extract_string(payload, '$.data.object.amount') AS amount
  FROM payment_events
  WHERE json_valid(payload) AND json_extract_string(payload, '$.type') = 'payment_intent.succeeded')"""

FINALIZE_ORDERS_SQL = f"""
WITH {SUCCESSES_CTE},
t AS (
  SELECT p.order_id, MIN(s.received_at) AS success_at, BOOL_OR(p.payment_type = 'COD') AS cod
  FROM payments p LEFT JOIN s ON s.intent = p.payment_intent_id GROUP BY p.order_id),
l AS (
  SELECT i.order_id, i.quantity, p.vendor_id, i.price * i.quantity AS sale, COALESCE(v.commission_rate, 0) AS rate
  FROM order_items i LEFT JOIN products p ON p.id = i.product_id LEFT JOIN vendor_accounts v ON v.id = p.vendor_id),
m AS (
  SELECT order_id, SUM(quantity) AS units, SUM(sale) FILTER (WHERE vendor_id IS NOT NULL) AS sales,
         SUM(ROUND(CAST(sale * (100 - rate) AS DECIMAL(30,4)) / 100, 2)) FILTER (WHERE vendor_id IS NOT NULL) AS earned
  FROM l GROUP BY order_id)
SELECT o.id AS order_id, CASE WHEN t.success_at IS NOT NULL THEN 'paid' ELSE 'cod' END AS trigger,
       'Processing' AS order_status, COALESCE(t.success_at, o.paid_at) AS paid_at,
       CAST(COALESCE(m.units, 0) AS BIGINT) AS units, CAST(COALESCE(m.sales, 0) AS DECIMAL(22,2)) AS vendor_sales,
       CAST(COALESCE(m.earned, 0) AS DECIMAL(22,2)) AS vendor_earnings
FROM shop_orders o JOIN t ON t.order_id = o.id LEFT JOIN m ON m.order_id = o.id
WHERE o.order_status = 'Pending' AND (t.success_at IS NOT NULL OR t.cod)
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH {SUCCESSES_CTE},
e AS (
  SELECT o.id, o.order_status, o.total_price, o.paid_at,
         EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id) AS has_payment,
         EXISTS (SELECT 1 FROM payments p WHERE p.order_id = o.id AND p.payment_status = 'Paid') AS has_paid,
         EXISTS (SELECT 1 FROM payments p JOIN s ON s.intent = p.payment_intent_id WHERE p.order_id = o.id) AS success,
         EXISTS (SELECT 1 FROM payments p JOIN s ON s.intent = p.payment_intent_id WHERE p.order_id = o.id
                 AND s.amount IS NOT NULL AND TRY_CAST(s.amount AS DECIMAL(30,6)) IS DISTINCT FROM o.total_price * 100) AS differs
  FROM shop_orders o)
SELECT id AS order_id, 'no_payment' AS issue, order_status, total_price FROM e WHERE paid_at IS NOT NULL AND NOT has_payment
UNION ALL SELECT id, 'order_paid_payment_not', order_status, total_price FROM e WHERE paid_at IS NOT NULL AND has_payment AND NOT has_paid
UNION ALL SELECT id, 'payment_paid_order_not', order_status, total_price FROM e WHERE paid_at IS NULL AND has_paid
UNION ALL SELECT id, 'success_not_applied', order_status, total_price FROM e WHERE success AND order_status = 'Pending'
UNION ALL SELECT id, 'amount_differs', order_status, total_price FROM e WHERE differs
"""

WEBHOOK_DEAD_LETTERS_SQL = """
WITH d AS (
  SELECT event_id, received_at, payload, json_valid(payload) AS ok,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.type') END AS t,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.data.object.id') END AS intent
  FROM payment_events),
r AS (
  SELECT *, CASE WHEN NOT ok THEN 'invalid_json' WHEN t IS NULL OR intent IS NULL THEN 'missing_field'
                 WHEN t IN ('payment_intent.succeeded', 'payment_intent.payment_failed')
                      AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.payment_intent_id = intent) THEN 'unknown_intent' END AS reason
  FROM d)
SELECT event_id, MIN(reason) AS reason, MIN(payload) AS payload, MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at, COUNT(DISTINCT received_at) AS deliveries
FROM r WHERE reason IS NOT NULL GROUP BY event_id
"""
