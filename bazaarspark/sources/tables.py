"""Declared schemas of the shop tables and typed reads.

Every table is read with its declared schema, never an inferred one, so a
drifting extract fails loudly instead of silently changing types. Timestamps
carry no zone (UTC wall clock) and money is exact decimal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaarspark.session import apply_job_conf

MEDIA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("public_id", T.StringType()),
])
DOCUMENT = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("public_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", _L), ("name", _S), ("email", _S), ("role", _S), ("avatar", MEDIA),
        ("created_at", _TS)),
    "vendor_accounts": _schema(
        ("id", _L), ("user_id", _L), ("store_name", _S), ("store_description", _S),
        ("store_logo", MEDIA), ("business_email", _S), ("business_phone", _S),
        ("business_address", _S), ("commission_rate", _dec(5, 2)),
        ("total_sales", _dec(12, 2)), ("total_commission", _dec(12, 2)),
        ("pending_balance", _dec(12, 2)), ("paid_balance", _dec(12, 2)),
        ("status", _S), ("is_verified", _B),
        ("verification_documents", T.ArrayType(DOCUMENT)),
        ("created_at", _TS), ("approved_at", _TS), ("approved_by", _L)),
    "products": _schema(
        ("id", _L), ("name", _S), ("description", _S), ("price", _dec(7, 2)),
        ("category", _S), ("ratings", _dec(3, 2)), ("images", T.ArrayType(MEDIA)),
        ("stock", _I), ("created_by", _L), ("created_at", _TS), ("vendor_id", _L),
        ("icon", _S), ("specifications", _S)),
    "product_variants": _schema(
        ("id", _L), ("product_id", _L), ("sku", _S), ("size", _S), ("color", _S),
        ("material", _S), ("price", _dec(10, 2)), ("stock", _I),
        ("images", T.ArrayType(MEDIA)), ("is_default", _B), ("created_at", _TS)),
    "shop_orders": _schema(
        ("id", _L), ("buyer_id", _L), ("total_price", _dec(10, 2)),
        ("tax_price", _dec(10, 2)), ("shipping_price", _dec(10, 2)),
        ("order_status", _S), ("paid_at", _TS), ("created_at", _TS)),
    "order_items": _schema(
        ("id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("price", _dec(10, 2)), ("image", _S), ("title", _S), ("created_at", _TS)),
    "payments": _schema(
        ("id", _L), ("order_id", _L), ("payment_type", _S), ("payment_status", _S),
        ("payment_intent_id", _S), ("created_at", _TS)),
    "payment_events": _schema(
        ("event_id", _S), ("received_at", _TS), ("payload", _S)),
    "reviews": _schema(
        ("id", _L), ("product_id", _L), ("user_id", _L), ("rating", _dec(3, 2)),
        ("comment", _S), ("created_at", _TS), ("images", T.ArrayType(MEDIA))),
    "coupons": _schema(
        ("id", _L), ("code", _S), ("discount_type", _S), ("discount_value", _dec(10, 2)),
        ("min_purchase_amount", _dec(10, 2)), ("max_discount_amount", _dec(10, 2)),
        ("usage_limit", _I), ("used_count", _I), ("valid_from", _TS),
        ("valid_until", _TS), ("is_active", _B), ("created_by", _L),
        ("created_at", _TS)),
    "flash_sales": _schema(
        ("id", _L), ("product_id", _L), ("discount_percent", _dec(5, 2)),
        ("start_time", _TS), ("end_time", _TS), ("is_active", _B), ("created_at", _TS)),
    "search_queries": _schema(
        ("query_id", _L), ("user_id", _L), ("asked_at", _TS), ("prompt", _S),
        ("intent_reply", _S), ("ranking_reply", _S)),
    "carts": _schema(
        ("id", _L), ("buyer_id", _L), ("full_name", _S), ("state", _S), ("city", _S), ("country", _S), ("address", _S),
        ("pincode", _S), ("phone", _S), ("payment_intent_id", _S), ("submitted_at", _TS)),
    "cart_items": _schema(("id", _L), ("cart_id", _L), ("product_id", _L), ("quantity", _I)),
    "address_changes": _schema(
        ("id", _L), ("user_id", _L), ("address_id", _L), ("action", _S), ("changed_at", _TS), ("full_name", _S), ("phone", _S),
        ("address_line1", _S), ("city", _S), ("state", _S), ("zip", _S), ("country", _S), ("is_default", _B)),
    "record_changes": _schema(
        ("id", _L), ("variant_id", _L), ("coupon_id", _L), ("vendor_id", _L), ("flash_sale_id", _L), ("changed_at", _TS),
        ("changes", _S)),
}

SHOP_TABLES = tuple(SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    """Location of one extract: ``<source_dir>/<name>.parquet``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Typed scan of one shop table with its declared schema, under the settings that all jobs rely on."""
    apply_job_conf(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Typed scans of several tables, in the order named."""
    return [read_table(spark, source_dir, n) for n in names]
