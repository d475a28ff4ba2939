"""Keys and references of the shop tables, kept as data.

Jobs that check, delete or conform rows read these lists instead of
hard-coding table relationships.
"""

from __future__ import annotations

from typing import NamedTuple


class Reference(NamedTuple):
    child: str
    column: str
    parent: str
    on_delete: str  # 'cascade' or 'set_null'


# Every reference between the shop tables; the parent column is always ``id``.
REFERENCES: tuple[Reference, ...] = (
    Reference("shop_orders", "buyer_id", "users", "cascade"),
    Reference("reviews", "user_id", "users", "cascade"),
    Reference("vendor_accounts", "user_id", "users", "cascade"),
    Reference("products", "created_by", "users", "cascade"),
    Reference("coupons", "created_by", "users", "cascade"),
    Reference("vendor_accounts", "approved_by", "users", "set_null"),
    Reference("order_items", "order_id", "shop_orders", "cascade"),
    Reference("payments", "order_id", "shop_orders", "cascade"),
    Reference("order_items", "product_id", "products", "cascade"),
    Reference("reviews", "product_id", "products", "cascade"),
    Reference("product_variants", "product_id", "products", "cascade"),
    Reference("flash_sales", "product_id", "products", "cascade"),
    Reference("products", "vendor_id", "vendor_accounts", "set_null"),
)

# References whose orphans the key report lists (child table, column, parent table).
ORPHAN_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("shop_orders", "buyer_id", "users"),
    ("reviews", "user_id", "users"),
    ("vendor_accounts", "user_id", "users"),
    ("order_items", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("flash_sales", "product_id", "products"),
    ("product_variants", "product_id", "products"),
    ("products", "vendor_id", "vendor_accounts"),
)

# Tables whose primary key ``id`` must be unique.
KEYED_TABLES: tuple[str, ...] = (
    "users", "vendor_accounts", "products", "product_variants", "shop_orders", "order_items",
    "payments", "reviews", "flash_sales", "coupons")

# Unique columns besides the primary keys (exact, case-sensitive comparison).
UNIQUE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("users", "email"),
    ("coupons", "code"),
    ("payments", "order_id"),
    ("payments", "payment_intent_id"),
    ("product_variants", "sku"),
    ("vendor_accounts", "user_id"),
)

# Parents before children, so a cascade can run in one pass.
DELETE_ORDER: tuple[str, ...] = (
    "users", "vendor_accounts", "products", "coupons", "shop_orders", "order_items", "payments",
    "reviews", "product_variants", "flash_sales")

# Columns added to products after the first extracts, with their defaults.
PRODUCT_LATER_COLUMNS: tuple[tuple[str, str, str | None], ...] = (
    ("vendor_id", "bigint", None),
    ("icon", "string", None),
    ("specifications", "string", "[]"),
)

# Valid order states (exact case).
ORDER_STATUS_VALUES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")
