"""Orders and payments: checkout, cash on delivery, status changes, documents, stock.

Requests are DataFrames; each gets a ``reject_reason`` (NULL when accepted)
instead of an error response, and accepted ones produce new snapshot rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.jsontext import is_json
from bazaarspark.functions.money import line_amount
from bazaarspark.functions.ranking import top_k_per_key
from bazaarspark.functions.rules import ORDER_STATUSES, blank, confirmed, wall_clock
from bazaarspark.session import checkpointed

SHIPPING_FIELDS = ("full_name", "state", "city", "country", "address", "pincode", "phone")
# Checkout pricing: 18% tax, free shipping from a subtotal of 50, else a flat 2.
TAX_RATE = Decimal("0.18")
FREE_SHIPPING_FROM = Decimal("50")
SHIPPING_FEE = Decimal("2")

PAYMENT_EVENT_SCHEMA = "id string, type string, created long, data struct<object struct<id string, amount long, status string>>"


def price_carts(carts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Validate and price carts.

    ``carts`` has (cart_id, buyer_id) and optionally the shipping fields;
    ``lines`` has (cart_id, product_id, quantity). Checks in order: shipping
    fields present ('missing_shipping', only for fields the carts carry),
    'empty_cart', 'product_not_found', 'insufficient_stock' (each line
    against the stock alone; nothing is reserved). Accepted carts get the
    catalog-price subtotal, shipping and ``total_price = round(subtotal *
    1.18 + shipping)`` to a whole unit.
    """
    catalog = products.select(F.col("id").alias("product_id"), F.col("price").alias("catalog_price"),
                              F.col("stock").alias("catalog_stock"), F.lit(True).alias("_found"))
    per_cart = (lines.select("cart_id", "product_id", "quantity")
                     .join(catalog, "product_id", "left")
                     .groupBy("cart_id")
                     .agg(F.count(F.lit(1)).alias("_lines"),
                          F.max(F.col("_found").isNull()).alias("_missing_product"),
                          F.max(F.coalesce(F.col("quantity") > F.col("catalog_stock"), F.lit(False)))
                          .alias("_short"),
                          F.sum(line_amount(F.col("catalog_price"), F.col("quantity"))).alias("_subtotal")))
    rows = carts.join(per_cart, "cart_id", "left")
    shipping_missing = F.lit(False)
    for f in SHIPPING_FIELDS:
        if f in carts.columns:
            shipping_missing = shipping_missing | blank(F.col(f))
    reason = (F.when(shipping_missing, F.lit("missing_shipping"))
               .when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, F.lit("empty_cart"))
               .when(F.col("_missing_product"), F.lit("product_not_found"))
               .when(F.col("_short"), F.lit("insufficient_stock")))
    ok = reason.isNull()
    subtotal = F.col("_subtotal").cast("decimal(20,2)")
    shipping = F.when(subtotal >= F.lit(FREE_SHIPPING_FROM), F.lit(Decimal("0"))).otherwise(F.lit(SHIPPING_FEE))
    total = F.round(subtotal * F.lit(Decimal("1") + TAX_RATE) + shipping, 0)
    return rows.select(
        *carts.columns, reason.alias("reject_reason"),
        F.when(ok, subtotal).alias("subtotal"),
        F.when(ok, shipping).cast("decimal(10,2)").alias("shipping_price"),
        F.when(ok, total).cast("decimal(20,2)").alias("total_price"))


def checkout_tables(carts: DataFrame, cart_items: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The rows that checkout writes for accepted carts, one table each, and the rejected carts.

    ``carts`` has id, buyer_id, the shipping fields, payment_intent_id and
    submitted_at; ``cart_items`` has id, cart_id, product_id and quantity. A
    cart's id becomes its order's, a cart line's id its order line's, so a
    rerun writes the same rows. ``priced_carts`` has every cart as judged. Lines freeze the catalog price, name and first
    image ('' if none). Only carts for which the provider opened a payment get one.
    """
    # Every table needs the accepted carts.
    priced = checkpointed(price_carts(carts.withColumnRenamed("id", "cart_id"), cart_items, products))
    ok = priced.where("reject_reason is null").withColumnRenamed("cart_id", "order_id")
    orders = ok.select(F.col("order_id").alias("id"), "buyer_id", "total_price", F.lit(TAX_RATE).cast("decimal(10,2)").alias("tax_price"),
                       "shipping_price", F.lit("Pending").alias("order_status"),
                       F.lit(None).cast("timestamp_ntz").alias("paid_at"), F.col("submitted_at").alias("created_at"))
    catalog = products.select(F.col("id").alias("product_id"), F.col("price").cast("decimal(10,2)").alias("price"),
                              F.coalesce(F.get("images", F.lit(0)).getField("url"), F.lit("")).alias("image"), F.col("name").alias("title"))
    lines = (cart_items.withColumnRenamed("cart_id", "order_id").join(ok.select("order_id"), "order_id", "left_semi")
                       .join(catalog, "product_id").select("id", "order_id", "product_id", "quantity", "price", "image", "title"))
    payments = ok.where("payment_intent_id is not null").select(
        "order_id", F.lit("Online").alias("payment_type"), F.lit("Pending").alias("payment_status"), "payment_intent_id",
        (F.col("total_price") * 100).cast("long").alias("charge_minor"))
    return {"orders": orders, "order_items": lines, "shipping_info": ok.select("order_id", *SHIPPING_FIELDS), "payments": payments,
            "priced_carts": priced, "rejected_carts": priced.where("reject_reason is not null").select("cart_id", "buyer_id", "reject_reason")}


def bought_together(orders: DataFrame, order_items: DataFrame, k: int = 8) -> DataFrame:
    """For every product, the ``k`` others that most confirmed orders hold along with it, ties to lower ids.

    Pairs are made within one order, whose size doesn't grow with the table,
    and summed before products meet.
    """
    confirmed = orders.where("paid_at is not null or order_status <> 'Pending'").select(F.col("id").alias("order_id"))
    held = order_items.select("order_id", "product_id").join(confirmed, "order_id", "left_semi").distinct()
    pairs = (held.join(held.withColumnRenamed("product_id", "other_id"), "order_id").where("product_id <> other_id")
                 .groupBy("product_id", "other_id").agg(F.count("*").alias("common_orders")))
    return top_k_per_key(pairs, ["product_id"], [F.col("common_orders").desc(), F.col("other_id").asc()], k)


def confirm_cod(requests: DataFrame, orders: DataFrame, payments: DataFrame) -> dict[str, DataFrame]:
    """Apply cash-on-delivery requests.

    A request names (order_id, user_id); 'order_not_found' and 'not_owner'
    reject it. An accepted order's payment becomes COD, Pending, with intent
    'COD-<order id>' (even if it was Paid); an order without a payment gets
    one. Accepted Pending orders move to Processing unpaid. Returns ``result``
    (one row per request), ``payments`` (the upserted table) and
    ``finalized`` (orders newly moved out of Pending, with ``is_paid`` false).
    """
    req = requests.select("order_id", "user_id")
    order = orders.select(F.col("id").alias("order_id"), "buyer_id", "order_status", F.lit(True).alias("_found"))
    judged = req.join(order, "order_id", "left")
    reason = (F.when(F.col("_found").isNull(), F.lit("order_not_found"))
               .when(~F.col("user_id").eqNullSafe(F.col("buyer_id")), F.lit("not_owner")))
    judged = judged.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    intent = F.concat(F.lit("COD-"), F.col("order_id").cast("string"))
    new_status = F.when(F.col("order_status") == "Pending", F.lit("Processing")).otherwise(F.col("order_status"))
    result = judged.select(
        "order_id", "user_id", "reject_reason",
        F.when(ok, F.lit("COD")).alias("payment_type"), F.when(ok, F.lit("Pending")).alias("payment_status"),
        F.when(ok, intent).alias("payment_intent_id"), F.when(ok, new_status).alias("order_status"))
    accepted = judged.filter(ok).select("order_id").distinct()
    cod = accepted.select("order_id", F.lit("COD").alias("payment_type"), F.lit("Pending").alias("payment_status"),
                          intent.alias("payment_intent_id"))
    kept = payments.join(accepted, "order_id", "left_anti")
    switched = (payments.join(accepted, "order_id", "left_semi")
                        .drop("payment_type", "payment_status", "payment_intent_id")
                        .join(cod, "order_id"))
    created = (cod.join(payments.select("order_id"), "order_id", "left_anti")
                  .select(F.xxhash64(F.lit("payment"), F.col("order_id")).alias("id"), "*",
                          F.lit(None).cast("timestamp_ntz").alias("created_at")))
    new_payments = kept.unionByName(switched).unionByName(created, allowMissingColumns=True)
    finalized = (judged.filter(ok & (F.col("order_status") == "Pending")).select("order_id").distinct()
                       .withColumn("is_paid", F.lit(False)))
    return {"result": result, "payments": new_payments, "finalized": finalized}


def apply_order_status(orders: DataFrame, payments: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply a log of status changes (order_id, seq, status, at).

    Changes naming an unknown status (exact case) are ignored; of the rest
    the highest ``seq`` gives the status, any transition allowed. The first
    valid 'Delivered' of an order whose payment is COD and Pending marks the
    payment Paid and stamps the order's ``paid_at`` with that change's time;
    later changes never undo it. Returns ``result`` (one row per order with a
    valid change), ``orders`` and ``payments`` snapshots.
    """
    valid = changes.filter(F.col("status").isin(*ORDER_STATUSES))
    folded = valid.groupBy("order_id").agg(
        F.max_by("status", "seq").alias("new_status"),
        F.min_by("at", F.when(F.col("status") == "Delivered", F.col("seq"))).alias("delivered_at"))
    pay = payments.select("order_id", "payment_type", F.col("payment_status").alias("stored_payment_status"))
    joined = (folded.join(orders.select(F.col("id").alias("order_id"), "paid_at"), "order_id")
                    .join(pay, "order_id", "left"))
    settles = ((F.col("payment_type") == "COD") & (F.col("stored_payment_status") == "Pending")
               & F.col("delivered_at").isNotNull())
    settles = F.coalesce(settles, F.lit(False))
    result = joined.select(
        "order_id", F.col("new_status").alias("order_status"),
        F.when(settles, F.col("delivered_at")).otherwise(F.col("paid_at")).alias("paid_at"),
        F.when(settles, F.lit("Paid")).otherwise(F.col("stored_payment_status")).alias("payment_status"))
    upd = result.select("order_id", F.col("order_status").alias("_s"), F.col("paid_at").alias("_p"),
                        F.col("payment_status").alias("_ps"))
    new_orders = (orders.join(upd.withColumnRenamed("order_id", "id"), "id", "left")
                        .withColumn("order_status", F.coalesce("_s", "order_status"))
                        .withColumn("paid_at", F.when(F.col("_s").isNotNull(), F.col("_p")).otherwise(F.col("paid_at")))
                        .drop("_s", "_p", "_ps"))
    new_payments = (payments.join(upd.select("order_id", "_ps"), "order_id", "left")
                            .withColumn("payment_status", F.coalesce("_ps", "payment_status")).drop("_ps"))
    return {"result": result, "orders": new_orders, "payments": new_payments}


def order_documents(orders: DataFrame, order_items: DataFrame, confirmed_only: bool = True) -> DataFrame:
    """Orders with their lines nested, ordered by line id; empty list when none.

    Lines are collected per order (one order's cart) before the join, so the
    join is one-to-one.
    """
    line = F.struct(F.col("id").alias("order_item_id"), "product_id", "quantity", "price", "image", "title")
    nested = order_items.groupBy("order_id").agg(F.sort_array(F.collect_list(line)).alias("order_items"))
    rows = orders.filter(confirmed()) if confirmed_only else orders
    empty = F.array().cast("array<struct<order_item_id:bigint,product_id:bigint,quantity:int,"
                           "price:decimal(10,2),image:string,title:string>>")
    docs = (rows.select("id", "buyer_id", "total_price", "tax_price", "shipping_price", "order_status", "paid_at", "created_at")
                .join(nested.withColumnRenamed("order_id", "id"), "id", "left")
                .withColumn("order_items", F.coalesce("order_items", empty)))
    return docs.withColumn("line_count", F.size("order_items").cast("int"))


def succeeded_intents(payment_events: DataFrame) -> DataFrame:
    """Distinct intent ids with at least one valid 'payment_intent.succeeded' delivery."""
    parsed = (payment_events.filter(is_json(F.col("payload")))
                            .select(F.from_json("payload", PAYMENT_EVENT_SCHEMA).alias("e")))
    return (parsed.filter(F.col("e.type") == "payment_intent.succeeded")
                  .select(F.col("e.data.object.id").alias("payment_intent_id"))
                  .filter(F.col("payment_intent_id").isNotNull()).distinct())


def deplete_stock(products: DataFrame, order_items: DataFrame, finalized: DataFrame) -> dict[str, DataFrame]:
    """Subtract finalized orders' quantities from product stock, floored at 0.

    ``finalized`` lists order ids. Quantities are summed per product before
    meeting the products table; variant stock is untouched. Returns
    ``result`` (per product with ordered units: before, after, oversold)
    and ``products`` (the new snapshot).
    """
    ordered = (order_items.join(finalized.select(F.col("order_id")).distinct(), "order_id", "left_semi")
                          .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("ordered"))
                          .filter(F.col("ordered") > 0))
    stock = products.select(F.col("id").alias("product_id"), F.col("stock").alias("stock_before"))
    result = ordered.join(stock, "product_id").select(
        "product_id", "ordered", "stock_before",
        F.greatest(F.col("stock_before") - F.col("ordered"), F.lit(0)).cast("long").alias("stock_after"),
        F.greatest(F.col("ordered") - F.col("stock_before"), F.lit(0)).cast("long").alias("oversold_units"))
    new_products = (products.join(result.select(F.col("product_id").alias("id"), "stock_after"), "id", "left")
                            .withColumn("stock", F.coalesce(F.col("stock_after").cast("int"), F.col("stock")))
                            .drop("stock_after"))
    return {"result": result, "products": new_products}


def pending_orders_paid_online(orders: DataFrame, payments: DataFrame, payment_events: DataFrame) -> DataFrame:
    """Pending orders whose payment intent has a succeeded event: the orders to finalize."""
    pending = orders.filter(F.col("order_status") == "Pending").select(F.col("id").alias("order_id"))
    paid_intents = payments.join(succeeded_intents(payment_events), "payment_intent_id", "left_semi")
    return pending.join(paid_intents.select("order_id"), "order_id", "left_semi").distinct()


# Message kind for each order state that notifies the customer.
NOTIFY_KIND = {"Processing": "confirmed", "Shipped": "shipped", "Delivered": "delivered"}


def order_notifications(orders: DataFrame, users: DataFrame, order_items: DataFrame) -> DataFrame:
    """Outbox rows for orders confirmed, shipped or delivered whose buyer is known.

    Line figures are aggregated per order before the join; the short id is
    the first 8 characters of the order id, upper-cased.
    """
    kind = F.coalesce(*[F.when(F.col("order_status") == s, F.lit(k)) for s, k in NOTIFY_KIND.items()])
    notify = orders.filter(F.col("order_status").isin(*NOTIFY_KIND)).select(
        F.col("id").alias("order_id"), "buyer_id", "total_price", kind.alias("kind"))
    buyers = users.select(F.col("id").alias("buyer_id"), F.col("email").alias("recipient_email"),
                          F.col("name").alias("recipient_name"))
    figures = order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_amount(F.col("price"), F.col("quantity"))).alias("items_amount"))
    return (notify.join(buyers, "buyer_id").join(figures, "order_id", "left")
                  .select("order_id", "kind", "recipient_email", "recipient_name",
                          F.upper(F.substring(F.col("order_id").cast("string"), 1, 8)).alias("short_id"),
                          F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
                          F.coalesce("items_amount", F.lit(0)).cast("decimal(22,2)").alias("items_amount"),
                          "total_price"))


def return_notifications(returns: DataFrame, users: DataFrame, orders: DataFrame) -> DataFrame:
    """Outbox rows for return requests and decisions whose customer is known.

    ``kind`` is 'return_requested' for a Pending return and 'return_' plus the
    lower-cased decision otherwise; the short id is the order's; the refund
    is given only when above 0.
    """
    people = users.select(F.col("id").alias("user_id"), F.col("email").alias("recipient_email"),
                          F.col("name").alias("recipient_name"))
    totals = orders.select(F.col("id").alias("order_id"), "total_price")
    kind = F.when(F.col("status") == "Pending", F.lit("return_requested")).otherwise(
        F.concat(F.lit("return_"), F.lower("status")))
    return (returns.join(people, "user_id").join(totals, "order_id", "left")
                   .select("return_id", "order_id", kind.alias("kind"), "recipient_email", "recipient_name",
                           F.upper(F.substring(F.col("order_id").cast("string"), 1, 8)).alias("short_id"),
                           "status", F.when(F.col("refund_amount") > 0, F.col("refund_amount")).alias("refund"),
                           "total_price"))
