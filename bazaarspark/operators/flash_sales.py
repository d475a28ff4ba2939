"""What flash sales sold, and whom to tell about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.money import line_amount, sum_money
from bazaarspark.functions.rules import confirmed
from bazaarspark.functions.timejoin import within_intervals


def flash_sale_results(flash_sales: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and revenue of each active sale's product during the sale and in the equally long time before it.

    Counts lines of confirmed orders, each in every sale that was running. A
    sale without lines, or one that ends before it starts, has zeros.
    """
    sales = flash_sales.where("is_active").select(F.col("id").alias("flash_sale_id"), "product_id", "start_time", "end_time")
    spans = sales.withColumn("since", F.col("start_time") - (F.col("end_time") - F.col("start_time")))
    # Only lines of products that ever were on sale are looked up in the orders.
    lines = (order_items.join(sales.select("product_id").distinct(), "product_id", "left_semi")
                        .join(orders.where(confirmed()).select(F.col("id").alias("order_id")), "order_id", "left_semi")
                        .select("product_id", "created_at", "quantity", line_amount(F.col("price"), F.col("quantity")).alias("amount")))
    held = within_intervals(lines, spans.where("start_time <= end_time"), "product_id", "created_at", "since", "end_time")
    during = F.col("created_at") >= F.col("start_time")
    sums = held.groupBy("flash_sale_id").agg(
        F.sum(F.when(during, F.col("quantity"))).alias("units"), sum_money(F.when(during, F.col("amount"))).alias("revenue"),
        F.sum(F.when(~during, F.col("quantity"))).alias("units_before"), sum_money(F.when(~during, F.col("amount"))).alias("revenue_before"))
    zero = {"units": "bigint", "revenue": "decimal(22,2)", "units_before": "bigint", "revenue_before": "decimal(22,2)"}
    return sales.join(sums, "flash_sale_id", "left").select(
        "flash_sale_id", "product_id", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in zero.items()])


def flash_sale_alerts(wishes: DataFrame, flash_sales: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """One alert per wish (user_id, product_id, added_at) whose product is on sale then or later.

    A sale is announced when it starts, or when the wish is saved if it runs
    already. The earliest announcement is sent, of those at the same time the
    one that ends first. Wishes without a time, or of unknown users or
    products, get none.
    """
    sales = flash_sales.where(F.col("is_active") & (F.col("start_time") < F.col("end_time"))).select(
        F.col("id").alias("flash_sale_id"), "product_id", "discount_percent", "start_time", "end_time")
    first = F.min(F.struct(F.greatest("start_time", "added_at").alias("alert_at"), "end_time", "flash_sale_id", "discount_percent"))
    chosen = (wishes.where("added_at is not null").join(sales, "product_id").where("end_time > added_at")
                    .groupBy("user_id", "product_id").agg(first.alias("sale")))
    # Merged, not broadcast: their files are small next to what all users and products take in the memory of each task.
    return (chosen.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")).hint("merge"), "product_id")
                  .join(users.select(F.col("id").alias("user_id"), F.col("email").alias("recipient_email"),
                                     F.col("name").alias("user_name")).hint("merge"), "user_id")
                  .select("user_id", "product_id", "sale.flash_sale_id", "sale.alert_at", "recipient_email", "user_name",
                          "product_name", "sale.discount_percent", "sale.end_time"))
