"""Data-quality checks: broken column rules per row, duplicate keys and orphans.

Row rules are evaluated in one scan: every rule becomes an optional
(rule, value) struct, NULLs are dropped from the array and the rest are
exploded, so a row breaking no rule yields nothing. A rule whose test meets a
NULL passes, except the *_missing rules that test for NULL itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.rules import wall_clock
from bazaarspark.functions.jsontext import is_json
from bazaarspark.sources.constraints import (KEYED_TABLES, ORDER_STATUS_VALUES, ORPHAN_CHECKS,
                                             UNIQUE_COLUMNS)


def _rule(name: str, broken: Column, value: Column | None = None) -> Column:
    val = F.lit(None).cast("string") if value is None else value.cast("string")
    return F.when(F.coalesce(broken, F.lit(False)), F.struct(F.lit(name).alias("rule"), val.alias("value")))


def _violations(df: DataFrame, key: str, key_alias: str, rules: list[Column]) -> DataFrame:
    found = F.array_compact(F.array(*rules))
    return (df.select(F.col(key).alias(key_alias), F.explode(found).alias("v"))
              .select(key_alias, "v.rule", "v.value"))


def product_rules(df: DataFrame) -> list[Column]:
    """The column rules of the products table."""
    c = F.col
    return [
        _rule("name_missing", c("name").isNull()),
        _rule("name_too_long", F.char_length("name") > 255, c("name")),
        _rule("description_missing", c("description").isNull()),
        _rule("price_missing", c("price").isNull()),
        _rule("price_negative", c("price") < 0, c("price")),
        _rule("category_missing", c("category").isNull()),
        _rule("category_too_long", F.char_length("category") > 100, c("category")),
        _rule("rating_out_of_range", (c("ratings") < 0) | (c("ratings") > 5), c("ratings")),
        _rule("stock_missing", c("stock").isNull()),
        _rule("stock_negative", c("stock") < 0, c("stock")),
        _rule("creator_missing", c("created_by").isNull()),
        _rule("icon_too_long", F.char_length("icon") > 50, c("icon")),
        _rule("specifications_not_json", c("specifications").isNotNull() & ~is_json(c("specifications")),
              c("specifications")),
    ]


def order_rules(df: DataFrame, as_of: dt.datetime) -> list[Column]:
    """The column rules of the orders table; payment times after ``as_of`` are broken."""
    c = F.col
    amounts = [c("total_price"), c("tax_price"), c("shipping_price")]
    negative = F.coalesce(amounts[0] < 0, F.lit(False))
    for a in amounts[1:]:
        negative = negative | F.coalesce(a < 0, F.lit(False))
    return [
        _rule("buyer_missing", c("buyer_id").isNull()),
        _rule("total_missing", c("total_price").isNull()),
        _rule("tax_missing", c("tax_price").isNull()),
        _rule("shipping_missing", c("shipping_price").isNull()),
        _rule("amount_negative", negative, c("total_price")),
        _rule("status_invalid", ~c("order_status").isin(*ORDER_STATUS_VALUES), c("order_status")),
        _rule("paid_in_future", c("paid_at") > wall_clock(as_of), c("paid_at")),
        _rule("created_missing", c("created_at").isNull()),
    ]


def product_row_violations(products: DataFrame) -> DataFrame:
    """One row per (product row, broken rule) with the offending value as text."""
    return _violations(products, "id", "product_id", product_rules(products))


def order_row_violations(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per (order row, broken rule) with the offending value as text."""
    return _violations(orders, "id", "order_id", order_rules(orders, as_of))


def split_clean(df: DataFrame, rules: list[Column]) -> dict[str, DataFrame]:
    """Rows breaking no rule (``clean``) and the others with their rules (``quarantine``)."""
    tagged = df.withColumn("_broken", F.array_compact(F.array(*rules)))
    clean = tagged.filter(F.size("_broken") == 0).drop("_broken")
    quarantine = (tagged.filter(F.size("_broken") > 0)
                        .withColumn("broken_rules", F.transform("_broken", lambda v: v["rule"]))
                        .drop("_broken"))
    return {"clean": clean, "quarantine": quarantine}


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate primary or unique keys and orphaned references, one row per offending value.

    Each table is scanned once: its key and reference columns become
    (table, column, value) rows. All duplicate checks are then one aggregate;
    all orphan checks are one aggregate of the referencing values and one
    anti-join with the union of parent keys. NULL keys never collide and are
    never orphans. Values are compared as text, which is exact for the
    integer and text keys involved.
    """
    unique_cols: dict[str, list[str]] = {}
    for table, column in [(t, "id") for t in KEYED_TABLES] + list(UNIQUE_COLUMNS):
        if table in tables:
            unique_cols.setdefault(table, []).append(column)
    ref_cols: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in ORPHAN_CHECKS:
        if child in tables and parent in tables:
            ref_cols.setdefault(child, []).append((column, parent))

    def triples(table: str, items: list[tuple[str, str | None]]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(p).cast("string").alias("parent"),
                                   F.col(c).cast("string").alias("key_value")) for c, p in items])
        return (tables[table].select(F.explode(cells).alias("x"))
                             .select(F.lit(table).alias("table_name"), "x.*")
                             .filter(F.col("key_value").isNotNull()))

    values = reduce(DataFrame.unionByName,
                    [triples(t, [(c, None) for c in cols]) for t, cols in unique_cols.items()])
    dups = (values.groupBy("table_name", "column_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
                  .filter(F.col("row_count") > 1)
                  .select("table_name", "column_name", F.lit("duplicate").alias("kind"), "key_value", "row_count"))
    refs = reduce(DataFrame.unionByName, [triples(t, items) for t, items in ref_cols.items()])
    parents = {p for items in ref_cols.values() for _, p in items}
    parent_keys = reduce(DataFrame.unionByName, [
        tables[p].select(F.lit(p).alias("parent"), F.col("id").cast("string").alias("key_value"))
                 .filter(F.col("key_value").isNotNull()) for p in sorted(parents)]).distinct()
    orphans = (refs.groupBy("table_name", "column_name", "parent", "key_value")
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .join(parent_keys, ["parent", "key_value"], "left_anti")
                   .select("table_name", "column_name", F.lit("orphan").alias("kind"), "key_value", "row_count"))
    return dups.unionByName(orphans)
