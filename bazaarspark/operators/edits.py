"""Partial edits of variants, coupons, vendors and flash sales, logged as JSON objects.

Each column has its own rule for blank values. An edit of a column counts or
doesn't whatever other edits do, so the last one that counts wins, and logs of
any length are reduced to one row per record and column before they meet a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.jsontext import is_json
from bazaarspark.session import checkpointed
from bazaarspark.sources.tables import SCHEMAS

#: Columns that can be edited: those that keep their value when the new one is NULL, '' or 0, when it is NULL, or never.
KEEP_WHEN_BLANK = {
    "product_variants": ("size", "color", "material"),
    "coupons": ("discount_type", "discount_value", "valid_until"),
    "vendor_accounts": ("store_name", "business_email"),
}
KEEP_WHEN_NULL = {
    "product_variants": ("price", "stock"),
    "flash_sales": ("discount_percent", "start_time", "end_time", "is_active"),
}
KEEP_NEVER = {
    "coupons": ("min_purchase_amount", "max_discount_amount", "usage_limit", "is_active"),
    "vendor_accounts": ("store_description", "business_phone", "business_address"),
}
#: The column of the log that names a record of each table.
RECORD_IDS = {"product_variants": "variant_id", "coupons": "coupon_id", "vendor_accounts": "vendor_id", "flash_sales": "flash_sale_id"}


def editable(table: str) -> list[str]:
    """Columns of a table that edits can change."""
    return [c for rules in (KEEP_WHEN_BLANK, KEEP_WHEN_NULL, KEEP_NEVER) for c in rules.get(table, ())]


def _any(tests: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def _cell(table: str, column: str) -> Column:
    return (F.col("table_name") == table) & (F.col("column_name") == column)


def judge_edits(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per edited column of the log, with the value as text of the column's type and why it doesn't count.

    ``reason`` is NULL for an edit that counts. 'not_an_object', 'no_record' (not
    exactly one id), 'unknown_record' and 'no_columns' concern a whole row of the log,
    which stays one row if it has no columns; 'unknown_column', 'wrong_type' and 'blank' one column.
    """
    named = F.filter(F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(c).alias("record_id")) for t, c in RECORD_IDS.items()]),
                     lambda x: x["record_id"].isNotNull())
    known = reduce(DataFrame.unionByName, [tables[t].select(F.lit(t).alias("table_name"), F.col("id").alias("record_id")) for t in RECORD_IDS])
    usable = F.coalesce(is_json(F.col("changes")) & F.ltrim(F.col("changes"), F.lit(" \t\r\n")).startswith("{"), F.lit(False))
    rows = (log.select(F.col("id").alias("change_id"), F.when(F.size(named) == 1, named[0]).alias("_named"),
                       F.when(usable, F.try_parse_json("changes").cast("map<string,variant>")).alias("_changes"))
               .select("change_id", "_named.*", "_changes")
               .join(known.distinct().withColumn("_known", F.lit(True)), ["table_name", "record_id"], "left"))
    # A row without columns keeps one row of its own.
    cells = rows.select("change_id", "table_name", "record_id", "_known", F.col("_changes").isNotNull().alias("_object"),
                        F.explode_outer("_changes").alias("column_name", "_value"))
    kind, text = F.schema_of_variant("_value"), F.col("_value").cast("string")
    typed = F.coalesce(*[F.when(_cell(t, c), text.try_cast(SCHEMAS[t][c].dataType).cast("string")) for t in RECORD_IDS for c in editable(t)])
    blank = F.coalesce((text == "") | (~kind.isin("STRING", "BOOLEAN") & (text.try_cast("double") == 0)), text.isNull())
    kept = ((_any([_cell(t, c) for t, columns in KEEP_WHEN_BLANK.items() for c in columns]) & blank)
            | (_any([_cell(t, c) for t, columns in KEEP_WHEN_NULL.items() for c in columns]) & text.isNull()))
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    reason = (F.when(~F.col("_object"), "not_an_object").when(F.col("table_name").isNull(), "no_record")
               .when(F.col("_known").isNull(), "unknown_record")
               .when(F.col("column_name").isNull(), "no_columns")
               .when(~F.coalesce(_any([_cell(t, c) for t in RECORD_IDS for c in editable(t)]), F.lit(False)), "unknown_column")
               .when(kept, "blank").when(text.isNotNull() & (nested | typed.isNull()), "wrong_type"))
    return cells.select("change_id", "table_name", "record_id", "column_name", typed.alias("new_value"), reason.alias("reason"))


def apply_record_changes(log: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply a log of partial edits to the four tables of RECORD_IDS in id order.

    Returns ``result`` (one row per record and column that took a value: the last
    one and the row it came from), the four tables as they are afterwards, and
    ``ignored`` (edits that don't count, with the reason).
    """
    judged = checkpointed(judge_edits(log, tables))
    result = checkpointed(judged.where("reason is null").groupBy("table_name", "record_id", "column_name").agg(
        F.max_by("new_value", "change_id").alias("new_value"), F.max("change_id").alias("change_id")))
    out = {"result": result, "ignored": judged.where("reason is not null")}
    for name in RECORD_IDS:
        columns = editable(name)
        taken = result.where(F.col("table_name") == name).groupBy(F.col("record_id").alias("id")).agg(*[
            F.max(F.when(F.col("column_name") == c, F.struct("new_value"))).alias(f"_{c}") for c in columns])
        new = {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.new_value").cast(SCHEMAS[name][c].dataType)).otherwise(F.col(c)) for c in columns}
        out[name] = tables[name].join(taken, "id", "left").withColumns(new).select(*tables[name].columns)
    return out
