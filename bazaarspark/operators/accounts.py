"""Accounts that probably belong to one person or household."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.functions.components import connected_components
from bazaarspark.functions.text import trim_all


def _plain(value: str) -> Column:
    """Text without case and outer white space; NULL if nothing is left."""
    return F.nullif(F.lower(trim_all(F.col(value))), F.lit(""))


def _phone(value: str) -> Column:
    """The last ten digits of a phone number; NULL if it has fewer."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def duplicate_accounts(users: DataFrame, carts: DataFrame, address_changes: DataFrame) -> DataFrame:
    """Groups of two or more users linked by any chain of shared emails, phones or homes.

    One row per user: ``group_id`` is the lowest user id of the group and
    ``accounts`` its size. Each contact links its users to the lowest of them,
    so a contact that very many users share gives one link for each.
    """
    contact = lambda kind, *parts: F.struct(F.lit(kind).alias("kind"), F.array(*parts).alias("parts"))
    found = [
        users.select(F.col("id").alias("user_id"), contact("email", _plain("email")).alias("contact")),
        *[table.select(F.col(user).alias("user_id"), F.explode(F.array(
            contact("phone", _phone("phone")), contact("home", _plain(street), _plain(code)))).alias("contact"))
          for table, user, street, code in ((carts, "buyer_id", "address", "pincode"),
                                            (address_changes, "user_id", "address_line1", "zip"))],
    ]
    held = (functools.reduce(DataFrame.unionByName, found).where(~F.exists("contact.parts", lambda part: part.isNull()))
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").distinct())
    lowest = held.groupBy("contact").agg(F.min("user_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(held.join(lowest, "contact").select(F.col("user_id").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "accounts")
