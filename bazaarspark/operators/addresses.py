"""Saved addresses: a log of adds, default choices and deletes becomes each user's current address list.

What a row of the log does to an address depends only on the rows before it
that name the same address of the same user, so these small groups decide which
rows count. A user's default is the last one chosen, as long as it still stands.
Only for the other users are the changes since that choice replayed in order,
holding the addresses that exist at the moment and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.functions.ranking import position_within
from bazaarspark.functions.rules import blank
from bazaarspark.operators.customers import ADDRESS_REQUIRED, DEFAULT_COUNTRY
from bazaarspark.session import checkpointed

ACTIONS = ("add", "set_default", "delete")
ADDRESS_FIELDS = (*ADDRESS_REQUIRED, "country")


def judge_address_changes(changes: DataFrame) -> DataFrame:
    """Add ``reason`` to each row of the log: why it does nothing, NULL if it takes effect.

    'unknown_action', 'missing_field' (an add without a required field),
    'already_saved' (an add of an address that the user has) or 'not_saved'
    (any other action on an address that the user doesn't have).
    """
    missing = F.lit(False)
    for field in ADDRESS_REQUIRED:
        missing = missing | blank(F.col(field))
    add, delete = F.col("action") == "add", F.col("action") == "delete"
    # After any complete add the address exists and after any delete it doesn't, whatever was before.
    exists_after = F.when(add & ~missing, True).when(delete, False)
    before = Window.partitionBy("user_id", "address_id").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    exists = F.coalesce(F.last(exists_after, ignorenulls=True).over(before), F.lit(False))
    return changes.withColumn("reason", F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), "unknown_action")
                              .when(add & missing, "missing_field").when(add & exists, "already_saved").when(~add & ~exists, "not_saved"))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Defaults after the last change of each user; rows come by user and time."""
    user, default, saved, found = None, None, {}, []
    for batch in batches:
        for owner, address, added, chosen in zip(*(batch[c].to_pylist() for c in ("user_id", "address_id", "added", "chosen"))):
            if owner != user:
                found.append((user, default))
                user, default, saved = owner, chosen, {}
            if added:
                saved[address] = None
                default = address if default is None else default
            else:
                del saved[address]
                if default == address:
                    default = next(reversed(saved), None)
        yield _defaults(found)
        found = []
    yield _defaults([(user, default)])


def _defaults(found: list[tuple]) -> pa.RecordBatch:
    users, addresses = zip(*[(u, a) for u, a in found if a is not None]) if any(a is not None for _, a in found) else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(users, pa.int64()), pa.array(addresses, pa.int64())], ["user_id", "default_id"])


def saved_addresses(changes: DataFrame) -> dict[str, DataFrame]:
    """Replay address changes per user in id order.

    An address becomes the default if it is added as such, is the user's only
    one or is chosen; after the default is deleted, the most recently added one
    that is left takes its place. Returns ``result`` (the current addresses, per user
    the default first, then the most recently added), ``addresses`` (the same as
    a table without positions) and ``ignored`` (the rows of the log that did nothing, with the reason).
    """
    judged = checkpointed(judge_address_changes(changes))
    valid = judged.where("reason is null")
    # Each stay of an address begins with an add and ends with the next delete, if there is one.
    later = Window.partitionBy("user_id", "address_id").orderBy("id").rowsBetween(1, Window.unboundedFollowing)
    stays = checkpointed(valid.withColumn("deleted_at", F.first(F.when(F.col("action") == "delete", F.col("id")), ignorenulls=True).over(later))
                         .where("action = 'add'").withColumnRenamed("id", "added_at")
                         .select("user_id", "address_id", "added_at", "deleted_at", *ADDRESS_REQUIRED,
                                 F.when(blank(F.col("country")), DEFAULT_COUNTRY).otherwise(F.col("country")).alias("country")))
    current = stays.where("deleted_at is null").drop("deleted_at")
    choice = (valid.where("action = 'set_default' or (action = 'add' and is_default)").groupBy("user_id")
                   .agg(F.max("id").alias("chosen_at"), F.max_by("address_id", "id").alias("chosen")))
    standing = choice.join(current.select("user_id", F.col("address_id").alias("chosen"), "added_at"), ["user_id", "chosen"])
    settled = standing.where("added_at <= chosen_at").select("user_id", F.col("chosen").alias("default_id"))
    owners = current.select("user_id").distinct().join(settled, "user_id", "left_anti").join(choice, "user_id", "left")
    since = stays.join(owners, "user_id").where("deleted_at is null or chosen_at is null or deleted_at > chosen_at")
    events = since.select("user_id", "address_id", "chosen", F.explode(F.array(
        F.struct(F.col("added_at").alias("at"), F.lit(True).alias("added")),
        F.struct(F.col("deleted_at").alias("at"), F.lit(False).alias("added")))).alias("e")).select("*", "e.*").drop("e").where("at is not null")
    replayed = events.repartition("user_id").sortWithinPartitions("user_id", "at").mapInArrow(_replay, "user_id long, default_id long")
    defaults = settled.unionByName(replayed)
    addresses = (current.join(defaults, "user_id").withColumn("is_default", F.col("address_id") == F.col("default_id"))
                        .select("user_id", "address_id", *ADDRESS_FIELDS, "is_default", "added_at"))
    listed = position_within(addresses, ["user_id"], [F.col("is_default").desc(), F.col("added_at").desc()]).drop("added_at")
    return {"result": listed, "addresses": addresses.drop("added_at"), "ignored": judged.where("reason is not null")}
