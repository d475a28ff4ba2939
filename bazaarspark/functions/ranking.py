"""Positions, pages and top-k without funnelling data into one task.

A plain ``row_number()`` over an unpartitioned window moves every row into a
single partition. ``global_position`` instead range-partitions by the sort key,
numbers rows inside each sorted partition, keeps that numbering so that
every reader sees the same shuffle, and adds the row counts of the
partitions before it. Only the per-partition counts (one row per partition, a proven bound)
are combined in one place and broadcast back.

``position_within`` does the same for ranks inside a group, so that one key
holding a large share of all rows is still split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarspark.session import reused

_PID, _MID, _N, _OFF, _TOT, _GPOS, _FIRST = (
    "_rk_pid", "_rk_mid", "_rk_n", "_rk_off", "_rk_total", "_rk_gpos", "_rk_first")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    total: str | None = None) -> DataFrame:
    """Add a 1-based ``name`` column ranking every row by ``order``.

    ``order`` must end in a unique key so that the rank is deterministic.
    With ``total`` set, the row count of the whole DataFrame is added too.
    """
    order = list(order)
    # Both branches below must read one range shuffle: a second one would sample other
    # bounds (and could be coalesced differently), so the numbered rows are kept.
    tagged = reused(df.repartitionByRange(_partitions(df), *order)
                            .sortWithinPartitions(*order)
                            .withColumn(_PID, F.spark_partition_id())
                            .withColumn(_MID, F.monotonically_increasing_id()))
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    # One row per partition: a tiny, bounded table, so a global window is fine.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum(_N).over(before), F.lit(0)).alias(_OFF),
        F.sum(_N).over(Window.orderBy(F.lit(1)).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias(_TOT))
    in_partition = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = (tagged.join(F.broadcast(offsets), _PID)
                 .withColumn(name, (F.col(_OFF) + in_partition + 1).cast("long")))
    if total:
        out = out.withColumn(total, F.col(_TOT).cast("long"))
    return out.drop(_PID, _MID, _OFF, _TOT)


def position_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    name: str = "position") -> DataFrame:
    """Add a 1-based rank of each row inside its ``keys`` group by ``order``.

    Skew-safe: ranks come from one range-partitioned global numbering on
    ``keys + order``; a group's first global number is found with a partial
    aggregate and subtracted. NULL keys form a group of their own.
    """
    keys = list(keys)
    numbered = global_position(df, [F.col(k).asc_nulls_last() for k in keys] + list(order), _GPOS)
    first = numbered.groupBy(*keys).agg(F.min(_GPOS).alias(_FIRST))
    cond = [numbered[k].eqNullSafe(first[k]) for k in keys]
    joined = numbered.join(first, cond).select(
        numbered["*"], first[_FIRST])
    return (joined.withColumn(name, (F.col(_GPOS) - F.col(_FIRST) + 1).cast("int"))
                  .drop(_GPOS, _FIRST))


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  name: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group, numbered 1..k.

    ``row_number`` filtered by a constant becomes a partial window-group
    limit before the shuffle, so a hot key sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
              .filter(F.col(name) <= k)
              .withColumn(name, F.col(name).cast("int")))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k (a bounded top-k report)."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_in_small_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "position") -> DataFrame:
    """Rank inside groups that are small by construction (already aggregated)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def page_of(position: Column, per_page: int) -> Column:
    """1-based page number of a 1-based position."""
    return F.ceil(position / F.lit(per_page)).cast("long")
