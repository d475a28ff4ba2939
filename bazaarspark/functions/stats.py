"""Aggregate helpers that must be exact at any row count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_2dp(col: Column) -> Column:
    """Mean of a 2-place decimal column, rounded half-up to 2 places, exactly.

    The sum is taken in cents and the quotient rounded with integer arithmetic,
    so no intermediate rounding can move a value across a half-cent boundary.
    NULL when no value is present.
    """
    cents = F.sum((col * 100).cast("long"))
    n = F.count(col)
    mag = F.floor((F.abs(cents) * 2 + n) / (n * 2))
    return F.when(n > 0, (F.signum(cents) * mag / 100).cast("decimal(5,2)"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, 0 over no rows."""
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long")
