"""Steps that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
BATCH_ROWS = 2000


def bound_batches(spark: SparkSession) -> None:
    """Limit what Python workers get at once, so that long texts fit in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def map_batches(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow(fn, schema)`` over batches of bounded size."""
    bound_batches(df.sparkSession)
    return df.mapInArrow(fn, schema)


def whole_text(name: str = "text") -> Column:
    """The text of a document; a missing text is empty."""
    return F.coalesce(F.col(name), F.lit(""))


def fold(key: str, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``. A missing id gives -1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def input_partitions(df: DataFrame) -> int:
    """Partitions for a shuffle of whole texts: as many as the input has splits, so they grow with it."""
    return max(df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def text_key(name: str = "text") -> Column:
    """64-bit hash of a whole text; with the document's id it tells rows apart in joins."""
    return F.xxhash64(whole_text(name))


def join_rows(big: DataFrame, small: DataFrame, on: Column, how: str = "inner", most: int = 500_000) -> DataFrame:
    """Join whole texts with a narrow table that is usually small.

    ``small`` must be cheap to count. Up to ``most`` rows it is broadcast, so
    that the texts need no shuffle; beyond that both sides are shuffled.
    """
    return big.join(F.broadcast(small) if small.count() <= most else small, on, how)
