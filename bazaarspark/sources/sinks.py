"""Publishing tables as immutable snapshot versions.

A table lives under ``<target>/<name>/``. Each publication writes a new
version folder and then appends one row to the table's pointer log; readers
take the most recent pointer. A rerun therefore replaces the snapshot
without appending to it, no path being read is ever overwritten, and a
publication that fails before its pointer row is simply invisible. Tables
that must match are published together, under one pointer.

Tables that only grow are appended to instead: each batch of new rows gets a
folder of its own and one row in the batch log, and rows whose key is stored
already are left out, so that a job can run again on the same input.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER_SCHEMA = "version string, published_at timestamp_ntz"


def publish(df: DataFrame, target: str, name: str, partition_by: list[str] | None = None,
            max_records_per_file: int = 5_000_000) -> str:
    """Write ``df`` as a new version of ``name`` under ``target`` and make it current.

    The rows of a partitioned table are first brought together by the
    partition columns, so that each partition gets few files; a partition
    holding a large share of the rows is split over several tasks. File sizes
    are bounded by ``max_records_per_file``. Returns the version folder.
    """
    version = _new_version()
    path = f"{target.rstrip('/')}/{name}/{version}"
    writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if partition_by else df
    writer = writer_df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _log_version(df.sparkSession, f"{target.rstrip('/')}/{name}/_pointers", version)
    return path


def publish_together(tables: dict[str, DataFrame], target: str, name: str, max_parallel_tables: int = 4) -> str:
    """Write several tables as one new version of the set ``name`` and make them current at once.

    A single pointer row switches all of them, so that readers see matching
    tables even if a job stops between two writes. Returns the version folder.
    """
    version = _new_version()
    path = f"{target.rstrip('/')}/{name}/{version}"
    with ThreadPoolExecutor(max_workers=max_parallel_tables) as pool:
        list(pool.map(lambda table: tables[table].write.mode("errorifexists").parquet(f"{path}/{table}"), tables))
    _log_version(next(iter(tables.values())).sparkSession, f"{target.rstrip('/')}/{name}/_pointers", version)
    return path


def read_together(spark: SparkSession, target: str, name: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """The named tables of the current version of a set, all from the same version."""
    path = current_version(spark, target, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {target}")
    return {table: spark.read.parquet(f"{path}/{table}") for table in tables}


def _new_version() -> str:
    return f"v{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _log_version(spark: SparkSession, log: str, version: str) -> None:
    """Append one row to a pointer or batch log, which makes the version visible."""
    row = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], POINTER_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(log)


def path_is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def append_new(df: DataFrame, target: str, name: str, keys: list[str]) -> str:
    """Append the rows of ``df`` whose ``keys`` the table ``name`` doesn't hold yet, one for each key.

    Rows with a NULL in a key are the same row again if all keys are equal. The
    new rows are invisible until the batch log names their folder. One job at a
    time may append to a table.
    """
    spark, batch = df.sparkSession, f"b{uuid.uuid4().hex}"
    fresh, stored = df.dropDuplicates(keys), read_appended(spark, target, name, df.schema)
    if stored is not None:
        held = stored.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        fresh = fresh.join(held, functools.reduce(lambda a, b: a & b, same), "left_anti")
    path = f"{target.rstrip('/')}/{name}/{batch}"
    fresh.write.mode("errorifexists").parquet(path)
    _log_version(spark, f"{target.rstrip('/')}/{name}/_batches", batch)
    return path


def read_appended(spark: SparkSession, target: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All rows appended to a table so far; None if there was no batch."""
    folder = f"{target.rstrip('/')}/{name}"
    try:
        batches = [row.version for row in spark.read.schema(POINTER_SCHEMA).parquet(f"{folder}/_batches").collect()]
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{folder}/{batch}" for batch in batches])


def publish_changes(outputs: dict[str, DataFrame], target: str, result: str = "result",
                    appended: dict[str, list[str]] | None = None, max_parallel_tables: int = 4) -> DataFrame:
    """Write every table of ``outputs`` but ``result`` to ``target``, and return ``result``.

    Tables named in ``appended`` get their new rows, told by the keys given
    there; all others are replaced as a whole. Either way a rerun on the same input
    adds no row twice. The tables are written at the same time; what several of
    them need should be checkpointed.
    """
    appended = appended or {}

    def write(name: str) -> None:
        if name in appended:
            append_new(outputs[name], target, name, appended[name])
        else:
            publish(outputs[name], target, name)

    with ThreadPoolExecutor(max_workers=max_parallel_tables) as pool:
        list(pool.map(write, [name for name in outputs if name != result]))
    return outputs[result]


def current_version(spark: SparkSession, target: str, name: str) -> str | None:
    """Folder of the current version of ``name``, or None if none was published."""
    pointers = f"{target.rstrip('/')}/{name}/_pointers"
    try:
        row = (spark.read.schema(POINTER_SCHEMA).parquet(pointers)
                    .orderBy(F.col("published_at").desc(), F.col("version").desc()).first())
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return None
    return None if row is None else f"{target.rstrip('/')}/{name}/{row.version}"


def read_current(spark: SparkSession, target: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The current version of a published table."""
    path = current_version(spark, target, name)
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {target}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
