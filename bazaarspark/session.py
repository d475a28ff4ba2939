"""Spark session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, zone-less timestamps read as TIMESTAMP_NTZ and no web UI.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "bazaarspark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled", "spark.sql.variant.allowDuplicateKeys",
                "spark.sql.parquet.inferTimestampNTZ.enabled"):
        spark.conf.set(key, SESSION_CONF[key])


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory.

    A private temporary folder is set only for a local session that names
    none; on a cluster a machine-local folder would be lost with its
    machine, so a missing setting is an error there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="bazaarspark-ckpt-"))
        base = spark.sparkContext.getCheckpointDir()
    return base


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint directory and read it back.

    Used where an expensive intermediate feeds several jobs: its lineage is
    cut, it is computed once, and the files survive the loss of any executor.
    The folder is deleted when the application ends.
    """
    path = shared_work_dir(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_checkpointed(df: DataFrame) -> Iterator[DataFrame]:
    """``checkpointed`` for the length of a block; what is read from it must be written before the block ends.

    Then its files go, and so do those of shuffles that no plan needs any more.
    Spark deletes these after a garbage collection of its driver, which may be
    far off while a large job fills the disks.
    """
    spark = df.sparkSession
    path = shared_work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    delete_at_exit(spark, path)
    spark._jvm.System.gc()
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        spark._jvm.System.gc()


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the application delete ``path``, a folder it wrote itself, when it ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def reused(df: DataFrame) -> DataFrame:
    """Keep ``df`` (memory, spilling to disk) because several branches of one job read it.

    Every branch then reads the same partitions: a lost block is recomputed
    from the same lineage, including the same shuffle dependencies, so the
    branches never see two different computations of ``df``. Blocks are
    evicted least-recently-used under memory pressure.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the cluster's shared checkpoint directory.

    Jobs that stage data or keep streaming state write there, because
    executors may be lost and a machine-local folder would go with them. The
    directory named by ``spark.checkpoint.dir`` is used; only when the
    session names none (local runs and tests) is a private temporary folder
    registered. The path is not created here: Spark's writers create it on
    whatever file system the directory lives on.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
