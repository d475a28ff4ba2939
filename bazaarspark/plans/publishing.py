"""Jobs that write tables: monthly order snapshots and the full ingest of shop extracts."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarspark.operators.dashboard import month_of
from bazaarspark.operators.ingest import tag_quality, union_all
from bazaarspark.operators.maintenance import conform_products
from bazaarspark.plans.dashboard import AS_OF
from bazaarspark.session import delete_at_exit, shared_work_dir
from bazaarspark.sources.constraints import KEYED_TABLES
from bazaarspark.sources.sinks import publish, publish_changes, read_current
from bazaarspark.sources.tables import SCHEMAS, read_table, table_path

ORDER_SNAPSHOT_SCHEMA = T.StructType(SCHEMAS["shop_orders"].fields + [T.StructField("month", T.DateType())])


def published(spark: SparkSession, purpose: str, outputs: dict[str, DataFrame], result: str = "result",
              appended: dict[str, list[str]] | None = None) -> DataFrame:
    """Publish a job's new tables in a folder of its own and return its ``result``.

    The folder lies under the shared checkpoint directory and goes when the
    application ends; ``sinks.publish_changes`` writes to a folder that stays.
    """
    target = shared_work_dir(spark, purpose)
    out = publish_changes(outputs, target, result, appended)
    delete_at_exit(spark, target)
    return out


def write_monthly_order_snapshot(spark: SparkSession, source_dir: str, target: str) -> str:
    """Publish the orders table as a new snapshot partitioned by creation month."""
    orders = read_table(spark, source_dir, "shop_orders").withColumn("month", month_of(F.col("created_at")))
    return publish(orders, target, "shop_orders", partition_by=["month"])


def monthly_order_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the snapshot into a fresh folder and report rows and totals per month, read back from it."""
    target = shared_work_dir(spark, "order-snapshot")
    write_monthly_order_snapshot(spark, source_dir, target)
    written = read_current(spark, target, "shop_orders", ORDER_SNAPSHOT_SCHEMA)
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"),
                                        F.coalesce(F.sum("total_price"), F.lit(0)).cast("decimal(20,2)")
                                        .alias("total_price_sum"))


MONTHLY_ORDER_SNAPSHOT_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(total_price), 0) AS DECIMAL(20,2)) AS total_price_sum
FROM shop_orders GROUP BY 1
"""


def ingest_shop_tables(spark: SparkSession, source_dir: str, target: str,
                       as_of: dt.datetime = AS_OF, max_parallel_tables: int = 4) -> DataFrame:
    """Read every extract with its schema, conform, validate and publish it with its bad rows set apart.

    Each table is published once as a new version partitioned by ``quality``
    ('clean' or 'quarantine', the latter with the names of its broken
    rules), so readers of clean rows prune the quarantine away. Returns per
    table: rows read, counted from the source, and rows published clean and
    quarantined, counted from what was written.
    """
    def one(name: str) -> DataFrame:
        path = table_path(source_dir, name)
        # Older product extracts lack columns that the declared schema would fill with NULL.
        raw = conform_products(spark.read.parquet(path)) if name == "products" else read_table(spark, source_dir, name)
        source_rows = spark.read.parquet(path).count()
        publish(tag_quality(name, raw, as_of), target, name, partition_by=["quality"])
        written = read_current(spark, target, name)
        counts = written.groupBy().agg(
            F.lit(source_rows).cast("long").alias("rows_read"),
            F.count_if(F.col("quality") == "clean").alias("rows_clean"),
            F.count_if(F.col("quality") == "quarantine").alias("rows_quarantined"))
        return counts.select(F.lit(name).alias("table_name"), "rows_read", "rows_clean", "rows_quarantined")

    # The tables are independent: their writes run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max_parallel_tables) as pool:
        report = list(pool.map(one, KEYED_TABLES))
    return union_all(report)


def ingest_shop_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_shop_tables(spark, source_dir, shared_work_dir(spark, "ingest"))
