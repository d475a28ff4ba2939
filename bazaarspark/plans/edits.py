"""Job that applies the log of partial edits to the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarspark.operators.edits import RECORD_IDS, apply_record_changes
from bazaarspark.plans.publishing import published
from bazaarspark.sources.tables import read_table


def apply_record_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Edited columns of variants, coupons, vendors and flash sales; writes the four tables and the ignored edits."""
    tables = {name: read_table(spark, source_dir, name) for name in RECORD_IDS}
    return published(spark, "record-changes", apply_record_changes(read_table(spark, source_dir, "record_changes"), tables))
