"""Ordered admission of variants, matching, published tables and streams over folders, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bazaarspark.functions.jsontext import is_json, strip_code_fence
from bazaarspark.operators.variants import admit_variants, match_variants
from bazaarspark.sources.sinks import publish, publish_changes, read_current
from bazaarspark.sources.tables import read_table
from bazaarspark.streaming.payments import event_stream, read_intent_status, run_intent_status

VARIANT = "id long, product_id long, size string, color string, sku string"
FEED = "feed_id long, product_id long, size string, color string, sku string, price int, stock int"


def test_a_refused_variant_blocks_nobody(spark):
    stored = spark.createDataFrame([(1, 1, "S", "red", "taken"), (2, 2, None, "blue", None)], VARIANT)
    feed = spark.createDataFrame([
        (9, 3, "L", "red", "new", 1, 1), (10, 1, "L", "red", "new", 1, 1), (11, 1, "L", "red", None, 1, 1),
        (12, 1, None, "red", None, 1, 1), (13, 1, "", "", None, 1, 1), (14, 2, "M", "blue", "taken", 1, 1),
        (15, 2, "M", None, None, 1, 1), (16, 2, "M", "green", None, None, 1), (17, 9, "M", None, None, 1, 1),
        (18, 2, "M", "grey", None, 1, 1)], FEED)
    products = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    found = {r.feed_id: r.reject_reason for r in admit_variants(feed, stored, products).collect()}
    assert found == {9: None, 10: "sku_taken", 11: None, 12: "duplicate_variant", 13: None, 14: "sku_taken", 15: None,
                     16: "missing_field", 17: "product_not_found", 18: None}


def test_requests_find_the_lowest_matching_variant(spark):
    stored = spark.createDataFrame([(3, 1, "S", "red", None), (4, 1, "S", "blue", None), (2, 1, None, "blue", None)], VARIANT)
    asked = [(1, 1, "S", None), (2, 1, None, "blue"), (3, 1, "S", "blue"), (4, 1, None, None), (5, 1, "M", "blue")]
    rows = match_variants(spark.createDataFrame(asked, "request_id long, product_id long, size string, color string"), stored).collect()
    assert {r.request_id: (r.variant_id, r.reject_reason) for r in rows} == {
        1: (3, None), 2: (2, None), 3: (4, None), 4: (None, "no_attributes"), 5: (None, "not_found")}


def test_replies_may_have_any_space_around_and_repeated_keys(spark, sf001):
    read_table(spark, sf001, "coupons")
    texts = ['\n\t{"a": 1}', '```json\n{"a": 1, "a": 2}\n\n```\n', '{"a": 1', '{"a": 1} more']
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("b", strip_code_fence(F.col("t")))
    assert [r.ok for r in df.select(is_json(F.col("b")).alias("ok")).collect()] == [True, True, False, False]


def test_a_rerun_replaces_published_tables(spark, tmp_path):
    table = spark.range(10).withColumn("part", F.col("id") % 2)
    for _ in range(2):
        assert publish_changes({"t": table, "result": table.limit(1)}, str(tmp_path)).count() == 1
    assert read_current(spark, str(tmp_path), "t").count() == 10
    publish(table, str(tmp_path), "t", partition_by=["part"])
    assert read_current(spark, str(tmp_path), "t").where("part = 1").count() == 5
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path), "other")


def test_events_are_the_same_from_a_file_or_a_folder_and_after_a_restart(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "payment_events")
    events.repartition(3).write.parquet(f"{tmp_path}/in/payment_events.parquet")
    results = []
    for source, out in ((sf001, "one"), (f"{tmp_path}/in", "two")):
        run_intent_status(spark, event_stream(spark, source), f"{tmp_path}/{out}", f"{tmp_path}/{out}-state")
        results.append(sorted(map(tuple, read_intent_status(spark, f"{tmp_path}/{out}").drop("batch_id").collect())))
    assert results[0] and results[0] == results[1]
    events.limit(20).write.mode("append").parquet(f"{tmp_path}/in/payment_events.parquet")
    run_intent_status(spark, event_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/two", f"{tmp_path}/two-state")
    again = read_intent_status(spark, f"{tmp_path}/two").drop("batch_id").collect()
    assert sorted(map(tuple, again)) == results[0]


def test_read_errors_are_not_taken_for_missing_tables(spark, tmp_path):
    (tmp_path / "intent_status").mkdir()
    (tmp_path / "intent_status" / "part.parquet").write_text("made-up damage")
    with pytest.raises(Exception) as error:
        read_intent_status(spark, str(tmp_path)).collect()
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)
