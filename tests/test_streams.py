"""Payment streams give the batch answer under any micro-batch split, redelivery and restart."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bazaarspark.sources.sinks import publish_together, read_together
from bazaarspark.sources.tables import read_table, table_path
from bazaarspark.streaming import payments as stream


def _write_deliveries(folder, rows, files, seed):
    rnd = random.Random(seed)
    rows = rows[:]
    rnd.shuffle(rows)
    os.makedirs(folder, exist_ok=True)
    size = max(1, len(rows) // files)
    names = []
    for i in range(0, len(rows), size):
        name = f"payment_events_{i // size:04d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[i:i + size]), os.path.join(folder, name))
        names.append(name)
    return names


def _deliveries(sf001):
    rows = pq.read_table(table_path(sf001, "payment_events")).to_pylist()
    # Redeliver a tenth of the events an hour later, as a webhook provider would.
    import datetime as dt
    again = [dict(r, received_at=r["received_at"] + dt.timedelta(hours=1)) for r in rows[::10]]
    return rows + again


def _batch_status(spark, rows):
    df = spark.createDataFrame(rows, "event_id string, received_at timestamp_ntz, payload string")
    return {tuple(r) for r in stream.intent_status(stream.acting(stream.decode_events(df))).collect()}


def test_intent_status_stream_equals_batch_under_any_split(spark, sf001, tmp_path):
    rows = _deliveries(sf001)
    expected = _batch_status(spark, rows)
    for files, seed in ((1, 1), (7, 2)):
        src = str(tmp_path / f"src{files}")
        _write_deliveries(src, rows, files, seed)
        out, ckpt = str(tmp_path / f"out{files}"), str(tmp_path / f"ckpt{files}")
        stream.run_intent_status(spark, stream.event_stream(spark, src, max_files_per_trigger=1), out, ckpt)
        got = {tuple(r) for r in stream.read_intent_status(spark, out).select(
            "payment_intent_id", "status", "event_count", "last_received_at", "first_success_at").collect()}
        assert got == expected


def test_restart_applies_no_event_twice(spark, sf001, tmp_path):
    rows = _deliveries(sf001)
    expected = _batch_status(spark, rows)
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = len(rows) // 2
    _write_deliveries(src, rows[:half], 3, 5)
    stream.run_intent_status(spark, stream.event_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    # Restart on the same checkpoint after more files arrive.
    rest = [dict(r) for r in rows[half:]]
    for i in range(0, len(rest), len(rest) // 2 + 1):
        pq.write_table(pa.Table.from_pylist(rest[i:i + len(rest) // 2 + 1]),
                       os.path.join(src, f"payment_events_late_{i}.parquet"))
    stream.run_intent_status(spark, stream.event_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    got = {tuple(r) for r in stream.read_intent_status(spark, out).select(
        "payment_intent_id", "status", "event_count", "last_received_at", "first_success_at").collect()}
    assert got == expected


def test_webhook_finalizes_each_order_once(spark, sf001, tmp_path):
    rows = _deliveries(sf001)
    src = str(tmp_path / "src")
    _write_deliveries(src, rows, 5, 9)
    tables = {t: read_table(spark, sf001, t) for t in
              ("payments", "shop_orders", "order_items", "products", "vendor_accounts")}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream.run_webhook(spark, stream.event_stream(spark, src, max_files_per_trigger=1), tables, out, ckpt)
    snap = stream.webhook_snapshots(spark, out, tables)
    result = stream.webhook_result(spark, out, tables)
    finalized = {r.order_id for r in result.filter("order_finalized").collect()}
    processing_now = {r.id for r in snap["shop_orders"].filter(F.col("order_status") == "Processing")
                      .join(tables["shop_orders"].filter(F.col("order_status") == "Pending").select("id"), "id")
                      .collect()}
    assert finalized == processing_now
    # Stock taken equals the finalized orders' quantities, counted once.
    taken = {r.product_id: r.ordered for r in snap["stock"].collect()}
    lines = tables["order_items"].filter(F.col("order_id").isin(list(finalized)) if finalized else F.lit(False))
    want = {r.product_id: r.q for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("q"))
            .join(tables["products"].select(F.col("id").alias("product_id")), "product_id").collect()}
    assert taken == {k: v for k, v in want.items() if v > 0}
    sales = snap["vendor_sales"]
    assert sales.count() == sales.select("order_item_id").distinct().count()
    # What the last batch published is the same, all of one version.
    published = stream.webhook_tables(spark, out)
    for name in stream.PUBLISHED_TABLES:
        assert published[name].exceptAll(snap[name].select(published[name].columns)).count() == 0
        assert published[name].count() == snap[name].count()


def test_tables_published_together_switch_together(spark, tmp_path):
    old = {"a": spark.range(3), "b": spark.range(3)}
    publish_together(old, str(tmp_path), "set")
    broken = {"a": spark.range(5), "b": spark.range(5).selectExpr("if(id = 4, raise_error('stopped'), id) as id")}
    with pytest.raises(Exception, match="stopped"):
        publish_together(broken, str(tmp_path), "set")
    assert [t.count() for t in read_together(spark, str(tmp_path), "set", ["a", "b"]).values()] == [3, 3]
    publish_together({"a": spark.range(5), "b": spark.range(5)}, str(tmp_path), "set")
    assert [t.count() for t in read_together(spark, str(tmp_path), "set", ["a", "b"]).values()] == [5, 5]
