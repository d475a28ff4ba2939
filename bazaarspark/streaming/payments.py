"""Payment webhook deliveries as Structured Streaming jobs.

Deliveries arrive at least once, out of order and late; none is dropped for
lateness, so no watermark bounds the state. Every result is defined per
event at its earliest delivery, which makes it independent of how the
stream is split into micro-batches and of redelivery:

- ``decode_events``   parse payloads with a declared schema; flag bad ones
- ``parse_payment_events``  distinct acting events with intent and order (batch)
- ``run_event_log``   the same as a restartable stream into a keyed changelog
- ``run_intent_status``  current status per intent, kept in Spark's state store
- ``run_webhook``     status per intent plus one-time finalization of orders,
  stock depletion, vendor sales and balances, published per micro-batch

Streams write per-batch partitions named by the batch id and overwrite only
that partition, so a batch replayed after a failure rewrites the same files.
Snapshots are the stored tables plus the accumulated deltas.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarspark.functions.jsontext import is_json
from bazaarspark.functions.rules import wall_clock
from bazaarspark.operators import orders as order_ops
from bazaarspark.operators import vendors as vendor_ops
from bazaarspark.operators.admissions import with_balances
from bazaarspark.session import checkpointed
from bazaarspark.sources.sinks import current_version, path_is_missing, publish_together, read_together
from bazaarspark.sources.tables import SCHEMAS

SUCCEEDED = "payment_intent.succeeded"
FAILED = "payment_intent.payment_failed"
ACTING_TYPES = (SUCCEEDED, FAILED)
EVENT_SCHEMA = "id string, type string, created long, data struct<object struct<id string>>"


def _epoch():
    """1970-01-01 00:00 as a zone-less timestamp: event times are seconds after it, in UTC."""
    return wall_clock(dt.datetime(1970, 1, 1))


def decode_events(raw: DataFrame) -> DataFrame:
    """Add event_type, payment_intent_id, created_at and ``valid`` to raw deliveries (batch or stream).

    A delivery is valid when its payload is exactly one JSON value carrying
    a type and a data.object.id.
    """
    e = F.from_json(F.col("payload"), EVENT_SCHEMA)
    parsed = raw.withColumn("_e", F.when(F.coalesce(is_json(F.col("payload")), F.lit(False)), e))
    return (parsed.select(
        "event_id", "received_at", "payload",
        F.col("_e.type").alias("event_type"),
        F.col("_e.data.object.id").alias("payment_intent_id"),
        (_epoch() + F.make_dt_interval(secs=F.col("_e.created").cast("decimal(18,6)"))).alias("created_at"))
        .withColumn("valid", F.col("event_type").isNotNull() & F.col("payment_intent_id").isNotNull()))


def acting(decoded: DataFrame) -> DataFrame:
    """Valid deliveries of the two event types that change a payment."""
    return decoded.filter(F.col("valid") & F.col("event_type").isin(*ACTING_TYPES))


def quarantined(decoded: DataFrame) -> DataFrame:
    """Raw rows whose payload is empty, not JSON, or lacks the type or intent id."""
    return decoded.filter(~F.col("valid")).select("event_id", "received_at", "payload")


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event id, at its earliest delivery (deliveries carry the same payload)."""
    first = F.min_by(F.struct("event_type", "payment_intent_id", "created_at"), F.col("received_at"))
    return (events.groupBy("event_id")
                  .agg(F.min("received_at").alias("received_at"), first.alias("f"))
                  .select("event_id", "received_at", "f.event_type", "f.payment_intent_id", "f.created_at"))


def with_orders(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Resolve each event's intent to its order; unknown intents are flagged."""
    intents = payments.select("payment_intent_id", "order_id").filter(F.col("payment_intent_id").isNotNull())
    return (events.join(intents, "payment_intent_id", "left")
                  .select("event_id", "received_at", "event_type", "payment_intent_id", "created_at", "order_id",
                          F.col("order_id").isNull().alias("unknown_intent")))


def parse_payment_events(raw: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct acting events with intent, order and an unknown-intent flag (batch)."""
    return with_orders(first_deliveries(acting(decode_events(raw))), payments)


def event_stream(spark: SparkSession, source_dir: str, name: str = "payment_events",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries read as a file stream from ``<source_dir>/<name>*.parquet``.

    Each match may be one file or a folder of part files; files that arrive
    later in a folder or under such a name are read too.
    """
    reader = spark.readStream.schema(SCHEMAS["payment_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing a replayed attempt."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        f"{path}/batch_id={batch_id}")


def _empty_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema + ", batch_id long").parquet(path)
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return spark.createDataFrame([], schema + ", batch_id long")


def latest_by_key(changelog: DataFrame, key: str) -> DataFrame:
    """The last written row of each key in a changelog of per-batch updates."""
    cols = [c for c in changelog.columns if c not in (key, "batch_id")]
    return (changelog.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
                     .select(key, "r.*"))


EVENT_LOG_SCHEMA = ("event_id string, received_at timestamp_ntz, event_type string, payment_intent_id string, "
                    "created_at timestamp_ntz, order_id bigint, unknown_intent boolean")


def run_event_log(spark: SparkSession, stream: DataFrame, payments: DataFrame, out_dir: str,
                  checkpoint: str) -> None:
    """Run the event decoding as a restartable stream until the available input is consumed.

    The earliest delivery per event id is kept in the state store of a
    streaming aggregation (update mode); each batch's changed events are
    resolved against the payments table and appended to a changelog, and
    malformed deliveries go to a quarantine folder with the raw row.
    """
    decoded = decode_events(stream)
    first = F.min_by(F.struct("event_type", "payment_intent_id", "created_at"), F.col("received_at"))
    firsts = (decoded.filter(F.col("valid") & F.col("event_type").isin(*ACTING_TYPES))
                     .groupBy("event_id").agg(F.min("received_at").alias("received_at"), first.alias("f"))
                     .select("event_id", "received_at", "f.event_type", "f.payment_intent_id", "f.created_at"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(with_orders(batch, payments), f"{out_dir}/events", batch_id)

    def keep_bad(batch: DataFrame, batch_id: int) -> None:
        _write_batch(quarantined(batch), f"{out_dir}/quarantine", batch_id)

    q1 = (firsts.writeStream.outputMode("update").foreachBatch(publish)
                .option("checkpointLocation", f"{checkpoint}/events").trigger(availableNow=True).start())
    q2 = (decoded.writeStream.foreachBatch(keep_bad)
                 .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()


def read_event_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current distinct acting events from the changelog written by ``run_event_log``."""
    return latest_by_key(_empty_parts(spark, f"{out_dir}/events", EVENT_LOG_SCHEMA), "event_id").select(
        "event_id", "received_at", "event_type", "payment_intent_id", "created_at", "order_id", "unknown_intent")


INTENT_OUTPUT_SCHEMA = ("payment_intent_id string, status string, event_count long, "
                        "last_received_at timestamp_ntz, first_success_at timestamp_ntz")


def intent_status(events: DataFrame) -> DataFrame:
    """Per intent: status, distinct event count, last event time and first success time.

    Works on a batch or a stream of acting deliveries. Each intent's distinct
    deliveries (a handful per payment) are collected in one aggregate; each
    event then counts once, at its earliest delivery, and the last event by
    (received_at, event_id) decides the status. On a stream the aggregate is
    Spark's own checkpointed state, updated incrementally per micro-batch.
    """
    deliveries = events.select("payment_intent_id", "event_id", "received_at",
                               (F.col("event_type") == SUCCEEDED).alias("ok"))
    grouped = deliveries.groupBy("payment_intent_id").agg(
        F.collect_set(F.struct("event_id", "received_at", "ok")).alias("_d"))
    # Sorted by event id, then time: an event's earliest delivery is the first of its run.
    ordered = F.array_sort("_d")
    firsts = F.filter(ordered, lambda x, i: (i == 0) | (F.element_at(ordered, i)["event_id"] != x["event_id"]))
    staged = grouped.select("payment_intent_id", firsts.alias("_e"))
    last = F.array_max(F.transform("_e", lambda x: F.struct(x["received_at"].alias("t"), x["event_id"].alias("id"),
                                                             x["ok"].alias("ok"))))
    successes = F.transform(F.filter("_e", lambda x: x["ok"]), lambda x: x["received_at"])
    return staged.select(
        "payment_intent_id",
        F.when(last["ok"], F.lit("Paid")).otherwise(F.lit("Failed")).alias("status"),
        F.size("_e").cast("long").alias("event_count"),
        last["t"].alias("last_received_at"),
        F.array_min(successes).alias("first_success_at"))


def intent_updates(stream: DataFrame) -> DataFrame:
    """Streaming per-intent status updates from raw deliveries (update mode, no expiry)."""
    return intent_status(acting(decode_events(stream)))


def run_intent_status(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Run the per-intent status as a restartable stream, appending updates to a keyed changelog."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/intent_status", batch_id)

    q = (intent_updates(stream).writeStream.outputMode("update").foreachBatch(publish)
                               .option("checkpointLocation", f"{checkpoint}/intent_status")
                               .trigger(availableNow=True).start())
    q.awaitTermination()


def read_intent_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current status per intent from the changelog."""
    log = _empty_parts(spark, f"{out_dir}/intent_status", INTENT_OUTPUT_SCHEMA)
    return latest_by_key(log, "payment_intent_id")


def run_webhook(spark: SparkSession, stream: DataFrame, tables: dict[str, DataFrame], out_dir: str,
                checkpoint: str) -> None:
    """Apply the webhook stream to the shop tables, publishing per-batch changes.

    ``tables`` holds the stored payments, shop_orders, order_items, products
    and vendor_accounts. Each batch writes, into partitions named by its id,
    the updated intent statuses and the orders that were Pending and whose
    intent has a success, with the first success's delivery time as paid
    time. It then publishes all tables that follow as one new version, which
    ``webhook_tables`` reads. They derive from the set of finalized orders, so
    an order touched again by later deliveries is still applied once, and a
    batch that is repeated after a stop publishes the same tables again.
    """
    payments, orders = tables["payments"], tables["shop_orders"]
    pending = orders.filter(F.col("order_status") == "Pending").select(F.col("id").alias("order_id"))
    intents = payments.select("payment_intent_id", "order_id").filter(F.col("payment_intent_id").isNotNull())

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it instead of recomputing the state update.
        batch = batch.persist()
        _write_batch(batch, f"{out_dir}/intent_status", batch_id)
        finalized = (batch.filter(F.col("first_success_at").isNotNull())
                          .join(intents, "payment_intent_id").join(pending, "order_id", "left_semi")
                          .select("order_id", F.col("first_success_at").alias("paid_at")))
        _write_batch(finalized, f"{out_dir}/finalized", batch_id)
        batch.unpersist()
        publish_together(webhook_snapshots(spark, out_dir, tables), out_dir, PUBLISHED)

    q = (intent_updates(stream).writeStream.outputMode("update").foreachBatch(publish)
                               .option("checkpointLocation", f"{checkpoint}/webhook")
                               .trigger(availableNow=True).start())
    q.awaitTermination()
    if current_version(spark, out_dir, PUBLISHED) is None:
        # No delivery has ever arrived: the tables are as stored.
        publish_together(webhook_snapshots(spark, out_dir, tables), out_dir, PUBLISHED)


PUBLISHED = "tables"
PUBLISHED_TABLES = ("payments", "shop_orders", "products", "stock", "vendor_accounts", "vendor_sales", "intent_status")


def webhook_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables that ``run_webhook`` published last, all after the same batch."""
    return read_together(spark, out_dir, PUBLISHED, PUBLISHED_TABLES)


FINALIZED_SCHEMA = "order_id bigint, paid_at timestamp_ntz"


def webhook_snapshots(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Current payments, orders, products, vendors and vendor sales: stored tables plus stream changes.

    Also ``stock`` (per product: units ordered by finalized orders, stock
    before and after, oversold units).
    """
    status = read_intent_status(spark, out_dir)
    # Finalized orders and their sales feed several tables.
    finalized = checkpointed(latest_by_key(_empty_parts(spark, f"{out_dir}/finalized", FINALIZED_SCHEMA), "order_id"))
    moved = (tables["shop_orders"].join(finalized.select(F.col("order_id").alias("id")), "id", "left_semi")
                                  .withColumn("order_status", F.lit("Processing")))
    sales = checkpointed(vendor_ops.vendor_sales(tables["order_items"], moved, tables["products"], tables["vendor_accounts"]))
    payments = (tables["payments"].join(status.select("payment_intent_id", F.col("status").alias("_s")),
                                        "payment_intent_id", "left")
                                  .withColumn("payment_status", F.coalesce("_s", "payment_status")).drop("_s"))
    orders = (tables["shop_orders"].join(finalized.withColumnRenamed("order_id", "id")
                                         .withColumnRenamed("paid_at", "_paid"), "id", "left")
              .withColumn("order_status", F.when(F.col("_paid").isNotNull(), F.lit("Processing"))
                          .otherwise(F.col("order_status")))
              .withColumn("paid_at", F.coalesce("_paid", "paid_at")).drop("_paid"))
    stock = order_ops.deplete_stock(tables["products"], tables["order_items"], finalized.select("order_id"))
    vendors = with_balances(tables["vendor_accounts"], vendor_ops.vendor_balances(tables["vendor_accounts"], sales))
    return {"payments": payments, "shop_orders": orders, "products": stock["products"], "stock": stock["result"],
            "vendor_accounts": vendors, "vendor_sales": sales, "intent_status": status}


def webhook_result(spark: SparkSession, out_dir: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per payment with an acting event: its status and its order's state after the stream."""
    status = read_intent_status(spark, out_dir)
    orders = tables["shop_orders"].select(F.col("id").alias("order_id"), F.col("order_status").alias("stored_status"),
                                          F.col("paid_at").alias("stored_paid_at"))
    rows = (tables["payments"].select("payment_intent_id", "order_id").join(status, "payment_intent_id")
                              .join(orders, "order_id", "left"))
    finalize = F.coalesce((F.col("stored_status") == "Pending") & F.col("first_success_at").isNotNull(),
                          F.lit(False))
    return rows.select(
        "payment_intent_id", "order_id", F.col("status").alias("payment_status"),
        F.when(finalize, F.lit("Processing")).otherwise(F.col("stored_status")).alias("order_status"),
        F.when(finalize, F.col("first_success_at")).otherwise(F.col("stored_paid_at")).alias("paid_at"),
        finalize.alias("order_finalized"))


DEAD_LETTER_SCHEMA = "event_id string, received_at timestamp_ntz, payload string, reason string"


def unusable(decoded: DataFrame, payments: DataFrame) -> DataFrame:
    """Deliveries that can't be applied, each with the first reason that holds."""
    json = F.coalesce(is_json(F.col("payload")), F.lit(False))
    broken = decoded.filter(~F.col("valid")).withColumn("reason", F.when(json, "missing_field").otherwise("invalid_json"))
    unknown = (acting(decoded).join(payments.select("payment_intent_id"), "payment_intent_id", "left_anti")
                              .withColumn("reason", F.lit("unknown_intent")))
    return broken.unionByName(unknown).select("event_id", "received_at", "payload", "reason")


def run_dead_letters(spark: SparkSession, stream: DataFrame, payments: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write deliveries that can't be applied to a quarantine folder while the stream is read; restartable."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        _write_batch(unusable(decode_events(batch), payments), f"{out_dir}/quarantine", batch_id)

    (stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{checkpoint}/quarantine")
           .trigger(availableNow=True).start().awaitTermination())


def read_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per quarantined event: reason, payload, first and last delivery and their number."""
    rows = _empty_parts(spark, f"{out_dir}/quarantine", DEAD_LETTER_SCHEMA)
    return rows.groupBy("event_id").agg(
        F.min_by("reason", "received_at").alias("reason"), F.min_by("payload", "received_at").alias("payload"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.count_distinct("received_at").alias("deliveries"))


def changed_tables(snapshots: dict[str, DataFrame]) -> DataFrame:
    """Payments, orders, products and vendors of ``webhook_snapshots`` in one frame: the columns that a payment can change."""
    parts = {
        "payments": snapshots["payments"].select("id", "payment_status"),
        "shop_orders": snapshots["shop_orders"].select("id", "order_status", "paid_at"),
        "products": snapshots["products"].select("id", F.col("stock").cast("long").alias("stock")),
        "vendor_accounts": snapshots["vendor_accounts"].select("id", F.col("pending_balance").cast("decimal(22,2)").alias("pending_balance")),
    }
    names = ("table_name", "id", "payment_status", "order_status", "paid_at", "stock", "pending_balance")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                            [part.withColumn("table_name", F.lit(name)) for name, part in parts.items()]).select(*names)
