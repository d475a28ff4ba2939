"""Payouts and vendor balances replayed from one log of requests and decisions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarspark.session import checkpointed
from bazaarspark.sources.tables import SCHEMAS

_REPLAYED = ("kind string, vendor_id bigint, payout_id bigint, step bigint, action string, amount bigint, "
             "status string, balance_after bigint, pending bigint, paid bigint, reason string")
_FIELDS = [field.split()[0] for field in _REPLAYED.split(", ")]
_ARROW = pa.schema([(name, pa.string() if name in ("kind", "action", "status", "reason") else pa.int64()) for name in _FIELDS])


class _Vendor:
    """Balances (in cents) and open payouts of the vendor whose rows are being read."""

    def __init__(self, row: dict):
        self.id, self.known, self.active = row["vendor_id"], row["known"], row["active"]
        self.pending, self.paid, self.open = row["pending"], row["paid"], {}

    def apply(self, row: dict) -> dict | None:
        """What a log row leads to: a closed payout, an ignored row, or nothing yet."""
        payout, amount = row["payout_id"], row["amount"]
        if row["action"] == "request":
            reason = ("vendor_not_found" if not self.known else "vendor_not_active" if not self.active
                      else "invalid_amount" if amount is None or amount <= 0
                      else "insufficient_balance" if amount > self.pending else "already_open" if payout in self.open else None)
            if reason is None:
                self.pending -= amount
                self.open[payout] = {"kind": "payout", "vendor_id": self.id, "payout_id": payout, "amount": amount,
                                     "status": "pending", "balance_after": self.pending}
                return None
        elif row["action"] not in ("completed", "failed"):
            reason = "unknown_action"
        elif payout not in self.open:
            reason = "no_open_payout"
        else:
            closed = self.open.pop(payout) | {"status": row["action"]}
            if row["action"] == "completed":
                self.paid += closed["amount"]
            else:
                self.pending += closed["amount"]
            return closed
        return {"kind": "ignored", "reason": reason} | {c: row[c] for c in ("vendor_id", "payout_id", "step", "action", "amount")}

    def end(self) -> list[dict]:
        return [*self.open.values(), {"kind": "balance", "vendor_id": self.id, "pending": self.pending, "paid": self.paid}]


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by vendor and step; only the current vendor's open payouts are held."""
    vendor, last = None, []
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if vendor is None or row["vendor_id"] != vendor.id:
                out += vendor.end() if vendor else []
                vendor = _Vendor(row)
            if (found := vendor.apply(row)) is not None:
                out.append(found)
        yield pa.RecordBatch.from_pylist(out, _ARROW)
    if vendor:
        yield pa.RecordBatch.from_pylist(vendor.end(), _ARROW)


def payout_ledger(log: DataFrame, vendors: DataFrame) -> dict[str, DataFrame]:
    """Replay a log (vendor_id, step, action, payout_id, amount) of payout requests and decisions.

    A 'request' opens a payout and takes its amount off the pending balance if
    the vendor is active and the balance suffices at that step. 'completed'
    moves an open payout to the paid balance, 'failed' gives it back. Steps
    apply per vendor in ascending order, decisions before requests.

    Returns ``result``, the opened payouts with the pending balance right after
    each request; ``vendor_accounts`` with the new balances; and ``ignored``, the
    log rows without effect and why. Each request depends on all before it, so
    a vendor's rows are read in order by one task, as a stream from a sorted
    shuffle: memory holds that vendor's open payouts, not its log.
    """
    cents = lambda money: (F.col(money) * 100).cast("bigint")
    opening = vendors.select(F.col("id").alias("vendor_id"), F.lit(True).alias("known"), (F.col("status") == "active").alias("active"),
                             F.coalesce(cents("pending_balance"), F.lit(0)).alias("pending"), F.coalesce(cents("paid_balance"), F.lit(0)).alias("paid"))
    rows = (log.where("vendor_id is not null").withColumn("amount", cents("amount")).join(opening, "vendor_id", "left")
               .select("vendor_id", "step", "action", "payout_id", "amount", F.coalesce("known", F.lit(False)).alias("known"),
                       F.coalesce("active", F.lit(False)).alias("active"), "pending", "paid"))
    ordered = rows.repartition("vendor_id").sortWithinPartitions("vendor_id", "step", F.col("action") == "request", "payout_id")
    replayed = checkpointed(ordered.mapInArrow(_replay, _REPLAYED))
    money = lambda name: (F.col(name) * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(12,2)")
    after = replayed.where("kind = 'balance' and pending is not null").select(
        F.col("vendor_id").alias("id"), money("pending").alias("_pending"), money("paid").alias("_paid"))
    balances = {"pending_balance": F.coalesce("_pending", "pending_balance"), "paid_balance": F.coalesce("_paid", "paid_balance")}
    return {
        "result": replayed.where("kind = 'payout'").select("vendor_id", "payout_id", money("amount").alias("amount"), "status",
                                                           money("balance_after").alias("balance_after")),
        "vendor_accounts": vendors.join(after, "id", "left").withColumns(balances).select(SCHEMAS["vendor_accounts"].names),
        "ignored": replayed.where("kind = 'ignored'").select("vendor_id", "step", "action", "payout_id", money("amount").alias("amount"), "reason"),
    }
