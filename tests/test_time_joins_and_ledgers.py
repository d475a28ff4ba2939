"""Time joins, payout replay and account groups against direct Python readings of small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from bazaarspark.operators.accounts import duplicate_accounts
from bazaarspark.operators.flash_sales import flash_sale_alerts
from bazaarspark.operators.payout_ledger import payout_ledger
from bazaarspark.sources.tables import SCHEMAS

START = dt.datetime(2025, 1, 1)


def _times(rnd, n, hours):
    """Random times, a few of them missing, many of them equal."""
    return [None if rnd.random() < 0.05 else START + dt.timedelta(hours=rnd.randrange(-hours, hours)) for _ in range(n)]


def _replayed(log, vendors):
    payouts, ignored, balances = {}, 0, {v: [pending or 0, paid or 0] for v, _, pending, paid in vendors}
    active = {v for v, status, _, _ in vendors if status == "active"}
    for vendor, step, action, payout, amount in sorted(log, key=lambda r: (r[0], r[1], r[2] == "request", r[3])):
        held = payouts.get((vendor, payout))
        if action == "request":
            if vendor in active and amount is not None and 0 < amount <= balances[vendor][0]:
                balances[vendor][0] -= amount
                payouts[vendor, payout] = [amount, "pending", balances[vendor][0]]
            else:
                ignored += 1
        elif held is None or held[1] != "pending":
            ignored += 1
        else:
            held[1] = action
            balances[vendor][action == "completed"] += held[0]
    return payouts, ignored, balances


def test_payout_ledger_equals_a_replay_step_by_step(spark):
    rnd = random.Random(3)
    vendors = [(1, "active", Decimal("900.00"), None), (2, "Active", Decimal("500.00"), Decimal("1.00")),
               (3, "active", None, Decimal("2.50")), (4, "active", Decimal("70.10"), Decimal("0.00")), (5, "active", Decimal("5.00"), None)]
    log = []
    for n in range(600):
        vendor = rnd.choice([1, 1, 1, 2, 3, 4, 9])
        log.append((vendor, n, "request", n, rnd.choice([None, Decimal("-1.00"), Decimal(rnd.randrange(20_000)) / 100])))
        if n % 5:
            log.append((vendor, n + rnd.choice([0, 40]), rnd.choice(["completed", "failed", "failed"]), n, None))
    stored = spark.createDataFrame(vendors, "id bigint, status string, pending_balance decimal(12,2), paid_balance decimal(12,2)")
    for field in SCHEMAS["vendor_accounts"].fields:
        if field.name not in stored.columns:
            stored = stored.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) as {field.name}")
    out = payout_ledger(spark.createDataFrame(log, "vendor_id bigint, step bigint, action string, payout_id bigint, amount decimal(12,2)"), stored)
    payouts, ignored, balances = _replayed(log, vendors)
    assert {(r.vendor_id, r.payout_id): [r.amount, r.status, r.balance_after] for r in out["result"].collect()} == payouts
    assert out["ignored"].count() == ignored and out["ignored"].where("reason is null").count() == 0
    after = {r.id: [r.pending_balance or 0, r.paid_balance or 0] for r in out["vendor_accounts"].collect()}
    assert after == balances
    for vendor, _, pending, paid in vendors:
        still_open = sum(amount for (v, _), (amount, status, _) in payouts.items() if v == vendor and status == "pending")
        assert sum(after[vendor]) + still_open == (pending or 0) + (paid or 0)


def test_accounts_are_grouped_through_chains_of_contacts(spark):
    """People, numbers and homes are made up for the test."""
    users = spark.createDataFrame([(1, "A@x.org "), (2, "b@x.org"), (3, " a@X.org"), (4, None), (5, " "), (6, "c@x.org"), (7, "")], "id bigint, email string")
    carts = spark.createDataFrame([(3, "1 High St", "10", "123"), (4, " 1 HIGH st", "10 ", None), (5, "1 High St", " ", "123"), (99, "x", "1", None),
                                   (6, None, "10", "+91 98765-43210")], "buyer_id bigint, address string, pincode string, phone string")
    changes = spark.createDataFrame([(2, None, None, "09876543210"), (7, "y", None, "98765")], "user_id bigint, address_line1 string, zip string, phone string")
    got = {tuple(r) for r in duplicate_accounts(users, carts, changes).collect()}
    assert got == {(1, 1, 3), (3, 1, 3), (4, 1, 3), (2, 2, 2), (6, 2, 2)}


def test_sale_alerts_hold_no_whole_table_of_users_or_products(spark):
    day = "timestamp_ntz '2025-01-01 00:00:00'"
    wishes = spark.range(3).selectExpr("id as user_id", "id as product_id", f"{day} as added_at")
    sales = spark.range(2).selectExpr("id", "id as product_id", "true as is_active", f"{day} as start_time",
                                      f"{day} + interval 1 day as end_time", "cast(10 as decimal(5,2)) as discount_percent")
    named = spark.range(3).selectExpr("id", "concat('n', id) as name", "concat(id, '@x.org') as email")
    alerts = flash_sale_alerts(wishes, sales, named, named)
    assert alerts._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 2
    assert {(r.user_id, r.flash_sale_id, r.product_name, r.recipient_email) for r in alerts.collect()} == {(0, 0, "n0", "0@x.org"), (1, 1, "n1", "1@x.org")}
