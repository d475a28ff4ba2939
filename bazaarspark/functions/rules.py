"""Business rules shared by many jobs, as Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order lifecycle states, in their stored, case-sensitive spelling.
ORDER_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")
# States the admin dashboard always lists, even with no orders in them.
DASHBOARD_STATUSES = ("Processing", "Shipped", "Delivered", "Cancelled")
# Seller account states (lower case as stored).
VENDOR_STATUSES = ("pending", "active", "suspended", "rejected")
# Decisions an admin may take on a seller application.
VENDOR_DECISIONS = ("active", "rejected", "suspended")
# Decisions an admin may take on a return request.
RETURN_DECISIONS = ("Approved", "Rejected", "Refunded")


def confirmed(prefix: str = "") -> Column:
    """An order counts as a sale once it is paid or has left 'Pending'.

    Cancelled orders count too; this is the store dashboard's notion of a sale.
    """
    return F.col(f"{prefix}paid_at").isNotNull() | (F.col(f"{prefix}order_status") != "Pending")


def paid(prefix: str = "") -> Column:
    """An order is paid when it carries a payment time, whatever its status."""
    return F.col(f"{prefix}paid_at").isNotNull()


def blank(col: Column) -> Column:
    """True when a required text field is missing: NULL or ''."""
    return col.isNull() | (col == F.lit(""))


def wall_clock(value: dt.datetime) -> Column:
    """A zone-less timestamp literal for a wall-clock instant.

    Built from text, so neither the session's nor the Python process's time
    zone shifts it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
