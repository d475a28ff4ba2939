"""Exact decimal money arithmetic.

All amounts stay decimal; rounding is half-up (away from zero), applied once
per stored value, as a ledger would store it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hundredth() -> Column:
    return F.lit(Decimal("0.01"))


def line_amount(price: Column, quantity: Column) -> Column:
    """price * quantity, exact."""
    return price * quantity.cast("decimal(10,0)")


def percent_of(amount: Column, percent: Column) -> Column:
    """amount * percent / 100, exact (multiplying by 0.01 keeps every digit)."""
    return amount * percent * _hundredth()


def round_money(value: Column, scale: int = 2) -> Column:
    """Round half-up to ``scale`` places."""
    return F.round(value, scale)


def vendor_rate(rate: Column) -> Column:
    """A seller's commission percent; a missing rate means no commission."""
    return F.coalesce(rate, F.lit(0).cast("decimal(5,2)"))


def commission(sale: Column, rate: Column) -> Column:
    """Platform commission on one sale, rounded on its own."""
    return round_money(percent_of(sale, rate)).cast("decimal(12,2)")


def earnings(sale: Column, rate: Column) -> Column:
    """Vendor earnings on one sale, rounded on its own.

    Commission and earnings are each rounded, so they may add up to one
    cent more than the sale.
    """
    return round_money(percent_of(sale, F.lit(100).cast("decimal(5,2)") - rate)).cast("decimal(12,2)")


def sum_money(col: Column, precision: int = 22) -> Column:
    """Sum of amounts, 0 over no rows, at a fixed result type."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(f"decimal({precision},2)")
