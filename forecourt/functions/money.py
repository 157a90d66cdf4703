"""Exact decimal arithmetic for money, quantities and prices.

All measures stay DECIMAL end to end; nothing passes through floating point.
Outputs are cast to the report's widths: quantities DECIMAL(18,3), money
DECIMAL(18,2), unit prices DECIMAL(18,3).
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUANTITY = T.DecimalType(18, 3)
MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 3)


def as_quantity(c: Column) -> Column:
    return c.cast(QUANTITY)


def as_money(c: Column) -> Column:
    return c.cast(MONEY)


def as_price(c: Column) -> Column:
    return c.cast(PRICE)


def component_total(columns) -> Column:
    """Sum of several columns in which any NULL component makes the total NULL."""
    return reduce(add, [F.col(c) for c in columns])


def null_as_zero_total(columns) -> Column:
    """Sum of several columns counting a NULL component as zero."""
    return reduce(add, [F.coalesce(F.col(c), F.lit(0)) for c in columns])


def exact_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` as an exact decimal rounded half away from zero.

    A zero or NULL denominator gives NULL instead of an error.
    """
    return F.round(F.try_divide(numerator, denominator), places)
