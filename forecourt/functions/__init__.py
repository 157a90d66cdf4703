"""Column expressions shared by the jobs; all are built-in Spark functions."""

from .cells import calendar_cell
from .money import (
    as_money,
    as_price,
    as_quantity,
    component_total,
    exact_ratio,
    null_as_zero_total,
)
from .dates import month_start

__all__ = [
    "as_money",
    "as_price",
    "as_quantity",
    "calendar_cell",
    "component_total",
    "exact_ratio",
    "month_start",
    "null_as_zero_total",
]
