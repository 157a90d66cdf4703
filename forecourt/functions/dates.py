"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(F.to_date(c), "month")
