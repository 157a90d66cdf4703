"""The calendar cell of the commission report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import MARKER


def calendar_cell(hits: Column) -> Column:
    """Render a hit count as a one-character calendar cell.

    No hits gives NULL; otherwise the first digit of the count, with a leading
    '1' shown as the marker: 1 and 12 give 'X', 2 gives '2'.
    """
    digit = F.substring(hits.cast("string"), 1, 1)
    return F.when(hits > 0, F.when(digit == "1", F.lit(MARKER)).otherwise(digit))
