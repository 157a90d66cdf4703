"""Calendar grids: one row per entity, one cell per day of the month.

All cells of all calendars come from a single grouped aggregation of
conditional counts, so the grid costs one shuffle of the (already small)
attendant-day rows.  Every aggregate is a fixed-width count, so Spark combines
them on the map side in a code-generated hash aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import calendar_cell
from ..params import MARKED_AWARD

DAYS = 31


def calendar_grid(
    awards: DataFrame,
    keys: Sequence[str],
    calendars: Mapping[str, str],
    day_col: str = "dia",
    marked_award=MARKED_AWARD,
    as_arrays: bool = True,
) -> DataFrame:
    """Lay out award hits per day of month.

    ``calendars`` maps a calendar name (``ger``) to the award column it reads.
    Cell ``d`` counts the group's rows with ``day_col = d`` whose award equals
    ``marked_award`` exactly, rendered by :func:`calendar_cell`.  With
    ``as_arrays`` each calendar is an array of 31 cells; otherwise 31 columns
    ``<name>01`` .. ``<name>31``.
    """
    day = F.col(day_col)
    aggs = []
    for name, award_col in calendars.items():
        hit = F.col(award_col) == F.lit(marked_award)
        for d in range(1, DAYS + 1):
            aggs.append(F.count_if((day == d) & hit).alias(f"{name}{d:02d}"))
    counts = awards.groupBy(*keys).agg(*aggs)
    if as_arrays:
        cells = [
            F.array(*[calendar_cell(F.col(f"{name}{d:02d}")) for d in range(1, DAYS + 1)]).alias(name)
            for name in calendars
        ]
    else:
        cells = [
            calendar_cell(F.col(f"{name}{d:02d}")).alias(f"{name}{d:02d}")
            for name in calendars
            for d in range(1, DAYS + 1)
        ]
    return counts.select(*keys, *cells)
