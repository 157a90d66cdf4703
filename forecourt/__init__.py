"""Sales-incentive analytics for fuel-station point-of-sale data, on Spark.

The package reads a station network's point-of-sale export (sessions,
receipts, sale lines, products, categories, returns), decides which sale lines
count for a commission run, totals each attendant's sales by day, tests the
award targets and lays the result out as day-by-day calendars.  Around that
report it offers data-quality checks, sales cubes, incremental loading and
streaming maintenance of the same totals.
"""

from .params import ReportParams
from .sources import PosTables, load_tables

__all__ = ["PosTables", "ReportParams", "load_tables"]
