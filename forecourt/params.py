"""Parameters of the commission report and the fixed business constants.

The report is run for one station and one date range with eight scalar
parameters and a product list.  ``ReportParams`` holds them, immutable, with
the defaults a station network uses for its monthly run.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

# Link kind that ties a sale line to a line of a return invoice.
RETURN_LINK_TYPE = "ref_0830_0415_item_nota_fiscal_devolucao"

# Values of the cancellation flags: active and cancelled.
ACTIVE_FLAG = "N"
CANCELLED_FLAG = "S"

# Root of the fuel category subtree.
FUEL_ROOT_CATEGORY = 399

# Fuels whose volume is tracked one by one for the single-fuel target:
# additive petrol, regular petrol and ethanol.
TRACKED_FUELS = (("gca", 12577), ("gc", 12578), ("et", 12576))

# The calendar marks a day when an award equals this amount, and shows a single
# hit with this marker.
MARKED_AWARD = 3
MARKER = "X"

# The fuel products of the network.
FUEL_PRODUCT_IDS = tuple(range(12576, 12587))


@dataclass(frozen=True)
class ReportParams:
    """One run of the commission report.

    ``company_id`` None means every station whose company row exists.
    """

    company_id: int | None = 1
    start_date: date = date(2024, 1, 1)
    end_date: date = date(2024, 1, 31)
    product_ids: tuple[int, ...] = FUEL_PRODUCT_IDS
    root: int = FUEL_ROOT_CATEGORY
    min_fill: Decimal = Decimal("20")
    fill_target: int = 10
    fuel_target: Decimal = Decimal("200")
    total_target: Decimal = Decimal("500")
    award: Decimal = Decimal("3")
    # The amount that the calendar marks; the fuels of the single-fuel target.
    marked_award: Decimal | int = MARKED_AWARD
    tracked_fuels: tuple[tuple[str, int], ...] = TRACKED_FUELS

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


QUARTER = (date(2024, 1, 1), date(2024, 3, 31))
