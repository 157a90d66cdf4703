"""A hand-made point-of-sale export exercising every rule of the report.

All rows are made up for the tests: two stations, five people (two of them
namesakes), a five-node category tree and 21 sale lines, each chosen to hit
one rule (large fill at the threshold, partial, double, dangling and full
returns, cancelled flags, dates just inside and outside the period).
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from forecourt.params import RETURN_LINK_TYPE, ReportParams
from forecourt.sources import SCHEMAS, PosTables, tables_from_frames

GOLDEN_PARAMS = ReportParams(
    company_id=1,
    start_date=date(2024, 1, 1),
    end_date=date(2024, 1, 31),
    product_ids=(12576, 12577, 12578, 12579, 12581),
    min_fill=Decimal("20"),
    fill_target=2,
    fuel_target=Decimal("50"),
    total_target=Decimal("80"),
    award=Decimal("3"),
)

RET = RETURN_LINK_TYPE
D = Decimal


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)


RECEIPTS = [
    (1, 1, ts("2024-01-01 08:00:00"), "N"),
    (2, 2, ts("2024-01-02 08:00:00"), "N"),
    (3, 3, ts("2024-01-31 23:59:59"), "N"),
    (4, 1, ts("2024-01-01 09:00:00"), "S"),
    (5, 4, ts("2024-01-01 08:00:00"), "N"),
    (6, 3, ts("2024-02-01 00:10:00"), "N"),
    (7, 5, ts("2024-01-31 23:50:00"), "N"),
]

# line, receipt, attendant, item, quantity, gross, cancelado, stock, data_venda (None: receipt time)
LINES = [
    (1, 1, 1, 12577, "50", "300.00", "N", 1, None),
    (2, 1, 1, 12578, "30", "150.00", "N", None, None),
    (3, 2, 1, 12576, "20", "80.03", "N", None, None),
    (4, 2, 4, 12578, "40", "200.00", "N", None, None),
    (5, 1, 2, 12579, "90", "540.00", "N", None, None),
    (6, 2, 2, 12578, "60", "300.00", "N", 2, None),
    (7, 3, 2, 12576, "40", "160.00", "N", None, None),
    (8, 1, 3, 12576, "19.999", "80.00", "N", None, None),
    (9, 2, 3, 12577, "100", "600.00", "N", None, None),
    (10, 3, 3, 12578, "10", "50.00", "N", None, None),
    (11, 1, 5, 12577, "100", "600.00", "S", None, None),
    (12, 4, 5, 12577, "100", "600.00", "N", None, None),
    (13, 5, 5, 12577, "100", "600.00", "N", None, None),
    (14, 6, 5, 12577, "100", "600.00", "N", None, "2024-01-31 23:58:00"),
    (15, 7, 5, 12577, "100", "600.00", "N", None, None),
    (16, 3, 5, 12577, "100", "600.00", "N", None, "2024-02-01 00:00:00"),
    (17, 1, 5, 12580, "100", "600.00", "N", None, None),
    (18, 1, 5, 12581, "100", "600.00", "N", None, None),
    (19, 1, None, 12577, "100", "600.00", "N", None, None),
    (20, 1, 5, 12577, "100", "600.00", None, None, None),
    (21, 7, 3, 12576, "61", "244.00", "N", None, None),
]


def _components(line: int):
    zero = D("0.00")
    disc, surch = [zero] * 6, [zero] * 5
    if line == 1:
        disc = [D(x) for x in ("0.10", "0.20", "0.40", "0.80", "1.60", "3.20")]
        surch = [D(x) for x in ("0.01", "0.02", "0.04", "0.08", "0.16")]
    if line == 2:
        disc = [zero] * 5 + [None]
    if line == 6:
        disc = [D("5.00")] + [zero] * 5
        surch = [D("1.00")] + [zero] * 4
    return disc, surch


def golden_rows(overrides: dict | None = None) -> dict[str, list]:
    receipt_time = {r[0]: r[2] for r in RECEIPTS}
    lines = []
    for line, receipt, att, item, q, g, flag, stock, sold in LINES:
        disc, surch = _components(line)
        when = ts(sold) if sold else receipt_time[receipt]
        lines.append(
            (line, receipt, item, att, stock, when, flag, D(q), D(g), *disc, *surch, receipt_time[receipt])
        )
    rows = {
        "sis_empresa": [(1, "Posto A"), (2, "Posto B")],
        "pessoa": [(1, "Ana"), (2, "Bruno"), (3, "Carla"), (4, "Ana"), (5, "Davi")],
        "unidade_medida": [(1, "L")],
        "categoria_item": [
            (398, None, "All"),
            (399, 398, "Fuel"),
            (400, 398, "Shop"),
            (401, 399, "Petrol"),
            (402, 401, "Additive"),
        ],
        "item": [
            (12576, "ET", "Ethanol", 399, 1),
            (12577, "GCA", "Additive petrol", 402, 1),
            (12578, "GC", "Regular petrol", 401, 1),
            (12579, "DS", "Diesel", 399, 1),
            (12580, "KE", "Kerosene", 399, 1),
            (12581, "OL", "Oil", 400, 1),
        ],
        "movimento_venda_terminal": [
            (1, 1, date(2024, 1, 1)),
            (2, 1, date(2024, 1, 2)),
            (3, 1, date(2024, 1, 31)),
            (4, 2, date(2024, 1, 1)),
            (5, 1, date(2024, 2, 1)),
        ],
        "venda_cf": [(r[0], r[1], r[2], r[3], r[2]) for r in RECEIPTS],
        "item_venda_cf": lines,
        "movimento_estoque": [(1, D("250.00")), (2, D("240.00"))],
        "sis_referencia_registro": [(6, 1, RET), (7, 2, RET), (7, 3, RET), (8, 1, "other"), (9, 99, RET), (10, 4, RET)],
        "item_nfe": [(1, D("15"), D("75.00")), (2, D("5"), D("20.00")), (3, D("10"), D("40.00")), (4, D("10"), D("50.00"))],
    }
    rows.update(overrides or {})
    return rows


def golden_tables(spark, overrides: dict | None = None) -> PosTables:
    rows = golden_rows(overrides)
    return tables_from_frames({name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in SCHEMAS})
