"""Declared schemas of the eleven point-of-sale tables.

Every job reads its inputs through these declarations instead of trusting
whatever types a Parquet export happens to carry: identifiers are BIGINT,
money DECIMAL(15,2), quantities DECIMAL(15,3), the business date DATE, other
times TIMESTAMP without zone and everything else STRING.  The first column of
each table is its key (the link table has none).
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(15, 2)
QTY = T.DecimalType(15, 3)
TEXT = T.StringType()
DAY = T.DateType()
STAMP = T.TimestampNTZType()

# The six apportioned discounts and five surcharges of a sale line, in the
# order the ERP stores them.
DISCOUNT_COLUMNS = (
    "desconto",
    "desconto_automatico",
    "desconto_rateado",
    "desconto_ajuste_rateado",
    "desconto_automatico_rateado",
    "desconto_fidelidade_rateado",
)
SURCHARGE_COLUMNS = (
    "acrescimo",
    "acrescimo_automatico",
    "acrescimo_rateado",
    "acrescimo_ajuste_rateado",
    "acrescimo_automatico_rateado",
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sis_empresa": _schema(("id_empresa", ID), ("nome", TEXT)),
    "pessoa": _schema(("id_pessoa", ID), ("nome", TEXT)),
    "unidade_medida": _schema(("id_unidade_medida", ID), ("sigla", TEXT)),
    "categoria_item": _schema(
        ("id_categoria_item", ID), ("id_categoria_item_pai", ID), ("denominacao", TEXT)
    ),
    "item": _schema(
        ("id_item", ID),
        ("codigo", TEXT),
        ("denominacao", TEXT),
        ("id_categoria_item", ID),
        ("id_unidade_medida", ID),
    ),
    "movimento_venda_terminal": _schema(
        ("id_movimento_venda_terminal", ID), ("id_empresa", ID), ("data_movimento", DAY)
    ),
    "venda_cf": _schema(
        ("id_venda_cf", ID),
        ("id_movimento_venda_terminal", ID),
        ("data_cupom", STAMP),
        ("cancelada", TEXT),
        ("data_alteracao", STAMP),
    ),
    "item_venda_cf": _schema(
        ("id_item_venda_cf", ID),
        ("id_venda_cf", ID),
        ("id_item", ID),
        ("id_atendente", ID),
        ("id_movimento_estoque", ID),
        ("data_venda", STAMP),
        ("cancelado", TEXT),
        ("quantidade", QTY),
        ("total_bruto", MONEY),
        *[(c, MONEY) for c in DISCOUNT_COLUMNS],
        *[(c, MONEY) for c in SURCHARGE_COLUMNS],
        ("data_alteracao", STAMP),
    ),
    "movimento_estoque": _schema(("id_movimento_estoque", ID), ("valor", MONEY)),
    "sis_referencia_registro": _schema(
        ("id_chave_registro_a", ID), ("id_chave_registro_b", ID), ("tipo_referencia", TEXT)
    ),
    "item_nfe": _schema(
        ("id_item_nfe", ID), ("quantidade", QTY), ("total_produto", MONEY)
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def key_column(table: str) -> str:
    """First column of a table: its key, or for the link table its sale-line side."""
    return SCHEMAS[table].fields[0].name
