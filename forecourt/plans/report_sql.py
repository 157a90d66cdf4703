"""Reference SQL of the report stages, for checking the Spark jobs.

Each constant is a complete DuckDB query over the eleven tables registered as
views under their own names, with the default report parameters (station 1,
January 2024, products 12576 to 12586, root 399, large fill 20 L, targets 10
fills, 200 L of one fuel, 500 L in total, award 3).  They state the rules the
plain way, joining every return link to its line and grouping afterwards,
so they check the Spark plans, which summarise the links first.  Unit prices
use integer arithmetic in thousandths, as DuckDB divides decimals in floating
point.
"""

from __future__ import annotations

RETURN_TYPE = "'ref_0830_0415_item_nota_fiscal_devolucao'"

# Current receipt versions and the sale lines without replays.
_BASE = """
rc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_venda_cf ORDER BY data_alteracao DESC) AS rn
    FROM venda_cf) WHERE rn = 1
),
ln AS (SELECT DISTINCT * FROM item_venda_cf)
"""

_SUBTREE = """
sub(id_categoria_item, id_categoria_item_pai, nivel) AS (
  SELECT id_categoria_item, id_categoria_item_pai, 1 FROM categoria_item WHERE id_categoria_item = 399
  UNION ALL
  SELECT c.id_categoria_item, c.id_categoria_item_pai, s.nivel + 1
  FROM categoria_item c JOIN sub s ON c.id_categoria_item_pai = s.id_categoria_item
  WHERE s.nivel < 64
)
"""

_PRODUCTS = """
prod AS (
  SELECT i.id_item, i.codigo AS cod_produto, i.denominacao AS denominacao_produto,
         c.denominacao AS categoria_produto, u.sigla AS unidade
  FROM item i
  JOIN categoria_item c ON c.id_categoria_item = i.id_categoria_item
  JOIN unidade_medida u ON u.id_unidade_medida = i.id_unidade_medida
  WHERE i.id_item BETWEEN 12576 AND 12586
    AND i.id_categoria_item IN (SELECT id_categoria_item FROM sub)
)
"""


def _valid(company: str = "m.id_empresa = 1", start: str = "2024-01-01", end: str = "2024-01-31") -> str:
    return f"""
valid AS (
  SELECT l.*, m.id_empresa, m.data_movimento, e.nome AS nome_empresa, p.nome AS atendente
  FROM ln l
  JOIN rc r ON r.id_venda_cf = l.id_venda_cf
  JOIN movimento_venda_terminal m ON m.id_movimento_venda_terminal = r.id_movimento_venda_terminal
  JOIN sis_empresa e ON e.id_empresa = m.id_empresa
  JOIN pessoa p ON p.id_pessoa = l.id_atendente
  WHERE {company}
    AND m.data_movimento BETWEEN DATE '{start}' AND DATE '{end}'
    AND CAST(r.data_cupom AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND CAST(l.data_venda AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND l.cancelado = 'N' AND r.cancelada = 'N'
    AND l.id_item IN (SELECT id_item FROM prod)
)
"""


_DISCOUNT = (
    "(v.desconto + v.desconto_automatico + v.desconto_rateado + v.desconto_ajuste_rateado"
    " + v.desconto_automatico_rateado + v.desconto_fidelidade_rateado)"
)
_SURCHARGE = (
    "(v.acrescimo + v.acrescimo_automatico + v.acrescimo_rateado + v.acrescimo_ajuste_rateado"
    " + v.acrescimo_automatico_rateado)"
)

# Net price in thousandths: with c net cents and m thousandths of a litre,
# round(10000·c/m) half away from zero is sign·(20000·|c| + |m|) // (2·|m|).
_PRICE = f"""
CASE WHEN v.quantidade IS NULL OR v.quantidade = 0 OR (v.total_bruto - {_DISCOUNT} + {_SURCHARGE}) IS NULL THEN NULL
ELSE CAST(sign(CAST((v.total_bruto - {_DISCOUNT} + {_SURCHARGE}) * 100 AS HUGEINT)) * sign(CAST(v.quantidade * 1000 AS HUGEINT))
     * ((20000 * abs(CAST((v.total_bruto - {_DISCOUNT} + {_SURCHARGE}) * 100 AS HUGEINT)) + abs(CAST(v.quantidade * 1000 AS HUGEINT)))
        // (2 * abs(CAST(v.quantidade * 1000 AS HUGEINT)))) AS DECIMAL(18, 0)) * 0.001
END
"""

_NET = f"""
links AS (
  SELECT id_chave_registro_a AS a, id_chave_registro_b AS b
  FROM sis_referencia_registro WHERE tipo_referencia = {RETURN_TYPE}
),
net AS (
  SELECT v.id_item_venda_cf,
         count(k.a) > 0 AS devolvida,
         CAST(count(k.a) AS BIGINT) AS vinculos,
         CAST(CASE WHEN count(k.a) > 0 THEN sum(v.quantidade - n.quantidade) ELSE min(v.quantidade) END AS DECIMAL(18, 3)) AS quantidade,
         CAST(CASE WHEN count(k.a) > 0 THEN sum(v.total_bruto - n.total_produto) ELSE min(v.total_bruto) END AS DECIMAL(18, 2)) AS total_bruto
  FROM valid v
  LEFT JOIN links k ON k.a = v.id_item_venda_cf
  LEFT JOIN item_nfe n ON n.id_item_nfe = k.b
  GROUP BY v.id_item_venda_cf
),
priced AS (
  SELECT v.id_item_venda_cf,
         CAST(CASE WHEN x.devolvida THEN 0 ELSE {_PRICE} END AS DECIMAL(18, 3)) AS preco_unit,
         CAST(CASE WHEN x.devolvida THEN 0 ELSE {_DISCOUNT} END AS DECIMAL(18, 2)) AS desconto,
         CAST(CASE WHEN x.devolvida THEN 0 ELSE {_SURCHARGE} END AS DECIMAL(18, 2)) AS acrescimo,
         CAST(CASE WHEN x.devolvida THEN 0 ELSE me.valor END AS DECIMAL(18, 2)) AS custo
  FROM valid v
  JOIN net x ON x.id_item_venda_cf = v.id_item_venda_cf
  LEFT JOIN movimento_estoque me ON me.id_movimento_estoque = v.id_movimento_estoque
),
lines AS (
  SELECT v.id_item_venda_cf, v.nome_empresa, p.categoria_produto, v.id_item, p.cod_produto,
         p.denominacao_produto, p.unidade, v.atendente, v.id_atendente AS id_pessoa, v.data_movimento,
         q.preco_unit, x.quantidade, x.total_bruto, q.desconto, q.acrescimo, q.custo
  FROM valid v
  JOIN prod p ON p.id_item = v.id_item
  JOIN net x ON x.id_item_venda_cf = v.id_item_venda_cf
  JOIN priced q ON q.id_item_venda_cf = v.id_item_venda_cf
)
"""


def _totals(keys: str = "atendente, CAST(extract(day FROM data_movimento) AS INTEGER) AS dia, nome_empresa",
            n_keys: int = 3, counter: str = "CAST(sum(CASE WHEN quantidade >= 20 THEN 1 ELSE 0 END) AS BIGINT)") -> str:
    group = ", ".join(str(i) for i in range(1, n_keys + 1))
    return f"""
totals AS (
  SELECT {keys},
         {counter} AS contador,
         CAST(sum(CASE WHEN id_item = 12577 THEN quantidade ELSE 0 END) AS DECIMAL(18, 3)) AS total_gca,
         CAST(sum(CASE WHEN id_item = 12578 THEN quantidade ELSE 0 END) AS DECIMAL(18, 3)) AS total_gc,
         CAST(sum(CASE WHEN id_item = 12576 THEN quantidade ELSE 0 END) AS DECIMAL(18, 3)) AS total_et,
         CAST(sum(quantidade) AS DECIMAL(18, 3)) AS total_geral
  FROM lines GROUP BY {group}
)
"""


_AWARDS = """
awards AS (
  SELECT *,
    CAST(CASE WHEN contador >= 10 THEN 3 ELSE 0 END AS DECIMAL(18, 2)) AS comissao_carro,
    CAST(CASE WHEN total_gca >= 200 OR total_gc >= 200 OR total_et >= 200 THEN 3 ELSE 0 END AS DECIMAL(18, 2)) AS comissao_comb,
    CAST(CASE WHEN total_geral >= 500 THEN 3 ELSE 0 END AS DECIMAL(18, 2)) AS comissao_geral
  FROM totals
)
"""


def _cell(expr: str) -> str:
    first = f"left(CAST({expr} AS VARCHAR), 1)"
    return f"CASE WHEN {expr} = 0 THEN NULL WHEN {first} = '1' THEN 'X' ELSE {first} END"


def _calendar_cells(prefix: str, column: str, as_list: bool) -> str:
    cells = [_cell(f"count_if(dia = {d} AND {column} = 3)") for d in range(1, 32)]
    if as_list:
        return "[" + ", ".join(cells) + f"] AS {prefix}"
    return ", ".join(f"{c} AS {prefix}{d:02d}" for d, c in enumerate(cells, start=1))


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(p.strip() for p in parts) + "\n"


_CHAIN = (_BASE, _SUBTREE, _PRODUCTS, _valid(), _NET)

CATEGORY_SUBTREE = _with(_SUBTREE) + "SELECT id_categoria_item, id_categoria_item_pai, CAST(nivel AS INTEGER) AS nivel FROM sub"

PRODUCTS_IN_SCOPE = _with(_SUBTREE, _PRODUCTS) + "SELECT * FROM prod"

VALID_SALE_LINES = _with(_BASE, _SUBTREE, _PRODUCTS, _valid()) + (
    "SELECT id_item_venda_cf, id_venda_cf, id_item, id_atendente, data_movimento, nome_empresa, atendente FROM valid"
)

NET_OF_RETURNS = _with(*_CHAIN) + "SELECT * FROM net"

LINE_PRICING = _with(*_CHAIN) + "SELECT id_item_venda_cf, preco_unit, desconto, acrescimo FROM priced"

LINE_COST = _with(*_CHAIN) + "SELECT id_item_venda_cf, custo FROM priced"

SALE_LINES = _with(*_CHAIN) + "SELECT * FROM lines"

DAILY_TOTALS = _with(*_CHAIN, _totals()) + "SELECT * FROM totals"

DAILY_AWARDS = _with(*_CHAIN, _totals(), _AWARDS) + (
    "SELECT atendente, nome_empresa, dia, comissao_carro, comissao_comb, comissao_geral, contador FROM awards"
)

_GRID_FROM = "FROM awards GROUP BY atendente"

CALENDAR_TOTAL_VOLUME = _with(*_CHAIN, _totals(), _AWARDS) + (
    f"SELECT atendente, {_calendar_cells('ger', 'comissao_geral', False)} {_GRID_FROM}"
)
CALENDAR_LARGE_FILLS = _with(*_CHAIN, _totals(), _AWARDS) + (
    f"SELECT atendente, {_calendar_cells('car', 'comissao_carro', False)} {_GRID_FROM}"
)
CALENDAR_SINGLE_FUEL = _with(*_CHAIN, _totals(), _AWARDS) + (
    f"SELECT atendente, {_calendar_cells('comb', 'comissao_comb', False)} {_GRID_FROM}"
)

_REPORT_CELLS = ", ".join(
    _calendar_cells(p, c, True) for p, c in (("ger", "comissao_geral"), ("car", "comissao_carro"), ("comb", "comissao_comb"))
)

COMMISSION_REPORT = _with(*_CHAIN, _totals(), _AWARDS) + f"SELECT atendente, {_REPORT_CELLS} {_GRID_FROM}"

COMMISSION_REPORT_NETWORK = _with(_BASE, _SUBTREE, _PRODUCTS, _valid(company="TRUE"), _NET, _totals(), _AWARDS) + (
    f"SELECT atendente, {_REPORT_CELLS} {_GRID_FROM}"
)

COMMISSION_REPORT_BY_MONTH = _with(
    _BASE, _SUBTREE, _PRODUCTS, _valid(end="2024-03-31"), _NET,
    _totals("atendente, CAST(date_trunc('month', data_movimento) AS DATE) AS mes,"
            " CAST(extract(day FROM data_movimento) AS INTEGER) AS dia, nome_empresa", 4),
    _AWARDS,
) + f"SELECT atendente, mes, {_REPORT_CELLS} FROM awards GROUP BY atendente, mes"

COMMISSION_REPORT_BY_ATTENDANT_ID = _with(
    *_CHAIN,
    _totals("id_pessoa, CAST(extract(day FROM data_movimento) AS INTEGER) AS dia, nome_empresa"),
    _AWARDS,
) + (
    f"SELECT g.id_pessoa, p.nome AS atendente, g.* EXCLUDE (id_pessoa) FROM "
    f"(SELECT id_pessoa, {_REPORT_CELLS} FROM awards GROUP BY id_pessoa) g JOIN pessoa p ON p.id_pessoa = g.id_pessoa"
)

DAILY_TOTALS_RECEIPT_FILLS = _with(
    *_CHAIN,
    """
    lines_r AS (SELECT l.*, v.id_venda_cf FROM lines l JOIN valid v USING (id_item_venda_cf))
    """,
    _totals(
        counter="CAST(count(DISTINCT CASE WHEN quantidade >= 20 THEN id_venda_cf END) AS BIGINT)"
    ).replace("FROM lines GROUP", "FROM lines_r GROUP"),
) + "SELECT * FROM totals"

NET_OF_RETURNS_ONCE = _with(
    _BASE, _SUBTREE, _PRODUCTS, _valid(),
    f"""
    dlinks AS (
      SELECT DISTINCT id_chave_registro_a AS a, id_chave_registro_b AS b
      FROM sis_referencia_registro WHERE tipo_referencia = {RETURN_TYPE}
    ),
    per_line AS (
      SELECT k.a, count(*) AS k, sum(n.quantidade) AS rq, sum(n.total_produto) AS rv
      FROM dlinks k LEFT JOIN item_nfe n ON n.id_item_nfe = k.b GROUP BY k.a
    )
    """,
) + """
SELECT v.id_item_venda_cf, r.a IS NOT NULL AS devolvida, CAST(coalesce(r.k, 0) AS BIGINT) AS vinculos,
       CAST(v.quantidade - coalesce(r.rq, 0) AS DECIMAL(18, 3)) AS quantidade,
       CAST(v.total_bruto - coalesce(r.rv, 0) AS DECIMAL(18, 2)) AS total_bruto
FROM valid v LEFT JOIN per_line r ON r.a = v.id_item_venda_cf
"""

SORTED_SALE_LINES = _with(*_CHAIN) + """
SELECT CAST(row_number() OVER (ORDER BY nome_empresa COLLATE "C" ASC NULLS LAST, atendente COLLATE "C" ASC NULLS LAST,
       categoria_produto COLLATE "C" ASC NULLS LAST, denominacao_produto COLLATE "C" ASC NULLS LAST, id_item_venda_cf) AS BIGINT) AS ordem,
       id_item_venda_cf, nome_empresa, atendente, categoria_produto, denominacao_produto
FROM lines
"""

SORTED_DAILY_AWARDS = _with(*_CHAIN, _totals(), _AWARDS) + """
SELECT CAST(row_number() OVER (ORDER BY atendente COLLATE "C" ASC NULLS LAST, dia, nome_empresa COLLATE "C" ASC NULLS LAST) AS BIGINT) AS ordem,
       atendente, nome_empresa, dia, comissao_carro, comissao_comb, comissao_geral, contador
FROM awards
"""

REFERENCE_SQL = {
    "category_subtree": CATEGORY_SUBTREE,
    "products_in_scope": PRODUCTS_IN_SCOPE,
    "valid_sale_lines": VALID_SALE_LINES,
    "net_of_returns": NET_OF_RETURNS,
    "line_pricing": LINE_PRICING,
    "line_cost": LINE_COST,
    "sale_lines": SALE_LINES,
    "daily_totals": DAILY_TOTALS,
    "daily_awards": DAILY_AWARDS,
    "calendar_total_volume": CALENDAR_TOTAL_VOLUME,
    "calendar_large_fills": CALENDAR_LARGE_FILLS,
    "calendar_single_fuel": CALENDAR_SINGLE_FUEL,
    "commission_report": COMMISSION_REPORT,
    "commission_report_network": COMMISSION_REPORT_NETWORK,
    "commission_report_by_month": COMMISSION_REPORT_BY_MONTH,
    "commission_report_by_attendant_id": COMMISSION_REPORT_BY_ATTENDANT_ID,
    "daily_totals_receipt_fills": DAILY_TOTALS_RECEIPT_FILLS,
    "net_of_returns_once": NET_OF_RETURNS_ONCE,
    "sorted_sale_lines": SORTED_SALE_LINES,
    "sorted_daily_awards": SORTED_DAILY_AWARDS,
}
