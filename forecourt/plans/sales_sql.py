"""Reference SQL of the sales cubes, for checking the Spark jobs.

DuckDB queries over the eleven tables registered as views under their own
names.  ``act`` holds the active lines: distinct sale lines whose current
receipt and session exist, both flags exactly 'N'.  Prices are computed in
integer thousandths, since DuckDB divides decimals in floating point.
"""

from __future__ import annotations

from .report_sql import _BASE, _SUBTREE, RETURN_TYPE, _with

_ACTIVE = """
act AS (
  SELECT l.*, m.id_empresa, m.data_movimento, m.id_movimento_venda_terminal, r.data_cupom
  FROM ln l
  JOIN rc r ON r.id_venda_cf = l.id_venda_cf
  JOIN movimento_venda_terminal m ON m.id_movimento_venda_terminal = r.id_movimento_venda_terminal
  WHERE l.cancelado = 'N' AND r.cancelada = 'N'
)
"""

_FUEL = """
fuelp AS (SELECT id_item FROM item WHERE id_categoria_item IN (SELECT id_categoria_item FROM sub))
"""

_SCOPE = """
scope AS (
  SELECT i.id_item FROM item i
  JOIN categoria_item c ON c.id_categoria_item = i.id_categoria_item
  JOIN unidade_medida u ON u.id_unidade_medida = i.id_unidade_medida
  WHERE i.id_item BETWEEN 12576 AND 12586 AND i.id_categoria_item IN (SELECT id_categoria_item FROM sub)
)
"""

_D0 = ("desconto", "desconto_automatico", "desconto_rateado", "desconto_ajuste_rateado",
       "desconto_automatico_rateado", "desconto_fidelidade_rateado")
_A0 = ("acrescimo", "acrescimo_automatico", "acrescimo_rateado", "acrescimo_ajuste_rateado",
       "acrescimo_automatico_rateado")
_D = " + ".join(f"coalesce({c}, 0)" for c in _D0)
_A = " + ".join(f"coalesce({c}, 0)" for c in _A0)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in (*_D0, *_A0))
_MES = "CAST(date_trunc('month', data_movimento) AS DATE)"


def _thousandths(cents: str, milli: str) -> str:
    """Exact quotient (cents/100)/(milli/1000) rounded half away from zero, as DECIMAL(18,3)."""
    c, m = f"CAST({cents} AS HUGEINT)", f"CAST({milli} AS HUGEINT)"
    return (
        f"CAST(CAST(sign({c}) * sign({m}) * ((20000 * abs({c}) + abs({m})) // (2 * abs({m}))) AS DECIMAL(18, 0))"
        f" * 0.001 AS DECIMAL(18, 3))"
    )


PRODUCT_DAILY_VOLUME = _with(_BASE, _ACTIVE) + """
SELECT id_empresa, id_item, data_movimento, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(quantidade) AS DECIMAL(18, 3)) AS quantidade, CAST(sum(total_bruto) AS DECIMAL(18, 2)) AS total_bruto
FROM act GROUP BY ALL
"""

SESSION_SUMMARY = _with(_BASE, _ACTIVE) + """
SELECT m.id_movimento_venda_terminal, m.id_empresa, m.data_movimento,
       CAST(coalesce(c.n, 0) AS BIGINT) AS cupons, CAST(coalesce(a.n, 0) AS BIGINT) AS linhas,
       CAST(coalesce(a.q, 0) AS DECIMAL(18, 3)) AS quantidade, CAST(coalesce(a.g, 0) AS DECIMAL(18, 2)) AS total_bruto
FROM movimento_venda_terminal m
LEFT JOIN (SELECT id_movimento_venda_terminal, count(*) AS n FROM rc WHERE cancelada = 'N' GROUP BY 1) c
  USING (id_movimento_venda_terminal)
LEFT JOIN (SELECT id_movimento_venda_terminal, count(*) AS n, sum(coalesce(quantidade, 0)) AS q,
                  sum(coalesce(total_bruto, 0)) AS g FROM act GROUP BY 1) a
  USING (id_movimento_venda_terminal)
"""

RECEIPT_TOTALS = _with(_BASE) + f"""
SELECT r.id_venda_cf, r.cancelada, CAST(coalesce(s.n, 0) AS BIGINT) AS linhas,
       CAST(coalesce(s.b, 0) AS DECIMAL(18, 2)) AS bruto, CAST(coalesce(s.d, 0) AS DECIMAL(18, 2)) AS desconto,
       CAST(coalesce(s.a, 0) AS DECIMAL(18, 2)) AS acrescimo,
       CAST(coalesce(s.b, 0) - coalesce(s.d, 0) + coalesce(s.a, 0) AS DECIMAL(18, 2)) AS liquido
FROM rc r LEFT JOIN (
  SELECT id_venda_cf, count(*) AS n, sum(coalesce(total_bruto, 0)) AS b, sum({_D}) AS d, sum({_A}) AS a
  FROM ln WHERE cancelado = 'N' GROUP BY 1) s USING (id_venda_cf)
"""

DISCOUNT_SURCHARGE_SUMMARY = _with(_BASE, _ACTIVE) + f"""
SELECT id_empresa, {_MES} AS mes, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum({_D}) AS DECIMAL(18, 2)) AS desconto, CAST(sum({_A}) AS DECIMAL(18, 2)) AS acrescimo,
       CAST(count_if({_ANY_NULL}) AS BIGINT) AS linhas_componente_nulo,
       CAST(sum(total_bruto) AS DECIMAL(18, 2)) AS bruto
FROM act WHERE data_movimento IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_MARGIN_MONTHLY = _with(_BASE, _ACTIVE) + f"""
SELECT id_empresa, id_item, mes, linhas, CAST(b AS DECIMAL(18, 2)) AS bruto, CAST(d AS DECIMAL(18, 2)) AS desconto,
       CAST(a AS DECIMAL(18, 2)) AS acrescimo, CAST(c AS DECIMAL(18, 2)) AS custo, linhas_sem_custo,
       CAST(b - d + a - c AS DECIMAL(18, 2)) AS margem
FROM (
  SELECT x.id_empresa, x.id_item, CAST(date_trunc('month', x.data_movimento) AS DATE) AS mes,
         CAST(count(*) AS BIGINT) AS linhas, sum(coalesce(x.total_bruto, 0)) AS b, sum({_D.replace('coalesce(', 'coalesce(x.')}) AS d,
         sum({_A.replace('coalesce(', 'coalesce(x.')}) AS a, sum(coalesce(me.valor, 0)) AS c,
         CAST(count_if(me.valor IS NULL) AS BIGINT) AS linhas_sem_custo
  FROM act x LEFT JOIN movimento_estoque me ON me.id_movimento_estoque = x.id_movimento_estoque
  WHERE x.data_movimento IS NOT NULL GROUP BY 1, 2, 3)
"""

ATTENDANT_RETURN_RATE = _with(_BASE, _ACTIVE) + f"""
SELECT id_atendente, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count_if(id_item_venda_cf IN (SELECT id_chave_registro_a FROM sis_referencia_registro
                                          WHERE tipo_referencia = {RETURN_TYPE})) AS BIGINT) AS devolvidas,
       devolvidas / linhas AS taxa
FROM act WHERE id_atendente IS NOT NULL GROUP BY 1
"""

STATION_DAILY_KPIS = _with(_BASE, _ACTIVE, _SUBTREE, _FUEL) + """
SELECT id_empresa, data_movimento, CAST(count(DISTINCT id_venda_cf) AS BIGINT) AS cupons, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(CASE WHEN id_item IN (SELECT id_item FROM fuelp) THEN coalesce(quantidade, 0) ELSE 0 END) AS DECIMAL(18, 3)) AS litros,
       CAST(sum(CASE WHEN id_item IN (SELECT id_item FROM fuelp) THEN 0 ELSE coalesce(total_bruto, 0) END) AS DECIMAL(18, 2)) AS bruto_loja,
       CAST(sum(coalesce(total_bruto, 0)) AS DECIMAL(18, 2)) AS bruto,
       CAST(CAST(sum(coalesce(total_bruto, 0)) AS DECIMAL(18, 2)) AS DOUBLE) / count(DISTINCT id_venda_cf) AS ticket_medio
FROM act WHERE data_movimento IS NOT NULL GROUP BY 1, 2
"""

TOP_ATTENDANTS_BY_VOLUME = _with(_BASE, _ACTIVE, _SUBTREE, _FUEL) + f"""
SELECT id_empresa, mes, CAST(posicao AS INTEGER) AS posicao, id_atendente, CAST(q AS DECIMAL(18, 3)) AS quantidade FROM (
  SELECT *, row_number() OVER (PARTITION BY id_empresa, mes ORDER BY q DESC NULLS LAST, id_atendente) AS posicao FROM (
    SELECT id_empresa, {_MES} AS mes, id_atendente, sum(quantidade) AS q
    FROM act WHERE id_atendente IS NOT NULL AND id_item IN (SELECT id_item FROM fuelp) GROUP BY 1, 2, 3))
WHERE posicao <= 5
"""

TOP_PRODUCTS_BY_GROSS = _with(_BASE, _ACTIVE) + f"""
SELECT mes, CAST(posicao AS INTEGER) AS posicao, id_item, CAST(g AS DECIMAL(18, 2)) AS total_bruto FROM (
  SELECT *, row_number() OVER (PARTITION BY mes ORDER BY g DESC, id_item) AS posicao FROM (
    SELECT {_MES} AS mes, id_item, sum(total_bruto) AS g
    FROM act WHERE data_movimento IS NOT NULL GROUP BY 1, 2 HAVING sum(total_bruto) IS NOT NULL))
WHERE posicao <= 10
"""

HOURLY_SALES_PROFILE = _with(_BASE, _ACTIVE, _SUBTREE, _FUEL) + """
SELECT id_empresa, CAST(hour(data_venda) AS INTEGER) AS hora, CAST(count(*) AS BIGINT) AS linhas,
       CAST(sum(quantidade) AS DECIMAL(18, 3)) AS quantidade
FROM act WHERE data_venda IS NOT NULL AND id_item IN (SELECT id_item FROM fuelp) GROUP BY 1, 2
"""

_PRICED = f"""
priced AS (
  SELECT id_item, CAST(data_venda AS DATE) AS dia, quantidade, total_bruto,
         {_thousandths('total_bruto * 100', 'quantidade * 1000')} AS p
  FROM act WHERE data_venda IS NOT NULL AND quantidade > 0 AND total_bruto IS NOT NULL
    AND id_item IN (SELECT id_item FROM scope)
),
hist AS (
  SELECT id_item, dia, CAST(count(*) AS BIGINT) AS linhas,
         {_thousandths('sum(total_bruto) * 100', 'sum(quantidade) * 1000')} AS preco_medio,
         min(p) AS preco_min, max(p) AS preco_max
  FROM priced GROUP BY 1, 2
)
"""

FUEL_PRICE_HISTORY = _with(_BASE, _ACTIVE, _SUBTREE, _SCOPE, _PRICED) + "SELECT * FROM hist"

FUEL_PRICE_CHANGES = _with(_BASE, _ACTIVE, _SUBTREE, _SCOPE, _PRICED) + """
SELECT id_item, dia, preco_medio,
       lag(dia) OVER w AS dia_anterior, lag(preco_medio) OVER w AS preco_anterior,
       CAST(preco_medio - lag(preco_medio) OVER w AS DECIMAL(18, 3)) AS variacao
FROM hist WINDOW w AS (PARTITION BY id_item ORDER BY dia)
"""

FUEL_MIX_SHARE = _with(_BASE, _ACTIVE, _SUBTREE, _FUEL) + f"""
SELECT id_empresa, mes, id_item, CAST(q AS DECIMAL(18, 3)) AS quantidade,
       CASE WHEN sum(q) OVER (PARTITION BY id_empresa, mes) <> 0
            THEN CAST(q AS DOUBLE) / CAST(sum(q) OVER (PARTITION BY id_empresa, mes) AS DOUBLE) END AS participacao
FROM (SELECT id_empresa, {_MES} AS mes, id_item, sum(quantidade) AS q FROM act
      WHERE quantidade IS NOT NULL AND data_movimento IS NOT NULL AND id_item IN (SELECT id_item FROM fuelp)
      GROUP BY 1, 2, 3)
"""

RETURNS_BY_PRODUCT = _with(
    _BASE,
    f"""
    dl AS (SELECT DISTINCT id_chave_registro_a AS a, id_chave_registro_b AS b FROM sis_referencia_registro
           WHERE tipo_referencia = {RETURN_TYPE})
    """,
    """
    ex AS (SELECT l.id_item_venda_cf, l.id_item, m.data_movimento FROM ln l
           JOIN rc r ON r.id_venda_cf = l.id_venda_cf
           JOIN movimento_venda_terminal m ON m.id_movimento_venda_terminal = r.id_movimento_venda_terminal)
    """,
) + """
SELECT e.id_item, CAST(date_trunc('month', e.data_movimento) AS DATE) AS mes,
       CAST(count(DISTINCT e.id_item_venda_cf) AS BIGINT) AS linhas_devolvidas, CAST(count(*) AS BIGINT) AS vinculos,
       CAST(sum(n.quantidade) AS DECIMAL(18, 3)) AS quantidade_devolvida,
       CAST(sum(n.total_produto) AS DECIMAL(18, 2)) AS valor_devolvido
FROM dl JOIN ex e ON e.id_item_venda_cf = dl.a LEFT JOIN item_nfe n ON n.id_item_nfe = dl.b
GROUP BY 1, 2
"""

CANCELLATION_RATE_BY_ATTENDANT = _with(_BASE) + """
SELECT id_atendente, CAST(count(*) AS BIGINT) AS linhas, CAST(count_if(cancelado = 'S') AS BIGINT) AS canceladas,
       CAST(count_if(cancelado IS NULL OR cancelado NOT IN ('N', 'S')) AS BIGINT) AS indefinidas,
       canceladas / linhas AS taxa
FROM ln WHERE id_atendente IS NOT NULL GROUP BY 1
"""

LATE_ARRIVALS = _with(_BASE) + """
SELECT CAST(data_venda AS DATE) AS data_venda, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count_if(data_alteracao > data_venda + INTERVAL 24 HOURS) AS BIGINT) AS atrasadas,
       CAST(max(floor(date_diff('microsecond', data_venda, data_alteracao) / 1000000.0)) AS BIGINT) AS atraso_maximo_s
FROM ln WHERE data_venda IS NOT NULL GROUP BY 1
"""

SALE_DATE_MISMATCH = _with(_BASE) + """
SELECT m.id_empresa, m.data_movimento, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(*) FILTER (WHERE CAST(r.data_cupom AS DATE) <> m.data_movimento) AS BIGINT) AS cupom_outro_dia,
       CAST(count(*) FILTER (WHERE CAST(l.data_venda AS DATE) <> m.data_movimento) AS BIGINT) AS venda_outro_dia
FROM ln l JOIN rc r ON r.id_venda_cf = l.id_venda_cf
JOIN movimento_venda_terminal m ON m.id_movimento_venda_terminal = r.id_movimento_venda_terminal
WHERE m.data_movimento IS NOT NULL GROUP BY 1, 2
"""

STATION_ATTENDANT_ROSTER = _with(_BASE, _ACTIVE) + f"""
SELECT a.id_empresa, {_MES.replace('data_movimento', 'a.data_movimento')} AS mes, a.id_atendente, p.nome AS atendente,
       min(a.data_movimento) AS primeiro_dia, max(a.data_movimento) AS ultimo_dia,
       CAST(count(DISTINCT a.data_movimento) AS BIGINT) AS dias, CAST(count(*) AS BIGINT) AS linhas
FROM act a JOIN pessoa p ON p.id_pessoa = a.id_atendente
WHERE a.data_movimento IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

REFERENCE_SQL = {
    "station_attendant_roster": STATION_ATTENDANT_ROSTER,
    "product_daily_volume": PRODUCT_DAILY_VOLUME,
    "session_summary": SESSION_SUMMARY,
    "receipt_totals": RECEIPT_TOTALS,
    "discount_surcharge_summary": DISCOUNT_SURCHARGE_SUMMARY,
    "product_margin_monthly": PRODUCT_MARGIN_MONTHLY,
    "attendant_return_rate": ATTENDANT_RETURN_RATE,
    "station_daily_kpis": STATION_DAILY_KPIS,
    "top_attendants_by_volume": TOP_ATTENDANTS_BY_VOLUME,
    "top_products_by_gross": TOP_PRODUCTS_BY_GROSS,
    "hourly_sales_profile": HOURLY_SALES_PROFILE,
    "fuel_price_history": FUEL_PRICE_HISTORY,
    "fuel_price_changes": FUEL_PRICE_CHANGES,
    "fuel_mix_share": FUEL_MIX_SHARE,
    "returns_by_product": RETURNS_BY_PRODUCT,
    "cancellation_rate_by_attendant": CANCELLATION_RATE_BY_ATTENDANT,
    "late_arrivals": LATE_ARRIVALS,
    "sale_date_mismatch": SALE_DATE_MISMATCH,
}
