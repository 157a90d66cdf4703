"""Reference SQL of the report analyses, for checking the Spark jobs.

Built from the same report fragments as ``report_sql``: ``lines`` are the
labelled report lines and ``awards`` the attendant-day awards with the
default parameters.
"""

from __future__ import annotations

from .report_sql import _AWARDS, _BASE, _CHAIN, _NET, _PRODUCTS, _SUBTREE, _totals, _valid, _with

_REPORT = _with(*_CHAIN, _totals(), _AWARDS)

ATTENDANT_MONTHLY_SUMMARY = _with(_BASE, _SUBTREE, _PRODUCTS, _valid(company="TRUE", end="2024-03-31"), _NET) + """
SELECT id_pessoa, nome_empresa, CAST(date_trunc('month', data_movimento) AS DATE) AS mes,
       CAST(count(*) AS BIGINT) AS linhas, CAST(count_if(quantidade >= 20) AS BIGINT) AS grandes,
       CAST(sum(quantidade) AS DECIMAL(18, 3)) AS quantidade, CAST(sum(total_bruto) AS DECIMAL(18, 2)) AS total_bruto,
       CAST(count(DISTINCT data_movimento) AS BIGINT) AS dias
FROM lines GROUP BY 1, 2, 3
"""


def _month_awards(start: str, end: str) -> str:
    return (
        "(" + _with(_BASE, _SUBTREE, _PRODUCTS, _valid(start=start, end=end), _NET, _totals(), _AWARDS)
        + f"SELECT atendente, DATE '{start}' AS mes, comissao_carro, comissao_comb, comissao_geral FROM awards)"
    )


COMMISSION_PAYOUT_MONTHLY = f"""
SELECT atendente, mes, CAST(count(*) AS BIGINT) AS dias,
       CAST(sum((comissao_carro <> 0)::INT + (comissao_comb <> 0)::INT + (comissao_geral <> 0)::INT) AS BIGINT) AS premios,
       CAST(sum(comissao_carro + comissao_comb + comissao_geral) AS DECIMAL(18, 2)) AS valor
FROM ({_month_awards('2024-01-01', '2024-01-31')}
      UNION ALL {_month_awards('2024-02-01', '2024-02-29')}
      UNION ALL {_month_awards('2024-03-01', '2024-03-31')})
GROUP BY 1, 2
"""

TARGET_HIT_RATES = _REPORT + """
SELECT meta, CAST(count(*) AS BIGINT) AS dias, CAST(count_if(v > 0) AS BIGINT) AS atingidos,
       CASE WHEN count(*) > 0 THEN count_if(v > 0) / count(*) END AS taxa
FROM (SELECT 'carro' AS meta, comissao_carro AS v FROM awards
      UNION ALL SELECT 'comb', comissao_comb FROM awards
      UNION ALL SELECT 'geral', comissao_geral FROM awards)
RIGHT JOIN (VALUES ('carro'), ('comb'), ('geral')) m(meta) USING (meta)
GROUP BY meta
"""

AWARD_SENSITIVITY = _REPORT + """
SELECT CAST(t.t AS INTEGER) AS total_target,
       CAST(count(a.total_geral) AS BIGINT) AS atingidos,
       CAST(count(DISTINCT a.atendente) + max(CASE WHEN a.total_geral IS NOT NULL AND a.atendente IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS atendentes
FROM range(100, 1001, 100) t(t) LEFT JOIN awards a ON a.total_geral >= t.t
GROUP BY 1
"""

LINE_MARGIN = _with(*_CHAIN) + """
SELECT id_item_venda_cf, CAST(total_bruto - desconto + acrescimo - custo AS DECIMAL(18, 2)) AS margem FROM lines
"""

UNPRICED_SALE_LINES = _with(*_CHAIN) + """
SELECT v.id_item_venda_cf,
       CASE WHEN v.quantidade IS NULL THEN 'quantidade_nula'
            WHEN v.quantidade = 0 THEN 'quantidade_zero'
            WHEN (v.desconto + v.desconto_automatico + v.desconto_rateado + v.desconto_ajuste_rateado
                  + v.desconto_automatico_rateado + v.desconto_fidelidade_rateado + v.acrescimo + v.acrescimo_automatico
                  + v.acrescimo_rateado + v.acrescimo_ajuste_rateado + v.acrescimo_automatico_rateado) IS NULL THEN 'componente_nulo'
            WHEN v.total_bruto IS NULL THEN 'total_nulo' END AS motivo
FROM valid v JOIN lines l USING (id_item_venda_cf) WHERE l.preco_unit IS NULL
"""

ATTENDANT_RUNNING_TOTALS = _with(*_CHAIN) + """
SELECT id_pessoa, data_movimento, CAST(q AS DECIMAL(18, 3)) AS quantidade,
       CAST(sum(q) OVER (PARTITION BY id_pessoa ORDER BY data_movimento ROWS UNBOUNDED PRECEDING) AS DECIMAL(18, 3)) AS acumulado
FROM (SELECT id_pessoa, data_movimento, sum(quantidade) AS q FROM lines GROUP BY 1, 2)
"""

FIRST_TARGET_DAY = _REPORT + """
SELECT atendente, meta, CAST(min(dia) AS INTEGER) AS primeiro_dia, CAST(count(*) AS BIGINT) AS dias
FROM (SELECT atendente, 'carro' AS meta, dia, comissao_carro AS v FROM awards
      UNION ALL SELECT atendente, 'comb', dia, comissao_comb FROM awards
      UNION ALL SELECT atendente, 'geral', dia, comissao_geral FROM awards)
WHERE v > 0 GROUP BY 1, 2
"""

AWARD_STREAKS = _REPORT + """
SELECT atendente, CAST(len AS INTEGER) AS maior_sequencia, CAST(start AS INTEGER) AS inicio, CAST(total AS BIGINT) AS dias_atingidos
FROM (
  SELECT atendente, len, start, sum(len) OVER (PARTITION BY atendente) AS total,
         row_number() OVER (PARTITION BY atendente ORDER BY len DESC, start) AS pos
  FROM (SELECT atendente, grp, count(*) AS len, min(dia) AS start
        FROM (SELECT atendente, dia, dia - row_number() OVER (PARTITION BY atendente ORDER BY dia) AS grp
              FROM (SELECT DISTINCT atendente, dia FROM awards WHERE comissao_geral > 0))
        GROUP BY 1, 2))
WHERE pos = 1
"""

UNUSUAL_ATTENDANT_DAYS = _REPORT + """
SELECT a.atendente, a.dia, a.nome_empresa, a.total_geral, (CAST(a.total_geral AS DOUBLE) - s.m) / s.s AS z
FROM awards a JOIN (
  SELECT nome_empresa, avg(CAST(total_geral AS DOUBLE)) AS m, stddev_pop(CAST(total_geral AS DOUBLE)) AS s
  FROM awards WHERE total_geral IS NOT NULL GROUP BY 1) s ON a.nome_empresa IS NOT DISTINCT FROM s.nome_empresa
WHERE a.total_geral IS NOT NULL AND s.s > 0 AND CAST(a.total_geral AS DOUBLE) > s.m + 3 * s.s
"""

CATEGORY_SALES_ROLLUP = _with(
    *_CHAIN,
    """
    paths(id_categoria_item, path) AS (
      SELECT id_categoria_item, [id_categoria_item] FROM categoria_item WHERE id_categoria_item = 399
      UNION ALL
      SELECT c.id_categoria_item, list_append(p.path, c.id_categoria_item)
      FROM categoria_item c JOIN paths p ON c.id_categoria_item_pai = p.id_categoria_item
      WHERE len(p.path) < 64
    )
    """,
) + """
SELECT s.id_categoria_item, c.denominacao, CAST(s.nivel AS INTEGER) AS nivel,
       CAST(count(x.id_item_venda_cf) AS BIGINT) AS linhas,
       CAST(sum(x.quantidade) AS DECIMAL(18, 3)) AS quantidade, CAST(sum(x.total_bruto) AS DECIMAL(18, 2)) AS total_bruto
FROM sub s JOIN categoria_item c USING (id_categoria_item)
LEFT JOIN (SELECT l.id_item_venda_cf, l.quantidade, l.total_bruto, p.path
           FROM lines l JOIN item i ON i.id_item = l.id_item JOIN paths p ON p.id_categoria_item = i.id_categoria_item) x
  ON list_contains(x.path, s.id_categoria_item)
GROUP BY 1, 2, 3
"""

REFERENCE_SQL = {
    "attendant_monthly_summary": ATTENDANT_MONTHLY_SUMMARY,
    "commission_payout_monthly": COMMISSION_PAYOUT_MONTHLY,
    "target_hit_rates": TARGET_HIT_RATES,
    "award_sensitivity": AWARD_SENSITIVITY,
    "line_margin": LINE_MARGIN,
    "unpriced_sale_lines": UNPRICED_SALE_LINES,
    "attendant_running_totals": ATTENDANT_RUNNING_TOTALS,
    "first_target_day": FIRST_TARGET_DAY,
    "award_streaks": AWARD_STREAKS,
    "unusual_attendant_days": UNUSUAL_ATTENDANT_DAYS,
    "category_sales_rollup": CATEGORY_SALES_ROLLUP,
}
