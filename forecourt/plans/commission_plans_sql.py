"""Reference SQL (DuckDB) of the jobs over stored commission plans: every plan joined with every line."""

from __future__ import annotations

from .report_sql import _BASE, _PRODUCTS, _SUBTREE, RETURN_TYPE, _valid

_ALL_PRODUCTS = _PRODUCTS.replace("i.id_item BETWEEN 12576 AND 12586\n    AND ", "")

# Lines of all stations and dates that each plan covers.
_COVERED = """
covered AS (
  SELECT c.*, l.id_item_venda_cf, l.id_item, l.quantidade, m.data_movimento, p.nome AS atendente
  FROM plano_comissao c
  JOIN movimento_venda_terminal m ON m.id_empresa = c.id_empresa AND m.data_movimento BETWEEN c.data_inicial AND c.data_final
  JOIN sis_empresa e ON e.id_empresa = m.id_empresa
  JOIN rc r ON r.id_movimento_venda_terminal = m.id_movimento_venda_terminal
   AND CAST(r.data_cupom AS DATE) BETWEEN c.data_inicial AND c.data_final AND r.cancelada = 'N'
  JOIN ln l ON l.id_venda_cf = r.id_venda_cf
   AND CAST(l.data_venda AS DATE) BETWEEN c.data_inicial AND c.data_final AND l.cancelado = 'N'
  JOIN pessoa p ON p.id_pessoa = l.id_atendente
  WHERE list_contains(c.itens, l.id_item) AND l.id_item IN (SELECT id_item FROM prod)
)
"""


def _cells(hit: str) -> str:
    return f"[CASE WHEN list_contains(list(dia) FILTER ({hit}), d) THEN 'X' END FOR d IN range(1, 32)]"


COMMISSION_REPORT_BY_PLAN = f"""
WITH RECURSIVE {_SUBTREE}, {_ALL_PRODUCTS}, {_BASE}, {_COVERED},
per_line AS (
  SELECT k.id_chave_registro_a AS a, count(n.quantidade) AS n, sum(n.quantidade) AS rq
  FROM sis_referencia_registro k LEFT JOIN item_nfe n ON n.id_item_nfe = k.id_chave_registro_b
  WHERE k.tipo_referencia = {RETURN_TYPE} GROUP BY 1
),
net AS (
  SELECT c.* EXCLUDE (quantidade), extract(day FROM data_movimento) AS dia,
         CASE WHEN q.a IS NULL THEN c.quantidade WHEN q.n > 0 THEN q.n * c.quantidade - q.rq END AS qty
  FROM covered c LEFT JOIN per_line q ON q.a = c.id_item_venda_cf
),
fuels AS (
  SELECT n.id_plano_comissao, n.atendente, n.dia, f.id AS fuel, sum(CASE WHEN n.id_item = f.id THEN n.qty ELSE 0 END) AS volume
  FROM net n JOIN (SELECT DISTINCT id_plano_comissao, unnest(combustiveis) AS id FROM plano_comissao) f
    ON f.id_plano_comissao = n.id_plano_comissao AND f.id IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT n.id_plano_comissao, n.atendente, n.dia, any_value(n.valor_premiacao) AS premio,
         count(*) FILTER (n.qty >= n.quantidade_litro) >= any_value(n.quantidade_carro) AS carro,
         coalesce(sum(n.qty) >= any_value(n.volume_total), FALSE) AS total,
         coalesce((SELECT max(f.volume) FROM fuels f WHERE f.id_plano_comissao = n.id_plano_comissao
                   AND f.atendente IS NOT DISTINCT FROM n.atendente AND f.dia = n.dia) >= any_value(n.volume_combustivel), FALSE) AS comb
  FROM net n GROUP BY n.id_plano_comissao, n.atendente, n.dia
)
SELECT id_plano_comissao, atendente, {_cells("total AND premio > 0")} AS ger, {_cells("carro AND premio > 0")} AS car, {_cells("comb AND premio > 0")} AS comb
FROM days GROUP BY id_plano_comissao, atendente
"""

PLAN_COVERAGE = f"""
WITH RECURSIVE {_SUBTREE}, {_PRODUCTS}, {_BASE}, {_valid(company="TRUE", end="2024-03-31")}, {_COVERED},
per_line AS (
  SELECT v.id_empresa, v.id_item, CAST(date_trunc('month', v.data_movimento) AS DATE) AS mes, v.id_item_venda_cf, v.quantidade,
         list(DISTINCT c.id_plano_comissao) FILTER (c.id_plano_comissao IS NOT NULL) AS ids
  FROM valid v LEFT JOIN covered c ON c.id_item_venda_cf = v.id_item_venda_cf GROUP BY ALL
)
SELECT id_empresa, id_item, mes, count(*) AS linhas, count(*) FILTER (ids IS NULL) AS sem_plano, count(*) FILTER (len(ids) > 1) AS varios_planos,
       CAST(coalesce(sum(quantidade) FILTER (ids IS NULL), 0) AS DECIMAL(18, 3)) AS quantidade_sem_plano,
       list_sort(list_distinct(flatten(list(coalesce(ids, []))))) AS planos
FROM per_line GROUP BY id_empresa, id_item, mes
"""

REFERENCE_SQL = {
    "commission_report_by_plan": COMMISSION_REPORT_BY_PLAN,
    "plan_coverage": PLAN_COVERAGE,
}
