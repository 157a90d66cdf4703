"""Reference SQL (DuckDB) of the category index, split fills and invoice candidates."""

from __future__ import annotations

from .report_sql import _BASE, _PRODUCTS, _SUBTREE, RETURN_TYPE

CATEGORY_INDEX = """
WITH RECURSIVE walk AS (
  SELECT id_categoria_item AS id, [id_categoria_item] AS path FROM categoria_item WHERE id_categoria_item_pai IS NULL
  UNION ALL
  SELECT c.id_categoria_item, list_append(w.path, c.id_categoria_item) FROM categoria_item c JOIN walk w ON c.id_categoria_item_pai = w.id
),
numbered AS (SELECT id, path, row_number() OVER (ORDER BY path) AS inicio FROM walk)
SELECT a.id AS id_categoria_item, a.inicio, max(b.inicio) AS fim
FROM numbered a JOIN numbered b ON list_contains(b.path, a.id) GROUP BY a.id, a.inicio
"""

_ACTIVE = """
active AS (
  SELECT l.*, r.id_movimento_venda_terminal, m.id_empresa, m.data_movimento
  FROM ln l JOIN rc r ON r.id_venda_cf = l.id_venda_cf
  JOIN movimento_venda_terminal m ON m.id_movimento_venda_terminal = r.id_movimento_venda_terminal
  WHERE l.cancelado = 'N' AND r.cancelada = 'N'
)
"""

SPLIT_FILL_SUSPECTS = f"""
WITH RECURSIVE {_SUBTREE}, {_PRODUCTS}, {_BASE}, {_ACTIVE},
sold AS (SELECT * FROM active WHERE id_item IN (SELECT id_item FROM prod) AND id_atendente IS NOT NULL AND data_venda IS NOT NULL),
starts AS (
  SELECT s.* FROM sold s WHERE NOT EXISTS (
    SELECT 1 FROM sold o WHERE o.id_atendente = s.id_atendente AND o.id_movimento_venda_terminal = s.id_movimento_venda_terminal
      AND o.id_item = s.id_item AND o.data_venda < s.data_venda AND o.data_venda >= s.data_venda - INTERVAL 5 MINUTE)
),
series AS (
  SELECT s.*, (SELECT max(b.data_venda) FROM starts b WHERE b.id_atendente = s.id_atendente AND b.id_item = s.id_item
               AND b.id_movimento_venda_terminal = s.id_movimento_venda_terminal AND b.data_venda <= s.data_venda) AS inicio
  FROM sold s
)
SELECT id_atendente, id_movimento_venda_terminal, id_item, inicio, max(data_venda) AS fim, count(*) AS linhas,
       count(*) FILTER (quantidade >= 20) AS grandes, count(DISTINCT id_venda_cf) AS cupons, CAST(sum(quantidade) AS DECIMAL(18, 3)) AS quantidade
FROM series GROUP BY id_atendente, id_movimento_venda_terminal, id_item, inicio HAVING grandes >= 2
"""

RETURN_INVOICE_CANDIDATES = f"""
WITH links AS (SELECT DISTINCT id_chave_registro_a AS a, id_chave_registro_b AS b FROM sis_referencia_registro WHERE tipo_referencia = {RETURN_TYPE}),
open AS (
  SELECT k.a, k.b, l.quantidade AS q, l.total_bruto AS v, CAST(l.data_venda AS DATE) AS venda
  FROM links k JOIN (SELECT DISTINCT * FROM item_venda_cf) l ON l.id_item_venda_cf = k.a
  WHERE k.b NOT IN (SELECT id_item_nfe FROM item_nfe) AND l.quantidade > 0 AND l.total_bruto > 0
),
ranked AS (
  SELECT o.a, o.b, n.id_item_nfe, date_diff('day', o.venda, e.data_emissao) AS dias,
         row_number() OVER (PARTITION BY o.a, o.b ORDER BY date_diff('day', o.venda, e.data_emissao), n.quantidade DESC, n.id_item_nfe) AS posicao
  FROM open o JOIN item_nfe n ON n.quantidade > 0 AND n.quantidade <= o.q
   AND abs(CAST(n.total_produto * 100 AS HUGEINT) * CAST(o.q * 1000 AS HUGEINT) - CAST(n.quantidade * 1000 AS HUGEINT) * CAST(o.v * 100 AS HUGEINT)) * 100
       <= CAST(n.quantidade * 1000 AS HUGEINT) * CAST(o.v * 100 AS HUGEINT)
  JOIN item_nfe_emissao e ON e.id_item_nfe = n.id_item_nfe AND e.data_emissao BETWEEN o.venda AND o.venda + 90
  WHERE n.id_item_nfe NOT IN (SELECT b FROM links)
)
SELECT a AS id_chave_registro_a, b AS id_chave_registro_b, CAST(posicao AS INTEGER) AS posicao, id_item_nfe, CAST(dias AS INTEGER) AS dias
FROM ranked WHERE posicao <= 3
"""

REFERENCE_SQL = {
    "category_index": CATEGORY_INDEX,
    "split_fill_suspects": SPLIT_FILL_SUSPECTS,
    "return_invoice_candidates": RETURN_INVOICE_CANDIDATES,
}
