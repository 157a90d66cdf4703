"""Reference SQL (DuckDB) of totals over time: every moment is evaluated on its own.

``moments`` holds the moments; at each the latest receipt versions, the lines and the
returns known by then are totalled from scratch, and neighbouring moments subtracted.
"""

from __future__ import annotations

from .report_sql import _PRODUCTS, _SUBTREE, RETURN_TYPE


def _states(moments: str, seen: str, returns: str, lines: str = "TRUE") -> str:
    """Totals per moment and attendant's day; ``seen`` tests an arrival ``x``, ``returns`` a link, ``lines`` a line."""
    return f"""
WITH RECURSIVE {_SUBTREE}, {_PRODUCTS},
moments AS ({moments}),
ln AS (SELECT DISTINCT * FROM item_venda_cf),
receipts AS (
  SELECT * FROM (
    SELECT m.moment, r.*, row_number() OVER (PARTITION BY m.moment, r.id_venda_cf ORDER BY r.data_alteracao DESC) AS rn
    FROM moments m JOIN venda_cf r ON {seen.replace("x", "r.data_alteracao")}) WHERE rn = 1
),
links AS (
  SELECT m.moment, k.id_chave_registro_a AS a, n.quantidade AS rq
  FROM moments m CROSS JOIN sis_referencia_registro k
  LEFT JOIN item_nfe n ON n.id_item_nfe = k.id_chave_registro_b
  {returns}
  AND k.tipo_referencia = {RETURN_TYPE}
),
per_line AS (SELECT moment, a, sum(1) AS k, count(rq) AS n, sum(rq) AS rq FROM links GROUP BY moment, a),
facts AS (
  SELECT r.moment, l.id_atendente AS id_pessoa, s.id_empresa, s.data_movimento, l.id_item,
         CASE WHEN q.a IS NULL THEN l.quantidade WHEN q.n > 0 THEN q.n * l.quantidade - q.rq END AS qty
  FROM receipts r
  JOIN ln l ON l.id_venda_cf = r.id_venda_cf AND {seen.replace("x", "l.data_alteracao").replace("m.moment", "r.moment")}
  JOIN movimento_venda_terminal s ON s.id_movimento_venda_terminal = r.id_movimento_venda_terminal
  JOIN sis_empresa e ON e.id_empresa = s.id_empresa
  JOIN pessoa p ON p.id_pessoa = l.id_atendente
  LEFT JOIN per_line q ON q.a = l.id_item_venda_cf AND q.moment = r.moment
  WHERE s.data_movimento BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND CAST(r.data_cupom AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND CAST(l.data_venda AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
    AND l.cancelado = 'N' AND r.cancelada = 'N' AND l.id_item IN (SELECT id_item FROM prod)
    AND {lines}
),
totals AS (
  SELECT moment, id_pessoa, id_empresa, data_movimento, count(*) AS linhas, count(*) FILTER (qty >= 20) AS contador,
         coalesce(sum(qty) FILTER (id_item = 12577), 0) AS total_gca, coalesce(sum(qty) FILTER (id_item = 12578), 0) AS total_gc,
         coalesce(sum(qty) FILTER (id_item = 12576), 0) AS total_et, coalesce(sum(qty), 0) AS total_geral
  FROM facts GROUP BY ALL
),
spine AS (SELECT * FROM moments CROSS JOIN (SELECT DISTINCT id_pessoa, id_empresa, data_movimento FROM totals)),
"""


def _steps(values: dict[str, str]) -> str:
    """Each value at a moment minus the one before, for every group."""
    cells = ", ".join(
        f"coalesce({x}, 0) - coalesce(lag(coalesce({x}, 0)) OVER g, 0) AS {name}" for name, x in values.items()
    )
    return f"""steps AS (
  SELECT s.moment, s.id_pessoa, s.id_empresa, s.data_movimento, {cells}
  FROM spine s LEFT JOIN totals t USING (moment, id_pessoa, id_empresa, data_movimento)
  WINDOW g AS (PARTITION BY s.id_pessoa, s.id_empresa, s.data_movimento ORDER BY s.moment)
)
"""


_TOTALS = {
    "linhas": "BIGINT", "contador": "BIGINT", "total_gca": "DECIMAL(18, 3)", "total_gc": "DECIMAL(18, 3)",
    "total_et": "DECIMAL(18, 3)", "total_geral": "DECIMAL(18, 3)",
}

_ARRIVAL_DAYS = "SELECT DISTINCT CAST(data_alteracao AS DATE) AS moment FROM (SELECT data_alteracao FROM venda_cf UNION SELECT data_alteracao FROM item_venda_cf)"

DAILY_TOTALS_CHANGES = (
    _states(
        _ARRIVAL_DAYS,
        "CAST(x AS DATE) <= m.moment",
        "WHERE TRUE",
    )
    + _steps({name: name for name in _TOTALS})
    + f"SELECT moment AS chegada, id_pessoa, id_empresa, data_movimento, {', '.join(f'CAST({name} AS {kind}) AS {name}' for name, kind in _TOTALS.items())}"
    + f" FROM steps WHERE {' OR '.join(f'{name} <> 0' for name in _TOTALS)}"
)

COMMISSION_SETTLEMENT_LEDGER = (
    _states(
        "SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS DATE) AS moment",
        "x < m.moment",
        "LEFT JOIN item_nfe_emissao i ON i.id_item_nfe = k.id_chave_registro_b WHERE (i.data_emissao IS NULL OR i.data_emissao < m.moment)",
    )
    + _steps({
        "carro": "CASE WHEN contador >= 10 THEN 3 ELSE 0 END",
        "comb": "CASE WHEN greatest(total_gca, total_gc, total_et) >= 200 THEN 3 ELSE 0 END",
        "geral": "CASE WHEN total_geral >= 500 THEN 3 ELSE 0 END",
    })
    + "SELECT moment AS fechamento, id_pessoa, id_empresa, data_movimento, meta, CAST(valor AS DECIMAL(18, 2)) AS valor"
    + " FROM (UNPIVOT steps ON carro, comb, geral INTO NAME meta VALUE valor) WHERE valor <> 0"
)

# Every night's reports in full, compared with those of the night before.
NIGHTLY_REPORT_RUN = (
    _states(
        _ARRIVAL_DAYS,
        "CAST(x AS DATE) <= m.moment",
        "WHERE TRUE",
        "date_trunc('month', r.data_cupom) = date_trunc('month', s.data_movimento) AND date_trunc('month', l.data_venda) = date_trunc('month', s.data_movimento)",
    )
    + """days AS (
  SELECT moment, id_empresa, nome AS atendente, data_movimento, sum(linhas) AS linhas, sum(contador) >= 10 AS car,
         greatest(sum(total_gca), sum(total_gc), sum(total_et)) >= 200 AS comb, sum(total_geral) >= 500 AS ger
  FROM totals JOIN pessoa USING (id_pessoa) GROUP BY moment, id_empresa, nome, data_movimento
),
cells AS (
  SELECT m.moment, k.*, coalesce(d.linhas, 0) AS linhas, unnest([coalesce(car, false), coalesce(comb, false), coalesce(ger, false)]) AS marca,
         unnest(['car', 'comb', 'ger']) AS calendario
  FROM moments m CROSS JOIN (SELECT DISTINCT id_empresa, atendente, data_movimento FROM days) k
  LEFT JOIN days d ON d.moment = m.moment AND d.id_empresa = k.id_empresa AND d.data_movimento = k.data_movimento AND d.atendente IS NOT DISTINCT FROM k.atendente
),
compared AS (
  SELECT *, lag(marca, 1, false) OVER (PARTITION BY id_empresa, atendente, data_movimento, calendario ORDER BY moment) AS antes FROM cells
),
people AS (
  SELECT moment, id_empresa, CAST(date_trunc('month', data_movimento) AS DATE) AS mes, atendente, sum(linhas) > 0 AS presente,
         count(*) FILTER (marca) AS marcas, count(*) FILTER (marca AND NOT antes) AS novas, count(*) FILTER (antes AND NOT marca) AS retiradas
  FROM compared GROUP BY ALL
),
reports AS (
  SELECT *, presente <> lag(presente, 1, false) OVER (PARTITION BY id_empresa, mes, atendente ORDER BY moment) AS outra FROM people
)
SELECT moment AS noite, id_empresa, mes, count(*) FILTER (presente) AS atendentes, CAST(sum(marcas) AS BIGINT) AS marcas,
       CAST(sum(novas) AS BIGINT) AS novas, CAST(sum(retiradas) AS BIGINT) AS retiradas
FROM reports GROUP BY ALL HAVING bool_or(outra) OR sum(novas) + sum(retiradas) > 0
"""
)

REFERENCE_SQL = {
    "nightly_report_run": NIGHTLY_REPORT_RUN,
    "daily_totals_changes": DAILY_TOTALS_CHANGES,
    "commission_settlement_ledger": COMMISSION_SETTLEMENT_LEDGER,
}
