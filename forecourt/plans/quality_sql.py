"""Reference SQL of the data-quality jobs, for checking the Spark jobs."""

from __future__ import annotations

from ..sources.schemas import SCHEMAS, TABLE_NAMES
from .report_sql import _BASE, RETURN_TYPE, _with

_KEYS = {name: SCHEMAS[name].fields[0].name for name in TABLE_NAMES}

LOAD_SOURCES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, CAST(count(*) AS BIGINT) AS linhas, CAST(count(DISTINCT {k}) AS BIGINT) AS chaves,"
    f" CAST(coalesce(sum(DISTINCT CAST({k} AS DECIMAL(38, 0))), 0) AS DECIMAL(38, 0)) AS soma_chaves FROM {t}"
    for t, k in _KEYS.items()
)

KEY_UNIQUENESS_CHECK = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela,"
    f" CAST((SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) >= 2)) AS BIGINT) AS chaves_repetidas,"
    f" CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS BIGINT) AS linhas_extras,"
    f" CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS copias_identicas"
    for t, k in _KEYS.items()
)

DEDUPE_SALE_LINES = "SELECT DISTINCT * FROM item_venda_cf"

RECEIPT_CURRENT_STATE = """
SELECT r.id_venda_cf, r.id_movimento_venda_terminal, r.data_cupom, r.cancelada, r.data_alteracao, v.versoes
FROM (SELECT *, row_number() OVER (PARTITION BY id_venda_cf ORDER BY data_alteracao DESC) AS rn FROM venda_cf) r
JOIN (SELECT id_venda_cf, CAST(count(DISTINCT data_alteracao) AS BIGINT) AS versoes FROM venda_cf GROUP BY 1) v
  USING (id_venda_cf)
WHERE rn = 1
"""

QUARANTINE_SALE_LINES = """
SELECT id_item_venda_cf, motivos FROM (
  SELECT l.id_item_venda_cf, list_filter([
    CASE WHEN l.id_atendente IS NULL OR l.id_atendente NOT IN (SELECT id_pessoa FROM pessoa) THEN 'atendente_ausente' END,
    CASE WHEN (l.desconto + l.desconto_automatico + l.desconto_rateado + l.desconto_ajuste_rateado
               + l.desconto_automatico_rateado + l.desconto_fidelidade_rateado + l.acrescimo + l.acrescimo_automatico
               + l.acrescimo_rateado + l.acrescimo_ajuste_rateado + l.acrescimo_automatico_rateado) IS NULL
         THEN 'componente_nulo' END,
    CASE WHEN l.id_venda_cf NOT IN (SELECT id_venda_cf FROM venda_cf) THEN 'cupom_ausente' END,
    CASE WHEN l.data_venda IS NULL THEN 'data_nula' END,
    CASE WHEN l.id_movimento_estoque IS NOT NULL
          AND l.id_movimento_estoque NOT IN (SELECT id_movimento_estoque FROM movimento_estoque) THEN 'estoque_ausente' END,
    CASE WHEN l.cancelado IS NULL OR l.cancelado NOT IN ('N', 'S') THEN 'flag_invalida' END,
    CASE WHEN l.id_item NOT IN (SELECT id_item FROM item) THEN 'item_ausente' END,
    CASE WHEN l.quantidade IS NULL OR l.quantidade = 0 THEN 'quantidade_invalida' END,
    CASE WHEN l.total_bruto IS NULL THEN 'total_nulo' END
  ], lambda x: x IS NOT NULL) AS motivos
  FROM (SELECT DISTINCT * FROM item_venda_cf) l)
WHERE len(motivos) > 0
"""


def _dangling(name: str, source: str, col: str, target: str, target_col: str) -> str:
    return (
        f"SELECT '{name}' AS relacao,"
        f" CAST(count_if(s.v IS NOT NULL AND s.v NOT IN (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)) AS BIGINT) AS pendentes,"
        f" CAST(count_if(s.v IS NULL) AS BIGINT) AS nulos FROM (SELECT {col} AS v FROM {source}) s"
    )


REFERENTIAL_INTEGRITY_REPORT = _with(
    _BASE,
    f"""
    dl AS (SELECT DISTINCT id_chave_registro_a, id_chave_registro_b FROM sis_referencia_registro
           WHERE tipo_referencia = {RETURN_TYPE})
    """,
) + "\nUNION ALL\n".join(
    [
        _dangling("sessao_empresa", "(SELECT DISTINCT * FROM movimento_venda_terminal)", "id_empresa", "sis_empresa", "id_empresa"),
        _dangling("cupom_sessao", "rc", "id_movimento_venda_terminal", "movimento_venda_terminal", "id_movimento_venda_terminal"),
        _dangling("linha_cupom", "ln", "id_venda_cf", "venda_cf", "id_venda_cf"),
        _dangling("linha_item", "ln", "id_item", "item", "id_item"),
        _dangling("linha_atendente", "ln", "id_atendente", "pessoa", "id_pessoa"),
        _dangling("linha_estoque", "ln", "id_movimento_estoque", "movimento_estoque", "id_movimento_estoque"),
        _dangling("item_categoria", "(SELECT DISTINCT * FROM item)", "id_categoria_item", "categoria_item", "id_categoria_item"),
        _dangling("item_unidade", "(SELECT DISTINCT * FROM item)", "id_unidade_medida", "unidade_medida", "id_unidade_medida"),
        _dangling("categoria_pai", "(SELECT DISTINCT * FROM categoria_item)", "id_categoria_item_pai", "categoria_item", "id_categoria_item"),
        _dangling("devolucao_linha", "dl", "id_chave_registro_a", "item_venda_cf", "id_item_venda_cf"),
        _dangling("devolucao_nfe", "dl", "id_chave_registro_b", "item_nfe", "id_item_nfe"),
    ]
)

# Walk up from every category, stopping at a NULL parent, a missing parent,
# the start itself, or after more steps than there are categories.
CATEGORY_CYCLE_CHECK = """
WITH RECURSIVE walk(start, cur, steps) AS (
  SELECT id_categoria_item, id_categoria_item_pai, 1 FROM categoria_item
  UNION ALL
  SELECT w.start, c.id_categoria_item_pai, w.steps + 1
  FROM walk w JOIN categoria_item c ON c.id_categoria_item = w.cur
  WHERE w.cur <> w.start AND w.steps <= (SELECT count(*) FROM categoria_item)
)
SELECT start AS id_categoria_item,
       CASE WHEN bool_or(cur = start) THEN 'ciclo'
            WHEN bool_or(cur IS NOT NULL AND cur NOT IN (SELECT id_categoria_item FROM categoria_item)) THEN 'pai_ausente'
            ELSE 'abaixo_de_ciclo' END AS problema
FROM walk GROUP BY start
HAVING NOT bool_or(cur IS NULL)
"""

CATEGORY_PATHS = """
WITH RECURSIVE p(id_categoria_item, raiz, nivel, caminho) AS (
  SELECT id_categoria_item, id_categoria_item, 1, [id_categoria_item] FROM categoria_item WHERE id_categoria_item_pai IS NULL
  UNION ALL
  SELECT c.id_categoria_item, p.raiz, p.nivel + 1, list_append(p.caminho, c.id_categoria_item)
  FROM categoria_item c JOIN p ON c.id_categoria_item_pai = p.id_categoria_item
)
SELECT id_categoria_item, raiz, CAST(nivel AS INTEGER) AS nivel, caminho FROM p
"""

FLAG_VALUE_PROFILE = """
SELECT 'venda_cf' AS tabela, cancelada AS valor, CAST(count(*) AS BIGINT) AS linhas,
       coalesce(cancelada IN ('N', 'S'), false) AS valida
FROM (SELECT DISTINCT * FROM venda_cf) GROUP BY cancelada
UNION ALL
SELECT 'item_venda_cf', cancelado, CAST(count(*) AS BIGINT), coalesce(cancelado IN ('N', 'S'), false)
FROM (SELECT DISTINCT * FROM item_venda_cf) GROUP BY cancelado
"""

DANGLING_RETURN_LINKS = f"""
SELECT id_chave_registro_a, id_chave_registro_b, CAST(count(*) AS BIGINT) AS copias,
       id_chave_registro_a IN (SELECT id_item_venda_cf FROM item_venda_cf) AS linha_existe
FROM sis_referencia_registro
WHERE tipo_referencia = {RETURN_TYPE} AND id_chave_registro_b NOT IN (SELECT id_item_nfe FROM item_nfe)
GROUP BY 1, 2
"""

_ATTENDANTS = """
att AS (
  SELECT p.id_pessoa, p.nome, count(DISTINCT l.id_item_venda_cf) AS linhas
  FROM pessoa p JOIN item_venda_cf l ON l.id_atendente = p.id_pessoa GROUP BY 1, 2
)
"""

NAMESAKE_ATTENDANTS = _with(_ATTENDANTS) + """
SELECT nome AS atendente, CAST(count(*) AS BIGINT) AS ids, CAST(sum(linhas) AS BIGINT) AS linhas
FROM att WHERE nome IS NOT NULL GROUP BY nome HAVING count(*) >= 2
"""

ATTENDANT_NAME_VARIANTS = _with(_ATTENDANTS) + """
SELECT forma, CAST(count(DISTINCT nome) AS BIGINT) AS variantes, CAST(count(DISTINCT id_pessoa) AS BIGINT) AS ids
FROM (SELECT id_pessoa, nome, lower(regexp_replace(trim(nfc_normalize(nome)), '\\s+', ' ', 'g')) AS forma
      FROM att WHERE nome IS NOT NULL)
GROUP BY forma HAVING count(DISTINCT nome) >= 2
"""

REFERENCE_SQL = {
    "load_sources": LOAD_SOURCES,
    "source_tables": LOAD_SOURCES,
    "key_uniqueness_check": KEY_UNIQUENESS_CHECK,
    "dedupe_sale_lines": DEDUPE_SALE_LINES,
    "receipt_current_state": RECEIPT_CURRENT_STATE,
    "quarantine_sale_lines": QUARANTINE_SALE_LINES,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT,
    "category_cycle_check": CATEGORY_CYCLE_CHECK,
    "category_paths": CATEGORY_PATHS,
    "flag_value_profile": FLAG_VALUE_PROFILE,
    "dangling_return_links": DANGLING_RETURN_LINKS,
    "namesake_attendants": NAMESAKE_ATTENDANTS,
    "attendant_name_variants": ATTENDANT_NAME_VARIANTS,
}
