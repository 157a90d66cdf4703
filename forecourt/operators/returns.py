"""Netting sale lines against the return-invoice lines linked to them.

Instead of joining every link to its sale line and grouping the fan-out back
to one row per line, the links are summarised per sale line first (a small
aggregation over the link and invoice tables) and that summary is joined to
the lines once.  For a line with ``k`` links of which ``m`` resolve to a
return value, the fan-out sum ``Σ (q − r)`` over the links, skipping NULL
terms, equals ``m·q − Σ r``; it is NULL when ``m`` is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..params import RETURN_LINK_TYPE


def return_links(links: DataFrame, link_type: str = RETURN_LINK_TYPE, distinct: bool = False) -> DataFrame:
    """``(id_item_venda_cf, id_item_nfe)`` for links of exactly ``link_type``.

    Repeated link rows each count unless ``distinct``.
    """
    out = links.where(F.col("tipo_referencia") == link_type).select(
        F.col("id_chave_registro_a").alias("id_item_venda_cf"),
        F.col("id_chave_registro_b").alias("id_item_nfe"),
    )
    return out.distinct() if distinct else out


def return_summary(
    links: DataFrame,
    invoice_lines: DataFrame,
    link_type: str = RETURN_LINK_TYPE,
    distinct_links: bool = False,
) -> DataFrame:
    """Per linked sale line: links, resolved links and sums of the returned values.

    Columns: ``id_item_venda_cf``, ``vinculos`` (links), ``n_qtd`` / ``ret_qtd``
    (links with a non-NULL returned quantity and their sum), ``n_val`` /
    ``ret_val`` (same for the returned amount).
    """
    returned = invoice_lines.select(
        "id_item_nfe",
        F.col("quantidade").alias("_rq"),
        F.col("total_produto").alias("_rv"),
    )
    joined = return_links(links, link_type, distinct_links).join(returned, "id_item_nfe", "left")
    return joined.groupBy("id_item_venda_cf").agg(
        F.count(F.lit(1)).alias("vinculos"),
        F.count("_rq").alias("n_qtd"),
        F.sum("_rq").alias("ret_qtd"),
        F.count("_rv").alias("n_val"),
        F.sum("_rv").alias("ret_val"),
    )


def net_of_returns(lines: DataFrame, summary: DataFrame, fan_out: bool = True) -> DataFrame:
    """Add ``devolvida``, ``vinculos`` and net ``quantidade_liquida`` / ``total_bruto_liquido``.

    ``lines`` needs ``id_item_venda_cf``, ``quantidade`` and ``total_bruto``.
    With ``fan_out`` a line with links nets as ``Σ over links (q − r)``, NULL
    terms skipped (the report's rule: k links repeat the line k times).
    Without it the line nets once against every return, ``q − Σ r``, missing
    returns adding 0.
    """
    j = lines.join(summary, "id_item_venda_cf", "left")
    returned = F.col("vinculos").isNotNull()
    q, g = F.col("quantidade"), F.col("total_bruto")
    if fan_out:
        net_q = F.when(F.col("n_qtd") > 0, F.col("n_qtd") * q - F.col("ret_qtd"))
        net_g = F.when(F.col("n_val") > 0, F.col("n_val") * g - F.col("ret_val"))
    else:
        net_q = q - F.coalesce(F.col("ret_qtd"), F.lit(0))
        net_g = g - F.coalesce(F.col("ret_val"), F.lit(0))
    return j.select(
        *[c for c in lines.columns],
        returned.alias("devolvida"),
        F.coalesce(F.col("vinculos"), F.lit(0)).cast("bigint").alias("vinculos"),
        F.when(returned, net_q).otherwise(q).cast("decimal(18,3)").alias("quantidade_liquida"),
        F.when(returned, net_g).otherwise(g).cast("decimal(18,2)").alias("total_bruto_liquido"),
    )
