"""Repair of return links whose invoice line is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.returns import return_links
from ..session import scratch_path
from ..sources import PosTables
from ..storage import store
from .quality import dangling_return_links

# Days from sale to invoice, searched one range after the other: the nearest invoices rank first.
DAY_RANGES = ((0, 1), (2, 7), (8, 30), (31, 90))
PRICE_STEP = 1.02  # invoices of nearly the same unit price lie in the same or in neighbouring steps


def _price_step(value, quantity):
    return F.floor(F.log(PRICE_STEP, value.cast("double") / quantity.cast("double")))


def invoice_candidates(t: PosTables, issue_dates: DataFrame, keep: int = 3) -> DataFrame:
    """For each return link without its invoice line, the free invoice lines that fit best.

    A free line, to which no return link points, fits if it returns no more than was sold, at
    the unit price of the sale within a hundredth, up to 90 days after it.  Fewest days
    rank first, then the larger quantity, then the smaller id.  A link that has ``keep``
    candidates needs no later days, so only the others are searched further.
    """
    sales = t.item_venda_cf.where("quantidade > 0 and total_bruto > 0 and data_venda is not null")
    sales = sales.select(F.col("id_item_venda_cf").alias("id_chave_registro_a"), F.col("quantidade").alias("q"), F.col("total_bruto").alias("v"), F.to_date("data_venda").alias("venda"))
    links = dangling_return_links(t).where("linha_existe").select("id_chave_registro_a", "id_chave_registro_b")
    links = links.join(sales, "id_chave_registro_a").dropDuplicates(["id_chave_registro_a", "id_chave_registro_b"])
    links = store(links.withColumn("preco", _price_step(F.col("v"), F.col("q"))), scratch_path(t.item.sparkSession, "open_links"))
    free = t.item_nfe.where("quantidade > 0 and total_produto > 0").join(return_links(t.sis_referencia_registro).select("id_item_nfe"), "id_item_nfe", "left_anti")
    free = free.join(issue_dates.where("data_emissao is not null").select("id_item_nfe", "data_emissao"), "id_item_nfe")
    step = _price_step(F.col("total_produto"), F.col("quantidade"))
    free = free.select("id_item_nfe", "quantidade", "total_produto", "data_emissao", F.explode(F.array(step - 1, step, step + 1)).alias("preco"))
    free = store(free, scratch_path(t.item.sparkSession, "free_invoice_lines"))

    expected = F.col("quantidade") * F.col("v")  # the value at the sale's price, times the quantity sold
    fits = (F.col("quantidade") <= F.col("q")) & (F.abs(F.col("total_produto") * F.col("q") - expected) * 100 <= expected)
    key = ["id_chave_registro_a", "id_chave_registro_b"]
    best = Window.partitionBy(*key).orderBy("dias", F.desc("quantidade"), "id_item_nfe")
    found = None
    for first, last in DAY_RANGES:
        open_links = links
        if found is not None:
            full = found.groupBy(*key).count().where(F.col("count") >= keep)
            open_links = links.join(full, key, "left_anti")
        dated = open_links.withColumn("dias", F.explode(F.sequence(F.lit(first), F.lit(last)))).withColumn("data_emissao", F.date_add("venda", F.col("dias")))
        more = dated.join(free, ["data_emissao", "preco"]).where(fits).select(*key, "dias", "quantidade", "id_item_nfe")
        more = store(more.withColumn("posicao", F.row_number().over(best)).where(F.col("posicao") <= keep), scratch_path(t.item.sparkSession, "candidates"))
        found = more if found is None else found.unionByName(more)
    ranked = found.withColumn("posicao", F.row_number().over(best)).where(F.col("posicao") <= keep)
    return ranked.select(*key, "posicao", "id_item_nfe", "dias")
