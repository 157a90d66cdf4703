"""What customers buy together: products on the same receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..params import FUEL_ROOT_CATEGORY
from ..session import scratch_path
from ..sources import PosTables
from ..storage import store
from .lines import active_lines, subtree_products


def fuel_shop_affinity(t: PosTables, root: int = FUEL_ROOT_CATEGORY) -> DataFrame:
    """Per fuel and shop product on a common receipt: receipts with both, confidence and lift.

    One pass over the sales counts receipts for each pair, each product and in all;
    the counts are stored, as their size depends on the products only.
    """
    fuels = subtree_products(t, root).distinct().withColumn("combustivel", F.lit(True))
    lines = active_lines(t, ("id_item",), session_cols=()).join(fuels, "id_item", "left")
    is_fuel = F.col("combustivel").isNotNull()
    baskets = lines.groupBy("id_venda_cf").agg(
        F.collect_set(F.when(is_fuel, F.col("id_item"))).alias("fuels"), F.collect_set(F.when(~is_fuel, F.col("id_item"))).alias("shop")
    )
    # The NULL added to each side stands for "any": it counts single products and all receipts.
    any_id = F.lit(None).cast("bigint")
    pairs = baskets.select(F.explode(F.array_append("fuels", any_id)).alias("id_combustivel"), "shop")
    pairs = pairs.select("id_combustivel", F.explode(F.array_append("shop", any_id)).alias("id_item"))
    counts = pairs.groupBy("id_combustivel", "id_item").agg(F.count(F.lit(1)).alias("cupons"))
    counts = store(counts, scratch_path(counts.sparkSession, "basket-counts"))

    with_fuel = counts.where("id_item is null and id_combustivel is not null").select("id_combustivel", F.col("cupons").alias("com_combustivel"))
    with_item = counts.where("id_combustivel is null and id_item is not null").select("id_item", F.col("cupons").alias("com_item"))
    every = counts.where("id_combustivel is null and id_item is null").select("cupons").scalar()
    both = counts.where("id_combustivel is not null and id_item is not null").join(with_fuel, "id_combustivel").join(with_item, "id_item")
    confidence = F.col("cupons") / F.col("com_combustivel")
    return both.select(
        "id_combustivel", "id_item", "cupons", confidence.alias("confianca"), (confidence / (F.col("com_item") / every)).alias("lift")
    )
