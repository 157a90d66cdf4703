"""Period totals per attendant and the three award rules.

Totals are additive (counts and sums), so callers may total at a fine grain
(attendant id, station id, day) before attaching names, then re-total by
name: the second step works on a few rows per attendant-day instead of on
sale lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import as_money, as_quantity
from ..params import TRACKED_FUELS


def line_measures(
    quantity: Column,
    product: Column,
    min_fill: Decimal,
    tracked=TRACKED_FUELS,
) -> list[Column]:
    """Aggregates of the daily totals over sale lines.

    ``contador`` counts lines at or above ``min_fill`` (NULL fails); each
    tracked fuel sums its own quantity with other products adding 0; the total
    sums every quantity.  Sums skip NULLs and are NULL when every term is.
    """
    return [
        F.count_if(quantity >= F.lit(min_fill)).alias("contador"),
        *[
            F.sum(F.when(product == F.lit(pid), quantity).otherwise(F.lit(0))).alias(f"total_{name}")
            for name, pid in tracked
        ],
        F.sum(quantity).alias("total_geral"),
    ]


def retotal(tracked=TRACKED_FUELS) -> list[Column]:
    """Combine partial totals of ``line_measures`` into coarser groups."""
    return [
        F.sum("contador").cast("bigint").alias("contador"),
        *[F.sum(f"total_{name}").alias(f"total_{name}") for name, _ in tracked],
        F.sum("total_geral").alias("total_geral"),
    ]


def totals_columns(tracked=TRACKED_FUELS) -> list[Column]:
    return [
        F.col("contador").cast("bigint").alias("contador"),
        *[as_quantity(F.col(f"total_{name}")).alias(f"total_{name}") for name, _ in tracked],
        as_quantity(F.col("total_geral")).alias("total_geral"),
    ]


def award_columns(
    fill_target: int,
    fuel_target: Decimal,
    total_target: Decimal,
    award: Decimal,
    tracked=TRACKED_FUELS,
) -> list[Column]:
    """The three independent awards of an attendant-day; every test is 'at least'.

    The single-fuel award needs one tracked fuel to reach the target alone and
    pays once however many do.
    """
    pay = as_money(F.lit(award))
    zero = as_money(F.lit(0))

    def rule(test: Column) -> Column:
        return F.when(test, pay).otherwise(zero)

    any_fuel = F.lit(False)  # without tracked fuels the target is never met
    for name, _ in tracked:
        any_fuel |= F.coalesce(F.col(f"total_{name}") >= F.lit(fuel_target), F.lit(False))
    return [
        rule(F.coalesce(F.col("contador") >= F.lit(fill_target), F.lit(False))).alias("comissao_carro"),
        rule(any_fuel).alias("comissao_comb"),
        rule(F.coalesce(F.col("total_geral") >= F.lit(total_target), F.lit(False))).alias("comissao_geral"),
    ]


AWARD_COLUMNS = {"carro": "comissao_carro", "comb": "comissao_comb", "geral": "comissao_geral"}


def apply_awards(totals: DataFrame, keys: Sequence[str], params) -> DataFrame:
    """Keys, the three awards and ``contador`` for each row of ``totals``."""
    return totals.select(
        *keys,
        *award_columns(params.fill_target, params.fuel_target, params.total_target, params.award, params.tracked_fuels),
        F.col("contador").cast("bigint").alias("contador"),
    )
