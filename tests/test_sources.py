"""Declared schemas: lossless widening is accepted, anything else is rejected before writing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import types as T

from forecourt.plans.quality import load_sources
from forecourt.sources import TABLE_NAMES, SchemaMismatch, conform
from forecourt.sources.tables import widens_without_loss
from support import data_dir


def test_widening_rules():
    assert widens_without_loss(T.IntegerType(), T.LongType())
    assert widens_without_loss(T.DecimalType(10, 2), T.DecimalType(15, 2))
    assert widens_without_loss(T.IntegerType(), T.DecimalType(15, 3))
    assert not widens_without_loss(T.LongType(), T.DecimalType(15, 3))
    assert not widens_without_loss(T.DecimalType(15, 3), T.DecimalType(15, 2))
    assert not widens_without_loss(T.DoubleType(), T.DecimalType(15, 2))
    assert not widens_without_loss(T.StringType(), T.LongType())


def test_conform_casts_and_orders(spark):
    df = spark.createDataFrame([("x", 1)], "sigla string, id_unidade_medida int")
    out = conform(df, "unidade_medida")
    assert out.columns == ["id_unidade_medida", "sigla"]
    assert out.schema["id_unidade_medida"].dataType == T.LongType()


def test_missing_or_lossy_columns_fail(spark):
    with pytest.raises(SchemaMismatch, match="missing"):
        conform(spark.createDataFrame([(1,)], "id_empresa bigint"), "sis_empresa")
    with pytest.raises(SchemaMismatch, match="declared decimal"):
        conform(spark.createDataFrame([(1, 2.5)], "id_movimento_estoque bigint, valor double"), "movimento_estoque")


def test_load_refuses_a_bad_export_before_writing(spark, tmp_path):
    src = tmp_path / "export"
    src.mkdir()
    for name in TABLE_NAMES:
        if name != "movimento_estoque":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), src / f"{name}.parquet")
    # A made-up stock table that stores money as floating point.
    spark.createDataFrame([(1, 2.5)], "id_movimento_estoque bigint, valor double").write.parquet(
        str(src / "movimento_estoque.parquet")
    )
    out = tmp_path / "curated"
    with pytest.raises(SchemaMismatch):
        load_sources(spark, str(src), str(out))
    assert not out.exists()
