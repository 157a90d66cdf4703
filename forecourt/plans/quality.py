"""Data-quality jobs: loading with schema checks, key and reference audits, profiles.

These jobs describe the export as it is, before the report's rules apply.
Counts per table are one-row aggregations; the audits of references are
left joins against the distinct keys of the referenced table, so every check
is a distributed join plus an aggregation.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.hierarchy import broken_chains, root_paths
from ..operators.returns import return_links
from ..operators.versions import latest_rows, left_join_spread
from ..params import ACTIVE_FLAG, CANCELLED_FLAG
from ..sources import DISCOUNT_COLUMNS, SURCHARGE_COLUMNS, TABLE_NAMES, PosTables, key_column, load_tables
from ..storage import read_table, write_table
from .lines import distinct_lines, receipt_state


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_counts(name: str, df: DataFrame) -> DataFrame:
    """``tabela``, rows, distinct non-NULL first-column values and their sum.

    Rows are first counted by key, which Spark combines before its only shuffle.
    """
    per_key = df.groupBy(F.col(key_column(name)).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("linhas"),
        F.count("_key").alias("chaves"),
        F.coalesce(F.sum(F.col("_key").cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("soma_chaves"),
    ).select(F.lit(name).alias("tabela"), "linhas", "chaves", "soma_chaves")


def source_tables(t: PosTables) -> DataFrame:
    """Rows, distinct keys and key sum of each of the eleven tables as read."""
    return _union([table_counts(name, df) for name, df in t.as_dict().items()])


def load_sources(spark: SparkSession, source_dir: str, curated_dir: str) -> DataFrame:
    """Read the eleven tables with declared schemas, store them curated, report counts.

    Every table's schema is checked before anything is written, so a bad
    export leaves the curated folder untouched.
    """
    tables = load_tables(spark, source_dir, eager=True)
    for name, df in tables.as_dict().items():
        write_table(df, f"{curated_dir}/{name}")
    curated = {name: read_table(spark, f"{curated_dir}/{name}") for name in TABLE_NAMES}
    return _union([table_counts(name, df) for name, df in curated.items()])


def _flag_ids(ids: DataFrame, col: str, flag: str) -> DataFrame:
    return ids.select(F.col(col)).distinct().withColumn(flag, F.lit(True))


def quarantine_split(t: PosTables) -> tuple[DataFrame, DataFrame]:
    """Distinct sale lines split into (clean lines, quarantine with reasons)."""
    lines = distinct_lines(t)
    people = _flag_ids(t.pessoa.withColumnRenamed("id_pessoa", "id_atendente"), "id_atendente", "_p")
    items = _flag_ids(t.item, "id_item", "_i")
    receipts = _flag_ids(t.venda_cf, "id_venda_cf", "_r")
    stock = _flag_ids(t.movimento_estoque, "id_movimento_estoque", "_e")
    # A few products and attendants have most of the lines, and many lines have no stock movement.
    j = lines
    for ids, key, copies in ((people, "id_atendente", 32), (items, "id_item", 32), (receipts, "id_venda_cf", 1), (stock, "id_movimento_estoque", 1)):
        j = left_join_spread(j, ids, key, "id_item_venda_cf", copies)
    comps = [*DISCOUNT_COLUMNS, *SURCHARGE_COLUMNS]
    checks = {
        "atendente_ausente": F.col("_p").isNull(),
        "item_ausente": F.col("_i").isNull(),
        "cupom_ausente": F.col("_r").isNull(),
        "data_nula": F.col("data_venda").isNull(),
        "quantidade_invalida": F.coalesce(F.col("quantidade") == 0, F.lit(True)),
        "total_nulo": F.col("total_bruto").isNull(),
        "flag_invalida": ~F.coalesce(F.col("cancelado").isin(ACTIVE_FLAG, CANCELLED_FLAG), F.lit(False)),
        "estoque_ausente": F.col("id_movimento_estoque").isNotNull() & F.col("_e").isNull(),
        "componente_nulo": F.greatest(*[F.col(c).isNull() for c in comps]),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in sorted(checks)]),
        lambda x: x.isNotNull(),
    )
    tagged = j.withColumn("motivos", reasons)
    clean = tagged.where(F.size("motivos") == 0).select(*t.item_venda_cf.columns)
    quarantine = tagged.where(F.size("motivos") > 0).select("id_item_venda_cf", "motivos")
    return clean, quarantine


def quarantine_sale_lines(t: PosTables, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write clean lines and quarantined lines with reasons; return the stored quarantine."""
    clean, quarantine = quarantine_split(t)
    write_table(clean, clean_dir)
    write_table(quarantine, quarantine_dir)
    return read_table(t.item.sparkSession, quarantine_dir)


def dedupe_sale_lines(t: PosTables) -> DataFrame:
    """One row per line id: replayed copies are identical, so whole-row distinct keeps one."""
    return t.item_venda_cf.distinct()


def receipt_current_state(t: PosTables) -> DataFrame:
    """Each receipt's latest version, with its number of versions."""
    rows = latest_rows(t.venda_cf, "id_venda_cf", "data_alteracao", count_as="versoes")
    return rows.select(
        "id_venda_cf", "id_movimento_venda_terminal", "data_cupom", "cancelada", "data_alteracao", "versoes"
    )


def key_uniqueness_check(t: PosTables) -> DataFrame:
    """Per table: repeated first-column values, surplus rows and verbatim copies.

    One pass per table: rows are grouped whole (copies collapse, NULLs equal),
    then by key, then totalled.
    """
    frames = []
    for name, df in t.as_dict().items():
        key = key_column(name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(key).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        frames.append(
            per_key.agg(
                F.count_if(F.col("_rows") >= 2).alias("chaves_repetidas"),
                F.coalesce(F.sum("_rows") - F.count(F.lit(1)), F.lit(0)).cast("bigint").alias("linhas_extras"),
                F.coalesce(F.sum("_rows") - F.sum("_distinct"), F.lit(0)).cast("bigint").alias("copias_identicas"),
            ).select(F.lit(name).alias("tabela"), "chaves_repetidas", "linhas_extras", "copias_identicas")
        )
    return _union(frames)


def _dangling(name: str, refs: DataFrame, col: str, targets: DataFrame, target_col: str) -> DataFrame:
    """Referencing rows whose value matches no target row, and NULL references.

    The target keys are first reduced to those referenced (a semi-join), so a
    large target table is never deduplicated as a whole.
    """
    values = refs.select(F.col(col).alias("_v"))
    found = (
        targets.select(F.col(target_col).alias("_v"))
        .join(values.where(F.col("_v").isNotNull()).distinct(), "_v", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    j = values.join(found, "_v", "left")
    return j.agg(
        F.count_if(F.col("_v").isNotNull() & F.col("_hit").isNull()).alias("pendentes"),
        F.count_if(F.col("_v").isNull()).alias("nulos"),
    ).select(F.lit(name).alias("relacao"), "pendentes", "nulos")


def referential_integrity_report(t: PosTables) -> DataFrame:
    """Per relation the report joins on: references to no row, and NULL references."""
    sessions = t.movimento_venda_terminal.distinct()
    receipts = receipt_state(t.venda_cf).select("id_venda_cf", "id_movimento_venda_terminal")
    lines = distinct_lines(t).select("id_venda_cf", "id_item", "id_atendente", "id_movimento_estoque")
    items = t.item.distinct()
    cats = t.categoria_item.distinct()
    links = return_links(t.sis_referencia_registro, distinct=True)
    return _union(
        [
            _dangling("sessao_empresa", sessions, "id_empresa", t.sis_empresa, "id_empresa"),
            _dangling("cupom_sessao", receipts, "id_movimento_venda_terminal", t.movimento_venda_terminal, "id_movimento_venda_terminal"),
            _dangling("linha_cupom", lines, "id_venda_cf", t.venda_cf, "id_venda_cf"),
            _dangling("linha_item", lines, "id_item", t.item, "id_item"),
            _dangling("linha_atendente", lines, "id_atendente", t.pessoa, "id_pessoa"),
            _dangling("linha_estoque", lines, "id_movimento_estoque", t.movimento_estoque, "id_movimento_estoque"),
            _dangling("item_categoria", items, "id_categoria_item", t.categoria_item, "id_categoria_item"),
            _dangling("item_unidade", items, "id_unidade_medida", t.unidade_medida, "id_unidade_medida"),
            _dangling("categoria_pai", cats, "id_categoria_item_pai", t.categoria_item, "id_categoria_item"),
            _dangling("devolucao_linha", links, "id_item_venda_cf", t.item_venda_cf, "id_item_venda_cf"),
            _dangling("devolucao_nfe", links, "id_item_nfe", t.item_nfe, "id_item_nfe"),
        ]
    )


def category_cycle_check(t: PosTables) -> DataFrame:
    """Categories whose parent chain never reaches a root, with the reason."""
    return broken_chains(t.categoria_item)


def category_paths(t: PosTables) -> DataFrame:
    """Every rooted category with its root, depth and path of ids from the root."""
    return root_paths(t.categoria_item)


def flag_value_profile(t: PosTables) -> DataFrame:
    """Stored values of both cancellation flags, exactly as written, with their counts.

    Replayed rows are identical to their original, so one row per receipt
    version (id, change time) or per line id is kept before counting; only
    those key columns and the flag are shuffled.
    """

    def profile(name: str, df: DataFrame, keys: list[str], col: str) -> DataFrame:
        return (
            df.select(*keys, col)
            .distinct()
            .groupBy(F.col(col).alias("valor"))
            .agg(F.count(F.lit(1)).alias("linhas"))
            .select(
                F.lit(name).alias("tabela"),
                "valor",
                "linhas",
                F.coalesce(F.col("valor").isin(ACTIVE_FLAG, CANCELLED_FLAG), F.lit(False)).alias("valida"),
            )
        )

    return profile("venda_cf", t.venda_cf, ["id_venda_cf", "data_alteracao"], "cancelada").unionByName(
        profile("item_venda_cf", t.item_venda_cf, ["id_item_venda_cf"], "cancelado")
    )


def dangling_return_links(t: PosTables) -> DataFrame:
    """Return links whose invoice line is missing, with copies and whether the sale line exists."""
    links = return_links(t.sis_referencia_registro)
    per = links.groupBy("id_item_venda_cf", "id_item_nfe").agg(F.count(F.lit(1)).alias("copias"))
    missing = per.join(t.item_nfe.select("id_item_nfe"), "id_item_nfe", "left_anti")
    sold = (
        t.item_venda_cf.select("id_item_venda_cf")
        .join(missing.select("id_item_venda_cf"), "id_item_venda_cf", "left_semi")
        .distinct()
        .withColumn("_l", F.lit(True))
    )
    return missing.join(sold, "id_item_venda_cf", "left").select(
        F.col("id_item_venda_cf").alias("id_chave_registro_a"),
        F.col("id_item_nfe").alias("id_chave_registro_b"),
        "copias",
        F.col("_l").isNotNull().alias("linha_existe"),
    )


def _attendant_lines(t: PosTables) -> DataFrame:
    """Per attendant id with at least one line: its name and distinct line count."""
    per = (
        t.item_venda_cf.select("id_atendente", "id_item_venda_cf")
        .where(F.col("id_atendente").isNotNull())
        .distinct()
        .groupBy("id_atendente")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    people = t.pessoa.select(F.col("id_pessoa").alias("id_atendente"), "nome")
    return per.join(people, "id_atendente")


def namesake_attendants(t: PosTables) -> DataFrame:
    """Names shared by several attendant ids, which the name-keyed report merges."""
    return (
        _attendant_lines(t)
        .where(F.col("nome").isNotNull())
        .groupBy(F.col("nome").alias("atendente"))
        .agg(F.count(F.lit(1)).alias("ids"), F.sum("linhas").cast("bigint").alias("linhas"))
        .where(F.col("ids") >= 2)
    )


def normal_name(name: str | None) -> str | None:
    """NFC, trimmed, inner white space collapsed to one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def _normal_name_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_name, na_action="ignore")


def attendant_name_variants(t: PosTables) -> DataFrame:
    """Attendant names that differ only in case, blanks or Unicode composition.

    Normalisation runs as a vectorised pandas function over distinct stored
    names only; grouping happens in Spark.
    """
    attendants = _attendant_lines(t).where(F.col("nome").isNotNull()).select("id_atendente", "nome")
    names = attendants.select("nome").distinct().withColumn("forma", _normal_name_udf("nome"))
    return (
        attendants.join(names, "nome")
        .groupBy("forma")
        .agg(F.count_distinct("nome").alias("variantes"), F.count_distinct("id_atendente").alias("ids"))
        .where(F.col("variantes") >= 2)
    )
