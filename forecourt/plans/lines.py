"""Which sale lines count: active lines, valid report lines and their labels.

Plan shape, chosen for a large network:

* every filter on the sale lines (flag, dates, product list) is a plain
  predicate on stored columns, so it reaches the Parquet scan;
* receipts are resolved to their latest version with a hash aggregate of
  fixed-width ``max_by`` values, then filtered;
* the product dimension is resolved first (product list, category subtree,
  unit) and broadcast: its size is bounded by the length of the product list;
* replayed sale lines are removed after the join with the receipts, on
  ``(id_venda_cf, id_item_venda_cf)``, which reuses the join's partitioning;
* names (attendant, station) are attached as late as possible: the report
  totals by attendant id first and looks names up on the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.hierarchy import descendants
from ..operators.versions import drop_replays, latest_values
from ..params import ACTIVE_FLAG, FUEL_ROOT_CATEGORY, ReportParams
from ..sources import PosTables

# Up to this many requested products the resolved product dimension is
# broadcast; its row count can never exceed the length of the list.
BROADCAST_PRODUCT_LIMIT = 100_000

LINE_KEYS = ("id_venda_cf", "id_item_venda_cf")


def _maybe_broadcast(df: DataFrame, bound: int | None, limit: int) -> DataFrame:
    return F.broadcast(df) if bound is not None and bound <= limit else df


def receipt_state(venda_cf: DataFrame) -> DataFrame:
    """Each receipt's current state, from its version with the latest ``data_alteracao``.

    Columns: ``id_venda_cf``, ``id_movimento_venda_terminal``, ``data_cupom``,
    ``ativa`` (cancelada exactly 'N') and ``data_alteracao``.
    """
    return latest_values(
        venda_cf,
        "id_venda_cf",
        "data_alteracao",
        {
            "id_movimento_venda_terminal": F.col("id_movimento_venda_terminal"),
            "data_cupom": F.col("data_cupom"),
            "ativa": F.coalesce(F.col("cancelada") == ACTIVE_FLAG, F.lit(False)),
        },
    )


def category_subtree(t: PosTables, root: int = FUEL_ROOT_CATEGORY, with_path: bool = False) -> DataFrame:
    """The root category and all its descendants with depth ``nivel`` (and ``caminho``)."""
    return t.derived(("subtree", int(root), with_path), lambda: descendants(t.categoria_item, root, with_path=with_path))


def products_in_scope(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """Requested products whose category lies in the root subtree and whose unit exists."""
    ids = tuple(sorted({int(i) for i in params.product_ids}))
    return t.derived(("products", ids, int(params.root)), lambda: reportable_products(t, params.root, ids))


def reportable_products(t: PosTables, root: int = FUEL_ROOT_CATEGORY, ids: Sequence[int] | None = None) -> DataFrame:
    """The products of the root subtree whose unit exists, labelled; all of them, or those of a list."""
    subtree = category_subtree(t, root).select("id_categoria_item")
    items = t.item if ids is None else t.item.where(F.col("id_item").isin(list(ids)))
    cats = t.categoria_item.select("id_categoria_item", F.col("denominacao").alias("categoria_produto"))
    units = t.unidade_medida.select("id_unidade_medida", F.col("sigla").alias("unidade"))
    return (
        items.join(subtree, "id_categoria_item", "left_semi")
        .join(cats, "id_categoria_item")
        .join(units, "id_unidade_medida")
        .select(
            "id_item",
            F.col("codigo").alias("cod_produto"),
            F.col("denominacao").alias("denominacao_produto"),
            "categoria_produto",
            "unidade",
        )
    )


def subtree_products(t: PosTables, root: int = FUEL_ROOT_CATEGORY) -> DataFrame:
    """Ids of every product whose category lies in the root subtree."""
    subtree = category_subtree(t, root).select("id_categoria_item")
    return t.item.join(subtree, "id_categoria_item", "left_semi").select("id_item")


def active_lines(
    t: PosTables,
    line_cols: Sequence[str] = (),
    receipt_cols: Sequence[str] = (),
    session_cols: Sequence[str] = ("id_empresa", "data_movimento"),
    keep_session_id: bool = False,
    flags: bool = True,
) -> DataFrame:
    """Distinct sale lines whose current receipt and session exist, both flags exactly 'N'.

    Returns the line keys plus the requested line, receipt-state and session
    columns.  No date, product or station filter applies.  With ``flags``
    False the cancellation flags are ignored (only existence is required).
    """
    lines = t.item_venda_cf
    receipts = receipt_state(t.venda_cf)
    if flags:
        lines = lines.where(F.col("cancelado") == ACTIVE_FLAG)
        receipts = receipts.where("ativa")
    lines = lines.select(*LINE_KEYS, *line_cols)
    receipts = receipts.select("id_venda_cf", "id_movimento_venda_terminal", *receipt_cols)
    sessions = t.movimento_venda_terminal.select("id_movimento_venda_terminal", *session_cols)
    scoped = receipts.join(sessions, "id_movimento_venda_terminal")
    if not keep_session_id:
        scoped = scoped.drop("id_movimento_venda_terminal")
    return drop_replays(lines.join(scoped, "id_venda_cf"), LINE_KEYS)


def distinct_lines(t: PosTables) -> DataFrame:
    """The sale-line export without replayed rows (every column kept)."""
    return drop_replays(t.item_venda_cf, ["id_item_venda_cf"])


def _in_range(c, params: ReportParams):
    return F.to_date(c).between(F.lit(params.start_date), F.lit(params.end_date))


def report_line_facts(
    t: PosTables,
    params: ReportParams = ReportParams(),
    line_cols: Sequence[str] = ("id_item", "id_atendente", "quantidade", "total_bruto"),
    monthly: bool = False,
    session_dates: DataFrame | None = None,
    products: DataFrame | None = None,
    receipt_date: bool = False,
) -> DataFrame:
    """Valid report lines before attendant names are attached.

    A line counts when it is active ('N' on both flags, current receipt
    version), its session belongs to the station (or to any existing station
    when ``company_id`` is None), the session date and the dates of the
    receipt and sale timestamps all lie in the period, and its product is in
    scope.  With ``monthly`` every calendar month of the range is a period of
    its own: the three dates must also share the session's month, exactly as
    if the report were run once per month.  The attendant's existence is
    checked where names are attached.  ``session_dates`` (a ``data_movimento``
    column) restricts the sessions to those dates; ``products`` may supply the
    product ids in scope already resolved.  Columns: line keys,
    ``id_empresa``, ``data_movimento`` and ``line_cols``, and ``data_cupom`` with ``receipt_date``.
    """
    ids = [int(i) for i in params.product_ids]
    if products is None:
        products = products_in_scope(t, params).select("id_item")
    products = _maybe_broadcast(products, len(ids), BROADCAST_PRODUCT_LIMIT)
    cols = list(dict.fromkeys(["id_item", "id_atendente", *line_cols, *(["data_venda"] if monthly else [])]))
    lines = (
        t.item_venda_cf.where(
            (F.col("cancelado") == ACTIVE_FLAG)
            & _in_range(F.col("data_venda"), params)
            & F.col("id_item").isin(ids)
            & F.col("id_atendente").isNotNull()
        )
        .join(products, "id_item", "left_semi")
        .select(*LINE_KEYS, *cols)
    )
    receipts = receipt_state(t.venda_cf).where(F.col("ativa") & _in_range(F.col("data_cupom"), params))
    sessions = t.movimento_venda_terminal.where(
        F.col("data_movimento").between(F.lit(params.start_date), F.lit(params.end_date))
    )
    companies = t.sis_empresa.select("id_empresa")
    if params.company_id is not None:
        sessions = sessions.where(F.col("id_empresa") == F.lit(int(params.company_id)))
        # At most one row: station ids are unique.
        companies = F.broadcast(companies.where(F.col("id_empresa") == F.lit(int(params.company_id))))
    if session_dates is not None:
        sessions = sessions.join(session_dates.select("data_movimento"), "data_movimento", "left_semi")
    sessions = sessions.join(companies, "id_empresa", "left_semi").select(
        "id_movimento_venda_terminal", "id_empresa", "data_movimento"
    )
    scoped = (
        receipts.select("id_venda_cf", "id_movimento_venda_terminal", *(["data_cupom"] if monthly or receipt_date else []))
        .join(sessions, "id_movimento_venda_terminal")
        .drop("id_movimento_venda_terminal")
    )
    joined = lines.join(scoped, "id_venda_cf")
    if monthly:
        month = F.trunc("data_movimento", "month")
        joined = joined.where(
            (F.trunc(F.to_date("data_cupom"), "month") == month)
            & (F.trunc(F.to_date("data_venda"), "month") == month)
        )
        if not receipt_date:
            joined = joined.drop("data_cupom")
        if "data_venda" not in line_cols:
            joined = joined.drop("data_venda")
    return drop_replays(joined, LINE_KEYS)


def station_names(t: PosTables, params: ReportParams) -> DataFrame:
    """``(id_empresa, nome_empresa)``, a single row when one station is reported."""
    names = t.sis_empresa.select("id_empresa", F.col("nome").alias("nome_empresa"))
    if params.company_id is not None:
        return F.broadcast(names.where(F.col("id_empresa") == F.lit(int(params.company_id))))
    return names


def attendant_names(t: PosTables) -> DataFrame:
    return t.pessoa.select(F.col("id_pessoa").alias("id_atendente"), F.col("nome").alias("atendente"))


def valid_sale_lines(t: PosTables, params: ReportParams = ReportParams()) -> DataFrame:
    """One row per valid report line with its station and attendant names."""
    facts = report_line_facts(t, params, ("id_item", "id_atendente"))
    return (
        facts.join(attendant_names(t), "id_atendente")
        .join(station_names(t, params), "id_empresa")
        .select(
            "id_item_venda_cf",
            "id_venda_cf",
            "id_item",
            "id_atendente",
            "data_movimento",
            "nome_empresa",
            "atendente",
        )
    )
