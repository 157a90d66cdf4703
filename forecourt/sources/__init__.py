"""Sources: declared schemas, loading and curated storage of the point-of-sale tables."""

from .schemas import DISCOUNT_COLUMNS, SCHEMAS, SURCHARGE_COLUMNS, TABLE_NAMES, key_column
from .tables import PosTables, SchemaMismatch, conform, load_tables, read_table, tables_from_frames

__all__ = [
    "DISCOUNT_COLUMNS",
    "SCHEMAS",
    "SURCHARGE_COLUMNS",
    "TABLE_NAMES",
    "PosTables",
    "SchemaMismatch",
    "conform",
    "key_column",
    "load_tables",
    "read_table",
    "tables_from_frames",
]
