"""Table definitions and the Parquet-backed warehouse that stores them."""

from playmart.warehouse.store import Draft, MissingTableError, Warehouse
from playmart.warehouse.table import Table

__all__ = ["Draft", "MissingTableError", "Table", "Warehouse"]
