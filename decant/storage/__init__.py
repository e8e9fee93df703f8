"""Table and view storage for the raw, curated and business layers."""

from decant.storage.tables import Partitioning, Table, View
from decant.storage.warehouse import Warehouse

__all__ = ["Partitioning", "Table", "View", "Warehouse"]
