"""Tables with declared schemas and keys, backed by a Parquet folder or a database."""

from tillstream.tables.base import REMOVED, Partitioning, Table, TableSpec
from tillstream.tables.database import Database
from tillstream.tables.folder import FolderTable

__all__ = [
    "REMOVED",
    "Database",
    "FolderTable",
    "Partitioning",
    "Table",
    "TableSpec",
]
