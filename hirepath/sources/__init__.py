"""Reading and checking the five input tables, and CSV import and export."""

from hirepath.sources.schemas import SCHEMAS, TABLE_NAMES
from hirepath.sources.tables import read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "read_table"]
