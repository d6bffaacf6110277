"""Readers for object tables, landed result pages and key lists."""

from crmframe.sources.objects import read_object, read_table, table_path
from crmframe.sources.schemas import SCHEMAS

__all__ = ["read_object", "read_table", "table_path", "SCHEMAS"]
