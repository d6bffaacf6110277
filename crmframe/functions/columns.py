"""Column references that survive dots and odd characters in names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so dots in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def field_path(path: Sequence[str]) -> Column:
    """Column for a nested path: top-level column, then struct fields.

    ``field_path(['Account', 'Owner', 'Name'])`` reads ``Account.Owner.Name``
    without parsing dots, so names that contain dots still resolve.
    """
    col = F.col(quote(path[0]))
    for part in path[1:]:
        col = col.getField(part)
    return col
