"""Text normalisation used for keys and select lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def unicode_lower(col: Column | str) -> Column:
    """Full Unicode lower-casing, nothing else (no trimming, no normal form)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def email_key(col: Column | str) -> Column:
    """Comparable e-mail address: surrounding white space removed, lower-cased.

    Empty results become null, so blank addresses never link records.
    """
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def parse_select(select: str | Iterable[str] | None) -> list[str]:
    """Field names from a select given as text, list, tuple or set.

    Text is split on commas and surrounding spaces are dropped. ``None``,
    empty text and an empty collection all mean "every field" and give an
    empty list. A set has no order of its own, so its names are sorted.
    """
    if select is None:
        return []
    if isinstance(select, str):
        names = [part.strip() for part in select.split(",")]
        return [n for n in names if n]
    if isinstance(select, (set, frozenset)):
        return sorted(n.strip() for n in select if n and n.strip())
    return [n.strip() for n in select if n and n.strip()]
