"""Instants from the ISO text the CRM API writes in JSON records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_instant(col: Column | str) -> Column:
    """Timestamp of an ISO datetime, with any fraction and any form of offset; unparsable text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp")
