"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of ``<name>.parquet`` files or folders."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def text_or_empty(column: str | Column) -> Column:
    """The text, with null counting as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def broadcast_up_to(frame: DataFrame, rows: int) -> DataFrame:
    """``frame`` marked for broadcast if it has at most ``rows`` rows.

    The rows are counted first, so pass a frame that is cheap to evaluate
    twice (a checkpoint, a small table). A larger frame comes back as it
    is and Spark joins it by shuffling.
    """
    return F.broadcast(frame) if frame.limit(rows + 1).count() <= rows else frame
