"""A whole table in a fixed order, cut into numbered pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.columns import quote
from crmframe.operators.state import read_current, write_version
from crmframe.session import ensure_checkpoint_dir

PAGES_PER_FOLDER = 1000


def numbered_pages(df: DataFrame, order: Sequence[str], page_rows: int) -> DataFrame:
    """``df`` with ``page_no`` and ``row_no``, both from 0, in the order of ``order``.

    Every page but the last has ``page_rows`` rows. Rows that are equal in
    ``order`` must be copies, each of which takes a place of its own.

    Rows are range-partitioned and sorted once and kept; a row's number is
    its place in its partition after the rows of all partitions before. So
    no task sorts or counts more than its part. Only the partitions' row
    counts reach the driver.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(quote(c)).asc_nulls_first() for c in order]
    # The last key only spreads many copies of one row over several partitions.
    ordered = (df.withColumn("_copy", F.monotonically_increasing_id())
               .repartitionByRange(*keys, "_copy").sortWithinPartitions(*keys, "_copy").drop("_copy").checkpoint())
    place = F.monotonically_increasing_id()  # the partition in the upper bits, the place in it in the lower 33
    placed = ordered.withColumn("_place", place).withColumn("_part", F.shiftright("_place", 33).cast("int"))
    before, starts = 0, []
    for part, rows in sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect()):
        starts.append((part, before))
        before += rows
    offsets = spark.createDataFrame(starts, "_part int, _before long")
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return (placed.join(F.broadcast(offsets), "_part").withColumn("_number", number)
            .select(F.floor(F.col("_number") / page_rows).alias("page_no"), (F.col("_number") % page_rows).cast("int").alias("row_no"),
                    *[F.col(quote(c)) for c in df.columns]))


def write_pages(pages: DataFrame, table: str) -> str:
    """Write numbered pages as a new version of ``table``, a folder for every thousand pages; returns its path."""
    return write_version(pages.withColumn("page_folder", F.floor(F.col("page_no") / PAGES_PER_FOLDER)), table, partition_by=["page_folder"])


def read_page(spark: SparkSession, table: str, page_no: int) -> DataFrame:
    """The rows of one page in their order, read from its folder alone."""
    stored = read_current(spark, table)
    if stored is None:
        raise ValueError(f"no pages were written to {table}")
    wanted = stored.where((F.col("page_folder") == page_no // PAGES_PER_FOLDER) & (F.col("page_no") == page_no))
    return wanted.drop("page_folder").orderBy("row_no")
