"""Exact duplicates, found by sorting the documents by content.

Texts are equal when they are identical after every run of ASCII white
space is replaced by one space. Rows are range-partitioned by content
between sampled splitters and sorted externally, which puts equal texts
next to each other; comparing whole neighbouring texts then splits the
sorted rows into groups, and the smallest id of each group stays.

Splitters are sampled over the first characters and a digest of each text,
so that neither long texts nor a shared opening burden the sampling. Texts
with so many copies that they would fill a task are spread over several
ranges; the one row per such text that their parts need to agree on is
known from a count of digests, and there can be only a bounded number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmframe.llm.common import text_or_empty

# A run of white space that is not already one single space.
_UNEVEN_SPACE = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"


def normalised_text(column: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(text_or_empty(column), _UNEVEN_SPACE, " ")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                tasks: int | None = None) -> DataFrame:
    """Find for every row the row that represents its text.

    Output, one row per input row: ``row`` (the input row as a struct, so
    that its columns cannot clash with the others), ``keep_id`` (smallest
    id with an equal text), ``group_size``, ``kept`` (true on exactly one
    row of each group, also when a row is repeated with its id) and
    ``text_sha256`` of the normalised text in UTF-8.

    A null text equals the empty one. Null ids sort after all others. An
    empty table gives an empty result. ``tasks`` is the number of tasks a
    group of copies may be spread over (default: the shuffle partitions).
    """
    spark = docs.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = normalised_text(F.col("row")[text_col])
    rows = (docs.select(F.struct("*").alias("row"))
            .withColumn("opening", F.substring(content, 1, 32))
            .withColumn("text_sha256", F.sha2(content, 256)))
    # At most 4 * tasks texts can reach this count: a bounded broadcast.
    crowded = max(1000, docs.count() // (4 * tasks))
    hot = (rows.groupBy("text_sha256")
           .agg(F.count(F.lit(1)).alias("hot_size"), F.min(F.col("row")[id_col]).alias("hot_id"))
           .where(F.col("hot_size") > crowded))
    spread = F.when(F.col("hot_size").isNotNull(), F.pmod(F.xxhash64(F.col("row")[id_col]), F.lit(tasks))).otherwise(0)
    ordered = (rows.join(F.broadcast(hot), "text_sha256", "left")
               .withColumn("part", spread)
               .repartitionByRange("opening", "text_sha256", "part")
               .withColumn("content", content)
               .withColumn("id", F.col("row")[id_col]))
    equal = Window.partitionBy("opening", "text_sha256", "part", "content")
    first = equal.orderBy(F.col("id").asc_nulls_last())
    return (ordered
            .withColumn("place", F.row_number().over(first))
            .withColumn("part_id", F.first("id").over(first))
            .withColumn("part_size", F.count(F.lit(1)).over(equal))
            .withColumn("keep_id", F.coalesce("hot_id", "part_id"))
            .select("row", "keep_id",
                    F.coalesce("hot_size", "part_size").alias("group_size"),
                    ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts."""
    return copy_groups(docs, id_col, text_col).where("kept").select("row.*")
