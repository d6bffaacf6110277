"""As-of joins: the state that something had at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmframe.functions.columns import quote


def as_of(events: DataFrame, versions: DataFrame, event_key: str, event_time: str, version_key: str, version_time: str,
          columns: Sequence[str], block_days: int = 30) -> DataFrame:
    """Give each event the ``columns`` of the newest version of its key that is not later.

    Every event comes back once; without such a version, key or time its
    columns are null. A version of the same instant counts. Versions equal
    in key and time must be copies.

    Nothing is joined pairwise: events and versions are sorted together. A
    key is cut into blocks of ``block_days`` days, each sorted in a group of
    its own, so a key with very many events does not meet in one task. What
    a block starts with is carried over from the last version before it,
    along one row per block.
    """
    state = F.struct(*[F.col(quote(c)) for c in columns])
    block = lambda time: F.floor(F.unix_seconds(time) / (86400 * block_days))
    known = F.col(quote(event_key)).isNotNull() & F.col(quote(event_time)).isNotNull()
    row = F.struct("*")
    asked = (events.where(known)
             .select(F.col(quote(event_key)).alias("_key"), F.col(quote(event_time)).cast("timestamp").alias("_time"), row.alias("_row")))
    asked = asked.withColumn("_block", block(F.col("_time")))
    given = (versions.select(F.col(quote(version_key)).alias("_key"), F.col(quote(version_time)).cast("timestamp").alias("_time"), state.alias("_state"))
             .where("_key IS NOT NULL AND _time IS NOT NULL").withColumn("_block", block(F.col("_time"))))

    # One row per key and block: the block's last version, if it has one.
    last = (given.groupBy("_key", "_block").agg(F.max_by("_state", "_time").alias("_state"))
            .unionByName(asked.select("_key", "_block").distinct(), allowMissingColumns=True)
            .groupBy("_key", "_block").agg(F.first("_state", ignorenulls=True).alias("_state")))
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select("_key", "_block", F.last("_state", ignorenulls=True).over(earlier).alias("_state"))
               .where("_state IS NOT NULL"))

    # The carried state has no time and sorts first; a version sorts before the events of its instant.
    together = carried.unionByName(given, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = (Window.partitionBy("_key", "_block").orderBy(F.col("_time").asc_nulls_first(), F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = together.withColumn("_found", F.last("_state", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    answered = found.select("_row.*", *[F.col("_found").getField(c).alias(c) for c in columns])
    unknown = events.where(~known).select("*", *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in columns])
    return answered.union(unknown)
