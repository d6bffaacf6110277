"""Streaming bursts of contact per deal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmframe.operators.state import compact_batches, read_batches, read_with_snapshot, write_batch_once
from crmframe.session import job_folder
from crmframe.sources.objects import table_path
from crmframe.streaming.common import landed_stream, run_available

# Activities equal in these are one activity, however often it was logged.
ACTIVITY = ["OpportunityId", "Type", "IsInbound", "DurationMinutes", "ActivityDate"]
_SEEN = "OpportunityId string, Type string, IsInbound boolean, DurationMinutes int, ActivityDate timestamp"

# An activity up to ``open_until`` still joins the burst.
_BURSTS = "OpportunityId string, started_at timestamp, ended_at timestamp, open_until timestamp, activities long, inbound long"

# Layout of the saved state; state of another layout is never resumed.
_LAYOUT = "bursts by batch"


def join_bursts(bursts: DataFrame, *within: str) -> DataFrame:
    """Join the bursts of one deal that begin while one before them is still open.

    With ``within``, only bursts that are equal in these columns too.
    """
    keys = ["OpportunityId", *within]
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    reach = F.max("open_until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("started_at") <= reach, 0).otherwise(1)
    numbered = bursts.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(in_order))
    return (numbered.groupBy(*keys, "burst")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.max("open_until").alias("open_until"),
                 F.sum("activities").alias("activities"), F.sum("inbound").alias("inbound"))
            .drop("burst", *within))


def _unseen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """The distinct activities of ``batch`` that are not in ``seen``."""
    first, last = batch.agg(F.min(F.unix_micros("ActivityDate")), F.max(F.unix_micros("ActivityDate"))).first()
    # Files of other times are skipped.
    near = seen.where(F.col("ActivityDate").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
                      | F.col("ActivityDate").isNull())
    same = [batch[c].eqNullSafe(near[c]) for c in ACTIVITY]
    return batch.join(near, same, "left_anti").dropDuplicates(ACTIVITY)


def start_bursts(stream: DataFrame, folder: str, gap_days: float = 14) -> StreamingQuery:
    """Follow each deal's bursts of activities, however late an activity arrives.

    Each micro-batch writes the activities that no batch before it had to
    ``<folder>/seen`` and the bursts that these form to ``<folder>/changes``,
    once by batch id. Readers join the bursts of all batches, so a late
    activity starts a burst, extends one or joins two.
    """
    gap = int(gap_days * 86_400_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_batches(spark, f"{folder}/seen", _SEEN)
        new = _unseen(batch, seen) if batch_id else batch.dropDuplicates(ACTIVITY)
        write_batch_once(new, f"{folder}/seen", batch_id)
        # Read back, so that a retry takes the same activities.
        new = read_batches(spark, f"{folder}/seen", _SEEN, after=batch_id - 1)
        single = new.select("OpportunityId", F.col("ActivityDate").alias("started_at"), F.col("ActivityDate").alias("ended_at"),
                            F.timestamp_micros(F.unix_micros("ActivityDate") + gap).alias("open_until"), F.lit(1).cast("long").alias("activities"),
                            F.coalesce(F.col("IsInbound").cast("long"), F.lit(0)).alias("inbound"), F.year("ActivityDate").alias("year"))
        # By year first, so that a busy deal is not one task's work.
        write_batch_once(join_bursts(single, "year"), f"{folder}/changes", batch_id)

    return (stream.where("OpportunityId IS NOT NULL").select(*ACTIVITY).writeStream
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(write).trigger(availableNow=True).start())


def current_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per burst as of the last micro-batch."""
    return join_bursts(read_with_snapshot(spark, folder, _BURSTS)).drop("open_until")


def compact_bursts(spark: SparkSession, folder: str) -> str:
    """Write the bursts so far as one snapshot, so that readers take it and later micro-batches only."""
    return compact_batches(spark, folder, _BURSTS, join_bursts)


def stream_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of contact per deal: activities at most 14 days apart, kept up to date as they arrive."""
    folder = job_folder(spark, "stream_activity_sessions", table_path(root, "opportunity_activities"), _LAYOUT)
    run_available(start_bursts(landed_stream(spark, root, "opportunity_activities"), folder))
    return current_bursts(spark, folder)


ACTIVITY_BURSTS_SQL = """
WITH once AS (SELECT DISTINCT OpportunityId, Type, IsInbound, DurationMinutes, ActivityDate FROM opportunity_activities
              WHERE OpportunityId IS NOT NULL),
marked AS (SELECT *, CASE WHEN ActivityDate - lag(ActivityDate) OVER w <= INTERVAL 336 HOUR THEN 0 ELSE 1 END AS begins
           FROM once WINDOW w AS (PARTITION BY OpportunityId ORDER BY ActivityDate)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY OpportunityId ORDER BY ActivityDate RANGE UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT OpportunityId, min(ActivityDate) AS started_at, max(ActivityDate) AS ended_at, count(*) AS activities,
       CAST(count(*) FILTER (IsInbound) AS BIGINT) AS inbound
FROM numbered GROUP BY OpportunityId, burst
"""
