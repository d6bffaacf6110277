"""Streaming current-state table of deals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmframe.operators.state import compact_batches, read_with_snapshot, write_batch_once
from crmframe.operators.versions import latest_by
from crmframe.session import job_folder
from crmframe.sources.objects import table_path
from crmframe.streaming.common import landed_stream, run_available

UPSERT_COLUMNS = ["Id", "StageName", "Amount", "IsDeleted", "SystemModstamp"]
_CHANGES = "Id string, StageName string, Amount double, IsDeleted boolean, SystemModstamp timestamp"


def start_upsert(stream: DataFrame, folder: str) -> StreamingQuery:
    """Keep the newest version of each record as versions stream in.

    A streaming aggregation keyed by Id holds each record's newest version
    in checkpointed state (``max_by`` on the stamp, so a late, older
    version never wins and an exact repeat changes nothing). Each
    micro-batch writes the records it changed once, by batch id.
    """
    newest = stream.groupBy("Id").agg(
        F.max_by(F.struct("StageName", "Amount", "IsDeleted", "SystemModstamp"), "SystemModstamp").alias("v"))
    changes = newest.select("Id", "v.StageName", "v.Amount", "v.IsDeleted", "v.SystemModstamp")
    table = f"{folder}/changes"
    return (changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(lambda df, batch_id: write_batch_once(df, table, batch_id))
            .trigger(availableNow=True).start())


def _newest(changes: DataFrame) -> DataFrame:
    return latest_by(changes, ["Id"], ["SystemModstamp"], UPSERT_COLUMNS[1:])


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state table: the newest written version of each Id.

    Reads the newest compacted snapshot (if any) and only the micro-batches
    written after the last batch it covers.
    """
    return _newest(read_with_snapshot(spark, folder, _CHANGES))


def compact(spark: SparkSession, folder: str) -> str:
    """Write the current-state table as a snapshot covering every batch so far.

    Run it between stream runs, or from a separate schedule.
    """
    return compact_batches(spark, folder, _CHANGES, _newest)


def stream_upsert_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Current-state deal table kept up to date from the stream of landed versions."""
    folder = job_folder(spark, "stream_upsert_opportunities", table_path(root, "opportunities"))
    stream = landed_stream(spark, root, "opportunities")
    run_available(start_upsert(stream, folder))
    return current_table(spark, folder).select(*UPSERT_COLUMNS)


CURRENT_DEALS_STATE_SQL = """
SELECT Id, StageName, Amount, IsDeleted, SystemModstamp FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM opportunities) WHERE rn = 1
"""
