"""Streaming lookups of newly listed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmframe.session import ensure_checkpoint_dir, job_folder
from crmframe.sources.objects import read_table, table_path
from crmframe.streaming.common import landed_stream, run_available


# Layout of the saved state; state of another layout is never resumed.
_LAYOUT = "keys and pairs"


def lead_email_index(leads: DataFrame) -> DataFrame:
    """Distinct (lower-cased e-mail, lead Id) pairs of the stored leads."""
    return (leads.select(F.lower("Email").alias("k"), "Id").where(F.col("k").isNotNull()).distinct())


def start_key_lookup(entries: DataFrame, index: DataFrame, folder: str) -> StreamingQuery:
    """Emit each (list, lead Id) pair found by arriving e-mail keys, once.

    Arriving entries join the static lead index. The keys each list had and
    the pairs already emitted are kept in state, so restarts and repeated
    keys add nothing, and a key listed very often is looked up once per list.
    """
    keys = (entries.where((F.col("target_object") == "Lead") & (F.col("lookup_col") == "Email")
                          & F.col("key_value").isNotNull())
            .select("list_name", F.lower("key_value").alias("k")).dropDuplicates(["list_name", "k"]))
    pairs = keys.join(index, "k").select("list_name", "Id").dropDuplicates(["list_name", "Id"])
    return (pairs.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start(f"{folder}/pairs"))


def stream_lookup_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Leads found by e-mail key-list entries as they arrive.

    Leads are taken as stored when the run starts.
    """
    folder = job_folder(spark, "stream_lookup_new_keys", table_path(root, "tracked_keys"), table_path(root, "leads"), _LAYOUT)
    entries = landed_stream(spark, root, "tracked_keys")
    # Materialised once per run: micro-batches join the stored index instead of
    # re-reading and de-duplicating the whole leads table each time.
    ensure_checkpoint_dir(spark)
    index = lead_email_index(read_table(spark, root, "leads")).checkpoint()
    run_available(start_key_lookup(entries, index, folder))
    return spark.read.schema("list_name string, Id string").parquet(f"{folder}/pairs")


LISTED_LEAD_PAIRS_SQL = """
SELECT DISTINCT k.list_name, l.Id FROM tracked_keys k JOIN leads l ON lower(l.Email) = lower(k.key_value)
WHERE k.target_object = 'Lead' AND k.lookup_col = 'Email' AND k.key_value IS NOT NULL
"""
