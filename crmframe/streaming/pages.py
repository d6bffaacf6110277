"""Streaming jobs over landed result pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmframe.functions.timefmt import iso_instant
from crmframe.operators.state import compact_batches, read_with_snapshot, write_batch_once
from crmframe.session import job_folder
from crmframe.sources.objects import table_path
from crmframe.sources.pages import parsed_body
from crmframe.streaming.common import landed_stream, run_available


def _classified(stream: DataFrame) -> DataFrame:
    """Parse each landing once; keep the records array and the verdict."""
    v = parsed_body(F.col("body"))
    parsed = stream.select("page_id", "query_locator", "object_name", "api_version", "page_no", "fetched_at",
                           "http_status", F.try_variant_get(v, "$.records", "array<variant>").alias("_recs"))
    good = (F.col("http_status") == 200) & F.col("_recs").isNotNull()
    return parsed.select("*", good.alias("good"),
                         F.when(F.col("http_status") != 200, F.lit("http_status"))
                         .when(F.col("_recs").isNull(), F.lit("bad_body")).alias("reason"))


def _records(pages: DataFrame) -> DataFrame:
    recs = pages.select("page_id", "query_locator", "object_name", "page_no", "fetched_at",
                        F.posexplode("_recs").alias("record_no", "rec"))
    return recs.select("page_id", "query_locator", "object_name", "page_no", "fetched_at",
                       F.col("record_no").cast("int").alias("record_no"),
                       F.try_variant_get("rec", "$.Id", "string").alias("Id"),
                       iso_instant(F.try_variant_get("rec", "$.SystemModstamp", "string")).alias("SystemModstamp"))


INGEST_COLUMNS = ["query_locator", "page_no", "record_no", "object_name", "Id", "SystemModstamp"]
_RECORD_ROWS = ("query_locator string, page_no int, record_no int, object_name string, Id string, "
                "SystemModstamp timestamp")
_QUARANTINE_ROWS = "page_id bigint, query_locator string, page_no int, http_status int, reason string"


def start_page_ingest(stream: DataFrame, folder: str) -> StreamingQuery:
    """Start ingesting a page landing stream: records of good pages, and the quarantine.

    One query parses each landing once. Good re-landings of a page share one
    key and pass once (the keys seen are kept in state); every bad landing
    has a key of its own. Each micro-batch writes its records to
    ``<folder>/records`` and its bad landings to ``<folder>/quarantine``
    exactly once by batch id, so a restarted run neither loses nor repeats
    rows.
    """
    cls = _classified(stream)
    key = (F.when(F.col("good"), F.concat_ws("\x1f", F.lit("page"), "query_locator", F.col("page_no").cast("string")))
           .otherwise(F.concat_ws("\x1f", F.lit("landing"), F.col("page_id").cast("string"))))
    landings = cls.withColumn("_landing_key", key).dropDuplicates(["_landing_key"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where(~F.col("good")).select("page_id", "query_locator", "page_no", "http_status", "reason")
            write_batch_once(bad, f"{folder}/quarantine", batch_id)
            write_batch_once(_records(batch.where("good")).select(*INGEST_COLUMNS), f"{folder}/records", batch_id)
        finally:
            batch.unpersist()

    return (landings.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(write).trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Every record ingested so far by ``start_page_ingest`` into ``folder``."""
    return read_with_snapshot(spark, folder, _RECORD_ROWS, "records").select(*INGEST_COLUMNS)


def read_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing quarantined so far by ``start_page_ingest`` into ``folder``."""
    return read_with_snapshot(spark, folder, _QUARANTINE_ROWS, "quarantine")


def compact_ingested(spark: SparkSession, folder: str) -> None:
    """Rewrite the per-batch record and quarantine folders as snapshots.

    Long-running ingests otherwise leave one small folder per micro-batch;
    readers take the newest snapshot plus only later batches.
    """
    compact_batches(spark, folder, _RECORD_ROWS, table="records")
    compact_batches(spark, folder, _QUARANTINE_ROWS, table="quarantine")


def stream_ingest_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed pages as a stream; returns every record ingested so far."""
    folder = job_folder(spark, "stream_ingest_pages", table_path(root, "record_pages"))
    run_available(start_page_ingest(landed_stream(spark, root, "record_pages"), folder))
    return read_ingested(spark, folder)


_LATE_ROWS = "page_id long, record_no int, object_name string, Id string, SystemModstamp timestamp, newest_seen timestamp"
_NEWEST_ROWS = "object_name string, Id string, newest timestamp"


def newest_stamps(rows: DataFrame) -> DataFrame:
    """Per record, the newest stamp of any micro-batch."""
    return rows.groupBy("object_name", "Id").agg(F.max("newest").alias("newest"))


def start_late_versions(stream: DataFrame, folder: str) -> StreamingQuery:
    """Flag records landing after a newer version of the same record.

    Pages are taken in landing order. Each micro-batch writes the newest
    stamp of its records to ``<folder>/newest`` and its late records to
    ``<folder>/late``, once by batch id; a record is compared with earlier
    pages of its own batch and with the newest stamps of earlier batches.
    """
    good = _classified(stream).where("good")
    recs = _records(good).where(F.col("Id").isNotNull()).select("page_id", "record_no", "object_name", "Id", "SystemModstamp")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            before = newest_stamps(read_with_snapshot(spark, folder, _NEWEST_ROWS, "newest"))
            earlier_pages = (Window.partitionBy("object_name", "Id").orderBy("page_id")
                             .rangeBetween(Window.unboundedPreceding, -1))
            seen = F.greatest(F.max("SystemModstamp").over(earlier_pages), "newest")
            late = (batch.join(before, ["object_name", "Id"], "left").withColumn("newest_seen", seen)
                    .where(F.col("SystemModstamp") < F.col("newest_seen")))
            # The stamps come last: a retry that finds them has nothing left to
            # write, and one that does not compares with earlier batches alone.
            write_batch_once(late.select("page_id", "record_no", "object_name", "Id", "SystemModstamp", "newest_seen"),
                             f"{folder}/late", batch_id)
            newest = batch.groupBy("object_name", "Id").agg(F.max("SystemModstamp").alias("newest"))
            write_batch_once(newest.where(F.col("newest").isNotNull()), f"{folder}/newest", batch_id)
        finally:
            batch.unpersist()

    return (recs.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(write).trigger(availableNow=True).start())


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """Every late record flagged so far by ``start_late_versions`` into ``folder``."""
    return read_with_snapshot(spark, folder, _LATE_ROWS, "late")


def compact_late_versions(spark: SparkSession, folder: str) -> None:
    """Snapshot the newest stamps and late records, so later batches and reads skip what they cover."""
    compact_batches(spark, folder, _NEWEST_ROWS, newest_stamps, table="newest")
    compact_batches(spark, folder, _LATE_ROWS, table="late")


def stream_late_versions(spark: SparkSession, root: str) -> DataFrame:
    """Landed records that arrived after a newer version had already landed."""
    folder = job_folder(spark, "stream_late_versions", table_path(root, "record_pages"))
    run_available(start_late_versions(landed_stream(spark, root, "record_pages"), folder))
    return read_late(spark, folder)


_PAGE_FACTS = "object_name string, query_locator string, page_no int, first_fetched timestamp, n_records int"


def start_page_volume(stream: DataFrame, folder: str) -> StreamingQuery:
    """Keep, per landed page, its earliest good landing and record count.

    The per-page aggregation state lives in the checkpoint; each
    micro-batch writes the pages it changed once, by batch id.
    """
    good = _classified(stream).where("good")
    per_page = good.groupBy("object_name", "query_locator", "page_no").agg(
        F.min("fetched_at").alias("first_fetched"), F.max(F.size("_recs")).alias("n_records"))
    table = f"{folder}/changes"
    return (per_page.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(lambda df, batch_id: write_batch_once(df, table, batch_id))
            .trigger(availableNow=True).start())


def page_facts(facts: DataFrame) -> DataFrame:
    """One row per page: its earliest good landing and record count."""
    return facts.groupBy("object_name", "query_locator", "page_no").agg(
        F.min("first_fetched").alias("first_fetched"), F.max("n_records").alias("n_records"))


def compact_page_volume(spark: SparkSession, folder: str) -> str:
    """Snapshot the per-page facts so later reads skip the batches it covers."""
    return compact_batches(spark, folder, _PAGE_FACTS, page_facts)


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Pages and records per object and UTC hour of each page's first landing."""
    pages = page_facts(facts)
    return (pages.groupBy("object_name", F.window("first_fetched", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("n_records").cast("bigint").alias("records")))


def stream_hourly_page_volume(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages and records per object and hour, late pages included."""
    folder = job_folder(spark, "stream_hourly_page_volume", table_path(root, "record_pages"))
    run_available(start_page_volume(landed_stream(spark, root, "record_pages"), folder))
    return hourly_volume(read_with_snapshot(spark, folder, _PAGE_FACTS))


# DuckDB statement of good landings and their records (every landing, in
# page order), shared by the SQL checks below.
_GOOD_RECORDS_SQL = """
WITH landed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                 THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY', false)
                 ELSE false END AS has_records
  FROM record_pages),
good AS (SELECT * FROM landed WHERE http_status = 200 AND has_records),
recs AS (
  SELECT page_id, query_locator, object_name, page_no, fetched_at,
         unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS rec,
         CAST(unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS INTEGER) AS record_no
  FROM good),
typed AS (SELECT *, rec->>'$.Id' AS Id,
                 try_strptime(rec->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z') AS SystemModstamp FROM recs)
"""

STREAMED_RECORDS_SQL = _GOOD_RECORDS_SQL + """
SELECT query_locator, page_no, record_no, object_name, Id, SystemModstamp FROM typed
WHERE page_id IN (SELECT min(page_id) FROM good GROUP BY query_locator, page_no)
"""

LATE_RECORDS_SQL = _GOOD_RECORDS_SQL + """
SELECT page_id, record_no, object_name, Id, SystemModstamp, newest_seen FROM (
  SELECT *, max(SystemModstamp) OVER (PARTITION BY object_name, Id ORDER BY page_id
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM typed WHERE Id IS NOT NULL)
WHERE SystemModstamp < newest_seen
"""

HOURLY_PAGES_SQL = _GOOD_RECORDS_SQL + """
SELECT object_name, to_timestamp(floor(epoch(first_fetched) / 3600) * 3600) AS window_start, count(*) AS pages,
       CAST(sum(n_records) AS BIGINT) AS records
FROM (SELECT object_name, query_locator, page_no, min(fetched_at) AS first_fetched,
             max(json_array_length(body, '$.records')) AS n_records
      FROM good GROUP BY object_name, query_locator, page_no)
GROUP BY 1, 2
"""
