"""Jobs over the history of records: what changed, and what was true when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.timefmt import iso_instant
from crmframe.operators.asof import as_of
from crmframe.operators.differences import differing_records
from crmframe.operators.funnel import steps_in_order
from crmframe.operators.history import field_changes
from crmframe.operators.state import write_version
from crmframe.operators.versions import current_version, latest_by
from crmframe.session import job_folder
from crmframe.sources import pages as P
from crmframe.sources.objects import read_table, table_path


def landed_versions(pages: DataFrame) -> DataFrame:
    """``object_name, Id, SystemModstamp, rec``: every version of each landed record once.

    Of records with the same stamp, that of the page fetched last counts.
    Records without an id or stamp are left out.
    """
    recs = (P.good_records(pages)
            .withColumn("Id", F.try_variant_get("rec", "$.Id", "string"))
            .withColumn("SystemModstamp", iso_instant(F.try_variant_get("rec", "$.SystemModstamp", "string")))
            .select("object_name", "Id", "SystemModstamp", "fetched_at", "page_id", "record_no", "rec")
            .where("Id IS NOT NULL AND SystemModstamp IS NOT NULL"))
    return latest_by(recs, ["object_name", "Id", "SystemModstamp"], ["fetched_at", "page_id", "record_no"], ["rec"])


def field_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a field value between versions of landed records, undeclared fields included."""
    versions = landed_versions(read_table(spark, root, "record_pages"))
    return field_changes(versions, ["object_name", "Id"], "SystemModstamp", "rec", {"LastModifiedDate", "SystemModstamp"})


def stage_at_activity(spark: SparkSession, root: str) -> DataFrame:
    """The stage and amount that each activity's deal had when the activity took place."""
    activities = read_table(spark, root, "opportunity_activities").select("activity_id", "OpportunityId", "ActivityDate")
    deals = read_table(spark, root, "opportunities").select("Id", "SystemModstamp", "StageName", "Amount", "IsDeleted")
    return as_of(activities, deals, "OpportunityId", "ActivityDate", "Id", "SystemModstamp", ["StageName", "Amount", "IsDeleted"])


STATE_AT_ACTIVITY_SQL = """
WITH versions AS (SELECT DISTINCT Id, SystemModstamp, StageName, Amount, IsDeleted FROM opportunities)
SELECT a.activity_id, a.OpportunityId, a.ActivityDate, v.StageName, v.Amount, v.IsDeleted
FROM opportunity_activities a ASOF LEFT JOIN versions v ON a.OpportunityId = v.Id AND a.ActivityDate >= v.SystemModstamp
"""


def activity_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How far each deal got from e-mail over meeting to demo, in that order within 60 days."""
    activities = read_table(spark, root, "opportunity_activities").select("OpportunityId", "ActivityDate", F.lower(F.trim("Type")).alias("kind"))
    return steps_in_order(activities, "OpportunityId", "ActivityDate", "kind", ["email", "meeting", "demo"], within_days=60)


# The newest e-mail before a meeting, then the newest such meeting before a demo, give the shortest run.
FUNNEL_STEPS_SQL = """
WITH events AS (
  SELECT OpportunityId AS deal, ActivityDate AS happened, lower(trim(Type)) AS kind FROM opportunity_activities WHERE OpportunityId IS NOT NULL),
emails AS (SELECT DISTINCT deal, happened FROM events WHERE kind = 'email'),
meetings AS (
  SELECT DISTINCT m.deal, m.happened, e.happened AS start FROM events m ASOF JOIN emails e ON m.deal = e.deal AND m.happened > e.happened WHERE m.kind = 'meeting'),
demos AS (
  SELECT d.deal, d.happened, m.start FROM events d ASOF JOIN meetings m ON d.deal = m.deal AND d.happened > m.happened WHERE d.kind = 'demo'),
passed AS (
  SELECT deal, 1 AS step, happened FROM emails
  UNION ALL SELECT deal, 2, happened FROM meetings WHERE happened - start <= INTERVAL 60 DAY
  UNION ALL SELECT deal, 3, happened FROM demos WHERE happened - start <= INTERVAL 60 DAY)
SELECT deal AS OpportunityId, max(step) AS steps, min(happened) FILTER (WHERE step = 1) AS email_at,
       min(happened) FILTER (WHERE step = 2) AS meeting_at, min(happened) FILTER (WHERE step = 3) AS demo_at
FROM passed GROUP BY deal
"""


COMPARED_FIELDS = ["AccountId", "OwnerId", "StageName", "Amount", "CurrencyIsoCode", "CloseDate", "IsDeleted"]


def extract_diff(spark: SparkSession, root: str) -> DataFrame:
    """Deals that differ between an extract as of the start of 2026 and one of now, and in which fields."""
    deals = read_table(spark, root, "opportunities").select("Id", "SystemModstamp", *COMPARED_FIELDS)
    folder = job_folder(spark, "extract_diff", table_path(root, "opportunities"))
    stored = {name: write_version(current_version(rows, COMPARED_FIELDS).drop("SystemModstamp"), f"{folder}/{name}")
              for name, rows in (("before", deals.where("SystemModstamp < TIMESTAMP '2026-01-01 00:00:00Z'")), ("now", deals))}
    return differing_records(spark.read.parquet(stored["before"]), spark.read.parquet(stored["now"]), "Id")


CHANGED_SINCE_2026_SQL = """
WITH before AS (
  SELECT * FROM opportunities WHERE SystemModstamp < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) = 1),
now AS (SELECT * FROM opportunities QUALIFY row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) = 1),
compared AS (
  SELECT n.Id, CASE WHEN b.Id IS NULL THEN 'added' ELSE 'changed' END AS change,
         CASE WHEN b.Id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([CASE WHEN b.AccountId IS DISTINCT FROM n.AccountId THEN 'AccountId' END,
           CASE WHEN b.OwnerId IS DISTINCT FROM n.OwnerId THEN 'OwnerId' END,
           CASE WHEN b.StageName IS DISTINCT FROM n.StageName THEN 'StageName' END,
           CASE WHEN b.Amount IS DISTINCT FROM n.Amount THEN 'Amount' END,
           CASE WHEN b.CurrencyIsoCode IS DISTINCT FROM n.CurrencyIsoCode THEN 'CurrencyIsoCode' END,
           CASE WHEN b.CloseDate IS DISTINCT FROM n.CloseDate THEN 'CloseDate' END,
           CASE WHEN b.IsDeleted IS DISTINCT FROM n.IsDeleted THEN 'IsDeleted' END], lambda f: f IS NOT NULL) END AS fields
  FROM now n LEFT JOIN before b ON b.Id = n.Id)
SELECT * FROM compared WHERE change = 'added' OR len(fields) > 0
"""
