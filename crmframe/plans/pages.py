"""Jobs over landed result pages: scan, ingest, quarantine, profiling, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.text import email_key
from crmframe.functions.timefmt import iso_instant
from crmframe.operators.nested import flatten_json as flatten_json_columns
from crmframe.operators.state import read_current, write_version
from crmframe.operators.versions import latest_by
from crmframe.session import job_folder, new_run_id
from crmframe.sources import pages as P
from crmframe.sources.objects import read_table, table_path

# DuckDB statement of which landings are good, which page landing is kept,
# and the records of kept pages; shared by the SQL checks in this module.
_RECORDS_SQL = """
WITH landed AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body)
                 THEN coalesce(json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY', false)
                 ELSE false END AS has_records,
            CASE WHEN body IS NOT NULL AND json_valid(body) THEN coalesce(json_type(body) = 'OBJECT', false)
                 ELSE false END AS is_object
  FROM record_pages),
good AS (SELECT * FROM landed WHERE http_status = 200 AND has_records),
kept AS (SELECT * FROM good WHERE page_id IN (SELECT min(page_id) FROM good GROUP BY query_locator, page_no)),
kept_records AS (
  SELECT page_id, query_locator, object_name, api_version, page_no, fetched_at,
         unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS rec,
         CAST(unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS INTEGER) AS record_no
  FROM kept)
"""


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "record_pages")


def record_columns(recs: DataFrame) -> DataFrame:
    """Typed top-level fields of landed records next to their page columns.

    Each field is read from the record variant by its path; reading only
    the needed paths costs about half of casting whole records to a struct.
    """
    def get(path: str, dtype: str = "string"):
        return F.try_variant_get("rec", path, dtype)

    return recs.select(
        *[c for c in recs.columns if c != "rec"],
        get("$.Id").alias("Id"),
        get("$.AccountId").alias("AccountId"),
        get("$.OwnerId").alias("OwnerId"),
        get("$.IsDeleted", "boolean").alias("IsDeleted"),
        get("$.Email").alias("Email"),
        get("$.Status").alias("Status"),
        iso_instant(get("$.LastModifiedDate")).alias("LastModifiedDate"),
        iso_instant(get("$.SystemModstamp")).alias("SystemModstamp"),
        get("$.Account.Name").alias("Account_Name"),
        get("$.Account.Owner.Name").alias("Account_Owner_Name"),
    )


def scan_record_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every page whose body holds a records array."""
    recs = P.explode_records(_pages(spark, root))
    return recs.select("page_id", "record_no",
                       F.try_variant_get("rec", "$.attributes.type", "string").alias("type"),
                       F.try_variant_get("rec", "$.Id", "string").alias("Id"))


ALL_LANDED_RECORDS_SQL = _RECORDS_SQL + """,
all_records AS (
  SELECT page_id, unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS rec,
         CAST(unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS INTEGER) AS record_no
  FROM landed WHERE has_records)
SELECT page_id, record_no, rec->>'$.attributes.type' AS type, rec->>'$.Id' AS Id FROM all_records
"""


def ingest_pages(pages: DataFrame, out: str) -> tuple[str, str]:
    """Validate pages, write quarantined landings and flat records per object.

    Writes ``<out>/quarantine`` (page_id, locator, page number, status,
    reason) and ``<out>/records`` partitioned by ``object_name``. Each page
    is ingested once however often it landed. Returns both folders.
    """
    # Flat rows, without bodies; both outputs come from them, so each body is parsed once.
    rows = record_columns(P.landed_records(pages)).select("page_id", "http_status", "good", "reason", *INGESTED_COLUMNS).persist()
    try:
        bad = rows.where(~F.col("good")).select("page_id", "query_locator", "page_no", "http_status", "reason")
        bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
        records = P.once_per_page(rows.where(F.col("good") & F.col("record_no").isNotNull())).select(*INGESTED_COLUMNS)
        records.write.mode("errorifexists").partitionBy("object_name").parquet(f"{out}/records")
    finally:
        rows.unpersist()
    return f"{out}/records", f"{out}/quarantine"


INGESTED_COLUMNS = ["object_name", "query_locator", "page_no", "record_no", "Id", "AccountId", "OwnerId",
                    "IsDeleted", "SystemModstamp", "Account_Name", "Account_Owner_Name"]


def ingested_records(pages: DataFrame) -> DataFrame:
    """Flat records of good pages, each landed page once."""
    flat = record_columns(P.good_records(pages)).select("page_id", *INGESTED_COLUMNS)
    return P.once_per_page(flat).select(*INGESTED_COLUMNS)


def ingest_record_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ingest landed pages: quarantine bad ones, write flat records per object.

    Each run writes to a new folder under the shared work area and returns
    the records it wrote.
    """
    out = f"{job_folder(spark, 'ingest_record_pages', table_path(root, 'record_pages'))}/run={new_run_id()}"
    pages = _pages(spark, root)
    records, _ = ingest_pages(pages, out)
    # With a declared schema a run that found no good record reads back as an empty table.
    return spark.read.schema(ingested_records(pages).schema).parquet(records).select(*INGESTED_COLUMNS)


INGESTED_RECORDS_SQL = _RECORDS_SQL + """
SELECT object_name, query_locator, page_no, record_no, rec->>'$.Id' AS Id, rec->>'$.AccountId' AS AccountId,
       rec->>'$.OwnerId' AS OwnerId, CAST(rec->>'$.IsDeleted' AS BOOLEAN) AS IsDeleted,
       try_strptime(rec->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z') AS SystemModstamp,
       rec->>'$.Account.Name' AS Account_Name, rec->>'$.Account.Owner.Name' AS Account_Owner_Name
FROM kept_records
"""


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that cannot be ingested, and why."""
    return P.quarantine(_pages(spark, root))


QUARANTINED_PAGES_SQL = _RECORDS_SQL + """
SELECT page_id, query_locator, page_no, http_status,
       CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'bad_body' END AS reason
FROM landed WHERE NOT (http_status = 200 AND has_records)
"""


def _kept_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per page and field: ``n_records`` that carry the field, each page counted once.

    Counts, not records, are compared between landings: re-landed pages
    have the same counts, so those of one landing are the page's.
    """
    page = ["object_name", "api_version", "query_locator", "page_no"]
    keys = (P.good_records(_pages(spark, root)).select(*page, "page_id", F.explode(P.record_keys("rec")).alias("field"))
            .where(F.col("field") != "attributes"))
    return (keys.groupBy(*page, "field", "page_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*page, "field").agg(F.min_by("n", "page_id").alias("n_records")))


def discover_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which top-level fields landed records of each object carry, and how often."""
    return (_kept_record_keys(spark, root).groupBy("object_name", "field")
            .agg(F.sum("n_records").alias("n_records")))


_KEPT_KEYS_SQL = _RECORDS_SQL + """,
keys AS (SELECT object_name, api_version, unnest(json_keys(rec)) AS field FROM kept_records)
"""

FIELDS_CARRIED_SQL = _KEPT_KEYS_SQL + """
SELECT object_name, field, count(*) AS n_records FROM keys WHERE field <> 'attributes'
GROUP BY object_name, field
"""


def fields_by_api_version(spark: SparkSession, root: str) -> DataFrame:
    """Fields landed records carry per object and API version."""
    return (_kept_record_keys(spark, root).groupBy("object_name", "api_version", "field")
            .agg(F.sum("n_records").alias("n_records")))


FIELDS_BY_VERSION_SQL = _KEPT_KEYS_SQL + """
SELECT object_name, api_version, field, count(*) AS n_records FROM keys WHERE field <> 'attributes'
GROUP BY object_name, api_version, field
"""


def flatten_json(spark: SparkSession, root: str) -> DataFrame:
    """Page envelopes (total, done, next link) flattened without a declared schema."""
    pages = _pages(spark, root).select("page_id", "body")
    return flatten_json_columns(pages, "body", sep="_", keep=["page_id"], include_arrays=False)


PAGE_ENVELOPES_SQL = _RECORDS_SQL + """
SELECT page_id, CAST(body->>'$.totalSize' AS BIGINT) AS body_totalSize, CAST(body->>'$.done' AS BOOLEAN) AS body_done,
       body->>'$.nextRecordsUrl' AS body_nextRecordsUrl
FROM landed WHERE is_object
"""

UPSERT_COLUMNS = ["object_name", "Id", "AccountId", "OwnerId", "IsDeleted", "Email", "Status",
                  "LastModifiedDate", "SystemModstamp"]


def newest_records(recs: DataFrame) -> DataFrame:
    """Per (object, Id): the newest version by stamp, then fetch time, page and position."""
    flat = record_columns(recs).select(
        "object_name", "Id", "AccountId", "OwnerId", "IsDeleted",
        F.when(F.col("object_name") == "Contact", F.col("Email")).alias("Email"),
        F.when(F.col("object_name") == "Case", F.col("Status")).alias("Status"),
        "LastModifiedDate", "SystemModstamp", "fetched_at", "page_id", "record_no")
    newest = latest_by(flat.where(F.col("Id").isNotNull()), ["object_name", "Id"],
                       ["SystemModstamp", "fetched_at", "page_id", "record_no"],
                       UPSERT_COLUMNS[2:] + ["fetched_at", "page_id", "record_no"])
    return newest


def merge_pages(spark: SparkSession, pages: DataFrame, table: str) -> DataFrame:
    """Merge good pages' records into the current-state table at ``table``.

    The merge keeps, per (object, Id), the greatest (stamp, fetch time,
    page, position); that choice is order-free and idempotent, so applying
    the same pages again, or in another order, gives the same table.
    """
    incoming = newest_records(P.good_records(pages))
    current = read_current(spark, table, incoming.schema)
    merged = incoming if current is None else incoming.unionByName(current)
    state = latest_by(merged, ["object_name", "Id"], ["SystemModstamp", "fetched_at", "page_id", "record_no"],
                      UPSERT_COLUMNS[2:] + ["fetched_at", "page_id", "record_no"])
    path = write_version(state, table, partition_by=["object_name"])
    return spark.read.schema(state.schema).parquet(path)


def upsert_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Current-state Contact and Case tables merged from landed pages."""
    table = f"{job_folder(spark, 'upsert_from_pages', table_path(root, 'record_pages'))}/current"
    return merge_pages(spark, _pages(spark, root), table).select(*UPSERT_COLUMNS)


NEWEST_PAGE_RECORDS_SQL = _RECORDS_SQL + """,
flat AS (
  SELECT object_name, rec->>'$.Id' AS Id, rec->>'$.AccountId' AS AccountId, rec->>'$.OwnerId' AS OwnerId,
         CAST(rec->>'$.IsDeleted' AS BOOLEAN) AS IsDeleted,
         CASE WHEN object_name = 'Contact' THEN rec->>'$.Email' END AS Email,
         CASE WHEN object_name = 'Case' THEN rec->>'$.Status' END AS Status,
         try_strptime(rec->>'$.LastModifiedDate', '%Y-%m-%dT%H:%M:%S.%g%z') AS LastModifiedDate,
         try_strptime(rec->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z') AS SystemModstamp,
         fetched_at, page_id, record_no
  FROM kept_records)
SELECT object_name, Id, AccountId, OwnerId, IsDeleted, Email, Status, LastModifiedDate, SystemModstamp
FROM (SELECT *, row_number() OVER (PARTITION BY object_name, Id
      ORDER BY SystemModstamp DESC NULLS LAST, fetched_at DESC, page_id DESC, record_no DESC) AS rn
      FROM flat WHERE Id IS NOT NULL)
WHERE rn = 1
"""


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per query: did every page land, and do the records add up to the total?"""
    return completeness(_pages(spark, root))


def completeness(pages: DataFrame) -> DataFrame:
    """Per query locator: announced total, pages and records landed, and whether complete.

    Complete means good pages 0..m all landed, page m says ``done`` and the
    records add up to the total. A query with no good landing has a null
    total, 0 pages and 0 records, and is not complete.
    """
    cls = P.classify_pages(pages)
    locators = cls.groupBy("query_locator").agg(F.min("object_name").alias("object_name"))
    per_page = (cls.where("good").groupBy("query_locator", "page_no")
                .agg(F.max("total_size").alias("total_size"), F.max("n_records").alias("n_records"),
                     F.max(F.col("done").cast("int")).alias("done")))
    per_query = per_page.groupBy("query_locator").agg(
        F.max("total_size").alias("total_size"),
        F.count(F.lit(1)).cast("int").alias("pages_landed"),
        F.sum("n_records").cast("bigint").alias("records_landed"),
        F.min("page_no").alias("_first"),
        F.max("page_no").alias("_last"),
        F.max_by("done", "page_no").alias("_last_done"))
    out = locators.join(per_query, "query_locator", "left")
    complete = ((F.col("_first") == 0) & (F.col("_last") == F.col("pages_landed") - 1)
                & (F.col("_last_done") == 1) & (F.col("records_landed") == F.col("total_size")))
    return out.select("query_locator", "object_name", "total_size",
                      F.coalesce("pages_landed", F.lit(0)).alias("pages_landed"),
                      F.coalesce("records_landed", F.lit(0).cast("bigint")).alias("records_landed"),
                      F.coalesce(complete, F.lit(False)).alias("complete"))


QUERY_COMPLETENESS_SQL = _RECORDS_SQL + """,
per_page AS (
  SELECT query_locator, page_no, max(CAST(body->>'$.totalSize' AS BIGINT)) AS total_size,
         max(json_array_length(body, '$.records')) AS n_records,
         max(CAST(CAST(body->>'$.done' AS BOOLEAN) AS INTEGER)) AS done
  FROM good GROUP BY query_locator, page_no),
per_query AS (
  SELECT query_locator, max(total_size) AS total_size, CAST(count(*) AS INTEGER) AS pages_landed,
         CAST(sum(n_records) AS BIGINT) AS records_landed, min(page_no) AS first_page, max(page_no) AS last_page,
         arg_max(done, page_no) AS last_done
  FROM per_page GROUP BY query_locator),
locators AS (SELECT query_locator, min(object_name) AS object_name FROM record_pages GROUP BY query_locator)
SELECT l.query_locator, l.object_name, q.total_size, coalesce(q.pages_landed, 0) AS pages_landed,
       coalesce(q.records_landed, 0) AS records_landed,
       coalesce(q.first_page = 0 AND q.last_page = q.pages_landed - 1 AND q.last_done = 1
                AND q.records_landed = q.total_size, false) AS complete
FROM locators l LEFT JOIN per_query q USING (query_locator)
"""


def catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields found only in landed records or only in the catalog, per object."""
    # A good page without records still makes its object one to compare; its field is null.
    carried = (P.landed_records(_pages(spark, root))
               .select("object_name", "good", F.explode_outer(P.record_keys("rec")).alias("field"))
               .groupBy("object_name", "field").agg(F.bool_or("good").alias("good")).where("good"))
    data = carried.where(F.col("field") != "attributes").select("object_name", "field")
    objects = carried.select("object_name").distinct()
    fd = read_table(spark, root, "field_definitions")
    catalog = (fd.select(F.col("EntityDefinition.QualifiedApiName").alias("object_name"),
                         F.col("QualifiedApiName").alias("field"))
               .join(objects, "object_name", "left_semi").distinct())
    d = data.withColumn("_d", F.lit(True))
    c = catalog.withColumn("_c", F.lit(True))
    both = d.join(c, ["object_name", "field"], "full_outer")
    return (both.where(F.col("_d").isNull() | F.col("_c").isNull())
            .select("object_name", "field",
                    F.when(F.col("_c").isNull(), F.lit("data_only")).otherwise(F.lit("catalog_only")).alias("side")))


FIELD_DRIFT_SQL = _RECORDS_SQL + """,
good_records AS (SELECT object_name, unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS rec FROM good),
data AS (SELECT DISTINCT object_name, field FROM (SELECT object_name, unnest(json_keys(rec)) AS field FROM good_records)
         WHERE field <> 'attributes'),
catalog AS (SELECT DISTINCT EntityDefinition.QualifiedApiName AS object_name, QualifiedApiName AS field
            FROM field_definitions WHERE EntityDefinition.QualifiedApiName IN (SELECT object_name FROM good))
SELECT object_name, field, 'data_only' AS side FROM (SELECT * FROM data EXCEPT SELECT * FROM catalog)
UNION ALL
SELECT object_name, field, 'catalog_only' AS side FROM (SELECT * FROM catalog EXCEPT SELECT * FROM data)
"""


def record_counts_by_object(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct records per object, tables and pages alike."""
    parts = []
    for name in ["accounts", "opportunities", "leads"]:
        t = read_table(spark, root, name).select("Id")
        parts.append(t.agg(F.count(F.lit(1)).alias("stored_rows"), F.countDistinct("Id").alias("distinct_ids"))
                     .select(F.lit(name).alias("object_name"), "stored_rows", "distinct_ids"))
    # An object whose good pages are all empty counts zero records.
    recs = P.once_per_page(P.landed_records(_pages(spark, root)).select(
        "object_name", "query_locator", "page_no", "page_id", "good", "record_no",
        F.try_variant_get("rec", "$.Id", "string").alias("Id")))
    parts.append(recs.groupBy("object_name")
                 .agg(F.count("record_no").alias("stored_rows"), F.countDistinct("Id").alias("distinct_ids"),
                      F.bool_or("good").alias("good"))
                 .where("good").drop("good"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OBJECT_RECORD_COUNTS_SQL = _RECORDS_SQL + """
SELECT 'accounts' AS object_name, count(*) AS stored_rows, count(DISTINCT Id) AS distinct_ids FROM accounts
UNION ALL SELECT 'opportunities', count(*), count(DISTINCT Id) FROM opportunities
UNION ALL SELECT 'leads', count(*), count(DISTINCT Id) FROM leads
UNION ALL SELECT g.object_name, count(r.record_no), count(DISTINCT r.rec->>'$.Id')
FROM (SELECT DISTINCT object_name FROM good) g LEFT JOIN kept_records r USING (object_name) GROUP BY g.object_name
"""


def landed_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each Contact landed on good pages."""
    recs = P.good_records(_pages(spark, root)).where(F.col("object_name") == "Contact")
    flat = (record_columns(recs).where(F.col("Id").isNotNull())
            .select("query_locator", "page_no", "page_id", "record_no", "fetched_at", "Id", "Email", "AccountId", "SystemModstamp"))
    return latest_by(P.once_per_page(flat), ["Id"], ["SystemModstamp", "fetched_at", "page_id", "record_no"],
                     ["Email", "AccountId", "SystemModstamp"])


def contacts_by_tracked_email(spark: SparkSession, root: str) -> DataFrame:
    """Landed contacts whose e-mail is on an e-mail key list, ignoring case."""
    keys = read_table(spark, root, "tracked_keys")
    wanted = (keys.where((F.col("target_object") == "Lead") & (F.col("lookup_col") == "Email"))
              .select(F.lower("key_value").alias("k")).where(F.col("k").isNotNull()).distinct())
    contacts = landed_contacts(spark, root)
    return (contacts.join(wanted, F.lower(contacts["Email"]) == wanted["k"], "left_semi")
            .select("Id", "Email", "AccountId"))


TRACKED_EMAIL_CONTACTS_SQL = _RECORDS_SQL + """,
c AS (
  SELECT rec->>'$.Id' AS Id, rec->>'$.Email' AS Email, rec->>'$.AccountId' AS AccountId,
         row_number() OVER (PARTITION BY rec->>'$.Id'
           ORDER BY try_strptime(rec->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z') DESC NULLS LAST,
                    fetched_at DESC, page_id DESC, record_no DESC) AS rn
  FROM kept_records WHERE object_name = 'Contact' AND rec->>'$.Id' IS NOT NULL)
SELECT Id, Email, AccountId FROM c WHERE rn = 1 AND lower(Email) IN (
  SELECT lower(key_value) FROM tracked_keys WHERE target_object = 'Lead' AND lookup_col = 'Email'
  AND key_value IS NOT NULL)
"""


def approx_distinct_emails(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct e-mail addresses of leads and of landed contacts.

    One row per source, also when a source holds no address (estimate 0).
    HyperLogLog++ sketches merge per partition, so only fixed-size sketches
    cross the shuffle.
    """
    leads = read_table(spark, root, "leads").select(email_key("Email").alias("e"))
    contacts = (P.good_records(_pages(spark, root))
                .where(F.col("object_name") == "Contact")
                .select(email_key(F.try_variant_get("rec", "$.Email", "string")).alias("e")))

    def estimate(df: DataFrame, source: str) -> DataFrame:
        return df.agg(F.approx_count_distinct("e", rsd).cast("double").alias("estimate")) \
            .select(F.lit(source).alias("source"), "estimate")

    return estimate(leads, "Lead").unionByName(estimate(contacts, "Contact"))
