"""Current-state jobs over versioned object tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.columns import quote
from crmframe.operators.extract import drop_metadata
from crmframe.operators.lookup import dealt_out
from crmframe.operators.nested import flatten
from crmframe.operators.state import read_current, replace_table, write_version
from crmframe.operators.versions import change_counts, changed_between, current_version
from crmframe.session import job_folder, new_run_id
from crmframe.sources.objects import read_table, table_path
from crmframe.sources.schemas import OBJECT_TABLES

# Current version of each record of the three object tables, for the SQL checks.
_CURRENT_SQL = """
WITH current_opp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                                       FROM opportunities) WHERE rn = 1),
current_acc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                                FROM accounts) WHERE rn = 1),
current_lead AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                                 FROM leads) WHERE rn = 1)
"""

VERSIONED_TABLES = ["accounts", "opportunities", "leads"]


def current_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every deal."""
    opp = read_table(spark, root, "opportunities")
    return current_version(opp, ["AccountId", "StageName", "Amount", "IsWon", "IsDeleted"])


CURRENT_DEALS_SQL = _CURRENT_SQL + """
SELECT Id, AccountId, StageName, Amount, IsWon, IsDeleted, SystemModstamp FROM current_opp
"""


def record_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: stored rows, distinct versions, first and last change."""
    return change_counts(read_table(spark, root, "opportunities").select("Id", "SystemModstamp"))


DEAL_CHANGE_COUNTS_SQL = """
SELECT Id, count(*) AS n_rows, count(DISTINCT SystemModstamp) AS n_versions,
       min(SystemModstamp) AS first_stamp, max(SystemModstamp) AS last_stamp
FROM opportunities GROUP BY Id
"""


def soft_deleted_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose current version is flagged deleted, per object table."""
    parts = []
    for name in VERSIONED_TABLES:
        cur = current_version(read_table(spark, root, name), ["IsDeleted"])
        parts.append(cur.where("IsDeleted").select(F.lit(name).alias("object_name"), "Id", "SystemModstamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DELETED_CURRENT_RECORDS_SQL = _CURRENT_SQL + """
SELECT 'accounts' AS object_name, Id, SystemModstamp FROM current_acc WHERE IsDeleted
UNION ALL SELECT 'opportunities', Id, SystemModstamp FROM current_opp WHERE IsDeleted
UNION ALL SELECT 'leads', Id, SystemModstamp FROM current_lead WHERE IsDeleted
"""


def field_fill_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each top-level column is filled over current records.

    One aggregation per table counts every column at once; the wide result
    row is then turned into one row per column.
    """
    parts = []
    for name in VERSIONED_TABLES:
        table = read_table(spark, root, name)
        names = ["Id"] + [c for c in table.columns if c not in ("Id", "attributes")]
        # Only whether a column is filled goes through the shuffle, never its value.
        filled = table.select("Id", "SystemModstamp", *[F.when(F.col(quote(c)).isNotNull(), True).alias(f"_f{i}")
                                                        for i, c in enumerate(names)])
        cur = current_version(filled)
        counts = cur.agg(F.count(F.lit(1)).alias("_n"),
                         *[F.count(f"_f{i}").alias(f"_f{i}") for i in range(len(names))])
        per_column = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_f{i}").alias("n_filled"))
                                         for i, c in enumerate(names)]))
        parts.append(counts.select(F.lit(name).alias("object_name"), F.col("_n").alias("n_records"),
                                   per_column.alias("_c"))
                     .select("object_name", "_c.column_name", "n_records", "_c.n_filled"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_parent_names(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose embedded account name differs from the account's current name."""
    opp = read_table(spark, root, "opportunities").select(
        "Id", "AccountId", "SystemModstamp", F.col("Account").isNotNull().alias("has_account"),
        F.col("Account.Name").alias("embedded_name"))
    opp = current_version(opp, ["AccountId", "has_account", "embedded_name"])
    acc = current_version(read_table(spark, root, "accounts"), ["Name"])
    deals = opp.where("has_account").select("Id", "AccountId", "embedded_name")
    names = acc.select(F.col("Id").alias("_aid"), F.col("Name").alias("current_name"))
    joined = deals.join(dealt_out(names), F.col("AccountId") == F.col("_aid"))
    return (joined.where(~F.col("embedded_name").eqNullSafe(F.col("current_name")))
            .select("Id", "AccountId", "embedded_name", "current_name"))


STALE_ACCOUNT_NAMES_SQL = _CURRENT_SQL + """
SELECT o.Id, o.AccountId, o.Account.Name AS embedded_name, a.Name AS current_name
FROM current_opp o JOIN current_acc a ON a.Id = o.AccountId
WHERE o.Account IS NOT NULL AND o.Account.Name IS DISTINCT FROM a.Name
"""

# Reference columns checked for dangling ids: (table, column, referenced table).
REFERENCES = [
    ("opportunities", "AccountId", "accounts"),
    ("leads", "ConvertedAccountId", "accounts"),
    ("accounts", "ParentId", "accounts"),
    ("opportunities", "OwnerId", "crm_users"),
    ("accounts", "OwnerId", "crm_users"),
    ("leads", "OwnerId", "crm_users"),
]


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References that point to no existing record, with how many rows carry them.

    References are counted per id first (partial aggregation collapses a
    hot id), then anti-joined with the referenced ids.
    """
    parts = []
    for table, column, target in REFERENCES:
        refs = (read_table(spark, root, table).where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("ref_id")).agg(F.count(F.lit(1)).alias("n_rows")))
        ids = read_table(spark, root, target).select(F.col("Id").alias("ref_id")).distinct()
        parts.append(refs.join(ids, "ref_id", "left_anti")
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "ref_id", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS ref_id, count(*) AS n_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT Id FROM {r} WHERE Id IS NOT NULL) GROUP BY {c}"
    for t, c, r in REFERENCES)

INCREMENTAL_LOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
INCREMENTAL_HIGH = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
INCREMENTAL_COLUMNS = ["StageName", "Amount"]


def extract_changes(spark: SparkSession, source: DataFrame, state: str, high: dt.datetime,
                    low: dt.datetime | None = None) -> tuple[DataFrame, dt.datetime]:
    """Extract records changed after the stored watermark, up to ``high``.

    Writes the changed rows (newest version of each, within the window) as
    a new run folder under ``state``, then records the new watermark (the
    greatest stamp written, or ``low`` if none; never less than the stored
    one). A stop before the watermark is recorded leaves the old one, so the
    rerun extracts the same window again. ``low`` is where to start instead
    of at the stored watermark.
    """
    marks = read_current(spark, f"{state}/watermark")
    # Instants are compared as numbers: collected timestamps carry no time zone.
    stored = marks.select(F.unix_micros("watermark")).collect()[0][0] if marks is not None else 0
    if low is None:
        low = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=stored)
    rows = changed_between(source, low, high, INCREMENTAL_COLUMNS)
    out = f"{state}/extracts/run={new_run_id()}"
    rows.write.mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    top = written.agg(F.max(F.unix_micros("SystemModstamp"))).collect()[0][0]
    reached = low if top is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=top)
    new_mark = max(reached, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=stored))
    mark_df = spark.createDataFrame([(low, high, new_mark, out)],
                                    "low timestamp, high timestamp, watermark timestamp, output string")
    write_version(mark_df.coalesce(1), f"{state}/watermark")
    return written, new_mark


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    """Deals changed in the first half of 2026, newest version each; advances the watermark."""
    state = job_folder(spark, "incremental_extract", table_path(root, "opportunities"))
    rows, _ = extract_changes(spark, read_table(spark, root, "opportunities"), state,
                              INCREMENTAL_HIGH, low=INCREMENTAL_LOW)
    return rows.select("Id", "StageName", "Amount", "SystemModstamp")


def resume_incremental_extract(spark: SparkSession, root: str, high: dt.datetime | None = None) -> DataFrame:
    """Deals changed since the stored watermark (up to ``high``, default now); advances it.

    Shares its state with ``incremental_extract``, so scheduled runs pick up
    exactly where the previous successful run stopped.
    """
    state = job_folder(spark, "incremental_extract", table_path(root, "opportunities"))
    until = high or dt.datetime.now(dt.timezone.utc)
    rows, _ = extract_changes(spark, read_table(spark, root, "opportunities"), state, until)
    return rows.select("Id", "StageName", "Amount", "SystemModstamp")


CHANGED_FIRST_HALF_2026_SQL = """
SELECT Id, StageName, Amount, SystemModstamp FROM (
  SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM opportunities
  WHERE SystemModstamp > TIMESTAMPTZ '2026-01-01 00:00:00+00' AND SystemModstamp <= TIMESTAMPTZ '2026-07-01 00:00:00+00')
WHERE rn = 1
"""


def current_flat(table: DataFrame) -> DataFrame:
    """Current version of each record, metadata dropped and nested records flattened.

    Flattening comes first, so nested metadata is never read or shuffled.
    """
    flat = flatten(drop_metadata(table), sep=".")
    return current_version(flat).select(*[quote(c) for c in flat.columns])


def export_objects(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write current, flattened records of each object table under ``out``.

    Each object's folder ``<out>/<object>`` holds exactly the newest export:
    it is written elsewhere and takes the place of the earlier one when it
    is complete. Returns one row per object with the records written and
    how many are flagged deleted.
    """
    rows = []
    for name in VERSIONED_TABLES:
        cur = current_flat(read_table(spark, root, name))
        path = replace_table(cur, out, name)
        counts = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("records_written"),
                                              F.count_if("IsDeleted").alias("deleted_records"))
        rows.append(counts.select(F.lit(name).alias("object_name"), "records_written", "deleted_records"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def export_current_objects(spark: SparkSession, root: str) -> DataFrame:
    """Export the current version of accounts, deals and leads, one folder per object."""
    out = f"{job_folder(spark, 'export_current_objects', root)}/objects"
    return export_objects(spark, root, out)


EXPORTED_COUNTS_SQL = _CURRENT_SQL + """
SELECT 'accounts' AS object_name, count(*) AS records_written, count(*) FILTER (WHERE IsDeleted) AS deleted_records FROM current_acc
UNION ALL SELECT 'opportunities', count(*), count(*) FILTER (WHERE IsDeleted) FROM current_opp
UNION ALL SELECT 'leads', count(*), count(*) FILTER (WHERE IsDeleted) FROM current_lead
"""

# Top-level columns of each object table other than record metadata.
FILL_RATE_COLUMNS = {
    "accounts": ["Id", "Name", "Type", "Industry", "BillingAddress", "Phone", "Website", "AnnualRevenue",
                 "NumberOfEmployees", "OwnerId", "Owner", "ParentId", "RecordTypeId", "Custom_Attributes__c",
                 "Description", "IsDeleted", "CreatedDate", "LastModifiedDate", "SystemModstamp"],
    "opportunities": ["Id", "AccountId", "Account", "Name", "StageName", "Amount", "CurrencyIsoCode", "Probability",
                      "CloseDate", "Type", "LeadSource", "IsClosed", "IsWon", "ForecastCategoryName", "OwnerId",
                      "RecordTypeId", "Competitors__c", "Description", "IsDeleted", "CreatedDate",
                      "LastModifiedDate", "SystemModstamp"],
    "leads": ["Id", "FirstName", "LastName", "Email", "Company", "Title", "Phone", "Status", "LeadSource", "Rating",
              "IsConverted", "ConvertedAccountId", "ConvertedDate", "OwnerId", "IsDeleted", "CreatedDate",
              "LastModifiedDate", "SystemModstamp"],
}

_CURRENT_NAMES = {"accounts": "current_acc", "opportunities": "current_opp", "leads": "current_lead"}

FILLED_COLUMNS_SQL = _CURRENT_SQL + " UNION ALL ".join(
    f"SELECT '{t}' AS object_name, '{c}' AS column_name, count(*) AS n_records, count({c}) AS n_filled "
    f"FROM {_CURRENT_NAMES[t]}"
    for t, cols in FILL_RATE_COLUMNS.items() for c in cols)


def display_headers(columns: list[str], labels: dict[str, str]) -> list[str]:
    """Column headers from display labels for flattened column names.

    A column takes its top-level field's label (spaces as underscores),
    followed by the rest of its path. Columns without a label keep their
    name. Headers equal ignoring case are told apart by adding the API
    name in parentheses, so every header is unique.
    """
    from crmframe.operators.catalog import display_name
    heads = []
    for c in columns:
        top, _, rest = c.partition(".")
        label = labels.get(top)
        head = c if label is None else display_name(label) + ("." + rest if rest else "")
        heads.append(head)
    seen: dict[str, int] = {}
    for h in heads:
        seen[h.lower()] = seen.get(h.lower(), 0) + 1
    return [h if seen[h.lower()] == 1 else f"{h} ({c})" for h, c in zip(heads, columns)]


def labelled_export(spark: SparkSession, root: str) -> DataFrame:
    """Write each object's current, flattened records with display-label headers.

    One folder per object, which holds the newest export. Returns the
    header chosen for every column of every object.
    """
    from crmframe.operators import catalog as cat
    out = f"{job_folder(spark, 'labelled_export', root)}/objects"
    labelled = cat.number_labels(cat.catalog_rows(read_table(spark, root, "field_definitions")))
    rows, counts = [], []
    for name in VERSIONED_TABLES:
        cur = current_flat(read_table(spark, root, name))
        heads = display_headers(cur.columns, cat.object_labels(labelled, OBJECT_TABLES[name]))
        path = replace_table(cur.toDF(*heads), out, name)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("records_written"))
                      .select(F.lit(name).alias("object_name"), "records_written"))
        rows.extend((name, i, c, h) for i, (c, h) in enumerate(zip(cur.columns, heads), start=1))
    written = counts[0]
    for c in counts[1:]:
        written = written.unionByName(c)
    headers = spark.createDataFrame(rows, "object_name string, position int, column_name string, header string")
    return headers.join(written, "object_name")
