"""Reports over current records: workloads, summaries, duplicates, estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmframe.functions.text import email_key
from crmframe.functions.timefmt import iso_instant
from crmframe.operators.lookup import dealt_out
from crmframe.operators.similarity import similar_texts
from crmframe.operators.sketches import distinct_between, heavy_hitters, monthly_sketches, quantiles
from crmframe.operators.state import write_version
from crmframe.operators.versions import current_version, latest_by
from crmframe.operators.matching import COMPANY_SUFFIXES
from crmframe.plans.current import _CURRENT_SQL
from crmframe.session import job_folder
from crmframe.sources.objects import read_table, table_path
from crmframe.sources.pages import good_records


def owner_workload(spark: SparkSession, root: str) -> DataFrame:
    """Open deal count and amount per owner and currency, with the owner's name.

    Deals are aggregated per (owner, currency) first, so the join with the
    users sees one row per group instead of one per deal.
    """
    opp = current_version(read_table(spark, root, "opportunities"),
                          ["OwnerId", "CurrencyIsoCode", "Amount", "IsClosed", "IsDeleted"])
    open_ = opp.where(~F.col("IsClosed") & ~F.col("IsDeleted"))
    per_owner = open_.groupBy("OwnerId", "CurrencyIsoCode").agg(
        F.count(F.lit(1)).alias("open_opportunities"), F.sum("Amount").alias("open_amount"))
    users = read_table(spark, root, "crm_users").select(F.col("Id").alias("_uid"), F.col("Name").alias("OwnerName"))
    return (per_owner.join(users, per_owner["OwnerId"] == users["_uid"], "left")
            .select("OwnerId", "OwnerName", "CurrencyIsoCode", "open_opportunities", "open_amount"))


OPEN_WORK_PER_OWNER_SQL = _CURRENT_SQL + """
SELECT o.OwnerId, any_value(u.Name) AS OwnerName, o.CurrencyIsoCode, count(*) AS open_opportunities,
       sum(o.Amount) AS open_amount
FROM current_opp o LEFT JOIN crm_users u ON u.Id = o.OwnerId
WHERE NOT o.IsClosed AND NOT o.IsDeleted GROUP BY o.OwnerId, o.CurrencyIsoCode
"""


def account_opportunity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account and currency: current deals, won deals and won amount.

    One account carries about a tenth of all deals; the grouped aggregation
    combines it per partition before the shuffle, so it is one row per
    partition, not a tenth of the data, that reaches its reducer.
    """
    opp = current_version(read_table(spark, root, "opportunities"),
                          ["AccountId", "CurrencyIsoCode", "Amount", "IsWon", "IsDeleted"])
    live = opp.where(~F.col("IsDeleted") & F.col("AccountId").isNotNull())
    return live.groupBy("AccountId", "CurrencyIsoCode").agg(
        F.count(F.lit(1)).alias("n_opportunities"),
        F.count_if("IsWon").alias("n_won"),
        F.sum(F.when(F.col("IsWon"), F.col("Amount"))).alias("won_amount"))


ACCOUNT_DEAL_SUMMARY_SQL = _CURRENT_SQL + """
SELECT AccountId, CurrencyIsoCode, count(*) AS n_opportunities, count(*) FILTER (WHERE IsWon) AS n_won,
       sum(Amount) FILTER (WHERE IsWon) AS won_amount
FROM current_opp WHERE NOT IsDeleted AND AccountId IS NOT NULL GROUP BY AccountId, CurrencyIsoCode
"""


def lead_conversion_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Current lead counts and conversions per lead source."""
    leads = current_version(read_table(spark, root, "leads"), ["LeadSource", "IsConverted", "IsDeleted"])
    return (leads.where(~F.col("IsDeleted")).groupBy("LeadSource")
            .agg(F.count(F.lit(1)).alias("n_leads"), F.count_if("IsConverted").alias("n_converted")))


LEAD_CONVERSION_SQL = _CURRENT_SQL + """
SELECT LeadSource, count(*) AS n_leads, count(*) FILTER (WHERE IsConverted) AS n_converted
FROM current_lead WHERE NOT IsDeleted GROUP BY LeadSource
"""


def duplicate_lead_emails(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) shared by two or more current leads."""
    leads = current_version(read_table(spark, root, "leads"), ["Email"])
    keyed = leads.select(email_key("Email").alias("email_key"), "Id").where(F.col("email_key").isNotNull())
    return (keyed.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_leads"), F.array_sort(F.collect_list("Id")).alias("lead_ids"))
            .where("n_leads >= 2"))


SHARED_LEAD_EMAILS_SQL = _CURRENT_SQL + """
SELECT lower(trim(Email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS email_key,
       count(*) AS n_leads, list_sort(list(Id)) AS lead_ids
FROM current_lead
WHERE Email IS NOT NULL AND lower(trim(Email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""


def approx_heavy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts holding at least 1% of all stored deal rows, with their counts."""
    opp = read_table(spark, root, "opportunities").select("AccountId")
    return heavy_hitters(opp, "AccountId", min_share=0.01)


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current deal amounts per stage and currency."""
    opp = current_version(read_table(spark, root, "opportunities"),
                          ["StageName", "CurrencyIsoCode", "Amount", "IsDeleted"])
    live = opp.where(~F.col("IsDeleted") & F.col("Amount").isNotNull())
    return quantiles(live, ["StageName", "CurrencyIsoCode"], "Amount", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


# Tables whose records carry a record type, and the object each stores.
RECORD_TYPED_TABLES = {"accounts": "Account", "opportunities": "Opportunity"}


def record_type_usage(spark: SparkSession, root: str) -> DataFrame:
    """Live current records per object and record type, with the type's names.

    ``status`` is ``'default'`` for records without a record type,
    ``'known'`` when the id names a record type of the same object and
    ``'unknown'`` otherwise. Records are counted per type before the join,
    so the join sees one row per (object, type).
    """
    types = read_table(spark, root, "record_types").select(
        F.col("Id").alias("RecordTypeId"), F.col("SobjectType").alias("_obj"),
        F.col("Name").alias("record_type_name"), F.col("DeveloperName").alias("developer_name"))
    parts = []
    for table, obj in RECORD_TYPED_TABLES.items():
        cur = current_version(read_table(spark, root, table), ["RecordTypeId", "IsDeleted"]).where(~F.col("IsDeleted"))
        counts = cur.groupBy("RecordTypeId").agg(F.count(F.lit(1)).alias("n_records"))
        named = counts.join(types.where(F.col("_obj") == obj), "RecordTypeId", "left")
        parts.append(named.select(
            F.lit(table).alias("object_name"), "RecordTypeId", "record_type_name", "developer_name", "n_records",
            F.when(F.col("RecordTypeId").isNull(), F.lit("default"))
             .when(F.col("_obj").isNotNull(), F.lit("known")).otherwise(F.lit("unknown")).alias("status")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RECORD_TYPE_USAGE_SQL = _CURRENT_SQL + """,
live AS (SELECT 'accounts' AS object_name, 'Account' AS obj, RecordTypeId FROM current_acc WHERE NOT IsDeleted
         UNION ALL SELECT 'opportunities', 'Opportunity', RecordTypeId FROM current_opp WHERE NOT IsDeleted)
SELECT l.object_name, l.RecordTypeId, any_value(t.Name) AS record_type_name, any_value(t.DeveloperName) AS developer_name,
       count(*) AS n_records,
       CASE WHEN l.RecordTypeId IS NULL THEN 'default' WHEN any_value(t.Id) IS NOT NULL THEN 'known' ELSE 'unknown' END AS status
FROM live l LEFT JOIN record_types t ON t.Id = l.RecordTypeId AND t.SobjectType = l.obj
GROUP BY l.object_name, l.RecordTypeId
"""


def duplicate_account_names(spark: SparkSession, root: str) -> DataFrame:
    """Live current accounts whose names agree once legal forms and punctuation are ignored.

    Candidates for merging: one row per account whose normalised name is
    held by two or more accounts, with that group's size. Sizes are counted
    per name with partial aggregation and joined back, so a very common
    name is never gathered into one row or one task.
    """
    from crmframe.operators.matching import company_key
    acc = current_version(read_table(spark, root, "accounts"), ["Name", "IsDeleted"]).where(~F.col("IsDeleted"))
    keyed = acc.select(company_key(F.col("Name")).alias("name_key"), "Id", "Name").where(F.col("name_key").isNotNull())
    sizes = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("n_accounts")).where("n_accounts >= 2")
    return keyed.join(dealt_out(sizes), "name_key").select("name_key", "Id", "Name", "n_accounts")


_SUFFIX_PATTERN = "|".join(sorted(COMPANY_SUFFIXES, key=len, reverse=True))
_FOLDED_NAME = "trim(regexp_replace(regexp_replace(lower(Name), '[^\\p{L}\\p{N}]+', ' ', 'g'), '\\s+', ' ', 'g'))"
_ONE_SUFFIX_OFF = "trim(regexp_replace({x}, '(^|\\s)(" + _SUFFIX_PATTERN + ")$', ''))"

DUPLICATE_ACCOUNT_NAMES_SQL = _CURRENT_SQL + f""",
keyed AS (SELECT Id, Name, nullif({_ONE_SUFFIX_OFF.format(x=_ONE_SUFFIX_OFF.format(x=_FOLDED_NAME))}, '') AS name_key
          FROM current_acc WHERE NOT IsDeleted)
SELECT name_key, Id, Name, n_accounts FROM (
  SELECT *, count(*) OVER (PARTITION BY name_key) AS n_accounts FROM keyed WHERE name_key IS NOT NULL)
WHERE n_accounts >= 2
"""


def month_end_open_deals(spark: SparkSession, root: str) -> DataFrame:
    """Open deals and their amount per stage and currency at the end of each past month.

    A deal's last version in a month holds until the month of its next one.
    Deals are summed per such span of months before spans are expanded, so
    only the sums are repeated for every month. Amounts are added as
    decimals, so the order of addition never shows.
    """
    opp = read_table(spark, root, "opportunities").select(
        "Id", "SystemModstamp", "StageName", "CurrencyIsoCode", "Amount", "IsClosed", "IsDeleted",
        F.trunc("SystemModstamp", "month").alias("month"))
    states = latest_by(opp, ["Id", "month"], ["SystemModstamp"])
    until = F.lead("month").over(Window.partitionBy("Id").orderBy("month"))
    spans = (states.withColumn("until", until)
             .withColumn("open", ~F.col("IsClosed") & ~F.col("IsDeleted"))
             .groupBy("month", "until", "open", "StageName", "CurrencyIsoCode")
             .agg(F.count(F.lit(1)).alias("deals"), F.sum(F.col("Amount").cast("decimal(28,6)")).alias("amount")))
    # One row per pair of months, stage and currency: few, whatever the number of deals.
    last = F.max("month").over(Window.partitionBy(F.lit(0)))
    ends = F.coalesce(F.add_months("until", -1), "last")
    return (spans.withColumn("last", last).where("open")
            .select(F.explode(F.sequence("month", ends, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                    "StageName", "CurrencyIsoCode", "deals", "amount")
            .groupBy("month", "StageName", "CurrencyIsoCode")
            .agg(F.sum("deals").alias("open_deals"), F.sum("amount").cast("double").alias("open_amount")))


MONTH_END_DEALS_SQL = """
WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(SystemModstamp)), date_trunc('month', max(SystemModstamp)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM opportunities),
states AS (
  SELECT m.month, o.*, row_number() OVER (PARTITION BY m.month, o.Id ORDER BY o.SystemModstamp DESC) AS rn
  FROM months m JOIN opportunities o ON o.SystemModstamp < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMPTZ))
SELECT month, StageName, CurrencyIsoCode, count(*) AS open_deals, CAST(sum(CAST(Amount AS DECIMAL(28,6))) AS DOUBLE) AS open_amount
FROM states WHERE rn = 1 AND NOT IsClosed AND NOT IsDeleted GROUP BY ALL
"""


def account_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per live account: its deals, converted leads, contacts, support cases and last change.

    Related records are counted per account before they meet the accounts,
    so an account with very many of them is one row in the join.
    """
    deals = current_version(read_table(spark, root, "opportunities"), ["AccountId", "IsClosed", "IsWon", "IsDeleted"])
    leads = current_version(read_table(spark, root, "leads"), ["ConvertedAccountId", "IsDeleted"])
    landed = good_records(read_table(spark, root, "record_pages"))
    get = lambda path, kind="string": F.try_variant_get("rec", path, kind)
    landed = latest_by(
        landed.select("object_name", "fetched_at", "page_id", "record_no", get("$.Id").alias("Id"), get("$.AccountId").alias("AccountId"),
                      get("$.IsDeleted", "boolean").alias("IsDeleted"), get("$.IsClosed", "boolean").alias("IsClosed"),
                      iso_instant(get("$.SystemModstamp")).alias("SystemModstamp"))
        .where("Id IS NOT NULL AND SystemModstamp IS NOT NULL AND object_name IN ('Contact', 'Case')"),
        ["object_name", "Id"], ["SystemModstamp", "fetched_at", "page_id", "record_no"])
    counts = {"open_deals": "kind = 'deal' AND NOT IsClosed", "won_deals": "kind = 'deal' AND IsWon", "converted_leads": "kind = 'lead'",
              "contacts": "kind = 'Contact'", "open_cases": "kind = 'Case' AND NOT IsClosed"}

    def related(rows: DataFrame, kind: Column, account: str, closed: Column, won: Column) -> DataFrame:
        return rows.where("NOT IsDeleted").select(kind.alias("kind"), F.col(account).alias("_account"), closed.alias("IsClosed"),
                                                  won.alias("IsWon"), "SystemModstamp")

    no = F.lit(False)
    found = (related(deals, F.lit("deal"), "AccountId", F.col("IsClosed"), F.col("IsWon"))
             .union(related(leads, F.lit("lead"), "ConvertedAccountId", no, no))
             .union(related(landed, F.col("object_name"), "AccountId", F.col("IsClosed"), no))
             .where("_account IS NOT NULL").groupBy("_account")
             .agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in counts.items()], F.max("SystemModstamp").alias("_changed")))
    accounts = current_version(read_table(spark, root, "accounts"), ["Name", "IsDeleted"]).where("NOT IsDeleted")
    return accounts.join(found, accounts["Id"] == found["_account"], "left").select(
        "Id", "Name", *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts],
        F.greatest("SystemModstamp", "_changed").alias("last_change"))


ACCOUNT_OVERVIEW_SQL = """
WITH acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM accounts) WHERE rn = 1 AND NOT IsDeleted),
opp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM opportunities) WHERE rn = 1 AND NOT IsDeleted),
lead AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM leads) WHERE rn = 1 AND NOT IsDeleted),
good AS (
  SELECT * FROM record_pages WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.records') = 'ARRAY' ELSE false END),
recs AS (
  SELECT object_name, page_id, fetched_at, unnest(CAST(json_extract(body, '$.records') AS JSON[])) AS rec,
         unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS record_no FROM good),
landed AS (
  SELECT object_name, rec->>'$.AccountId' AS AccountId, CAST(rec->>'$.IsDeleted' AS BOOLEAN) AS IsDeleted,
         CAST(rec->>'$.IsClosed' AS BOOLEAN) AS IsClosed, try_strptime(rec->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z') AS stamp,
         row_number() OVER (PARTITION BY object_name, rec->>'$.Id' ORDER BY
           try_strptime(rec->>'$.SystemModstamp', '%Y-%m-%dT%H:%M:%S.%g%z') DESC NULLS LAST, fetched_at DESC, page_id DESC, record_no DESC) AS rn
  FROM recs WHERE rec->>'$.Id' IS NOT NULL),
related AS (
  SELECT AccountId, 'deal' AS kind, IsClosed, IsWon, SystemModstamp AS stamp FROM opp
  UNION ALL SELECT ConvertedAccountId, 'lead', false, false, SystemModstamp FROM lead
  UNION ALL SELECT AccountId, object_name, IsClosed, false, stamp FROM landed WHERE rn = 1 AND NOT IsDeleted AND stamp IS NOT NULL)
SELECT a.Id, any_value(a.Name) AS Name, count(*) FILTER (WHERE kind = 'deal' AND NOT IsClosed) AS open_deals,
       count(*) FILTER (WHERE kind = 'deal' AND IsWon) AS won_deals, count(*) FILTER (WHERE kind = 'lead') AS converted_leads,
       count(*) FILTER (WHERE kind = 'Contact') AS contacts, count(*) FILTER (WHERE kind = 'Case' AND NOT IsClosed) AS open_cases,
       greatest(max(a.SystemModstamp), max(r.stamp)) AS last_change
FROM acc a LEFT JOIN related r ON r.AccountId = a.Id GROUP BY a.Id
"""


def similar_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Account names that company names typed into web forms may mean, despite misspellings."""
    typed = read_table(spark, root, "form_submissions").select(F.col("CompanyName").alias("company_name"))
    accounts = current_version(read_table(spark, root, "accounts"), ["Name", "IsDeleted"]).where(~F.col("IsDeleted"))
    return similar_texts(typed, accounts.select(F.col("Name").alias("account_name")), "company_name", "account_name", 0.6)


def deal_totals_all_levels(spark: SparkSession, root: str) -> DataFrame:
    """Deals and amounts per currency by stage and owner, with all subtotals.

    ``all_stages`` and ``all_owners`` mark subtotals, so that a missing
    stage is not taken for one. Amounts of different currencies are never
    added. Subtotals are built from the finest totals, not from the deals.
    """
    deals = current_version(read_table(spark, root, "opportunities"), ["CurrencyIsoCode", "StageName", "OwnerId", "Amount", "IsDeleted"])
    levels = ["CurrencyIsoCode", "StageName", "OwnerId"]
    finest = (deals.where("NOT IsDeleted").groupBy(*levels)
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("Amount").cast("decimal(28,6)")).alias("total")))
    currency, stage, owner = (F.col(c) for c in levels)
    return finest.groupingSets([[currency], [currency, stage], [currency, owner], [currency, stage, owner]], currency, stage, owner).agg(
        (F.grouping("StageName") == 1).alias("all_stages"), (F.grouping("OwnerId") == 1).alias("all_owners"),
        F.sum("n").alias("deals"), F.sum("total").cast("double").alias("amount"))


DEAL_TOTALS_SQL = _CURRENT_SQL + """
SELECT CurrencyIsoCode, StageName, OwnerId, grouping(StageName) = 1 AS all_stages, grouping(OwnerId) = 1 AS all_owners,
       count(*) AS deals, CAST(sum(CAST(Amount AS DECIMAL(28,6))) AS DOUBLE) AS amount
FROM current_opp WHERE NOT IsDeleted
GROUP BY GROUPING SETS ((CurrencyIsoCode), (CurrencyIsoCode, StageName), (CurrencyIsoCode, OwnerId), (CurrencyIsoCode, StageName, OwnerId))
"""


def monthly_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lead e-mail addresses of the last 1, 3 and 12 months, as of every month (estimates).

    The leads are read once for one sketch per month, which is stored;
    all spans are put together from these.
    """
    leads = read_table(spark, root, "leads")
    table = f"{job_folder(spark, 'monthly_reach', table_path(root, 'leads'))}/sketches"
    sketches = spark.read.parquet(write_version(monthly_sketches(leads, "CreatedDate", email_key("Email")), table))
    spans = (sketches.select(F.col("month").alias("last_month"), F.explode(F.array(*[F.lit(n) for n in (1, 3, 12)])).alias("months"))
             .withColumn("first_month", F.add_months("last_month", 1 - F.col("months"))))
    return distinct_between(sketches, spans).select("last_month", "months", "estimate")
