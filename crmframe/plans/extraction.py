"""Extraction jobs: scan, select/where/limit, flattening and ordering."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmframe.operators import catalog as cat
from crmframe.operators.extract import (drop_metadata, extract, filter_in, filter_like, limit_rows,
                                        select_fields, total_size)
from crmframe.operators.nested import flat_names, flatten
from crmframe.operators.paging import numbered_pages, write_pages
from crmframe.operators.versions import first_non_null
from crmframe.session import job_folder
from crmframe.sources.objects import read_object, table_path


def register_objects(spark: SparkSession, root: str, names=("accounts", "opportunities", "leads",
                                                             "crm_users", "record_types", "entity_definitions",
                                                             "field_definitions")) -> set[str]:
    """Expose object and catalog tables as views for query text; returns the names of their nested columns."""
    nested = set()
    for name in names:
        table = read_object(spark, root, name)
        table.createOrReplaceTempView(name)
        nested |= {f.name.lower() for f in table.schema if isinstance(f.dataType, StructType)}
    return nested


def name_parent_fields(text: str, nested: set[str], sep: str = "_") -> str:
    """Give each plain path to a parent's field in the first select list its full path as name.

    ``SELECT Name, Account.Name FROM ...`` would return two columns
    ``Name``; it becomes ``SELECT Name, Account.Name AS Account_Name``.
    Expressions and fields that already have a name stay as written.
    """
    head = re.match(r"(?is)\s*select\s+(?:distinct\s+)?(.*?)\sfrom\s", text)
    if not head:
        return text
    items, depth = [""], 0
    for part in re.split(r"([(),])", head[1]):
        depth += {"(": 1, ")": -1}.get(part, 0)
        if part == "," and depth == 0:
            items.append("")
        else:
            items[-1] += part
    for i, item in enumerate(items):
        path = item.strip().split(".")
        if path[0].lower() not in nested:  # a table's name or alias may come first
            path = path[1:]
        if len(path) > 1 and path[0].lower() in nested and re.fullmatch(r"[\w.]+", item.strip()):
            items[i] = f"{item.rstrip()} AS `{sep.join(path)}`"
    return text[:head.start(1)] + ",".join(items) + text[head.end(1):]


def query(spark: SparkSession, root: str, text: str, args: dict | None = None, keep_metadata: bool = False,
          sep: str = "_") -> DataFrame:
    """Run Spark SQL text over the object and catalog tables, drop metadata and flatten.

    Fields of parents are named by their full path, joined with ``sep``.
    Values can be passed as named ``args`` (``:name`` markers) instead of
    being spliced into the text.
    """
    text = name_parent_fields(text, register_objects(spark, root), sep)
    df = spark.sql(text, args=args) if args else spark.sql(text)
    if not keep_metadata:
        df = drop_metadata(df)
    return flatten(df, sep=sep, keep_metadata=keep_metadata)


def scan_object(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows and fields of the record type object, as stored."""
    return read_object(spark, root, "record_types")


SCAN_OBJECT_SQL = "SELECT * FROM record_types"


PARENT_FIELDS_QUERY_TEXT = """
SELECT Id, Name, Account.Name, Account.Owner.Name FROM opportunities
WHERE Account.Industry = 'Banking' AND IsClosed = false ORDER BY Account.Name
"""


def relationship_query(spark: SparkSession, root: str) -> DataFrame:
    """Open deals of banks with account and account owner, by query text over parent fields."""
    return query(spark, root, PARENT_FIELDS_QUERY_TEXT)


OPEN_BANKING_DEALS_SQL = """
SELECT Id, Name, Account.Name AS Account_Name, Account.Owner.Name AS Account_Owner_Name FROM opportunities
WHERE Account.Industry = 'Banking' AND NOT IsClosed
"""

LOOKUP_FIELDS_QUERY_TEXT = """
SELECT EntityDefinition.QualifiedApiName, QualifiedApiName, Label, DataType FROM field_definitions
WHERE DataType LIKE 'Lookup(%'
"""


def catalog_query(spark: SparkSession, root: str) -> DataFrame:
    """Fields that link one object to another, by query text over the field catalog."""
    return query(spark, root, LOOKUP_FIELDS_QUERY_TEXT)


LOOKUP_FIELDS_SQL = """
SELECT EntityDefinition.QualifiedApiName AS EntityDefinition_QualifiedApiName, QualifiedApiName, Label, DataType
FROM field_definitions WHERE DataType LIKE 'Lookup(%'
"""


def extract_object(spark: SparkSession, root: str) -> DataFrame:
    """Won deals closed since 2025: selected fields of every stored version."""
    return extract(read_object(spark, root, "opportunities"),
                   select="Id, Name, StageName, Amount, CloseDate",
                   where="StageName = 'Closed Won' AND CloseDate >= DATE '2025-01-01'")


EXTRACT_WON_SINCE_2025_SQL = """
SELECT Id, Name, StageName, Amount, CloseDate FROM opportunities
WHERE StageName = 'Closed Won' AND CloseDate >= DATE '2025-01-01'
"""

RENEWALS_QUERY_TEXT = "SELECT Id, Name, Amount, Account FROM opportunities WHERE Name LIKE '%Renewal%'"


def adhoc_query(spark: SparkSession, root: str) -> DataFrame:
    """Renewal deals found by free-form query text, flattened to flat columns."""
    return query(spark, root, RENEWALS_QUERY_TEXT)


RENEWALS_FLAT_SQL = """
SELECT Id, Name, Amount, Account.Name AS Account_Name, Account.Industry AS Account_Industry,
       Account.Owner.Name AS Account_Owner_Name
FROM opportunities WHERE Name LIKE '%Renewal%'
"""


def select_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Leads projected to a select list given as text."""
    return select_fields(read_object(spark, root, "leads"), "Id, Email ,Company")


LEAD_CONTACT_FIELDS_SQL = "SELECT Id, Email, Company FROM leads"


def filter_where_job(spark: SparkSession, root: str) -> DataFrame:
    """Large banking accounts, by a predicate given as text."""
    return extract(read_object(spark, root, "accounts"), select="Id, Name, AnnualRevenue",
                   where="Industry = 'Banking' AND AnnualRevenue > 1000000")


LARGE_BANKING_ACCOUNTS_SQL = """
SELECT Id, Name, AnnualRevenue FROM accounts WHERE Industry = 'Banking' AND AnnualRevenue > 1000000
"""


def filter_like_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose name contains 'café', ignoring letter case."""
    acc = read_object(spark, root, "accounts")
    return filter_like(acc, "Name", "%café%", ignore_case=True).select("Id", "Name")


CAFE_ACCOUNTS_SQL = "SELECT Id, Name FROM accounts WHERE lower(Name) LIKE '%café%'"


def filter_in_job(spark: SparkSession, root: str) -> DataFrame:
    """Deals in the won or negotiation stage."""
    opp = read_object(spark, root, "opportunities")
    return filter_in(opp, "StageName", ["Closed Won", "Negotiation/Review"]).select("Id", "StageName", "Amount")


WON_OR_NEGOTIATING_SQL = """
SELECT Id, StageName, Amount FROM opportunities WHERE StageName IN ('Closed Won', 'Negotiation/Review')
"""


def filter_parent_path(spark: SparkSession, root: str) -> DataFrame:
    """Deals whose nested parent account is in banking."""
    opp = read_object(spark, root, "opportunities")
    return opp.where(F.col("Account.Industry") == "Banking").select("Id", "AccountId", "Amount")


BANKING_PARENT_DEALS_SQL = "SELECT Id, AccountId, Amount FROM opportunities WHERE Account.Industry = 'Banking'"


def record_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Deals with top-level metadata kept as flat columns, nested metadata dropped."""
    opp = read_object(spark, root, "opportunities").select("Id", "Amount", "attributes", "Account")
    return flatten(opp, sep="_", keep_metadata=True)


DEALS_WITH_METADATA_SQL = """
SELECT Id, Amount, attributes.type AS attributes_type, attributes.url AS attributes_url,
       Account.Name AS Account_Name, Account.Industry AS Account_Industry, Account.Owner.Name AS Account_Owner_Name
FROM opportunities
"""


def empty_placeholder(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with negative revenue, or one all-null row when there are none."""
    return extract(read_object(spark, root, "accounts"), select="Id, Name", where="AnnualRevenue < 0",
                   placeholder=True)


NEGATIVE_REVENUE_OR_NULL_ROW_SQL = """
WITH m AS (SELECT Id, Name FROM accounts WHERE AnnualRevenue < 0)
SELECT * FROM m UNION ALL SELECT NULL, NULL WHERE NOT EXISTS (SELECT 1 FROM m)
"""


def flatten_records(spark: SparkSession, root: str) -> DataFrame:
    """Every stored account with nested records as flat leaf columns."""
    return flatten(drop_metadata(read_object(spark, root, "accounts")), sep="_")


FLAT_ACCOUNTS_SQL = """
SELECT Id, Name, Type, Industry, Phone, Website, AnnualRevenue, NumberOfEmployees, OwnerId, ParentId,
       RecordTypeId, Custom_Attributes__c, Description, IsDeleted, CreatedDate, LastModifiedDate, SystemModstamp,
       BillingAddress.street AS BillingAddress_street, BillingAddress.city AS BillingAddress_city,
       BillingAddress.state AS BillingAddress_state, BillingAddress.postalCode AS BillingAddress_postalCode,
       BillingAddress.country AS BillingAddress_country, Owner.Name AS Owner_Name
FROM accounts
"""


def prune_nested_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Accounts' owner flattened with metadata dropped at every level."""
    acc = read_object(spark, root, "accounts").select("Id", "Custom_Attributes__c", "Owner")
    return flatten(acc, sep="_")


ACCOUNT_OWNER_NAMES_SQL = "SELECT Id, Custom_Attributes__c, Owner.Name AS Owner_Name FROM accounts"


def total_size_job(spark: SparkSession, root: str) -> DataFrame:
    """How many stored deal rows are open."""
    return total_size(read_object(spark, root, "opportunities"), where="IsClosed = false")


OPEN_DEAL_ROWS_SQL = "SELECT count(*) AS totalSize FROM opportunities WHERE IsClosed = false"


def order_by_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 largest deal rows by amount (nulls last), ties by Id and stamp."""
    opp = read_object(spark, root, "opportunities")
    top = opp.orderBy(F.col("Amount").desc_nulls_last(), F.col("Id").asc(), F.col("SystemModstamp").asc())
    return limit_rows(top, 50).select("Id", "Amount", "StageName", "SystemModstamp")


TOP_50_DEALS_SQL = """
SELECT Id, Amount, StageName, SystemModstamp FROM opportunities
ORDER BY Amount DESC NULLS LAST, Id ASC, SystemModstamp ASC LIMIT 50
"""


def limit_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """The first 200 stored account rows in Id, stamp order."""
    acc = read_object(spark, root, "accounts").orderBy("Id", "SystemModstamp")
    return limit_rows(acc, 200).select("Id", "Name", "SystemModstamp")


FIRST_200_ACCOUNTS_SQL = "SELECT Id, Name, SystemModstamp FROM accounts ORDER BY Id, SystemModstamp LIMIT 200"


def union_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Two lead batches with different columns, unioned by name."""
    leads = read_object(spark, root, "leads")
    converted = leads.where("IsConverted").select("Id", "Email")
    open_ = leads.where("NOT IsConverted").select("Phone", "Id")
    return converted.unionByName(open_, allowMissingColumns=True)


LEAD_BATCHES_UNION_SQL = """
SELECT Id, Email, NULL AS Phone FROM leads WHERE IsConverted
UNION ALL SELECT Id, NULL AS Email, Phone FROM leads WHERE NOT IsConverted
"""


def distinct_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stage/forecast/closed/won combinations of all stored deals."""
    opp = read_object(spark, root, "opportunities")
    return opp.select("StageName", "ForecastCategoryName", "IsClosed", "IsWon").distinct()


DEAL_STATE_COMBINATIONS_SQL = """
SELECT DISTINCT StageName, ForecastCategoryName, IsClosed, IsWon FROM opportunities
"""


def first_non_null_job(spark: SparkSession, root: str) -> DataFrame:
    """First non-null e-mail, title and rating of leads in creation order."""
    leads = read_object(spark, root, "leads")
    return first_non_null(leads, ["Email", "Title", "Rating"], ["CreatedDate", "Id", "SystemModstamp"])


FIRST_LEAD_VALUES_SQL = """
SELECT arg_min(Email, (CreatedDate, Id, SystemModstamp)) FILTER (WHERE Email IS NOT NULL) AS Email,
       arg_min(Title, (CreatedDate, Id, SystemModstamp)) FILTER (WHERE Title IS NOT NULL) AS Title,
       arg_min(Rating, (CreatedDate, Id, SystemModstamp)) FILTER (WHERE Rating IS NOT NULL) AS Rating
FROM leads
"""


def object_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns each object table's extraction returns, in order.

    Planned from the tables' schemas only; one row per output column.
    """
    rows = []
    for name in ["accounts", "opportunities", "leads", "crm_users", "record_types"]:
        schema = read_object(spark, root, name).schema
        for pos, col in enumerate(flat_names(schema, sep="."), start=1):
            rows.append((name, pos, col))
    return spark.createDataFrame(rows, "object_name string, position int, column_name string")


def apply_labels(spark: SparkSession, root: str) -> DataFrame:
    """Accounts extracted with display labels as column names."""
    acc = read_object(spark, root, "accounts").select("Id", "Name", "Industry", "Phone", "AnnualRevenue",
                                                      "CreatedDate")
    labelled = cat.number_labels(cat.catalog_rows(read_object(spark, root, "field_definitions")))
    return cat.apply_labels(acc, cat.object_labels(labelled, "Account"))


LABELLED_ACCOUNTS_SQL = """
SELECT Id AS Record_ID, Name, Industry, Phone, AnnualRevenue AS Annual_Revenue, CreatedDate AS Created_Date
FROM accounts
"""


def paged_extract(spark: SparkSession, root: str) -> DataFrame:
    """All stored deals ordered by name, as numbered pages of 200 rows.

    The pages are written as a new version under the shared work folder,
    where ``operators.paging.read_page`` fetches one by its number.
    """
    deals = read_object(spark, root, "opportunities").select("Name", "Id", "SystemModstamp", "Amount")
    pages = numbered_pages(deals, ["Name", "Id", "SystemModstamp"], 200).select("page_no", "row_no", "Id", "Name", "Amount", "SystemModstamp")
    written = write_pages(pages, f"{job_folder(spark, 'paged_extract', table_path(root, 'opportunities'))}/pages")
    return spark.read.schema(pages.schema).parquet(written).select(*pages.columns)


DEAL_PAGES_SQL = """
SELECT (n - 1) // 200 AS page_no, CAST((n - 1) % 200 AS INTEGER) AS row_no, Id, Name, Amount, SystemModstamp
FROM (SELECT *, row_number() OVER (ORDER BY Name, Id, SystemModstamp) AS n FROM opportunities)
"""
