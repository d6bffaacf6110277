"""Jobs over people: leads and contacts that are one person, and masked copies."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.operators.state import write_version
from crmframe.operators.versions import current_version, latest_by
from crmframe.session import job_folder
from crmframe.sources.objects import read_table, table_path
from crmframe.sources.pages import good_records

PERSON_FIELDS = ["FirstName", "LastName", "Email", "Company", "Title", "Phone"]

# Session setting that holds the secret of masked copies.
MASKING_SECRET_CONF = "crmframe.masking.secret"


def comparable(text: str) -> Column:
    """Text without outer white space, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def merge_duplicate_leads(spark: SparkSession, root: str) -> DataFrame:
    """One record per person, each field taken from the newest lead that has it.

    Leads with the same e-mail and the same name are one person; many people
    share an office address, so the e-mail alone is not enough. The lead
    created first survives and lists the others.
    """
    leads = current_version(read_table(spark, root, "leads"), [*PERSON_FIELDS, "CreatedDate", "IsDeleted"]).where("NOT IsDeleted")
    email = F.nullif(comparable("Email"), F.lit(""))
    person = leads.groupBy(email.alias("_email"), comparable("FirstName").alias("_first"), comparable("LastName").alias("_last"),
                           F.when(email.isNull(), F.col("Id")).alias("_alone"))
    age = F.struct("SystemModstamp", "Id")
    merged = person.agg(F.min_by("Id", F.struct("CreatedDate", "Id")).alias("survivor"),
                        *[F.max_by(c, F.when(F.col(c).isNotNull(), age)).alias(c) for c in PERSON_FIELDS],
                        F.array_sort(F.collect_list("Id")).alias("ids"))
    return merged.select(F.col("survivor").alias("Id"), *PERSON_FIELDS, F.array_remove("ids", F.col("survivor")).alias("merged_ids"))


MERGED_LEADS_SQL = r"""
WITH live AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM leads)
  WHERE rn = 1 AND NOT IsDeleted),
keyed AS (
  SELECT *, nullif(lower(regexp_replace(Email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS e,
         lower(regexp_replace(FirstName, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS f,
         lower(regexp_replace(LastName, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS l FROM live)
SELECT arg_min(Id, (CreatedDate, Id)) AS Id,
       arg_max(FirstName, (SystemModstamp, Id)) FILTER (WHERE FirstName IS NOT NULL) AS FirstName,
       arg_max(LastName, (SystemModstamp, Id)) FILTER (WHERE LastName IS NOT NULL) AS LastName,
       arg_max(Email, (SystemModstamp, Id)) FILTER (WHERE Email IS NOT NULL) AS Email,
       arg_max(Company, (SystemModstamp, Id)) FILTER (WHERE Company IS NOT NULL) AS Company,
       arg_max(Title, (SystemModstamp, Id)) FILTER (WHERE Title IS NOT NULL) AS Title,
       arg_max(Phone, (SystemModstamp, Id)) FILTER (WHERE Phone IS NOT NULL) AS Phone,
       list_filter(list_sort(list(Id)), lambda x: x <> arg_min(Id, (CreatedDate, Id))) AS merged_ids
FROM keyed GROUP BY e, f, l, CASE WHEN e IS NULL THEN Id END
"""


def mask(text: Column, secret: Column) -> Column:
    """A keyed digest: equal texts agree, and nobody can compute it without the secret."""
    keyed = lambda value: F.sha2(F.concat(secret, value), 256)
    return keyed(keyed(text))


def masked_people(spark: SparkSession, root: str, secret: str) -> DataFrame:
    """Current leads and landed contacts with masked e-mails and names.

    Records with the same e-mail, outer spaces and letter case aside, keep
    the same masked e-mail, and equal names the same masked name. Nulls
    stay null. The secret is joined as a table of one row: as a literal it
    would stand in the plan's text, which Spark's event log keeps.
    """
    person = ["FirstName", "LastName", "Email"]
    leads = current_version(read_table(spark, root, "leads"), ["OwnerId", *person])
    landed = good_records(read_table(spark, root, "record_pages")).where(F.col("object_name") == "Contact")
    fields = {c: F.try_variant_get("rec", f"$.{c}", "string").alias(c) for c in ("Id", "OwnerId", *person)}
    stamp = F.try_variant_get("rec", "$.SystemModstamp", "string").try_cast("timestamp").alias("SystemModstamp")
    contacts = latest_by(landed.select("fetched_at", "page_id", "record_no", stamp, *fields.values())
                         .where("Id IS NOT NULL AND SystemModstamp IS NOT NULL"),
                         ["Id"], ["SystemModstamp", "fetched_at", "page_id", "record_no"])
    columns = ["Id", "OwnerId", *person]
    people = (leads.select(F.lit("Lead").alias("object_name"), *columns)
              .union(contacts.select(F.lit("Contact").alias("object_name"), *columns)))
    people = people.crossJoin(F.broadcast(spark.createDataFrame([(secret,)], "_secret string")))
    secret = F.col("_secret")
    return people.select("object_name", "Id", "OwnerId",
                         F.concat(mask(comparable("Email"), secret), F.lit("@masked.invalid")).alias("email"),
                         F.concat(F.lit("First "), mask(F.col("FirstName"), secret)).alias("first_name"),
                         F.concat(F.lit("Last "), mask(F.col("LastName"), secret)).alias("last_name"))


def masked_people_copy(spark: SparkSession, root: str) -> DataFrame:
    """Write a copy of leads and contacts for a test system in which nobody can be recognised.

    The secret comes from the setting ``crmframe.masking.secret``; without
    one, each run draws its own and forgets it.
    """
    secret = spark.conf.get(MASKING_SECRET_CONF, None) or secrets.token_hex(32)
    people = masked_people(spark, root, secret)
    table = job_folder(spark, "masked_people_copy", table_path(root, "leads"), table_path(root, "record_pages"))
    return spark.read.schema(people.schema).parquet(write_version(people, table))
