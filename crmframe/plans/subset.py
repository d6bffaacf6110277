"""A slice of all objects for a test system, without dangling references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.timefmt import iso_instant
from crmframe.operators.lookup import dealt_out
from crmframe.operators.versions import current_version, latest_by
from crmframe.session import ensure_checkpoint_dir, job_folder, new_run_id
from crmframe.sources import pages as P
from crmframe.sources.objects import read_table, table_path

TO_ACCOUNTS = ["AccountId", "ConvertedAccountId"]
REFERENCES = TO_ACCOUNTS + ["ParentId", "OwnerId", "ManagerId", "RecordTypeId"]
VERSIONED = ["accounts", "opportunities", "leads"]
FIXED = ["crm_users", "record_types"]


def _live_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    table = read_table(spark, root, name).where("Id IS NOT NULL")
    return table if name in FIXED else current_version(table.where("SystemModstamp IS NOT NULL")).where("NOT coalesce(IsDeleted, false)")


def _live_page_records(spark: SparkSession, root: str) -> DataFrame:
    """``object_name, Id, rec``: the current version of each landed record that is not deleted."""
    text = lambda field: F.try_variant_get("rec", f"$.{field}", "string")
    recs = (P.good_records(read_table(spark, root, "record_pages"))
            .select("object_name", text("Id").alias("Id"), iso_instant(text("SystemModstamp")).alias("stamp"), "fetched_at", "page_id", "record_no", "rec")
            .where("Id IS NOT NULL AND stamp IS NOT NULL"))
    newest = latest_by(recs, ["object_name", "Id"], ["stamp", "fetched_at", "page_id", "record_no"], ["rec"])
    return newest.where(~F.coalesce(F.try_variant_get("rec", "$.IsDeleted", "boolean"), F.lit(False)))


def _links(records: DataFrame, column) -> DataFrame:
    """``object_name, Id``, the accounts a record belongs to and all ids it names."""
    named = lambda fields: F.array_compact(F.array(*[column(f) for f in fields]))
    return records.select("object_name", "Id", named(TO_ACCOUNTS).alias("accounts"), named(REFERENCES).alias("names"))


def slice_of_accounts(records: DataFrame, wanted: DataFrame, account_object: str = "accounts") -> DataFrame:
    """``object_name, Id, reason`` of the wanted accounts, their records and all that these refer to.

    ``records`` has ``object_name, Id, accounts, names``, ``wanted`` the
    accounts' ``Id``. Reasons are ``listed``, ``related`` (the record belongs
    to a listed account) and ``referenced`` (a record of the slice names
    it), the first that applies. Each round adds what the last one's records
    name, so there are as many rounds as the longest chain of references.
    """
    ensure_checkpoint_dir(records.sparkSession)
    records = records.checkpoint()
    key = ["object_name", "Id"]
    listed = records.where(F.col("object_name") == account_object).join(dealt_out(wanted.select("Id").distinct()), "Id", "left_semi")
    belongs = (records.select(*key, F.explode("accounts").alias("_account"))
               .join(dealt_out(listed.select(F.col("Id").alias("_account"))), "_account", "left_semi").select(*key).distinct()
               .join(listed, key, "left_anti"))
    taken = (listed.select(*key, F.lit("listed").alias("reason")).union(belongs.select(*key, F.lit("related").alias("reason")))).checkpoint()
    newest = taken
    while not newest.isEmpty():
        named = records.join(newest, key, "left_semi").select(F.explode("names").alias("Id")).distinct()
        newest = (records.select(*key).join(dealt_out(named), "Id", "left_semi").select(*key).join(taken, key, "left_anti")
                  .withColumn("reason", F.lit("referenced")).checkpoint())
        taken = taken.union(newest).checkpoint()
    return taken


def sandbox_subset(spark: SparkSession, root: str) -> DataFrame:
    """The accounts on the churn watch lists, their records and all that these refer to.

    Writes the full records under the shared work folder, one folder per
    object; landed records, which have no declared schema, as JSON text.
    """
    tables = {name: _live_table(spark, root, name) for name in VERSIONED + FIXED}
    landed = _live_page_records(spark, root)
    links = _links(landed, lambda f: F.try_variant_get("rec", f"$.{f}", "string"))
    for name, table in tables.items():
        links = links.union(_links(table.withColumn("object_name", F.lit(name)),
                                   lambda f, own=table.columns: F.col(f) if f in own else F.lit(None).cast("string")))
    keys = read_table(spark, root, "tracked_keys").where(F.col("list_name").startswith("churn_watch_") & F.col("key_value").isNotNull())
    taken = slice_of_accounts(links, keys.select(F.col("key_value").alias("Id")))

    out = f"{job_folder(spark, 'sandbox_subset', table_path(root, 'accounts'))}/run={new_run_id()}"
    for name, table in tables.items():
        table.join(taken.where(F.col("object_name") == name).select("Id"), "Id", "left_semi").write.parquet(f"{out}/{name}")
    chosen = landed.join(taken, ["object_name", "Id"], "left_semi").select("object_name", "Id", F.to_json("rec").alias("record"))
    for (name,) in taken.where(~F.col("object_name").isin(list(tables))).select("object_name").distinct().collect():  # one for each kind of object
        chosen.where(F.col("object_name") == name).drop("object_name").write.parquet(f"{out}/{name}")
    return taken
