"""Key-list jobs: lookups, key hygiene, match rates and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.operators import lookup as L
from crmframe.operators.nested import flatten
from crmframe.operators.versions import current_version, dedupe_keep_last as keep_last
from crmframe.sources.keys import entry_probe, key_entries, keys_for, target_values
from crmframe.sources.objects import read_table

# Entries of each kind of list, for the SQL checks in this module.
_LIST_KEYS_SQL = """
WITH opp_keys AS (SELECT key_value FROM tracked_keys WHERE target_object = 'Opportunity' AND lookup_col = 'AccountId'),
email_keys AS (SELECT key_value FROM tracked_keys WHERE target_object = 'Lead' AND lookup_col = 'Email'),
account_keys AS (SELECT * FROM tracked_keys WHERE target_object = 'Account' AND lookup_col = 'Id'),
current_opp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                               FROM opportunities) WHERE rn = 1),
current_acc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                               FROM accounts) WHERE rn = 1),
targets AS (
  SELECT DISTINCT 'Account' AS target_object, 'Id' AS lookup_col, Id AS value FROM accounts WHERE Id IS NOT NULL
  UNION ALL SELECT DISTINCT 'Opportunity', 'AccountId', AccountId FROM opportunities WHERE AccountId IS NOT NULL
  UNION ALL SELECT DISTINCT 'Lead', 'Email', lower(Email) FROM leads WHERE Email IS NOT NULL),
probed AS (
  SELECT *, CASE WHEN target_object = 'Lead' AND lookup_col = 'Email' THEN lower(key_value) ELSE key_value END AS probe
  FROM tracked_keys)
"""


def lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Deals of the accounts named on any partner key list, each stored row once."""
    keys = keys_for(key_entries(spark, root), "Opportunity", "AccountId").select("key_value")
    opp = read_table(spark, root, "opportunities")
    return L.lookup(opp, keys, "AccountId", select=["Id", "AccountId", "StageName", "Amount"])


KEY_LOOKUP_SQL = _LIST_KEYS_SQL + """
SELECT Id, AccountId, StageName, Amount FROM opportunities
WHERE AccountId IN (SELECT key_value FROM opp_keys WHERE key_value IS NOT NULL)
"""


def lookup_keys_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Leads found by the e-mail key lists, ignoring letter case on both sides."""
    keys = keys_for(key_entries(spark, root), "Lead", "Email").select("key_value")
    leads = read_table(spark, root, "leads")
    return L.lookup(leads, keys, "Email", select=["Id", "Email", "LastName", "Status"], normalize=True)


EMAIL_LOOKUP_SQL = _LIST_KEYS_SQL + """
SELECT Id, Email, LastName, Status FROM leads
WHERE lower(Email) IN (SELECT lower(key_value) FROM email_keys WHERE key_value IS NOT NULL)
"""


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lower-cased e-mail keys."""
    keys = keys_for(key_entries(spark, root), "Lead", "Email").select("key_value")
    return L.normalize_keys(keys, lower=True)


LOWERED_EMAIL_KEYS_SQL = _LIST_KEYS_SQL + """
SELECT DISTINCT lower(key_value) AS k FROM email_keys WHERE key_value IS NOT NULL
"""


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Each list's keys, keeping the last entry of a repeated key."""
    entries = key_entries(spark, root)
    return keep_last(entries, ["list_name", "key_value"], "entry_id", ["entry_id", "added_at"])


LAST_ENTRY_PER_KEY_SQL = """
SELECT list_name, key_value, max(entry_id) AS entry_id, arg_max(added_at, entry_id) AS added_at
FROM tracked_keys GROUP BY list_name, key_value
"""


def account_key_values(spark: SparkSession, root: str) -> DataFrame:
    return keys_for(key_entries(spark, root), "Account", "Id").select("key_value")


def batch_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct account-id keys split into batches of at most 300 per hash bucket."""
    return L.batch_keys(account_key_values(spark, root), step=300)


def unmatched_lookup_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of each list that find no record in the list's target."""
    # Entries are counted per key first, so a key listed many times is one row in the join.
    entries = (key_entries(spark, root).where(F.col("key_value").isNotNull())
               .groupBy("list_name", "target_object", "lookup_col", "key_value")
               .agg(F.count(F.lit(1)).alias("n_entries")))
    probed = entries.withColumn("probe", entry_probe(entries))
    targets = target_values(spark, root)
    unmatched = probed.join(targets, (probed["target_object"] == targets["target_object"])
                            & (probed["lookup_col"] == targets["lookup_col"])
                            & (probed["probe"] == targets["value"]), "left_anti")
    return unmatched.select("list_name", "target_object", "lookup_col", "key_value", "n_entries")


UNMATCHED_KEYS_SQL = _LIST_KEYS_SQL + """
SELECT list_name, target_object, lookup_col, key_value, count(*) AS n_entries FROM probed p
WHERE key_value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM targets t WHERE t.target_object = p.target_object AND t.lookup_col = p.lookup_col AND t.value = p.probe)
GROUP BY list_name, target_object, lookup_col, key_value
"""


def key_list_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per list: entries, null keys, distinct keys and keys that find a record."""
    entries = key_entries(spark, root)
    per_list = entries.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count_if(F.col("key_value").isNull()).alias("null_keys"))
    keys = (entries.where(F.col("key_value").isNotNull())
            .select("list_name", "target_object", "lookup_col", "key_value").distinct())
    keys = keys.withColumn("probe", entry_probe(keys))
    targets = target_values(spark, root).withColumn("matched", F.lit(True))
    flagged = keys.join(targets, (keys["target_object"] == targets["target_object"])
                        & (keys["lookup_col"] == targets["lookup_col"])
                        & (keys["probe"] == targets["value"]), "left")
    per_key = flagged.groupBy("list_name", "key_value").agg(F.max(F.coalesce("matched", F.lit(False))).alias("m"))
    counts = per_key.groupBy("list_name").agg(F.count(F.lit(1)).alias("distinct_keys"),
                                              F.count_if("m").alias("matched_keys"))
    out = per_list.join(counts, "list_name", "left")
    return out.select("list_name", "n_entries", "null_keys",
                      F.coalesce("distinct_keys", F.lit(0).cast("bigint")).alias("distinct_keys"),
                      F.coalesce("matched_keys", F.lit(0).cast("bigint")).alias("matched_keys"))


LIST_MATCH_RATES_SQL = _LIST_KEYS_SQL + """,
per_key AS (
  SELECT list_name, key_value, bool_or(EXISTS (SELECT 1 FROM targets t WHERE t.target_object = p.target_object
         AND t.lookup_col = p.lookup_col AND t.value = p.probe)) AS m
  FROM probed p WHERE key_value IS NOT NULL GROUP BY list_name, key_value)
SELECT l.list_name, count(*) AS n_entries, count(*) FILTER (WHERE key_value IS NULL) AS null_keys,
       coalesce(any_value(k.distinct_keys), 0) AS distinct_keys, coalesce(any_value(k.matched_keys), 0) AS matched_keys
FROM tracked_keys l LEFT JOIN (SELECT list_name, count(*) AS distinct_keys, count(*) FILTER (WHERE m) AS matched_keys
                               FROM per_key GROUP BY list_name) k USING (list_name)
GROUP BY l.list_name
"""


def lookup_each_key_list(spark: SparkSession, root: str) -> DataFrame:
    """Accounts found by every account-id list at once, tagged with the list."""
    entries = keys_for(key_entries(spark, root), "Account", "Id")
    pairs = entries.where(F.col("key_value").isNotNull()).select("list_name", F.col("key_value").alias("Id")).distinct()
    accounts = current_version(read_table(spark, root, "accounts"), ["Name", "Industry"])
    return pairs.join(accounts, "Id").select("list_name", "Id", "Name", "Industry")


ACCOUNTS_PER_LIST_SQL = _LIST_KEYS_SQL + """
SELECT DISTINCT k.list_name, a.Id, a.Name, a.Industry FROM account_keys k JOIN current_acc a ON a.Id = k.key_value
"""


def lookup_full_records(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the accounts on the account-id lists, as flat columns."""
    return flatten(L.lookup(read_table(spark, root, "accounts"), account_key_values(spark, root), "Id"), sep="_")


LISTED_ACCOUNTS_SQL = _LIST_KEYS_SQL + """
SELECT * EXCLUDE (attributes, BillingAddress, Owner), BillingAddress.street AS BillingAddress_street,
       BillingAddress.city AS BillingAddress_city, BillingAddress.state AS BillingAddress_state,
       BillingAddress.postalCode AS BillingAddress_postalCode, BillingAddress.country AS BillingAddress_country,
       Owner.Name AS Owner_Name
FROM accounts WHERE Id IN (SELECT key_value FROM account_keys WHERE key_value IS NOT NULL)
"""


def resolve_account_keys(spark: SparkSession, root: str) -> DataFrame:
    """The account that each listed account id means, although copied badly.

    Ids lose their case in spreadsheets, their last three characters in
    older exports and gain spaces anywhere. A form of the id that fits
    several accounts resolves to none.
    """
    entries = key_entries(spark, root)
    listed = (entries.where("(target_object = 'Account' AND lookup_col = 'Id') OR (target_object = 'Opportunity' AND lookup_col = 'AccountId')")
              .where("key_value IS NOT NULL").select("list_name", "key_value").distinct())

    def forms(whole, caseless, short):
        return F.explode(F.array(*[F.struct(F.lit(step).alias("step"), form.alias("form"))
                                   for step, form in enumerate((whole, caseless, short))])).alias("f")

    own, key = F.col("Id"), F.regexp_replace("key_value", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    accounts = (read_table(spark, root, "accounts").select("Id").distinct()
                .select("Id", forms(own, F.lower(own), F.substring(own, 1, 15)))
                .groupBy("f.step", "f.form").agg(F.count(F.lit(1)).alias("fitting"), F.min("Id").alias("Id")))
    wanted = listed.select("list_name", "key_value", forms(key, F.when(F.length(key) == 18, F.lower(key)), F.when(F.length(key) == 15, key)))
    found = (wanted.select("list_name", "key_value", "f.step", "f.form").where("form IS NOT NULL")
             .join(accounts, ["step", "form"], "left").groupBy("list_name", "key_value")
             .agg(F.min_by(F.when(F.col("fitting") == 1, F.col("Id")), F.when(F.col("fitting") > 0, F.col("step"))).alias("AccountId")))
    return found.select("list_name", "key_value", "AccountId",
                        F.when(F.col("AccountId").isNull(), "unresolved")
                        .when(F.col("AccountId") == F.col("key_value"), "exact").otherwise("repaired").alias("outcome"))


MEANT_ACCOUNTS_SQL = r"""
WITH listed AS (
  SELECT DISTINCT list_name, key_value, regexp_replace(key_value, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS k FROM tracked_keys
  WHERE (target_object, lookup_col) IN (('Account', 'Id'), ('Opportunity', 'AccountId')) AND key_value IS NOT NULL),
ids AS (SELECT DISTINCT Id FROM accounts),
caseless AS (SELECT lower(Id) AS form, count(*) AS n, min(Id) AS Id FROM ids GROUP BY 1),
short AS (SELECT left(Id, 15) AS form, count(*) AS n, min(Id) AS Id FROM ids GROUP BY 1),
found AS (
  SELECT l.list_name, l.key_value,
         CASE WHEN i.Id IS NOT NULL THEN i.Id WHEN c.n = 1 THEN c.Id WHEN s.n = 1 THEN s.Id END AS AccountId
  FROM listed l LEFT JOIN ids i ON i.Id = l.k
  LEFT JOIN caseless c ON length(l.k) = 18 AND c.form = lower(l.k)
  LEFT JOIN short s ON length(l.k) = 15 AND s.form = l.k)
SELECT *, CASE WHEN AccountId IS NULL THEN 'unresolved' WHEN AccountId = key_value THEN 'exact' ELSE 'repaired' END AS outcome
FROM found
"""


def tracked_account_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Current deals of accounts on the churn watch lists, with names flattened."""
    keys = keys_for(key_entries(spark, root), "Account", "Id", list_prefix="churn_watch_").select("key_value")
    # Flatten first: only the parent's leaves (no metadata) are read and shuffled.
    flat = flatten(read_table(spark, root, "opportunities")
                   .select("Id", "AccountId", "Account", "StageName", "Amount", "SystemModstamp"), sep="_")
    opp = current_version(flat, ["AccountId", "Account_Name", "Account_Owner_Name", "StageName", "Amount"])
    found = L.lookup(opp, keys, "AccountId")
    return found.select("Id", "AccountId", "Account_Name", "Account_Owner_Name", "StageName", "Amount")


CHURN_WATCH_DEALS_SQL = _LIST_KEYS_SQL + """
SELECT Id, AccountId, Account.Name AS Account_Name, Account.Owner.Name AS Account_Owner_Name, StageName, Amount
FROM current_opp WHERE AccountId IN (SELECT key_value FROM account_keys WHERE list_name LIKE 'churn\\_watch\\_%' ESCAPE '\\'
                                     AND key_value IS NOT NULL)
"""


def parent_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every stored lead with its converted account attached and flattened."""
    leads = read_table(spark, root, "leads").select("Id", "ConvertedAccountId")
    accounts = current_version(read_table(spark, root, "accounts"), ["Name", "Industry"])
    nested = L.with_parent(leads, accounts, "ConvertedAccountId", "Id", "ConvertedAccount", ["Name", "Industry"])
    return flatten(nested, sep="_")


CONVERTED_ACCOUNT_SQL = _LIST_KEYS_SQL + """
SELECT l.Id, l.ConvertedAccountId, a.Name AS ConvertedAccount_Name, a.Industry AS ConvertedAccount_Industry
FROM leads l LEFT JOIN current_acc a ON a.Id = l.ConvertedAccountId
"""


def attach_columns(spark: SparkSession, root: str) -> DataFrame:
    """Current deals with the owner's name and active flag attached."""
    opp = current_version(read_table(spark, root, "opportunities"), ["OwnerId"]).select("Id", "OwnerId")
    users = read_table(spark, root, "crm_users")
    return L.attach_columns(opp, users, "OwnerId", "Id", {"Name": "OwnerName", "IsActive": "OwnerIsActive"})


DEAL_OWNERS_SQL = _LIST_KEYS_SQL + """
SELECT o.Id, o.OwnerId, u.Name AS OwnerName, u.IsActive AS OwnerIsActive
FROM current_opp o LEFT JOIN crm_users u ON u.Id = o.OwnerId
"""
