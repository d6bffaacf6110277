"""Key lists handed to lookups (``tracked_keys``).

Each entry names the object and column to search (``Lead.Email``,
``Account.Id``, ``Opportunity.AccountId``) and carries one key value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.sources.objects import read_table

# Where each kind of list entry looks its key up, and whether the match
# ignores letter case: (target_object, lookup_col) -> (table, column, lower-case both sides).
LOOKUP_TARGETS = {
    ("Account", "Id"): ("accounts", "Id", False),
    ("Opportunity", "AccountId"): ("opportunities", "AccountId", False),
    ("Lead", "Email"): ("leads", "Email", True),
}


def key_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_keys")


def keys_for(entries: DataFrame, target_object: str, lookup_col: str, list_prefix: str | None = None) -> DataFrame:
    """Entries of lists that search ``target_object.lookup_col``."""
    cond = (F.col("target_object") == target_object) & (F.col("lookup_col") == lookup_col)
    if list_prefix:
        cond = cond & F.col("list_name").startswith(list_prefix)
    return entries.where(cond)


def probe_value(value: Column, lower: bool) -> Column:
    return F.lower(value) if lower else value


def target_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct searchable values of every lookup target.

    Columns ``target_object, lookup_col, value``; e-mail values are
    lower-cased. De-duplication runs with partial aggregation, so a value
    held by many rows (one big account's id) is one row before the shuffle.
    """
    parts = []
    for (obj, col), (table, column, lower) in LOOKUP_TARGETS.items():
        t = read_table(spark, root, table)
        parts.append(t.select(F.lit(obj).alias("target_object"), F.lit(col).alias("lookup_col"),
                              probe_value(F.col(column), lower).alias("value"))
                     .where(F.col("value").isNotNull()).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entry_probe(entries: DataFrame) -> Column:
    """The value an entry's key is compared with: lower-cased for e-mail lists."""
    lower_lists = [(o, c) for (o, c), (_, _, low) in LOOKUP_TARGETS.items() if low]
    is_lower = F.lit(False)
    for o, c in lower_lists:
        is_lower = is_lower | ((F.col("target_object") == o) & (F.col("lookup_col") == c))
    return F.when(is_lower, F.lower("key_value")).otherwise(F.col("key_value"))
