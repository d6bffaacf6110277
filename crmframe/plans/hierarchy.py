"""Hierarchy and identity jobs: account roots, reporting chains, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.text import email_key
from crmframe.operators.components import connected_components
from crmframe.operators.hierarchy import resolve_roots, with_ancestors
from crmframe.operators.lookup import dealt_out
from crmframe.operators.versions import current_version
from crmframe.sources.objects import read_table


def _account_roots(spark: SparkSession, root: str) -> DataFrame:
    acc = current_version(read_table(spark, root, "accounts"), ["ParentId"])
    return resolve_roots(acc, node="Id", parent="ParentId")


def account_hierarchy_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each current account's ultimate parent and its depth below it."""
    return _account_roots(spark, root).select(F.col("node").alias("Id"), F.col("root").alias("root_id"), "depth")


def user_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each user's top manager and number of management levels above them."""
    users = read_table(spark, root, "crm_users").select("Id", "ManagerId")
    out = resolve_roots(users, node="Id", parent="ManagerId")
    return out.select(F.col("node").alias("Id"), F.col("root").alias("top_manager_id"), F.col("depth").alias("levels"))


def hierarchy_won_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Won deal counts and amounts rolled up to each hierarchy's top account.

    Deals are first reduced per (account, currency), so the hot account is
    one row per currency before it meets the hierarchy.
    """
    roots = _account_roots(spark, root).where(F.col("root").isNotNull()).select(
        F.col("node").alias("AccountId"), F.col("root").alias("root_id"))
    opp = current_version(read_table(spark, root, "opportunities"),
                          ["AccountId", "CurrencyIsoCode", "Amount", "IsWon", "IsDeleted"])
    won = opp.where(F.col("IsWon") & ~F.col("IsDeleted") & F.col("AccountId").isNotNull())
    per_account = won.groupBy("AccountId", "CurrencyIsoCode").agg(
        F.count(F.lit(1)).alias("n_won"), F.sum("Amount").alias("won_amount"))
    return (per_account.join(roots, "AccountId").groupBy("root_id", "CurrencyIsoCode")
            .agg(F.sum("n_won").alias("n_won"), F.sum("won_amount").alias("won_amount")))


def lead_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Leads linked through a shared e-mail or phone, grouped into clusters."""
    leads = current_version(read_table(spark, root, "leads"), ["Email", "Phone"])
    nodes = leads.select(F.col("Id").alias("node"))
    edges = leads.select(F.col("Id").alias("node"),
                         F.explode(F.array(
                             F.when(email_key("Email").isNotNull(), F.concat(F.lit("e:"), email_key("Email"))),
                             F.when(F.col("Phone").isNotNull(), F.concat(F.lit("p:"), F.col("Phone"))))).alias("value"))
    # A value that one lead alone holds links nothing.
    held = edges.where("value IS NOT NULL").groupBy("value").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    comps = connected_components(nodes, edges.join(dealt_out(held.where("a < b").select("value")), "value", "left_semi"))
    return comps.select(F.col("node").alias("Id"), F.col("component").alias("cluster_id"),
                        F.col("size").alias("cluster_size"))


def _walk_sql(nodes: str) -> str:
    """DuckDB walk of parent links from every node of ``nodes(Id, parent)``."""
    return f"""
WITH RECURSIVE n0 AS ({nodes}),
n AS (SELECT n0.Id, CASE WHEN n0.parent IN (SELECT Id FROM n0) THEN n0.parent END AS parent FROM n0),
walk(Id, reached, depth, path) AS (
  SELECT Id, Id, 0, [Id] FROM n
  UNION ALL
  SELECT w.Id, n.parent, w.depth + 1, list_append(w.path, n.parent)
  FROM walk w JOIN n ON n.Id = w.reached WHERE n.parent IS NOT NULL AND NOT list_contains(w.path, n.parent)),
last AS (SELECT Id, arg_max(reached, depth) AS reached, max(depth) AS depth FROM walk GROUP BY Id),
ends AS (SELECT l.Id, l.reached, l.depth, n.parent IS NULL AS is_root FROM last l JOIN n ON n.Id = l.reached)
"""


_CURRENT_ACCOUNT_LINKS = ("SELECT Id, ParentId AS parent FROM (SELECT *, row_number() OVER "
                          "(PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM accounts) WHERE rn = 1")

ACCOUNT_ROOTS_SQL = _walk_sql(_CURRENT_ACCOUNT_LINKS) + """
SELECT Id, CASE WHEN is_root THEN reached END AS root_id, CASE WHEN is_root THEN CAST(depth AS INTEGER) END AS depth FROM ends
"""

TOP_MANAGERS_SQL = _walk_sql("SELECT Id, ManagerId AS parent FROM crm_users") + """
SELECT Id, CASE WHEN is_root THEN reached END AS top_manager_id, CASE WHEN is_root THEN CAST(depth AS INTEGER) END AS levels
FROM ends
"""

WON_AMOUNTS_BY_ROOT_SQL = _walk_sql(_CURRENT_ACCOUNT_LINKS) + """,
opp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                       FROM opportunities) WHERE rn = 1)
SELECT e.reached AS root_id, o.CurrencyIsoCode, count(*) AS n_won, sum(o.Amount) AS won_amount
FROM opp o JOIN ends e ON e.Id = o.AccountId
WHERE e.is_root AND o.IsWon AND NOT o.IsDeleted GROUP BY e.reached, o.CurrencyIsoCode
"""


def forecast_by_manager(spark: SparkSession, root: str) -> DataFrame:
    """Deals and amounts of everyone who reports to a user at any level, per quarter, currency and forecast category.

    Deals are summed per owner before they meet the owner's managers, so a
    busy owner is a few rows. Amounts are added as decimals, so the order of
    addition never shows.
    """
    users = read_table(spark, root, "crm_users").select("Id", "Name", "ManagerId")
    deals = current_version(read_table(spark, root, "opportunities"),
                            ["OwnerId", "CloseDate", "CurrencyIsoCode", "ForecastCategoryName", "Amount", "IsDeleted"]).where("NOT IsDeleted")
    group = ["quarter", "CurrencyIsoCode", "ForecastCategoryName"]
    owned = (deals.withColumn("quarter", F.trunc("CloseDate", "quarter")).groupBy("OwnerId", *group)
             .agg(F.count(F.lit(1)).alias("deals"), F.sum(F.col("Amount").cast("decimal(28,6)")).alias("amount")))
    teams = with_ancestors(users, "Id", "ManagerId").select(F.col("node").alias("OwnerId"), F.col("ancestor").alias("user_id"))
    own = F.when(F.col("OwnerId") == F.col("user_id"), F.col("deals")).otherwise(0)
    summed = (owned.join(teams, "OwnerId").groupBy("user_id", *group)
              .agg(F.sum("deals").alias("team_deals"), F.sum(own).alias("own_deals"), F.sum("amount").cast("double").alias("team_amount")))
    return (summed.join(users.select(F.col("Id").alias("user_id"), F.col("Name").alias("user_name")), "user_id")
            .select("user_id", "user_name", *group, "team_deals", "own_deals", "team_amount"))


TEAM_FORECAST_SQL = """
WITH RECURSIVE team AS (
  SELECT Id AS user_id, Id AS member FROM crm_users
  UNION SELECT t.user_id, u.Id FROM team t JOIN crm_users u ON u.ManagerId = t.member),
deals AS (SELECT *, CAST(date_trunc('quarter', CloseDate) AS DATE) AS quarter
          FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn FROM opportunities)
          WHERE rn = 1 AND NOT IsDeleted)
SELECT t.user_id, u.Name AS user_name, d.quarter, d.CurrencyIsoCode, d.ForecastCategoryName, count(*) AS team_deals,
       count(*) FILTER (d.OwnerId = t.user_id) AS own_deals, CAST(sum(CAST(d.Amount AS DECIMAL(28, 6))) AS DOUBLE) AS team_amount
FROM deals d JOIN team t ON t.member = d.OwnerId JOIN crm_users u ON u.Id = t.user_id
GROUP BY ALL
"""
