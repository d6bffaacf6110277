"""Key-list, current-state, report and hierarchy jobs against reference SQL."""

import tempfile

import pytest

from crmframe.operators.lookup import lookup
from crmframe.operators.versions import current_version
from crmframe.plans import current as CU
from crmframe.plans import extraction as E
from crmframe.plans import hierarchy as H
from crmframe.plans import keys as K
from crmframe.plans import people as PE
from crmframe.plans import reports as R
from crmframe.sources.objects import read_table
from tests.compare import assert_same, data_root

CASES = {
    "lookup_keys": (K.lookup_keys, K.KEY_LOOKUP_SQL),
    "lookup_keys_normalized": (K.lookup_keys_normalized, K.EMAIL_LOOKUP_SQL),
    "normalize_keys": (K.normalize_keys, K.LOWERED_EMAIL_KEYS_SQL),
    "dedupe_keep_last": (K.dedupe_keep_last, K.LAST_ENTRY_PER_KEY_SQL),
    "unmatched_lookup_keys": (K.unmatched_lookup_keys, K.UNMATCHED_KEYS_SQL),
    "key_list_match_rates": (K.key_list_match_rates, K.LIST_MATCH_RATES_SQL),
    "lookup_each_key_list": (K.lookup_each_key_list, K.ACCOUNTS_PER_LIST_SQL),
    "tracked_account_opportunities": (K.tracked_account_opportunities, K.CHURN_WATCH_DEALS_SQL),
    "parent_lookup": (K.parent_lookup, K.CONVERTED_ACCOUNT_SQL),
    "attach_columns": (K.attach_columns, K.DEAL_OWNERS_SQL),
    "current_opportunities": (CU.current_opportunities, CU.CURRENT_DEALS_SQL),
    "record_change_counts": (CU.record_change_counts, CU.DEAL_CHANGE_COUNTS_SQL),
    "soft_deleted_records": (CU.soft_deleted_records, CU.DELETED_CURRENT_RECORDS_SQL),
    "field_fill_rates": (CU.field_fill_rates, CU.FILLED_COLUMNS_SQL),
    "stale_parent_names": (CU.stale_parent_names, CU.STALE_ACCOUNT_NAMES_SQL),
    "orphan_references": (CU.orphan_references, CU.ORPHAN_REFERENCES_SQL),
    "incremental_extract": (CU.incremental_extract, CU.CHANGED_FIRST_HALF_2026_SQL),
    "export_current_objects": (CU.export_current_objects, CU.EXPORTED_COUNTS_SQL),
    "owner_workload": (R.owner_workload, R.OPEN_WORK_PER_OWNER_SQL),
    "account_opportunity_summary": (R.account_opportunity_summary, R.ACCOUNT_DEAL_SUMMARY_SQL),
    "lead_conversion_by_source": (R.lead_conversion_by_source, R.LEAD_CONVERSION_SQL),
    "duplicate_lead_emails": (R.duplicate_lead_emails, R.SHARED_LEAD_EMAILS_SQL),
    "account_hierarchy_roots": (H.account_hierarchy_roots, H.ACCOUNT_ROOTS_SQL),
    "user_reporting_chain": (H.user_reporting_chain, H.TOP_MANAGERS_SQL),
    "lookup_full_records": (K.lookup_full_records, K.LISTED_ACCOUNTS_SQL),
    "resolve_account_keys": (K.resolve_account_keys, K.MEANT_ACCOUNTS_SQL),
    "relationship_query": (E.relationship_query, E.OPEN_BANKING_DEALS_SQL),
    "catalog_query": (E.catalog_query, E.LOOKUP_FIELDS_SQL),
    "merge_duplicate_leads": (PE.merge_duplicate_leads, PE.MERGED_LEADS_SQL),
    "month_end_open_deals": (R.month_end_open_deals, R.MONTH_END_DEALS_SQL),
    "account_overview": (R.account_overview, R.ACCOUNT_OVERVIEW_SQL),
    "hierarchy_won_amounts": (H.hierarchy_won_amounts, H.WON_AMOUNTS_BY_ROOT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_record_type_usage_matches_sql(spark):
    for scale in ["sf0.01", "odd"]:
        root = data_root(scale)
        assert_same(R.record_type_usage(spark, root), root, R.RECORD_TYPE_USAGE_SQL)


def test_query_text_takes_named_arguments(spark):
    from crmframe.plans.extraction import query
    root = data_root("odd")
    # A value with a quote is bound, never spliced into the text.
    got = query(spark, root, "SELECT Id, Owner FROM accounts WHERE Industry = :ind OR Name = :odd",
                args={"ind": "Banking", "odd": "O'Brien & Co"})
    assert got.columns == ["Id", "Owner_Name"]
    assert_same(got, root, "SELECT Id, Owner.Name AS Owner_Name FROM accounts "
                           "WHERE Industry = 'Banking' OR Name = 'O''Brien & Co'")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_account_names_match_sql(spark, scale):
    root = data_root(scale)
    assert_same(R.duplicate_account_names(spark, root), root, R.DUPLICATE_ACCOUNT_NAMES_SQL)


def test_exports_replace_the_earlier_table(spark):
    root = data_root("odd")
    out = tempfile.mkdtemp(prefix="crmframe-export-")
    first, second = ({r.object_name: r.records_written for r in CU.export_objects(spark, root, out).collect()} for _ in range(2))
    assert first == second
    assert {name: spark.read.parquet(f"{out}/{name}").count() for name in second} == second


def test_parent_fields_are_named_by_their_path():
    nested = {"account", "owner"}
    named = lambda text: E.name_parent_fields(text, nested)
    assert named("SELECT Name, Account.Name FROM t") == "SELECT Name, Account.Name AS `Account_Name` FROM t"
    assert named("SELECT o.Account.Owner.Name FROM t o") == "SELECT o.Account.Owner.Name AS `Account_Owner_Name` FROM t o"
    for kept in ("SELECT coalesce(Name, Account.Name, Id) x FROM t", "SELECT o.Name FROM t o", "SELECT Account.Name AS n FROM t",
                 "SELECT * FROM t", "WITH t AS (SELECT 1) SELECT * FROM t"):
        assert named(kept) == kept


def test_lookup_takes_the_select_in_any_form(spark):
    accounts = read_table(spark, data_root("odd"), "accounts")
    key = [accounts.first().Id]
    for select in ("Id, Name", ["Id", "Name"], ("Id", "Name"), {"Id", "Name"}):
        assert lookup(accounts, key, "Id", select).columns == ["Id", "Name"]
    assert "attributes" not in lookup(accounts, key, "Id").columns


def test_masked_people_cannot_be_recognised_but_still_join(spark):
    root = data_root("odd")
    masked = {(r.object_name, r.Id): r for r in PE.masked_people(spark, root, "one").collect()}
    other = {(r.object_name, r.Id): r for r in PE.masked_people(spark, root, "two").collect()}
    leads = current_version(read_table(spark, root, "leads")).collect()
    by_email = {}
    for lead in leads:
        got = masked["Lead", lead.Id]
        for stored, value in ((lead.Email, got.email), (lead.FirstName, got.first_name), (lead.LastName, got.last_name)):
            assert (stored is None) == (value is None)
            assert value is None or value not in (lead.Email, lead.FirstName, lead.LastName)
        if lead.Email is not None:
            assert by_email.setdefault(lead.Email.strip().lower(), got.email) == got.email
            assert other["Lead", lead.Id].email != got.email
    assert len(set(by_email.values())) == len(by_email)
    assert {kind for kind, _ in masked} == {"Lead", "Contact"}


def test_masking_secret_is_in_no_plan(spark):
    people = PE.masked_people(spark, data_root("odd"), "made-up-secret")
    people.collect()
    run = people._jdf.queryExecution()
    assert "made-up-secret" not in run.toString() + run.executedPlan().toString() + run.logical().toString()
