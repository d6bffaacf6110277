"""Jobs without exact SQL: checked against exact answers or their laws."""

import pytest

from crmframe.plans import extraction as E
from crmframe.plans import hierarchy as H
from crmframe.plans import keys as K
from crmframe.plans import pages as PG
from crmframe.plans import reports as R
from tests.compare import data_root, duckdb_rows

SCALES = ["sf0.01", "odd"]

_CURRENT_LEADS = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                            FROM leads) WHERE rn = 1)
"""


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_accounts_meet_the_error_bound(spark, scale):
    root = data_root(scale)
    _, counts = duckdb_rows(root, "SELECT AccountId, count(*) FROM opportunities WHERE AccountId IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in counts)
    exact = dict(counts)
    got = {r.AccountId: r.est_rows for r in R.approx_heavy_accounts(spark, root).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[a] >= 0.009 * n and abs(est - exact[a]) <= 0.001 * n for a, est in got.items())


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_email_estimates_within_five_percent(spark, scale):
    root = data_root(scale)
    _, lead = duckdb_rows(root, "SELECT count(DISTINCT lower(trim(Email))) FROM leads WHERE trim(Email) <> ''")
    got = {r.source: r.estimate for r in PG.approx_distinct_emails(spark, root).collect()}
    assert abs(got["Lead"] - lead[0][0]) <= 0.05 * lead[0][0]
    contacts = PG.landed_contacts(spark, root)
    assert "Contact" in got or contacts.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_amount_quantiles_within_rank_error(spark, scale):
    root = data_root(scale)
    _, rows = duckdb_rows(root, """
        SELECT StageName, CurrencyIsoCode, list_sort(list(Amount)) FROM (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) AS rn
                         FROM opportunities) WHERE rn = 1)
        WHERE NOT IsDeleted AND Amount IS NOT NULL GROUP BY 1, 2""")
    exact = {(s, c): v for s, c, v in rows}
    got = R.approx_amount_quantiles(spark, root).collect()
    assert {(r.StageName, r.CurrencyIsoCode) for r in got} == set(exact)
    for r in got:
        values = exact[(r.StageName, r.CurrencyIsoCode)]
        n = len(values)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = max(0, int(-(-p * n // 1)) - 1)
            slack = max(1, int(0.01 * n))
            lo, hi = values[max(0, target - slack)], values[min(n - 1, target + slack)]
            assert lo <= est <= hi or abs(est - values[target]) <= 0.05 * abs(values[target])


@pytest.mark.parametrize("scale", SCALES)
def test_lead_clusters_match_union_find(spark, scale):
    root = data_root(scale)
    _, leads = duckdb_rows(root, _CURRENT_LEADS + """
        SELECT Id, CASE WHEN lower(trim(Email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) <> ''
                        THEN lower(trim(Email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) END,
               Phone FROM cur""")
    parent = {i: i for i, _, _ in leads}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for i, email, phone in leads:
        for key in (("e", email) if email else None, ("p", phone) if phone is not None else None):
            if key is None:
                continue
            if key in first:
                a, b = find(first[key]), find(i)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[key] = i
    groups = {}
    for i in parent:
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.Id: (r.cluster_id, r.cluster_size) for r in H.lead_identity_clusters(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_batch_keys_laws_on_account_lists(spark, scale):
    root = data_root(scale)
    _, keys = duckdb_rows(root, "SELECT DISTINCT key_value FROM tracked_keys WHERE target_object = 'Account' "
                                "AND lookup_col = 'Id' AND key_value IS NOT NULL")
    out = K.batch_keys(spark, root).collect()
    assert sorted(r.key for r in out) == sorted(k for (k,) in keys)
    sizes = {}
    for r in out:
        sizes.setdefault(r.bucket, {}).setdefault(r.batch, 0)
        sizes[r.bucket][r.batch] += 1
    for batches in sizes.values():
        order = sorted(batches)
        assert order == list(range(len(order)))
        assert all(batches[b] == 300 for b in order[:-1]) and batches[order[-1]] <= 300


def test_object_columns_follow_the_flattening_rule(spark):
    root = data_root("sf0.01")
    got = [(r.position, r.column_name) for r in E.object_columns(spark, root).where("object_name = 'accounts'")
           .orderBy("position").collect()]
    names = [c for _, c in got]
    assert [p for p, _ in got] == list(range(1, len(got) + 1))
    assert names[0] == "Id" and "attributes" not in names
    assert names[-6:] == ["BillingAddress.street", "BillingAddress.city", "BillingAddress.state",
                          "BillingAddress.postalCode", "BillingAddress.country", "Owner.Name"]


def _company_key(name):
    import regex
    from crmframe.operators.matching import COMPANY_SUFFIXES
    if name is None:
        return None
    s = regex.sub(r"[^\p{L}\p{N}]+", " ", name.lower())
    s = regex.sub(r"\s+", " ", s).strip()
    suffix = "|".join(sorted(COMPANY_SUFFIXES, key=len, reverse=True))
    for _ in range(2):
        s = regex.sub(rf"(^|\s)({suffix})$", "", s).strip()
    return s or None


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_account_names_match_a_direct_grouping(spark, scale):
    root = data_root(scale)
    _, rows = duckdb_rows(root, """SELECT Id, Name FROM (SELECT *, row_number() OVER (PARTITION BY Id
        ORDER BY SystemModstamp DESC) rn FROM accounts) WHERE rn = 1 AND NOT IsDeleted""")
    groups = {}
    for i, name in rows:
        k = _company_key(name)
        if k is not None:
            groups.setdefault(k, []).append((i, name))
    expected = sorted((k, i, n, len(v)) for k, v in groups.items() if len(v) >= 2 for i, n in v)
    got = sorted(tuple(r) for r in R.duplicate_account_names(spark, root).collect())
    assert got == expected


def test_distinct_emails_list_every_source(spark):
    import os
    import shutil
    import tempfile

    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="crmframe-nocontacts-")
    shutil.copy(os.path.join(data_root("odd"), "leads.parquet"), root)
    pages = pq.read_table(os.path.join(data_root("odd"), "record_pages.parquet")).slice(0, 0)
    pq.write_table(pages, os.path.join(root, "record_pages.parquet"))
    got = {r.source: r.estimate for r in PG.approx_distinct_emails(spark, root).collect()}
    assert set(got) == {"Lead", "Contact"} and got["Contact"] == 0.0
