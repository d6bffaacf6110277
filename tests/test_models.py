"""Win scoring, lead matching and labelled export."""

import datetime as dt
import math
import random
import shutil

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crmframe.operators.matching import company_key, match_by_evidence, web_domain
from crmframe.plans import current as CU
from crmframe.operators.versions import current_version
from crmframe.plans import models as M
from crmframe.sources.objects import read_table
from tests.compare import data_root, duckdb_rows

DEAL = ("Id string, AccountId string, StageName string, Amount double, IsClosed boolean, IsWon boolean, "
        "LeadSource string, Type string, CurrencyIsoCode string, Industry string, log_amount double, "
        "has_amount double, n_competitors double, days_open double")


def test_win_model_learns_a_planted_signal(spark):
    # Made-up deals: web leads are mostly won, partner referrals mostly lost.
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        src = rnd.choice(["Web", "Partner Referral"])
        won = rnd.random() < (0.85 if src == "Web" else 0.15)
        rows.append((f"d{i}", "a", "Closed", 1.0, True, won, src, "New", "USD", "Tech", 1.0, 1.0, 0.0, 10.0))
    df = spark.createDataFrame(rows, DEAL)
    train, test = df.randomSplit([0.8, 0.2], seed=1)
    model = M.win_model(train)
    scored = model.transform(test.withColumn("label", F.col("IsWon").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    assert auc > 0.8


def test_win_scores_cover_open_deals_and_are_calibrated(spark):
    root = data_root("sf0.01")
    got = M.opportunity_win_model(spark, root)
    _, n_open = duckdb_rows(root, """SELECT count(*), (SELECT avg(IsWon::int) FROM (SELECT * FROM (SELECT *,
        row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) rn FROM opportunities) WHERE rn = 1)
        WHERE IsClosed AND NOT IsDeleted) FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id
        ORDER BY SystemModstamp DESC) rn FROM opportunities) WHERE rn = 1) WHERE NOT IsClosed AND NOT IsDeleted""")
    stats = got.agg(F.count(F.lit(1)), F.min("win_probability"), F.max("win_probability"),
                    F.avg("win_probability")).collect()[0]
    assert stats[0] == n_open[0][0]
    assert 0.0 <= stats[1] <= stats[2] <= 1.0
    assert abs(stats[3] - n_open[0][1]) < 0.05


def test_company_key_and_domain(spark):
    df = spark.createDataFrame([("Acme Holdings, Inc.", "https://www.Acme.example/about"),
                                ("Café  S.A.", "acme.example:8080"), ("Inc", None)], "n string, w string")
    got = [tuple(r) for r in df.select(company_key(F.col("n")), web_domain(F.col("w"))).collect()]
    assert got == [("acme", "acme.example"), ("café", "acme.example"), (None, None)]


def test_matching_weighs_keys_by_how_many_accounts_hold_them(spark):
    # Made-up companies and addresses for the test.
    accounts = spark.createDataFrame(
        [("A1", "Acme Inc", "https://acme.example"), ("A2", "Bolt GmbH", "https://shared.example"),
         ("A3", "Bolt AG", "https://shared.example"), ("A4", "Core Ltd", None)], "Id string, Name string, Website string")
    leads = spark.createDataFrame(
        [("L1", "Acme", "x@acme.example"), ("L2", "Bolt", "y@shared.example"), ("L3", "Nobody", "z@core.example"),
         ("L4", "Other", "w@acme.example")], "Id string, Company string, Email string")
    dom = F.lower(F.substring_index("Email", "@", -1))
    ev = [("company_name", company_key(F.col("Company")), company_key(F.col("Name")), 2.0),
          ("email_domain", dom, web_domain(F.col("Website")), 1.0),
          ("domain_name", F.substring_index(dom, ".", 1), company_key(F.col("Name")), 1.5)]
    got = {r.Id: (r.match_id, r.score, r.evidence) for r in match_by_evidence(leads, "Id", accounts, "Id", ev).collect()}
    # Each two kinds of evidence that agree count once more together; a key of two accounts counts half.
    assert got == {"L1": ("A1", 4.5 + 3.0 + 3.5 + 2.5, ["company_name", "domain_name", "email_domain"]),
                   "L2": ("A2", (2.0 + 1.0 + 3.0) / 2, ["company_name", "email_domain"]),
                   "L3": ("A4", 1.5, ["domain_name"]),
                   "L4": ("A1", 2.5 + 2.5, ["domain_name", "email_domain"])}


def test_lead_matching_runs_on_tables(spark):
    out = M.lead_account_matching(spark, data_root("odd"))
    rows = out.collect()
    assert len({r.Id for r in rows}) == len(rows)
    assert all(r.score > 0 and r.evidence for r in rows)


def test_headers_are_unique_ignoring_case():
    heads = CU.display_headers(["Id", "Phone", "Fax", "Owner.Name", "X"],
                               {"Id": "Record ID", "Phone": "Phone2", "Fax": "phone2", "Owner": "Owner"})
    assert heads == ["Record_ID", "Phone2 (Phone)", "phone2 (Fax)", "Owner.Name", "X"]


def test_labelled_export_writes_every_current_record(spark):
    root = data_root("sf0.01")
    out = CU.labelled_export(spark, root).collect()
    _, n = duckdb_rows(root, "SELECT count(DISTINCT Id) FROM accounts")
    acc = [r for r in out if r.object_name == "accounts"]
    assert acc and all(r.records_written == n[0][0] for r in acc)
    assert len({r.header.lower() for r in acc}) == len(acc)


def test_win_scores_without_closed_deals_are_unknown(spark):
    import os
    import tempfile

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    src = pq.read_table(os.path.join(data_root("odd"), "opportunities.parquet"))
    root = tempfile.mkdtemp(prefix="crmframe-open-")
    pq.write_table(src.filter(pc.invert(src.column("IsClosed"))), os.path.join(root, "opportunities.parquet"))
    shutil.copy(os.path.join(data_root("odd"), "accounts.parquet"), root)
    out = M.opportunity_win_model(spark, root)
    rows = out.collect()
    assert rows and all(r.win_probability is None for r in rows)


def test_converted_leads_match_their_account(spark):
    root = data_root("sf0.01")
    got = {r.Id: (r.AccountId, r.evidence) for r in M.lead_account_matching(spark, root).collect()}
    _, conv = duckdb_rows(root, """
        WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) rn
                                  FROM leads) WHERE rn = 1 AND NOT IsDeleted),
             a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Id ORDER BY SystemModstamp DESC) rn
                                  FROM accounts) WHERE rn = 1 AND NOT IsDeleted)
        SELECT l.Id, a.Id FROM l JOIN a ON a.Id = l.ConvertedAccountId""")
    assert conv
    for lead, account in conv:
        assert got[lead][0] == account and "converted_account" in got[lead][1]


def test_win_model_ranks_held_out_deals(spark):
    root = data_root("sf0.1")
    deals = current_version(read_table(spark, root, "opportunities")).where("IsClosed AND NOT IsDeleted")
    held_out = F.pmod(F.xxhash64("Id"), F.lit(4)) == 0
    features = M.scored_deal_features(spark, root, deals)
    model = M.win_model(features.where(~held_out), numeric=M.NUMERIC + M.CONTACT)
    scored = model.transform(features.where(held_out).withColumn("label", F.col("IsWon").cast("double")))
    assert BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored) > 0.72


def test_only_contact_before_the_close_date_counts_and_once(spark):
    deals = spark.createDataFrame([("d", dt.date(2024, 5, 2)), ("none", dt.date(2024, 5, 2))], "Id string, CloseDate date")
    day = lambda d: dt.datetime(2024, 5, d, 12)
    # Made-up activities: one logged twice, one on the close date.
    rows = [(1, "d", "Meeting ", True, 5, day(1)), (2, "d", "Meeting ", True, 5, day(1)), (3, "d", "demo", None, 5, day(1)), (4, "d", "Email", True, None, day(2)), (5, None, "Email", True, None, day(1))]
    activities = spark.createDataFrame(rows, "activity_id long, OpportunityId string, Type string, IsInbound boolean, DurationMinutes int, ActivityDate timestamp")
    got = {r.Id: [round(math.expm1(r[c])) for c in M.CONTACT] for r in M.contact_features(deals, activities).collect()}
    assert got == {"d": [2, 1, 2], "none": [0, 0, 0]}


def test_form_entries_find_the_account_that_leads_were_converted_into(spark):
    root = data_root("sf0.1")
    leads = current_version(read_table(spark, root, "leads"), ["ConvertedAccountId"]).where("ConvertedAccountId IS NOT NULL")
    found = M.lead_account_matching(spark, root, conversions=False).join(leads, "Id")
    typed = found.where("array_contains(evidence, 'form_email_domain') OR array_contains(evidence, 'form_phone')")
    right, total = typed.agg(F.count_if(F.col("AccountId") == F.col("ConvertedAccountId")), F.count(F.lit(1))).first()
    assert total > 1000 and right / total > 0.85
