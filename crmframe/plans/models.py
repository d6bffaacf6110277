"""Learning and matching jobs: deal win scoring and lead-to-account matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.text import email_key
from crmframe.operators.lookup import attach_columns
from crmframe.operators.matching import company_key, email_domain, match_by_evidence, web_domain
from crmframe.operators.versions import current_version
from crmframe.sources.objects import read_table

CATEGORICAL = ["LeadSource", "Type", "CurrencyIsoCode", "Industry"]
NUMERIC = ["log_amount", "has_amount", "n_competitors", "days_open"]
CONTACT = ["log_activities", "log_inbound", "log_meetings"]


def deal_features(opp: DataFrame, industry: Column | None = None) -> DataFrame:
    """Features known while a deal is open (stage and probability are left out,
    since closing sets them from the outcome). ``industry`` replaces the one
    copied into the deal, which may be out of date."""
    industry = F.col("Account.Industry") if industry is None else industry
    return opp.select(
        "Id", "AccountId", "StageName", "Amount", "IsClosed", "IsWon",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ["LeadSource", "Type", "CurrencyIsoCode"]],
        F.coalesce(industry, F.lit("(none)")).alias("Industry"),
        F.log1p(F.greatest(F.coalesce("Amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.col("Amount").isNotNull().cast("double").alias("has_amount"),
        F.coalesce(F.size(F.array_distinct("Competitors__c")), F.lit(0)).cast("double").alias("n_competitors"),
        F.greatest(F.datediff("CloseDate", F.to_date("CreatedDate")), F.lit(0)).cast("double").alias("days_open"),
    )


def contact_features(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """``deals`` with how often buyer and seller were in touch before the close date.

    Activities on the close date or later are left out, as they may follow
    from the outcome. An activity that was logged twice counts once.
    Activities are counted per deal and day before they meet the deals, so
    a deal with very many of them is a few rows.
    """
    once = activities.where("OpportunityId IS NOT NULL").select("OpportunityId", "Type", "IsInbound", "DurationMinutes", "ActivityDate").distinct()
    kind = F.lower(F.trim("Type"))
    daily = once.groupBy(F.col("OpportunityId").alias("_deal"), F.to_date("ActivityDate").alias("_day")).agg(
        F.count(F.lit(1)).alias("activities"), F.count_if("IsInbound").alias("inbound"), F.count_if(kind.isin("meeting", "demo")).alias("meetings"))
    closes = deals.select(F.col("Id").alias("_deal"), "CloseDate")
    before = (daily.join(closes, "_deal").where("_day < CloseDate").groupBy("_deal")
              .agg(*[F.log1p(F.sum(n)).alias(f"log_{n}") for n in ("activities", "inbound", "meetings")]))
    return deals.join(before, deals["Id"] == before["_deal"], "left").drop("_deal").na.fill(0.0, CONTACT)


def win_model(train: DataFrame, reg: float = 0.01, numeric: Sequence[str] = NUMERIC):
    """Fit a logistic model of ``IsWon`` on closed deals' features."""
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(numeric), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            standardization=True, maxIter=50)
    # The fit reads the training rows once per stage and per optimiser
    # iteration; keep the narrow feature rows while it runs.
    labelled = train.withColumn("label", F.col("IsWon").cast("double")).persist()
    try:
        return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(labelled)
    finally:
        labelled.unpersist()


def score(model, deals: DataFrame) -> DataFrame:
    """Chance to be won of each deal, from a fitted model."""
    scored = model.transform(deals)
    return scored.select("Id", "AccountId", "StageName", "Amount",
                         vector_to_array("probability")[1].alias("win_probability"))


def scored_deal_features(spark: SparkSession, root: str, deals: DataFrame) -> DataFrame:
    """All features of live current deals: their own, their account's industry and their activities."""
    accounts = current_version(read_table(spark, root, "accounts"), ["Industry"])
    known = attach_columns(deals, accounts, "AccountId", "Id", {"Industry": "_industry"})
    touched = contact_features(deals.select("Id", "CloseDate"), read_table(spark, root, "opportunity_activities")).drop("CloseDate")
    return deal_features(known, F.col("_industry")).join(touched, "Id")


def opportunity_win_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every open current deal by its chance to be won, learned from closed ones."""
    deals = current_version(read_table(spark, root, "opportunities")).where(~F.col("IsDeleted"))
    if deals.where("IsClosed").isEmpty():
        # Nothing to learn from: open deals are listed with an unknown chance.
        return deals.where("NOT IsClosed").select("Id", "AccountId", "StageName", "Amount", F.lit(None).cast("double").alias("win_probability"))
    live = scored_deal_features(spark, root, deals)
    return score(win_model(live.where("IsClosed"), numeric=NUMERIC + CONTACT), live.where("NOT IsClosed"))


def newest_form_entries(forms: DataFrame) -> DataFrame:
    """Per lead, the newest value that it typed into each field of a form."""
    fields = ["CompanyName", "WorkEmail", "Phone", "PostalCode"]
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("SubmittedDate", "submission_id")))
    return forms.groupBy("LeadId").agg(*[newest(c).alias(f"Form{c}") for c in fields])


def phone_key(phone: Column) -> Column:
    """The last nine digits of a phone number, however it is written; null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 9, F.right(digits, F.lit(9)))


def lead_account_matching(spark: SparkSession, root: str, conversions: bool = True) -> DataFrame:
    """Each current lead's most likely existing account, with the evidence used.

    The account a lead was converted into settles it (unless ``conversions``
    is off, to measure the rest). Otherwise counts what the lead typed into
    web forms (a work e-mail at a domain known for the account, its phone
    number, its name, also together with its postal code), then the lead's
    own company name and e-mail domain. A name, domain or number that
    several accounts share counts for less. Leads without any evidence are
    not listed.
    """
    leads = current_version(read_table(spark, root, "leads"), ["Company", "Email", "ConvertedAccountId", "IsDeleted"]) \
        .where(~F.col("IsDeleted"))
    leads = attach_columns(leads, newest_form_entries(read_table(spark, root, "form_submissions")), "Id", "LeadId",
                           {c: c for c in ("FormCompanyName", "FormWorkEmail", "FormPhone", "FormPostalCode")})
    accounts = current_version(read_table(spark, root, "accounts"), ["Name", "Website", "Phone", "BillingAddress", "IsDeleted"]) \
        .where(~F.col("IsDeleted"))
    domains = read_table(spark, root, "account_domains").select(F.col("AccountId").alias("Id"), F.lower(F.trim("Domain")).alias("Domain")).distinct()
    accounts = accounts.join(domains, "Id", "left").withColumnRenamed("Name", "AccountName")  # a row for each domain
    domain = email_domain(email_key("Email"))
    name = company_key(F.col("AccountName"))
    evidence = [
        ("form_email_domain", email_domain(email_key("FormWorkEmail")), F.col("Domain"), 3.0),
        ("form_phone", phone_key(F.col("FormPhone")), phone_key(F.col("Phone")), 3.0),
        ("form_company_name", company_key(F.col("FormCompanyName")), name, 2.0),
        ("form_postal_code", F.col("FormPostalCode"), F.col("BillingAddress.postalCode"), 0.0),
        ("company_name", company_key(F.col("Company")), name, 2.0),
        ("email_domain", domain, web_domain(F.col("Website")), 1.0),
        ("domain_name", F.substring_index(domain, ".", 1), name, 1.5),
    ]
    if conversions:
        evidence.insert(0, ("converted_account", F.col("ConvertedAccountId"), F.col("Id"), 100.0))
    together = [("form_company_name", "form_postal_code"), ("form_company_name", "form_email_domain"), ("form_email_domain", "form_postal_code"),
                ("company_name", "email_domain"), ("company_name", "domain_name")]
    best = match_by_evidence(leads, "Id", accounts, "Id", evidence, probe_cols=["Company", "Email"], cand_cols=["AccountName"], together=together)
    return best.select("Id", "Company", "Email", F.col("match_id").alias("AccountId"), "AccountName", "score",
                       "evidence")
