"""Landed-page jobs against reference SQL on the sample tables."""

import datetime as dt
import re
import tempfile

import pytest

from crmframe.operators.nested import flatten_json, json_columns

from crmframe.plans import pages as PG
from crmframe.sources.objects import read_table
from tests.compare import assert_same, data_root
from tests.test_plans import plan

CASES = {
    "scan_record_pages": (PG.scan_record_pages, PG.ALL_LANDED_RECORDS_SQL),
    "ingest_record_pages": (PG.ingest_record_pages, PG.INGESTED_RECORDS_SQL),
    "quarantine_report": (PG.quarantine_report, PG.QUARANTINED_PAGES_SQL),
    "discover_fields": (PG.discover_fields, PG.FIELDS_CARRIED_SQL),
    "fields_by_api_version": (PG.fields_by_api_version, PG.FIELDS_BY_VERSION_SQL),
    "flatten_json": (PG.flatten_json, PG.PAGE_ENVELOPES_SQL),
    "upsert_from_pages": (PG.upsert_from_pages, PG.NEWEST_PAGE_RECORDS_SQL),
    "page_completeness": (PG.page_completeness, PG.QUERY_COMPLETENESS_SQL),
    "catalog_drift": (PG.catalog_drift, PG.FIELD_DRIFT_SQL),
    "record_counts_by_object": (PG.record_counts_by_object, PG.OBJECT_RECORD_COUNTS_SQL),
    "contacts_by_tracked_email": (PG.contacts_by_tracked_email, PG.TRACKED_EMAIL_CONTACTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


def test_page_bodies_are_parsed_once_and_never_shuffled(spark):
    root = data_root("sf0.01")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (lambda s, r: PG.ingested_records(read_table(s, r, "record_pages")), PG.discover_fields, PG.fields_by_api_version,
                    PG.landed_contacts):
            text = plan(job(spark, root))
            steps = [step.strip() for step in text.split("\n\n")]
            scans = [step for step in steps if re.match(r"\(\d+\) Scan parquet", step) and "body" in step]
            moved = [step for step in steps if re.match(r"\(\d+\) Exchange", step) and re.search(r"\b(body|rec|_recs)#", step)]
            assert len(scans) == 1 and not moved
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_an_object_with_only_empty_pages_is_listed(spark):
    root = tempfile.mkdtemp(prefix="crmframe-pages-")
    for name in ("accounts", "opportunities", "leads", "field_definitions"):
        read_table(spark, data_root("odd"), name).write.parquet(f"{root}/{name}.parquet")
    landed = read_table(spark, data_root("odd"), "record_pages").limit(0)
    when = dt.datetime(2024, 1, 1)
    built = [(1, "q", "Contact", "v59.0", 0, when, 200, '{"records": []}'), (2, "r", "Case", "v59.0", 0, when, 200, None),
             (3, "s", "Task", "v59.0", 0, when, 200, '{"records": [{"Attributes": 1, "attributes": {}}]}')]
    spark.createDataFrame(built, landed.schema).write.parquet(f"{root}/record_pages.parquet")
    counts = {r.object_name: (r.stored_rows, r.distinct_ids) for r in PG.record_counts_by_object(spark, root).collect()}
    assert counts["Contact"] == (0, 0) and counts["Task"] == (1, 0) and "Case" not in counts
    drift = {(r.object_name, r.side) for r in PG.catalog_drift(spark, root).collect()}
    assert ("Contact", "catalog_only") in drift and "Case" not in {name for name, _ in drift}
    assert [(r.object_name, r.field, r.n_records) for r in PG.discover_fields(spark, root).collect()] == [("Task", "Attributes", 1)]


def test_flattened_bodies_are_whole_documents_parsed_once(spark):
    df = spark.createDataFrame([(1, '{"a": 1} garbage'), (2, '{"a": 1}{"a": 2}'), (3, ' {"b": "x"}\n'), (4, "[1]"), (5, None), (6, '{"a":')], "n int, body string")
    flat = flatten_json(df, "body", keep=["n"])
    assert [r.asDict() for r in flat.collect()] == [{"n": 3, "body.b": "x"}]
    wide = flatten_json(df, "body", keep=["n"], columns=[("a", "int"), ("b", "string"), ("c", "string")])
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_keys_that_are_data_are_an_error(spark):
    df = spark.range(50).selectExpr("concat('{\"k', id, '\": 1}') AS body")
    with pytest.raises(ValueError, match="map"):
        json_columns(df, "body", max_columns=20)
    assert len(json_columns(df, "body", max_columns=50)) == 50
