"""Write-side guarantees: page verdicts, watermarks, idempotent merges, committed versions only."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from crmframe.functions.timefmt import iso_instant
from crmframe.operators.state import read_current, write_version
from crmframe.plans import current as CU
from crmframe.plans import pages as PG
from crmframe.sources import pages as P
from crmframe.sources.objects import read_table
from tests.compare import canonical, data_root

PAGES = "page_id bigint, query_locator string, object_name string, api_version string, page_no int, " \
        "fetched_at timestamp, http_status int, body string"


def _pages(spark):
    # Made-up landed pages covering each way a landing can be bad.
    t = dt.datetime(2024, 1, 1)
    rec = '{"attributes": {"type": "Contact"}, "Id": "003A", "SystemModstamp": "2024-01-01T00:00:00.000+0000"}'
    rows = [
        (1, "q1", "Contact", "v59.0", 0, t, 200, '{"totalSize": 1, "done": true, "records": [' + rec + ']}'),
        (2, "q1", "Contact", "v59.0", 0, t, 200, '{"totalSize": 1, "done": true, "records": [' + rec + ']}'),
        (3, "q2", "Contact", "v59.0", 0, t, 200, '{"totalSize": 1, "done": true, "records": [{"Id":'),
        (4, "q2", "Contact", "v59.0", 1, t, 503, '{"totalSize": 1, "done": true, "records": []}'),
        (5, "q3", "Case", "v59.0", 0, t, 200, '[{"errorCode": "INVALID_SESSION_ID"}]'),
        (6, "q3", "Case", "v59.0", 1, t, 200, None),
        (7, "q4", "Case", "v59.0", 0, t, 200, '{"totalSize": 0, "done": true, "records": []}'),
        (8, "q5", "Case", "v59.0", 0, t, 200, '{"totalSize": 3}'),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_page_verdicts(spark):
    got = {r.page_id: (r.good, r.reason, r.n_records) for r in P.classify_pages(_pages(spark)).collect()}
    assert got == {1: (True, None, 1), 2: (True, None, 1), 3: (False, "bad_body", None),
                   4: (False, "http_status", 0), 5: (False, "bad_body", None), 6: (False, "bad_body", None),
                   7: (True, None, 0), 8: (False, "bad_body", None)}


def test_a_body_with_text_after_its_document_is_bad(spark):
    t = dt.datetime(2024, 1, 1)
    good = '{"records": []}'
    # Made-up bodies: the first is whole, the others go on after the document.
    bodies = [good, good + " garbage", good + '{"x"', good + ',"end of page"', good + "]", good + "  "]
    pages = spark.createDataFrame([(i, "q", "Case", "v59.0", i, t, 200, b) for i, b in enumerate(bodies)], PAGES)
    got = {r.page_id: r.good for r in P.classify_pages(pages).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False, 5: True}


def test_iso_instants_in_every_usual_form(spark):
    texts = ["2024-03-05T10:22:31.000+0000", "2024-03-05T10:22:31Z", "2024-03-05T12:22:31+02:00",
             "2024-03-05T10:22:31.000000+00:00", "no time", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_instant("t").alias("t")).collect()
    assert [r.t for r in rows] == [dt.datetime(2024, 3, 5, 10, 22, 31)] * 4 + [None] * 2


def test_versions_written_in_one_second_read_newest_last(spark):
    table = tempfile.mkdtemp(prefix="crmframe-versions-")
    for n in range(4):
        write_version(spark.range(n, n + 1), table)
        assert [r.id for r in read_current(spark, table).collect()] == [n]


def test_stored_fields_nobody_declared_are_read(spark):
    root = tempfile.mkdtemp(prefix="crmframe-fields-")
    read_table(spark, data_root("odd"), "accounts").withColumn("Region__c", F.lit("north")).write.parquet(f"{root}/accounts.parquet")
    assert {r.Region__c for r in read_table(spark, root, "accounts").collect()} == {"north"}


def test_relanded_page_counts_once(spark):
    recs = P.once_per_page(P.good_records(_pages(spark))).collect()
    assert [(r.page_id, r.record_no) for r in recs] == [(1, 0)]
    assert len(P.good_records(_pages(spark)).collect()) == 2


def test_watermark_resumes_after_the_last_write(spark):
    root = data_root("odd")
    source = read_table(spark, root, "opportunities")
    state = tempfile.mkdtemp(prefix="crmframe-wm-")
    low = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    mid = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    high = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first, mark = CU.extract_changes(spark, source, state, mid, low=low)
    second, _ = CU.extract_changes(spark, source, state, high)
    assert first.agg(F.max("SystemModstamp")).collect()[0][0] == mark.replace(tzinfo=None) or first.count() == 0
    assert second.where(F.col("SystemModstamp") <= F.lit(mark)).count() == 0
    once, _ = CU.extract_changes(spark, source, tempfile.mkdtemp(prefix="crmframe-wm-"), high, low=mark)
    assert canonical(second.collect()) == canonical(once.collect())


def test_upsert_is_idempotent_and_order_free(spark):
    root = data_root("odd")
    pages = read_table(spark, root, "record_pages")
    early, late = pages.where("page_id % 2 = 0"), pages.where("page_id % 2 = 1")
    a = tempfile.mkdtemp(prefix="crmframe-up-") + "/t"
    b = tempfile.mkdtemp(prefix="crmframe-up-") + "/t"
    PG.merge_pages(spark, early, a)
    PG.merge_pages(spark, late, a)
    once = PG.merge_pages(spark, late, a)
    PG.merge_pages(spark, late, b)
    other = PG.merge_pages(spark, early, b)
    again = PG.merge_pages(spark, pages, b)
    cols = PG.UPSERT_COLUMNS
    assert canonical(once.select(*cols).collect()) == canonical(other.select(*cols).collect())
    assert canonical(again.select(*cols).collect()) == canonical(other.select(*cols).collect())


def test_readers_skip_versions_without_commit_marker(spark):
    table = tempfile.mkdtemp(prefix="crmframe-ver-") + "/t"
    write_version(spark.createDataFrame([(1,)], "x int"), table)
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(2,)], "x int").write.parquet(f"{table}/v=99999999T999999-unfinished")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [r.x for r in read_current(spark, table).collect()] == [1]


def test_completeness_of_built_queries(spark):
    got = {r.query_locator: (r.total_size, r.pages_landed, r.records_landed, r.complete)
           for r in PG.completeness(_pages(spark)).collect()}
    assert got == {"q1": (1, 1, 1, True), "q2": (None, 0, 0, False), "q3": (None, 0, 0, False),
                   "q4": (0, 1, 0, True), "q5": (None, 0, 0, False)}


def test_scheduled_extract_resumes_from_the_stored_watermark(spark):
    root = data_root("odd")
    first = CU.incremental_extract(spark, root)
    mark = first.agg(F.max("SystemModstamp")).collect()[0][0]
    later = CU.resume_incremental_extract(spark, root, high=dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))
    assert later.where(F.col("SystemModstamp") <= F.lit(mark)).count() == 0
    source = read_table(spark, root, "opportunities")
    expected = source.where((F.col("SystemModstamp") > F.lit(mark))
                            & (F.col("SystemModstamp") <= F.lit(dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc))))
    assert later.count() == expected.select("Id").distinct().count()
