"""Record histories, states at a time, numbered pages, similar names and bursts of contact."""

import datetime as dt
import json
import random
import time

import pytest

from crmframe.operators.asof import as_of
from crmframe.operators.paging import numbered_pages, read_page, write_pages
from crmframe.operators.similarity import similar_texts
from crmframe.plans import extraction, history, reports
from crmframe.sources.objects import read_table
from crmframe.streaming import activities
from crmframe.streaming.common import run_available, table_stream
from tests.compare import assert_same, data_root

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PAGE = "page_id long, query_locator string, object_name string, api_version string, page_no int, fetched_at timestamp, http_status int, body string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(history.stage_at_activity, history.STATE_AT_ACTIVITY_SQL), (extraction.paged_extract, extraction.DEAL_PAGES_SQL),
                                     (activities.stream_activity_sessions, activities.ACTIVITY_BURSTS_SQL)])
def test_jobs_match_their_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), data_root(scale), sql)


def leaves(record, prefix=""):
    """Dotted leaf paths of a record; a null parent stays one path."""
    for key, value in record.items():
        if key == "attributes" or not prefix and key in ("LastModifiedDate", "SystemModstamp"):
            continue
        if isinstance(value, dict):
            yield from leaves(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def plain_changes(pages):
    """Walk over every record's versions, field by field."""
    versions = {}
    for page in pages:
        try:
            body = json.loads(page["body"] or "")
        except ValueError:
            continue
        if page["http_status"] != 200 or not isinstance(body, dict) or not isinstance(body.get("records"), list):
            continue
        for k, rec in enumerate(body["records"]):
            if rec.get("Id") and rec.get("SystemModstamp"):
                stamp = dt.datetime.fromisoformat(rec["SystemModstamp"])
                own = versions.setdefault((page["object_name"], rec["Id"]), {})
                own[stamp] = max(own.get(stamp, ((),)), ((page["fetched_at"], page["page_id"], k), rec), key=lambda x: x[0])
    fields = {f for own in versions.values() for _, rec in own.values() for f, v in leaves(rec)}
    out = set()
    for (obj, rid), own in versions.items():
        last = {}
        for stamp, (_, rec) in sorted(own.items(), key=lambda x: x[0]):
            said = dict(leaves(rec))
            said.update({f: None for parent, v in list(said.items()) if v is None for f in fields if f.startswith(parent + ".")})
            for field, value in said.items():
                text = value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"))
                if field in last and last[field] != text:
                    out.add((obj, rid, field, stamp.replace(tzinfo=None), last[field], text))
                last[field] = text
    return out


def found_changes(df):
    return {(r.object_name, r.Id, r.field, r.changed_at.astimezone(dt.timezone.utc).replace(tzinfo=None), r.old_value, r.new_value) for r in df.collect()}


def test_field_changes_equal_a_walk_over_all_versions(spark):
    root = data_root("sf0.01")
    pages = [r.asDict() for r in read_table(spark, root, "record_pages").collect()]
    assert found_changes(history.field_change_history(spark, root)) == plain_changes(pages)


def test_missing_keys_say_nothing_and_null_parents_make_nulls(spark, tmp_path):
    # Made-up versions of one record; keys come and go, and parents turn null.
    records = [{"a": 1, "P": {"x": "1", "Q": {"y": True}}}, {"P": {"x": "1"}}, {"a": 2, "P": None}, {"a": None}, {"a": 2, "P": {"x": "2", "Q": {"y": False}, "attributes": {"t": 1}}},
               {"a": [1, {"b": 2}], "A": "new case", "P": {"Q": None}}, {"a": [1, {"b": 2}], "d.e": "dot", "A": "x"}, {"d.e": "dots"}]
    rows = []
    for k, record in enumerate(records):
        stamp = (BASE + dt.timedelta(hours=k)).strftime("%Y-%m-%dT%H:%M:%S.000+0000")
        body = json.dumps({"records": [{"Id": "1", "SystemModstamp": stamp, "attributes": {"n": k}, **record}, {"Id": None, "SystemModstamp": stamp, "a": k}]})
        rows.append((k, f"q{k}", "Thing", "v1", 0, BASE, 200, body))
        rows.append((100 + k, f"q{k}", "Thing", "v1", 0, BASE, 200, body))  # landed twice
    rows += [(200, "bad", "Thing", "v1", 0, BASE, 500, rows[0][-1]), (201, "bad", "Thing", "v1", 1, BASE, 200, rows[0][-1] + "x"), (202, "none", "Thing", "v1", 0, BASE, 200, None)]
    random.Random(1).shuffle(rows)
    spark.createDataFrame(rows, PAGE).write.parquet(str(tmp_path / "record_pages.parquet"))
    got = found_changes(history.field_change_history(spark, str(tmp_path)))
    names = [x.name for x in spark.createDataFrame([], PAGE).schema]
    assert got == plain_changes([dict(zip(names, r)) for r in rows]) and len(got) > 10
    spark.createDataFrame([], PAGE).write.parquet(str(tmp_path / "empty" / "record_pages.parquet"))
    assert history.field_change_history(spark, str(tmp_path / "empty")).collect() == []


def test_a_busy_key_is_cut_into_blocks_and_keeps_its_state(spark):
    rng = random.Random(2)
    at = lambda hours: BASE + dt.timedelta(hours=hours)
    versions = [("hot", at(h), h) for h in rng.sample(range(5000), 40)] + [("quiet", at(10), 7), ("quiet", at(10), 7), (None, at(1), 0), ("hot", None, 1)]
    events = [(k, "hot", at(rng.randrange(-100, 9000))) for k in range(2000)] + [(2001, "quiet", at(10)), (2002, "quiet", at(9)), (2003, None, at(3)), (2004, "hot", None), (2005, "unknown", at(1))]
    got = as_of(spark.createDataFrame(events, "n long, k string, t timestamp"), spark.createDataFrame(versions, "id string, since timestamp, state long"),
                "k", "t", "id", "since", ["state"], block_days=7)
    newest = lambda key, t: max(((s, v) for i, s, v in versions if key and t and i == key and s and s <= t), default=(None, None))[1]
    assert {(r.n, r.state) for r in got.collect()} == {(n, newest(k, t)) for n, k, t in events}
    assert got.count() == len(events)


def test_pages_are_read_one_by_one_and_copies_take_places(spark, tmp_path):
    names = [None, "B", "a", "É", "a"] * 30 + ["same"] * 200
    df = spark.createDataFrame([(n, k % 3) for k, n in enumerate(names)], "name string, n int").repartition(7)
    pages = numbered_pages(df, ["name", "n"], 20)
    rows = sorted((r.page_no, r.row_no, (r.name is not None, (r.name or "").encode(), r.n)) for r in pages.collect())
    assert [r[:2] for r in rows] == [(k // 20, k % 20) for k in range(len(names))]
    assert [r[2] for r in rows] == sorted(r[2] for r in rows)
    write_pages(pages, str(tmp_path / "t"))
    assert [(r.page_no, r.row_no) for r in read_page(spark, str(tmp_path / "t"), 3).collect()] == [(3, k) for k in range(20)]
    assert numbered_pages(df.where("false"), ["name", "n"], 20).collect() == []


def plain_similarity(a, b):
    parts = []
    for text in (a, b):
        text = " ".join((text or "").lower().split())
        parts.append({text[k:k + 3] for k in range(max(1, len(text) - 2))} if text else set())
    return len(parts[0] & parts[1]) / len(parts[0] | parts[1]) if all(parts) else 0


def test_similar_texts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["Apex", "Granite", "Orbiteq", "Holdings", "Group", "Inc.", "日本", "Übersee", "ab", "x", "Holding"]
    names = {" ".join(rng.choices(words, k=rng.randrange(1, 4))) for _ in range(150)} | {"", " ", None, "a", "A", "ab", "AB ", "Apex\t Granite"}
    typed = {n and "".join(c for c in n if rng.random() > 0.06).upper() for n in names} | names
    left, right = (spark.createDataFrame([(n,) for n in x for _ in range(2)], f"{c} string") for x, c in ((typed, "l"), (names, "r")))
    got = {(r.l, r.r): r.similarity for r in similar_texts(left, right, "l", "r").collect()}
    assert got == {(a, b): s for a in typed for b in names if (s := plain_similarity(a, b)) >= 0.6}


def test_company_names_equal_a_comparison_of_all_pairs(spark):
    root = data_root("sf0.001")
    typed = {r[0] for r in read_table(spark, root, "form_submissions").select("CompanyName").collect()}
    current = {}
    for r in read_table(spark, root, "accounts").select("Id", "SystemModstamp", "Name", "IsDeleted").collect():
        current[r.Id] = max(current.get(r.Id, r), r, key=lambda x: x.SystemModstamp)
    names = {r.Name for r in current.values() if not r.IsDeleted}
    got = [tuple(r) for r in reports.similar_company_names(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b, s) for a in typed for b in names if (s := plain_similarity(a, b)) >= 0.6}


def test_late_activities_join_bursts_across_restarts(spark, tmp_path):
    day = lambda d: BASE + dt.timedelta(days=d)
    # Made-up activities: the third file holds a late one that joins two bursts, and a repeat.
    files = [[(1, "d", "Call", True, 5, day(0)), (2, "d", "Call", None, 5, day(20)), (3, None, "Call", True, 5, day(1))],
             [(4, "d", "Email", False, None, day(60)), (5, "e", "Call", True, 1, day(3))],
             [(6, "d", "Call", True, 5, day(10)), (7, "d", "Call", True, 5, day(0)), (8, "d", "Email", True, None, day(74) + dt.timedelta(microseconds=1))]]
    landed, folder = str(tmp_path / "landed"), str(tmp_path / "job")
    for rows in files:
        spark.createDataFrame(rows, "activity_id long, OpportunityId string, Type string, IsInbound boolean, DurationMinutes int, ActivityDate timestamp").coalesce(1).write.mode("append").parquet(landed)
        run_available(activities.start_bursts(table_stream(spark, landed, "opportunity_activities", max_files_per_trigger=1), folder))
        if len(rows) == 2:
            activities.compact_bursts(spark, folder)
    got = {(r.OpportunityId, (r.started_at.astimezone(dt.timezone.utc) - BASE).days, (r.ended_at.astimezone(dt.timezone.utc) - BASE).days, r.activities, r.inbound)
           for r in activities.current_bursts(spark, folder).collect()}
    assert got == {("d", 0, 20, 3, 2), ("d", 60, 60, 1, 0), ("d", 74, 74, 1, 1), ("e", 3, 3, 1, 1)}


def test_bursts_of_very_many_deals_take_seconds(spark, tmp_path):
    # Made-up activities: 400,000 deals with two calls each, a day apart.
    landed, folder = str(tmp_path / "landed"), str(tmp_path / "job")
    (spark.range(800_000).selectExpr("id AS activity_id", "concat('d', id DIV 2) AS OpportunityId", "'Call' AS Type", "true AS IsInbound", "5 AS DurationMinutes",
                                     "timestamp '2024-01-01 00:00:00' + make_dt_interval(int(id % 2)) AS ActivityDate").write.parquet(landed))
    began = time.monotonic()
    run_available(activities.start_bursts(table_stream(spark, landed, "opportunity_activities"), folder))
    assert activities.current_bursts(spark, folder).where("activities = 2 AND inbound = 2").count() == 400_000
    assert time.monotonic() - began < 60
