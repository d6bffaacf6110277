"""Streaming jobs: final results equal the batch statement, and restarts are safe."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from crmframe.streaming import keys as SK
from crmframe.streaming import opportunities as SO
from crmframe.streaming import pages as SP
from crmframe.streaming.common import run_available
from tests.compare import assert_same, data_root

CASES = {
    "stream_ingest_pages": (SP.stream_ingest_pages, SP.STREAMED_RECORDS_SQL),
    "stream_late_versions": (SP.stream_late_versions, SP.LATE_RECORDS_SQL),
    "stream_hourly_page_volume": (SP.stream_hourly_page_volume, SP.HOURLY_PAGES_SQL),
    "stream_upsert_opportunities": (SO.stream_upsert_opportunities, SO.CURRENT_DEALS_STATE_SQL),
    "stream_lookup_new_keys": (SK.stream_lookup_new_keys, SK.LISTED_LEAD_PAIRS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_final_result_matches_batch_sql(spark, name, scale):
    job, sql = CASES[name]
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)
    # Running again over the same input resumes from the saved progress and
    # must leave the same result.
    assert_same(job(spark, root), root, sql)


def _split_landing(src_root: str, table: str, parts: int, order: str) -> str:
    """Copy a table into ``parts`` files in order of ``order``, as if landed over time."""
    landing = tempfile.mkdtemp(prefix="crmframe-landing-")
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet")).sort_by(order)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    return landing


def test_a_table_of_part_files_streams_whole(spark):
    root = tempfile.mkdtemp(prefix="crmframe-folder-")
    deals = spark.read.parquet(os.path.join(data_root("odd"), "opportunities.parquet"))
    deals.repartition(3).write.parquet(os.path.join(root, "opportunities.parquet"))
    got = SO.stream_upsert_opportunities(spark, root)
    assert got.count() == deals.where("Id is not null").select("Id").distinct().count() > 0


def test_ingest_restart_neither_loses_nor_repeats(spark):
    import glob

    root = data_root("odd")
    parts = _split_landing(root, "record_pages", 4, "page_id")
    landing = tempfile.mkdtemp(prefix="crmframe-landing-")
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.streaming.common import table_stream
    files = sorted(glob.glob(os.path.join(parts, "*.parquet")))
    # The first run sees half of the landed files, one per micro-batch, then stops.
    for f in files[:2]:
        shutil.copy(f, landing)
    run_available(SP.start_page_ingest(table_stream(spark, landing, "record_pages", max_files_per_trigger=1), folder))
    SP.compact_ingested(spark, folder)
    # More files land; the restart over the same checkpoint takes only the new ones.
    for f in files[2:]:
        shutil.copy(f, landing)
    run_available(SP.start_page_ingest(table_stream(spark, landing, "record_pages"), folder))
    assert_same(SP.read_ingested(spark, folder), root, SP.STREAMED_RECORDS_SQL)
    from crmframe.plans.pages import QUARANTINED_PAGES_SQL
    assert_same(SP.read_quarantined(spark, folder), root, QUARANTINED_PAGES_SQL)
    shutil.rmtree(landing)
    shutil.rmtree(parts)


def test_upsert_in_several_batches_keeps_newest(spark):
    root = data_root("odd")
    landing = _split_landing(root, "opportunities", 5, "Id")
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.streaming.common import table_stream
    for _ in range(2):
        run_available(SO.start_upsert(table_stream(spark, landing, "opportunities", max_files_per_trigger=2), folder))
    got = SO.current_table(spark, folder).select(*SO.UPSERT_COLUMNS)
    assert_same(got, root, SO.CURRENT_DEALS_STATE_SQL)
    shutil.rmtree(landing)


def test_compacted_snapshot_plus_newer_batches_equals_full_history(spark):
    root = data_root("odd")
    landing = _split_landing(root, "opportunities", 6, "SystemModstamp")
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.streaming.common import table_stream
    stream = table_stream(spark, landing, "opportunities", max_files_per_trigger=1)
    run_available(SO.start_upsert(stream, folder))
    SO.compact(spark, folder)
    got = SO.current_table(spark, folder).select(*SO.UPSERT_COLUMNS)
    assert_same(got, root, SO.CURRENT_DEALS_STATE_SQL)
    shutil.rmtree(landing)


def test_compaction_keeps_later_batches(spark):
    root = data_root("odd")
    landing = _split_landing(root, "opportunities", 4, "Id")
    first = tempfile.mkdtemp(prefix="crmframe-landing-")
    import glob
    files = sorted(glob.glob(os.path.join(landing, "*.parquet")))
    for f in files[:2]:
        shutil.copy(f, first)
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.streaming.common import table_stream
    run_available(SO.start_upsert(table_stream(spark, first, "opportunities"), folder))
    SO.compact(spark, folder)
    for f in files[2:]:
        shutil.copy(f, first)
    run_available(SO.start_upsert(table_stream(spark, first, "opportunities"), folder))
    got = SO.current_table(spark, folder).select(*SO.UPSERT_COLUMNS)
    assert_same(got, root, SO.CURRENT_DEALS_STATE_SQL)
    shutil.rmtree(landing)


def test_late_versions_state_carries_across_batches(spark):
    root = data_root("odd")
    landing = _split_landing(root, "record_pages", 7, "page_id")
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.streaming.common import table_stream
    # Several micro-batches, then a restart over the same checkpoint.
    run_available(SP.start_late_versions(table_stream(spark, landing, "record_pages", max_files_per_trigger=2), folder))
    run_available(SP.start_late_versions(table_stream(spark, landing, "record_pages"), folder))
    assert_same(SP.read_late(spark, folder), root, SP.LATE_RECORDS_SQL)
    SP.compact_late_versions(spark, folder)
    assert_same(SP.read_late(spark, folder), root, SP.LATE_RECORDS_SQL)
    shutil.rmtree(landing)


def test_hourly_volume_moves_a_page_to_its_earliest_landing(spark):
    import datetime as dt
    import pyarrow as pa

    landing = tempfile.mkdtemp(prefix="crmframe-landing-")
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    # Made-up pages: q1 page 0 lands at 10:30, then again with an earlier fetch time.
    body = '{"totalSize": 2, "done": true, "records": [{"Id": "a"}, {"Id": "b"}]}'
    schema = pa.schema([("page_id", pa.int64()), ("query_locator", pa.string()), ("object_name", pa.string()),
                        ("api_version", pa.string()), ("page_no", pa.int32()),
                        ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()), ("body", pa.string())])

    def land(name, rows):
        cols = list(zip(*rows))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       os.path.join(landing, name))

    utc = dt.timezone.utc
    land("part-000.parquet", [(1, "q1", "Contact", "v59.0", 0, dt.datetime(2024, 1, 1, 10, 30, tzinfo=utc), 200, body),
                              (2, "q2", "Case", "v59.0", 0, dt.datetime(2024, 1, 1, 10, 45, tzinfo=utc), 503, None)])
    from crmframe.streaming.common import table_stream
    run_available(SP.start_page_volume(table_stream(spark, landing, "record_pages"), folder))
    land("part-001.parquet", [(3, "q1", "Contact", "v59.0", 0, dt.datetime(2024, 1, 1, 9, 50, tzinfo=utc), 200, body)])
    run_available(SP.start_page_volume(table_stream(spark, landing, "record_pages"), folder))
    from crmframe.operators.state import read_with_snapshot
    SP.compact_page_volume(spark, folder)
    got = [tuple(r) for r in SP.hourly_volume(read_with_snapshot(spark, folder, SP._PAGE_FACTS)).collect()]
    assert got == [("Contact", dt.datetime(2024, 1, 1, 9, 0), 1, 2)]
    shutil.rmtree(landing)


def test_key_lookup_emits_each_pair_once_across_batches_and_restarts(spark):
    root = data_root("odd")
    landing = _split_landing(root, "tracked_keys", 5, "entry_id")
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.sources.objects import read_table
    from crmframe.streaming.common import table_stream
    index = SK.lead_email_index(read_table(spark, root, "leads"))
    run_available(SK.start_key_lookup(table_stream(spark, landing, "tracked_keys", max_files_per_trigger=2),
                                      index, folder))
    run_available(SK.start_key_lookup(table_stream(spark, landing, "tracked_keys"), index, folder))
    pairs = spark.read.parquet(f"{folder}/pairs")
    assert pairs.count() == pairs.distinct().count()
    assert_same(pairs.select("list_name", "Id"), root, SK.LISTED_LEAD_PAIRS_SQL)
    shutil.rmtree(landing)


def test_a_key_listed_very_often_is_looked_up_once_per_list(spark, tmp_path):
    from crmframe.streaming.common import table_stream

    # Made-up entries and leads: one address stands 300 times on either of two lists, and 300 leads share it.
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "job")
    (spark.range(600).selectExpr("id AS entry_id", "concat('list', id % 2) AS list_name", "'Lead' AS target_object", "'Email' AS lookup_col",
                                 "'Info@shared.example' AS key_value", "timestamp '2024-01-01 00:00:00' AS added_at").write.parquet(landing))
    leads = spark.range(300).selectExpr("concat('lead', id) AS Id", "'info@shared.example' AS Email")
    query = SK.start_key_lookup(table_stream(spark, landing, "tracked_keys"), SK.lead_email_index(leads), folder)
    run_available(query)
    assert spark.read.parquet(f"{folder}/pairs").distinct().count() == 600
    repeats = [state.customMetrics["numDroppedDuplicateRows"] for step in query.recentProgress for state in step.stateOperators]
    assert repeats and sum(repeats) < 600


def test_upsert_ignores_older_versions_landing_later(spark):
    root = data_root("odd")
    src = pq.read_table(os.path.join(root, "opportunities.parquet"))
    landing = tempfile.mkdtemp(prefix="crmframe-landing-")
    # Newest versions land first; older versions of the same records land afterwards.
    ordered = src.sort_by([("SystemModstamp", "descending")])
    step = -(-ordered.num_rows // 4)
    for i in range(4):
        pq.write_table(ordered.slice(i * step, step), os.path.join(landing, f"part-{i:03d}.parquet"))
    folder = tempfile.mkdtemp(prefix="crmframe-stream-")
    from crmframe.streaming.common import table_stream
    run_available(SO.start_upsert(table_stream(spark, landing, "opportunities", max_files_per_trigger=1), folder))
    assert_same(SO.current_table(spark, folder).select(*SO.UPSERT_COLUMNS), root, SO.CURRENT_DEALS_STATE_SQL)
    shutil.rmtree(landing)
