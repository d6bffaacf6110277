"""Physical plans: pushdown, pruning, no needless exchanges, no Python where it is not needed."""

import contextlib
import io

from crmframe.operators.nested import flatten
from crmframe.plans import extraction as E
from crmframe.plans import keys as K
from crmframe.plans import reports as R
from crmframe.sources.objects import read_table
from tests.compare import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_extraction_filters_and_columns_reach_the_scan(spark):
    text = plan(E.extract_object(spark, data_root("sf0.01")))
    assert "EqualTo(StageName,Closed Won)" in text
    assert "ReadSchema: struct<Id:string,Name:string,StageName:string,Amount:double,CloseDate:date>" in text


def test_parent_path_filter_is_pushed_and_nested_columns_pruned(spark):
    text = plan(E.filter_parent_path(spark, data_root("sf0.01")))
    assert "EqualTo(Account.Industry,Banking)" in text
    assert "Account:struct<Industry:string>" in text


def test_flattening_adds_no_exchange_and_reads_no_metadata(spark):
    acc = read_table(spark, data_root("sf0.01"), "accounts").select("Id", "Owner")
    text = plan(flatten(acc, sep="_"))
    assert "Exchange" not in text
    assert "attributes" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_current_version_limits_each_key_before_the_shuffle(spark):
    text = plan(R.account_opportunity_summary(spark, data_root("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lookup_only_moves_distinct_keys(spark):
    text = plan(K.lookup_keys(spark, data_root("sf0.01")))
    assert "LeftSemi" in text
    assert "HashAggregate" in text


def test_batch_jobs_run_no_python(spark):
    root = data_root("sf0.01")
    for job in (E.flatten_records, K.lookup_keys_normalized, R.owner_workload, K.tracked_account_opportunities):
        text = plan(job(spark, root))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text and "MapInPandas" not in text
