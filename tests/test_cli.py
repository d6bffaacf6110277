"""The command-line runner finds jobs by module and function and writes their result."""

import os
import tempfile

import pytest

from crmframe.__main__ import find_job, main
from crmframe.plans.catalog import object_catalog
from tests.compare import canonical, data_root


def test_finds_jobs_in_both_packages():
    assert find_job("catalog.object_catalog") is object_catalog
    assert find_job("pages.stream_ingest_pages").__module__ == "crmframe.streaming.pages"
    with pytest.raises(SystemExit):
        find_job("catalog.no_such_job")


def test_writes_the_result(spark):
    root = data_root("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="crmframe-cli-"), "objects")
    assert main(["catalog.object_catalog", root, "--out", out]) == 0
    assert canonical(spark.read.parquet(out).collect()) == canonical(object_catalog(spark, root).collect())


def test_runs_a_streaming_job(spark):
    from crmframe.streaming.pages import STREAMED_RECORDS_SQL
    from tests.compare import assert_same
    root = data_root("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="crmframe-cli-"), "records")
    assert main(["pages.stream_ingest_pages", root, "--out", out]) == 0
    assert_same(spark.read.parquet(out), root, STREAMED_RECORDS_SQL)
