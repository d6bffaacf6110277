"""The slice for a test system holds what it must and nothing else."""

import pytest

from crmframe.plans import subset
from crmframe.session import job_folder
from crmframe.sources.objects import read_table, table_path
from tests.compare import data_root


def walk(records, wanted):
    """The same slice by a plain walk over all references."""
    by_id = {}
    for r in records:
        by_id.setdefault(r.Id, []).append(r)
    taken = {("accounts", r.Id): "listed" for r in records if r.object_name == "accounts" and r.Id in wanted}
    listed = {i for _, i in taken}
    for r in records:
        if listed & set(r.accounts):
            taken.setdefault((r.object_name, r.Id), "related")
    open_ = [r for r in records if (r.object_name, r.Id) in taken]
    while open_:
        for name in open_.pop().names:
            for r in by_id.get(name, []):
                if (r.object_name, r.Id) not in taken:
                    taken[r.object_name, r.Id] = "referenced"
                    open_.append(r)
    return taken


def test_slice_equals_a_walk_over_references(spark):
    # Made-up records: a cycle of parents, a dangling owner, a lead of two accounts.
    rows = [("accounts", "a1", [], ["a2", "u1"]), ("accounts", "a2", [], ["a3"]), ("accounts", "a3", [], ["a2", "gone"]), ("accounts", "a4", [], ["u2"]),
            ("leads", "l1", ["a1", "a4"], ["a1", "a4", "u1"]), ("leads", "l2", ["a2"], ["a2"]), ("users", "u1", [], ["u3"]), ("users", "u2", [], []), ("users", "u3", [], ["u1"]),
            ("Case", "l1", [], []), ("users", "a1", [], [])]
    records = spark.createDataFrame(rows, "object_name string, Id string, accounts array<string>, names array<string>")
    for wanted in (["a1", "l1", "none", "a1"], ["a4"], []):
        found = subset.slice_of_accounts(records, spark.createDataFrame([(w,) for w in wanted], "Id string")).collect()
        assert len(found) == len({tuple(r)[:2] for r in found})
        assert {(r.object_name, r.Id): r.reason for r in found} == walk(records.collect(), set(wanted))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_written_slice_has_no_dangling_references(spark, scale):
    root = data_root(scale)
    taken = {(r.object_name, r.Id): r.reason for r in subset.sandbox_subset(spark, root).collect()}
    assert {"listed", "related", "referenced"} <= set(taken.values())
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(job_folder(spark, "sandbox_subset", table_path(root, "accounts")))
    runs = fs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(fs)
    out = sorted(str(r.getPath()) for r in runs)[-1]
    for name in {n for n, _ in taken}:
        assert {r.Id for r in spark.read.parquet(f"{out}/{name}").select("Id").collect()} == {i for n, i in taken if n == name}
    users = {r.Id for r in read_table(spark, root, "crm_users").collect()}
    owners = {r.OwnerId for r in spark.read.parquet(f"{out}/accounts").select("OwnerId").collect()}
    assert owners & users <= {i for n, i in taken if n == "crm_users"}
