"""Operator edge cases on small rows built by each test."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crmframe.operators import catalog as cat
from crmframe.operators.components import connected_components
from crmframe.operators.extract import extract, select_fields
from crmframe.operators.hierarchy import resolve_roots
from crmframe.operators.lookup import batch_keys, batched_fetch, lookup
from crmframe.operators.nested import explode_aligned, flat_names, flatten, flatten_json, leaf_paths
from crmframe.operators.sketches import heavy_hitters, quantiles
from crmframe.operators.versions import current_version, dedupe_keep_last, first_non_null

META = "struct<type:string,url:string>"
NESTED = (f"attributes {META}, Id string, Amount double, "
          f"Account struct<attributes:{META},Name:string,Custom_Attributes__c:string,"
          f"Nation:struct<attributes:{META},Name:string>>, Tags array<string>, Empty string")


def _opps(spark):
    rows = [
        (("Opportunity", "/o/1"), "1", 10.0, None, ["x", "y"], None),
        (("Opportunity", "/o/2"), "2", 20.0, (("Account", "/a/1"), "Acme", "c1", None), None, None),
        (("Opportunity", "/o/3"), "3", None, (("Account", "/a/2"), "Bolt", None, (("Nation", "/n"), "FR")), [], None),
    ]
    return spark.createDataFrame(rows, NESTED)


def test_flatten_uses_schema_not_first_row(spark):
    out = flatten(_opps(spark))
    assert out.columns == ["Id", "Amount", "Tags", "Empty", "Account.Name", "Account.Custom_Attributes__c",
                           "Account.Nation.Name"]
    rows = {r["Id"]: r for r in out.collect()}
    assert rows["1"]["Account.Name"] is None and rows["1"]["Account.Nation.Name"] is None
    assert rows["2"]["Account.Nation.Name"] is None
    assert rows["3"]["Account.Nation.Name"] == "FR"
    assert rows["1"]["Tags"] == ["x", "y"]
    assert out.count() == 3


def test_metadata_pruned_by_segment_not_substring(spark):
    names = flat_names(_opps(spark).schema)
    assert not any("attributes" in n.split(".") for n in names)
    assert "Account.Custom_Attributes__c" in names


def test_top_level_metadata_kept_on_request(spark):
    names = flat_names(_opps(spark).schema, keep_metadata=True)
    assert names[:0] == [] and "attributes.type" in names and "attributes.url" in names
    assert "Account.attributes.type" not in names


def test_flatten_rejects_colliding_names(spark):
    df = spark.createDataFrame([(1, (2,))], "`a_b` int, a struct<b:int>")
    with pytest.raises(ValueError):
        flatten(df, sep="_")


def test_flatten_json_unions_keys(spark):
    df = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"b": {"c": 2}}'), (3, None), (4, '[1]'), (5, '{"a":')],
                               "id int, p string")
    out = flatten_json(df, "p", keep=["id"])
    assert out.columns == ["id", "p.a", "p.b.c"]
    got = {r["id"]: (r["p.a"], r["p.b.c"]) for r in out.collect()}
    assert got == {1: (1, None), 2: (None, 2)}


@pytest.mark.parametrize("select,expected", [
    (None, ["Id", "Name", "Phone"]), ("", ["Id", "Name", "Phone"]), ([], ["Id", "Name", "Phone"]),
    (("Id",), ["Id"]), ("Id, Name", ["Id", "Name"]), ({"Name", "Id"}, ["Id", "Name"]),
])
def test_select_forms(spark, select, expected):
    df = spark.createDataFrame([(("A", "/a"), "1", "n", "p")], f"attributes {META}, Id string, Name string, Phone string")
    assert select_fields(df, select).columns == expected


def test_filter_on_unselected_field_and_zero_limit(spark):
    df = spark.createDataFrame([("1", "a", 5), ("2", "b", 7)], "Id string, Name string, n int")
    assert [r.Id for r in extract(df, select="Id", where="n > 6").collect()] == ["2"]
    assert extract(df, limit=0).count() == 0


def test_placeholder_only_when_nothing_matches(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "b")], "Id string, Name string")
    assert extract(df, where="Id = 'z'").count() == 0
    assert [tuple(r) for r in extract(df, where="Id = 'z'", placeholder=True).collect()] == [(None, None)]
    assert [r.Id for r in extract(df, where="Id = '1'", placeholder=True).collect()] == ["1"]


def _catalog(spark, labels):
    rows = [(f"F{i}", None, (None, "Obj"), label, f"f_{i}", "string", i) for i, label in enumerate(labels)]
    schema = (f"Id string, attributes {META}, EntityDefinition struct<attributes:{META},QualifiedApiName:string>, "
              "Label string, QualifiedApiName string, DataType string, ordinal int")
    return spark.createDataFrame(rows + rows[:1], schema)


def test_numbered_labels(spark):
    out = cat.disambiguate_labels(_catalog(spark, ["Name", "Phone", "Name", "name", "Name", None]))
    got = {r.Id: r.Label_index for r in out.collect()}
    assert got == {"F0": "Name", "F1": "Phone", "F2": "Name2", "F3": "name", "F4": "Name3", "F5": None}


def test_numbered_labels_may_collide_and_renaming_refuses(spark):
    labelled = cat.number_labels(cat.catalog_rows(_catalog(spark, ["Phone", "Phone", "Phone2"])))
    assert sorted(r.Label_index for r in labelled.collect()) == ["Phone", "Phone2", "Phone2"]
    df = spark.createDataFrame([("1", "2", "3")], "f_0 string, f_1 string, f_2 string")
    with pytest.raises(ValueError):
        cat.apply_labels(df, cat.object_labels(labelled, "Obj"))
    collisions = cat.label_collisions(labelled).collect()
    assert [(r.label_key, r.n_fields, r.fields) for r in collisions] == [("phone2", 2, ["f_1", "f_2"])]


def test_lookup_keys_edge_cases(spark):
    # Made-up ids and an apostrophe key, to check quoting and nulls.
    df = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "O'Brien"), ("4", None), ("5", "b")],
                               "Id string, k string")
    assert sorted(r.Id for r in lookup(df, ["a", "a", None, "O'Brien"], "k").collect()) == ["1", "2", "3"]
    assert sorted(r.Id for r in lookup(df, ["b"], "k").collect()) == ["5"]
    empty = lookup(df, [], "k")
    assert empty.count() == 0 and empty.columns == ["Id", "k"]


def test_normalized_lookup_keeps_stored_case(spark):
    # Made-up address for the test.
    df = spark.createDataFrame([("1", "a@X.com")], "Id string, Email string")
    assert lookup(df, ["A@X.COM"], "Email").count() == 0
    assert [r.Email for r in lookup(df, ["A@X.COM"], "Email", normalize=True).collect()] == ["a@X.com"]
    assert lookup(df, [" a@x.com"], "Email", normalize=True).count() == 0


def test_keep_last_and_first_non_null(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("a", 2)], "k string, ordinal int")
    assert sorted(tuple(r) for r in dedupe_keep_last(df, ["k"], "ordinal").collect()) == [("a", 2), ("b", 1)]
    rows = spark.createDataFrame([(3, None, "z"), (1, None, None), (2, "y", "w")], "o int, a string, b string")
    assert tuple(first_non_null(rows, ["a", "b"], ["o"]).collect()[0]) == ("y", "w")


def test_current_version_ignores_landing_order(spark):
    import datetime as dt
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([("x", "new", t[2]), ("x", "old", t[0]), ("x", "new", t[2]), ("y", "only", t[1])],
                               "Id string, v string, SystemModstamp timestamp")
    got = {r.Id: r.v for r in current_version(df).collect()}
    assert got == {"x": "new", "y": "only"}


def test_batches_fill_to_step(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(301)] + [("k0000",), (None,)], "key string")
    out = batch_keys(keys, step=300, bucket=F.lit(0))
    sizes = sorted(r["count"] for r in out.groupBy("batch").count().collect())
    assert sizes == [1, 300] and out.count() == 301


def test_batch_laws_hold_for_hash_buckets(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(2000)], "key string")
    out = batch_keys(keys, step=37, buckets=5)
    assert out.select("key").distinct().count() == 2000
    per = out.groupBy("bucket", "batch").count().collect()
    by_bucket = {}
    for r in per:
        by_bucket.setdefault(r.bucket, []).append((r.batch, r["count"]))
    for batches in by_bucket.values():
        batches.sort()
        assert [b for b, _ in batches] == list(range(len(batches)))
        assert all(c == 37 for _, c in batches[:-1]) and batches[-1][1] <= 37


def test_batched_fetch_calls_within_step(spark):
    def source(keys):
        return pd.DataFrame({"Id": keys, "n": len(keys)})

    keys = spark.createDataFrame([(str(i),) for i in range(1000)] + [("1",), (None,)], "k string")
    out = batched_fetch(keys, source, "Id string, n int", step=64, partitions=3)
    assert out.count() == 1000
    assert out.agg(F.max("n")).collect()[0][0] <= 64


def test_union_by_name(spark):
    a = spark.createDataFrame([("1", "n")], "Id string, Name string")
    b = spark.createDataFrame([("p", "2")], "Phone string, Id string")
    out = a.unionByName(b, allowMissingColumns=True)
    assert out.columns == ["Id", "Name", "Phone"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "n", None), ("2", None, "p")]


def test_explode_aligned_pairs_by_position(spark):
    df = spark.createDataFrame([("E", [3, 1], ["c", "a"])], "g string, o array<int>, n array<string>")
    got = [tuple(r) for r in explode_aligned(df, ["g"], ["o", "n"]).collect()]
    assert got == [("E", 0, 3, "c"), ("E", 1, 1, "a")]


def test_roots_with_chain_missing_parent_and_cycle(spark):
    links = spark.createDataFrame(
        [("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", "zz"), ("f", "e"),
         ("x", "y"), ("y", "x"), ("z", "x"), ("s", "s")], "id string, parent string")
    got = {r.node: (r.root, r.depth) for r in resolve_roots(links).collect()}
    assert got == {"a": ("a", 0), "b": ("a", 1), "c": ("a", 2), "d": ("a", 3), "e": ("e", 0), "f": ("e", 1),
                   "x": (None, None), "y": (None, None), "z": (None, None), "s": (None, None)}


def test_components_match_union_find(spark):
    import random
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(300)]
    edges = [(n, f"v{rnd.randrange(120)}") for n in nodes for _ in range(rnd.randrange(3))]
    edges += [(n, "hot") for n in nodes[:100]]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in edges:
        by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    out = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "node string, value string"))
    assert {r.node: (r.component, r.size) for r in out.collect()} == expected


def test_heavy_hitters_exact_counts_on_skewed_values(spark):
    rows = [("big",)] * 3000 + [("mid",)] * 150 + [(f"u{i}",) for i in range(6850)] + [(None,)] * 50
    df = spark.createDataFrame(rows, "AccountId string")
    got = {r.AccountId: r.est_rows for r in heavy_hitters(df, "AccountId", 0.01).collect()}
    assert got == {"big": 3000.0, "mid": 150.0}


def test_quantiles_within_rank_error(spark):
    rows = [("g", float(i)) for i in range(1, 10001)]
    out = quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", [0.5, 0.9, 0.99],
                    ["p50", "p90", "p99"]).collect()[0]
    assert abs(out.p50 - 5000) <= 100 and abs(out.p90 - 9000) <= 100 and abs(out.p99 - 9900) <= 100


def test_leaf_paths_are_plan_time_only(spark):
    assert leaf_paths(_opps(spark).schema)[0] == ("Id",)


def test_flatten_json_keeps_keys_with_odd_characters(spark):
    # Made-up documents whose keys hold a dot, a quote and a space.
    df = spark.createDataFrame([(1, """{"a.b": 1, "c'd": "x", "e f": {"g": true}, "h'\\"i": 5}"""),
                                (2, '{"a.b": 2}')], "id int, p string")
    out = flatten_json(df, "p", sep="_", keep=["id"])
    assert out.columns == ["id", "p_a.b", "p_c'd", "p_e f_g", "p_h'\"i"]
    got = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert got == {1: (1, "x", True, 5), 2: (2, None, None, None)}


def test_roots_of_a_long_chain_with_a_tail_into_a_cycle(spark):
    chain = [(i, i - 1 if i > 0 else None) for i in range(1500)]
    loop = [(2000, 2001), (2001, 2002), (2002, 2000), (2003, 2002), (2004, 2003)]
    got = {r.node: (r.root, r.depth) for r in resolve_roots(spark.createDataFrame(chain + loop, "id long, parent long"))
           .collect()}
    assert all(got[i] == (0, i) for i in range(1500))
    assert all(got[i] == (None, None) for i in range(2000, 2005))


def test_components_of_a_long_chain(spark):
    n = 600
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    # Node i and node i+1 share value v{i}, so the chain is one component.
    edges = [(f"n{i:04d}", f"v{i}") for i in range(n - 1)] + [(f"n{i + 1:04d}", f"v{i}") for i in range(n - 1)]
    out = connected_components(nodes, spark.createDataFrame(edges, "node string, value string"), max_rounds=40)
    assert {(r.component, r.size) for r in out.collect()} == {("n0000", n)}


def test_operators_accept_empty_inputs(spark):
    from crmframe.plans import pages as PG
    from crmframe.sources.schemas import RECORD_PAGES
    empty_json = spark.createDataFrame([], "id int, p string")
    assert flatten_json(empty_json, "p", keep=["id"]).columns == ["id"]
    assert resolve_roots(spark.createDataFrame([], "id string, parent string")).count() == 0
    nodes = spark.createDataFrame([("a",)], "node string")
    got = connected_components(nodes, spark.createDataFrame([], "node string, value string")).collect()
    assert [tuple(r) for r in got] == [("a", "a", 1)]
    assert current_version(spark.createDataFrame([], "Id string, v string, SystemModstamp timestamp")).count() == 0
    pages = spark.createDataFrame([], RECORD_PAGES)
    assert PG.ingested_records(pages).count() == 0 and PG.completeness(pages).count() == 0


def test_prune_metadata_keeps_nesting(spark):
    from crmframe.operators.nested import prune_metadata
    out = prune_metadata(_opps(spark))
    assert out.columns == ["Id", "Amount", "Account", "Tags", "Empty"]
    account = out.schema["Account"].dataType
    assert account.fieldNames() == ["Name", "Custom_Attributes__c", "Nation"]
    assert account["Nation"].dataType.fieldNames() == ["Name"]
    rows = {r.Id: r.Account for r in out.collect()}
    assert rows["1"] is None and rows["3"]["Nation"]["Name"] == "FR"


def test_record_fields_casts_declared_fields(spark):
    from crmframe.sources.pages import record_fields
    # Made-up record: a declared field, an undeclared one and a missing one.
    df = spark.createDataFrame([('{"Id": "003A", "Extra": 1, "Account": {"Name": "n"}}',)], "j string")
    out = df.select(record_fields(F.try_parse_json("j")).alias("r")).select("r.Id", "r.Email", "r.Account.Name")
    assert tuple(out.collect()[0]) == ("003A", None, "n")


def test_parent_and_partner_joins_keep_unmatched_rows(spark):
    from crmframe.operators.lookup import attach_columns, with_parent
    child = spark.createDataFrame([("c1", "p1"), ("c2", None), ("c3", "gone")], "Id string, ParentId string")
    parent = spark.createDataFrame([("p1", "Acme", "Tech")], "Id string, Name string, Industry string")
    nested = with_parent(child, parent, "ParentId", "Id", "Parent", ["Name", "Industry"])
    got = {r.Id: r.Parent for r in nested.collect()}
    assert got["c1"]["Name"] == "Acme" and got["c2"] is None and got["c3"] is None
    assert flatten(nested, sep="_").columns == ["Id", "ParentId", "Parent_Name", "Parent_Industry"]
    flat = attach_columns(child, parent, "ParentId", "Id", {"Name": "ParentName"})
    assert sorted((r.Id, r.ParentName) for r in flat.collect()) == [("c1", "Acme"), ("c2", None), ("c3", None)]


def test_renaming_fails_on_missing_label(spark):
    df = spark.createDataFrame([("1", "2")], "Id string, Fax string")
    with pytest.raises(ValueError):
        cat.apply_labels(df, {"Id": "Record ID"})
    assert cat.apply_labels(df, {"Id": "Record ID", "Fax": "Fax Number"}).columns == ["Record_ID", "Fax_Number"]


def test_flatten_json_tells_keys_apart_by_case_and_keeps_type_words_in_names(spark):
    df = spark.createDataFrame([(1, '{"Id": 1, "o": {"VOID_REASON": "x"}}'), (2, '{"id": 2}')], "n int, p string")
    rows = flatten_json(df, "p", sep="_", keep=["n"]).orderBy("n")
    assert sorted(rows.columns) == ["n", "p_Id", "p_id", "p_o_VOID_REASON"]
    got = [dict(zip(rows.columns, r)) for r in rows.collect()]
    assert got == [{"n": 1, "p_Id": 1, "p_id": None, "p_o_VOID_REASON": "x"}, {"n": 2, "p_Id": None, "p_id": 2, "p_o_VOID_REASON": None}]
