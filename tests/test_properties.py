"""Properties: results do not depend on key order, repeats, batch size or partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from crmframe.operators.lookup import batch_keys, lookup
from crmframe.operators.nested import flatten, leaf_paths
from crmframe.operators.versions import current_version
from crmframe.plans import keys as K
from tests.compare import canonical, data_root

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
keys_st = st.lists(st.sampled_from(["a", "b", "c", "A", "a ", None, "zz"]), max_size=12)


@SETTINGS
@given(keys=keys_st, parts=st.integers(1, 5))
def test_lookup_ignores_key_order_repeats_and_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(["a", "b", "A", "a ", None, "c", "a"])],
                               "Id string, k string").repartition(parts)
    expected = sorted(str(i) for i, v in enumerate(["a", "b", "A", "a ", None, "c", "a"]) if v is not None and v in keys)
    assert sorted(r.Id for r in lookup(df, keys, "k").collect()) == expected
    assert sorted(r.Id for r in lookup(df, list(reversed(keys)) * 2, "k").collect()) == expected


@SETTINGS
@given(n=st.integers(0, 700), step=st.integers(1, 400))
def test_no_batch_exceeds_step(spark, n, step):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(n)], "key string")
    out = batch_keys(keys, step=step, buckets=3)
    if n:
        assert max(r["count"] for r in out.groupBy("bucket", "batch").count().collect()) <= step
    assert out.count() == n


@SETTINGS
@given(parts=st.integers(1, 7))
def test_jobs_survive_repartitioning(spark, parts):
    root = data_root("odd")
    opp = spark.read.parquet(f"{root}/opportunities.parquet")
    base = canonical(current_version(opp, ["StageName"]).collect())
    assert canonical(current_version(opp.repartition(parts), ["StageName"]).collect()) == base


def test_flatten_keeps_row_count(spark):
    root = data_root("odd")
    for name in ["accounts", "opportunities"]:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        assert flatten(df).count() == df.count()


def test_lookup_job_is_independent_of_shuffle_partitions(spark):
    root = data_root("odd")
    before = canonical(K.lookup_keys(spark, root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert canonical(K.lookup_keys(spark, root).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


names_st = st.sampled_from(["Id", "Name", "attributes", "Attributes", "Custom_Attributes__c", "Owner", "x", "y"])


def _struct(depth):
    leaf = st.sampled_from([StringType(), IntegerType(), ArrayType(StringType())])
    child = leaf if depth == 0 else st.one_of(leaf, st.deferred(lambda: _struct(depth - 1)))
    return st.lists(st.tuples(names_st, child), min_size=1, max_size=4, unique_by=lambda t: t[0]).map(
        lambda fields: StructType([StructField(n, t) for n, t in fields]))


def _expected(schema, keep_metadata):
    top_scalars, nested = [], []

    def leaves(prefix, st_):
        out = []
        for f in st_.fields:
            if f.name.lower() == "attributes":
                continue
            if isinstance(f.dataType, StructType):
                out += leaves(prefix + (f.name,), f.dataType)
            else:
                out.append(prefix + (f.name,))
        return out

    for f in schema.fields:
        meta = f.name.lower() == "attributes"
        if meta and not keep_metadata:
            continue
        if isinstance(f.dataType, StructType):
            nested += [(f.name, c.name) for c in f.dataType.fields] if meta else leaves((f.name,), f.dataType)
        else:
            top_scalars.append((f.name,))
    return top_scalars + nested


@settings(max_examples=200, deadline=None)
@given(schema=_struct(3), keep=st.booleans())
def test_leaf_paths_follow_the_flattening_rule(schema, keep):
    paths = leaf_paths(schema, keep_metadata=keep)
    assert paths == _expected(schema, keep)
    assert all(p[0].lower() != "attributes" or keep for p in paths)
    assert all(seg.lower() != "attributes" for p in paths for seg in p[1:]) or keep


def _walk(parents):
    out = {}
    for start in parents:
        seen, node, depth = {start}, start, 0
        while True:
            p = parents[node]
            if p is None or p not in parents:
                out[start] = (node, depth)
                break
            if p in seen:
                out[start] = (None, None)
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(links=st.lists(st.one_of(st.none(), st.integers(0, 45)), min_size=1, max_size=40))
def test_roots_match_a_brute_force_walk(spark, links):
    from crmframe.operators.hierarchy import resolve_roots
    parents = {f"n{i}": (None if p is None else f"n{p}") for i, p in enumerate(links)}
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.node: (r.root, r.depth) for r in resolve_roots(df).collect()}
    assert got == _walk(parents)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), max_size=60), n=st.integers(1, 31))
def test_components_match_union_find(spark, edges, n):
    from crmframe.operators.components import connected_components
    nodes = [f"r{i:02d}" for i in range(n)]
    links = [(f"r{a:02d}", f"v{b}") for a, b in edges if a < n]
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for node, value in links:
        if value in first:
            a, b = find(first[value]), find(node)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[value] = node
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    out = connected_components(spark.createDataFrame([(x,) for x in nodes], "node string"),
                               spark.createDataFrame(links, "node string, value string"))
    assert {r.node: (r.component, r.size) for r in out.collect()} == expected


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5))),
                     min_size=1, max_size=40))
def test_latest_by_picks_the_greatest_order_nulls_lowest(spark, rows):
    from crmframe.operators.versions import latest_by
    # The value is a function of (key, order), so rows tied on both are identical.
    data = [(k, o, f"{k}-{o}") for k, o in rows]
    df = spark.createDataFrame(data, "k string, o int, v string").repartition(3)
    expected = {}
    for k, o, v in data:
        best = expected.get(k)
        if best is None or (o is not None and (best[0] is None or o > best[0])):
            expected[k] = (o, v)
    got = {r.k: (r.o, r.v) for r in latest_by(df, ["k"], ["o"]).collect()}
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(fields=st.lists(st.tuples(st.sampled_from(["E1", "E2"]), st.sampled_from(["Name", "name", "Phone", "Phone2", None]),
                                 st.integers(0, 9)), min_size=1, max_size=30))
def test_label_numbering_matches_a_direct_count(spark, fields):
    from crmframe.operators.catalog import number_labels
    rows = [(e, f"F{i:03d}", label, o) for i, (e, label, o) in enumerate(fields)]
    df = spark.createDataFrame(rows, "Entity string, Id string, Label string, ordinal int")
    expected = {}
    for e, label in {(r[0], r[2]) for r in rows}:
        group = sorted((r for r in rows if r[0] == e and r[2] == label), key=lambda r: (r[3], r[1]))
        for n, r in enumerate(group, start=1):
            expected[r[1]] = None if label is None else (label if n == 1 else f"{label}{n}")
    got = {r.Id: r.Label_index for r in number_labels(df).collect()}
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet=" \t  aBÉç@.", max_size=8)), max_size=20))
def test_email_key_trims_white_space_and_lower_cases(spark, values):
    from crmframe.functions.text import email_key
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, e string")
    got = {r.i: r.k for r in df.select("i", email_key("e").alias("k")).collect()}
    expected = {i: (None if v is None or not v.strip() else v.strip().lower()) for i, v in enumerate(values)}
    assert got == expected
