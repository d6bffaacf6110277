"""Typed tables from landed records, and teams in a reporting line."""

import datetime as dt
import json

from crmframe.operators.hierarchy import with_ancestors
from crmframe.plans import hierarchy
from crmframe.plans.typed import catalog_typed_tables, write_typed_tables
from crmframe.sources.pages import good_records
from tests.compare import assert_same, data_root
from tests.test_history import BASE, PAGE


def test_values_that_do_not_fit_are_set_aside(spark, tmp_path):
    # Made-up records with right and wrong values for each declared type.
    records = [{"Id": "1", "flag": True, "day": "2024-03-05", "at": "2024-03-05T10:22:31.000+0200", "sum": 5, "free": {"x": [1, 2]}, "attributes": {"a": 1}},
               {"Id": "2", "flag": "true", "day": "2024-02-31", "at": "2024-03-05", "sum": "5", "free": {"x": 7}},
               {"Id": "3", "flag": None, "day": 20240305, "at": "2024-13-05T10:22:31.000+0000", "sum": 1.5, "free": None},
               {"Id": "4", "Free": "other case", "sum": 10**12}]
    body = json.dumps({"records": records})
    rows = [(1, "q", "Thing", "v", 0, BASE, 200, body), (2, "q", "Thing", "v", 0, BASE, 200, body), (3, "q", "Thing", "v", 1, BASE, 500, body)]
    catalog = [("f1", ("Thing",), "flag", "Date", 1), ("f2", ("Thing",), "flag", "Checkbox", 2), ("f3", ("Thing",), "day", "Date", 3), ("f4", ("Thing",), "at", "Date/Time", 4),
               ("f5", ("Thing",), "sum", "Currency(16, 2)", 5), ("f6", ("Other",), "free", "Number", 6)]
    fields = spark.createDataFrame(catalog, "Id string, EntityDefinition struct<QualifiedApiName: string>, QualifiedApiName string, DataType string, ordinal int")
    out = str(tmp_path / "typed")
    got = {r.field: (r.column_type, r.written, r.rejected) for r in write_typed_tables(good_records(spark.createDataFrame(rows, PAGE)), fields, out).collect()}
    assert got == {"Id": ("string", 4, 0), "flag": ("boolean", 1, 1), "day": ("date", 1, 2), "at": ("timestamp", 1, 2), "sum": ("double", 3, 1),
                   "free.x": ("string", 2, 0), "Free": ("string", 1, 0)}
    table = spark.read.parquet(f"{out}/tables/Thing")
    first = table.where("Id = '1'").first()
    assert (first.flag, first.day, first["sum"], first["free.x"]) == (True, dt.date(2024, 3, 5), 5.0, "[1,2]")
    assert first["at"].astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 5, 8, 22, 31, tzinfo=dt.timezone.utc)
    aside = {tuple(r) for r in spark.read.parquet(f"{out}/misfits").collect()}
    assert aside == {("Thing", "2", "flag", "true"), ("Thing", "2", "day", "2024-02-31"), ("Thing", "3", "day", "20240305"), ("Thing", "2", "at", "2024-03-05"),
                     ("Thing", "3", "at", "2024-13-05T10:22:31.000+0000"), ("Thing", "2", "sum", "5")}


def test_typed_tables_of_the_sample_and_of_no_pages(spark, tmp_path):
    rows = catalog_typed_tables(spark, data_root("sf0.001")).collect()
    assert {r.object_name for r in rows} == {"Contact", "Case"} and {r.column_type for r in rows} >= {"string", "boolean", "timestamp"}
    none = spark.createDataFrame([], PAGE)
    catalog = spark.createDataFrame([], "Id string, EntityDefinition struct<QualifiedApiName: string>, QualifiedApiName string, DataType string, ordinal int")
    assert write_typed_tables(good_records(none), catalog, str(tmp_path / "none")).collect() == []


def test_team_forecast_matches_its_sql(spark):
    for scale in ("sf0.01", "odd"):
        assert_same(hierarchy.forecast_by_manager(spark, data_root(scale)), data_root(scale), hierarchy.TEAM_FORECAST_SQL)


def test_ancestors_on_chains_and_cycles(spark):
    links = [(k, k - 1 if k else None) for k in range(40)] + [(100, 101), (101, 102), (102, 100), (103, 100), (104, 999)]
    expected = set()
    up = dict(links)
    for node in up:
        at, seen = node, set()
        while at in up and at not in seen:
            seen.add(at)
            at = up[at]
        expected |= {(node, a) for a in seen}
    got = [tuple(r) for r in with_ancestors(spark.createDataFrame(links, "id long, parent long")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
