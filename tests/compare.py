"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["accounts", "opportunities", "leads", "record_pages", "tracked_keys", "crm_users",
          "record_types", "entity_definitions", "field_definitions", "opportunity_activities", "form_submissions", "account_domains"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


# DuckDB column types and the Spark types that agree with them.
_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "BOOLEAN": "boolean",
    "TIMESTAMP WITH TIME ZONE": "timestamp", "DATE": "date", "INTEGER[]": "array<int>",
    "VARCHAR[]": "array<string>",
}


def duckdb_types(root: str, sql: str) -> list[str]:
    con = _connect(root)
    return [str(d[1]) for d in con.execute(sql).description]


def _connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, root: str, sql: str, ordered_columns: bool = True):
    names, expected = duckdb_rows(root, sql)
    got = df.collect()
    if ordered_columns:
        assert df.columns == names, f"columns {df.columns} != {names}"
    for field, dtype in zip(df.schema.fields, duckdb_types(root, sql)):
        want = _TYPES.get(dtype)
        if want is not None:
            assert field.dataType.simpleString() == want, f"{field.name}: {field.dataType.simpleString()} vs {dtype}"
        else:
            assert not dtype.startswith(("HUGEINT", "UBIGINT", "DECIMAL")), f"{field.name}: SQL gives {dtype}"
    a, b = canonical(got), canonical(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {list(sa - sb)[:5]}; "
            f"only expected: {list(sb - sa)[:5]}")
