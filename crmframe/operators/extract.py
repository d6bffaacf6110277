"""Extraction: optional select, where, order and limit over an object.

Each step is optional and lazy, so Catalyst pushes the predicate and the
projection into the scan. The filter may use fields that are not
selected: it is applied before the projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmframe.functions.columns import quote
from crmframe.functions.text import parse_select
from crmframe.operators.nested import is_metadata


def select_fields(df: DataFrame, select: str | Iterable[str] | None = None) -> DataFrame:
    """Project the named fields in the given order; empty means every field.

    "Every field" leaves out top-level record metadata.
    """
    names = parse_select(select)
    if not names:
        return df.select(*[quote(c) for c in df.columns if not is_metadata(c)])
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown fields {missing}; available: {df.columns}")
    return df.select(*[quote(n) for n in names])


def drop_metadata(df: DataFrame) -> DataFrame:
    """Drop top-level record metadata; a no-op when there is none."""
    return df.drop(*[c for c in df.columns if is_metadata(c)])


def filter_where(df: DataFrame, where: str | Column | None) -> DataFrame:
    """Keep rows passing a predicate given as SQL text or a Column."""
    if where is None or (isinstance(where, str) and not where.strip()):
        return df
    return df.where(where)


def filter_like(df: DataFrame, column: str, pattern: str, ignore_case: bool = True) -> DataFrame:
    """Wildcard match: ``%`` any run of characters, ``_`` one character."""
    col = F.col(quote(column))
    return df.where(col.ilike(pattern) if ignore_case else col.like(pattern))


def filter_in(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keep rows whose column equals one of a short literal list."""
    return df.where(F.col(quote(column)).isin(list(values)))


def order_rows(df: DataFrame, order_by: Sequence[str | Column] | str | Column | None) -> DataFrame:
    if order_by is None:
        return df
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return df.orderBy(*order_by)


def limit_rows(df: DataFrame, limit: int | None) -> DataFrame:
    """At most ``limit`` rows; ``0`` is a limit (no rows), ``None`` is none."""
    if limit is None:
        return df
    if limit < 0:
        raise ValueError("limit must be >= 0")
    return df.limit(limit)


def with_placeholder(df: DataFrame) -> DataFrame:
    """The rows of ``df``, or exactly one all-null row when it has none.

    Decided inside the plan: a global count over at most one row of ``df``
    keeps its single row only when that count is 0, so no join and no
    driver round trip is needed.
    """
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    placeholder = df.limit(1).groupBy().count().where("count = 0").select(*nulls)
    return df.unionByName(placeholder)


def extract(df: DataFrame, select: str | Iterable[str] | None = None, where: str | Column | None = None,
            order_by: Sequence[str | Column] | str | Column | None = None, limit: int | None = None,
            placeholder: bool = False, keep_metadata: bool = False) -> DataFrame:
    """Extract an object: filter, order, limit, then project.

    Record metadata is dropped unless ``keep_metadata``. With ``placeholder``
    an extraction that matches nothing returns one all-null row.
    """
    out = filter_where(df, where)
    out = order_rows(out, order_by)
    out = limit_rows(out, limit)
    out = select_fields(out, select) if (select or not keep_metadata) else out
    if not keep_metadata:
        out = drop_metadata(out)
    if placeholder:
        out = with_placeholder(out)
    return out


def total_size(df: DataFrame, where: str | Column | None = None, limit: int | None = None) -> DataFrame:
    """One row, ``totalSize``: how many rows the extraction would return."""
    out = limit_rows(filter_where(df, where), limit)
    return out.agg(F.count(F.lit(1)).alias("totalSize"))
