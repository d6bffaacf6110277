"""Record versions: current state, keep-last, first non-null, change counts.

Object tables hold every landed version of a record, in landing order,
with late arrivals and exact repeats. The current version of a record is
its row with the greatest ``SystemModstamp``; landing order never matters.
All reductions here shrink repeated versions per partition before the
shuffle (partial aggregation, or a partial group limit for windows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmframe.functions.columns import quote

STAMP = "SystemModstamp"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, the row that is greatest by ``order`` (compared in sequence, nulls lowest).

    Returns the key columns followed by ``columns`` (default: all others).
    Ties on the whole ordering must be identical rows, or any one is taken.

    Planned as ``row_number() = 1`` over a window per key. Spark applies a
    partial group limit before the shuffle, so each partition sends at
    most one row per key (a hot key is cut down map-side), and the reduce
    side needs one sort. Measured faster than a ``max_by`` aggregation,
    which Spark can only run sort-based for struct values.
    """
    keys = list(keys)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_cols = [(F.col(quote(o)) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    w = Window.partitionBy(*[F.col(quote(k)) for k in keys]).orderBy(*order_cols)
    ranked = df.withColumn("_latest_rn", F.row_number().over(w))
    return ranked.where(F.col("_latest_rn") == 1).select(*[quote(k) for k in keys], *[quote(c) for c in cols])


def current_version(df: DataFrame, columns: Sequence[str] | None = None, key: str = "Id",
                    stamp: str = STAMP) -> DataFrame:
    """Current version of each record: its row with the greatest stamp.

    ``columns`` limits the carried fields (the stamp is always kept), so
    only what the caller needs is read and shuffled.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c != key]
    if stamp not in cols:
        cols.append(stamp)
    src = df.select(quote(key), *[quote(c) for c in cols if c != key])
    return latest_by(src, [key], [stamp], cols)


def dedupe_keep_last(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep each key's last occurrence by ``order`` (null keys are one value)."""
    return latest_by(df, keys, [order], columns)


def first_non_null(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row: each column's first non-null value in the given row order.

    ``min_by`` over only the non-null values, all in one aggregation with
    partial aggregation per partition.
    """
    ordering = F.struct(*[F.col(quote(o)) for o in order])
    aggs = [F.min_by(F.col(quote(c)), F.when(F.col(quote(c)).isNotNull(), ordering)).alias(c) for c in columns]
    return df.agg(*aggs)


def change_counts(df: DataFrame, key: str = "Id", stamp: str = STAMP) -> DataFrame:
    """Per record: stored rows, distinct versions, first and last stamp."""
    return df.groupBy(quote(key)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(quote(stamp)).alias("n_versions"),
        F.min(quote(stamp)).alias("first_stamp"),
        F.max(quote(stamp)).alias("last_stamp"),
    )


def changed_between(df: DataFrame, low, high, columns: Sequence[str], key: str = "Id",
                    stamp: str = STAMP) -> DataFrame:
    """Newest version within ``low < stamp <= high`` of each record changed there."""
    window = df.where((F.col(stamp) > F.lit(low)) & (F.col(stamp) <= F.lit(high)))
    return current_version(window, columns, key, stamp)
