"""Key lookups, parent records and batched calls to outside sources.

A lookup returns the rows of an object whose lookup column equals any key
of a key list. Keys are de-duplicated and nulls dropped first, then one
semi join runs; the optimizer (with adaptive execution) broadcasts the key
side when its measured size is small and otherwise shuffles both sides.
Spark splits the partition of a hot key only if both sides come straight
from a shuffle of the join, so the other side is dealt out anew first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StringType, StructType

from crmframe.functions.columns import quote
from crmframe.functions.text import unicode_lower
from crmframe.operators.extract import select_fields


# Name of the key column inside a lookup join, chosen not to clash with object fields.
_KEY = "__lookup_key"


def key_frame(spark: SparkSession, keys: DataFrame | Iterable, column: str = "k") -> DataFrame:
    """A one-column DataFrame of keys from a DataFrame or a local iterable."""
    if isinstance(keys, DataFrame):
        if len(keys.columns) != 1:
            raise ValueError("a key DataFrame must have exactly one column")
        return keys.toDF(column)
    values = [None if v is None else str(v) for v in keys]
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def normalize_keys(keys: DataFrame, column: str | None = None, lower: bool = True) -> DataFrame:
    """Distinct non-null keys, lower-cased when ``lower`` (no trimming)."""
    c = column or keys.columns[0]
    k = unicode_lower(F.col(quote(c))) if lower else F.col(quote(c))
    return keys.select(k.alias("k")).where(F.col("k").isNotNull()).distinct()


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` spread evenly without a key, so that a join shuffles it itself and can split hot keys."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def spread_nulls(df: DataFrame, column: str) -> Column:
    """A text key whose nulls become many values that match nothing, so they do not meet in one task."""
    plain = [F.col(quote(f.name)) for f in df.schema if isinstance(f.dataType, (StringType, NumericType, DatetimeType))]
    return F.coalesce(F.col(quote(column)), F.concat(F.lit("\x00"), F.xxhash64(*plain).cast("string")))


def lookup(df: DataFrame, keys: DataFrame | Iterable, lookup_col: str,
           select: str | Iterable[str] | None = None,
           normalize: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``lookup_col`` equals some key, each row once.

    Exact by default (case-sensitive, no trimming). With ``normalize`` both
    sides are lower-cased and the stored value keeps its case. Null keys
    and null values match nothing; repeated keys never repeat rows; an
    empty key list gives an empty frame with the same columns. ``select``
    names the fields to return, as text (``"Id, Name"``) or any collection;
    without it every field comes back except record metadata.
    """
    kf = normalize_keys(key_frame(df.sparkSession, keys), lower=normalize).withColumnRenamed("k", _KEY)
    kf = dealt_out(kf)
    probe = unicode_lower(F.col(quote(lookup_col))) if normalize else F.col(quote(lookup_col))
    matched = df.join(kf, probe == F.col(_KEY), "left_semi")
    return select_fields(matched, select)


def _left_key(df: DataFrame, column: str) -> Column:
    return spread_nulls(df, column) if dict(df.dtypes).get(column) == "string" else F.col(quote(column))


def with_parent(child: DataFrame, parent: DataFrame, fk: str, pk: str, name: str,
                fields: list[str]) -> DataFrame:
    """Attach the parent record as a nested struct column ``name``.

    Many-to-one left join: children without a parent are kept with a null
    struct. ``parent`` must be unique on ``pk``.
    """
    nested = parent.select(F.col(quote(pk)).alias("_pk"),
                           F.struct(*[F.col(quote(f)) for f in fields]).alias(name))
    return child.join(dealt_out(nested), _left_key(child, fk) == F.col("_pk"), "left").drop("_pk")


def attach_columns(df: DataFrame, other: DataFrame, left_on: str, right_on: str,
                   columns: dict[str, str]) -> DataFrame:
    """Add columns of a one-to-one partner by key; no partner gives nulls.

    ``columns`` maps the partner's column to its output name.
    """
    right = other.select(F.col(quote(right_on)).alias("_rk"),
                         *[F.col(quote(c)).alias(n) for c, n in columns.items()])
    return df.join(dealt_out(right), _left_key(df, left_on) == F.col("_rk"), "left").drop("_rk")


def batch_keys(keys: DataFrame, step: int = 300, buckets: int | None = None,
               bucket: Column | None = None, key_col: str | None = None) -> DataFrame:
    """Assign distinct keys to batches of at most ``step`` within hash buckets.

    Output: ``key, bucket, batch``. ``bucket`` depends on the key alone
    (xxhash64 modulo ``buckets``); within a bucket, keys in sort order fill
    batches 0, 1, ... and every batch but the bucket's last holds exactly
    ``step`` keys. Numbering runs per bucket, so no window spans all keys.
    """
    if step < 1:
        raise ValueError("step must be >= 1")
    c = key_col or keys.columns[0]
    n = buckets or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(F.col(quote(c)).alias("key")).where(F.col("key").isNotNull()).distinct()
    b = bucket if bucket is not None else F.pmod(F.xxhash64("key"), F.lit(n))
    from pyspark.sql.window import Window
    w = Window.partitionBy("bucket").orderBy("key")
    return (distinct.withColumn("bucket", b.cast("int"))
            .withColumn("batch", F.floor((F.row_number().over(w) - 1) / F.lit(step)).cast("bigint")))


def batched_fetch(keys: DataFrame, fetch: Callable[[list[str]], pd.DataFrame], schema: StructType | str,
                  step: int = 300, partitions: int | None = None, key_col: str | None = None) -> DataFrame:
    """Call an outside source once per batch of at most ``step`` distinct keys.

    Keys are de-duplicated (nulls dropped) and hash-partitioned; each task
    streams its keys through ``fetch`` in batches, carrying leftovers across
    Arrow batches so no call exceeds ``step``. The partition count caps
    concurrent calls. Tasks may be retried, so ``fetch`` must be idempotent.
    ``fetch`` receives a list of keys and returns a pandas DataFrame that
    matches ``schema``.
    """
    if step < 1:
        raise ValueError("step must be >= 1")
    c = key_col or keys.columns[0]
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = (keys.select(F.col(quote(c)).cast("string").alias("key"))
                .where(F.col("key").isNotNull()).distinct().repartition(n, "key"))
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    columns = out_schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[str] = []
        for pdf in batches:
            pending.extend(pdf["key"].tolist())
            while len(pending) >= step:
                chunk, pending = pending[:step], pending[step:]
                yield fetch(chunk)[columns]
        if pending:
            yield fetch(pending)[columns]

    return distinct.mapInPandas(run, out_schema)
