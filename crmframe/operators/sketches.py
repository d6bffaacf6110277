"""Approximate aggregates with stated error bounds.

All of them aggregate partially per partition, so only summaries cross the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmframe.functions.columns import quote


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-null rows.

    One count per value, summed within each partition before the shuffle,
    so a value that holds much of the table costs no more than any other.
    """
    counts = df.where(F.col(quote(column)).isNotNull()).groupBy(F.col(quote(column)).alias(column)).agg(
        F.count(F.lit(1)).cast("double").alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("_total"))
    return (counts.join(F.broadcast(total), F.col("est_rows") >= F.lit(min_share) * F.col("_total"))
            .select(quote(column), "est_rows", (F.col("est_rows") / F.col("_total")).alias("est_share")))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str],
              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group (rank error ~ 1/accuracy)."""
    q = F.percentile_approx(F.col(quote(value)), list(probs), accuracy)
    out = df.groupBy(*[quote(k) for k in keys]).agg(q.alias("_q"))
    return out.select(*[quote(k) for k in keys], *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def monthly_sketches(df: DataFrame, time: str, value: Column) -> DataFrame:
    """``month, sketch``: per month, a sketch of its distinct non-null values, at most a few kilobytes.

    Sketches can be stored and merged later, for any set of months, without
    reading the values again. Rows without a time are left out.
    """
    month = F.trunc(F.col(quote(time)), "month")
    return (df.select(month.alias("month"), value.alias("_value")).where("month IS NOT NULL AND _value IS NOT NULL")
            .groupBy("month").agg(F.hll_sketch_agg("_value", 14).alias("sketch")))


def distinct_between(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``estimate`` to ranges of months (``first_month, last_month``): distinct values in all of them.

    A range is cut into its months, which are then looked up. Ranges without
    any value have an estimate of 0. The standard error is about 1%.
    """
    months = ranges.select("first_month", "last_month").distinct().withColumn(
        "month", F.explode(F.expr("CASE WHEN first_month <= last_month THEN sequence(first_month, last_month, INTERVAL 1 MONTH) ELSE array() END")))
    merged = (months.join(sketches, "month").groupBy("first_month", "last_month")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")))
    return (ranges.join(merged, ["first_month", "last_month"], "left")
            .withColumn("estimate", F.coalesce("estimate", F.lit(0).cast("long"))))
