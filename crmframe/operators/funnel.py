"""Funnels: how far something got through steps that must follow one another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmframe.functions.columns import quote


def steps_in_order(events: DataFrame, key: str, time: str, step: str, steps: Sequence[str], within_days: int) -> DataFrame:
    """Per key, which of ``steps`` were passed in order within ``within_days`` of the first.

    Each step must come later than the one before it; other events may lie
    between. Output: the key, ``steps`` (how many were passed, at least one)
    and ``<step>_at``, the first time that each was passed in order, null
    for those never reached. Events without a key or time don't count, and
    repeated events change nothing.

    A run that ends in time lies within two neighbouring blocks of
    ``within_days``. So events are sorted per key and pair of blocks, and a
    key with very many events is spread over its blocks.
    """
    if len(set(steps)) != len(steps) or not steps:
        raise ValueError("steps must be given, each once")
    limit = within_days * 86_400_000_000
    number = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col(quote(step)))
    marks = (events.select(F.col(quote(key)).alias("_key"), F.unix_micros(F.col(quote(time)).cast("timestamp")).alias("_at"), number.alias("_step"))
             .where("_key IS NOT NULL AND _at IS NOT NULL AND _step > 0"))
    block = F.floor(F.col("_at") / limit)
    marks = marks.withColumn("_pair", F.explode(F.array(block - 1, block)))

    # The latest start of a run is the best one for every step that may follow.
    earlier = Window.partitionBy("_key", "_pair").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = marks.withColumn("_start", F.when(F.col("_step") == 1, F.col("_at")))
    for n in range(2, len(steps) + 1):
        before = F.max(F.when(F.col("_step") == n - 1, F.col("_start"))).over(earlier)
        found = found.withColumn("_start", F.when(F.col("_step") == n, before).otherwise(F.col("_start")))
    passed = found.where(F.col("_at") - F.col("_start") <= limit)
    first = [F.min(F.when(F.col("_step") == n, F.timestamp_micros("_at"))).alias(f"{s}_at") for n, s in enumerate(steps, 1)]
    return passed.groupBy(F.col("_key").alias(key)).agg(F.max("_step").cast("int").alias("steps"), *first)
