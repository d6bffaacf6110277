"""What differs between two extracts of the same records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmframe.functions.columns import quote


def differing_records(before: DataFrame, after: DataFrame, key: str, buckets: int = 65_536) -> DataFrame:
    """``<key>, change, fields``: records that were added, removed or changed, and in which columns.

    Both extracts have the same columns and hold each key once; rows without
    a key are left out. Keys fall into ``buckets``, each with a checksum
    that doesn't depend on the order of rows. Only records of buckets whose
    checksums differ are shuffled, so extracts that are mostly equal are
    compared at the cost of reading them.
    """
    columns = [c for c in before.columns if c != key]
    bucket = F.pmod(F.xxhash64(quote(key)), F.lit(buckets)).alias("_bucket")
    # As JSON with its nulls, since a hash of several columns skips them.
    digest = F.xxhash64(quote(key), F.to_json(F.struct(*[quote(c) for c in columns]), {"ignoreNullFields": "false"}))
    sides = [side.where(F.col(quote(key)).isNotNull()) for side in (before, after)]
    sums = [side.select(bucket, digest.alias("_digest")).groupBy("_bucket").agg(F.bit_xor("_digest").alias("_sum")) for side in sides]
    # A bucket that only one side has is there once, one with equal checksums twice.
    unequal = sums[0].unionByName(sums[1]).groupBy("_bucket", "_sum").count().where("count = 1").select("_bucket").distinct()
    old, new = (side.select(F.col(quote(key)).alias("_key"), F.struct(*[quote(c) for c in columns]).alias(name), bucket)
                .join(F.broadcast(unequal), "_bucket", "left_semi").drop("_bucket") for side, name in zip(sides, ("_old", "_new")))
    changed = F.array_compact(F.array(*[F.when(~F.col("_old")[c].eqNullSafe(F.col("_new")[c]), F.lit(c)) for c in columns]))
    one_sided = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (old.join(new, "_key", "full")
            .select(F.col("_key").alias(key), one_sided.alias("change"),
                    F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), changed).otherwise(F.array().cast("array<string>")).alias("fields"))
            .where("change != 'changed' OR size(fields) > 0"))
