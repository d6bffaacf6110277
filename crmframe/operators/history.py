"""What changed between the versions of records whose fields nobody declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from crmframe.operators.nested import json_ddl, leaf_paths, variant_field


def record_paths(records: DataFrame, record: str) -> list[tuple[str, ...]]:
    """Paths of all fields that any record (a VARIANT object) carries, without metadata.

    Only the merged schema of the records reaches the driver.
    """
    return schema_paths(records.agg(F.expr(f"schema_of_variant_agg({record})")).collect()[0][0])


def schema_paths(schema: str) -> list[tuple[str, ...]]:
    """Leaf paths, without metadata, of the merged schema of VARIANT objects; none if there was no object."""
    return leaf_paths(DataType.fromDDL(json_ddl(schema))) if schema.startswith("OBJECT<") else []


def _stated(record: Column, path: tuple[str, ...]) -> Column:
    """What a record says about a field: a struct with its value as text, or null if it says nothing.

    A key that is absent says nothing; a parent that is null makes all its fields null.
    """
    value, empty_parent = record, F.lit(False)
    for k, key in enumerate(path):
        value = variant_field(value, key, "variant")
        if k + 1 < len(path):
            empty_parent = empty_parent | F.coalesce(F.is_variant_null(value), F.lit(False))
    return F.when(value.isNotNull() | empty_parent, F.struct(F.try_variant_get(value, "$", "string").alias("value")))


def field_changes(versions: DataFrame, keys: list[str], stamp: str, record: str, ignored: set[str] = frozenset()) -> DataFrame:
    """Every change of a field between the versions of a record.

    ``versions`` has one row per ``keys`` and ``stamp`` with the record as a
    VARIANT object. Each field is compared with the last earlier version
    that says something about it; null is a value, a first value is no
    change. Output: ``keys``, ``field`` (dotted path), ``changed_at``,
    ``old_value``, ``new_value`` (text; what is not text as JSON).
    ``ignored`` names top-level fields that are left out.

    All fields are followed in one pass over the sorted versions, and only
    changes become rows of their own.
    """
    paths = [p for p in record_paths(versions, record) if p[0] not in ignored]
    before = Window.partitionBy(*keys).orderBy(stamp).rowsBetween(Window.unboundedPreceding, -1)
    stated = versions.select(*keys, stamp, *[_stated(F.col(record), p).alias(f"_now{k}") for k, p in enumerate(paths)])
    compared = stated.select("*", *[F.last(f"_now{k}", ignorenulls=True).over(before).alias(f"_old{k}") for k in range(len(paths))])
    pairs = [F.struct(F.lit(".".join(p)).alias("field"), F.col(f"_old{k}").alias("old"), F.col(f"_now{k}").alias("now")) for k, p in enumerate(paths)]
    none = F.array().cast("array<struct<field: string, old: struct<value: string>, now: struct<value: string>>>")
    differs = lambda c: c["old"].isNotNull() & c["now"].isNotNull() & ~c["old"]["value"].eqNullSafe(c["now"]["value"])
    return (compared.select(*keys, F.col(stamp).alias("changed_at"), F.explode(F.filter(F.array(*pairs) if pairs else none, differs)).alias("c"))
            .select(*keys, "c.field", "changed_at", F.col("c.old.value").alias("old_value"), F.col("c.now.value").alias("new_value")))
