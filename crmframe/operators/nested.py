"""Nested records: flattening, metadata pruning, schemaless JSON, aligned lists.

Flattening is a single projection planned from the schema, so it never
shuffles and never depends on row values: a parent that is null in some
rows still yields its leaf columns (null there).
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from crmframe.functions.columns import field_path, quote
from crmframe.sources.pages import parsed_body

METADATA_FIELD = "attributes"


def is_metadata(name: str) -> bool:
    """Transport metadata is a field named ``attributes`` in any letter case.

    Business fields that merely contain the word (``Custom_Attributes__c``)
    are not metadata.
    """
    return name.lower() == METADATA_FIELD


def leaf_paths(schema: StructType, keep_metadata: bool = False) -> list[tuple[str, ...]]:
    """Output paths of a flattened record, in output order.

    Non-nested columns come first in stored order, then each nested column's
    leaves depth-first in stored order. Metadata is dropped at every nested
    level; top-level metadata is dropped unless ``keep_metadata``. Arrays
    and maps are leaves.
    """
    scalars: list[tuple[str, ...]] = []
    nested: list[tuple[str, ...]] = []

    def walk(prefix: tuple[str, ...], st: StructType) -> None:
        for f in st.fields:
            if is_metadata(f.name):
                continue
            path = prefix + (f.name,)
            if isinstance(f.dataType, StructType):
                walk(path, f.dataType)
            else:
                nested.append(path)

    for f in schema.fields:
        if is_metadata(f.name) and not keep_metadata:
            continue
        if isinstance(f.dataType, StructType):
            if is_metadata(f.name):
                nested.extend((f.name, c.name) for c in f.dataType.fields)
            else:
                walk((f.name,), f.dataType)
        else:
            scalars.append((f.name,))
    return scalars + nested


def flat_names(schema: StructType, sep: str = ".", keep_metadata: bool = False) -> list[str]:
    """Column names a flattening of ``schema`` produces."""
    return [sep.join(p) for p in leaf_paths(schema, keep_metadata)]


def flatten(df: DataFrame, sep: str = ".", keep_metadata: bool = False) -> DataFrame:
    """Replace nested record columns with one column per leaf.

    Leaf columns are named by their path joined with ``sep`` (``Account.Name``
    by default, ``Account_Name`` with ``sep='_'``). Row count is unchanged.
    Raises if two paths would give the same column name.
    """
    paths = leaf_paths(df.schema, keep_metadata)
    names = [sep.join(p) for p in paths]
    seen: dict[str, tuple[str, ...]] = {}
    for name, path in zip(names, paths):
        if name in seen:
            raise ValueError(f"flattened column {name!r} comes from both {seen[name]} and {path}")
        seen[name] = path
    return df.select(*[field_path(p).alias(n) for p, n in zip(paths, names)])


def prune_metadata(df: DataFrame, keep_top_level: bool = False) -> DataFrame:
    """Drop metadata fields at every level without flattening."""
    out = []
    for f in df.schema.fields:
        if is_metadata(f.name) and not keep_top_level:
            continue
        col = F.col(quote(f.name))
        if isinstance(f.dataType, StructType) and not is_metadata(f.name):
            col = _pruned_struct(col, f.dataType)
        out.append(col.alias(f.name))
    return df.select(*out)


def _pruned_struct(col, st: StructType):
    fields = []
    for f in st.fields:
        if is_metadata(f.name):
            continue
        child = col.getField(f.name)
        if isinstance(f.dataType, StructType):
            child = _pruned_struct(child, f.dataType)
        fields.append(child.alias(f.name))
    return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def json_ddl(t: str) -> str:
    """Spark DDL for a VARIANT schema string such as ``OBJECT<a: BIGINT>``."""
    return re.sub(r"(?<![\w`])(?:VOID|VARIANT)(?=[,>]|$)", "STRING", re.sub(r"(?<![\w`])OBJECT<", "STRUCT<", t))


def _json_objects(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns, the text ``_j`` and the object ``_v`` of every row whose whole text is one JSON object.

    The object comes out of an explode, which the optimizer cannot undo:
    each text is parsed once, however many fields are read from it.
    """
    text = F.col(quote(column))
    parsed = F.filter(F.array(parsed_body(text)), lambda v: v.isNotNull())
    return df.where(text.rlike(r"^\s*\{")).select(*[F.col(quote(k)) for k in keep], text.alias("_j"), F.explode(parsed).alias("_v"))


def json_columns(df: DataFrame, column: str, include_arrays: bool = True, max_columns: int = 2000) -> list[tuple[str, str]]:
    """Keys of the JSON objects in ``column`` with their merged types.

    Keys are unioned over all rows; each key's type is the merge of its
    values' types. Keys come in the order in which their names first stand
    in any text. Without ``include_arrays``, array values are dropped before
    their schemas are merged (merging every element's schema is the costly
    part), so keys that only hold arrays are left out. Only the key list
    reaches the driver. Where keys are data, such as ids, it would grow with
    the rows: more than ``max_columns`` keys are an error that says so.
    """
    values = _json_objects(df, column).select("_j", F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("key", "val"))
    if not include_arrays:
        values = values.where(F.try_variant_get("val", "$", "array<variant>").isNull())
    place = F.instr("_j", F.concat(F.lit('"'), F.col("key"), F.lit('"')))
    keys = (values.groupBy("key").agg(F.min(F.nullif(place, F.lit(0))).alias("pos"), F.expr("schema_of_variant_agg(val)").alias("vtype"))
            .withColumn("vtype", F.when(F.length("vtype") <= 200 * max_columns, F.col("vtype"))))
    rows = keys.limit(max_columns + 1).collect()
    if len(rows) > max_columns or any(r["vtype"] is None for r in rows):
        raise ValueError(f"{column!r} has more than {max_columns} different keys; read it as a map instead")
    rows.sort(key=lambda r: (r["pos"] or math.inf, r["key"]))
    return [(r["key"], json_ddl(r["vtype"])) for r in rows]


def variant_field(v, key: str, ddl: str):
    """Top-level field ``key`` of an object variant, cast to ``ddl`` (null if absent)."""
    if "'" not in key:
        return F.try_variant_get(v, "$['" + key + "']", ddl)
    if '"' not in key:
        return F.try_variant_get(v, '$["' + key + '"]', ddl)
    # No path quoting covers both quote characters: look the key up in the object as a map.
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    return F.try_variant_get(F.try_element_at(as_map, F.lit(key)), "$", ddl)


def flatten_json(df: DataFrame, column: str, sep: str = ".", keep: Sequence[str] = (),
                 include_arrays: bool = True, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Flatten JSON text with no declared schema into leaf columns.

    Rows whose whole text is not one JSON object are dropped. The key set is the
    union over all rows (``json_columns``) unless ``columns`` is given; a
    key missing from a document reads as null. Nested objects flatten
    further; leaves are named ``column`` + ``sep`` + path.
    """
    cols = columns if columns is not None else json_columns(df, column, include_arrays)
    if not include_arrays:
        cols = [(k, t) for k, t in cols if not t.upper().startswith("ARRAY")]
    typed = _json_objects(df, column, keep).select(
        *[F.col(quote(k)) for k in keep],
        *[variant_field(F.col("_v"), k, t).alias(f"_value{i}") for i, (k, t) in enumerate(cols)],
    )
    # Values are numbered until they have their final names: keys may differ in letter case alone.
    out = [F.col(quote(k)) for k in keep]
    for i, (key, _) in enumerate(cols):
        value = typed.schema[f"_value{i}"].dataType
        for path in leaf_paths(StructType([StructField(column, StructType([StructField(key, value)]))])):
            out.append(field_path((f"_value{i}", *path[2:])).alias(sep.join(path)))
    return typed.select(*out)


def explode_aligned(df: DataFrame, group_cols: Sequence[str], arrays: Sequence[str],
                    pos_col: str = "pos") -> DataFrame:
    """Expand parallel list columns back to rows, pairing elements by position.

    One row per position of the longest list; a shorter list gives null at
    positions it lacks. ``pos_col`` is the 0-based position.
    """
    zipped = F.arrays_zip(*[F.col(quote(a)) for a in arrays])
    out = df.select(*[F.col(quote(g)) for g in group_cols],
                    F.posexplode(zipped).alias(pos_col, "_e"))
    return out.select(*[F.col(quote(g)) for g in group_cols], F.col(pos_col).cast("int").alias(pos_col),
                      *[F.col("_e").getField(a).alias(a) for a in arrays])


