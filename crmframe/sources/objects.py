"""Object tables: one parquet dataset per CRM object or catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crmframe.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Read a landed table with the given schema, or with all fields declared or stored.

    Declared fields that the files lack read as null; stored fields that
    nobody declared follow the declared ones.
    """
    path = table_path(root, name)
    if schema:
        return spark.read.schema(schema).parquet(path)
    stored = spark.read.parquet(path)
    if name not in SCHEMAS:
        return stored
    declared = StructType.fromDDL(SCHEMAS[name])
    known = {f.name.lower() for f in declared}
    return spark.read.schema(StructType([*declared, *(f for f in stored.schema if f.name.lower() not in known)])).parquet(path)


def read_object(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All stored rows and fields of a named object, metadata included."""
    return read_table(spark, root, name)
