"""Typed tables from landed records, by the types that the field catalog declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.functions.columns import quote
from crmframe.operators.history import schema_paths
from crmframe.operators.nested import variant_field
from crmframe.operators.versions import latest_by
from crmframe.session import job_folder, new_run_id
from crmframe.sources import pages as P
from crmframe.sources.objects import read_table, table_path

COLUMN_TYPES = {"Checkbox": "boolean", "Date": "date", "Date/Time": "timestamp", "Currency": "double", "Number": "double", "Percent": "double"}
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$"


def declared_types(catalog: DataFrame, objects: list[str]) -> dict[tuple[str, str], str]:
    """Column type of each field that the catalog declares for the objects, by object and field name."""
    fields = catalog.select(F.col("EntityDefinition.QualifiedApiName").alias("object_name"), F.col("QualifiedApiName").alias("field"),
                            F.trim(F.substring_index("DataType", "(", 1)).alias("declared"), "ordinal", "Id")
    rows = latest_by(fields.where(F.col("object_name").isin(objects)), ["object_name", "field"], ["ordinal", "Id"], ["declared"]).collect()
    return {(r.object_name, r.field): COLUMN_TYPES.get(r.declared, "string") for r in rows}


def fitted(value: Column, column_type: str) -> Column:
    """A JSON value as its column's type; null if it is of another kind or names no date or time."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    if column_type == "boolean":
        return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if column_type == "double":
        return F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
    if column_type in ("date", "timestamp"):
        return F.when((kind == "STRING") & text.rlike(_DATE if column_type == "date" else _INSTANT), text.try_cast(column_type))
    return text


def column_names(fields: list[str]) -> list[str]:
    """Names for the fields' columns; one that differs from an earlier one in letter case alone gets a number."""
    seen: set[str] = set()
    out = []
    for k, field in enumerate(fields):
        out.append(f"{field}_{k}" if field.lower() in seen else field)
        seen.add(field.lower())
    return out


def typed_records(records: DataFrame, paths: list[tuple[str, ...]], types: dict[str, str]) -> DataFrame:
    """One typed column for each path of the records' ``rec``, named by the dotted path (see ``column_names``), and the ``_misfits`` of each record."""
    def at(path: tuple[str, ...]) -> Column:
        return reduce(lambda value, key: variant_field(value, key, "variant"), path, F.col("rec"))

    names = [".".join(p) for p in paths]
    values = {name: (at(path), fitted(at(path), types.get(name, "string"))) for name, path in zip(names, paths)}
    misfits = [F.when(typed.isNull(), F.struct(F.lit(name).alias("field"), F.try_variant_get(raw, "$", "string").alias("value")))
               for name, (raw, typed) in values.items() if types.get(name, "string") != "string"]
    none = F.array().cast("array<struct<field: string, value: string>>")
    return records.select("query_locator", "page_no", "page_id", F.try_variant_get("rec", "$.Id", "string").alias("_id"),
                          *[typed.alias(column) for column, (_, typed) in zip(column_names(names), values.values())],
                          (F.filter(F.array(*misfits), lambda m: m["value"].isNotNull()) if misfits else none).alias("_misfits"))


def write_typed_tables(records: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Write ``<out>/tables/<object>`` for each object of the records and ``<out>/misfits``; returns a count per field.

    A value that does not fit its declared type is null in the table and set
    aside with its object, record id, field and text. Each page counts once
    however often it landed. Only schemas and the catalog's types reach the
    driver.
    """
    spark = records.sparkSession
    schemas = records.groupBy("object_name").agg(F.expr("schema_of_variant_agg(rec)").alias("s")).collect()
    paths = {r.object_name: found for r in schemas if (found := schema_paths(r.s))}
    types = declared_types(catalog, list(paths))
    counts = []
    for name, own in sorted(paths.items()):
        declared = {field: t for (o, field), t in types.items() if o == name}
        rows = P.once_per_page(typed_records(records.where(F.col("object_name") == name), own, declared)).persist()
        try:
            fields = [".".join(p) for p in own]
            columns = [quote(c) for c in column_names(fields)]
            rows.select(*columns).write.parquet(f"{out}/tables/{name}")
            rows.select("_id", F.explode("_misfits").alias("m")).select(F.lit(name).alias("object_name"), F.col("_id").alias("Id"), "m.*") \
                .write.mode("append").parquet(f"{out}/misfits")
        finally:
            rows.unpersist()
        table = spark.read.parquet(f"{out}/tables/{name}")
        total = table.agg(*[F.count(c).alias(f"_{k}") for k, c in enumerate(columns)])
        entries = [F.struct(F.lit(f).alias("field"), F.lit(declared.get(f, "string")).alias("column_type"), F.col(f"_{k}").alias("written")) for k, f in enumerate(fields)]
        counts.append(total.select(F.lit(name).alias("object_name"), F.explode(F.array(*entries)).alias("e")).select("object_name", "e.*"))
    if not counts:
        return spark.createDataFrame([], "object_name string, field string, column_type string, written bigint, rejected bigint")
    rejected = spark.read.parquet(f"{out}/misfits").groupBy("object_name", "field").agg(F.count(F.lit(1)).alias("rejected"))
    return (reduce(DataFrame.union, counts).join(rejected, ["object_name", "field"], "left").na.fill(0, ["rejected"])
            .where("written + rejected > 0").select("object_name", "field", "column_type", "written", "rejected"))


def catalog_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Landed records as typed tables, one folder per object, with how many values of each field fit its declared type."""
    records = P.good_records(read_table(spark, root, "record_pages"))
    out = f"{job_folder(spark, 'catalog_typed_tables', table_path(root, 'record_pages'))}/run={new_run_id()}"
    return write_typed_tables(records, read_table(spark, root, "field_definitions"), out)
