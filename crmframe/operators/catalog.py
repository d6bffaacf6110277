"""Field and object catalogs: display labels and field lists.

The field catalog has one row per field of each object (``Entity``), with
an API name, a display label and the field's position (``ordinal``) in
its object's describe order. Labels repeat inside an object; numbered
labels make them unique for display: the first field carrying a label
keeps it, the n-th gets the label followed directly by n (Name, Name2,
Name3). Grouping is exact in case, spaces and Unicode form. All objects
are labelled in one job, partitioned by object and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmframe.functions.columns import quote


def catalog_rows(field_def: DataFrame) -> DataFrame:
    """Distinct catalog rows with ``Entity`` taken from the nested object path.

    Copies share an ``Id``, so rows are de-duplicated on it.
    """
    return (field_def.dropDuplicates(["Id"])
            .select(F.col("EntityDefinition.QualifiedApiName").alias("Entity"),
                    "Id", "Label", "QualifiedApiName", "DataType", "ordinal"))


def number_labels(rows: DataFrame) -> DataFrame:
    """Add ``Label_index``: labels numbered within (Entity, Label) by ordinal, Id.

    A null label stays null. A numbered label may equal another stored
    label (Phone, Phone, Phone2 gives Phone, Phone2, Phone2); that is kept
    here and checked where labels become column names.
    """
    w = Window.partitionBy("Entity", "Label").orderBy("ordinal", "Id")
    rn = F.row_number().over(w)
    idx = (F.when(F.col("Label").isNull(), F.lit(None).cast("string"))
           .when(rn == 1, F.col("Label"))
           .otherwise(F.concat(F.col("Label"), rn.cast("string"))))
    return rows.withColumn("Label_index", idx)


def disambiguate_labels(field_def: DataFrame) -> DataFrame:
    """Every catalog field with its numbered display label."""
    return number_labels(catalog_rows(field_def)).select(
        "Entity", "Id", "Label", "Label_index", "QualifiedApiName", "DataType")


def label_map(labelled: DataFrame) -> DataFrame:
    """(Entity, QualifiedApiName) to Label_index; the last row by ordinal, Id wins."""
    return (labelled.groupBy("Entity", "QualifiedApiName")
            .agg(F.max_by("Label_index", F.struct("ordinal", "Id")).alias("Label_index")))


def label_collisions(labelled: DataFrame) -> DataFrame:
    """Numbered labels shared, ignoring case, by two or more fields of an object."""
    return (labelled.where(F.col("Label_index").isNotNull())
            .groupBy("Entity", F.lower("Label_index").alias("label_key"))
            .agg(F.count(F.lit(1)).alias("n_fields"),
                 F.array_sort(F.collect_list("QualifiedApiName")).alias("fields"))
            .where("n_fields >= 2"))


def group_collect(rows: DataFrame, keys: list[str], value: str, order: list[str], name: str) -> DataFrame:
    """Per group, the values in row order (null group keys dropped)."""
    kept = rows
    for k in keys:
        kept = kept.where(F.col(quote(k)).isNotNull())
    collected = F.array_sort(F.collect_list(F.struct(*[F.col(quote(o)) for o in order], F.col(quote(value)).alias("_v"))))
    return (kept.groupBy(*[quote(k) for k in keys]).agg(collected.alias("_c"))
            .select(*[quote(k) for k in keys], F.col("_c").getField("_v").alias(name)))


def field_list(rows: DataFrame, sep: str = ", ") -> DataFrame:
    """Each object's field API names in describe order, joined by ``sep``."""
    ordered = group_collect(rows, ["Entity"], "QualifiedApiName", ["ordinal", "Id"], "_names")
    return ordered.select("Entity", F.array_join("_names", sep).alias("fields"))


def aligned_lists(rows: DataFrame) -> DataFrame:
    """Per object: parallel lists of ordinals and API names in describe order."""
    st = F.array_sort(F.collect_list(F.struct("ordinal", "Id", "QualifiedApiName")))
    return (rows.groupBy("Entity").agg(st.alias("_s"))
            .select("Entity", F.col("_s").getField("ordinal").alias("ordinal"),
                    F.col("_s").getField("QualifiedApiName").alias("QualifiedApiName")))


def object_catalog(entity_def: DataFrame) -> DataFrame:
    """Each object's API name (as ``Api``) and label once."""
    return entity_def.select(F.col("QualifiedApiName").alias("Api"), "Label").distinct()


def field_catalog(field_def: DataFrame, entity: str) -> DataFrame:
    """Id, label, API name and data type of one object's fields."""
    return (catalog_rows(field_def).where(F.col("Entity") == F.lit(entity))
            .select("Id", "Label", "QualifiedApiName", "DataType"))


def object_labels(labelled: DataFrame, entity: str) -> dict[str, str]:
    """API name to numbered label of one object, fetched to the driver.

    The map holds one entry per field of one object (schema metadata), so
    its size is bounded by that object's field count.
    """
    rows = label_map(labelled.where(F.col("Entity") == F.lit(entity))).collect()
    return {r["QualifiedApiName"]: r["Label_index"] for r in rows}


def display_name(label: str) -> str:
    """A label as a column name: each space becomes an underscore."""
    return label.replace(" ", "_")


def apply_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename columns from API names to display labels.

    Fails when a column has no label or when two resulting names are equal
    ignoring case, since Spark resolves column names without case.
    """
    names = []
    for c in df.columns:
        label = labels.get(c)
        if label is None:
            raise ValueError(f"column {c!r} has no display label")
        names.append(display_name(label))
    lowered: dict[str, str] = {}
    for c, n in zip(df.columns, names):
        if n.lower() in lowered:
            raise ValueError(f"display labels collide: {lowered[n.lower()]!r} and {c!r} both give {n!r}")
        lowered[n.lower()] = c
    return df.toDF(*names)
