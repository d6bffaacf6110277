"""Catalog jobs: display labels, field lists and object listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmframe.operators import catalog as cat
from crmframe.operators.nested import explode_aligned
from crmframe.sources.objects import read_object

# Catalog rows counted once, with the object each belongs to; shared by the SQL below.
_CATALOG_ROWS_SQL = """
WITH f AS (SELECT DISTINCT ON (Id) * FROM field_definitions),
rows AS (SELECT EntityDefinition.QualifiedApiName AS Entity, Id, Label, QualifiedApiName, DataType, ordinal FROM f),
labelled AS (
  SELECT *, CASE WHEN Label IS NULL THEN NULL
                 WHEN rn = 1 THEN Label ELSE Label || CAST(rn AS VARCHAR) END AS Label_index
  FROM (SELECT *, row_number() OVER (PARTITION BY Entity, Label ORDER BY ordinal, Id) AS rn FROM rows))
"""


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return cat.number_labels(cat.catalog_rows(read_object(spark, root, "field_definitions")))


def disambiguate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog field of every object with its numbered display label."""
    return cat.disambiguate_labels(read_object(spark, root, "field_definitions"))


NUMBERED_LABELS_SQL = _CATALOG_ROWS_SQL + """
SELECT Entity, Id, Label, Label_index, QualifiedApiName, DataType FROM labelled
"""


def label_map(spark: SparkSession, root: str) -> DataFrame:
    """Each object's field API names mapped to numbered display labels."""
    return cat.label_map(_labelled(spark, root))


API_NAME_TO_LABEL_SQL = _CATALOG_ROWS_SQL + """
SELECT Entity, QualifiedApiName, arg_max(Label_index, (ordinal, Id)) AS Label_index
FROM labelled GROUP BY Entity, QualifiedApiName
"""


def label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Numbered labels that clash within an object, ignoring case."""
    return cat.label_collisions(_labelled(spark, root))


CLASHING_LABELS_SQL = _CATALOG_ROWS_SQL + """
SELECT Entity, lower(Label_index) AS label_key, count(*) AS n_fields, list_sort(list(QualifiedApiName)) AS fields
FROM labelled WHERE Label_index IS NOT NULL GROUP BY Entity, lower(Label_index) HAVING count(*) >= 2
"""


def object_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every object's API name and label, once."""
    return cat.object_catalog(read_object(spark, root, "entity_definitions"))


OBJECT_NAMES_SQL = "SELECT DISTINCT QualifiedApiName AS Api, Label FROM entity_definitions"


def field_list(spark: SparkSession, root: str) -> DataFrame:
    """Each object's field API names as one comma-separated text."""
    return cat.field_list(cat.catalog_rows(read_object(spark, root, "field_definitions")))


FIELD_NAMES_TEXT_SQL = _CATALOG_ROWS_SQL + """
SELECT Entity, string_agg(QualifiedApiName, ', ' ORDER BY ordinal, Id) AS fields FROM rows GROUP BY Entity
"""


def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the Opportunity object."""
    return cat.field_catalog(read_object(spark, root, "field_definitions"), "Opportunity")


OPPORTUNITY_FIELDS_SQL = _CATALOG_ROWS_SQL + """
SELECT Id, Label, QualifiedApiName, DataType FROM rows WHERE Entity = 'Opportunity'
"""


def group_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per object and label, the ordinals of the fields carrying it, ascending."""
    rows = cat.catalog_rows(read_object(spark, root, "field_definitions"))
    return cat.group_collect(rows, ["Entity", "Label"], "ordinal", ["ordinal", "Id"], "ordinals")


LABEL_POSITIONS_SQL = _CATALOG_ROWS_SQL + """
SELECT Entity, Label, list(ordinal ORDER BY ordinal, Id) AS ordinals FROM rows
WHERE Label IS NOT NULL GROUP BY Entity, Label
"""


def explode_aligned_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-object parallel lists of ordinals and API names, expanded back to rows."""
    lists = cat.aligned_lists(cat.catalog_rows(read_object(spark, root, "field_definitions")))
    return explode_aligned(lists, ["Entity"], ["ordinal", "QualifiedApiName"])


FIELD_POSITIONS_SQL = _CATALOG_ROWS_SQL + """
SELECT Entity, CAST(row_number() OVER (PARTITION BY Entity ORDER BY ordinal, Id) - 1 AS INTEGER) AS pos,
       ordinal, QualifiedApiName FROM rows
"""
