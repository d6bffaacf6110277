"""crmframe: Spark-native extraction and shaping of CRM record data.

The library reads CRM object tables (one row per landed record version),
raw JSON result pages and the field/object catalogs, and offers the data
work an extraction team needs as lazy DataFrame transformations:
extraction with select/where/limit, flattening of nested parent records,
key-list lookups, display labels, current-state reduction, page
validation and ingestion, hierarchy roll-ups and streaming variants.

Every operator takes and returns DataFrames so Catalyst plans the work.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
