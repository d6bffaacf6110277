"""Landed query result pages: validation, de-duplication and records.

A result page is one JSON document ``{"totalSize", "done", "nextRecordsUrl",
"records": [...]}`` landed as text in ``body``. A landing is *good* when its
HTTP status is 200 and its body parses as a JSON object holding a
``records`` array; anything else belongs in quarantine. The same page
(query locator and page number) may land more than once with the same body.

Bodies are parsed once into Spark's VARIANT type; records stay variants
until a caller casts them to the fields it needs, so unknown or missing
keys never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmframe.sources.schemas import PAGE_RECORD

PAGE_COLUMNS = ["page_id", "query_locator", "object_name", "api_version", "page_no", "fetched_at"]


def parsed_body(body: Column) -> Column:
    """The page as a VARIANT; null unless the whole body is one JSON document.

    The parser stops after the first complete document. The body is
    therefore parsed as the first element of an array that the body's own
    hash ends: text after the document breaks the array or moves the hash.
    """
    mark = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda w: F.when(F.try_variant_get(w, "$[1]", "bigint") == mark, F.try_variant_get(w, "$[0]", "variant"))
    # Inside the function the parsed text is a variable: it is read twice but parsed once.
    return F.get(F.transform(F.array(wrapped), whole), F.lit(0))


def _records(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$.records", "array<variant>")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Per landing: the page columns plus parsed body facts.

    Adds ``good`` (boolean), ``reason`` (null, ``'http_status'`` or
    ``'bad_body'``), ``total_size``, ``done`` and ``n_records`` (null unless
    the body holds a records array). One narrow pass, no shuffle.
    """
    parsed = parsed_body(F.col("body"))
    df = pages.select(*PAGE_COLUMNS, "http_status", parsed.alias("_v"))
    recs = _records(F.col("_v"))
    has_records = recs.isNotNull()
    return df.select(
        *PAGE_COLUMNS,
        "http_status",
        (F.col("http_status") == 200) & has_records,
        F.when(F.col("http_status") != 200, F.lit("http_status"))
         .when(~has_records, F.lit("bad_body")),
        F.when(has_records, F.try_variant_get("_v", "$.totalSize", "bigint")),
        F.when(has_records, F.try_variant_get("_v", "$.done", "boolean")),
        F.when(has_records, F.size(recs)),
    ).toDF(*PAGE_COLUMNS, "http_status", "good", "reason", "total_size", "done", "n_records")


def quarantine(pages: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Landings that cannot be ingested, with the reason.

    ``classified`` reuses a ``classify_pages`` result instead of parsing again.
    """
    cls = classified if classified is not None else classify_pages(pages)
    return cls.where(~F.col("good")).select("page_id", "query_locator", "page_no", "http_status", "reason")


def explode_records(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per element of ``records``: page columns, ``record_no`` and ``rec``.

    ``rec`` is the record as a VARIANT. Bodies that do not hold a records
    array contribute nothing; the caller decides which landings to pass in.
    """
    cols = [c for c in PAGE_COLUMNS + (extra or []) if c in pages.columns]
    recs = _records(parsed_body(F.col("body")))
    return (pages.select(*cols, F.posexplode(recs).alias("record_no", "rec"))
            .withColumn("record_no", F.col("record_no").cast("int")))


def good_records(pages: DataFrame) -> DataFrame:
    """Records of all good landings, each body parsed once.

    Exploding ``records`` of status-200 landings yields rows exactly for the
    good ones. A page that landed twice gives its records twice; where that
    matters, reduce the records to the few columns needed and pass them
    through ``once_per_page``.
    """
    return explode_records(pages.where(F.col("http_status") == 200))


def landed_records(pages: DataFrame) -> DataFrame:
    """Records of good landings, and one row without a record for every other landing.

    The columns of ``explode_records`` plus ``http_status``, ``good`` and
    ``reason`` (as in ``classify_pages``). A good landing with an empty
    ``records`` array also gives one row without a record. Each body is
    parsed once.
    """
    parsed = pages.select(*PAGE_COLUMNS, "http_status", _records(parsed_body(F.col("body"))).alias("_recs"))
    good = (F.col("http_status") == 200) & F.col("_recs").isNotNull()
    reason = F.when(F.col("http_status") != 200, F.lit("http_status")).when(F.col("_recs").isNull(), F.lit("bad_body"))
    return (parsed.select(*PAGE_COLUMNS, "http_status", good.alias("good"), reason.alias("reason"),
                          F.when(F.col("http_status") == 200, F.col("_recs")).alias("_recs"))
            .select(*PAGE_COLUMNS, "http_status", "good", "reason", F.posexplode_outer("_recs").alias("record_no", "rec"))
            .withColumn("record_no", F.col("record_no").cast("int")))


def once_per_page(rows: DataFrame) -> DataFrame:
    """The rows of one landing of each page: the first good one by ``page_id``.

    Good re-landings carry the same body, so any one of them is the page.
    The rows are shuffled by page, so drop records and bodies first.
    """
    order = [F.col("good").desc()] if "good" in rows.columns else []
    landing = F.rank().over(Window.partitionBy("query_locator", "page_no").orderBy(*order, "page_id"))
    return rows.withColumn("_landing", landing).where("_landing = 1").drop("_landing")


def record_fields(rec: Column | str, ddl: str = PAGE_RECORD) -> Column:
    """Cast a record variant to a struct of the declared fields.

    Keys absent from the record read as null; undeclared keys are ignored.
    """
    c = F.col(rec) if isinstance(rec, str) else rec
    return F.try_variant_get(c, "$", f"struct<{ddl}>")


def record_keys(rec: Column | str) -> Column:
    """Top-level keys of a record, whether their values are null or not."""
    c = F.col(rec) if isinstance(rec, str) else rec
    return F.map_keys(F.try_variant_get(c, "$", "map<string,variant>"))
