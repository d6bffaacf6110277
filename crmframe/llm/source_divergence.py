"""How the sources of each language differ in the words they use.

Every source gets a smoothed share of each common term of its language, in
billionths. Two sources differ by the sum of the differences of their
shares over all terms; a term marks a source if its share there is above
that in the whole language.

Copies are counted without reading them again: equal texts of a language
are brought together first, with the number of copies per source, and each
is cut into terms once, its counts multiplied by its copies. The sources'
differences are summed from the terms that occur in them; for all others
the shares are known from the sources' sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmframe.llm.common import text_or_empty
from crmframe.session import ensure_checkpoint_dir

# Terms are runs of ASCII letters and non-ASCII characters. Only A-Z are lower-cased; all else becomes a space.
TERM_BYTES = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint8)

WHOLE = 1_000_000_000  # shares are counted in billionths

# Bytes of text that are counted at once; a longer text is counted alone.
SLICE_BYTES = 16 << 20


def collapse_copies(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                    tasks: int | None = None) -> DataFrame:
    """``lang, text, sources`` of every different text; ``sources`` are ``source, copies``.

    Nulls count as empty. A text with so many copies that they would fill
    a task is spread over up to ``tasks`` tasks (default: the shuffle
    partitions) and comes back once from each of them.
    """
    tasks = tasks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source"), text_or_empty(text_col).alias("text"))
             .withColumn("key", F.xxhash64("lang", "text")))
    # At most 4 * tasks keys can reach this count: a bounded broadcast.
    crowded = max(1000, docs.count() // (4 * tasks))
    hot = texts.groupBy("key").count().where(F.col("count") > crowded).select("key", F.lit(True).alias("hot"))
    part = F.when(F.col("hot"), F.pmod(F.spark_partition_id(), F.lit(tasks))).otherwise(0)
    dealt = texts.join(F.broadcast(hot), "key", "left").withColumn("part", part).drop("hot").repartition("key", "part")
    # Both groupings keep to the partitioning above, so each text is sent once.
    return (dealt.groupBy("key", "part", "lang", "text", "source").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("key", "part", "lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
            .select("lang", "text", "sources"))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every term occurrence its text and its place in the returned list of terms."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(plain)
    words = lists.flatten()
    full = pc.greater(pc.binary_length(words), 0)  # spaces at the edges leave empty words
    text_of = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy(zero_copy_only=False))
    coded = words.filter(full).dictionary_encode()
    return text_of[full.to_numpy(zero_copy_only=False)], coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = values.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _count_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``lang, source, term, docs, occurrences`` over the texts of a small batch."""
    text_of, term_of, terms = _terms(batch["text"])
    size = max(1, len(terms))
    found, occurs = np.unique(text_of * size + term_of, return_counts=True)
    text_of, term_of = found // size, found % size
    sources = batch["sources"]
    held = sources.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    entries = sources.flatten()
    source_codes, source_names = _codes(entries.field("source"))
    lang_codes, lang_names = _codes(batch["lang"])
    group = np.repeat(lang_codes, held) * max(1, len(source_names)) + source_codes
    copies = entries.field("copies").to_numpy()
    # One row per text, term and source that has the text.
    times = held[text_of]
    entry = np.arange(times.sum()) + np.repeat((np.cumsum(held) - held)[text_of] - (np.cumsum(times) - times), times)
    key = group[entry] * size + np.repeat(term_of, times)
    order = np.argsort(key, kind="stable")
    key, weight, occurs = key[order], copies[entry][order], (np.repeat(occurs, times) * copies[entry])[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    sums = [np.add.reduceat(x, starts) if len(starts) else np.zeros(0, np.int64) for x in (weight, occurs)]
    group, term = key[starts] // size, key[starts] % size
    names = max(1, len(source_names))
    return pa.RecordBatch.from_arrays(
        [lang_names.take(pa.array(group // names)).cast(pa.string()), source_names.take(pa.array(group % names)).cast(pa.string()),
         terms.take(pa.array(term)).cast(pa.string()), pa.array(sums[0]), pa.array(sums[1])],
        ["lang", "source", "term", "docs", "occurrences"])


def _count_terms(slice_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reach = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(reach):
            before = reach[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(reach, before + slice_bytes, "right")))
            yield _count_slice(batch.slice(start, end - start))
            start = end


def term_counts(texts: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with each term and its ``occurrences`` per lang, source and term, copies included.

    ``texts`` is the result of ``collapse_copies``. About ``slice_bytes`` of text are counted at once.
    """
    counted = texts.mapInArrow(partial(_count_terms, slice_bytes), "lang string, source string, term string, docs long, occurrences long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"))


def _share(count: Column | str, total: Column | str, terms: Column | str, smoothing: int) -> Column:
    """A term's smoothed share in billionths, in exact arithmetic; null without terms."""
    count, total, terms = (F.col(x) if isinstance(x, str) else x for x in (count, total, terms))
    exact = lambda x: x.cast("decimal(25,0)")
    return F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * exact(count + smoothing), exact(F.nullif(total + smoothing * terms, F.lit(0)))) + 1


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms they use.

    A language keeps the terms of at least ``least_docs`` of its documents.
    Output: ``lang, source, part, item, value, rank``. Part ``pair`` has a
    row for every other source of the language with the sum of the
    differences of their shares; part ``term`` the ``top_terms`` terms whose
    share is furthest above that in the language, with the difference.
    Ranks count from 1 by falling value, then by item.

    Null texts, languages and sources count as empty ones; repeated rows
    count each time. A source without terms has the shares that smoothing
    gives; where a language keeps no term all values are 0. An empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = term_counts(collapse_copies(docs, text_col, lang_col, source_col))
    kept = (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("occurrences").alias("everywhere"),
                 F.collect_list(F.struct("source", "occurrences")).alias("by_source"))  # at most one entry per source
            .where(F.col("docs") >= least_docs).select("lang", "term", "everywhere", "by_source").checkpoint())
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_total"))
    sums = (kept.select("lang", F.explode("by_source").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.occurrences").alias("total")))
    groups = (docs.select(text_or_empty(lang_col).alias("lang"), text_or_empty(source_col).alias("source")).distinct()
              .join(sums, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
              .withColumn("rest", _share(F.lit(0), "total", "terms", smoothing)).checkpoint())
    present = (kept.select("lang", "term", "everywhere", F.explode("by_source").alias("s")).select("lang", "term", "everywhere", "s.*")
               .join(groups, ["lang", "source"])
               .withColumn("share", _share("occurrences", "total", "terms", smoothing)))
    marks = (present.withColumn("value", F.col("share") - _share("everywhere", "lang_total", "terms", smoothing))
             .where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    top = marks.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)
    pairs = _pair_values(present, groups).withColumn("rank", F.row_number().over(ranks))
    return pairs.unionByName(top)


def _pair_values(present: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, part, item, value`` for every two sources of a language.

    A term that neither source has adds the difference of their shares of
    absent terms, ``rest``. That is taken for all terms and corrected for the
    terms of one source, counted by their share, and for those of both.
    """
    one = groups.select("lang", "source", "rest", "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    every = one.join(other, "lang").where("source != item")
    absent = F.abs(F.col("rest") - F.col("other_rest"))
    base = every.select("lang", "source", "item", F.coalesce(F.col("terms") * absent, F.lit(0)).alias("value"))
    of_one = (present.groupBy("lang", "source", "rest", "share").count().join(other, "lang").where("source != item")
              .select("lang", "source", "item", (F.col("count") * (F.abs(F.col("share") - F.col("other_rest")) - absent)).alias("value")))
    holders = present.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "rest", "share")).alias("held"))
    first = holders.select("lang", "held", F.explode("held").alias("a"))
    both = first.select("lang", "a", F.explode(F.filter("held", lambda b: b["source"] > F.col("a.source"))).alias("b"))
    gap = lambda x, y: F.abs(F.col(f"a.{x}") - F.col(f"b.{y}"))
    of_both = (both.select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"),
                           (gap("share", "share") - gap("share", "rest") - gap("rest", "share") + gap("rest", "rest")).alias("value"))
               .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    turned = lambda x: x.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return (base.union(of_one).union(turned(of_one)).union(of_both).union(turned(of_both))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
