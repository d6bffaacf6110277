"""Benchmark items that leaked into training documents.

Spaced seeds find overlaps even where words were replaced: a fixed mask
picks five words out of a short window and ignores the others, and the
picked words are hashed. Document and benchmark hashes are joined, and
around every hit the two texts are compared word by word.

The three masks together hit every overlap of eight or more words of which
at least four fifths agree, wherever the replaced words stand.
Benchmark items with fewer words have shorter masks that do the same for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmframe.llm.common import broadcast_up_to, text_or_empty

# Word positions each mask looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))

# The masks for items of fewer words than that. Up to four words have to agree all, five to seven but for one.
WHOLE_UP_TO = 4
SHORT_MASKS = {**{n: (tuple(range(n)),) for n in range(1, WHOLE_UP_TO + 1)},
               **dict.fromkeys((5, 6, 7), ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4)))}

# Rows of benchmark hashes and of hits that are broadcast; beyond, Spark shuffles.
BROADCAST_ROWS = 1_000_000


def word_hashes(column: str | Column) -> Column:
    """Hashes of the lower-cased words (runs of letters and digits) of a text."""
    words = F.split(F.lower(text_or_empty(column)), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _seed_hashes(words: Column, masks: Sequence[tuple[int, ...]]) -> Column:
    """One array of hashes per mask, an element for every place the mask fits."""
    def of(mask: tuple[int, ...]) -> Column:
        places = F.sequence(F.lit(0), F.size(words) - mask[-1] - 1)
        hashes = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in mask)))
        return F.when(F.size(words) > mask[-1], hashes).otherwise(F.array().cast("array<long>"))

    return F.array(*(of(mask) for mask in masks))


def _seeds(frame: DataFrame, keep: list[str], masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """``keep``, ``mask``, ``place``, ``seed`` for every mask and place of ``words``."""
    by_mask = frame.select(*keep, F.posexplode(_seed_hashes(F.col("words"), masks)).alias("mask", "hashes"))
    return by_mask.select(*keep, "mask", F.posexplode("hashes").alias("place", "seed"))


def _document_key(id_col: str, text_col: str) -> Column:
    """The id, or the text's hash for a document without one: unlike a null, it can be joined on."""
    return F.struct(F.col(id_col).alias("id"), F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("text_hash"))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 overlap_words: int = 13, similarity: float = 0.8,
                 masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A document holds a passage if some ``overlap_words`` consecutive words
    of the item (all of them, if it has fewer) stand in it in the same
    order with at least ``similarity`` of the words equal. Output, one row
    per document and item: ``id``, ``item_id``, ``matched_words`` (words
    of the item that agree where the two texts overlap best) and
    ``item_words``.

    Null texts count as empty and are in no result. Repeated rows give one
    result per id; documents without an id are told apart by their text.
    """
    found = _found(docs, benchmark, id_col, text_col, item_id_col, item_text_col, overlap_words, similarity, masks)
    return found.select("document.id", "item_id", "matched_words", "item_words")


def _found(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text",
           overlap_words: int = 13, similarity: float = 0.8,
           masks: tuple[tuple[int, ...], ...] = MASKS) -> DataFrame:
    """The result of ``contaminated`` with the key ``document`` in place of ``id``."""
    items = (benchmark.select(F.col(item_id_col).alias("item_id"), word_hashes(item_text_col).alias("words"))
             .where(F.size("words") > 0))
    size = F.size("words")
    # Only the lengths that occur cost the documents more masks.
    short = sorted(r[0] for r in items.where(size.isin(list(SHORT_MASKS))).select(size).distinct().collect())
    every = list(dict.fromkeys([*masks, *(m for n in short for m in SHORT_MASKS[n])]))
    fits = F.col("mask").isin([every.index(m) for m in masks])
    for n in short:
        fits = F.when(F.col("n_words") == n, F.col("mask").isin([every.index(m) for m in SHORT_MASKS[n]])).otherwise(fits)
    texts = docs.select(_document_key(id_col, text_col).alias("document"), word_hashes(text_col).alias("words"))
    known = (_seeds(items.withColumn("n_words", size), ["item_id", "n_words"], every).where(fits)
             .select("item_id", "mask", F.col("place").alias("item_place"), "seed", (F.col("n_words") <= WHOLE_UP_TO).alias("whole")))
    shift = F.col("place") - F.col("item_place")
    hits = (_seeds(texts, ["document"], every)
            .join(broadcast_up_to(known, BROADCAST_ROWS), ["seed", "mask"])
            # A hit of a whole item settles it, so one place is enough however often a short item occurs.
            .groupBy("document", "item_id", F.when(~F.col("whole"), shift).alias("place"))
            .agg(F.min(shift).alias("shift"))
            .select("document", "item_id", "shift")
            .checkpoint())
    suspects = docs.select(_document_key(id_col, text_col).alias("document"), F.col(text_col).alias("text"))
    return (suspects.join(broadcast_up_to(hits, BROADCAST_ROWS), "document")
            .join(items.withColumnRenamed("words", "item_words"), "item_id")
            .withColumn("matched_words", _matched_words(word_hashes("text"), F.col("item_words"), F.col("shift"), overlap_words, similarity))
            .where("matched_words IS NOT NULL")
            .groupBy("document", "item_id")
            .agg(F.max("matched_words").alias("matched_words"), F.max(F.size("item_words")).alias("item_words")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matched_words(words: Column, item_words: Column, shift: Column, overlap: int, similarity: float) -> Column:
    """Number of item words that stand ``shift`` places on in ``words``; null if no passage agrees well enough."""
    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0), lambda so_far, x: so_far + x)

    def judged(agree: Column) -> Column:
        span = F.least(F.size(agree), F.lit(overlap))
        passages = F.sequence(F.lit(1), F.size(agree) - span + 1)
        enough = F.exists(passages, lambda start: total(F.slice(agree, start, span)) >= span * F.lit(similarity))
        return F.when(enough, total(agree))

    def agreement(own: Column) -> Column:
        return F.transform(item_words, lambda word, k: F.when(
            (k + shift >= 0) & F.get(own, k + shift).eqNullSafe(word), 1).otherwise(0))

    return _once(_once(words, agreement), judged)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_text_col: str = "text", least_words: int = 1) -> DataFrame:
    """``docs`` without the documents that hold a passage of an item of at least ``least_words`` words.

    Items such as "yes" or a date are common in ordinary text; with
    ``least_words`` no document is dropped for them.
    """
    items = benchmark.where(F.size(word_hashes(item_text_col)) >= least_words)
    found = (_found(docs, items, id_col, text_col, item_text_col=item_text_col)
             .select(F.col("document").alias("_found")).distinct().checkpoint())
    return docs.join(broadcast_up_to(found, BROADCAST_ROWS), _document_key(id_col, text_col) == F.col("_found"), "left_anti")
