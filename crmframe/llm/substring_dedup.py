"""Passages that occur more than once, removed from every text.

A window is a fixed number of consecutive words. A first pass counts
windows in count-min sketches, one per task, which are merged: they may
overestimate a count but never miss a repetition. A second pass groups
exactly those windows that the sketch estimates to be repeated, and words
covered by a repeated window are removed.

The sketch needs no entry for every window. Each window is counted by its
anchor, the group of eight words in it with the smallest hash: equal
windows have equal anchors at equal places, and neighbouring windows mostly
share theirs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty

ANCHOR_WORDS = 8
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd multipliers of the rolling hashes
HELD_WINDOWS = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        own = self[word] = xxhash.xxh64_intdigest(word)
        return own

    def of(self, text: str) -> np.ndarray:
        """Hashes of the words of a text; words end at ASCII white space."""
        words = text.encode("utf-8").split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def rolling(words: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, put together from runs of 1, 2, 4, ... words."""
    if len(words) < size:
        return words[:0]
    count = len(words) - size + 1
    total, done, part, length = np.zeros(count, np.uint64), 0, words, 1
    while True:
        scale = np.uint64(pow(factor, length, 1 << 64))
        if size & length:
            total = total * scale + part[done:done + count]
            done += length
        if 2 * length > size:
            break
        part = part[:-length] * scale + part[length:]
        length *= 2
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ total >> np.uint64(32)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all groups of anchor words, and for every window the place of its anchor."""
    size = min(ANCHOR_WORDS, window)
    groups = rolling(words, size, FACTORS[0])
    if len(words) < window:
        return groups, np.zeros(0, int)
    count = len(words) - window + 1
    return groups, sliding_window_view(groups, window - size + 1).argmin(axis=1) + np.arange(count)


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in either row of the sketch."""
    second = hashes * np.uint64(FACTORS[1])
    return hashes >> np.uint64(64 - bits), (second ^ second >> np.uint64(31)) & np.uint64((1 << bits) - 1)


def repeated_cells(texts: DataFrame, window: int, bits: int, slices: int) -> np.ndarray:
    """The merged sketch: for both rows, the cells that were counted more than once.

    A task sends each cell it met once, with whether it met it again. They
    are merged batch by batch into two bitmaps per slice, so a merging task
    holds no more for more texts. The result has ``2 ** bits`` bits a row.
    """
    width = (1 << bits) // slices

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = WordHashes(), [], 0

        def sent() -> pa.RecordBatch:
            rows = []
            for row, cells in enumerate(_cells(np.concatenate([*held, np.zeros(0, np.uint64)]), bits)):
                own, times = np.unique(cells, return_counts=True)
                edges = np.searchsorted(own, np.arange(slices + 1, dtype=np.uint64) * np.uint64(width))
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if b > a:
                        local = (own[a:b] - np.uint64(k * width)).astype(np.uint32)
                        rows.append((row, k, local.tobytes(), local[times[a:b] > 1].tobytes()))
            return pa.RecordBatch.from_pylist([dict(zip(("row", "slice", "met", "again"), r)) for r in rows],
                                              pa.schema([("row", pa.int32()), ("slice", pa.int32()), ("met", pa.binary()), ("again", pa.binary())]))

        for batch in batches:
            for text in batch.column(0):
                groups, places = anchors(known.of(text.as_py()), window)
                if len(places):
                    new = groups[places[np.append(True, places[1:] != places[:-1])]]
                    held.append(new)
                    size += len(new)
            if size > 2 * HELD_WINDOWS:
                yield sent()
                held, size = [], 0
        if held:
            yield sent()

    def merge(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(width, bool), np.zeros(width, bool)
        for part in parts:
            for met, again in zip(part.column("met"), part.column("again")):
                cells = np.frombuffer(met.as_buffer(), np.uint32)
                twice[cells[once[cells]]] = True
                once[cells] = True
                twice[np.frombuffer(again.as_buffer(), np.uint32)] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([key[1].as_py()], pa.int32()),
                                          pa.array([np.packbits(twice).tobytes()], pa.binary())], ["row", "slice", "cells"])

    merged = (texts.select("text").mapInArrow(count, "row int, slice int, met binary, again binary")
              .groupBy("row", "slice").applyInArrow(merge, "row int, slice int, cells binary"))
    sketch = np.zeros((2, slices, width // 8), np.uint8)
    for row in merged.toLocalIterator():
        sketch[row["row"], row["slice"]] = np.frombuffer(row["cells"], np.uint8)
    return sketch.reshape(2, -1)


def _candidates(sketch, window: int, bits: int, id_type: pa.DataType):
    """Emit the windows that the sketch estimates repeated.

    Windows that a task itself meets twice are settled at once: their runs
    are sent under a key of their own, and one of them stands for all to
    tell other tasks. So a passage in very many texts stays a few rows.
    ``place`` packs the first window, the number of windows and whether
    they are one occurrence or (2) known to be repeated.
    """
    names = ["first", "second", "id", "text_key", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = WordHashes(), sketch.value

        def repeated(hashes: np.ndarray) -> np.ndarray:
            found = np.ones(len(hashes), bool)
            for row, cells in zip(seen, _cells(hashes, bits)):
                cells = cells.astype(np.int64)
                found &= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
            return found

        def settle(ids: list, keys: list, held: list) -> Iterator[pa.RecordBatch]:
            first, second, doc, start = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((second, first))
            a, b = first[order], second[order]
            new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
            size = np.diff(np.append(np.flatnonzero(new), len(a)))
            shown = order[new]
            yield batch_of(ids, keys, first[shown], second[shown], doc[shown], start[shown], np.ones(len(shown), int), np.minimum(size, 2))
            local = np.sort(order[np.repeat(size > 1, size)])
            if len(local):
                d, s = doc[local], start[local]
                begin = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1)))
                length = np.diff(np.append(begin, len(d)))
                d, s = d[begin], s[begin]
                own = first[local][begin] ^ (np.array(keys, np.int64)[d].astype(np.uint64) * np.uint64(FACTORS[1]))
                yield batch_of(ids, keys, own, second[local][begin], d, s, length, np.full(len(d), 2))

        def batch_of(ids, keys, first, second, doc, start, size, times) -> pa.RecordBatch:
            at = pa.array(doc)
            return pa.RecordBatch.from_arrays([
                pa.array(first.view(np.int64)), pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                pa.array(ids, id_type).take(at), pa.array(keys, pa.int32()).take(at),
                pa.array(start.astype(np.int64) << 32 | size << 2 | times)], names)

        ids, keys, held, size = [], [], [], 0
        for batch in batches:
            for own_id, key, text in zip(*(batch.column(n) for n in ("id", "text_key", "text"))):
                words = known.of(text.as_py())
                groups, places = anchors(words, window)
                if not len(places):
                    continue
                start = np.flatnonzero(repeated(groups)[places])
                if len(start):
                    held.append((rolling(words, window, FACTORS[0])[start], rolling(words, window, FACTORS[1])[start],
                                 np.full(len(start), len(ids)), start))
                    ids.append(own_id.as_py())
                    keys.append(key.as_py())
                    size += len(start)
                if size > HELD_WINDOWS:
                    yield from settle(ids, keys, held)
                    ids, keys, held, size = [], [], [], 0
        if held:
            yield from settle(ids, keys, held)
    return run


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, most_bits: int = 30) -> DataFrame:
    """Remove every word that a repeated window covers.

    A window is repeated if its words also start anywhere else, in the same
    text or another. Output, one row per input row: ``id``, ``n_words``,
    ``n_removed`` and ``kept_text`` (the words that stay, joined by one
    space). A null text has no words; texts shorter than a window stay
    whole; of repeated rows, all lose what they repeat. Equal windows are
    told by 96 bits of hash. The sketch grows with the texts up to
    ``2 ** most_bits`` cells a row; a smaller one costs time, not results.
    """
    spark = docs.sparkSession
    texts = (docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
             .withColumn("text_key", F.hash("text")))  # tells apart texts that share an id or have none
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(most_bits, max(16, math.ceil(math.log2(max(1, size) / 16))))  # several cells for every anchor; 30 bits are 128 MB a row
    sketch = spark.sparkContext.broadcast(repeated_cells(texts, window, bits, slices=1 << max(6, bits - 20)))
    id_type = texts.schema["id"].dataType
    schema = T.StructType([T.StructField("first", T.LongType()), T.StructField("second", T.IntegerType()), T.StructField("id", id_type),
                           T.StructField("text_key", T.IntegerType()), T.StructField("place", T.LongType())])
    arrow_type = texts.select("id").limit(0).toArrow().schema.field("id").type
    found = (texts.select("id", "text_key", "text").mapInArrow(_candidates(sketch, window, bits, arrow_type), schema)
             .withColumn("total", F.sum(F.col("place").bitwiseAND(3)).over(Window.partitionBy("first", "second")))
             .where("total > 1")
             .groupBy("id", "text_key")
             .agg(F.collect_list("place").alias("runs")))

    @arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, runs):
            words = text.as_py().encode("utf-8").split()
            removed = 0
            total = len(words)
            if own.is_valid:
                packed = own.values.to_numpy()
                change = np.zeros(total + 1, np.int64)
                np.add.at(change, packed >> 32, 1)
                np.add.at(change, (packed >> 32) + (packed >> 2 & 0x3FFFFFFF) + window - 1, -1)
                stays = np.cumsum(change[:-1]) == 0
                removed = int(total - stays.sum())
                words = [words[k] for k in np.flatnonzero(stays)]
            rows.append((total, removed, b" ".join(words).decode("utf-8")))
        return pa.array([dict(zip(("n_words", "n_removed", "kept_text"), r)) for r in rows],
                        pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    own = texts["id"].eqNullSafe(found["id"]) & (texts["text_key"] == found["text_key"])
    return texts.join(found, own, "left").select(texts["id"], cut("text", "runs").alias("c")).select("id", "c.*")
