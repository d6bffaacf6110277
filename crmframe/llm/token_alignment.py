"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

The first tokenizer (A) has a byte-level vocabulary, the second (B) is a
SentencePiece model. Where a token of A and one of B end at the same byte, the
text is cut: the tokens between two cuts are a group, and the two that end
at a cut are linked. How often two ids are linked tells which ids of A a B id
can be exchanged for.

Most groups are one token of each kind with the same bytes. A table made in
advance gives that B id for every A id, so such links are counted in vectors
of the vocabulary's length. Only the pairs of all other groups are counted
and looked up by shuffling.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import broadcast_up_to, text_or_empty
from crmframe.llm.sentencepiece_codec import SPACE, read_model
from crmframe.session import checkpoint_root, new_run_id

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pairs of ids that are broadcast at most; beyond, Spark shuffles.
BROADCAST_ROWS = 1_000_000

# Tokens in one batch of results.
BATCH_TOKENS = 1 << 20


class Alignment(NamedTuple):
    """Tokens of a text and, for each group, how many tokens of each kind end with it or before."""
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


NOTHING = Alignment(*(np.zeros(0, np.int64) for _ in range(4)))


def byte_letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, as a map back to bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, vocabulary: bytes, model: bytes):
        spec = json.loads(vocabulary)
        ranks, letters = spec["model"]["vocab"], byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ids = {bytes(letters[c] for c in token): k for token, k in ranks.items() if token not in special}
        merged = [ranks["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in spec["model"]["merges"]]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("the vocabulary must be byte-level, its ids in the order of the merges")
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_bytes = dict.fromkeys(range(max(ids.values()) + 1), b"") | {k: token for token, k in ids.items()}
        self.a_bytes = [a_bytes[k] for k in range(len(a_bytes))]
        pieces = range(self.second.get_piece_size())
        self.b_bytes = [bytes([int(self.second.id_to_piece(k)[3:-1], 16)]) if self.second.is_byte(k)
                        else self.second.id_to_piece(k).replace(SPACE, " ").encode() for k in pieces]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        # A byte can also be a piece of its own; the piece is the one that texts are encoded with.
        usual = {self.b_bytes[k]: k for k in sorted(pieces, key=self.second.is_byte, reverse=True)
                 if not (self.second.is_control(k) or self.second.is_unknown(k))}
        self.twins = np.array([usual.get(x, -1) for x in self.a_bytes])

    def align(self, text: str) -> Alignment:
        """Tokens and groups of a text after a space; nothing if either tokenizer changes the text."""
        if not text:
            return NOTHING
        spaced = " " + text
        source = spaced.encode("utf-8")
        a, b = self.first.encode_ordinary(spaced), self.second.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, b)) != source or b"".join(map(self.a_bytes.__getitem__, a)) != source:
            return NOTHING
        a, b = np.array(a), np.array(b)
        a_reach, b_reach = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        place = np.searchsorted(b_reach, a_reach)
        cut = np.flatnonzero(b_reach[place] == a_reach)
        return Alignment(a, b, cut + 1, place[cut] + 1)

    def links(self, found: Alignment) -> tuple[np.ndarray, np.ndarray]:
        """A ids linked in groups of two tokens with equal bytes, and pairs of all other links, A id in the upper half."""
        a, b = found.a_ids[found.a_ends - 1], found.b_ids[found.b_ends - 1]
        single = (np.diff(found.a_ends, prepend=0) == 1) & (np.diff(found.b_ends, prepend=0) == 1)
        exact = single & (self.twins[a] == b)
        return a[exact], a[~exact] << 32 | b[~exact]


@lru_cache(maxsize=2)
def aligner(vocabulary: bytes, model: bytes) -> Aligner:
    """The aligner of two serialised tokenizers, made once per Python process."""
    return Aligner(vocabulary, model)


def _lists(values: list[np.ndarray], dtype: str) -> pa.ListArray:
    offsets = np.append(0, np.cumsum([len(v) for v in values]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*values, np.zeros(0, dtype)]).astype(dtype)))


def _link_rows(own: Aligner, ids: pa.Array, found: list[Alignment], described: list[str | None]) -> pa.RecordBatch:
    exact, other = zip(*(map(lambda x: np.unique(x, return_counts=True), own.links(f)) for f in found))
    columns = {"id": ids, "n_a": pa.array([len(f.a_ids) for f in found]), "n_b": pa.array([len(f.b_ids) for f in found]),
               "n_groups": pa.array([len(f.a_ends) for f in found]), "described": pa.array(described, pa.string()),
               "exact_a": _lists([x[0] for x in exact], "i4"), "exact_n": _lists([x[1] for x in exact], "i4"),
               "other_a": _lists([x[0] >> 32 for x in other], "i4"), "other_b": _lists([x[0] & 0xFFFFFFFF for x in other], "i4"),
               "other_n": _lists([x[1] for x in other], "i4")}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


LINKS = ("n_a long, n_b long, n_groups long, described string, exact_a array<int>, exact_n array<int>, "
         "other_a array<int>, other_b array<int>, other_n array<int>")


def _exact_counts(links: DataFrame, size: int) -> np.ndarray:
    """How often each A id is linked to the B id of the same bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            np.add.at(total, batch["exact_a"].flatten().to_numpy(), batch["exact_n"].flatten().to_numpy())
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int32)), pa.array(total[ids])], ["a", "n"])

    rows = links.select("exact_a", "exact_n").mapInArrow(count, "a int, n long").groupBy("a").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(size, np.int64)
    for row in rows:  # at most one for each entry of the vocabulary
        total[row.a] = row.n
    return total


def token_links(docs: DataFrame, vocabulary_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                describe: Callable[[Alignment], str] | None = None) -> DataFrame:
    """How the tokens of every document correspond, measured by links in the whole corpus.

    Output, one row per input row: ``id``; ``n_a``, ``n_b``, ``n_groups``;
    ``n_links``; ``n_best``, links to the A id that their B id is linked to
    most often (ties included); ``count_sum``, over its links, how often the
    two ids are linked in the corpus; ``described``, the result of
    ``describe`` for the document's alignment (null without one).

    Texts that are null or empty or that a tokenizer does not give back
    byte for byte have no tokens and count 0. Repeated rows count each time.
    An empty table gives an empty result. The links are written once to the
    shared work folder, as they are read again after all were counted.
    """
    spark = docs.sparkSession
    files = read_model(vocabulary_file), read_model(model_file)
    shared, own = spark.sparkContext.broadcast(files), aligner(*files)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for batch in batches:
            start, held, described, tokens = 0, [], [], 0
            for k, text in enumerate(batch["text"]):
                held.append(own.align(text.as_py()))
                described.append(describe(held[-1]) if describe else None)
                tokens += len(held[-1].a_ids)
                if tokens >= BATCH_TOKENS or k + 1 == batch.num_rows:
                    yield _link_rows(own, batch["id"].slice(start, len(held)), held, described)
                    start, held, described, tokens = k + 1, [], [], 0

    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    folder = f"{checkpoint_root(spark)}/crmframe/alignment/{new_run_id()}"
    (texts.mapInArrow(align, f"id {texts.schema['id'].dataType.simpleString()}, {LINKS}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    links = spark.read.parquet(folder)

    exact = _exact_counts(links, len(own.a_bytes))
    pair = F.shiftleft(F.col("p.other_a").cast("long"), 32).bitwiseOR(F.col("p.other_b"))
    others = (links.select("row", F.explode(F.arrays_zip("other_a", "other_b", "other_n")).alias("p"))
              .select("row", pair.alias("pair"), F.col("p.other_n").alias("n")))
    counts = others.groupBy("pair").agg(F.sum("n").alias("count")).checkpoint()
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    highest = np.zeros(len(own.b_bytes), np.int64)
    for row in counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("count")).collect():  # one for each entry at most
        highest[row.b] = row["count"]
    known = own.twins >= 0
    np.maximum.at(highest, own.twins[known], exact[known])
    best_exact = known & (exact == highest[own.twins])
    tables = spark.sparkContext.broadcast((exact, best_exact))

    @arrow_udf("struct<links: long, best: long, total: long>")
    def exact_sums(ids: pa.Array, numbers: pa.Array) -> pa.Array:
        exact, best = tables.value
        sums = [np.zeros(len(ids), np.int64) for _ in range(3)]
        row = np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy(zero_copy_only=False))
        a, n = ids.flatten().to_numpy(), numbers.flatten().to_numpy().astype(np.int64)
        for out, value in zip(sums, (n, n * best[a], n * exact[a])):
            np.add.at(out, row, value)
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["links", "best", "total"])

    tops = spark.createDataFrame([(k, int(n)) for k, n in enumerate(highest) if n], "b int, top long")
    judged = (counts.withColumn("b", b_id).join(F.broadcast(tops), "b")
              .select("pair", "count", (F.col("count") == F.col("top")).cast("int").alias("best")).checkpoint())
    other_sums = (others.join(broadcast_up_to(judged, BROADCAST_ROWS), "pair")
                  .groupBy("row").agg(F.sum("n").alias("links"), F.sum(F.col("n") * F.col("best")).alias("best"),
                                      F.sum(F.col("n") * F.col("count")).alias("total")))
    summed = lambda name: (F.col(f"exact.{name}") + F.coalesce(F.col(f"other.{name}"), F.lit(0)))
    return (links.select("row", "id", "n_a", "n_b", "n_groups", "described", exact_sums("exact_a", "exact_n").alias("exact"))
            .join(other_sums.select("row", F.struct("links", "best", "total").alias("other")), "row", "left")
            .select("id", "n_a", "n_b", "n_groups", summed("links").alias("n_links"), summed("best").alias("n_best"),
                    summed("total").alias("count_sum"), "described"))
