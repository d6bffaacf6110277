"""The corpus operators applied to the tables of a folder.

Every job takes (spark, root), reads ``<root>/<table>.parquet`` and returns
one row per document or page (or per finding) with ids and digests, small
enough to compare between runs.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crmframe.llm import decontamination, exact_dedup, line_quality, personal_data, simhash, substring_dedup, toxicity
from crmframe.llm.common import read_table
from crmframe.llm.main_text import main_text
from crmframe.llm.sentencepiece_codec import codec, encode, read_model
from crmframe.llm.source_divergence import source_divergence
from crmframe.llm.token_alignment import Alignment, token_links
from crmframe.llm.token_counts import token_count

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that the setting TOKENIZER_DIR names."""
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    found = exact_dedup.copy_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copies(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return (decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
            .withColumnRenamed("id", "doc_id"))


def sentencepiece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, decoded again; both as digests."""
    model_file = tokenizer_file()
    model = spark.sparkContext.broadcast(read_model(model_file))

    @arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string, covered: boolean>")
    def digests(pieces: pa.Array) -> pa.Array:
        own, rows = codec(model.value), []
        for piece in pieces:
            ids, starts, ends = (piece[k].values.to_numpy() for k in ("ids", "starts", "ends"))
            text = own.decode(ids.tolist())
            rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                         hashlib.sha256(text.encode("utf-8")).hexdigest(), bool(np.all(starts[1:] <= ends[:-1]))))
        names = ["n_tokens", "ids_sha256", "decoded_sha256", "covered"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.bool_()))]
                                          if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string(), pa.bool_())], names)

    # Both functions run in one Python process, so the pieces don't leave it.
    found = read_table(spark, root, "documents").select("doc_id", digests(encode(spark, "text", model_file)).alias("d"))
    return found.select("doc_id", "d.*")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = toxicity.build_index(docs, read_table(spark, root, "labels").where(toxicity.training_rows()))
    scored = docs.select("doc_id", (~toxicity.training_rows()).alias("held_out"), toxicity.toxicity(index, docs, "text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "found.evidence")


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", token_count(spark, "text", tokenizer_file()).alias("n_tokens"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document.

    The counts and ``base_sha256`` cover what the fixed patterns find;
    ``spans`` also has what the model adds.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    field = personal_data.train(personal_data.labelled_examples())
    found = docs.select("doc_id", personal_data.personal_data(spark, "text", field).alias("found"))
    base = F.filter("found", lambda s: ~s["learned"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    found = substring_dedup.remove_repeated(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = read_table(spark, root, "pages").select("page_id", "url", main_text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def differing_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and which terms mark them."""
    return source_divergence(read_table(spark, root, "documents"))


@lru_cache(maxsize=4)
def _numbers(upto: int, mark: str) -> np.ndarray:
    """The numbers below ``upto`` as texts, each followed by ``mark``."""
    return np.array([f"{k}{mark}" for k in range(upto)], object)


def groups_text(found: Alignment) -> str:
    """The ids of an alignment's groups, as in ``a1,a2|b1;a3|b2,b3``."""
    if not len(found.a_ends):
        return ""
    parts = np.empty(len(found.a_ids) + len(found.b_ids), object)
    a_sizes, b_sizes = np.diff(found.a_ends, prepend=0), np.diff(found.b_ends, prepend=0)
    # The ids of A come after the groups before, those of B after their own group's A ids too.
    a_places = np.arange(len(found.a_ids)) + np.repeat(found.b_ends - b_sizes, a_sizes)
    b_places = np.arange(len(found.b_ids)) + np.repeat(found.a_ends, b_sizes)
    for ids, places, ends, mark in ((found.a_ids, a_places, found.a_ends - 1, "|"), (found.b_ids, b_places, found.b_ends - 1, ";")):
        parts[places] = _numbers(1 << 17, ",")[ids]
        parts[places[ends]] = _numbers(1 << 17, mark)[ids[ends]]
    return "".join(parts)[:-1]


def _groups_digest(found: Alignment) -> str:
    text = groups_text(found)
    return text and hashlib.sha256(text.encode()).hexdigest()


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document; the groups as a digest."""
    found = token_links(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file(), describe=_groups_digest)
    return found.select(F.col("id").alias("doc_id"), *found.columns[1:-1], F.col("described").alias("groups_sha256"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    field = line_quality.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), line_quality.text_quality(field, docs, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
