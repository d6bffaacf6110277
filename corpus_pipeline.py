"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, root): the documents that the stage before
it kept, and the folder of the other tables. Its result is written as
Parquet and read again as the next stage's documents, so a lost executor
never costs more than one stage. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmframe.llm import decontamination, exact_dedup, jobs, sentencepiece_codec, simhash, toxicity
from crmframe.llm.common import read_table
from crmframe.session import checkpoint_root, new_run_id


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    labels = read_table(spark, root, "labels").where(toxicity.training_rows())
    index = toxicity.build_index(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), toxicity.toxicity(index, docs, "text").alias("found"))
    return scored.where(F.col("found.score") < jobs.TOXIC_FROM).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of linked SimHash fingerprints."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark; items of up to four words drop none."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"), least_words=5)


def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Ids and source spans of the pieces of every document."""
    return (sentencepiece_codec.encode_documents(docs, jobs.tokenizer_file())
            .select(F.col("id").alias("doc_id"), "pieces.*"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the encoded documents."""
    folder = f"{checkpoint_root(spark)}/crmframe/corpus/{new_run_id()}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}.parquet"
        stage(spark, docs, root).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
