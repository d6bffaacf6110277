"""Toxicity scores from the most similar labelled examples.

A text is scored by its nearest labelled examples under TF-IDF cosine
similarity: each of them votes with its label, weighted by how near it is,
and the nearest ones are returned as evidence.

The terms are words and word beginnings that tell the two labels apart,
plus one term that counts all other words, so that a single rude word
weighs less in a long text. The inverted index keeps, for every term and
block of examples, the largest weight: blocks that cannot hold a nearer
example than those found already are skipped, so the search is exact.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty

WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
REST = 0  # the term of all words that carry no other term


def word_terms(word: str) -> list[str]:
    """The candidate terms of a lower-cased word: itself and its beginnings."""
    return [f"{word}.", *(word[:n] for n in STEM_LENGTHS if len(word) > n)]


class KnownWords(dict):
    """The terms of each word, looked up once per word."""

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > 300_000:
            self.clear()
        own = self[word] = tuple(self.terms[t] for t in word_terms(word) if t in self.terms)
        return own


class ExampleIndex:
    """Labelled examples as an inverted index in blocks.

    ``weights`` has a row per term and a column per example, each example
    scaled to length 1.
    """

    def __init__(self, terms: dict[str, int], idf: np.ndarray, texts: list[str], labels: np.ndarray, ids: list,
                 block: int = 64, neighbours: int = 15):
        self.terms, self.idf, self.labels, self.ids = terms, idf, labels, ids
        self.known, self.neighbours = KnownWords(terms), neighbours
        blocks = -(-max(1, len(texts)) // block)
        weights = np.zeros((len(idf), blocks * block), np.float32)
        for k, text in enumerate(texts):
            at, weight = self.vector(text)
            weights[at, k] = weight
        self.weights = weights.reshape(len(idf), blocks, block)
        self.peaks = self.weights.max(axis=2)
        self.calibration = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        self._calibrate(texts)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": KnownWords(self.terms)}

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights, scaled to length 1."""
        found = list(map(self.known.__getitem__, WORD.findall(text.lower())))
        count = Counter(chain.from_iterable(found))
        if not count:
            return np.zeros(0, int), np.zeros(0, np.float32)
        count[REST] = found.count(())
        at = np.fromiter(count, int, len(count))
        weight = np.log1p(np.fromiter(count.values(), np.float32, len(count))) * self.idf[at]
        return at, (weight / np.linalg.norm(weight)).astype(np.float32)

    def nearest(self, text: str, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples, nearest first.

        Equally near examples come in the order of the index; examples that
        share no term with the text are never near, nor is ``without``.
        """
        at, weight = self.vector(text)
        if not len(at):
            return np.zeros(0, int), np.zeros(0, np.float32)
        size = self.weights.shape[2]
        bounds = weight @ self.peaks[at]
        order = np.argsort(-bounds, kind="stable")
        places, near = np.zeros(0, int), np.zeros(0, np.float32)
        # The most promising blocks first, then all that may still hold a nearer example.
        for part in (order[:4], order[4:]):
            worst = near[-1] - 1e-6 if len(near) == self.neighbours else 0
            part = part[bounds[part] > worst]
            if not len(part):
                break
            similar = np.tensordot(weight, self.weights[at[:, None], part], 1).ravel()
            own = (part[:, None] * size + np.arange(size)).ravel()
            similar[own == without] = 0
            able = similar > worst
            places, near = np.append(places, own[able]), np.append(near, similar[able])
            best = np.lexsort((places, -near))[:self.neighbours]
            places, near = places[best], near[best]
        return places, near

    def vote(self, text: str, without: int = -1) -> tuple[float, np.ndarray]:
        """Share of toxic votes, each weighted by nearness, and the voters."""
        places, near = self.nearest(text, without)
        votes = near.astype(float) ** 4
        return float(votes @ self.labels[places] / (0.05 + votes.sum())), places

    def _calibrate(self, texts: list[str]) -> None:
        """Learn which share of examples with about so many toxic votes are toxic.

        Every example is voted on by the others; pooling neighbouring
        values until the shares rise with the votes gives the curve.
        """
        votes = np.array([self.vote(t, k)[0] for k, t in enumerate(texts)])
        pools: list[list[float]] = []  # sum of labels, number, sum of votes
        for k in np.argsort(votes, kind="stable"):
            pools.append([self.labels[k], 1, votes[k]])
            while len(pools) > 1 and (pools[-2][2] / pools[-2][1] == pools[-1][2] / pools[-1][1]
                                      or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
        if pools:
            toxic, number, vote = np.array(pools).T
            self.calibration = vote / number, toxic / number

    def score(self, text: str) -> tuple[float, list[int]]:
        """The chance of a toxic label, and the ids of the nearest examples."""
        vote, places = self.vote(text)
        calibrated = float(np.interp(vote, *self.calibration))
        return 0.98 * calibrated + 0.02 * vote, [self.ids[k] for k in places[:3]]  # the votes order equal chances


def sample_examples(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` labelled documents of either label, evenly by a hash of the id."""
    order = F.xxhash64("id")
    parts = [labels.where(F.col("toxic") == y).orderBy(order, "id").limit(per_label) for y in (0, 1)]
    return (parts[0].union(parts[1]).join(docs, "id").select("id", "text", "toxic").orderBy("id"))


def build_index(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "toxic", per_label: int = 4000, max_terms: int = 600) -> ExampleIndex:
    """Fit the index on a bounded sample of labelled documents.

    ``per_label`` bounds the examples of each label and so what reaches the
    driver. Rows without a label or id are left out. Document frequencies
    are counted over all documents.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["id"]))
    rows = sample_examples(texts, marked, per_label).toPandas()
    labels_of = rows["toxic"].to_numpy(float)
    presence = [Counter(), Counter()]
    for text, toxic in zip(rows["text"], rows["toxic"]):
        presence[toxic].update({t for w in set(WORD.findall(text.lower())) for t in word_terms(w)})
    of_each = [max(1.0, float((labels_of == y).sum())) for y in (0, 1)]

    def gain(term: str) -> float:
        toxic = (presence[1][term] + 0.5) / (of_each[1] + 1)
        clean = (presence[0][term] + 0.5) / (of_each[0] + 1)
        return presence[1][term] * np.log(toxic / clean) if toxic > 3 * clean else 0.0

    gains = {t: g for t, n in presence[1].items() if n >= 3 and (g := gain(t)) > 0}
    chosen = sorted(gains, key=lambda t: (-gains[t], t))[:max_terms]
    terms = {t: k + 1 for k, t in enumerate(sorted(chosen))}
    idf = np.ones(len(terms) + 1)
    total, found = document_frequencies(texts, terms)
    for term, n in found.items():
        idf[term] = np.log((1 + total) / (1 + n)) + 1
    return ExampleIndex(terms, idf, list(rows["text"]), labels_of, rows["id"].tolist())


def document_frequencies(texts: DataFrame, terms: dict[str, int]) -> tuple[int, dict[int, int]]:
    """Number of documents, and in how many of them each term occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, rows = KnownWords(terms), Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                words = set(WORD.findall(text.as_py().lower()))
                seen.update(set(chain.from_iterable(map(known.__getitem__, words))))
            rows += batch.num_rows
        seen[-1] = rows
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int32()), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

    rows = texts.select("text").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row.term: row.n for row in rows}
    return found.pop(-1, 0), found


def toxicity(index: ExampleIndex, docs: DataFrame, text: str | Column) -> Column:
    """``score`` and ``evidence`` (ids of the nearest examples) of a text column.

    A null text counts as empty. A text without any of the index's terms
    has no near example and gets the prior.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @arrow_udf("struct<score: double, evidence: array<long>>")
    def of(texts: pa.Array) -> pa.Array:
        own = shared.value
        found = [own.score(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()),
                                           pa.array([f[1] for f in found], pa.list_(pa.int64()))], ["score", "evidence"])

    return of(text_or_empty(text))


def training_rows(id_col: str = "doc_id") -> Column:
    """True for ids that may be learnt from; a third of all ids is held out."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) != 1
