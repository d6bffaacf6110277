"""Text quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad. It
sees simple measures of the line and of the lines before and after it
(length, letters, symbols, repeated words and so on), and how often labels
follow each other. The quality of a text is the mean chance of its lines
to be good, each line weighted by its length.

Only whole texts have labels to learn from, so every line of an example
takes that of its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty

MEASURES = ["length", "words", "word_length", "capitals", "digits", "marks", "symbols", "distinct_words", "sentence_end", "repeated"]

# Kinds of bytes; letters include all non-ASCII bytes.
LETTER, CAPITAL, DIGIT, SPACE, MARK, SYMBOL = range(6)
BYTE_KINDS = np.array([SPACE if c in b" \t\n\v\f\r" else MARK if c in b".,;:?!'\"-()" else DIGIT if 48 <= c <= 57
                       else CAPITAL if 65 <= c <= 90 else LETTER if 97 <= c <= 122 or c >= 128 else SYMBOL for c in range(256)], np.uint8)

# Bytes of text that are measured at once; a longer text is measured alone.
SLICE_BYTES = 8 << 20


def measure_lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Measures of every line of all texts (a row per line), and each text's number of lines.

    Lines end at line feeds only; an empty text is one empty line.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    edges = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
    feeds = np.flatnonzero(data == 10)
    text_of = np.searchsorted(edges, feeds, "right") - 1
    owner = np.append(np.arange(len(texts)), text_of)
    starts, ends = np.append(edges[:-1], feeds + 1), np.append(edges[1:], feeds)
    starts, ends = starts[np.lexsort((starts, owner))], ends[np.lexsort((ends, owner))]
    kinds = BYTE_KINDS[data]

    def within(mask: np.ndarray) -> np.ndarray:
        reached = np.append(0, np.cumsum(mask, dtype=np.int32))
        return (reached[ends] - reached[starts]).astype(np.float32)

    length = (ends - starts).astype(np.float32)
    size = np.maximum(length, 1)
    capitals, digits, marks, symbols, spaces = (within(kinds == k) / size for k in (CAPITAL, DIGIT, MARK, SYMBOL, SPACE))
    words, distinct, repeated = (np.zeros(len(starts), np.float32) for _ in range(3))
    k = 0
    for text in texts:
        seen = set()
        for line in text.split(b"\n"):
            found = line.split()
            words[k], distinct[k], repeated[k] = len(found), len(set(found)), line in seen
            seen.add(line)
            k += 1
    last = np.where(length > 0, kinds[np.maximum(ends - 1, 0)] == MARK, False) if len(data) else np.zeros(len(starts), bool)
    some = np.maximum(words, 1)
    lines = np.column_stack([np.log1p(length), np.log1p(words), length * (1 - spaces) / some, capitals, digits, marks, symbols,
                             distinct / some, last, repeated]).astype(np.float32)
    return lines, np.bincount(owner, minlength=len(texts))


def chances(scores: np.ndarray, sizes: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, by the forward-backward algorithm, and the expected number of label pairs.

    ``scores`` speak for good against bad, ``sizes`` are the texts' numbers
    of lines, ``follow[i, j]`` speaks for label j after i. All texts advance
    together, line by line.
    """
    first = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    first, falling = first[order], sizes[order]
    active = np.searchsorted(-falling, -np.arange(1, falling[0] + 1 if len(falling) else 1), "right")
    own = np.column_stack([np.zeros(len(scores)), scores])
    ahead, back = own.copy(), np.zeros_like(own)
    for t in range(1, len(active)):
        at = first[:active[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + follow[0], ahead[at - 1, 1:] + follow[1])
        ahead[at] -= ahead[at].max(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        reach = own[at] + back[at]
        back[at - 1] = np.logaddexp(follow[:, 0] + reach[:, :1], follow[:, 1] + reach[:, 1:])
        back[at - 1] -= back[at - 1].max(axis=1, keepdims=True)
    odds = ahead + back
    good = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -700, 700)))
    after = np.ones(len(scores), bool)
    after[first] = False
    at = np.flatnonzero(after)
    pairs = ahead[at - 1][:, :, None] + follow + (own[at] + back[at])[:, None, :]
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    return good, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


class LineField:
    """The trained field: cut points of the measures, a weight for each range of each measure, and label pairs."""

    def __init__(self, lines: np.ndarray, ranges: int = 12):
        cuts = np.linspace(0, 1, ranges + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, cuts)) if len(lines) else np.zeros(0) for column in lines.T]
        self.weights = np.zeros((3, lines.shape[1], ranges))  # for the line before, the line itself, the one after
        self.follow = np.zeros((2, 2))
        self.bias = 0.0

    def ranges(self, lines: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, column, "right") for c, column in zip(self.cuts, lines.T)])

    def scores(self, ranges: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        before, own, after = (w[np.arange(w.shape[0]), ranges].sum(axis=1) for w in self.weights)
        inner = np.ones(len(ranges), bool)
        inner[np.cumsum(sizes) - sizes] = False  # the first line of a text has none before it
        at = np.flatnonzero(inner)
        total = own + self.bias
        total[at] += before[at - 1]
        total[at - 1] += after[at]
        return total

    def fit(self, lines: np.ndarray, sizes: np.ndarray, good: np.ndarray, rounds: int = 120, penalty: float = 1.0) -> None:
        """Raise the likelihood of the examples' labels by gradient steps with a step size per weight."""
        ranges, label = self.ranges(lines), np.repeat(good.astype(float), sizes)
        inner = np.ones(len(ranges), bool)
        inner[np.cumsum(sizes) - sizes] = False
        at = np.flatnonzero(inner)
        columns, width = np.arange(lines.shape[1]), self.weights.shape[2]
        flat = (ranges + columns * width)
        seen = np.zeros((2, 2))
        np.add.at(seen, (label[at].astype(int), label[at].astype(int)), 1)

        def by_range(rows: np.ndarray, error: np.ndarray) -> np.ndarray:
            return np.bincount(flat[rows].ravel(), np.repeat(error, len(columns)), len(columns) * width).reshape(len(columns), width)

        values = [self.weights, self.follow, np.array([self.bias])]
        speed, spread = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, rounds + 1):
            chance, pairs = chances(self.scores(ranges, sizes), sizes, self.follow)
            error = label - chance
            slopes = [np.stack([by_range(at - 1, error[at]), by_range(np.arange(len(ranges)), error), by_range(at, error[at - 1])]) - penalty * self.weights,
                      seen - pairs - penalty * self.follow, np.array([error.sum()])]
            for value, slope, v, s in zip(values, slopes, speed, spread):
                v += 0.1 * (slope - v)
                s += 0.01 * (slope ** 2 - s)
                value += 0.1 * (v / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
            self.bias = float(values[2][0])

    def quality(self, lines: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Mean chance of each text's lines to be good, weighted by their length."""
        chance, _ = chances(self.scores(self.ranges(lines), sizes), sizes, self.follow)
        weight, text_of = np.expm1(lines[:, 0]) + 1, np.repeat(np.arange(len(sizes)), sizes)
        return np.bincount(text_of, chance * weight, len(sizes)) / np.bincount(text_of, weight, len(sizes))


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py())
        size += len(held[-1])
        if size >= SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          examples: int = 8000) -> LineField:
    """Fit the field on at most ``examples`` labelled documents, chosen evenly by a hash of the id.

    Only the lines' measures reach the driver. Rows without a label or id
    are left out. Without examples of both labels every line gets their share.
    """
    @arrow_udf("struct<lines: binary, size: int>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure_lines([t])[0] for part in _slices(texts) for t in part]
        return pa.StructArray.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), pa.array([len(r) for r in rows], pa.int32())], ["lines", "size"])

    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
              .where("id IS NOT NULL AND good IN (0, 1)").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(examples))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "good", measured("text").alias("m")).select("id", "good", "m.*").toPandas()
    rows = rows.sort_values(["id", "lines"])
    lines = np.frombuffer(b"".join(rows["lines"]), np.float32).reshape(-1, len(MEASURES))
    field, sizes = LineField(lines), rows["size"].to_numpy(np.int64)
    if rows["good"].nunique() > 1:
        field.fit(lines, sizes, rows["good"].to_numpy())
    elif len(rows):
        field.bias = 4.0 * (2 * rows["good"].iloc[0] - 1)
    return field


def text_quality(field: LineField, docs: DataFrame, text: str | Column) -> Column:
    """Quality of a text column from 0 to 1; null counts as empty, and an empty text is one empty line."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        found = [shared.value.quality(*measure_lines(part)) for part in _slices(texts)]
        return pa.array(np.concatenate([*found, np.zeros(0)]), pa.float64())

    return of(text_or_empty(text))
