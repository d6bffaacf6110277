"""Personal data in texts: fixed patterns, and spans that a trained model adds.

The patterns for e-mail addresses, IP addresses, payment cards and phone
numbers are exact. A linear-chain conditional random field over the shapes
of words then labels every run of words with digits or at signs, and finds
what is written a little differently. It is trained on a small table that
was labelled by hand and holds forms that the patterns miss, and decoded by Viterbi for many runs at a time. What the patterns
find always stays; the model only adds spans beside them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty
from crmframe.llm.personal_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # place of the kind in KINDS, start, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Works outwards from each at sign, so long runs of letters cost nothing."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
        end = max(end, 0)
    return spans


def _is_card(found: str) -> bool:
    digits = _NOT_DIGITS.sub("", found)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(found: str) -> bool:
    parts = [p.lstrip("0") or "0" for p in found.split(".")]
    return all(len(p) <= 3 and int(p) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and then by place."""
    spans = _emails(text)
    spans += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and _is_card(m[0])]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return spans


# A word with a digit or an at sign.
_TELLING = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_SHAPE = re.compile(r"(?P<digits>[0-9]+)|(?P<letters>[^\W\d_]+)")
_FOUR = re.compile(r"[0-9]{1,3}([.-])[0-9]{1,3}\1[0-9]{1,3}\1[0-9]{1,3}")
_ZERO = re.compile(r"0[0-9]{2}")
_SEPARATORS = str.maketrans("", "", "-./")
_EDGES = "\"'<>[]{}*#%&$|=,;:!?"


def word_shape(word: str) -> str:
    """The word with letters and digits replaced by their kind and number.

    Long numbers also tell whether their check digit is right, numbers of
    three or more digits whether they start with 0, and four short numbers
    with dots or hyphens whether they can be an IP address.
    """
    return _usual_shape(word) if len(word) <= 64 else _shape(word)


def _shape(word: str) -> str:
    word = word.strip(_EDGES).rstrip(".")
    shape = _SHAPE.sub(lambda m: f"{len(m['digits'])}" if m["digits"] else "x", word)
    digits = word.translate(_SEPARATORS)
    if digits.isascii() and digits.isdigit() and len(digits) >= 13:
        shape += "+" if passes_luhn(digits) else "-"
    elif four := _FOUR.fullmatch(word):
        shape = f"four{four[1]}{_is_ip(word.replace('-', '.'))}"
    elif _ZERO.match(word):
        shape = f"0{shape}"
    return shape


_usual_shape = lru_cache(maxsize=100_000)(_shape)  # long words are not kept


def runs(text: str) -> list[list[re.Match]]:
    """Runs of neighbouring words that have a digit or an at sign."""
    out: list[list[re.Match]] = []
    for word in _TELLING.finditer(text):
        if out and text[out[-1][-1].end():word.start()].isspace():
            out[-1].append(word)
        else:
            out.append([word])
    return out


class ShapeField:
    """A linear-chain conditional random field; label 0 is no personal data, the others are KINDS + 1."""

    def __init__(self, shapes: list[str]):
        self.shapes = {s: k + 1 for k, s in enumerate(shapes)}  # 0: not seen in training, or no neighbour
        states = len(KINDS) + 1
        self.emit = np.zeros((3, len(shapes) + 1, states))       # own shape, the one before, the one after
        self.move = np.zeros((states, states))

    def number(self, words: list[str]) -> list[int]:
        return [self.shapes.get(word_shape(w), 0) for w in words]

    def _padded(self, sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(s) for s in sequences])
        ids = np.zeros((len(sequences), sizes.max() + 2), int)
        for k, s in enumerate(sequences):
            ids[k, 1:len(s) + 1] = s
        return ids, np.arange(sizes.max()) < sizes[:, None]

    def _emissions(self, ids: np.ndarray) -> np.ndarray:
        return self.emit[0][ids[:, 1:-1]] + self.emit[1][ids[:, :-2]] + self.emit[2][ids[:, 2:]]

    def fit(self, sequences: list[list[int]], labels: list[list[int]], rounds: int = 120, rate: float = 0.2, decay: float = 1e-3) -> None:
        """Maximise the likelihood of the labels by gradient steps over all sequences."""
        ids, real = self._padded(sequences)
        gold = self._padded(labels)[0][:, 1:-1]
        states = np.eye(self.move.shape[0])
        steps = [np.zeros_like(self.emit), np.zeros_like(self.move)]
        for _ in range(rounds):
            scores = self._emissions(ids)
            forward, back = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, scores.shape[1]):
                new = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.move, axis=1) + scores[:, t]
                forward[:, t] = np.where(real[:, t, None], new, forward[:, t - 1])
            for t in range(scores.shape[1] - 2, -1, -1):
                new = np.logaddexp.reduce(self.move + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], new, 0)
            norm = np.logaddexp.reduce(forward[:, -1], axis=1)
            error = (states[gold] - np.exp(forward + back - norm[:, None, None])) * real[:, :, None]
            emit = np.zeros_like(self.emit)
            for k, own in enumerate((ids[:, 1:-1], ids[:, :-2], ids[:, 2:])):
                np.add.at(emit[k], own, error)
            both = np.exp(forward[:, :-1, :, None] + self.move + (scores + back)[:, 1:, None, :] - norm[:, None, None, None])
            seen = states[gold[:, :-1]][..., :, None] * states[gold[:, 1:]][..., None, :]
            move = ((seen - both) * real[:, 1:, None, None]).sum(axis=(0, 1))
            for weights, gradient, squares in zip((self.emit, self.move), (emit, move), steps):
                gradient = gradient - decay * weights
                squares += gradient ** 2
                weights += rate * gradient / np.sqrt(squares + 1e-8)

    def decode(self, sequences: list[list[int]], cells: int = 200_000) -> list[np.ndarray]:
        """The most likely labels of each sequence; similar lengths are decoded together."""
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
        while order:
            size = max(1, cells // len(sequences[order[0]]))
            part, order = order[:size], order[size:]
            ids, real = self._padded([sequences[k] for k in part])
            scores = self._emissions(ids)
            best, via = scores[:, 0], np.zeros(scores.shape, np.int8)
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.move
                stay = ~real[:, t, None]
                via[:, t] = np.where(stay, np.arange(paths.shape[1]), paths.argmax(axis=1))
                best = np.where(stay, best, paths.max(axis=1) + scores[:, t])
            state = best.argmax(axis=1)
            labels = np.zeros(real.shape, int)
            for t in range(real.shape[1] - 1, -1, -1):
                labels[:, t] = state
                state = via[np.arange(len(part)), t, state]
            for k, own, mask in zip(part, labels, real):
                out[k] = own[mask]
        return out


_MARK = re.compile(r"\{(" + "|".join(KINDS) + r"):([^}]*)\}")


def labelled_examples(marked: str = EXAMPLES) -> list[tuple[str, list[Span]]]:
    """Texts and their spans from lines in which spans are marked as ``{kind:text}``."""
    out = []
    for line in marked.strip().splitlines():
        text, spans, end = "", [], 0
        for mark in _MARK.finditer(line):
            text += line[end:mark.start()]
            spans.append((KINDS.index(mark[1]), len(text), len(text) + len(mark[2])))
            text, end = text + mark[2], mark.end()
        out.append((text + line[end:], spans))
    return out


def train(labelled: Iterable[tuple[str, list[Span]]], longest: int = 50) -> ShapeField:
    """Fit the field on a small table of texts and their spans (kind number, start, end)."""
    sequences, labels = [], []
    for text, spans in labelled:
        for run in runs(text):
            words = run[:longest]
            sequences.append([word_shape(w[0]) for w in words])
            labels.append([next((k + 1 for k, start, end in spans if start < w.end() and w.start() < end), 0) for w in words])
    field = ShapeField(sorted({s for run in sequences for s in run}))
    if sequences:
        # Shapes that no example shows are no personal data by themselves: as many unknown words are added as there are runs.
        unknown = [[0]] * len(sequences)
        field.fit([[field.shapes[s] for s in run] for run in sequences] + unknown, labels + unknown)
    return field


def _added_spans(text: str, words: list[re.Match], labels: np.ndarray) -> list[Span]:
    """Spans of neighbouring words with the same label, without punctuation at their edges."""
    def goes_on(k: int) -> bool:  # only phone numbers and cards take several words, and a whole card takes one
        return labels[k] == labels[k - 1] and KINDS[labels[k] - 1] in ("card", "phone") and not word_shape(words[k][0]).endswith("+")

    spans, k = [], 0
    while k < len(words):
        end = k + 1
        while end < len(words) and goes_on(end):
            end += 1
        if labels[k]:
            found = text[words[k].start():words[end - 1].end()]
            start = words[k].start() + len(found) - len(found.lstrip(_EDGES))
            spans.append((int(labels[k]) - 1, start, start + len(found.strip(_EDGES).rstrip("."))))
        k = end
    return [s for s in spans if s[2] > s[1]]


def _apart(more: list[Span], base: list[Span]) -> list[Span]:
    """The spans of ``more`` that overlap none of ``base``."""
    places = sorted((start, end) for _, start, end in base)
    starts, reach = [p[0] for p in places], list(accumulate((p[1] for p in places), max))
    return [s for s in more if not (before := bisect_left(starts, s[2])) or reach[before - 1] <= s[1]]


def find_spans(texts: list[str], field: ShapeField) -> list[list[tuple[int, int, int, bool]]]:
    """All spans of each text by kind and place; the last value tells what the model added."""
    every_run = [(k, run) for k, text in enumerate(texts) for run in runs(text)]
    added: list[list[Span]] = [[] for _ in texts]
    for (k, run), labels in zip(every_run, field.decode([field.number([w[0] for w in run]) for _, run in every_run])):
        if labels.any():
            added[k] += _added_spans(texts[k], run, labels)
    out = []
    for text, more in zip(texts, added):
        base = pattern_spans(text)
        out.append(sorted([(*s, False) for s in base] + [(*s, True) for s in _apart(more, base)]))
    return out


SPANS = "array<struct<kind: string, start: int, end: int, learned: boolean>>"


def personal_data(spark: SparkSession, text: str | Column, field: ShapeField) -> Column:
    """Spans of personal data in a text column, in code points, end exclusive.

    ``learned`` marks spans that the model added to those of the patterns.
    A null text counts as empty and has none.
    """
    shared = spark.sparkContext.broadcast(field)
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])

    @arrow_udf(SPANS)
    def of(texts: pa.Array) -> pa.Array:
        found = find_spans(texts.to_pylist(), shared.value)
        return pa.array([[(KINDS[k], a, b, new) for k, a, b, new in own] for own in found], pa.list_(item))

    return of(text_or_empty(text))
