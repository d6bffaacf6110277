"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a text. Dynamic
programming over the places where they end carries only the best score and
its number of pieces. Ties go as in the tokenizer: of equally good
segmentations up to a place, the one whose last piece starts first stays.

Where no piece crosses the start of a word, words are counted one by one.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty
from crmframe.llm.sentencepiece_codec import SPACE, codec, read_model

UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece


def with_spaces(text: str) -> str:
    """The text as a model without a character map or trimming sees it."""
    return SPACE + text.replace(" ", SPACE) if text else ""


class UnigramCounter(dict):
    """Counts tokens; as a mapping, remembers the counts of words."""

    def __init__(self, scores: dict[str, float], byte_fallback: bool, normalise: Callable[[str], str] = with_spaces):
        self.normalise = normalise
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.single = {p for p in scores if len(p) == 1}
        self.byte_fallback = byte_fallback
        crossing = any(SPACE in p.lstrip(SPACE) for p in scores)
        self.words = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)

    def segment(self, text: str) -> int:
        """Number of tokens of the best segmentation of normalised text."""
        size = len(text)
        best, count, unknown_end = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        matches = self.automaton.iter(text)
        end, found = next(matches, (size, None))
        for at in range(size):
            score, tokens = None, 0
            while end == at:  # longest piece first
                length, own = found
                total = best[at + 1 - length] + own
                if score is None or total > score:
                    score, tokens = total, count[at + 1 - length] + 1
                end, found = next(matches, (size, None))
            if text[at] not in self.single:
                total = best[at] + self.unknown
                if score is None or total > score:
                    score = total
                    if self.byte_fallback:
                        tokens = count[at] + len(text[at].encode("utf-8"))
                    else:  # neighbouring unknown characters are one token
                        tokens = count[at] + (not unknown_end[at])
                        unknown_end[at + 1] = True
            best[at + 1], count[at + 1] = score, tokens
        return count[size]

    def __missing__(self, word: str) -> int:
        if len(self) > 400_000:
            self.clear()
        tokens = self.segment(word)
        if len(word) < 64:
            self[word] = tokens
        return tokens

    def count(self, text: str) -> int:
        """Tokens of a text, which is normalised first, as the tokenizer does."""
        return sum(map(self.__getitem__, self.words.findall(self.normalise(text))))


@lru_cache(maxsize=2)
def counter(model: bytes) -> UnigramCounter:
    """The counter for a model's pieces and scores, made once per Python process."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(own.get_piece_size()) if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
    return UnigramCounter({own.id_to_piece(i): own.get_score(i) for i in plain},
                          any(own.is_byte(i) for i in range(own.get_piece_size())), lambda text: codec(model).normalise(text)[0])


def token_count(spark: SparkSession, text: str | Column, model_file: str) -> Column:
    """Number of tokens of a text column under the pieces and scores of a model file.

    A null text counts as empty and has no tokens.
    """
    model = spark.sparkContext.broadcast(read_model(model_file))

    @arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        count = counter(model.value).count
        return pa.array([count(t.as_py()) for t in texts], pa.int64())

    return of(text_or_empty(text))
