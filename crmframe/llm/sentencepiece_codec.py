"""SentencePiece encoding that keeps every piece's place in the source text.

The model's compiled character map is applied by longest prefix, and for
every byte of the normalised text the place it came from is recorded. The
pieces found in the normalised text are then projected to byte spans of
the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from crmframe.llm.common import text_or_empty

SPACE = "▁"  # how the models write a space


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            shift += 7
            at += 1
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = number(at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self.units)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[at:]``."""
        found, units = None, self.units
        node = self._below(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(units) or units[node] & 0x800000FF != data[end]:
                break
            unit = units[node]
            node ^= self._below(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.replacements[start:self.replacements.index(0, start)]

    @staticmethod
    def _below(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)


class Codec:
    """Encodes and decodes texts with one model."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = dict(message_fields(next(v for k, v in message_fields(model) if k == 3)))
        self.map = CharacterMap(spec.get(2) or bytes(4))
        self.dummy_prefix, self.trim, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        # A second processor that takes normalised text as it is: field 3
        # replaced by a specification without map, prefix and trimming.
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x0e\x0a\x08identity\x18\x00\x20\x00"
                                                          + b"\x1a\x02\x12\x00")
        # Bytes each piece takes; 0 for the unknown piece, which takes what it has to.
        self.sizes = np.array([1 if self.plain.is_byte(i) else 0 if self.plain.is_unknown(i)
                               else len(self.plain.id_to_piece(i).encode("utf-8"))
                               for i in range(self.plain.get_piece_size())])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source byte it came from."""
        source = text.encode("utf-8")
        if self.map:
            out, origin, at = bytearray(), [], 0
            while at < len(source):
                found = self.map.longest(source, at)
                if found is None:
                    size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                    found = size, source[at:at + size]
                out += found[1]
                origin += [at] * len(found[1])
                at += found[0]
            data, places = bytes(out), np.array([*origin, len(source)], np.int64)
        else:
            data, places = source, np.arange(len(source) + 1)
        if self.trim:
            keep = np.frombuffer(data, np.uint8) != 32
            before = np.append(False, keep[:-1])
            last = np.flatnonzero(keep)[-1:]
            keep |= before & (np.arange(len(keep)) < (last[0] if len(last) else 0))
            data = np.frombuffer(data, np.uint8)[keep].tobytes()
            places = np.append(places[:-1][keep], places[-1])
        if not data:
            return "", places[-1:]
        if self.dummy_prefix:
            data, places = b" " + data, np.append(places[0], places)
        if self.escape:
            wide = np.where(np.frombuffer(data, np.uint8) == 32, 3, 1)
            places = np.append(np.repeat(places[:-1], wide), places[-1])
            data = data.replace(b" ", SPACE.encode())
        return data.decode("utf-8"), places

    def _size_unknown(self, data: bytes, ids: np.ndarray, taken: np.ndarray) -> None:
        """An unknown piece reaches up to where the next known one starts."""
        at = 0
        for k, size in enumerate(taken.tolist()):
            if not size:
                after = (data.index(self.plain.id_to_piece(int(ids[k + 1])).encode("utf-8"), at + 1)
                         if k + 1 < len(ids) else len(data))
                taken[k] = size = after - at
            at += size

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids and the source bytes each starts and ends at."""
        normal, places = self.normalise(text)
        ids = np.array(self.plain.encode(normal), np.int32)
        taken = self.sizes[ids]
        if not taken.all():
            self._size_unknown(normal.encode("utf-8"), ids, taken)
        edges = places[np.append(0, np.cumsum(taken))]
        return ids, edges[:-1], edges[1:]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The codec of a serialised model, made once per Python process."""
    return Codec(model)


def read_model(model_file: str) -> bytes:
    """The serialised model; tasks get it from Spark and need no such file."""
    with open(model_file, "rb") as file:
        return file.read()


PIECES = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"


def piece_arrays(own: Codec, texts: pa.Array, mark_ends: bool = True, most: int = 500_000) -> Iterator[pa.StructArray]:
    """The pieces of ``texts`` in order, a new array begun after every ``most`` pieces or so."""
    edge = [own.processor.bos_id()], [own.processor.eos_id()]
    columns: tuple[list, list, list] = ([], [], [])
    offsets = [0]

    def close() -> pa.StructArray:
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(c) if c else [], pa.int32())) for c in columns]
        return pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])

    for text in texts:
        source = text.as_py()
        found = own.encode(source)
        if mark_ends:
            size = [len(source.encode("utf-8"))]
            found = [np.concatenate(x) for x in ((edge[0], found[0], edge[1]), ([0], found[1], size), ([0], found[2], size))]
        for column, values in zip(columns, found):
            column.append(values.astype(np.int32))
        offsets.append(offsets[-1] + len(found[0]))
        if offsets[-1] >= most:
            yield close()
            columns, offsets = ([], [], []), [0]
    if len(offsets) > 1 or not len(texts):
        yield close()


def encode(spark: SparkSession, text: str | Column, model_file: str, mark_ends: bool = True) -> Column:
    """The pieces of a text column as arrays ``ids``, ``starts`` and ``ends``.

    ``starts`` and ``ends`` are byte offsets into the text's UTF-8 form.
    ``mark_ends`` adds the model's begin and end ids, which take no bytes.
    A null text counts as empty: no pieces but those two.
    """
    model = spark.sparkContext.broadcast(read_model(model_file))

    @arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(piece_arrays(codec(model.value), texts, mark_ends))

    return pieces(text_or_empty(text))


def decode(spark: SparkSession, ids: str | Column, model_file: str) -> Column:
    """The text that an array of piece ids stands for; null ids give an empty text."""
    model = spark.sparkContext.broadcast(read_model(model_file))

    @arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        own = codec(model.value)
        return pa.array([own.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in lists], pa.string())

    return text(ids if isinstance(ids, Column) else F.col(ids))


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, pieces`` of every document, with begin and end ids.

    Pieces take several times the memory of their text, so they leave the
    Python process a few documents at a time.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_file))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for pieces in piece_arrays(codec(model.value), batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(pieces)), pieces], ["id", "pieces"])
                at += len(pieces)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, pieces {PIECES}")
