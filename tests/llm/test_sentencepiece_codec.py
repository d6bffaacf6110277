import os

import pyarrow as pa
import pytest
import sentencepiece

from crmframe.llm.sentencepiece_codec import CharacterMap, Codec, decode, encode_documents, piece_arrays, read_model
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_spans_cover_the_text(documents, model_file, spark):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    docs = documents(ODD_TEXTS)
    encoded = encode_documents(docs, model_file)
    rows = encoded.select("id", "pieces", decode(spark, "pieces.ids", model_file).alias("text")).collect()
    for row in rows:
        text = ODD_TEXTS[row.id] or ""
        ids, starts, ends = row.pieces.ids, row.pieces.starts, row.pieces.ends
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert row.text == library.decode(ids)
        assert starts[0] == 0 and ends[-1] == len(text.encode())
        assert all(a == b for a, b in zip(starts[1:], ends))
    assert len(rows) == len(ODD_TEXTS)


def compiled(replacements):
    """A character map for keys of one to two bytes, laid out by hand.

    Byte b of a first character lies in unit 256 ^ b; the unit block of the
    key's next byte follows at a multiple of 256.
    """
    units, texts = [0] * 4096, b""
    units[0] = 1 << 10 << 8                      # children of the root start at 256
    blocks = {}
    for key in sorted(replacements, key=len):
        block = 256
        for depth in range(len(key)):
            place = block ^ key[depth]
            prefix = key[:depth + 1]
            if prefix not in blocks:
                blocks[prefix] = 512 + 256 * len(blocks)
                units[place] = key[depth] | (place ^ blocks[prefix]) << 10
            block = blocks[prefix]
        units[place] |= 1 << 8
        units[block] = len(texts) | 1 << 31
        texts += replacements[key] + b"\0"
    data = b"".join(u.to_bytes(4, "little") for u in units)
    return len(data).to_bytes(4, "little") + data + texts


def test_longest_prefix_is_replaced_and_projected_to_the_source(model_file):
    codec = Codec(read_model(model_file))
    codec.map = CharacterMap(compiled({b"a": b"x", b"ab": b"yz", "é".encode(): b"e"}))
    normal, places = codec.normalise("abacé")
    assert normal == "▁yzxce"
    assert places.tolist() == [0, 0, 0, 0, 0, 2, 3, 4, 6]


def test_pieces_come_in_small_arrays_that_add_up(model_file):
    codec = Codec(read_model(model_file))
    texts = pa.array(["one two three", "", "four", "five six " * 50, "seven"])
    whole, = piece_arrays(codec, texts)
    parts = list(piece_arrays(codec, texts, most=10))
    assert len(parts) > 2 and pa.concat_arrays(parts).equals(whole)
    assert all(len(p.field("ids").flatten()) < 10 + max(map(len, whole.field("ids").to_pylist())) for p in parts)
    assert [len(p) for p in piece_arrays(codec, texts[:0])] == [0]
