import io
import os
import random

import sentencepiece
from tokenizers import Tokenizer, models

from crmframe.llm.token_counts import UnigramCounter, counter, token_count
from tests.llm.conftest import ODD_TEXTS


def normal(text):
    return "▁" + text.replace(" ", "▁") if text else ""


def test_counts_equal_the_tokenizer_on_small_vocabularies():
    rng = random.Random(7)
    for fallback in (False, True):
        for _ in range(60):
            pieces = {"".join(rng.choice("▁abc") for _ in range(rng.randrange(1, 5))) for _ in range(12)}
            scores = {p: -float(rng.randrange(1, 6)) for p in sorted(pieces)}  # few values, so many ties
            special = [("<unk>", 0.0), *((f"<0x{b:02X}>", 0.0) for b in range(256 * fallback))]
            tokenizer = Tokenizer(models.Unigram([(p, min(scores.values())) for p, _ in special] + list(scores.items()), 0, fallback))
            own = UnigramCounter(scores, fallback)
            for _ in range(20):
                text = "".join(rng.choice("abcdé  ") for _ in range(rng.randrange(30)))
                assert own.count(text) == len(tokenizer.encode(normal(text)).ids), (text, scores)


def test_texts_are_normalised_as_the_model_asks():
    rng, file = random.Random(8), io.BytesIO()
    words = ["".join(rng.choice("abcdefi") for _ in range(rng.randrange(1, 8))) for _ in range(300)]
    lines = [" ".join(rng.choices(words, k=12)) for _ in range(500)]
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter(lines), model_writer=file, vocab_size=120, model_type="unigram",
                                             normalization_rule_name="nmt_nfkc", minloglevel=2)
    model = sentencepiece.SentencePieceProcessor(model_proto=file.getvalue())
    for text in ["", "   ", "  ab   cd ", "ａｂｃ ﬁ ab", "a\tb\n\nc", *lines[:50]]:
        assert counter(file.getvalue()).count(text) == len(model.encode(text)), text


def test_column_of_counts(spark, documents):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = documents(ODD_TEXTS).select("text", token_count(spark, "text", model_file).alias("n")).collect()
    assert [r.n for r in rows if not r.text] == [0, 0]
    assert all(r.n > 0 for r in rows if r.text)
    assert documents(["a"]).where("false").select(token_count(spark, "text", model_file)).collect() == []
