import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from crmframe.llm.jobs import groups_text, tokenizer_file
from crmframe.llm.token_alignment import Aligner, byte_letters, token_links
from tests.llm.conftest import ODD_TEXTS

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain_groups(texts):
    """Groups of each text, from both tokenizers' own libraries, token by token."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters, out = byte_letters(), []
    for text in texts:
        groups, source = [], (" " + (text or "")).encode()
        a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in first.encode(source.decode(), add_special_tokens=False).ids]
        b = [(k, bytes([int(p[3:-1], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode())
             for k in second.encode(text or "") for p in [second.id_to_piece(k)]]
        if text and all(b"".join(x for _, x in tokens) == source for tokens in (a, b)):
            a_at = b_at = 0
            group = [], []
            while a or b:
                if a_at <= b_at:
                    k, token = a.pop(0)
                    a_at += len(token)
                    group[0].append(k)
                else:
                    k, token = b.pop(0)
                    b_at += len(token)
                    group[1].append(k)
                if a_at == b_at:
                    groups.append(group)
                    group = [], []
        out.append(groups)
    return out


def test_links_equal_a_walk_over_all_tokens(spark, documents):
    rng = random.Random(6)
    words = ["the", "Übergröße", "naïve", "<s>", "<|endoftext|>", "<0x41>", "\n", "  ", "日本語", "𝄞", "x1234", "don't", "\x00", "antidisestablishment"]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)]
    groups = plain_groups(texts)
    pairs = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    top = Counter()
    for (_, b), n in pairs.items():
        top[b] = max(top[b], n)
    expected = {k: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
                    sum(pairs[a[-1], b[-1]] == top[b[-1]] for a, b in g), sum(pairs[a[-1], b[-1]] for a, b in g),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)) for k, g in enumerate(groups)}
    found = token_links(documents(texts).repartition(3), *FILES, describe=groups_text).collect()
    assert {r.id: tuple(r)[1:] for r in found} == expected
    assert any(len(g) for g in groups) and any(not g for g in groups)


def test_exact_links_and_others_never_share_a_pair():
    own = Aligner(*(open(f, "rb").read() for f in FILES))
    exact, other = own.links(own.align("The naïve\n<0x0A> Übergröße of don't " * 20))
    assert len(exact) and len(other)
    assert not {(a, own.twins[a]) for a in exact.tolist()} & {(x >> 32, x & 0xFFFFFFFF) for x in other.tolist()}


def test_long_runs_and_empty_table(spark, documents):
    long = [" " * 300000, "a" * 300000, "é" * 100000]
    assert [r.n_groups > 0 for r in token_links(documents(long), *FILES).orderBy("id").collect()] == [True] * 3
    assert token_links(documents(long).where("false"), *FILES).collect() == []
