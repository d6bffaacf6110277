import random
from collections import Counter

from crmframe.llm.substring_dedup import remove_repeated
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts, window):
    words = [[w for w in (t or "").encode().split()] for t in texts]
    seen = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    out = {}
    for k, own in enumerate(words):
        gone = {p for s in range(len(own) - window + 1) if seen[tuple(own[s:s + window])] > 1 for p in range(s, s + window)}
        out[k] = len(own), len(gone), b" ".join(w for p, w in enumerate(own) if p not in gone).decode()
    return out


def texts_with_shared_passages(seed):
    rng = random.Random(seed)
    new = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = [new(rng.randrange(30, 60)) for _ in range(6)]
    texts = [" ".join(sum(([*new(rng.randrange(40)), *rng.choice(shared)[rng.randrange(5):]] for _ in range(rng.randrange(4))), new(5)))
             for _ in range(150)]
    return texts + ["one two " * 40, " ".join(new(34)), " ".join(shared[0])] + ODD_TEXTS


def test_removal_equals_brute_force(documents):
    for window in (35, 5):
        texts = texts_with_shared_passages(window)
        rows = remove_repeated(documents(texts), window=window).collect()
        assert {r.id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute_force(texts, window)


def test_a_passage_across_tasks_and_empty_tables(documents):
    texts = texts_with_shared_passages(9)[:60]
    rows = remove_repeated(documents(texts).repartition(40)).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute_force(texts, 35)
    assert remove_repeated(documents(texts).where("false")).collect() == []


def test_a_full_sketch_loses_nothing(documents):
    texts = texts_with_shared_passages(4)
    rows = remove_repeated(documents(texts), most_bits=9).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute_force(texts, 35)
