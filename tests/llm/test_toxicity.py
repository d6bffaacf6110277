import random

import numpy as np
import pytest

from crmframe.llm.toxicity import ExampleIndex, build_index, toxicity


@pytest.fixture(scope="module")
def texts():
    # Made-up texts: "gronk" and "blarf" stand for rude words.
    rng = random.Random(4)
    out = []
    for k in range(400):
        words = [f"w{rng.choice('abcdefgh') * 3}{rng.choice('xyz')}" for _ in range(rng.randrange(5, 60))]
        if k % 5 == 0:
            words[rng.randrange(len(words)):0] = rng.sample(["gronk", "blarf", "gronking"], 2)
        out.append(" ".join(words))
    return out


def test_held_out_texts_are_told_apart(spark, documents, texts):
    docs = documents(texts + [None, ""])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(200)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    index = build_index(docs, labels)
    rows = docs.select("doc_id", toxicity(index, docs, "text").alias("t")).collect()
    assert {r.doc_id for r in rows if r.t.score >= 0.7} == set(range(0, 400, 5))
    assert all(0 <= r.t.score <= 1 for r in rows)
    assert all(i % 5 == 0 for r in rows if r.t.score >= 0.7 for i in r.t.evidence)


def test_skipping_blocks_loses_no_neighbour(texts):
    terms = {t: k + 1 for k, t in enumerate(["gronk.", "blarf.", "gron", "waaa", "wbbb", "wccc", "wddd"])}
    labels = np.array([float(k % 5 == 0) for k in range(400)])
    index = ExampleIndex(terms, np.linspace(1, 3, 8), texts, labels, list(range(400)), block=8)
    dense = index.weights.reshape(8, -1)
    for text in texts[:60]:
        at, weight = index.vector(text)
        full = weight @ dense[at]
        places, near = index.nearest(text)
        assert np.allclose(near, np.sort(full)[::-1][:len(near)], atol=1e-5)
        assert len(near) == min(15, (full > 0).sum())


def test_no_labels_and_no_documents(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(["any text", None])
    index = build_index(docs, labels)
    assert all(0 <= r.t.score < 0.7 for r in docs.select(toxicity(index, docs, "text").alias("t")).collect())
    assert docs.where("false").select(toxicity(index, docs, "text")).collect() == []
