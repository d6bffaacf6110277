"""The corpus pipeline on made-up documents: what each stage drops, and what is left."""

import random

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    # Made-up texts; "gronk" and "blarf" stand for rude words.
    rng = random.Random(7)
    text = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    clean = [text(120) for _ in range(60)]
    rude = [f"{text(4)} gronk blarf {text(3)} gronk" for _ in range(40)]
    question = text(30)
    original = text(8000)
    near = original.split()
    near[200] = "changed"
    special = {"copy": clean[0].replace(" ", "  ", 3), "near": " ".join(near), "original": original, "leak": f"{text(50)} {question} {text(50)}",
               "short item": f"{text(60)} yes {text(60)}", "null": None, "empty": ""}
    rows = [(k, t, k) for k, t in enumerate([*clean, *rude, *special.values()])]
    spark.createDataFrame(rows, "doc_id long, text string, id long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, int(k >= 60)) for k in range(100)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", question), ("q2", "yes"), ("q3", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), {name: 100 + k for k, name in enumerate(special)}


def test_each_stage_drops_its_own_documents_and_no_others(spark, folder):
    root, ids = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == ["doc_id", "text", "id"]
        dropped[name] = {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}
        docs = kept
    assert dropped["toxicity"] == set(range(60, 100))
    assert dropped["exact dedup"] == {ids["copy"], ids["empty"]}
    assert dropped["SimHash near-dedup"] == {ids["original"]}
    assert dropped["benchmark decontamination"] == {ids["leak"]}
    encoded = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in encoded.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}


def test_an_empty_folder_passes_all_stages(spark, folder, tmp_path_factory):
    root, _ = folder
    empty = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").where("false").write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
