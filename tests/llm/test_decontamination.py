import random

from crmframe.llm.decontamination import contaminated, drop_contaminated


def found(rows):
    return {(r.id, r.item_id) for r in rows.collect()}


def test_overlaps_with_replaced_words_are_found(spark, documents):
    rng = random.Random(3)
    item = [f"word{k}" for k in range(30)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words"), (10, " ".join(f"q{k}" for k in range(9)))],
                                      "item_id long, text string")
    noise = lambda n: [f"noise{rng.randrange(10**6)}" for _ in range(n)]
    texts, expected = [None, "", " ".join(noise(50)), "two words"], {(3, 9)}
    for start in (0, 9, 17):  # every pair of replaced words in a passage of 13
        for a in range(13):
            for b in range(a + 1, 13):
                part = item[start:start + 13]
                part[a], part[b] = noise(2)
                expected.add((len(texts), 7))
                texts.append(" ".join([*noise(20), *part, *noise(20)]).upper())
    part = item[:13]
    part[1], part[5], part[9] = noise(3)
    texts.append(" ".join(part))                     # 10 of 13 words are too few
    texts.append(" ".join(noise(5) + item[:12]))      # 12 words in a row reach four fifths of 13
    expected.add((len(texts) - 1, 7))
    texts.append("Q0, q1; q2 other q4 q5 q6 q7 q8!")  # a short item counts as a whole
    expected.add((len(texts) - 1, 10))
    docs = documents(texts)
    assert found(contaminated(docs, benchmark)) == expected
    kept = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in expected}


def test_short_items_are_found_with_one_replaced_word(spark, documents):
    items = {n: [f"i{n}x{k}" for k in range(n)] for n in range(1, 9)}
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    texts, expected = [], set()
    for n, words in items.items():
        for replaced in range(-1, n):
            if replaced < 0 or n >= 5:  # up to four words have to agree all
                expected.add((len(texts), n))
            texts.append(" ".join(["before", *("other" if k == replaced else w for k, w in enumerate(words)), "after"] * 2))
    assert found(contaminated(documents(texts), benchmark)) == expected


def test_documents_without_an_id_are_found(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "x a b c d e f g h i j"), (None, "a b c d e f g h i j y"), (None, "clean"), (None, None), (5, "clean")],
                                 "doc_id long, text string")
    assert [(r.id, r.item_id) for r in contaminated(docs, benchmark).collect()] == [(None, 1)] * 2
    assert {tuple(r) for r in drop_contaminated(docs, benchmark).collect()} == {(None, "clean"), (None, None), (5, "clean")}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert found(contaminated(documents(["a b c d e f g h"]), none)) == set()
    assert found(contaminated(documents(["a"]).where("false"), none)) == set()
