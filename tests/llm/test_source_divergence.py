import random
import re
from collections import Counter, defaultdict

import pytest

from crmframe.llm import source_divergence as sd


def plain(rows, least_docs=30, smoothing=5, top=50):
    """The same comparison by plain loops over all terms and sources."""
    counts, holders, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(words)
        holders[lang].update(set(words))
        langs[lang].add(source)
    out = set()
    for lang, sources in langs.items():
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = lambda n, whole: 1 + 10**9 * (n + smoothing) // (whole + smoothing * len(kept))
        own = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in sources}
        whole = {t: share(sum(counts[lang, s][t] for s in sources), sum(total.values())) for t in kept}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources - {s}]
            terms = [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def rows():
    # Made-up texts with copies across sources, odd characters and missing values.
    rng = random.Random(5)
    words = ["the", "The", "É", "é", "日本", "x", "Zoë's", "a1b", "end.", "\x7fdel", *[f"w{c}" for c in "abcdefghijklmnop"]]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(40))) for _ in range(150)]
    out = [(rng.choice(texts), rng.choice(["en", "de", "de", None, ""]), rng.choice(["a", "b", "B", "é", None])) for _ in range(600)]
    return out + [("the same text", "en", "a")] * 60 + [(None, "en", "only empty"), ("", "xx", "one"), ("rare", "xx", "two"), ("long " * 70000, "en", "b")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(5)


def test_values_equal_plain_loops(spark, rows):
    found = sd.source_divergence(frame(spark, rows))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert dict(found.dtypes)["value"] == "bigint" and dict(found.dtypes)["rank"] == "int"
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_copies_are_counted_however_many_tasks_share_them(spark, rows):
    crowd = frame(spark, [("the same text", "en", s) for s in "aab"] * 500 + [("another", "en", "a")])
    texts = sd.collapse_copies(crowd, tasks=3)
    assert 2 <= texts.count() <= 4
    assert {tuple(r) for r in sd.term_counts(texts).where("term = 'same'").collect()} == {("en", "a", "same", 1000, 1000), ("en", "b", "same", 500, 500)}


def test_counts_do_not_depend_on_slices(spark, rows):
    texts = sd.collapse_copies(frame(spark, rows)).checkpoint()
    whole, parts = (sorted(map(tuple, sd.term_counts(texts, size).collect())) for size in (sd.SLICE_BYTES, 200))
    assert whole == parts


def test_empty_table(spark, rows):
    assert sd.source_divergence(frame(spark, rows).where("false")).collect() == []
