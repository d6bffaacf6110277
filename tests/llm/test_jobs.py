"""The corpus jobs return the documented columns, equal to plain versions of them."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece

from crmframe.llm import jobs
from tests.llm.conftest import ODD_TEXTS
from tests.llm.test_simhash import components, slow_fingerprint

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

# Made-up personal data, with look-alikes that no pattern may take.
PERSONAL = ["write to ann.lee@mail.example or bob@x.example, host 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 but not 4111 1111 1111 1112",
            "call +49 (30) 1234-5678 or +12", "é𝄞 first@a.example.b.example 1.2.3.4.5", "@x a@b +1 2"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of small tables, and the texts by id."""
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    passage = text(50)
    texts = [*ODD_TEXTS, *PERSONAL]
    for k in range(60):
        rude = " gronk blarf gronk" if k % 3 == 0 else ""  # stand-ins for rude words
        texts.append(text(60) + rude + (f"\n{passage} {text(9)}" if k % 7 == 0 else "") + ("\n" + "BUY!!! NOW!!!\n" * 8 if k % 4 == 0 else ""))
    texts += [texts[-1].replace(" ", " \t", 5), texts[-2], texts[-3].replace("w", "W", 1)]
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(100 - k, t, f"x{k}") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, id string").write.parquet(str(folder / "documents.parquet"))
    labels = [(i, int("gronk" in (t or "")), int("BUY" not in (t or ""))) for i, t, _ in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(folder / "labels.parquet"))
    return str(folder), {i: t or "" for i, t, _ in rows}


def by_id(frame, *columns):
    rows = frame.collect()
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, corpus):
    root, texts = corpus
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = Counter(plain.values())
    first = {t: min(i for i in plain if plain[i] == t) for t in groups}
    expected = {i: (first[t], groups[t], first[t] == i, sha(t)) for i, t in plain.items()}
    assert by_id(jobs.exact_copies(spark, root), "keep_id", "group_size", "kept", "text_sha256") == expected


def test_simhash_groups(spark, corpus):
    root, texts = corpus
    ids = sorted(texts)
    fps = [slow_fingerprint(texts[i]) for i in ids]
    linked = components(fps, 3)
    expected = {i: (f"{fps[k]:016x}", ids[linked[k]]) for k, i in enumerate(ids)}
    assert by_id(jobs.simhash_groups(spark, root), "fingerprint", "component_id") == expected


def test_repeated_passages(spark, corpus):
    root, texts = corpus
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    expected = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - 34) if seen[tuple(own[k:k + 35])] > 1 for p in range(k, k + 35)}
        expected[i] = (len(own), len(gone), sha(" ".join(w for p, w in enumerate(own) if p not in gone)))
    assert by_id(jobs.repeated_passages(spark, root), "n_words", "n_removed", "kept_sha256") == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_sentencepiece_round_trip(spark, corpus):
    root, texts = corpus
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file())
    expected = {}
    for i, t in texts.items():
        ids = model.encode(t, add_bos=True, add_eos=True)
        expected[i] = (len(ids), hashlib.sha256(b"".join(k.to_bytes(4, "little") for k in ids)).hexdigest(), sha(model.decode(ids)))
    assert by_id(jobs.sentencepiece_round_trip(spark, root), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15),
}


def test_personal_data_spans(spark, corpus):
    root, texts = corpus
    found = by_id(jobs.personal_data_spans(spark, root), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    total = Counter()
    for i, t in texts.items():
        spans = [(kind, m.start(), m.end()) for kind, (pattern, fits) in PATTERNS.items() for m in re.finditer(pattern, t)
                 if fits(m[0], re.sub("[^0-9]", "", m[0]))]
        counts = Counter(kind for kind, _, _ in spans)
        total += counts
        written = ["%s:%d:%d" % s for s in spans]
        assert found[i][:5] == (*(counts[kind] for kind in PATTERNS), sha(",".join(written)))
        assert set(written) <= set(found[i][5].split(","))
    assert len(found) == len(texts) and set(total) == set(PATTERNS)


@pytest.mark.parametrize("job,parts,part,least", [(jobs.toxicity_scores, 3, 1, 0.7), (jobs.quality_scores, 5, 0, 0.3)])
def test_scores_cover_every_document_and_name_those_held_out(spark, corpus, job, parts, part, least):
    root, texts = corpus
    found = by_id(job(spark, root), "held_out", "score", "predicted")
    assert set(found) == set(texts)
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % parts == part)
        assert 0 <= score <= 1 and predicted == int(score >= least)
