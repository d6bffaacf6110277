import random

import xxhash

from crmframe.llm.simhash import close_links, drop_near_copies, fingerprint, near_copies
from tests.llm.conftest import ODD_TEXTS


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, distance):
    """Smallest place reachable over links, by plain search over all pairs."""
    found = {}
    for k in range(len(fps)):
        if k in found:
            continue
        queue = [k]
        found[k] = k
        while queue:
            at = queue.pop()
            for other in range(len(fps)):
                if other not in found and (fps[at] ^ fps[other]).bit_count() <= distance:
                    found[other] = k
                    queue.append(other)
    return found


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_equals_its_definition():
    for text in ODD_TEXTS[:9] + ODD_TEXTS[10:12] + ["The quick brown fox jumps over the lazy dog"]:
        assert fingerprint(text or "") == signed(slow_fingerprint(text or ""))


def test_groups_equal_search_over_all_pairs(documents):
    rng = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(30):
        words = [str(rng.randrange(10**6)) for _ in range(200)]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(200)] = "changed"
            texts.append(" ".join(words))
    rows = {r.id: r for r in near_copies(documents(texts)).collect()}
    fps = [fingerprint(t or "") & (1 << 64) - 1 for t in texts]
    assert {k: r.component_id for k, r in rows.items()} == components(fps, 3)
    assert len(set(components(fps, 3).values())) < len(set(fps))


def test_no_link_is_lost_when_groups_are_cut_into_tiles(spark):
    rng = random.Random(2)
    fps = [rng.getrandbits(64)]
    while len(fps) < 400:  # a cloud of fingerprints, each few bits from an earlier one
        fps.append(rng.choice(fps) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    fps = sorted(set(fps))
    frame = spark.createDataFrame([(signed(f),) for f in fps], "fingerprint long")
    links = [(r.node, r.value) for r in close_links(frame, 3, group_rows=50).collect()]
    assert all((a ^ b).bit_count() <= 3 or ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    parent = {signed(f): signed(f) for f in fps}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        parent[top(a)] = top(b)
    assert len({top(x) for x in parent}) == len(set(components(fps, 3).values()))


def test_empty_table_and_one_row_per_group(documents):
    assert near_copies(documents(["a"]).where("false")).collect() == []
    assert [r.doc_id for r in drop_near_copies(documents(["same text", "same text"])).collect()] == [0]


def test_near_copies_are_dropped_without_shuffling_texts(spark, documents):
    docs = documents(["one text", "another text", "another text"])
    docs = docs.union(docs.where("doc_id = 0")).union(spark.createDataFrame([(None, "no id", "x")] * 2, docs.schema))
    assert sorted(r.doc_id if r.doc_id is not None else -1 for r in drop_near_copies(docs).collect()) == [-1, -1, 0, 1]
    once = drop_near_copies(documents(["a", "b", "a"]).repartition(3).checkpoint())
    once.collect()
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
