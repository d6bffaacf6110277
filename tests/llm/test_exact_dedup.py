import hashlib
import re
from collections import defaultdict

from crmframe.llm.exact_dedup import copy_groups, drop_copies
from tests.llm.conftest import ODD_TEXTS


def brute_force(texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    return {k: (min(own), len(own), k == min(own), hashlib.sha256(text.encode()).hexdigest())
            for text, own in groups.items() for k in own}


def test_groups_equal_brute_force(documents):
    texts = ODD_TEXTS + ["a copy of this  text"] * 7 + ["a copy of this\ntext", "a copy of that text"]
    rows = copy_groups(documents(texts)).select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == brute_force(texts)


def test_a_text_with_very_many_copies_is_spread_and_still_one_group(documents):
    texts = ["crowded text"] * 3000 + [f"text {k}" for k in range(500)]
    rows = copy_groups(documents(texts), tasks=4).select("row.doc_id", "keep_id", "group_size", "kept").collect()
    expected = {k: v[:3] for k, v in brute_force(texts).items()}
    assert {r[0]: tuple(r)[1:] for r in rows} == expected


def test_repeated_rows_leave_one(documents):
    docs = documents(["same", "other"])
    assert sorted(r.text for r in drop_copies(docs.union(docs)).collect()) == ["other", "same"]


def test_empty_table_and_columns(documents):
    docs = documents(["a"]).where("false")
    assert drop_copies(docs).collect() == []
    assert drop_copies(docs).columns == docs.columns
