"""Differences between two extracts."""

import random

import pytest

from crmframe.operators.differences import differing_records
from crmframe.plans import history
from tests.compare import assert_same, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changed_deals_match_their_sql(spark, scale):
    assert_same(history.extract_diff(spark, data_root(scale)), data_root(scale), history.CHANGED_SINCE_2026_SQL)


@pytest.mark.parametrize("buckets", [1, 7, 65_536])
def test_every_planted_difference_is_found(spark, buckets):
    rng = random.Random(3)
    old = {f"k{k}": (rng.choice(["x", None]), k) for k in range(300)}
    new = dict(old)
    new["k5"], new["k6"] = ("y", 5), (old["k6"][0], None)
    old["k7"], new["k7"] = (None, 1), ("1", None)  # a value that moves to another column
    del new["k8"]
    new["k900"] = (None, None)
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()] + [(None, "no key", 1)], "id string, a string, b long").repartition(5)
    found = {r.id: (r.change, r.fields) for r in differing_records(frame(old), frame(new), "id", buckets).collect()}
    assert found == {"k5": ("changed", ["a"]), "k6": ("changed", ["b"]), "k7": ("changed", ["a", "b"]), "k8": ("removed", []), "k900": ("added", [])}
    assert differing_records(frame(old), frame(old), "id", buckets).count() == 0
