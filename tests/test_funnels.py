"""Steps passed in order, subtotals at every level, and distinct counts over any months."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crmframe.operators.funnel import steps_in_order
from crmframe.operators.sketches import distinct_between, monthly_sketches
from crmframe.plans import history, reports
from tests.compare import assert_same, data_root, duckdb_rows

BASE = dt.datetime(2024, 1, 1)
EVENTS = "deal string, at timestamp, kind string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(history.activity_funnel, history.FUNNEL_STEPS_SQL), (reports.deal_totals_all_levels, reports.DEAL_TOTALS_SQL)])
def test_jobs_match_their_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), data_root(scale), sql)


def walked(events, steps, limit):
    """Try every start of every deal and take each next step as soon as it comes."""
    out = {}
    for deal in {d for d, at, _ in events if d and at}:
        own = sorted((at, kind) for d, at, kind in events if d == deal and at and kind)
        first = {}
        for start, kind in own:
            if kind != steps[0]:
                continue
            last = start
            first[0] = min(first.get(0, start), start)
            for n, step in enumerate(steps[1:], 1):
                last = next((at for at, k in own if k == step and at > last), None)
                if last is None or last - start > limit:
                    break
                first[n] = min(first.get(n, last), last)
        if first:
            out[deal] = (max(first) + 1, *(first.get(n) for n in range(len(steps))))
    return out


def test_steps_equal_a_walk_over_each_deal(spark):
    rng = random.Random(5)
    steps = ["a", "b", "c"]
    # Coarse times, so that many events share an instant or lie exactly at the limit; one deal has half of all events.
    events = [(rng.choice(["hot", f"d{rng.randrange(80)}"]), BASE + dt.timedelta(hours=12 * rng.randrange(400)), rng.choice([*steps, "x", None]))
              for _ in range(900)] + [(None, BASE, "a"), ("no time", None, "a"), ("only b", BASE, "b")]
    events += events[:50]
    frame = spark.createDataFrame(events, EVENTS)
    for days in (2, 9, 60):
        rows = steps_in_order(frame, "deal", "at", "kind", steps, days).collect()
        assert {r.deal: (r.steps, r.a_at, r.b_at, r.c_at) for r in rows} == walked(events, steps, dt.timedelta(days=days))
    assert steps_in_order(frame.where("false"), "deal", "at", "kind", steps, 3).collect() == []
    with pytest.raises(ValueError):
        steps_in_order(frame, "deal", "at", "kind", ["a", "a"], 3)


def test_subtotals_add_up_and_missing_values_are_no_subtotals(spark, tmp_path):
    stamp = dt.datetime(2024, 5, 1)
    rows = [("1", "EUR", "New", "o1", 1.5, False, stamp), ("2", "EUR", None, "o1", 2.0, False, stamp), ("3", "EUR", "New", None, None, False, stamp),
            ("4", "USD", "New", "o1", 7.0, False, stamp), ("5", "EUR", "New", "o1", 9.0, True, stamp)]
    (spark.createDataFrame(rows, "Id string, CurrencyIsoCode string, StageName string, OwnerId string, Amount double, IsDeleted boolean, SystemModstamp timestamp")
     .write.parquet(str(tmp_path / "opportunities.parquet")))
    found = {tuple(r)[:5]: (r.deals, r.amount) for r in reports.deal_totals_all_levels(spark, str(tmp_path)).collect()}
    assert found["EUR", None, None, True, True] == (3, 3.5)
    assert found["EUR", None, None, False, True] == (1, 2.0)
    assert found["EUR", None, None, True, False] == (1, None)
    assert found["EUR", "New", None, False, True] == (2, 1.5)
    assert found["USD", None, None, True, True] == (1, 7.0)


def test_any_range_of_months_is_estimated_from_stored_sketches(spark):
    rows = [(BASE + dt.timedelta(days=d), f"{(d * 37 + k) % 9000}@x.example") for d in range(300) if not 60 <= d < 91 for k in range(40)]
    rows += [(None, "lost@x.example"), (BASE, None)]
    sketches = monthly_sketches(spark.createDataFrame(rows, "at timestamp, mail string"), "at", F.col("mail"))
    day = lambda m: dt.date(2024, m, 1)
    ranges = [(day(a), day(b)) for a in range(1, 12) for b in range(1, 12)]
    found = distinct_between(sketches.checkpoint(), spark.createDataFrame(ranges, "first_month date, last_month date")).collect()
    assert len(found) == len(ranges)
    for r in found:
        exact = len({m for at, m in rows if at and m and r.first_month <= at.date().replace(day=1) <= r.last_month})
        assert abs(r.estimate - exact) <= 0.04 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reach_of_leads_is_close_to_exact_counts(spark, scale):
    root = data_root(scale)
    _, rows = duckdb_rows(root, "SELECT CAST(date_trunc('month', CreatedDate) AS DATE), lower(trim(Email)) FROM leads WHERE trim(Email) <> ''")
    found = reports.monthly_reach(spark, root).collect()
    assert {r.last_month for r in found} == {m for m, _ in rows} and len(found) == 3 * len({m for m, _ in rows})
    for r in found:
        behind = lambda m: 12 * (r.last_month.year - m.year) + r.last_month.month - m.month
        exact = len({mail for m, mail in rows if 0 <= behind(m) < r.months})
        assert abs(r.estimate - exact) <= max(2, 0.05 * exact)
