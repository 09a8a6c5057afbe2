"""Results that are learned from the data: who was entered twice, and how many sessions to expect."""

import datetime as dt
from itertools import combinations

import numpy as np

from tests.conftest import data_dir
from tutorstar import runs
from tutorstar.operators import forecast
from tutorstar.operators.same_person import same_person_pairs
from tutorstar.plans import facts as fact_plans
from tutorstar.sources.tables import read_table

SYLLABLES = ["ba", "ke", "mi", "ro", "tu", "lan", "der", "vos", "pin", "gal"]


def _people():
    """300 made-up people; names repeat, and so do some dates."""
    def name(n):
        return (SYLLABLES[n % 10] + SYLLABLES[n // 10 % 10] + SYLLABLES[n // 7 % 10]).title()
    return [(i, name(i * 37 % 60), name(i * 91 % 211), "FM"[i % 2], dt.date(2005, 1, 1) + dt.timedelta(days=i * 797 % 2500)) for i in range(300)]


SCHEMA = "id int, first_name string, last_name string, sex string, date_of_birth date"


def test_people_entered_twice_are_found(spark):
    people = _people()
    twice = []
    for i in range(0, 60, 3):  # Entered again with other case, spaces, a missing sex or a typing error.
        _, first, last, sex, born = people[i]
        first, last = [(first.upper(), f" {last} "), (first, last[:-1]), (first.replace("a", "á"), last.replace("a", "á"))][i // 3 % 3]
        twice.append((1000 + i, first, last, sex if i % 2 else None, born))
    odd = [(2000, None, None, None, None), (2001, " ", "", None, None), (2002, people[5][1], None, "F", None), (2003, "Zed", "Zorn", "F", dt.date(2001, 1, 1))]
    rows = people + twice + odd + people[:9]
    got = {(r.a, r.b): r.probability for r in same_person_pairs(spark.createDataFrame(rows, SCHEMA), "id").collect()}
    assert {(r[0] - 1000, r[0]) for r in twice} <= set(got) and all(0.5 <= p <= 1 for p in got.values())
    by_id = {r[0]: r for r in rows}
    for a, b in combinations(by_id, 2):
        same = [x == y and x is not None for x, y in zip(by_id[a][1:], by_id[b][1:])]
        assert not all(same) or (a, b) in got
    assert len(got) <= len(twice) + 3
    again = same_person_pairs(spark.createDataFrame(rows[::-1], SCHEMA), "id").collect()
    assert {(r.a, r.b): r.probability for r in again} == got


def test_tables_without_pairs(spark):
    for rows in ([], _people()[:1], [(1, None, None, None, None), (2, None, None, None, None)]):
        assert same_person_pairs(spark.createDataFrame(rows, SCHEMA), "id").collect() == []


def test_forecasts_know_earlier_months_only():
    season = np.tile([30, 28, 35, 40, 42, 10, 5, 6, 38, 45, 44, 20], 4) * np.repeat([1, 1.5, 2, 3], 12)
    expected, model, naive = forecast.forecast_series(season)
    assert model < naive and abs(expected / (3 * season[:3]) - 1).max() < 0.7
    made = [forecast._predictions(season[:m], 1) for m in range(24)]
    changed = np.concatenate([season[:24], np.full(24, 7.0)])
    assert all((forecast._predictions(changed[:m], 1) == made[m]).all() for m in range(24))
    flat = np.tile([5.0, 0.0], 24)  # Last year's month is exact, so it is the forecast.
    expected, model, naive = forecast.forecast_series(flat)
    assert naive == 0 and list(expected) == [5, 0, 5]
    assert forecast.forecast_series(np.array([3.0]))[2] == 0.25


def test_demand_forecast_of_each_subject(spark):
    root = data_dir("sf0.01")
    got = runs.subject_demand_forecast(spark, root).collect()
    facts = fact_plans.backfill_session_facts(read_table(spark, root, "raw_sessions")).where("subject_id between 0 and 6")
    months = {(r[0], r[1] * 12 + r[2]): r[3] for r in facts.selectExpr("subject_id s", "year(session_date) y", "month(session_date) m").groupBy("s", "y", "m").count().collect()}
    last = max(m for _, m in months)
    assert len(got) == 3 * len({s for s, _ in months})
    for r in got:
        of = r.eomonth.year * 12 + r.eomonth.month
        assert 1 <= of - last <= 3 and (r.eomonth + dt.timedelta(days=1)).day == 1 and r.forecast_sessions >= 0
        naive = sum(abs(months.get((r.subject_id, m), 0) - months.get((r.subject_id, m - 12), 0)) for m in range(last - 11, last + 1)) / 12
        assert abs(r.naive_error - naive) < 1e-9 and r.model_better == (r.model_error < r.naive_error)
        assert r.model_better or r.forecast_sessions == months.get((r.subject_id, of - 12), 0)
