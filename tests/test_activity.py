"""Live activity periods, survival and daily student summaries."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tutorstar.operators import day_summaries, periods
from tutorstar.plans import facts as fact_plans
from tutorstar.plans import jobs
from tutorstar.sources.tables import read_table, scratch_dir
from tutorstar.streaming.live_periods import LivePeriods, follow_sessions


def test_live_periods_don_t_depend_on_order_or_stops(spark):
    book = read_table(spark, data_dir("sf0.001"), "book_sessions").persist()
    base = scratch_dir(spark, "live-periods-test")
    live = LivePeriods(spark, f"{base}/live", buckets=4)
    for part in (2, 0, 1):
        (book.where(F.pmod(F.xxhash64("session_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{base}/sessions"))
        got = follow_sessions(spark, f"{base}/sessions", live, f"{base}/checkpoint", max_files=1)
    assert spark_rows(got.drop("is_open")) == spark_rows(periods.activity_periods(book))
    latest = book.agg(F.max(F.to_date("stamp"))).first()[0]
    assert {(latest - r.end_ts.date()).days <= 7 for r in got.where("is_open").collect()} == {True}
    live.take(book.where(F.pmod(F.xxhash64("session_id"), F.lit(3)) == 1), 2)  # The last batch once more.
    assert spark_rows(live.current().drop("is_open")) == spark_rows(periods.activity_periods(book))


def sessions(spark, rows):
    """Made-up sessions (id, student, day of January 2026)."""
    return spark.createDataFrame([(i, s, 1, 2, dt.datetime(2026, 1, 1) + dt.timedelta(days=d), 1.0, 0) for i, s, d in rows],
                                 "session_id long, student_id long, tutor_id long, subject_id int, stamp timestamp_ntz, duration double, status int")


def test_a_late_session_reopens_and_joins_periods(spark):
    live = LivePeriods(spark, scratch_dir(spark, "reopened-test"), buckets=2)
    live.take(sessions(spark, [(1, 7, 1), (2, 7, 15), (3, 8, 15)]), 0)
    assert sorted((r.student_id, r.period_no, r.is_open) for r in live.current().collect()) == [(7, 1, False), (7, 2, True), (8, 1, True)]
    live.take(sessions(spark, [(4, 7, 8), (5, 9, 30)]), 1)
    assert sorted((r.student_id, r.sessions, r.is_open) for r in live.current().collect()) == [(7, 3, False), (8, 1, False), (9, 1, True)]
    live.take(sessions(spark, [(6, 8, 24)]), 2)
    assert sorted((r.student_id, r.period_no, r.is_open) for r in live.current().collect()) == [(7, 1, False), (8, 1, False), (8, 2, True), (9, 1, True)]


def test_survival_of_a_worked_example(spark):
    # Periods of 0, 7, 7 and 14 days; one of 7 days is unfinished on day 60.
    rows = [(1, 1, 0), (2, 2, 0), (3, 2, 7), (4, 3, 53), (5, 3, 60), (6, 4, 0), (7, 4, 7), (8, 4, 14)]
    got = periods.survival(sessions(spark, rows)).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.ended, round(r.survival, 6)) for r in got] == [(0, 4, 1, 0.75), (7, 3, 1, 0.5), (14, 1, 1, 0.0)]


def test_any_range_is_answered_from_stored_summaries(spark):
    raw = read_table(spark, data_dir("sf0.01"), "raw_sessions")
    facts = fact_plans.backfill_session_facts(raw, keep_drop=True).persist()
    store = jobs.SilverStore(spark, scratch_dir(spark, "summaries-test"))
    last = fact_plans.latest_drop(raw)
    jobs.summarize_days(facts.where(F.col("load_date") < F.lit(last)), store)
    for _ in range(2):  # Loading a drop again counts nothing twice.
        stored = jobs.summarize_days(facts, store, [last])
    billable = facts.where("status in (0, 1)")
    assert {r[0]: r[1] for r in stored.select("session_date", "sessions").collect()} == {r[0]: r[1] for r in billable.groupBy("session_date").count().collect()}
    for first, end in [("2021-08-24", "2026-03-30"), ("2025-01-01", "2025-01-01"), ("2024-02-03", "2025-07-19"), ("2025-11-30", "2026-01-02"), ("2019-01-01", "2019-02-01")]:
        first, end = dt.date.fromisoformat(first), dt.date.fromisoformat(end)
        exact = billable.where(F.col("session_date").between(first, end)).select("student_id").distinct().count()
        assert abs(day_summaries.students_between(stored, first, end) - exact) <= 0.05 * exact
