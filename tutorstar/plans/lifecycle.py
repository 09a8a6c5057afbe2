"""Student lifecycle rules over the operational books: scheduling, churn, returns, tutor load.

These are the table rules of the business simulation, expressed as joins and aggregations so
that they run on any size of book. The simulation's random draws are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.functions import calendar as cal
from tutorstar.operators.indexing import dense_index
from tutorstar.operators.periods import activity_periods, latest_session, period_start

DEFAULT_RETURN_DAY = dt.date(2026, 9, 15)

__all__ = ["latest_session", "period_start", "activity_periods", "tutor_load", "available_tutors",
           "students_awaiting_first_session", "place_waiting_students", "student_session_context", "sessions_due", "churn_flags",
           "return_candidates", "contract_rate_tier_audit", "seasonal_signups", "next_business_day"]


def next_business_day(sessions: DataFrame) -> dt.date:
    """The day after the date of the greatest stamp in the session book."""
    last = sessions.agg(F.max("stamp")).first()[0]
    return last.date() + dt.timedelta(days=1)


def _last_tutor(sessions: DataFrame) -> DataFrame:
    return latest_session(sessions).select("student_id", F.col("tutor_id").alias("last_tutor_id"))


def tutor_load(sessions: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Per tutor: the recorded load, and the active students whose latest session is theirs."""
    active = students.where(F.col("status") == "Active").select("student_id", "updated")
    derived = (active.join(_last_tutor(sessions), "student_id")
               .groupBy(F.col("last_tutor_id").alias("tutor_id"))
               .agg(F.count(F.lit(1)).alias("derived_load"), F.max("updated").alias("last_change_ts")))
    out = tutors.select("tutor_id", F.col("active_students").alias("recorded_load")).join(derived, "tutor_id", "left")
    return out.select("tutor_id", "recorded_load",
                      F.coalesce(F.col("derived_load"), F.lit(0)).cast("long").alias("derived_load"),
                      "last_change_ts")


def _open_tutors(tutors: DataFrame, cap: int) -> DataFrame:
    return tutors.where(F.col("active_students") < cap).select("tutor_id").withColumn("_open", F.lit(True))


def available_tutors(sessions: DataFrame, students: DataFrame, tutors: DataFrame,
                     cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Per student with sessions: last tutor, whether that tutor is under the cap, and the
    number of tutors under the cap."""
    open_count = tutors.where(F.col("active_students") < cap).agg(F.count(F.lit(1))).scalar()
    last = students.select("student_id").join(_last_tutor(sessions), "student_id")
    out = last.join(_open_tutors(tutors, cap).withColumnRenamed("tutor_id", "last_tutor_id"), "last_tutor_id", "left")
    return out.select("student_id", "last_tutor_id",
                      F.coalesce(F.col("_open"), F.lit(False)).alias("last_tutor_available"),
                      open_count.cast("long").alias("open_tutors"))


def students_awaiting_first_session(sessions: DataFrame, students: DataFrame) -> DataFrame:
    # Distinct first: the join can't split a student who holds very many sessions.
    return (students.join(sessions.select("student_id").distinct(), "student_id", "left_anti")
            .select("student_id", "first_name", "last_name", "status", "created"))


def place_waiting_students(sessions: DataFrame, students: DataFrame, tutors: DataFrame, cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Students without a session, in the order of their sign-up, each with a tutor's free place while places last.

    Students and places are numbered and meet by number. Every tutor's first place comes before
    anyone's second, so new students spread over the tutors."""
    waiting = students_awaiting_first_session(sessions, students).select("student_id", "created")
    places = tutors.where(F.col("active_students") < cap).select(
        "tutor_id", F.explode(F.sequence(F.col("active_students") + 1, F.lit(cap))).alias("nth"))
    served = dense_index(waiting, [F.col("created"), F.col("student_id")], name="place")
    numbered = dense_index(places, [F.col("nth"), F.col("tutor_id")], name="place").select("place", "tutor_id")
    return served.join(numbered, "place", "left").select(
        "student_id", "created", F.col("tutor_id").isNotNull().alias("placed"), "tutor_id")


def student_session_context(sessions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar row: the school calendar, the current period's first session and the latest session."""
    start = period_start(sessions).select(
        "student_id", F.col("session_id").alias("period_start_id"), F.col("stamp").alias("period_start_ts"),
        F.col("subject_id").alias("period_subject_id"), F.col("tutor_id").alias("period_tutor_id"))
    last = latest_session(sessions).select(
        "student_id", F.col("session_id").alias("last_session_id"), F.col("stamp").alias("last_session_ts"))
    return calendar.join(start, "student_id", "left").join(last, "student_id", "left").select(
        "student_id", "summer_cutoff_month", "summer_cutoff_day", "returnable", "school_year_start_month",
        "period_start_id", "period_start_ts", "period_subject_id", "period_tutor_id",
        "last_session_id", "last_session_ts")


def sessions_due(sessions: DataFrame, students: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Active students whose latest session was exactly seven days before `day`."""
    day = day or next_business_day(sessions)
    last = latest_session(sessions).where(F.to_date("stamp") == F.lit(day - dt.timedelta(days=7)))
    active = students.where(F.col("status") == "Active").select("student_id")
    start = period_start(sessions).select("student_id", F.col("stamp").alias("period_start_ts"),
                                          F.col("tutor_id").alias("_pt"), F.col("subject_id").alias("_ps"))
    out = active.join(last, "student_id").join(start, "student_id")
    return out.select("student_id", F.col("session_id").alias("last_session_id"),
                      F.col("stamp").alias("last_session_ts"), "period_start_ts",
                      F.col("_pt").alias("tutor_id"), F.col("_ps").alias("subject_id"))


def churn_flags(sessions: DataFrame, students: DataFrame, calendar: DataFrame,
                day: dt.date | None = None) -> DataFrame:
    """For students due on `day`: test-prep students leave after 120 days in their period;
    others leave once their last session is past this year's summer cutoff, and may return."""
    day = day or next_business_day(sessions)
    due = sessions_due(sessions, students, day).join(calendar, "student_id")
    last_day = F.to_date("last_session_ts")
    prep_days = F.datediff(last_day, F.to_date("period_start_ts"))
    cutoff = F.make_date(F.lit(day.year), F.col("summer_cutoff_month"), F.col("summer_cutoff_day"))
    school_end = (F.col("subject_id") != settings.TEST_PREP_SUBJECT) & (last_day > cutoff)
    prep_done = (F.col("subject_id") == settings.TEST_PREP_SUBJECT) & (prep_days > 120)
    return due.select("student_id", "subject_id", prep_days.alias("prep_days"),
                      (prep_done | school_end).alias("leaves"), school_end.alias("returnable_after"))


def return_candidates(sessions: DataFrame, students: DataFrame, tutors: DataFrame, calendar: DataFrame,
                      day: dt.date = DEFAULT_RETURN_DAY, cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Inactive returnable students below grade 12 whose school year starts in `day`'s month."""
    cal_ok = calendar.where((F.col("returnable") == 1) & (F.col("school_year_start_month") == day.month)).select("student_id")
    inactive = students.where((F.col("status") == "Inactive") & (F.col("grade") < 12)).select("student_id", "grade")
    out = (inactive.join(cal_ok, "student_id")
           .join(_last_tutor(sessions), "student_id", "left")
           .join(_open_tutors(tutors, cap).withColumnRenamed("tutor_id", "last_tutor_id"), "last_tutor_id", "left"))
    return out.select("student_id", "grade", (F.col("grade") + 1).alias("next_grade"), "last_tutor_id",
                      F.coalesce(F.col("_open"), F.lit(False)).alias("preferred_tutor_open"))


def contract_rate_tier_audit(students: DataFrame, opening_year: int | None = None) -> DataFrame:
    """Each student's rate against the tier of the year of sign-up."""
    first_year = F.lit(opening_year) if opening_year is not None else students.agg(F.year(F.min("created"))).scalar()
    years = F.year("created") - first_year
    tier = cal.rate_tier(years)
    return students.select("student_id", "contract_rate", years.cast("int").alias("years"),
                           tier.cast("int").alias("tier_rate"), (F.col("contract_rate") == tier).alias("matches"))


def seasonal_signups(students: DataFrame) -> DataFrame:
    d = F.to_date("created")
    return (students.groupBy(F.year(d).alias("year"), cal.season(d).alias("season"))
            .agg(F.count(F.lit(1)).alias("new_students")))


# DuckDB statements of the same results over the books, used by the tests.

LATEST_SESSION_SQL = """
SELECT session_id, student_id, tutor_id, subject_id, stamp, duration, status FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY stamp DESC, session_id DESC) AS rn
  FROM book_sessions) WHERE rn = 1
"""

_PERIODS = """
WITH o AS (
  SELECT *, LAG(CAST(stamp AS DATE)) OVER (PARTITION BY student_id ORDER BY stamp, session_id) AS prev_day
  FROM book_sessions),
p AS (
  SELECT *, SUM(CASE WHEN prev_day IS NULL OR CAST(stamp AS DATE) - prev_day > 7 THEN 1 ELSE 0 END)
    OVER (PARTITION BY student_id ORDER BY stamp, session_id ROWS UNBOUNDED PRECEDING) AS period_no
  FROM o)
"""

PERIOD_START_SQL = _PERIODS + """
SELECT session_id, student_id, tutor_id, subject_id, stamp, duration, status FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY period_no DESC, stamp, session_id) AS rn FROM p)
WHERE rn = 1
"""

ACTIVITY_PERIODS_SQL = _PERIODS + """
SELECT student_id, CAST(period_no AS INTEGER) AS period_no,
  arg_min(session_id, (stamp, session_id)) AS first_session_id, MIN(stamp) AS start_ts, MAX(stamp) AS end_ts,
  COUNT(*) AS sessions, COUNT(*) FILTER (WHERE status <> 2) AS billable_sessions, SUM(duration) AS hours
FROM p GROUP BY ALL
"""

TUTOR_LOAD_SQL = """
WITH l AS (""" + LATEST_SESSION_SQL + """),
d AS (SELECT l.tutor_id, COUNT(*) AS n, MAX(s.updated) AS u FROM book_students s JOIN l USING (student_id)
      WHERE s.status = 'Active' GROUP BY l.tutor_id)
SELECT t.tutor_id, t.active_students AS recorded_load, COALESCE(d.n, 0) AS derived_load, d.u AS last_change_ts
FROM book_tutors t LEFT JOIN d USING (tutor_id)
"""

AVAILABLE_TUTORS_SQL = """
WITH l AS (""" + LATEST_SESSION_SQL + """)
SELECT s.student_id, l.tutor_id AS last_tutor_id,
  COALESCE((SELECT t.active_students < 30 FROM book_tutors t WHERE t.tutor_id = l.tutor_id), FALSE) AS last_tutor_available,
  (SELECT COUNT(*) FROM book_tutors WHERE active_students < 30) AS open_tutors
FROM book_students s JOIN l USING (student_id)
"""

AWAITING_FIRST_SESSION_SQL = """
SELECT student_id, first_name, last_name, status, created FROM book_students
WHERE student_id NOT IN (SELECT student_id FROM book_sessions)
"""

SESSION_CONTEXT_SQL = """
WITH ps AS (""" + PERIOD_START_SQL + """), l AS (""" + LATEST_SESSION_SQL + """)
SELECT c.student_id, c.summer_cutoff_month, c.summer_cutoff_day, c.returnable, c.school_year_start_month,
  ps.session_id AS period_start_id, ps.stamp AS period_start_ts, ps.subject_id AS period_subject_id,
  ps.tutor_id AS period_tutor_id, l.session_id AS last_session_id, l.stamp AS last_session_ts
FROM student_calendar c LEFT JOIN ps USING (student_id) LEFT JOIN l USING (student_id)
"""

_DUE = """
WITH b AS (SELECT CAST(MAX(stamp) AS DATE) + 1 AS day FROM book_sessions),
ps AS (""" + PERIOD_START_SQL + """), l AS (""" + LATEST_SESSION_SQL + """),
due AS (
  SELECT s.student_id, l.session_id AS last_session_id, l.stamp AS last_session_ts, ps.stamp AS period_start_ts,
    ps.tutor_id, ps.subject_id
  FROM book_students s JOIN l USING (student_id) JOIN ps USING (student_id)
  WHERE s.status = 'Active' AND CAST(l.stamp AS DATE) = (SELECT day FROM b) - 7)
"""

SESSIONS_DUE_SQL = _DUE + "SELECT * FROM due"

CHURN_FLAGS_SQL = _DUE + """
SELECT d.student_id, d.subject_id,
  CAST(CAST(d.last_session_ts AS DATE) - CAST(d.period_start_ts AS DATE) AS INTEGER) AS prep_days,
  (d.subject_id = 1 AND CAST(d.last_session_ts AS DATE) - CAST(d.period_start_ts AS DATE) > 120)
  OR (d.subject_id <> 1 AND CAST(d.last_session_ts AS DATE) >
      make_date(year((SELECT day FROM b)), c.summer_cutoff_month, c.summer_cutoff_day)) AS leaves,
  d.subject_id <> 1 AND CAST(d.last_session_ts AS DATE) >
      make_date(year((SELECT day FROM b)), c.summer_cutoff_month, c.summer_cutoff_day) AS returnable_after
FROM due d JOIN student_calendar c USING (student_id)
"""

RETURN_CANDIDATES_SQL = """
WITH l AS (""" + LATEST_SESSION_SQL + """)
SELECT s.student_id, s.grade, s.grade + 1 AS next_grade, l.tutor_id AS last_tutor_id,
  COALESCE((SELECT t.active_students < 30 FROM book_tutors t WHERE t.tutor_id = l.tutor_id), FALSE) AS preferred_tutor_open
FROM book_students s JOIN student_calendar c USING (student_id) LEFT JOIN l USING (student_id)
WHERE s.status = 'Inactive' AND s.grade < 12 AND c.returnable = 1 AND c.school_year_start_month = 9
"""

RATE_TIER_AUDIT_SQL = """
WITH o AS (SELECT year(MIN(created)) AS y FROM book_students)
SELECT student_id, contract_rate, CAST(year(created) - (SELECT y FROM o) AS INTEGER) AS years,
  CASE WHEN year(created) - (SELECT y FROM o) < 2 THEN 80 WHEN year(created) - (SELECT y FROM o) < 3 THEN 100
       ELSE 120 END AS tier_rate,
  contract_rate = CASE WHEN year(created) - (SELECT y FROM o) < 2 THEN 80
                       WHEN year(created) - (SELECT y FROM o) < 3 THEN 100 ELSE 120 END AS matches
FROM book_students
"""

SEASONAL_SIGNUPS_SQL = """
SELECT CAST(year(created) AS INTEGER) AS year,
  CASE WHEN month(created) BETWEEN 9 AND 11 THEN 'fall' WHEN month(created) BETWEEN 6 AND 8 THEN 'summer'
       ELSE 'spring' END AS season, COUNT(*) AS new_students
FROM book_students GROUP BY ALL
"""

# Kaplan-Meier estimate of the length of activity periods, per subject of their first session.
STUDENT_SURVIVAL_SQL = """
WITH days AS (SELECT *, CAST(stamp AS DATE) AS day, LAG(CAST(stamp AS DATE)) OVER w AS before FROM book_sessions
              WINDOW w AS (PARTITION BY student_id ORDER BY stamp, session_id)),
numbered AS (SELECT *, SUM(CASE WHEN before IS NULL OR day - before > 7 THEN 1 ELSE 0 END)
               OVER (PARTITION BY student_id ORDER BY stamp, session_id ROWS UNBOUNDED PRECEDING) AS period FROM days),
periods AS (SELECT arg_min(subject_id, (stamp, session_id)) AS subject_id, MAX(day) - MIN(day) AS days,
              (SELECT MAX(day) FROM days) - MAX(day) > 7 AS over FROM numbered GROUP BY student_id, period),
lengths AS (SELECT subject_id, days, COUNT(*) FILTER (WHERE over) AS ended FROM periods GROUP BY ALL HAVING COUNT(*) FILTER (WHERE over) > 0),
risks AS (SELECT l.*, (SELECT COUNT(*) FROM periods p WHERE p.subject_id = l.subject_id AND p.days >= l.days) AS at_risk FROM lengths l)
SELECT subject_id, CAST(days AS INTEGER) AS days, at_risk, ended,
  (SELECT PRODUCT(1 - e.ended / e.at_risk) FROM risks e WHERE e.subject_id = r.subject_id AND e.days <= r.days) AS survival FROM risks r
"""
