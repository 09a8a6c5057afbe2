"""Latest sessions and activity periods of students in the operational session book.

A new activity period starts at a student's first session and wherever a session's date is
more than `gap` days after the previous session's date. Only the first session of a day can
start a period, so sessions are first collapsed to one row per student and day (map-side
combined); the per-student window then runs over days, whose count is bounded by the calendar
span, however many sessions a pooled account books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tutorstar import settings

SESSION_COLUMNS = ["session_id", "student_id", "tutor_id", "subject_id", "stamp", "duration", "status"]
_ROW = ["stamp", "session_id", "tutor_id", "subject_id", "duration", "status"]


def _unpack(df: DataFrame, struct_col: str) -> DataFrame:
    return df.select(*[(F.col(struct_col)[c] if c != "student_id" else F.col("student_id")).alias(c)
                       for c in SESSION_COLUMNS])


def latest_session(sessions: DataFrame) -> DataFrame:
    """Per student, the row with the greatest stamp, ties to the larger session_id."""
    best = sessions.groupBy("student_id").agg(F.max(F.struct(*_ROW)).alias("_r"))
    return _unpack(best, "_r")


def day_totals(sessions: DataFrame) -> DataFrame:
    """One row per student and session day with that day's first row and the day's totals."""
    return sessions.groupBy("student_id", F.to_date("stamp").alias("_day")).agg(
        F.min(F.struct(*_ROW)).alias("_first"),
        F.max("stamp").alias("_last_stamp"),
        F.count(F.lit(1)).alias("_sessions"),
        F.count_if(F.col("status") != settings.CANCELLED).alias("_billable"),
        F.sum("duration").alias("_hours"))


def merged_days(totals: DataFrame) -> DataFrame:
    """Day totals of several parts of the sessions, brought together."""
    return totals.groupBy("student_id", "_day").agg(
        F.min("_first").alias("_first"), F.max("_last_stamp").alias("_last_stamp"),
        *[F.sum(c).alias(c) for c in ("_sessions", "_billable", "_hours")])


def numbered_days(days: DataFrame, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Day totals with `_starts` (the day starts a new period) and `_period` (the period number, from 1)."""
    w = Window.partitionBy("student_id").orderBy("_day")
    prev = F.lag("_day").over(w)
    days = days.withColumn("_starts", prev.isNull() | (F.datediff(F.col("_day"), prev) > gap))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("_period", F.sum(F.col("_starts").cast("int")).over(running))


def period_start(sessions: DataFrame, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Per student, the first session of the latest activity period."""
    starts = numbered_days(day_totals(sessions), gap).where(F.col("_starts"))
    best = starts.groupBy("student_id").agg(F.max_by("_first", "_day").alias("_r"))
    return _unpack(best, "_r")


def activity_periods(sessions: DataFrame, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Every activity period of every student with its bounds and totals."""
    return periods_of(day_totals(sessions), gap)


def periods_of(days: DataFrame, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Activity periods from day totals."""
    out = numbered_days(days, gap).groupBy("student_id", F.col("_period").alias("period_no")).agg(
        F.min("_first").alias("_f"),
        F.max("_last_stamp").alias("end_ts"),
        F.sum("_sessions").alias("sessions"),
        F.sum("_billable").alias("billable_sessions"),
        F.sum("_hours").alias("hours"))
    return out.select("student_id", F.col("period_no").cast("int"),
                      F.col("_f")["session_id"].alias("first_session_id"),
                      F.col("_f")["stamp"].alias("start_ts"), "end_ts",
                      F.col("sessions").cast("long"), F.col("billable_sessions").cast("long"),
                      F.col("hours").cast("double"))


def survival(sessions: DataFrame, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Kaplan-Meier estimate of how long activity periods last, per subject of their first session.

    A period is over once more than `gap` days have passed since; until then it only says that the student
    stayed that long. Lengths are few, whatever the number of periods, so the running totals stay small."""
    periods = numbered_days(day_totals(sessions), gap).groupBy("student_id", "_period").agg(
        F.min("_first")["subject_id"].alias("subject_id"), F.min("_day").alias("first"), F.max("_day").alias("last"))
    today = sessions.agg(F.max(F.to_date("stamp"))).scalar()
    lengths = periods.groupBy("subject_id", F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("_periods"), F.count_if(F.datediff(today, F.col("last")) > gap).alias("ended"))
    by_subject = Window.partitionBy("subject_id")
    lasting = lengths.withColumn("at_risk", F.sum("_periods").over(by_subject.orderBy(F.desc("days")))).where("ended > 0")
    kept = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_subject.orderBy("days"))
    return lasting.select("subject_id", "days", F.col("at_risk").cast("long"), F.col("ended").cast("long"), kept.alias("survival"))
