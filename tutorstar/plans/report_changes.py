"""Stored reports kept up to date by what each drop changes.

A row of the revenue report adds up sessions, each priced with the current versions of its student and
its tutor. All three come and go with drops: a session counts from its load on, and a version from the
drop that brought it to the drop that closed it. So a priced session is a product of three step
functions of time, and the report changes by the product of their steps, on the latest of their days.
That gives the changes of every drop in one pass, with retractions, and without building any report twice.

The changes are stored by drop (`rev_changes/load_date=D/`), in exact decimals that cancel without a
rest. A month of the stored report is the sum of its changes, and only months with new ones are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tutorstar.functions import calendar as cal
from tutorstar.operators import scd2
from tutorstar.plans import jobs, reports

#: Room for sums of 10^17 with ten places; times a rate or a count it still fits Spark's 38 digits.
_AMOUNT = DecimalType(27, 10)
_GROUP = ["eomonth", "contractor", "subject", "status"]
_AMOUNTS = ["revenue", "hours", "expense"]
#: Sessions, and those of them whose student and whose tutor have a rate: without any, a sum is NULL, not 0.
_COUNTS = ["sessions", "priced", "paid"]

CHANGE_SCHEMA = StructType([StructField(name, kind) for names, kind in [
    (["eomonth"], DateType()), (_GROUP[1:], StringType()), (_AMOUNTS, _AMOUNT), (_COUNTS, LongType()), (["load_date"], DateType())]
    for name in names])


def _steps(dim: DataFrame, key: str, *values: Column) -> DataFrame:
    """(key, values, day, step): by how many the current versions with these values grow or shrink in a drop.

    A version that replaces one with the same values leaves no step."""
    opened, closed = F.to_date("slv_ingest_ts"), F.when(~F.col("is_current"), F.to_date("effective_end_ts"))
    turns = F.array(F.struct(opened.alias("day"), F.lit(1).alias("step")), F.struct(closed.alias("day"), F.lit(-1).alias("step")))
    each = dim.select(key, *values, F.explode(turns).alias("turn")).where("turn.day is not null")
    names = [c for c in each.columns if c != "turn"]
    return (each.groupBy(*names, F.col("turn.day").alias("step_day")).agg(F.sum("turn.step").cast("int").alias("step"))
            .where("step <> 0"))


def _sum(amount: Column, name: str) -> Column:
    return F.coalesce(F.sum(amount.cast(_AMOUNT)), F.lit(0)).cast(_AMOUNT).alias(name)


def revenue_changes(facts: DataFrame, students: DataFrame, tutors: DataFrame, first: dt.date | None = None) -> DataFrame:
    """By how much each drop, from `first` on, changes each row of the revenue report."""
    student_steps = _steps(students, "student_id", F.col("contract_rate").alias("s_rate"))
    tutor_steps = _steps(tutors, "tutor_id", F.col("contract_rate").alias("t_rate"),
                         cal.contractor_name(F.col("last_name"), F.col("first_name")).alias("contractor"))
    cells = (facts.groupBy("student_id", "tutor_id", "subject_id", "status", cal.eomonth(F.col("session_date")).alias("eomonth"),
                           F.to_date("slv_ingest_ts").alias("day"))
             .agg(F.sum("duration").cast(_AMOUNT).alias("hours"), F.count(F.lit(1)).alias("n"))
             .withColumn("subject", cal.subject_name(F.col("subject_id"))).withColumn("status", cal.status_name(F.col("status")))
             .where("subject is not null and status is not null"))
    if first is not None:  # Only new sessions and those of people who changed can change the report.
        for steps, key in [(student_steps, "student_id"), (tutor_steps, "tutor_id")]:
            changed = steps.where(F.col("step_day") >= F.lit(first)).select(key, F.lit(True).alias(f"{key}_changed")).distinct()
            cells = cells.join(changed, key, "left")
        cells = cells.where((F.col("day") >= F.lit(first)) | F.col("student_id_changed") | F.col("tutor_id_changed"))

    n = F.col("n") * F.col("step")
    # Summed over students before tutors join, as tutors have many of them.
    by_tutor = (cells.join(student_steps, "student_id")
                .groupBy("tutor_id", "eomonth", "subject", "status", F.greatest("day", "step_day").alias("day"))
                .agg(_sum(F.col("hours") * F.col("s_rate") * F.col("step"), "revenue"), _sum(F.col("hours") * F.col("step"), "hours"),
                     F.sum(n).alias("n"), F.sum(F.when(F.col("s_rate").isNotNull(), n).otherwise(0)).alias("priced")))
    changes = (by_tutor.join(tutor_steps, "tutor_id").groupBy(*_GROUP, F.greatest("day", "step_day").alias("load_date"))
               .agg(_sum(F.col("revenue") * F.col("step"), "revenue"), _sum(F.col("hours") * F.col("step"), "hours"),
                    _sum(F.col("hours") * F.col("t_rate") * F.col("step"), "expense"), F.sum(n).alias("sessions"),
                    F.sum(F.col("priced") * F.col("step")).alias("priced"),
                    F.sum(F.when(F.col("t_rate").isNotNull(), n).otherwise(0)).alias("paid")))
    if first is not None:
        changes = changes.where(F.col("load_date") >= F.lit(first))
    return changes.where(" or ".join(f"{c} <> 0" for c in _AMOUNTS + _COUNTS)).select(*CHANGE_SCHEMA.names)


def _figures() -> list[Column]:
    """Revenue, hours, expense and sessions as the report has them, from summed changes."""
    return [F.when(F.col("priced") > 0, F.col("revenue")).cast("double").alias("revenue"), F.col("hours").cast("double").alias("hours"),
            F.when(F.col("paid") > 0, F.col("expense")).cast("double").alias("expense"), F.col("sessions").cast("long").alias("sessions")]


def stored_changes(store: jobs.SilverStore) -> DataFrame:
    return store.read("rev_changes", CHANGE_SCHEMA)


def refresh_changed_reports(store: jobs.SilverStore, drops: list[dt.date] | None = None, generated_at: dt.datetime | None = None) -> list[dt.date]:
    """Bring both stored reports up to date once `drops` are loaded (default: all of the store's); return the months written.

    Drops that follow one of `drops` count as changed too, as an earlier one that is loaded again can change
    what they do. Months that don't change keep their files. Every row of the student report states how fresh
    it is, so that report is replaced as a whole. The first refresh of a store takes all of its drops."""
    if drops is not None and not drops:
        return []
    if stored_changes(store).isEmpty():
        drops = None
    facts, students, tutors = jobs.final_facts(store), store.dimension(scd2.STUDENTS), store.dimension(scd2.TUTORS)
    first = min(drops) if drops else None
    later = None if first is None else sorted({d for d in store.completed() if d >= first} | set(drops))

    def months() -> set[dt.date]:
        changes = stored_changes(store)
        changes = changes if first is None else changes.where(F.col("load_date") >= F.lit(first))
        return {r[0] for r in changes.select("eomonth").distinct().collect()}

    before = months()
    store.replace_drops(revenue_changes(facts, students, tutors, first), "rev_changes", CHANGE_SCHEMA, later)
    changed = sorted(before | months())
    rows = (stored_changes(store).where(F.col("eomonth").isin(*changed)).groupBy(*_GROUP)
            .agg(*[F.sum(c).alias(c) for c in _AMOUNTS + _COUNTS]).where("sessions > 0")
            .select(cal.month_label(F.col("eomonth")).alias("month"), *_GROUP, *_figures()))
    jobs.replace_months(store, rows.select(*reports.REVENUE_COLUMNS), changed)
    generated_at = generated_at or dt.datetime.now().replace(microsecond=0)
    jobs.replace_gold(store, "active_students", reports.active_students_report(facts, students, tutors, generated_at))
    return changed


def figures_by_drop(changes: DataFrame, drops: list[dt.date]) -> DataFrame:
    """(ingest_date, eomonth, revenue, expense, hours, sessions): each month's figures as they stood after each of `drops`."""
    history = Window.partitionBy("eomonth").orderBy("load_date")  # One row for each drop that changed the month.
    running = (changes.groupBy("eomonth", "load_date").agg(*[F.sum(c).alias(c) for c in _AMOUNTS + _COUNTS])
               .select("eomonth", "load_date", F.lead("load_date").over(history).alias("until"),
                       *[F.sum(c).over(history).alias(c) for c in _AMOUNTS + _COUNTS]).where("sessions > 0"))
    standing = F.filter(F.array(*[F.lit(d) for d in drops]),
                        lambda d: (d >= F.col("load_date")) & (F.col("until").isNull() | (d < F.col("until"))))
    return (running.withColumn("ingest_date", F.explode(standing)).select("ingest_date", "eomonth", *_figures())
            .select("ingest_date", "eomonth", "revenue", "expense", "hours", "sessions"))
