"""Gold reports over the session facts and the type-2 dimensions.

Facts are aggregated first, down to one row per combination of the keys that the report joins
on (student, tutor, subject, status, month), and only then joined to the dimensions. The join
inputs therefore grow with the number of students, tutors and months, not with the number of
sessions, and a hot student's rows are combined map-side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.functions import calendar as cal
from tutorstar.functions.repair import ts_lit
from tutorstar.operators import scd2
from tutorstar.operators.forecast import forecast_months
from tutorstar.plans.facts import BACKFILL_FACTS_SQL

DEFAULT_GENERATED_AT = dt.datetime(2026, 4, 1, 6, 0, 0)

REVENUE_COLUMNS = ["month", "eomonth", "revenue", "contractor", "hours", "expense", "sessions", "subject", "status"]
ACTIVE_COLUMNS = ["student_id", "first_name", "last_name", "sex", "date_of_birth", "grade", "status",
                  "contract_rate", "current_subject", "current_tutor", "first_session_ts", "last_session_ts",
                  "lifetime_billable_sessions", "lifetime_cancelled_sessions", "as_of_ts", "gold_generated_at"]



def _billable() -> Column:
    return F.col("status") != settings.CANCELLED


def _known_subject() -> Column:
    return F.col("subject_id").between(0, 6)


def current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def _month_cells(facts: DataFrame) -> DataFrame:
    """Facts summed per student, tutor, subject, status and month end."""
    return (facts.groupBy("student_id", "tutor_id", "subject_id", "status",
                          cal.eomonth(F.col("session_date")).alias("eomonth"))
            .agg(F.sum("duration").alias("_hours"), F.count(F.lit(1)).alias("_n")))


def _priced_cells(facts: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Month cells joined to every current student and tutor version and to both lookups;
    cells without a match in any of them drop out."""
    cells = (_month_cells(facts)
             .withColumn("subject", cal.subject_name(F.col("subject_id")))
             .withColumn("status_name", cal.status_name(F.col("status")))
             .where(F.col("subject").isNotNull() & F.col("status_name").isNotNull()))
    s = current(students).select("student_id", F.col("contract_rate").alias("_s_rate"))
    t = current(tutors).select("tutor_id", F.col("contract_rate").alias("_t_rate"),
                               cal.contractor_name(F.col("last_name"), F.col("first_name")).alias("contractor"))
    return cells.join(s, "student_id").join(t, "tutor_id")


def monthly_revenue_report(facts: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Revenue, expense, hours and sessions by month, contractor name, subject and status.
    Current rates price all history; tutors sharing a name merge into one contractor."""
    priced = _priced_cells(facts, students, tutors)
    out = priced.groupBy("eomonth", "contractor", "subject", F.col("status_name").alias("status")).agg(
        F.sum(F.col("_s_rate") * F.col("_hours")).alias("revenue"),
        F.sum("_hours").alias("hours"),
        F.sum(F.col("_t_rate") * F.col("_hours")).alias("expense"),
        F.sum("_n").alias("sessions"))
    return out.select(cal.month_label(F.col("eomonth")).alias("month"), "eomonth",
                      F.col("revenue").cast("double"), "contractor", F.col("hours").cast("double"),
                      F.col("expense").cast("double"), F.col("sessions").cast("long"), "subject", "status")


def billable_revenue_by_month(facts: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Monthly revenue, expense, margin, hours and sessions of completed and no-show sessions."""
    priced = _priced_cells(facts, students, tutors).where(F.col("status").isin(0, 1))
    out = priced.groupBy("eomonth").agg(
        F.sum(F.col("_s_rate") * F.col("_hours")).cast("double").alias("revenue"),
        F.sum(F.col("_t_rate") * F.col("_hours")).cast("double").alias("expense"),
        F.sum("_hours").cast("double").alias("hours"),
        F.sum("_n").cast("long").alias("sessions"))
    return out.select("eomonth", "revenue", "expense", (F.col("revenue") - F.col("expense")).alias("margin"),
                      "hours", "sessions")


def active_students_report(facts: DataFrame, students: DataFrame, tutors: DataFrame,
                           generated_at: dt.datetime = DEFAULT_GENERATED_AT) -> DataFrame:
    """Every current 'Active' student version with lifetime statistics, the subject of the
    latest session with a known subject, and the current name of the latest session's tutor
    among tutors with a current version."""
    ts_sid = (F.col("session_ts"), F.col("session_id"))
    per_pair = facts.groupBy("student_id", "tutor_id").agg(
        F.min(F.when(_billable(), F.col("session_ts"))).alias("_first"),
        F.max(F.when(_billable(), F.col("session_ts"))).alias("_last"),
        F.count_if(_billable()).alias("_billable"),
        F.count_if(~_billable()).alias("_cancelled"),
        F.max(F.when(_known_subject(), F.struct(*ts_sid, F.col("subject_id")))).alias("_subject"),
        F.max(F.struct(*ts_sid)).alias("_latest"),
    )
    names = (current(tutors).groupBy("tutor_id").agg(
        F.max(F.struct("tutor_sk", cal.contractor_name(F.col("last_name"), F.col("first_name")).alias("n")))["n"]
        .alias("_tutor_name"))
        .withColumn("_has_current", F.lit(True)))
    per_pair = per_pair.join(names, "tutor_id", "left")
    tutor_pick = F.when(F.col("_has_current"), F.struct(F.col("_latest")["session_ts"], F.col("_latest")["session_id"],
                                                        F.col("_tutor_name").alias("n")))
    stats = per_pair.groupBy("student_id").agg(
        F.min("_first").alias("first_session_ts"),
        F.max("_last").alias("last_session_ts"),
        F.sum("_billable").alias("_billable"),
        F.sum("_cancelled").alias("_cancelled"),
        F.max("_subject")["subject_id"].alias("_subject_id"),
        F.max(tutor_pick)["n"].alias("current_tutor"),
    )
    as_of = facts.agg(F.max("slv_ingest_ts")).scalar()
    active = current(students).where(F.col("status") == "Active")
    out = active.join(stats, "student_id", "left")
    return out.select(
        "student_id", "first_name", "last_name", "sex", "date_of_birth", "grade", "status", "contract_rate",
        cal.subject_name(F.col("_subject_id")).alias("current_subject"),
        "current_tutor", "first_session_ts", "last_session_ts",
        F.when(F.col("_billable") > 0, F.col("_billable")).cast("long").alias("lifetime_billable_sessions"),
        F.coalesce(F.col("_cancelled"), F.lit(0)).cast("long").alias("lifetime_cancelled_sessions"),
        as_of.alias("as_of_ts"),
        ts_lit(generated_at).alias("gold_generated_at"),
    )


def contractor_utilization(facts: DataFrame, cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Per tutor and month end: hours, sessions, distinct students and students / cap."""
    out = facts.groupBy("tutor_id", cal.eomonth(F.col("session_date")).alias("eomonth")).agg(
        F.sum("duration").alias("hours"), F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("student_id").alias("students"))
    return out.withColumn("utilization", F.col("students") / F.lit(float(cap)))


def _subject_facts(facts: DataFrame) -> DataFrame:
    return (facts.where(_known_subject())
            .withColumn("eomonth", cal.eomonth(F.col("session_date")))
            .withColumn("subject", cal.subject_name(F.col("subject_id"))))


def subject_demand(facts: DataFrame) -> DataFrame:
    """Per month end and subject: sessions, hours and distinct students."""
    return _subject_facts(facts).groupBy("eomonth", "subject").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("hours"),
        F.count_distinct("student_id").alias("students"))


def subject_demand_forecast(facts: DataFrame) -> DataFrame:
    """Expected sessions of each subject in the next three months, beside the error of such forecasts over the past year."""
    return forecast_months(_subject_facts(facts), "subject_id", "session_date").withColumnRenamed("forecast", "forecast_sessions")


def approx_subject_demand(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Subject demand with a HyperLogLog++ estimate of distinct students (mergeable sketches,
    no per-group set of ids)."""
    return _subject_facts(facts).groupBy("eomonth", "subject").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("duration").alias("hours"),
        F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_students"))


def approx_monthly_active_students(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month end: billable fact rows and an estimate of distinct students among them."""
    billable = facts.where(F.col("status").isin(0, 1))
    return billable.groupBy(cal.eomonth(F.col("session_date")).alias("eomonth")).agg(
        F.count(F.lit(1)).alias("billable_sessions"),
        F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_students"))


def unmatched_fact_keys(facts: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Facts that the revenue report drops, counted under every reason that applies."""
    cells = facts.groupBy("student_id", "tutor_id", "subject_id", "status").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("duration").alias("_hours"))
    s = current(students).select("student_id").distinct().withColumn("_s", F.lit(True))
    t = current(tutors).select("tutor_id").distinct().withColumn("_t", F.lit(True))
    flagged = cells.join(s, "student_id", "left").join(t, "tutor_id", "left")
    reasons = [
        ("no_current_student", F.col("_s").isNull()),
        ("no_current_tutor", F.col("_t").isNull()),
        ("unknown_subject", F.col("subject_id").isNull() | ~F.col("subject_id").between(0, 6)),
        ("unknown_status", F.col("status").isNull() | ~F.col("status").between(0, 2)),
    ]
    aggs = []
    for name, cond in reasons:
        aggs += [F.sum(F.when(cond, F.col("_n")).otherwise(0)).alias(f"{name}__facts"),
                 F.sum(F.when(cond, F.col("_hours")).otherwise(0.0)).alias(f"{name}__hours")]
    wide = flagged.agg(*aggs)
    stacked = ", ".join(f"'{n}', coalesce({n}__facts, 0), coalesce({n}__hours, 0.0)" for n, _ in reasons)
    return wide.selectExpr(f"stack({len(reasons)}, {stacked}) as (reason, facts, hours)").select(
        "reason", F.col("facts").cast("long"), F.col("hours").cast("double"))


def contractor_name_collisions(tutors: DataFrame) -> DataFrame:
    """Contractor names held by two or more current tutors."""
    named = current(tutors).withColumn("contractor", cal.contractor_name(F.col("last_name"), F.col("first_name")))
    out = named.groupBy("contractor").agg(
        F.count_distinct("tutor_id").alias("tutors"),
        F.min("tutor_id").alias("min_tutor_id"), F.max("tutor_id").alias("max_tutor_id"))
    return out.where(F.col("tutors") >= 2)



def student_retention_cohorts(facts: DataFrame, offsets: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Monthly cohorts of students by the month of their first billable session, and how many
    of each cohort still have a billable session 1, 3 and 6 months later.

    Facts are reduced to one row per student and active month before the cohort join, so the
    work grows with student-months, not with sessions."""
    billable = facts.where(_billable())
    months = billable.select("student_id", F.trunc("session_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("student_id").agg(F.min("month").alias("cohort"))
    joined = months.join(cohorts, "student_id").withColumn("k", F.months_between("month", "cohort").cast("int"))
    out = joined.groupBy("cohort").agg(
        F.count_if(F.col("k") == 0).alias("cohort_students"),
        *[F.count_if(F.col("k") == k).alias(f"retained_{k}") for k in offsets])
    return out.select(F.last_day("cohort").alias("cohort_month"), F.col("cohort_students").cast("long"),
                      *[F.col(f"retained_{k}").cast("long") for k in offsets],
                      *[(F.col(f"retained_{k}") / F.col("cohort_students")).alias(f"retention_{k}") for k in offsets])



def active_roster_by_drop(raw_students: DataFrame) -> DataFrame:
    """Per drop with changes: active students after it, and how many joined, returned and lapsed since the one before.

    Each version counts from the drop that brought it to the drop that closed it, so the dimension
    is read once instead of once for each drop."""
    versions = scd2.rebuild(raw_students, scd2.STUDENTS).select(
        "student_id", F.to_date("slv_ingest_ts").alias("opened"), F.to_date("effective_end_ts").alias("closed"),
        ((F.col("status") == "Active") & (F.col("effective_end_ts") > F.col("slv_ingest_ts"))).alias("counts"))
    change = F.when(~F.coalesce("counts", F.lit(False)), 0)
    steps = versions.select("student_id", F.explode(F.array(
        F.struct(F.col("opened").alias("day"), change.otherwise(1).alias("step"), F.lit(True).alias("seen")),
        F.struct(F.col("closed").alias("day"), change.otherwise(-1).alias("step"), F.lit(False).alias("seen")))).alias("s"))
    daily = steps.groupBy("student_id", "s.day").agg(F.sum("s.step").alias("step"), F.max("s.seen").alias("seen"))
    # One row for each drop that changed the student.
    history = Window.partitionBy("student_id").orderBy("day")
    earlier = history.rowsBetween(Window.unboundedPreceding, -1)
    turns = (daily.withColumn("now", F.sum("step").over(history) > 0)
             .withColumn("before", F.coalesce(F.sum("step").over(earlier), F.lit(0)) > 0)
             .withColumn("known", F.coalesce(F.max("seen").over(earlier), F.lit(False))))
    joined, came = F.col("now") & ~F.col("known"), F.col("now") & F.col("known") & ~F.col("before")
    counts = turns.groupBy("day").agg(F.count_if(joined).alias("joined"), F.count_if(came).alias("returned"),
                                      F.count_if(F.col("before") & ~F.col("now")).alias("lapsed"))
    migration = raw_students.sparkSession.range(1).select(F.lit(settings.MIGRATION_DATE).alias("ingest_date"))
    drops = scd2.change_rows(raw_students).select("ingest_date").unionByName(migration).distinct()
    by_drop = drops.join(counts, F.col("ingest_date") == F.col("day"), "left").select(
        "ingest_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("joined", "returned", "lapsed")])
    # One row for each drop, so this window is short.
    active = F.sum(F.col("joined") + F.col("returned") - F.col("lapsed")).over(Window.orderBy("ingest_date"))
    return by_drop.select("ingest_date", active.alias("active"), "joined", "returned", "lapsed")


def _rate_at_session(cells: DataFrame, dim: DataFrame, key: str, rate: str, lo: Column, hi: Column) -> DataFrame:
    """Cells (with `session_ts` and `month`, from `lo` to `hi`) joined to every version of their key
    valid at session_ts; a key's earliest version also covers the time before it starts. Of several
    that start together, only the first one that lasts does.

    A range join made an equi-join: each version is repeated for the months its validity
    overlaps (clipped to the months the cells span), cells join on key and month, and the exact
    interval test filters. A pooled key's cells spread over its months instead of one task."""
    start, end = F.col("effective_start_ts"), F.col("effective_end_ts")
    by_start = Window.partitionBy(key).orderBy(start, end <= start, end, "contract_rate")
    v = (dim.withColumn("_nth", F.row_number().over(by_start))
         .select(key, F.col("contract_rate").alias(rate), end.alias("_to"), F.when(F.col("_nth") > 1, start).alias("_from")))
    start_month = F.greatest(F.coalesce(F.trunc(F.to_date("_from"), "month"), lo), lo)
    end_month = F.least(F.trunc(F.to_date("_to"), "month"), hi)
    v = v.where(start_month <= end_month).withColumn(
        "month", F.explode(F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH"))))
    hit = (F.col("_from").isNull() | (F.col("_from") <= F.col("session_ts"))) & (F.col("session_ts") < F.col("_to"))
    return cells.join(v, [key, "month"]).where(hit).drop("_from", "_to")


def revenue_at_session_rates(facts: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Monthly revenue, expense, hours and sessions priced with the student and tutor rates of
    the versions valid at each session's time, by month, subject and status."""
    cells = (facts.groupBy("student_id", "tutor_id", "subject_id", "status", "session_ts")
             .agg(F.sum("duration").alias("_hours"), F.count(F.lit(1)).alias("_n"))
             .withColumn("subject", cal.subject_name(F.col("subject_id")))
             .withColumn("status_name", cal.status_name(F.col("status")))
             .where(F.col("subject").isNotNull() & F.col("status_name").isNotNull())
             .withColumn("month", F.trunc(F.to_date("session_ts"), "month")))
    lo, hi = (F.lit(day) for day in facts.select(F.trunc(F.to_date("session_ts"), "month").alias("month"))
              .agg(F.min("month"), F.max("month")).first())
    priced = _rate_at_session(cells, students, "student_id", "_s_rate", lo.cast("date"), hi.cast("date"))
    priced = _rate_at_session(priced, tutors, "tutor_id", "_t_rate", lo.cast("date"), hi.cast("date"))
    out = priced.groupBy(F.last_day("month").alias("eomonth"), "subject", F.col("status_name").alias("status")).agg(
        F.sum(F.col("_s_rate") * F.col("_hours")).cast("double").alias("revenue"),
        F.sum(F.col("_t_rate") * F.col("_hours")).cast("double").alias("expense"),
        F.sum("_hours").cast("double").alias("hours"),
        F.sum("_n").cast("long").alias("sessions"))
    return out.select(cal.month_label(F.col("eomonth")).alias("month"), "eomonth", "subject", "status",
                      "revenue", "expense", "hours", "sessions")


# DuckDB statements of the same results over the landed tables, used by the tests.

_DIM_SQL = """
WITH init AS (
  SELECT CAST({key} AS INTEGER) AS {sk}, CAST({key} AS INTEGER) AS {key}, {typed},
    created AS created_ts, updated AS effective_start_ts, TIMESTAMP '9999-12-31 23:59:59' AS effective_end_ts,
    TRUE AS is_current, COALESCE(source_batch_id, 'migration') AS source_batch_id,
    CASE WHEN source_batch_id IS NULL THEN TIMESTAMP '2025-12-31 01:00:00' ELSE ingest_ts END AS raw_ingest_ts,
    TIMESTAMP '2025-12-31 01:00:00' AS slv_ingest_ts, DATE '2025-12-31' AS d
  FROM {table} WHERE change_type IS NULL),
chg AS (
  SELECT r.*, (SELECT COALESCE(MAX({sk}), 0) FROM init)
      + ROW_NUMBER() OVER (ORDER BY ingest_date, {key} NULLS FIRST, ingest_ts NULLS FIRST, updated NULLS FIRST,
                           {rest}) AS sk
  FROM {table} r WHERE change_type IN ('INSERT', 'UPDATE') AND ingest_date > DATE '2025-12-31' {limit}),
ver AS (
  SELECT CAST(sk AS INTEGER) AS {sk}, CAST({key} AS INTEGER) AS {key}, {typed}, created AS created_ts,
    CAST(ingest_date AS TIMESTAMP) + INTERVAL 1 HOUR AS effective_start_ts, source_batch_id,
    ingest_ts AS raw_ingest_ts, CAST(ingest_date AS TIMESTAMP) + INTERVAL 1 HOUR AS slv_ingest_ts,
    ingest_date AS d,
    ROW_NUMBER() OVER (PARTITION BY CAST({key} AS INTEGER), ingest_date ORDER BY updated DESC, sk DESC) = 1 AS winner
  FROM chg),
upd AS (SELECT DISTINCT CAST({key} AS INTEGER) AS k, ingest_date AS d FROM chg WHERE change_type = 'UPDATE'),
all_versions AS (
  SELECT i.* EXCLUDE (effective_end_ts, is_current), TRUE AS winner FROM init i
  UNION ALL SELECT * FROM ver),
closed AS (
  SELECT v.*, (SELECT MIN(u.d) FROM upd u WHERE u.k = v.{key} AND u.d > v.d) AS next_upd FROM all_versions v)
SELECT {sk}, {key}, {names}, created_ts, effective_start_ts,
  CASE WHEN NOT winner THEN slv_ingest_ts WHEN next_upd IS NULL THEN TIMESTAMP '9999-12-31 23:59:59'
       ELSE CAST(next_upd AS TIMESTAMP) + INTERVAL 1 HOUR END AS effective_end_ts,
  winner AND next_upd IS NULL AS is_current, source_batch_id, raw_ingest_ts, slv_ingest_ts
FROM closed
"""


def _dimension_sql(table: str, key: str, sk: str, attrs: list[tuple[str, str]], limit: str = "") -> str:
    sql_types = {"string": "VARCHAR", "date": "DATE", "int": "INTEGER", "decimal(10,2)": "DECIMAL(10,2)"}
    typed = ", ".join(f"CAST({a} AS {sql_types[t]}) AS {a}" for a, t in attrs)
    rest = ", ".join(f"{c} NULLS FIRST" for c in [a for a, _ in attrs] + ["created", "change_type", "source_batch_id"])
    return _DIM_SQL.format(table=table, key=key, sk=sk, typed=typed, rest=rest, names=", ".join(a for a, _ in attrs),
                           limit=limit)


_STUDENT_ATTRS = [("first_name", "string"), ("last_name", "string"), ("sex", "string"), ("date_of_birth", "date"),
                  ("grade", "int"), ("status", "string"), ("contract_rate", "decimal(10,2)")]
_TUTOR_ATTRS = [("first_name", "string"), ("last_name", "string"), ("sex", "string"), ("date_of_birth", "date"),
                ("contract_rate", "decimal(10,2)"), ("active_students", "int")]


def _step_sql(table: str, key: str, sk: str, attrs: list[tuple[str, str]], drop: str, step: str) -> str:
    """One drop's expire, insert or apply, on the dimension replayed up to the drop before."""
    sql_types = {"string": "VARCHAR", "date": "DATE", "int": "INTEGER", "decimal(10,2)": "DECIMAL(10,2)"}
    typed = ", ".join(f"CAST({a} AS {sql_types[t]}) AS {a}" for a, t in attrs)
    rest = ", ".join(f"{c} NULLS FIRST" for c in [a for a, _ in attrs] + ["created", "change_type", "source_batch_id"])
    names = ", ".join(a for a, _ in attrs)
    clock = f"(TIMESTAMP '{drop} 01:00:00')"
    prev = _dimension_sql(table, key, sk, attrs, limit=f"AND ingest_date < DATE '{drop}'")
    expire = f"""SELECT {sk}, {key}, {names}, created_ts, effective_start_ts,
      CASE WHEN is_current AND {key} IN (SELECT CAST({key} AS INTEGER) FROM {table}
           WHERE ingest_date = DATE '{drop}' AND change_type = 'UPDATE') THEN {clock} ELSE effective_end_ts END
        AS effective_end_ts,
      is_current AND {key} NOT IN (SELECT CAST({key} AS INTEGER) FROM {table}
           WHERE ingest_date = DATE '{drop}' AND change_type = 'UPDATE') AS is_current,
      source_batch_id, raw_ingest_ts, slv_ingest_ts FROM p"""
    insert = f"""SELECT {sk}, {key}, {names}, created_ts, {clock} AS effective_start_ts,
      CASE WHEN rn = 1 THEN TIMESTAMP '9999-12-31 23:59:59' ELSE {clock} END AS effective_end_ts, rn = 1 AS is_current,
      source_batch_id, ingest_ts AS raw_ingest_ts, {clock} AS slv_ingest_ts
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY updated DESC, {sk} DESC) AS rn FROM (
      SELECT CAST((SELECT COALESCE(MAX({sk}), 0) FROM p) + ROW_NUMBER() OVER (
               ORDER BY {key} NULLS FIRST, ingest_ts NULLS FIRST, updated NULLS FIRST, {rest}) AS INTEGER) AS {sk},
        CAST({key} AS INTEGER) AS {key}, {typed}, created AS created_ts, updated, source_batch_id, ingest_ts
      FROM {table} WHERE ingest_date = DATE '{drop}' AND change_type IN ('INSERT', 'UPDATE')))"""
    body = {"expire": expire, "insert": insert, "apply": f"{expire} UNION ALL {insert}"}[step]
    return f"WITH p AS ({prev}) {body}"


def _init_sql(table: str, key: str, sk: str, attrs: list[tuple[str, str]]) -> str:
    sql_types = {"string": "VARCHAR", "date": "DATE", "int": "INTEGER", "decimal(10,2)": "DECIMAL(10,2)"}
    typed = ", ".join(f"CAST({a} AS {sql_types[t]}) AS {a}" for a, t in attrs)
    return f"""SELECT CAST({key} AS INTEGER) AS {sk}, CAST({key} AS INTEGER) AS {key}, {typed}, created AS created_ts,
      updated AS effective_start_ts, TIMESTAMP '9999-12-31 23:59:59' AS effective_end_ts, TRUE AS is_current,
      COALESCE(source_batch_id, 'migration') AS source_batch_id,
      CASE WHEN source_batch_id IS NULL THEN TIMESTAMP '2025-12-31 01:00:00' ELSE ingest_ts END AS raw_ingest_ts,
      TIMESTAMP '2025-12-31 01:00:00' AS slv_ingest_ts FROM {table} WHERE change_type IS NULL"""


STUDENT_INIT_SQL = _init_sql("raw_students", "student_id", "student_sk", _STUDENT_ATTRS)
TUTOR_INIT_SQL = _init_sql("raw_tutors", "tutor_id", "tutor_sk", _TUTOR_ATTRS)
STUDENT_STEP_SQL = {step: _step_sql("raw_students", "student_id", "student_sk", _STUDENT_ATTRS, "2026-01-01", step)
                    for step in ["expire", "insert", "apply"]}
TUTOR_STEP_SQL = {step: _step_sql("raw_tutors", "tutor_id", "tutor_sk", _TUTOR_ATTRS, "2026-01-01", step)
                  for step in ["expire", "insert", "apply"]}


STUDENT_DIMENSION_SQL = _dimension_sql("raw_students", "student_id", "student_sk", [
    ("first_name", "string"), ("last_name", "string"), ("sex", "string"), ("date_of_birth", "date"),
    ("grade", "int"), ("status", "string"), ("contract_rate", "decimal(10,2)")])
TUTOR_DIMENSION_SQL = _dimension_sql("raw_tutors", "tutor_id", "tutor_sk", [
    ("first_name", "string"), ("last_name", "string"), ("sex", "string"), ("date_of_birth", "date"),
    ("contract_rate", "decimal(10,2)"), ("active_students", "int")])


def _with_facts_and_dims(body: str) -> str:
    return ("WITH f AS (" + BACKFILL_FACTS_SQL + "), s AS (" + STUDENT_DIMENSION_SQL + "), t AS ("
            + TUTOR_DIMENSION_SQL + "), subj(subject_id, subject) AS (VALUES (1, 'SAT/ACT/PSAT+'), (2, 'Math'), "
            "(3, 'Science'), (4, 'Foreign Language'), (5, 'Language Arts'), (6, 'Social Studies'), (0, 'Other')), "
            "st(status, status_name) AS (VALUES (0, 'Completed'), (1, 'No-Show'), (2, 'Cancelled')) " + body)


_JOINED = """
  FROM f JOIN (SELECT * FROM s WHERE is_current) cs ON cs.student_id = f.student_id
  JOIN (SELECT * FROM t WHERE is_current) ct ON ct.tutor_id = f.tutor_id
  JOIN subj ON subj.subject_id = f.subject_id JOIN st ON st.status = f.status
"""

MONTHLY_REVENUE_SQL = _with_facts_and_dims("""
SELECT strftime(f.session_date, '%B %Y') AS month, LAST_DAY(f.session_date) AS eomonth,
  SUM(CAST(cs.contract_rate AS DOUBLE) * f.duration) AS revenue,
  ct.last_name || ', ' || ct.first_name AS contractor, SUM(f.duration) AS hours,
  SUM(CAST(ct.contract_rate AS DOUBLE) * f.duration) AS expense, CAST(COUNT(*) AS BIGINT) AS sessions,
  subj.subject, st.status_name AS status
""" + _JOINED + " GROUP BY ALL")

BILLABLE_REVENUE_SQL = _with_facts_and_dims("""
SELECT eomonth, revenue, expense, revenue - expense AS margin, hours, sessions FROM (
SELECT LAST_DAY(f.session_date) AS eomonth, SUM(CAST(cs.contract_rate AS DOUBLE) * f.duration) AS revenue,
  SUM(CAST(ct.contract_rate AS DOUBLE) * f.duration) AS expense, SUM(f.duration) AS hours,
  CAST(COUNT(*) AS BIGINT) AS sessions
""" + _JOINED + " WHERE f.status IN (0, 1) GROUP BY ALL)")

ACTIVE_STUDENTS_SQL = _with_facts_and_dims("""
, tn AS (SELECT tutor_id, arg_max(last_name || ', ' || first_name, tutor_sk) AS name FROM t WHERE is_current GROUP BY tutor_id)
SELECT a.student_id, a.first_name, a.last_name, a.sex, a.date_of_birth, a.grade, a.status, a.contract_rate,
  (SELECT subj.subject FROM f JOIN subj ON subj.subject_id = f.subject_id WHERE f.student_id = a.student_id
   ORDER BY f.session_ts DESC, f.session_id DESC, f.subject_id DESC LIMIT 1) AS current_subject,
  (SELECT tn.name FROM f JOIN tn ON tn.tutor_id = f.tutor_id WHERE f.student_id = a.student_id
   ORDER BY f.session_ts DESC, f.session_id DESC, tn.name DESC LIMIT 1) AS current_tutor,
  (SELECT MIN(session_ts) FROM f WHERE f.student_id = a.student_id AND f.status <> 2) AS first_session_ts,
  (SELECT MAX(session_ts) FROM f WHERE f.student_id = a.student_id AND f.status <> 2) AS last_session_ts,
  (SELECT NULLIF(COUNT(*), 0) FROM f WHERE f.student_id = a.student_id AND f.status <> 2) AS lifetime_billable_sessions,
  (SELECT COUNT(*) FROM f WHERE f.student_id = a.student_id AND f.status = 2) AS lifetime_cancelled_sessions,
  (SELECT MAX(slv_ingest_ts) FROM f) AS as_of_ts, TIMESTAMP '2026-04-01 06:00:00' AS gold_generated_at
FROM s a WHERE a.is_current AND a.status = 'Active'
""")

UNMATCHED_FACT_KEYS_SQL = _with_facts_and_dims("""
, flags AS (SELECT f.duration,
    f.student_id NOT IN (SELECT student_id FROM s WHERE is_current) AS no_s,
    f.tutor_id NOT IN (SELECT tutor_id FROM t WHERE is_current) AS no_t,
    f.subject_id IS NULL OR f.subject_id NOT BETWEEN 0 AND 6 AS no_subj,
    f.status IS NULL OR f.status NOT BETWEEN 0 AND 2 AS no_st FROM f)
SELECT 'no_current_student' AS reason, COUNT(*) FILTER (WHERE no_s) AS facts, COALESCE(SUM(duration) FILTER (WHERE no_s), 0.0) AS hours FROM flags
UNION ALL SELECT 'no_current_tutor', COUNT(*) FILTER (WHERE no_t), COALESCE(SUM(duration) FILTER (WHERE no_t), 0.0) FROM flags
UNION ALL SELECT 'unknown_subject', COUNT(*) FILTER (WHERE no_subj), COALESCE(SUM(duration) FILTER (WHERE no_subj), 0.0) FROM flags
UNION ALL SELECT 'unknown_status', COUNT(*) FILTER (WHERE no_st), COALESCE(SUM(duration) FILTER (WHERE no_st), 0.0) FROM flags
""")

CONTRACTOR_UTILIZATION_SQL = _with_facts_and_dims("""
SELECT tutor_id, LAST_DAY(session_date) AS eomonth, SUM(duration) AS hours, COUNT(*) AS sessions,
  COUNT(DISTINCT student_id) AS students, COUNT(DISTINCT student_id) / 30.0 AS utilization FROM f GROUP BY ALL
""")

SUBJECT_DEMAND_SQL = _with_facts_and_dims("""
SELECT LAST_DAY(f.session_date) AS eomonth, subj.subject, COUNT(*) AS sessions, SUM(f.duration) AS hours,
  COUNT(DISTINCT f.student_id) AS students FROM f JOIN subj ON subj.subject_id = f.subject_id GROUP BY ALL
""")

CONTRACTOR_NAME_COLLISIONS_SQL = ("WITH t AS (" + TUTOR_DIMENSION_SQL + ") SELECT last_name || ', ' || first_name "
                                  "AS contractor, COUNT(DISTINCT tutor_id) AS tutors, MIN(tutor_id) AS min_tutor_id, "
                                  "MAX(tutor_id) AS max_tutor_id FROM t WHERE is_current GROUP BY ALL "
                                  "HAVING COUNT(DISTINCT tutor_id) >= 2")

STUDENT_RETENTION_SQL = _with_facts_and_dims("""
, m AS (SELECT DISTINCT student_id, date_trunc('month', session_date) AS month FROM f WHERE status <> 2),
c AS (SELECT student_id, MIN(month) AS cohort FROM m GROUP BY student_id),
j AS (SELECT c.cohort, datediff('month', c.cohort, m.month) AS k FROM m JOIN c USING (student_id))
SELECT LAST_DAY(cohort) AS cohort_month, COUNT(*) FILTER (WHERE k = 0) AS cohort_students,
  COUNT(*) FILTER (WHERE k = 1) AS retained_1, COUNT(*) FILTER (WHERE k = 3) AS retained_3,
  COUNT(*) FILTER (WHERE k = 6) AS retained_6,
  COUNT(*) FILTER (WHERE k = 1) / COUNT(*) FILTER (WHERE k = 0) AS retention_1,
  COUNT(*) FILTER (WHERE k = 3) / COUNT(*) FILTER (WHERE k = 0) AS retention_3,
  COUNT(*) FILTER (WHERE k = 6) / COUNT(*) FILTER (WHERE k = 0) AS retention_6
FROM j GROUP BY cohort
""")

REVENUE_AT_SESSION_RATES_SQL = _with_facts_and_dims("""
, sv AS (SELECT student_id, contract_rate, effective_end_ts AS t_end,
           CASE WHEN ROW_NUMBER() OVER (PARTITION BY student_id ORDER BY effective_start_ts,
             effective_end_ts <= effective_start_ts, effective_end_ts, contract_rate) > 1 THEN effective_start_ts END AS t_from FROM s),
tv AS (SELECT tutor_id, contract_rate, effective_end_ts AS t_end,
           CASE WHEN ROW_NUMBER() OVER (PARTITION BY tutor_id ORDER BY effective_start_ts,
             effective_end_ts <= effective_start_ts, effective_end_ts, contract_rate) > 1 THEN effective_start_ts END AS t_from FROM t)
SELECT strftime(f.session_date, '%B %Y') AS month, LAST_DAY(f.session_date) AS eomonth, subj.subject,
  st.status_name AS status, SUM(CAST(sv.contract_rate AS DOUBLE) * f.duration) AS revenue,
  SUM(CAST(tv.contract_rate AS DOUBLE) * f.duration) AS expense, SUM(f.duration) AS hours,
  CAST(COUNT(*) AS BIGINT) AS sessions
FROM f JOIN sv ON sv.student_id = f.student_id AND (sv.t_from IS NULL OR sv.t_from <= f.session_ts) AND f.session_ts < sv.t_end
  JOIN tv ON tv.tutor_id = f.tutor_id AND (tv.t_from IS NULL OR tv.t_from <= f.session_ts) AND f.session_ts < tv.t_end
  JOIN subj ON subj.subject_id = f.subject_id JOIN st ON st.status = f.status
GROUP BY ALL
""")
