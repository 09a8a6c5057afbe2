"""Session fact loads and the session error log.

Raw session emissions are repaired to typed facts (code repair, unit repair, clamped stamps,
lineage defaults) and deduplicated per drop: one fact per session_id text per drop. The error
log records the raw values of every emission that was not kept, and of kept emissions with a
blank descriptor, a duration out of range or a stamp after the load clock.

Every function here takes raw rows as a DataFrame and works on any set of drops at once; the
per-drop loads are the same plans restricted to one `ingest_date`, so a backfill of all history
is one set-based job instead of a loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.functions import calendar as cal
from tutorstar.functions.repair import (blank_to_null, clamped_stamp, duration_hours, error_reason,
                                        load_clock, optional_int, repaired_code, strict_int, ts_lit)
from tutorstar.operators.emissions import kept_emissions, ranked_emissions, replicate

FACT_COLUMNS = ["session_id", "student_id", "tutor_id", "subject_id", "session_ts", "session_date",
                "duration", "status", "source_batch_id", "raw_ingest_ts", "slv_ingest_ts"]
ERROR_COLUMNS = ["raw_session_id", "raw_student_id", "raw_tutor_id", "raw_subject_id", "raw_stamp",
                 "raw_duration", "raw_status", "source_batch_id", "source_ingest_ts", "source_err_desc",
                 "slv_ingest_ts"]


def repaired(rows: DataFrame, clock: Column, known_tutor: Column | None = None,
             default_subject: int | None = None, migration_at_clock: bool = False) -> list[Column]:
    """Typed fact columns of raw emissions, on load clock `clock`.

    `known_tutor` (raw text) replaces a NULL or blank tutor before the default of 0;
    `default_subject` replaces a NULL or blank subject. With `migration_at_clock`, rows without
    lineage (migration rows) take the clock as raw_ingest_ts, as the fact loads record them."""
    tutor = F.col("tutor_id")
    if known_tutor is not None:
        tutor = F.coalesce(blank_to_null(tutor), known_tutor)
    subject = optional_int("subject_id")
    if default_subject is not None:
        subject = F.coalesce(subject, F.lit(default_subject))
    ts = clamped_stamp("stamp", clock)
    return [
        strict_int("session_id").alias("session_id"),
        strict_int("student_id").alias("student_id"),
        repaired_code(tutor).alias("tutor_id"),
        subject.alias("subject_id"),
        ts.alias("session_ts"),
        F.to_date(ts).alias("session_date"),
        duration_hours("duration").alias("duration"),
        repaired_code("status").alias("status"),
        F.coalesce(F.col("source_batch_id"), F.lit("migration")).alias("source_batch_id"),
        (F.when(F.col("source_batch_id").isNull(), clock).otherwise(F.coalesce(F.col("ingest_ts"), clock))
         if migration_at_clock else F.coalesce(F.col("ingest_ts"), clock)).alias("raw_ingest_ts"),
        clock.alias("slv_ingest_ts"),
    ]


def repair_session_rows(raw: DataFrame) -> DataFrame:
    """Every emission with a session_id, repaired on its own drop's clock; repeats stay."""
    rows = raw.where(F.col("session_id").isNotNull())
    return rows.select(*repaired(rows, load_clock("ingest_date")), F.col("ingest_date"))


def migration_rows(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("source_batch_id").isNull() & F.col("session_id").isNotNull())


def daily_rows(raw: DataFrame, drop: dt.date | None = None) -> DataFrame:
    """Emissions of daily drops (those with lineage), optionally of one drop only."""
    rows = raw.where(F.col("source_batch_id").isNotNull() & F.col("session_id").isNotNull()
                     & (F.col("ingest_date") > F.lit(settings.MIGRATION_DATE)))
    if drop is not None:
        rows = rows.where(F.col("ingest_date") == F.lit(drop))
    return rows


def latest_drop(raw: DataFrame) -> dt.date:
    return raw.agg(F.max("ingest_date")).first()[0]


def load_session_history(raw: DataFrame, clock: dt.datetime = settings.MIGRATION_CLOCK) -> DataFrame:
    """Migration load: one fact per session_id text over all rows without lineage, at a fixed clock."""
    kept = kept_emissions(migration_rows(raw), ["session_id"])
    return kept.select(*repaired(kept, ts_lit(clock), migration_at_clock=True))


def known_tutors(raw: DataFrame) -> DataFrame:
    """Per student text: greatest tutor_id text over all drops that is neither NULL nor blank."""
    return (raw.where(F.col("tutor_id").isNotNull() & (F.col("tutor_id") != ""))
            .groupBy("student_id").agg(F.max("tutor_id").alias("_known_tutor")))


def batch_facts(raw: DataFrame, drop: dt.date | None = None, impute_tutor: bool = False,
                impute_subject: bool = False, keep_drop: bool = False) -> DataFrame:
    """Daily loads of one drop, or of every daily drop at once: one fact per drop and
    session_id text, on each drop's clock. `keep_drop` adds the drop date as `load_date`."""
    kept = kept_emissions(daily_rows(raw, drop), ["ingest_date", "session_id"])
    known = None
    if impute_tutor:
        kept = kept.join(known_tutors(raw), "student_id", "left")
        known = F.col("_known_tutor")
    subject = settings.TEST_PREP_SUBJECT if impute_subject else None
    cols = repaired(kept, load_clock("ingest_date"), known_tutor=known, default_subject=subject,
                    migration_at_clock=True)
    if keep_drop:
        cols.append(F.col("ingest_date").alias("load_date"))
    return kept.select(*cols)


def load_session_batch(raw: DataFrame, drop: dt.date | None = None, impute_tutor: bool = False,
                       impute_subject: bool = False) -> DataFrame:
    """Daily fact load of drop `drop` (default: the latest drop)."""
    drop = drop or latest_drop(raw)
    return batch_facts(raw, drop, impute_tutor=impute_tutor, impute_subject=impute_subject)


def backfill_session_facts(raw: DataFrame, keep_drop: bool = False) -> DataFrame:
    """The whole fact table: the migration load and every daily drop, each deduplicated alone.

    One scan and one aggregation: migration rows (no lineage) group by session_id alone under
    the migration drop, daily rows by their drop and session_id."""
    migration = F.col("source_batch_id").isNull()
    rows = raw.where(F.col("session_id").isNotNull()
                     & (migration | (F.col("ingest_date") > F.lit(settings.MIGRATION_DATE))))
    rows = rows.withColumn("_load", F.when(migration, F.lit(settings.MIGRATION_DATE)).otherwise(F.col("ingest_date")))
    kept = kept_emissions(rows, ["_load", "session_id"])
    clock = F.when(F.col("source_batch_id").isNull(), ts_lit(settings.MIGRATION_CLOCK)).otherwise(load_clock("_load"))
    cols = repaired(kept, clock, migration_at_clock=True)
    if keep_drop:
        cols.append(F.col("_load").alias("load_date"))
    return kept.select(*cols)


def session_errors(raw: DataFrame, drop: dt.date | None = None, keep_drop: bool = False) -> DataFrame:
    """Error log of one drop, or of every daily drop at once, each judged on its own clock."""
    ranked = ranked_emissions(daily_rows(raw, drop), ["ingest_date", "session_id"])
    clock = load_clock("ingest_date")
    reason = error_reason(F.col("tutor_id"), F.col("subject_id"), F.col("duration"), F.col("status"),
                          F.col("stamp"), clock)
    dups = F.col("_copies") - F.when(F.col("_kept"), 1).otherwise(0)
    # Both kinds of entries come from one pass: copies that were not kept, and the fault of the kept one.
    entries = F.array(F.struct(F.lit(settings.DUPLICATE_EMISSION).alias("reason"), dups.cast("long").alias("n")),
                      F.struct(F.when(F.col("_kept"), reason).alias("reason"), F.lit(1).cast("long").alias("n")))
    tagged = ranked.withColumn("_entry", F.explode(entries)).where(F.col("_entry.reason").isNotNull())
    logged = replicate(tagged.withColumn("_reason", F.col("_entry.reason")), F.col("_entry.n"))
    cols = [
        F.col("session_id").alias("raw_session_id"),
        F.col("student_id").alias("raw_student_id"),
        F.col("tutor_id").alias("raw_tutor_id"),
        F.col("subject_id").alias("raw_subject_id"),
        F.col("stamp").alias("raw_stamp"),
        F.col("duration").alias("raw_duration"),
        F.col("status").alias("raw_status"),
        F.col("source_batch_id"),
        F.col("ingest_ts").alias("source_ingest_ts"),
        F.col("_reason").alias("source_err_desc"),
        clock.alias("slv_ingest_ts"),
    ]
    if keep_drop:
        cols.append(F.col("ingest_date").alias("load_date"))
    return logged.select(*cols)


def quarantine_session_errors(raw: DataFrame, drop: dt.date | None = None) -> DataFrame:
    return session_errors(raw, drop or latest_drop(raw))


def max_tutor_text_per_student(raw: DataFrame) -> DataFrame:
    """Greatest tutor_id text per student_id text over all drops; '' counts, NULL does not."""
    return raw.groupBy("student_id").agg(F.max("tutor_id").alias("latest_tutor"))


def months_touched_by_drop(raw: DataFrame) -> DataFrame:
    """Per daily drop, the report months its facts fall in, with fact counts and hours."""
    facts = batch_facts(raw, keep_drop=True)
    return (facts.groupBy(F.col("load_date").alias("ingest_date"), cal.eomonth(F.col("session_date")).alias("eomonth"))
            .agg(F.count(F.lit(1)).alias("facts"), F.sum("duration").alias("hours")))


def load_reconciliation(raw: DataFrame) -> DataFrame:
    """Per daily drop: raw rows, rows without a key, facts, duplicates and each error kind.
    Law: raw_rows = null_key_rows + facts + duplicates."""
    lineage = raw.where(F.col("source_batch_id").isNotNull() & (F.col("ingest_date") > F.lit(settings.MIGRATION_DATE)))
    raw_counts = lineage.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("session_id").isNull()).alias("null_key_rows"))
    ranked = ranked_emissions(daily_rows(raw), ["ingest_date", "session_id"])
    reason = error_reason(F.col("tutor_id"), F.col("subject_id"), F.col("duration"), F.col("status"),
                          F.col("stamp"), load_clock("ingest_date"))
    kept = F.col("_kept")
    per_drop = ranked.groupBy("ingest_date").agg(
        F.count_if(kept).alias("facts"),
        F.sum(F.col("_copies") - F.when(kept, 1).otherwise(0)).alias("duplicates"),
        F.count_if(kept & (reason == settings.ERR_INVALID_DESCRIPTOR)).alias("descriptor_errors"),
        F.count_if(kept & (reason == settings.ERR_UNITS_RANGE)).alias("units_errors"),
        F.count_if(kept & (reason == settings.ERR_INVALID_STAMP)).alias("stamp_errors"))
    out = raw_counts.join(per_drop, "ingest_date", "left")
    return out.select("ingest_date", "raw_rows", "null_key_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ["facts", "duplicates", "descriptor_errors", "units_errors", "stamp_errors"]])



def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per daily drop and lateness in days: facts, hours and distinct students. lateness_days is
    the drop's business day (the day before the drop) minus the session date: 0 is on time,
    positive means the session arrived late or was backdated and restates an earlier period,
    -1 means a future stamp clamped to the load clock."""
    facts = batch_facts(raw, keep_drop=True)
    lateness = F.datediff(F.date_sub(F.col("load_date"), 1), F.col("session_date"))
    return (facts.groupBy(F.col("load_date").alias("ingest_date"), lateness.alias("lateness_days"))
            .agg(F.count(F.lit(1)).alias("facts"), F.sum("duration").alias("hours"),
                 F.count_distinct("student_id").alias("students")))


# DuckDB statements of the same results over the landed tables, used by the tests.

# Every emission with a session_id, with its clock, drop and the typed repaired values.
REPAIRED_EMISSIONS_SQL = """
SELECT e.*,
  CAST(e.session_id AS INTEGER) AS f_session_id,
  CAST(e.student_id AS INTEGER) AS f_student_id,
  COALESCE(CAST(ROUND(CAST(NULLIF(e.tutor_id, '') AS DOUBLE)) AS INTEGER), 0) AS f_tutor_id,
  CAST(NULLIF(e.subject_id, '') AS INTEGER) AS f_subject_id,
  CASE WHEN e.stamp IS NULL OR e.stamp > e.clk THEN e.clk ELSE e.stamp END AS f_session_ts,
  COALESCE(CASE WHEN CAST(NULLIF(e.duration, '') AS DOUBLE) >= 60
                THEN CAST(NULLIF(e.duration, '') AS DOUBLE) / 60
                ELSE CAST(NULLIF(e.duration, '') AS DOUBLE) END, 1.0) AS f_duration,
  COALESCE(CAST(ROUND(CAST(NULLIF(e.status, '') AS DOUBLE)) AS INTEGER), 0) AS f_status,
  COALESCE(e.source_batch_id, 'migration') AS f_source_batch_id,
  COALESCE(e.ingest_ts, e.clk) AS f_raw_ingest_ts
FROM (SELECT r.*, CASE WHEN r.source_batch_id IS NULL AND {migration_clock}
                       THEN TIMESTAMP '2025-12-31 01:00:00'
                       ELSE CAST(r.ingest_date AS TIMESTAMP) + INTERVAL 1 HOUR END AS clk
      FROM raw_sessions r WHERE r.session_id IS NOT NULL) e
"""

_SELECT_REPAIRED = """
SELECT f_session_id AS session_id, f_student_id AS student_id, f_tutor_id AS tutor_id,
  f_subject_id AS subject_id, f_session_ts AS session_ts, CAST(f_session_ts AS DATE) AS session_date,
  f_duration AS duration, f_status AS status, f_source_batch_id AS source_batch_id,
  {raw_ingest_ts} AS raw_ingest_ts, clk AS slv_ingest_ts
"""
_FACT_SELECT = _SELECT_REPAIRED.format(raw_ingest_ts="CASE WHEN source_batch_id IS NULL THEN clk ELSE f_raw_ingest_ts END")

_KEPT_ORDER = """ORDER BY stamp DESC NULLS LAST, ingest_ts DESC NULLS LAST, tutor_id DESC NULLS LAST,
  subject_id DESC NULLS LAST, duration DESC NULLS LAST, status DESC NULLS LAST,
  student_id DESC NULLS LAST, source_batch_id DESC NULLS LAST, ingest_date DESC"""

# Migration facts: one per session_id over rows without lineage, on the fixed migration clock.
HISTORY_FACTS_SQL = (
    "WITH rep AS (" + REPAIRED_EMISSIONS_SQL.format(migration_clock="TRUE") + "), "
    "ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id " + _KEPT_ORDER + ") AS rn "
    "FROM rep WHERE source_batch_id IS NULL) " + _FACT_SELECT + " FROM ranked WHERE rn = 1")

# Daily facts of every drop: one per drop and session_id text.
_DAILY_RANKED = (
    "WITH rep AS (" + REPAIRED_EMISSIONS_SQL.format(migration_clock="FALSE") + "), "
    "ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ingest_date, session_id " + _KEPT_ORDER + ") AS rn "
    "FROM rep WHERE source_batch_id IS NOT NULL AND ingest_date > DATE '2025-12-31') ")
DAILY_FACTS_SQL = _DAILY_RANKED + _FACT_SELECT + ", ingest_date FROM ranked WHERE rn = 1"

LATEST_DROP_FACTS_SQL = (_DAILY_RANKED + _FACT_SELECT +
                         " FROM ranked WHERE rn = 1 AND ingest_date = (SELECT MAX(ingest_date) FROM raw_sessions)")

BACKFILL_FACTS_SQL = ("SELECT * FROM (" + HISTORY_FACTS_SQL + ") UNION ALL SELECT * EXCLUDE (ingest_date) FROM ("
                      + DAILY_FACTS_SQL + ")")

# Error log of every daily drop, with the drop.
ALL_ERRORS_SQL = _DAILY_RANKED + """, judged AS (
  SELECT *, CASE WHEN rn > 1 THEN 'DUPLICATE_EMISSION'
                 WHEN tutor_id = '' OR subject_id = '' OR duration = '' OR status = '' THEN 'ERR_INVALID_DESCRIPTOR'
                 WHEN CAST(NULLIF(duration, '') AS DOUBLE) > 60 THEN 'ERR_UNITS_RANGE'
                 WHEN stamp > clk THEN 'ERR_INVALID_STAMP' END AS reason
  FROM ranked)
SELECT session_id AS raw_session_id, student_id AS raw_student_id, tutor_id AS raw_tutor_id,
  subject_id AS raw_subject_id, stamp AS raw_stamp, duration AS raw_duration, status AS raw_status,
  source_batch_id, ingest_ts AS source_ingest_ts, reason AS source_err_desc, clk AS slv_ingest_ts, ingest_date
FROM judged WHERE reason IS NOT NULL"""

REPAIR_SESSION_ROWS_SQL = ("WITH rep AS (" + REPAIRED_EMISSIONS_SQL.format(migration_clock="FALSE") + ") "
                           + _SELECT_REPAIRED.format(raw_ingest_ts="f_raw_ingest_ts") + ", ingest_date FROM rep")

MAX_TUTOR_TEXT_SQL = "SELECT student_id, MAX(tutor_id) AS latest_tutor FROM raw_sessions GROUP BY student_id"

MONTHS_TOUCHED_SQL = ("SELECT ingest_date, LAST_DAY(session_date) AS eomonth, COUNT(*) AS facts, SUM(duration) AS hours "
                      "FROM (" + DAILY_FACTS_SQL + ") GROUP BY ALL")

LOAD_RECONCILIATION_SQL = """
WITH raw_counts AS (
  SELECT ingest_date, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE session_id IS NULL) AS null_key_rows
  FROM raw_sessions WHERE source_batch_id IS NOT NULL AND ingest_date > DATE '2025-12-31' GROUP BY ALL),
facts AS (SELECT ingest_date, COUNT(*) AS facts FROM (""" + DAILY_FACTS_SQL + """) GROUP BY ALL),
errs AS (SELECT ingest_date,
  COUNT(*) FILTER (WHERE source_err_desc = 'DUPLICATE_EMISSION') AS duplicates,
  COUNT(*) FILTER (WHERE source_err_desc = 'ERR_INVALID_DESCRIPTOR') AS descriptor_errors,
  COUNT(*) FILTER (WHERE source_err_desc = 'ERR_UNITS_RANGE') AS units_errors,
  COUNT(*) FILTER (WHERE source_err_desc = 'ERR_INVALID_STAMP') AS stamp_errors
  FROM (""" + ALL_ERRORS_SQL + """) GROUP BY ALL)
SELECT r.ingest_date, r.raw_rows, r.null_key_rows, COALESCE(f.facts, 0) AS facts,
  COALESCE(e.duplicates, 0) AS duplicates, COALESCE(e.descriptor_errors, 0) AS descriptor_errors,
  COALESCE(e.units_errors, 0) AS units_errors, COALESCE(e.stamp_errors, 0) AS stamp_errors
FROM raw_counts r LEFT JOIN facts f USING (ingest_date) LEFT JOIN errs e USING (ingest_date)
"""

LATE_ARRIVAL_SQL = ("SELECT ingest_date, CAST((ingest_date - 1) - session_date AS INTEGER) AS lateness_days, "
                    "COUNT(*) AS facts, SUM(duration) AS hours, COUNT(DISTINCT student_id) AS students FROM ("
                    + DAILY_FACTS_SQL + ") GROUP BY ALL")

# Latest drop's facts with a missing subject defaulted to test prep.
IMPUTED_SUBJECT_SQL = LATEST_DROP_FACTS_SQL.replace(
    "f_subject_id AS subject_id", "COALESCE(f_subject_id, 1) AS subject_id")

# Latest drop's facts with a missing tutor taken from the student's greatest known tutor text.
IMPUTED_TUTOR_SQL = LATEST_DROP_FACTS_SQL.replace(
    "f_tutor_id AS tutor_id",
    "CASE WHEN tutor_id IS NULL OR tutor_id = '' THEN COALESCE((SELECT CAST(ROUND(CAST(MAX(k.tutor_id) AS DOUBLE)) "
    "AS INTEGER) FROM raw_sessions k WHERE k.student_id = ranked.student_id AND k.tutor_id <> ''), 0) "
    "ELSE f_tutor_id END AS tutor_id")
