"""Inventories and counts over the landed drops and the operational books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.functions.repair import clock_of
from tutorstar.plans.facts import BACKFILL_FACTS_SQL


def raw_partition_inventory(raw_sessions: DataFrame, raw_students: DataFrame, raw_tutors: DataFrame) -> DataFrame:
    """Per raw table and drop: rows, migration rows, distinct batch ids and the ingest_ts span."""
    cols = ["ingest_date", "source_batch_id", "ingest_ts"]
    landed = (raw_sessions.select(F.lit("raw_sessions").alias("table_name"), *cols)
              .unionByName(raw_students.select(F.lit("raw_students").alias("table_name"), *cols))
              .unionByName(raw_tutors.select(F.lit("raw_tutors").alias("table_name"), *cols)))
    return landed.groupBy("table_name", "ingest_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("source_batch_id").isNull()).alias("migration_rows"),
        F.count_distinct("source_batch_id").alias("batch_ids"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"))


def drop_change_counts(raw_sessions: DataFrame, raw_students: DataFrame, raw_tutors: DataFrame) -> DataFrame:
    """Per daily drop: session emissions and the student and tutor inserts and updates."""
    zero = F.lit(0).cast("long")
    tag = F.col("change_type")
    s = raw_sessions.select("ingest_date", F.lit(1).cast("long").alias("session_rows"),
                            *[zero.alias(c) for c in ["student_inserts", "student_updates", "tutor_inserts", "tutor_updates"]])
    st = raw_students.select("ingest_date", zero.alias("session_rows"),
                             (tag == settings.INSERT).cast("long").alias("student_inserts"),
                             (tag == settings.UPDATE).cast("long").alias("student_updates"),
                             zero.alias("tutor_inserts"), zero.alias("tutor_updates"))
    tu = raw_tutors.select("ingest_date", zero.alias("session_rows"), zero.alias("student_inserts"),
                           zero.alias("student_updates"),
                           (tag == settings.INSERT).cast("long").alias("tutor_inserts"),
                           (tag == settings.UPDATE).cast("long").alias("tutor_updates"))
    rows = s.unionByName(st).unionByName(tu).where(F.col("ingest_date") > F.lit(settings.MIGRATION_DATE))
    names = ["session_rows", "student_inserts", "student_updates", "tutor_inserts", "tutor_updates"]
    return rows.groupBy("ingest_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])


def book_state_counts(sessions: DataFrame, students: DataFrame, tutors: DataFrame) -> DataFrame:
    """One row: book sizes, active students and the latest session stamp."""
    s = sessions.agg(F.count(F.lit(1)).alias("sessions"), F.max("stamp").alias("last_session_ts"))
    st = students.agg(F.count(F.lit(1)).alias("students"),
                      F.count_if(F.col("status") == "Active").alias("active_students"))
    t = tutors.agg(F.count(F.lit(1)).alias("tutors"))
    one = s.unionByName(st, allowMissingColumns=True).unionByName(t, allowMissingColumns=True)
    return one.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c)
                     for c in ["sessions", "students", "active_students", "tutors"]],
                   F.max("last_session_ts").alias("last_session_ts"))


def reconcile_books_with_facts(sessions: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per session that the facts lack, repeat or hold with other values than the book, or that it doesn't know.

    A session loaded several times is compared by its latest load."""
    compared = {"student": ("student_id", "student_id"), "tutor": ("tutor_id", "tutor_id"), "subject": ("subject_id", "subject_id"),
                "time": ("session_ts", "stamp"), "duration": ("duration", "duration"), "status": ("status", "status")}
    latest = F.max(F.struct("slv_ingest_ts", *[fact for fact, _ in compared.values()])).alias("fact")
    loaded = facts.groupBy(F.col("session_id").cast("long").alias("session_id")).agg(F.count(F.lit(1)).alias("loads"), latest)
    book = sessions.select("session_id", F.struct(*[own for _, own in compared.values()]).alias("book"))
    both = F.col("fact").isNotNull() & F.col("book").isNotNull()
    differs = {f"{name}_differs": F.when(both, ~F.col(f"fact.{fact}").eqNullSafe(F.col(f"book.{own}")))
               for name, (fact, own) in compared.items()}
    finding = (F.when(F.col("fact").isNull(), "missing").when(F.col("book").isNull(), "unknown")
               .when(F.greatest(*[F.col(name) for name in differs]), "altered").when(F.col("loads") > 1, "repeated"))
    return (book.join(loaded, "session_id", "full").withColumns(differs)
            .select("session_id", finding.alias("finding"), F.coalesce("loads", F.lit(0)).alias("loads"), *differs)
            .where(F.col("finding").isNotNull()))


def next_load_clock(raw_sessions: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: the latest landed drop, the clock of the next load and the next business day."""
    spark = raw_sessions.sparkSession
    last_drop = raw_sessions.agg(F.max("ingest_date")).first()[0]
    last_stamp = sessions.agg(F.max("stamp")).first()[0]
    nxt = last_drop + dt.timedelta(days=1) if last_drop else None
    return spark.createDataFrame(
        [(last_drop, clock_of(nxt) if nxt else None, last_stamp.date() + dt.timedelta(days=1) if last_stamp else None)],
        "last_drop date, next_clock timestamp_ntz, next_business_day date")


# DuckDB statements of the same results over the landed tables, used by the tests.

RAW_PARTITION_INVENTORY_SQL = """
SELECT table_name, ingest_date, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE source_batch_id IS NULL) AS migration_rows,
  COUNT(DISTINCT source_batch_id) AS batch_ids, MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts
FROM (SELECT 'raw_sessions' AS table_name, ingest_date, source_batch_id, ingest_ts FROM raw_sessions
      UNION ALL SELECT 'raw_students', ingest_date, source_batch_id, ingest_ts FROM raw_students
      UNION ALL SELECT 'raw_tutors', ingest_date, source_batch_id, ingest_ts FROM raw_tutors)
GROUP BY ALL
"""

DROP_CHANGE_COUNTS_SQL = """
WITH d AS (SELECT ingest_date FROM raw_sessions UNION SELECT ingest_date FROM raw_students
           UNION SELECT ingest_date FROM raw_tutors)
SELECT d.ingest_date,
  (SELECT COUNT(*) FROM raw_sessions r WHERE r.ingest_date = d.ingest_date) AS session_rows,
  (SELECT COUNT(*) FROM raw_students r WHERE r.ingest_date = d.ingest_date AND change_type = 'INSERT') AS student_inserts,
  (SELECT COUNT(*) FROM raw_students r WHERE r.ingest_date = d.ingest_date AND change_type = 'UPDATE') AS student_updates,
  (SELECT COUNT(*) FROM raw_tutors r WHERE r.ingest_date = d.ingest_date AND change_type = 'INSERT') AS tutor_inserts,
  (SELECT COUNT(*) FROM raw_tutors r WHERE r.ingest_date = d.ingest_date AND change_type = 'UPDATE') AS tutor_updates
FROM d WHERE d.ingest_date > DATE '2025-12-31'
"""

BOOK_STATE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM book_sessions) AS sessions, (SELECT COUNT(*) FROM book_students) AS students,
  (SELECT COUNT(*) FROM book_students WHERE status = 'Active') AS active_students,
  (SELECT COUNT(*) FROM book_tutors) AS tutors, (SELECT MAX(stamp) FROM book_sessions) AS last_session_ts
"""

NEXT_LOAD_CLOCK_SQL = """
SELECT MAX(ingest_date) AS last_drop, CAST(MAX(ingest_date) + 1 AS TIMESTAMP) + INTERVAL 1 HOUR AS next_clock,
  (SELECT CAST(MAX(stamp) AS DATE) + 1 FROM book_sessions) AS next_business_day
FROM raw_sessions
"""

# Sessions on which the operational book and the fact table disagree.
RECONCILE_BOOKS_SQL = """
WITH f AS (""" + BACKFILL_FACTS_SQL + """),
l AS (SELECT *, COUNT(*) OVER (PARTITION BY session_id) AS n,
        ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY slv_ingest_ts DESC) AS rn FROM f),
j AS (SELECT COALESCE(b.session_id, l.session_id) AS session_id, COALESCE(l.n, 0) AS loads,
        b.session_id IS NULL AS unknown, l.session_id IS NULL AS missing,
        l.student_id IS DISTINCT FROM b.student_id AS s, l.tutor_id IS DISTINCT FROM b.tutor_id AS t,
        l.subject_id IS DISTINCT FROM b.subject_id AS u, l.session_ts IS DISTINCT FROM b.stamp AS m,
        l.duration IS DISTINCT FROM b.duration AS d, l.status IS DISTINCT FROM b.status AS a
      FROM (SELECT * FROM l WHERE rn = 1) l FULL JOIN book_sessions b ON b.session_id = l.session_id)
SELECT session_id,
  CASE WHEN missing THEN 'missing' WHEN unknown THEN 'unknown' WHEN s OR t OR u OR m OR d OR a THEN 'altered' ELSE 'repeated' END AS finding,
  loads, CASE WHEN NOT (missing OR unknown) THEN s END AS student_differs,
  CASE WHEN NOT (missing OR unknown) THEN t END AS tutor_differs, CASE WHEN NOT (missing OR unknown) THEN u END AS subject_differs,
  CASE WHEN NOT (missing OR unknown) THEN m END AS time_differs, CASE WHEN NOT (missing OR unknown) THEN d END AS duration_differs,
  CASE WHEN NOT (missing OR unknown) THEN a END AS status_differs
FROM j WHERE missing OR unknown OR s OR t OR u OR m OR d OR a OR loads > 1
"""
