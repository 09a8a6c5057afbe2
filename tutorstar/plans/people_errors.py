"""Error log of student and tutor changes.

Each change is judged against what earlier drops say about the same person. Those are first summed up to one
row per person and drop, so however often a person changes, a window holds no more rows than there are drops.
Equal rows are judged once and logged as often as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.operators.emissions import replicate

BAD_VALUE, UNKNOWN_KEY, REPEATED_INSERT, OUTDATED, REPEATED_ROW = (
    "BAD_VALUE", "UNKNOWN_KEY", "REPEATED_INSERT", "OUTDATED", "REPEATED_ROW")
COLUMNS = ["source_table", "person_id", "change_type", "updated", "source_batch_id", "ingest_ts", "ingest_date", "reason"]


def _unreadable(count: str) -> Column:
    """Whether a value is neither absent nor in the form that the dimensions read; `count` names a column of digits."""
    def wrong(name: str, form: str) -> Column:
        return F.coalesce(~F.col(name).rlike(form), F.lit(False))
    born = F.col("date_of_birth")
    return (wrong("date_of_birth", r"^\d{4}-\d{2}-\d{2}\z") | (born.isNotNull() & born.try_cast("date").isNull())
            | wrong(count, r"^[0-9]+\z") | wrong("contract_rate", r"^[0-9]+(\.[0-9]{1,2})?\z"))


def change_errors(raw: DataFrame, table: str, key: str, count: str) -> DataFrame:
    """One row per faulty change of a raw table, with the first reason that applies."""
    drops = raw.groupBy(key, "ingest_date").agg(
        F.max("updated").alias("_last"), F.coalesce(F.max(F.col("change_type") == settings.INSERT), F.lit(False)).alias("_inserted"))
    before = Window.partitionBy(key).orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, -1)
    known = drops.select(key, "ingest_date", "_inserted", F.max("_last").over(before).alias("_latest"), F.count(F.lit(1)).over(before).alias("_earlier"))

    changes = raw.where(F.col("change_type").isin(settings.INSERT, settings.UPDATE))
    changes = changes.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies")).join(known, [key, "ingest_date"])
    update, is_known = F.col("change_type") == settings.UPDATE, F.col("_earlier") > 0
    reason = (F.when(_unreadable(count), BAD_VALUE)
              .when(update & ~is_known & ~F.col("_inserted") & (F.to_date("updated") > F.to_date("created")), UNKNOWN_KEY)
              .when(~update & is_known, REPEATED_INSERT)
              .when(F.col("_latest") > F.col("updated"), OUTDATED))
    judged = changes.withColumn("_reason", reason)
    # Of equal rows without another fault, one is no repetition.
    logged = replicate(judged, F.when(F.col("_reason").isNull(), F.col("_copies") - 1).otherwise(F.col("_copies")))
    return logged.select(F.lit(table).alias("source_table"), F.col(key).alias("person_id"), "change_type", "updated", "source_batch_id",
                         "ingest_ts", "ingest_date", F.coalesce("_reason", F.lit(REPEATED_ROW)).alias("reason"))


def people_change_errors(students: DataFrame, tutors: DataFrame) -> DataFrame:
    """Faulty changes of both tables."""
    return change_errors(students, "raw_students", "student_id", "grade").unionByName(
        change_errors(tutors, "raw_tutors", "tutor_id", "active_students"))


# Every change judged row by row; of equal rows, the first has no repetition before it.
PEOPLE_CHANGE_ERRORS_SQL = " UNION ALL ".join(f"""
SELECT * FROM (SELECT '{table}' AS source_table, r.{key} AS person_id, change_type, updated, source_batch_id, ingest_ts, ingest_date, CASE
  WHEN NOT regexp_full_match(date_of_birth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR (date_of_birth IS NOT NULL AND TRY_CAST(date_of_birth AS DATE) IS NULL)
    OR NOT regexp_full_match({count}, '[0-9]+') OR NOT regexp_full_match(contract_rate, '[0-9]+([.][0-9]{{1,2}})?') THEN 'BAD_VALUE'
  WHEN change_type = 'UPDATE' AND CAST(updated AS DATE) > CAST(created AS DATE)
    AND NOT EXISTS (SELECT 1 FROM {table} e WHERE e.{key} = r.{key} AND (e.ingest_date < r.ingest_date
                    OR e.ingest_date = r.ingest_date AND e.change_type = 'INSERT')) THEN 'UNKNOWN_KEY'
  WHEN change_type = 'INSERT' AND EXISTS (SELECT 1 FROM {table} e WHERE e.{key} = r.{key} AND e.ingest_date < r.ingest_date) THEN 'REPEATED_INSERT'
  WHEN EXISTS (SELECT 1 FROM {table} e WHERE e.{key} = r.{key} AND e.ingest_date < r.ingest_date AND e.updated > r.updated) THEN 'OUTDATED'
  WHEN copy > 1 THEN 'REPEATED_ROW' END AS reason
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {columns}) AS copy FROM {table}) r WHERE change_type IN ('INSERT', 'UPDATE')) WHERE reason IS NOT NULL
""" for table, key, count, columns in [
    ("raw_students", "student_id", "grade", "student_id, first_name, last_name, sex, date_of_birth, grade, status, contract_rate, created, updated, "
     "change_type, source_batch_id, ingest_ts, ingest_date"),
    ("raw_tutors", "tutor_id", "active_students", "tutor_id, first_name, last_name, sex, date_of_birth, contract_rate, active_students, created, updated, "
     "change_type, source_batch_id, ingest_ts, ingest_date")])
