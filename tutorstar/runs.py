"""Runnable jobs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables (`raw_sessions`,
`raw_students`, `raw_tutors`, `book_sessions`, `book_students`, `book_tutors`,
`student_calendar`, each `<name>.parquet`) and returns a DataFrame. Jobs that write (loads,
extracts, exports, reports, the stream) write below a fresh folder inside the cluster's shared
checkpoint folder and return what they wrote, read back. Those with a parameter `silver` write to
the silver store at that path instead, if it is given.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.functions.render import all_text
from tutorstar.operators import periods, scd2
from tutorstar.operators.day_summaries import trailing_students
from tutorstar.operators.same_person import same_person_pairs
from tutorstar.plans import audits, extract, jobs, lifecycle, people_errors, report_changes, reports
from tutorstar.plans import facts as fact_plans
from tutorstar.sources import drops
from tutorstar.sources.books import read_book_csv, write_book_csv
from tutorstar.sources.tables import RAW_TABLES, read_table, scratch_dir
from tutorstar.streaming.daily_stream import stream_daily_loads as run_stream
from tutorstar.streaming.live_periods import LivePeriods, follow_sessions
from tutorstar.streaming.text_stream import stream_text_lines

log = logging.getLogger(__name__)

DEFAULT_DIMENSION_DROP = dt.date(2026, 1, 1)
DEFAULT_AS_OF = dt.datetime(2026, 2, 15, 12, 0, 0)
DEFAULT_RESUME_AFTER = dt.date(2026, 1, 31)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return fact_plans.backfill_session_facts(_t(spark, root, "raw_sessions"))


def _dims(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (scd2.rebuild(_t(spark, root, "raw_students"), scd2.STUDENTS),
            scd2.rebuild(_t(spark, root, "raw_tutors"), scd2.TUTORS))


def _silver(spark: SparkSession, path: str | None) -> jobs.SilverStore:
    return jobs.SilverStore(spark, path or scratch_dir(spark, "silver"))


def _load_drop(table: DataFrame, drop: dt.date, columns: list[str]) -> DataFrame:
    return table.where(F.col("load_date") == F.lit(drop)).select(*columns)


# Session facts and the error log.

def repair_session_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw session emission with a key, repaired to typed values on its drop's clock; repeats stay."""
    return fact_plans.repair_session_rows(_t(spark, root, "raw_sessions"))


def load_session_history(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Migration facts: one per session over rows without lineage, on the fixed migration clock."""
    store, day = _silver(spark, silver), settings.MIGRATION_DATE
    facts = fact_plans.load_session_history(_t(spark, root, "raw_sessions")).withColumn("load_date", F.lit(day))
    store.replace_drops(facts, "fct_sessions", jobs.FACT_SCHEMA, [day])
    return _load_drop(store.facts(), day, fact_plans.FACT_COLUMNS)


def load_session_batch(spark: SparkSession, root: str, drop: dt.date | None = None, silver: str | None = None) -> DataFrame:
    """Daily facts of one drop (default the latest): one per session, repaired rows kept."""
    store, raw = _silver(spark, silver), _t(spark, root, "raw_sessions")
    drop = drop or fact_plans.latest_drop(raw)
    store.replace_drops(fact_plans.batch_facts(raw, drop, keep_drop=True), "fct_sessions", jobs.FACT_SCHEMA, [drop])
    return _load_drop(store.facts(), drop, fact_plans.FACT_COLUMNS)


def impute_missing_tutor(spark: SparkSession, root: str, drop: dt.date | None = None) -> DataFrame:
    """Daily facts where a missing tutor falls back to the student's known tutor, then 0."""
    return fact_plans.load_session_batch(_t(spark, root, "raw_sessions"), drop, impute_tutor=True)


def impute_missing_subject(spark: SparkSession, root: str, drop: dt.date | None = None) -> DataFrame:
    """Daily facts where a missing subject becomes test prep."""
    return fact_plans.load_session_batch(_t(spark, root, "raw_sessions"), drop, impute_subject=True)


def quarantine_session_errors(spark: SparkSession, root: str, drop: dt.date | None = None, silver: str | None = None) -> DataFrame:
    """Error log of one drop: duplicate emissions and defective kept emissions, with raw values."""
    store, raw = _silver(spark, silver), _t(spark, root, "raw_sessions")
    drop = drop or fact_plans.latest_drop(raw)
    store.replace_drops(fact_plans.session_errors(raw, drop, keep_drop=True), "err_sessions", jobs.ERROR_SCHEMA, [drop])
    return _load_drop(store.errors(), drop, fact_plans.ERROR_COLUMNS)


def backfill_session_facts(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """The whole fact table, written with the error log: the migration and every daily drop, each deduplicated on its own."""
    store, raw = _silver(spark, silver), _t(spark, root, "raw_sessions")
    jobs.backfill_facts(raw, store)
    jobs.backfill_errors(raw, store)
    return jobs.final_facts(store)


def backfill_session_errors(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """The whole error log: every daily drop judged on its own clock."""
    store = _silver(spark, silver)
    jobs.backfill_errors(_t(spark, root, "raw_sessions"), store)
    return store.errors().select(*fact_plans.ERROR_COLUMNS)


def max_tutor_text_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Each student's greatest tutor id text over all drops, the known-tutor lookup."""
    return fact_plans.max_tutor_text_per_student(_t(spark, root, "raw_sessions"))


def months_touched_by_drop(spark: SparkSession, root: str) -> DataFrame:
    """Report months each daily drop restates, with fact counts and hours."""
    return fact_plans.months_touched_by_drop(_t(spark, root, "raw_sessions"))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per daily drop: raw rows against keyless rows, facts, duplicates and each error kind."""
    return fact_plans.load_reconciliation(_t(spark, root, "raw_sessions"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per daily drop and lateness in days: facts, hours and students, showing late and backdated sessions."""
    return fact_plans.late_arrival_report(_t(spark, root, "raw_sessions"))


# Type-2 dimensions.

def init_student_dimension(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Migration load of the student dimension: one open current version per snapshot row."""
    versions = scd2.init_versions(_t(spark, root, "raw_students"), scd2.STUDENTS)
    return _stored_snapshot(_silver(spark, silver), versions, scd2.STUDENTS, settings.MIGRATION_DATE)


def init_tutor_dimension(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Migration load of the tutor dimension: one open current version per snapshot row."""
    versions = scd2.init_versions(_t(spark, root, "raw_tutors"), scd2.TUTORS)
    return _stored_snapshot(_silver(spark, silver), versions, scd2.TUTORS, settings.MIGRATION_DATE)


def _stored_snapshot(store: jobs.SilverStore, dim: DataFrame, spec: scd2.DimensionSpec, drop: dt.date) -> DataFrame:
    store.write_snapshot(dim, spec, drop)
    return store.snapshot(spec, drop)


def _dimension_step(spark: SparkSession, root: str, table: str, spec: scd2.DimensionSpec, step: str,
                    drop: dt.date = DEFAULT_DIMENSION_DROP) -> DataFrame:
    raw = _t(spark, root, table)
    prev = scd2.rebuild(raw, spec, before=drop)
    fn = {"insert": scd2.insert, "expire": scd2.expire, "apply": scd2.apply_drop}[step]
    return fn(prev, raw, spec, drop)


def insert_student_versions(spark: SparkSession, root: str, drop: dt.date = DEFAULT_DIMENSION_DROP) -> DataFrame:
    """Student versions added by one change drop, with dense surrogate keys and one current winner."""
    return _dimension_step(spark, root, "raw_students", scd2.STUDENTS, "insert", drop)


def expire_student_versions(spark: SparkSession, root: str, drop: dt.date = DEFAULT_DIMENSION_DROP) -> DataFrame:
    """The student dimension with the current versions of keys updated in one drop closed."""
    return _dimension_step(spark, root, "raw_students", scd2.STUDENTS, "expire", drop)


def apply_student_changes(spark: SparkSession, root: str, drop: dt.date = DEFAULT_DIMENSION_DROP,
                          silver: str | None = None) -> DataFrame:
    """The whole student dimension after one change drop: expire, then insert."""
    after = _dimension_step(spark, root, "raw_students", scd2.STUDENTS, "apply", drop)
    return _stored_snapshot(_silver(spark, silver), after, scd2.STUDENTS, drop)


def insert_tutor_versions(spark: SparkSession, root: str, drop: dt.date = DEFAULT_DIMENSION_DROP) -> DataFrame:
    """Tutor versions added by one change drop, with dense surrogate keys and one current winner."""
    return _dimension_step(spark, root, "raw_tutors", scd2.TUTORS, "insert", drop)


def expire_tutor_versions(spark: SparkSession, root: str, drop: dt.date = DEFAULT_DIMENSION_DROP) -> DataFrame:
    """The tutor dimension with the current versions of keys updated in one drop closed."""
    return _dimension_step(spark, root, "raw_tutors", scd2.TUTORS, "expire", drop)


def apply_tutor_changes(spark: SparkSession, root: str, drop: dt.date = DEFAULT_DIMENSION_DROP,
                          silver: str | None = None) -> DataFrame:
    """The whole tutor dimension after one change drop: expire, then insert."""
    after = _dimension_step(spark, root, "raw_tutors", scd2.TUTORS, "apply", drop)
    return _stored_snapshot(_silver(spark, silver), after, scd2.TUTORS, drop)


def rebuild_student_dimension_history(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """The student dimension after replaying the snapshot and every change drop; a dated snapshot of each is kept."""
    store = _silver(spark, silver)
    return store.snapshot(scd2.STUDENTS, jobs.backfill_dimension(_t(spark, root, "raw_students"), store, scd2.STUDENTS))


def rebuild_tutor_dimension_history(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """The tutor dimension after replaying the snapshot and every change drop; a dated snapshot of each is kept."""
    store = _silver(spark, silver)
    return store.snapshot(scd2.TUTORS, jobs.backfill_dimension(_t(spark, root, "raw_tutors"), store, scd2.TUTORS))


def student_dimension_as_of(spark: SparkSession, root: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Student versions valid at a moment (default 2026-02-15 12:00)."""
    return scd2.as_of(scd2.rebuild(_t(spark, root, "raw_students"), scd2.STUDENTS), moment)


def tutor_dimension_as_of(spark: SparkSession, root: str, moment: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tutor versions valid at a moment (default 2026-02-15 12:00)."""
    return scd2.as_of(scd2.rebuild(_t(spark, root, "raw_tutors"), scd2.TUTORS), moment)


def people_change_errors(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Error log of student and tutor changes, written by drop: unknown people, repeated, outdated and unreadable changes."""
    store = _silver(spark, silver)
    found = people_errors.people_change_errors(_t(spark, root, "raw_students"), _t(spark, root, "raw_tutors"))
    store.replace_drops(found.withColumn("load_date", F.col("ingest_date")), "err_people", jobs.PEOPLE_ERROR_SCHEMA)
    return store.people_errors().select(*people_errors.COLUMNS)


def same_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of student ids that probably are one person, entered twice, and how sure that is."""
    students = reports.current(scd2.rebuild(_t(spark, root, "raw_students"), scd2.STUDENTS))
    return same_person_pairs(students, "student_id").withColumnsRenamed({"a": "student_a", "b": "student_b"})


def tutor_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Contract rate and student load of every tutor version, with its validity, to price sessions at past rates."""
    return scd2.rebuild(_t(spark, root, "raw_tutors"), scd2.TUTORS).select(
        "tutor_sk", "tutor_id", "contract_rate", "active_students", "effective_start_ts", "effective_end_ts", "is_current")


def dimension_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Version, current-version, overlap and surrogate-key checks of both dimensions."""
    students, tutors = _dims(spark, root)
    return scd2.integrity(students, scd2.STUDENTS).unionByName(scd2.integrity(tutors, scd2.TUTORS))


# Gold reports.

def active_students_report(spark: SparkSession, root: str,
                           generated_at: dt.datetime = reports.DEFAULT_GENERATED_AT, silver: str | None = None) -> DataFrame:
    """Gold report of current active students with lifetime statistics and freshness stamps."""
    report = reports.active_students_report(_facts(spark, root), *_dims(spark, root), generated_at)
    return jobs.replace_gold(_silver(spark, silver), "active_students", report)


def monthly_revenue_report(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Gold report of revenue, expense, hours and sessions by month, contractor, subject and status."""
    report = reports.monthly_revenue_report(_facts(spark, root), *_dims(spark, root))
    return jobs.replace_gold(_silver(spark, silver), "monthly_rev", report)


def billable_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, expense, margin, hours and sessions of completed and no-show sessions."""
    return reports.billable_revenue_by_month(_facts(spark, root), *_dims(spark, root))


def unmatched_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Facts the revenue report drops, counted by reason."""
    return reports.unmatched_fact_keys(_facts(spark, root), *_dims(spark, root))


def contractor_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Contractor names shared by several current tutors."""
    return reports.contractor_name_collisions(scd2.rebuild(_t(spark, root, "raw_tutors"), scd2.TUTORS))


def contractor_utilization(spark: SparkSession, root: str, cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Per tutor and month: hours, sessions, distinct students and share of capacity."""
    return reports.contractor_utilization(_facts(spark, root), cap)


def subject_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per subject and month: sessions, hours and distinct students."""
    return reports.subject_demand(_facts(spark, root))


def subject_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected sessions per subject for the next three months, to plan tutor hiring."""
    return reports.subject_demand_forecast(_facts(spark, root))


def approx_subject_demand(spark: SparkSession, root: str) -> DataFrame:
    """Subject demand with a sketch-based count of distinct students."""
    return reports.approx_subject_demand(_facts(spark, root))


def approx_monthly_active_students(spark: SparkSession, root: str) -> DataFrame:
    """Per month: billable facts and a sketch-based count of distinct students."""
    return reports.approx_monthly_active_students(_facts(spark, root))


def revenue_at_session_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and expense priced with the rates valid at each session's time."""
    return reports.revenue_at_session_rates(_facts(spark, root), *_dims(spark, root))


def students_in_any_period(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Students of the week, month and year up to each day, estimated from stored daily summaries alone."""
    facts = fact_plans.backfill_session_facts(_t(spark, root, "raw_sessions"), keep_drop=True)
    return trailing_students(jobs.summarize_days(facts, _silver(spark, silver)))


def student_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first billable session and how many return 1, 3 and 6 months later."""
    return reports.student_retention_cohorts(_facts(spark, root))


def export_student_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The active-student report as text, newest last session first, written as one file."""
    path = path or scratch_dir(spark, "student-extract")
    # As text, stamps still sort by time, and the blank of a student without sessions comes last.
    drops.write_extract(all_text(active_students_report(spark, root)), path,
                        F.col("last_session_ts").desc(), F.col("student_id").cast("int").asc())
    return drops.read_extract(spark, path, reports.ACTIVE_COLUMNS)


def export_revenue_report(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The revenue report as an all-text extract, written as one file and read back."""
    path = path or scratch_dir(spark, "revenue-extract")
    drops.write_extract(all_text(monthly_revenue_report(spark, root)), path)
    return drops.read_extract(spark, path, reports.REVENUE_COLUMNS)


def active_roster_by_drop(spark: SparkSession, root: str) -> DataFrame:
    """Active students after each drop, and how many of them joined, returned or lapsed with it."""
    return reports.active_roster_by_drop(_t(spark, root, "raw_students"))


def reconcile_books_with_facts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that the fact table lacks, repeats or holds otherwise than the operational book, and unknown ones."""
    return audits.reconcile_books_with_facts(_t(spark, root, "book_sessions"), _facts(spark, root))


# Operational books: lifecycle rules.

def _books(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [_t(spark, root, n) for n in names]


def latest_session_per_student(spark: SparkSession, root: str) -> DataFrame:
    """Each student's most recent session in the operational book."""
    return lifecycle.latest_session(_t(spark, root, "book_sessions"))


def period_start_session(spark: SparkSession, root: str, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """First session of each student's latest activity period."""
    return lifecycle.period_start(_t(spark, root, "book_sessions"), gap)


def student_activity_periods(spark: SparkSession, root: str, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Every activity period of every student with bounds and totals."""
    return lifecycle.activity_periods(_t(spark, root, "book_sessions"), gap)


def student_survival(spark: SparkSession, root: str, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Per subject, the share of activity periods that last beyond each length; unfinished ones count as far as they go."""
    return periods.survival(_t(spark, root, "book_sessions"), gap)


def live_activity_periods(spark: SparkSession, root: str, gap: int = settings.PERIOD_GAP_DAYS) -> DataFrame:
    """Activity periods kept up to date while the book's sessions arrive as a stream, and whether each is still open."""
    base = scratch_dir(spark, "live-periods")
    # A stream takes a table stored as one file only if its path is a pattern.
    return follow_sessions(spark, f"{root.rstrip('/')}/book_sessions.parque[t]", LivePeriods(spark, f"{base}/periods", gap), f"{base}/checkpoint")


def tutor_load(spark: SparkSession, root: str) -> DataFrame:
    """Per tutor: recorded load beside the active students whose latest session is theirs."""
    return lifecycle.tutor_load(*_books(spark, root, "book_sessions", "book_students", "book_tutors"))


def available_tutors(spark: SparkSession, root: str, cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Per student with sessions: last tutor, whether it has room, and the tutors under the cap."""
    return lifecycle.available_tutors(*_books(spark, root, "book_sessions", "book_students", "book_tutors"), cap)


def students_awaiting_first_session(spark: SparkSession, root: str) -> DataFrame:
    """Students who signed up but have no session yet."""
    return lifecycle.students_awaiting_first_session(*_books(spark, root, "book_sessions", "book_students"))


def place_waiting_students(spark: SparkSession, root: str, cap: int = settings.TUTOR_CAP) -> DataFrame:
    """A tutor with a free place for each student who awaits the first session, while there are places."""
    return lifecycle.place_waiting_students(*_books(spark, root, "book_sessions", "book_students", "book_tutors"), cap)


def student_session_context(spark: SparkSession, root: str) -> DataFrame:
    """Per student: school calendar, current period start and latest session."""
    return lifecycle.student_session_context(*_books(spark, root, "book_sessions", "student_calendar"))


def sessions_due(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Active students whose weekly session falls due on a business day."""
    return lifecycle.sessions_due(*_books(spark, root, "book_sessions", "book_students"), day)


def churn_flags(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """For students due on a business day: whether they leave and whether they may return."""
    return lifecycle.churn_flags(*_books(spark, root, "book_sessions", "book_students", "student_calendar"), day)


def return_candidates(spark: SparkSession, root: str, day: dt.date = lifecycle.DEFAULT_RETURN_DAY,
                      cap: int = settings.TUTOR_CAP) -> DataFrame:
    """Inactive students who may return at their school-year start month."""
    return lifecycle.return_candidates(
        *_books(spark, root, "book_sessions", "book_students", "book_tutors", "student_calendar"), day, cap)


def contract_rate_tier_audit(spark: SparkSession, root: str, opening_year: int | None = None) -> DataFrame:
    """Each student's rate against the tier of their sign-up year."""
    return lifecycle.contract_rate_tier_audit(_t(spark, root, "book_students"), opening_year)


def seasonal_signups(spark: SparkSession, root: str) -> DataFrame:
    """New students per year and season."""
    return lifecycle.seasonal_signups(_t(spark, root, "book_students"))


# Inventories and counts.

def raw_partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Landed drops of each raw table with row counts and lineage."""
    return audits.raw_partition_inventory(*_books(spark, root, "raw_sessions", "raw_students", "raw_tutors"))


def drop_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per daily drop: session emissions and student and tutor inserts and updates."""
    return audits.drop_change_counts(*_books(spark, root, "raw_sessions", "raw_students", "raw_tutors"))


def book_state_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the operational books."""
    return audits.book_state_counts(*_books(spark, root, "book_sessions", "book_students", "book_tutors"))


def next_load_clock(spark: SparkSession, root: str) -> DataFrame:
    """The latest drop, the next load clock and the next business day."""
    return audits.next_load_clock(*_books(spark, root, "raw_sessions", "book_sessions"))


# Daily extract.

def land_session_batch(spark: SparkSession, root: str, day: dt.date | None = None, prefix: str = extract.DEFAULT_PREFIX) -> DataFrame:
    """One business day's sessions landed as a text drop, read back."""
    df = extract.land_session_batch(_t(spark, root, "book_sessions"), day, prefix)
    path = scratch_dir(spark, "session-drop")
    drops.write_drops(df, path)
    return drops.read_drops(spark, path, "raw_sessions")


def land_student_changes(spark: SparkSession, root: str, day: dt.date | None = None, prefix: str = extract.DEFAULT_PREFIX) -> DataFrame:
    """Students updated on one business day, tagged INSERT or UPDATE, landed as a text drop and read back."""
    df = extract.land_student_changes(_t(spark, root, "book_students"), day, prefix)
    path = scratch_dir(spark, "student-drop")
    drops.write_drops(df, path)
    return drops.read_drops(spark, path, "raw_students")


def land_tutor_changes(spark: SparkSession, root: str, day: dt.date | None = None, prefix: str = extract.DEFAULT_PREFIX) -> DataFrame:
    """Tutors updated on one business day, tagged INSERT or UPDATE, landed as a text drop and read back."""
    df = extract.land_tutor_changes(_t(spark, root, "book_tutors"), day, prefix)
    path = scratch_dir(spark, "tutor-drop")
    drops.write_drops(df, path)
    return drops.read_drops(spark, path, "raw_tutors")


def inject_session_faults(spark: SparkSession, root: str, seed: int = 42, rate: float = extract.FAULT_RATE) -> DataFrame:
    """Rendered book sessions with one of six faults at a 7% rate."""
    return extract.inject_session_faults(_t(spark, root, "book_sessions"), seed, rate)


def inject_duplicate_emissions(spark: SparkSession, root: str, seed: int = 42, rate: float = extract.COPY_RATE) -> DataFrame:
    """Faulted rendered sessions plus exact or altered copies at a 2% rate."""
    return extract.inject_duplicate_emissions(_t(spark, root, "book_sessions"), seed, rate)


def daily_extract(spark: SparkSession, root: str, day: dt.date | None = None, seed: int = 42) -> DataFrame:
    """Land the session, student and tutor drops of one business day; return the session drop."""
    sessions, students, tutors = _books(spark, root, "book_sessions", "book_students", "book_tutors")
    landing = scratch_dir(spark, "extract")
    for table, rows in extract.land_daily_extract(sessions, students, tutors, landing, day, seed).items():
        log.info("landed %d rows of %s", rows, table)
    return drops.read_drops(spark, f"{landing}/raw_sessions", "raw_sessions")


def migrate_books(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Save the books as files, land these whole as the migration drop, and load an empty store from it; return the facts."""
    base, store, books = scratch_dir(spark, "migration"), _silver(spark, silver), []
    for name in ("book_sessions", "book_students", "book_tutors"):
        book = _t(spark, root, name)
        write_book_csv(book, f"{base}/{name}")
        books.append(read_book_csv(spark, f"{base}/{name}", schema=book.schema))
    drop = extract.land_books(*books, f"{base}/raw")
    jobs.load_books(jobs.RawDrops(spark, f"{base}/raw", layout="text"), store, drop)
    return _load_drop(store.facts(), drop, fact_plans.FACT_COLUMNS)


# Text drops.

def _text_records(spark: SparkSession, root: str, table: str) -> DataFrame:
    return drops.text_records(_t(spark, root, "text_drops"), table)


def read_student_text_drops(spark: SparkSession, root: str) -> DataFrame:
    """The student change log read from landed text lines, short migration files and later ones together."""
    return _text_records(spark, root, "raw_students")


def load_text_drops(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Load facts, error log and both dimensions from landed text lines; return all facts."""
    store, parsed = _silver(spark, silver), scratch_dir(spark, "text-records")
    for table in RAW_TABLES:
        _text_records(spark, root, table).write.parquet(f"{parsed}/{table}.parquet")
    raw = jobs.RawDrops(spark, parsed, layout="tables")
    jobs.backfill_facts(raw.sessions, store)
    jobs.backfill_errors(raw.sessions, store)
    jobs.backfill_dimension(raw.students, store, scd2.STUDENTS)
    jobs.backfill_dimension(raw.tutors, store, scd2.TUTORS)
    return jobs.final_facts(store)


# Silver loads, resume, reports refresh and the stream.

def _store(spark: SparkSession, root: str, purpose: str) -> tuple[jobs.RawDrops, jobs.SilverStore, str]:
    base = scratch_dir(spark, purpose)
    return jobs.RawDrops(spark, root, layout="tables"), jobs.SilverStore(spark, f"{base}/silver"), base


def daily_silver_load(spark: SparkSession, root: str, drop: dt.date | None = None) -> DataFrame:
    """Load one drop on top of the state after all earlier drops; return that drop's facts."""
    raw, store, _ = _store(spark, root, "daily-load")
    drop = drop or raw.sessions.agg(F.max("ingest_date")).first()[0]
    # The day's load needs the dimensions as they were, but no facts or errors of earlier drops.
    jobs.load_migration(raw, store, facts=False)
    jobs.replay_dimensions(raw, store, settings.MIGRATION_DATE + dt.timedelta(days=1), drop - dt.timedelta(days=1))
    jobs.daily_silver_load(raw, store, drop)
    return store.facts().where(F.col("load_date") == F.lit(drop)).select(*fact_plans.FACT_COLUMNS)


def resume_daily_loads(spark: SparkSession, root: str, last_completed: dt.date = DEFAULT_RESUME_AFTER) -> DataFrame:
    """Restart from a store completed through `last_completed` and load every later drop."""
    raw, store, _ = _store(spark, root, "resume")
    jobs.bootstrap(raw, store, last_completed)
    jobs.resume_daily_loads(raw, store)
    return jobs.final_facts(store)


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load all drops, rebuild both gold reports, and return the rows written per report."""
    raw, store, _ = _store(spark, root, "refresh")
    jobs.bootstrap(raw, store, max(raw.drops(), default=settings.MIGRATION_DATE), errors=False)
    counts = jobs.refresh_reports(store, reports.DEFAULT_GENERATED_AT)
    return spark.createDataFrame(sorted(counts.items()), "report string, row_count long")


def refresh_reports_by_change(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Load all drops, bring the stored reports up to date by their changes, and show each month's figures after every drop."""
    raw, store = jobs.RawDrops(spark, root, layout="tables"), _silver(spark, silver)
    drops = [settings.MIGRATION_DATE, *raw.drops()]
    jobs.bootstrap(raw, store, drops[-1], errors=False)
    report_changes.refresh_changed_reports(store, generated_at=reports.DEFAULT_GENERATED_AT)
    return report_changes.figures_by_drop(report_changes.stored_changes(store), drops)


def stream_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw tables as drop folders, then ingest them with the streaming job."""
    base = scratch_dir(spark, "stream")
    raw = jobs.RawDrops.stage(spark, root, f"{base}/raw")
    store = jobs.SilverStore(spark, f"{base}/silver")
    return run_stream(raw, store, f"{base}/stream-checkpoint").select(*fact_plans.FACT_COLUMNS)


def stream_text_drops(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Load the store from landed text lines as they arrive, in any order; return the final facts."""
    base = scratch_dir(spark, "text-stream")
    store = _silver(spark, silver)
    # A stream takes a table stored as one file only if its path is a pattern.
    lines = f"{root.rstrip('/')}/text_drops.parque[t]"
    return stream_text_lines(spark, lines, f"{base}/records", store, f"{base}/checkpoint")
