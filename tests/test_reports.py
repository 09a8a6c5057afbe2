"""Report extracts, approximate counts and plan shapes."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tutorstar import runs
from tutorstar.plans import facts as fact_plans
from tutorstar.plans import jobs, reports
from tutorstar.sources.tables import read_table, scratch_dir

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d*[1-9])?$")


def test_student_extract_is_text_in_recency_order(spark):
    root = data_dir("odd")
    report = runs.active_students_report(spark, root).collect()
    extract = runs.export_student_report(spark, root).collect()
    assert len(extract) == len(report)
    assert all(isinstance(v, str) for r in extract for v in r)
    by_id = {}
    for r in report:
        by_id.setdefault(r["student_id"], []).append(r)

    def renders(src, r):
        rate = "" if src["contract_rate"] is None else f"{src['contract_rate']:.2f}"
        stamps = all((r[c] == "") if src[c] is None else bool(TS.match(r[c]))
                     for c in ["first_session_ts", "last_session_ts", "as_of_ts", "gold_generated_at"])
        return r["contract_rate"] == rate and r["current_subject"] == (src["current_subject"] or "") and stamps

    for r in extract:
        assert any(renders(src, r) for src in by_id[int(r["student_id"])])
    keys = [(r["last_session_ts"] == "", "" if r["last_session_ts"] == "" else r["last_session_ts"],
             int(r["student_id"])) for r in extract]
    stamps = [k[1] for k in keys if not k[0]]
    assert stamps == sorted(stamps, reverse=True)
    assert [k[0] for k in keys] == sorted(k[0] for k in keys)


def test_revenue_extract_reads_back_to_the_report(spark):
    root = data_dir("sf0.001")
    report = runs.monthly_revenue_report(spark, root)
    extract = runs.export_revenue_report(spark, root)
    typed = extract.select("month", F.col("eomonth").cast("date"), F.col("revenue").cast("double"), "contractor",
                           F.col("hours").cast("double"), F.col("expense").cast("double"),
                           F.col("sessions").cast("long"), "subject", "status")
    assert spark_rows(typed) == spark_rows(report)


def test_approximate_counts_are_within_five_percent(spark):
    f = fact_plans.backfill_session_facts(read_table(spark, data_dir("sf0.01"), "raw_sessions"))
    exact = {(r[0], r[1]): r[4] for r in reports.subject_demand(f).collect()}
    for r in reports.approx_subject_demand(f).collect():
        assert abs(r["approx_students"] - exact[(r["eomonth"], r["subject"])]) <= 0.05 * exact[(r["eomonth"], r["subject"])]
    billable = f.where(F.col("status").isin(0, 1))
    exact = {r[0]: r[1] for r in billable.groupBy(F.last_day("session_date")).agg(F.countDistinct("student_id")).collect()}
    for r in reports.approx_monthly_active_students(f).collect():
        assert abs(r["approx_students"] - exact[r["eomonth"]]) <= 0.05 * exact[r["eomonth"]]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_load_prunes_to_one_drop_folder(spark):
    base = scratch_dir(spark, "plan-test")
    raw = jobs.RawDrops.stage(spark, data_dir("sf0.001"), f"{base}/raw")
    drop = raw.drops()[-1]
    plan = _plan(fact_plans.batch_facts(raw.sessions.where(F.col("ingest_date") == drop), drop))
    assert "PartitionFilters: [isnotnull(ingest_date" in plan and str(drop) in plan


def test_no_python_functions_in_query_plans(spark):
    root = data_dir("sf0.001")
    for name in ["backfill_session_facts", "backfill_session_errors", "monthly_revenue_report",
                 "active_students_report", "student_activity_periods", "inject_duplicate_emissions"]:
        plan = _plan(getattr(runs, name)(spark, root))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partition_counts(spark):
    root = data_dir("odd")
    first = spark_rows(runs.monthly_revenue_report(spark, root))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert spark_rows(runs.monthly_revenue_report(spark, root)) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_sessions_are_priced_once_when_two_first_versions_start_together(spark):
    # Made up: a student changed within the drop that created them, and a session before either version.
    facts = spark.sql("""SELECT 1 session_id, 5 student_id, 9 tutor_id, 1 subject_id, 0 status, 2.0D duration,
        TIMESTAMP_NTZ '2026-01-05 10:00:00' session_ts, DATE '2026-01-05' session_date""")
    versions = """SELECT * FROM VALUES (80, TIMESTAMP_NTZ '2026-01-10 00:00:00', TIMESTAMP_NTZ '2026-01-10 00:00:00'),
        (100, TIMESTAMP_NTZ '2026-01-10 00:00:00', TIMESTAMP_NTZ '2999-01-01 00:00:00')
        AS t(contract_rate, effective_start_ts, effective_end_ts)"""
    students = spark.sql(versions).selectExpr("5 student_id", "*")
    tutors = spark.sql(versions).selectExpr("9 tutor_id", "*")
    row, = reports.revenue_at_session_rates(facts, students, tutors).collect()
    assert (row.sessions, row.revenue, row.expense) == (1, 200.0, 200.0)


def test_waiting_students_take_free_places_in_order(spark):
    from tutorstar.plans import lifecycle
    # Made up: five students wait, one has a session; the tutors have 1, 2 and no places.
    students = spark.createDataFrame([(i, "Ana", "Lee", "Active", dt.datetime(2026, 1, 9 - i)) for i in range(1, 7)],
                                     "student_id long, first_name string, last_name string, status string, created timestamp_ntz")
    sessions = spark.createDataFrame([(6,)], "student_id long")
    tutors = spark.createDataFrame([(1, 29), (2, 28), (3, 31)], "tutor_id long, active_students int")
    got = {r["student_id"]: r["tutor_id"] for r in lifecycle.place_waiting_students(sessions, students, tutors, 30).collect()}
    assert [got[i] is not None for i in (5, 4, 3, 2, 1)] == [True, True, True, False, False]
    assert sorted(got[i] for i in (5, 4, 3)) == [1, 2, 2]
