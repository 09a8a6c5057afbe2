"""Reports that are kept up to date by changes equal reports built anew."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows, spark_rows
from tests.conftest import data_dir
from tutorstar import runs, settings
from tutorstar.operators import scd2
from tutorstar.plans import facts as fact_plans
from tutorstar.plans import jobs, report_changes, reports
from tutorstar.sources.tables import read_table, scratch_dir

STAMP = dt.datetime(2026, 4, 1)


def _files(store):
    table = store.spark.read.parquet(store.path("gold/monthly_rev"))
    return {r[0]: r[1] for r in table.groupBy("eomonth").agg(F.max("_metadata.file_name")).collect()}


def test_each_drop_leaves_the_reports_of_a_full_refresh(spark):
    raw = jobs.RawDrops(spark, data_dir("sf0.001"), layout="tables")
    store = jobs.SilverStore(spark, scratch_dir(spark, "changes-test"))
    drops = raw.drops()
    jobs.bootstrap(raw, store, drops[1])
    assert report_changes.refresh_changed_reports(store, []) == []
    report_changes.refresh_changed_reports(store, [drops[1]], STAMP)  # The first one takes all drops.
    for drop in [*drops[2:4], drops[3]]:  # The last one is loaded again.
        before = _files(store)
        jobs.daily_silver_load(raw, store, drop)
        written = report_changes.refresh_changed_reports(store, [drop], STAMP)
        dims = store.dimension(scd2.STUDENTS), store.dimension(scd2.TUTORS)
        facts = jobs.final_facts(store)
        full = reports.monthly_revenue_report(facts, *dims)
        stored = spark_rows(jobs.read_gold(store, "monthly_rev").select(*full.columns))
        assert stored == spark_rows(full), diff(stored, spark_rows(full))
        assert spark_rows(jobs.read_gold(store, "active_students")) == spark_rows(reports.active_students_report(facts, *dims, STAMP))
        after = _files(store)
        assert {m for m in after if after[m] != before.get(m)} <= set(written) and len(written) < len(after)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_figures_after_each_drop_equal_reports_of_that_day(spark, folder):
    root = data_dir(folder)
    got = runs.refresh_reports_by_change(spark, root).persist()
    raw = jobs.RawDrops(spark, root, layout="tables")
    drops = raw.drops()
    facts = fact_plans.backfill_session_facts(read_table(spark, root, "raw_sessions"), keep_drop=True)
    for day in [settings.MIGRATION_DATE, drops[len(drops) // 2], drops[-1]]:
        dims = [scd2.rebuild(t, spec, through=day) for t, spec in [(raw.students, scd2.STUDENTS), (raw.tutors, scd2.TUTORS)]]
        report = reports.monthly_revenue_report(facts.where(F.col("load_date") <= F.lit(day)), *dims)
        want = spark_rows(report.groupBy("eomonth").agg(*[F.sum(c).alias(c) for c in ("revenue", "expense", "hours", "sessions")]))
        have = rows(tuple(r)[1:] for r in got.where(F.col("ingest_date") == F.lit(day)).collect())
        assert have == want, diff(have, want)
    assert got.select("ingest_date").distinct().count() == len(drops) + 1
