"""The first load of an empty store from the operational books."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import rows, spark_rows
from tests.conftest import data_dir
from tutorstar import runs
from tutorstar.operators import scd2
from tutorstar.plans import jobs
from tutorstar.sources.tables import read_table, scratch_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migrated_books_fill_the_store(spark, folder):
    root, silver = data_dir(folder), scratch_dir(spark, "migrated")
    book = read_table(spark, root, "book_sessions")
    drop = book.agg(F.to_date(F.max("stamp")) + F.expr("interval 1 day")).first()[0]
    drop = drop.date() if isinstance(drop, dt.datetime) else drop
    clock = dt.datetime(drop.year, drop.month, drop.day, 1)
    want = rows((r.session_id, r.student_id, r.tutor_id, r.subject_id, r.stamp, r.stamp.date(), r.duration, r.status, "migration", clock, clock)
                for r in book.collect())
    for _ in range(2):  # Running it again changes nothing.
        assert spark_rows(runs.migrate_books(spark, root, silver)) == want
        store = jobs.SilverStore(spark, silver)
        assert store.facts().count() == len(want) and store.errors().count() == 0 and store.completed() == [drop]
        for spec, name in [(scd2.STUDENTS, "book_students"), (scd2.TUTORS, "book_tutors")]:
            people = read_table(spark, root, name).select(spec.key, "first_name", "last_name", "created")
            assert spark_rows(store.dimension(spec).select(spec.key, "first_name", "last_name", "created_ts")) == spark_rows(people)
    with pytest.raises(jobs.SchemaMismatch):
        store.replace_drops(store.facts().withColumn("status", F.col("status").cast("string")), "fct_sessions", jobs.FACT_SCHEMA)
