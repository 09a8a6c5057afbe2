"""Stateful jobs: the daily load, replays, resuming after a stop, and the stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tutorstar import runs
from tutorstar.operators import scd2
from tutorstar.plans import facts as fact_plans
from tutorstar.plans import jobs
from tutorstar.sources.tables import read_table, scratch_dir

ROOT = "sf0.001"


def _raw(spark):
    return jobs.RawDrops(spark, data_dir(ROOT), layout="tables")


def _few_drops(spark, count=3):
    """The migration and the first drops alone, as tables of their own."""
    whole, root = _raw(spark), scratch_dir(spark, "few-drops")
    last = whole.drops()[count - 1]
    for name in ("raw_sessions", "raw_students", "raw_tutors"):
        whole.table(name).where(F.col("ingest_date") <= F.lit(last)).write.parquet(f"{root}/{name}.parquet")
    return jobs.RawDrops(spark, root, layout="tables")


def _expected(raw):
    return (spark_rows(fact_plans.backfill_session_facts(raw.sessions)), spark_rows(fact_plans.session_errors(raw.sessions)),
            spark_rows(scd2.rebuild(raw.students, scd2.STUDENTS)), spark_rows(scd2.rebuild(raw.tutors, scd2.TUTORS)))


def _loaded(store):
    return (spark_rows(jobs.final_facts(store)), spark_rows(store.errors().select(*fact_plans.ERROR_COLUMNS)), *_stored_dims(store))


def _store(spark, purpose):
    return jobs.SilverStore(spark, scratch_dir(spark, purpose))


def _expected_facts(spark):
    return spark_rows(fact_plans.backfill_session_facts(read_table(spark, data_dir(ROOT), "raw_sessions")))


def _expected_dims(spark):
    return [spark_rows(scd2.rebuild(read_table(spark, data_dir(ROOT), t), spec))
            for t, spec in [("raw_students", scd2.STUDENTS), ("raw_tutors", scd2.TUTORS)]]


def _stored_dims(store):
    return [spark_rows(store.dimension(spec)) for spec in [scd2.STUDENTS, scd2.TUTORS]]


def test_daily_load_writes_the_drop_and_a_replay_changes_nothing(spark):
    raw, store = _raw(spark), _store(spark, "daily-test")
    drops = raw.drops()
    last = drops[-1]
    jobs.bootstrap(raw, store, drops[-2])
    counts = jobs.daily_silver_load(raw, store, last)
    sessions = read_table(spark, data_dir(ROOT), "raw_sessions")
    facts = store.facts().where(F.col("load_date") == last).select(*fact_plans.FACT_COLUMNS)
    assert spark_rows(facts) == spark_rows(fact_plans.load_session_batch(sessions, last))
    errors = store.errors().where(F.col("load_date") == last).select(*fact_plans.ERROR_COLUMNS)
    assert spark_rows(errors) == spark_rows(fact_plans.quarantine_session_errors(sessions, last))
    assert counts["facts"] == facts.count()
    first = (spark_rows(store.facts()), spark_rows(store.errors()), _stored_dims(store))
    jobs.daily_silver_load(raw, store, last)
    assert (spark_rows(store.facts()), spark_rows(store.errors()), _stored_dims(store)) == first
    assert _stored_dims(store) == _expected_dims(spark)


def test_dated_snapshots_store_each_state_of_a_version_once(spark):
    raw, store = _raw(spark), _store(spark, "snapshots-test")
    last = jobs.backfill_dimension(raw.students, store, scd2.STUDENTS)
    versions = scd2.rebuild(raw.students, scd2.STUDENTS).count()
    assert store.snapshots(scd2.STUDENTS).count() <= 2 * versions
    drops = scd2.change_drops(raw.students)
    assert last == drops[-1]
    for d in (drops[0], drops[len(drops) // 2], last):
        assert spark_rows(store.snapshot(scd2.STUDENTS, d)) == spark_rows(scd2.rebuild(raw.students, scd2.STUDENTS, through=d))
        assert store.counts([d])[d]["students"] == store.snapshot(scd2.STUDENTS, d).count()
    # A drop loaded again on its own leaves the later snapshots right.
    jobs.replay_dimensions(raw, store, drops[1], drops[1])
    assert spark_rows(store.dimension(scd2.STUDENTS)) == spark_rows(scd2.rebuild(raw.students, scd2.STUDENTS))


def test_resume_replaces_partial_output_and_matches_a_clean_run(spark):
    raw, store = _raw(spark), _store(spark, "resume-test")
    stop = dt.date(2026, 1, 31)
    jobs.bootstrap(raw, store, stop)
    nxt = [d for d in raw.drops() if d > stop][0]
    # Made-up partial output of an unfinished drop: a wrong fact row and a dimension snapshot
    # holding only part of the dimension, with no completion record.
    wrong = store.facts().limit(1).withColumn("load_date", F.lit(nxt)).withColumn("duration", F.lit(99.0))
    store.write_partitioned(wrong, "fct_sessions", "load_date")
    part = store.dimension(scd2.STUDENTS).limit(3).withColumn("snapshot_date", F.lit(nxt))
    store.write_partitioned(part, "dim_students", "snapshot_date")
    jobs.resume_daily_loads(raw, store)
    assert spark_rows(jobs.final_facts(store)) == _expected_facts(spark)
    assert _stored_dims(store) == _expected_dims(spark)
    assert store.completed()[-1] == raw.drops()[-1]


def test_clean_drops_load_and_reloads_clear_old_errors(spark):
    raw, store = _raw(spark), _store(spark, "clean-drop-test")
    sessions = read_table(spark, data_dir(ROOT), "raw_sessions")
    errors = fact_plans.session_errors(sessions, keep_drop=True).select("load_date").distinct()
    dirty = {r[0] for r in errors.collect()}
    clean = next(d for d in raw.drops() if d not in dirty)
    jobs.load_migration(raw, store, facts=False)
    # Made up: an error logged for the drop before its rows were corrected.
    old = fact_plans.session_errors(sessions, keep_drop=True).limit(1).withColumn("load_date", F.lit(clean))
    store.write_partitioned(old, "err_sessions", "load_date")
    assert jobs.daily_silver_load(raw, store, clean)["errors"] == 0
    assert store.errors().count() == 0
    assert [r[0] for r in store.facts().select("load_date").distinct().collect()] == [clean]


def test_resume_loads_drops_that_were_passed_over(spark):
    raw, store = _raw(spark), _store(spark, "gap-test")
    drops = raw.drops()
    jobs.load_migration(raw, store)
    jobs.load_drops(raw, store, [drops[3], drops[40]])
    assert jobs.resume_daily_loads(raw, store) == [d for d in drops if d not in (drops[3], drops[40])]
    assert spark_rows(jobs.final_facts(store)) == _expected_facts(spark)
    assert _stored_dims(store) == _expected_dims(spark)


def test_text_lines_load_like_their_records(spark):
    silver = scratch_dir(spark, "lines-test")
    got = spark_rows(runs.load_text_drops(spark, data_dir(ROOT), silver))
    store = jobs.SilverStore(spark, silver)
    lines = read_table(spark, data_dir(ROOT), "text_drops").where("line_no > 1").groupBy("raw_table").count().collect()
    records = {r["raw_table"]: runs._text_records(spark, data_dir(ROOT), f"raw_{r['raw_table']}") for r in lines}
    assert {t: df.count() for t, df in records.items()} == {r["raw_table"]: r["count"] for r in lines}
    assert got == spark_rows(fact_plans.backfill_session_facts(records["sessions"]))
    assert spark_rows(store.errors().select(*fact_plans.ERROR_COLUMNS)) == spark_rows(fact_plans.session_errors(records["sessions"]))
    assert _stored_dims(store) == [spark_rows(scd2.rebuild(records["students"], scd2.STUDENTS)),
                                   spark_rows(scd2.rebuild(records["tutors"], scd2.TUTORS))]


def test_loads_into_one_store_replace_only_their_part(spark):
    root, silver = data_dir(ROOT), scratch_dir(spark, "store-test")
    store, drops = jobs.SilverStore(spark, silver), _raw(spark).drops()
    history = runs.load_session_history(spark, root, silver).count()
    for _ in range(2):
        batch = runs.load_session_batch(spark, root, drops[0], silver).count()
        errors = runs.quarantine_session_errors(spark, root, drops[1], silver).count()
    assert (store.facts().count(), store.errors().count()) == (history + batch, errors)
    runs.apply_student_changes(spark, root, drops[0], silver)
    runs.init_student_dimension(spark, root, silver)
    assert store.snapshots(scd2.STUDENTS).select("snapshot_date").distinct().count() == 2


@pytest.mark.parametrize("step", ["fct_sessions", "err_sessions", "dim_students", "dim_tutors", "loads"])
def test_a_reload_that_stops_is_taken_up_again(spark, monkeypatch, step):
    raw, store = _few_drops(spark), _store(spark, "stopped-reload-test")
    drops = raw.drops()
    jobs.load_migration(raw, store)
    jobs.load_drops(raw, store, drops)
    day, before = drops[1], spark_rows(store.facts())
    write = jobs.SilverStore.write_partitioned

    def failing(self, df, name, column):
        if name == step and not (name == "loads" and df.where("completed_at is not null").isEmpty()):
            raise OSError("storage is out of reach")
        write(self, df, name, column)

    monkeypatch.setattr(jobs.SilverStore, "write_partitioned", failing)
    with pytest.raises(jobs.StepFailed, match="out of reach"):
        jobs.load_drops(raw, store, [day])
    monkeypatch.undo()
    assert spark_rows(store.facts()) == before
    assert day not in store.completed()
    assert jobs.resume_daily_loads(raw, store) == [day]
    assert _loaded(store) == _expected(raw)
    assert store.completed()[1:] == drops


def test_writes_with_other_column_types_are_refused(spark):
    raw, store = _raw(spark), _store(spark, "declared-test")
    facts = fact_plans.load_session_history(raw.sessions).withColumn("load_date", F.lit(dt.date(2025, 12, 31)))
    for wrong in (facts.withColumn("duration", F.col("duration").cast("string")), facts.drop("status"), facts.withColumn("extra", F.lit(1))):
        with pytest.raises(jobs.SchemaMismatch):
            store.replace_drops(wrong, "fct_sessions", jobs.FACT_SCHEMA)
    with pytest.raises(jobs.SchemaMismatch, match="student_sk"):
        store.write_snapshot(scd2.init_versions(raw.students, scd2.STUDENTS).withColumn("student_sk", F.lit("1")), scd2.STUDENTS, dt.date(2026, 1, 1))
    assert store.facts().count() == 0


def test_resumed_loads_keep_a_snapshot_of_each_drop_in_little_space(spark):
    raw, store = _few_drops(spark), _store(spark, "resumed-snapshots-test")
    drops = raw.drops()
    jobs.bootstrap(raw, store, drops[0])
    assert jobs.resume_daily_loads(raw, store) == drops[1:]
    for d in drops:
        assert spark_rows(store.snapshot(scd2.STUDENTS, d)) == spark_rows(scd2.rebuild(raw.students, scd2.STUDENTS, through=d))
    assert store.snapshots(scd2.STUDENTS).count() <= 2 * store.dimension(scd2.STUDENTS).count()


def test_a_drop_lands_in_few_files(spark):
    landed = jobs.RawDrops.stage(spark, _rows_of_many_files(spark), scratch_dir(spark, "landed-test"))
    assert landed.sessions.select("ingest_date", "_metadata.file_path").distinct().count() == landed.sessions.select("ingest_date").distinct().count()


def _rows_of_many_files(spark):
    root = scratch_dir(spark, "many-files")
    for name in ("raw_sessions", "raw_students", "raw_tutors"):
        few = _raw(spark).table(name).where(F.col("ingest_date").isin(dt.date(2026, 1, 1), dt.date(2026, 1, 2)))
        few.repartition(6).write.parquet(f"{root}/{name}.parquet")
    return root
