"""Type-2 maintenance: the closed-form replay equals applying drops one at a time, and the
dimension laws hold."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from tutorstar import runs, settings
from tutorstar.operators import scd2
from tutorstar.plans import reports
from tutorstar.sources.tables import read_table


def _raw(spark, name):
    return read_table(spark, data_dir("odd"), name)


def test_stepwise_replay_equals_closed_form(spark):
    for table, spec in [("raw_students", scd2.STUDENTS), ("raw_tutors", scd2.TUTORS)]:
        raw = _raw(spark, table)
        drops = scd2.change_drops(raw)[:5]
        dim = scd2.init_versions(raw, spec)
        for d in drops:
            dim = scd2.apply_drop(dim, raw, spec, d)
            dim = spark.createDataFrame(dim.collect(), dim.schema)
        assert spark_rows(dim) == spark_rows(scd2.rebuild(raw, spec, through=drops[-1]))


def test_advance_from_snapshot_equals_replay_from_start(spark):
    raw = _raw(spark, "raw_students")
    drops = scd2.change_drops(raw)
    middle = drops[len(drops) // 2]
    prev = scd2.rebuild(raw, scd2.STUDENTS, through=middle)
    later = [d for d in drops if d > middle]
    assert spark_rows(scd2.advance(prev, raw, scd2.STUDENTS, later)) == spark_rows(scd2.rebuild(raw, scd2.STUDENTS))


def test_snapshots_equal_state_after_each_drop(spark):
    raw = _raw(spark, "raw_tutors")
    drops = scd2.change_drops(raw)[:4]
    init = scd2.init_versions(raw, scd2.TUTORS)
    snaps = scd2.advance(init, raw, scd2.TUTORS, drops, snapshots=True)
    for d in drops:
        one = snaps.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        assert spark_rows(one) == spark_rows(scd2.rebuild(raw, scd2.TUTORS, through=d))


def test_insert_numbers_densely_after_previous_keys(spark):
    raw = _raw(spark, "raw_students")
    drop = scd2.change_drops(raw)[0]
    prev = scd2.rebuild(raw, scd2.STUDENTS, before=drop)
    top = prev.agg(F.max("student_sk")).first()[0]
    new = scd2.insert(prev, raw, scd2.STUDENTS, drop)
    sks = sorted(r[0] for r in new.select("student_sk").collect())
    assert sks == list(range(top + 1, top + 1 + len(sks)))
    per_key = new.groupBy("student_id").agg(F.count_if("is_current").alias("c")).collect()
    assert all(r["c"] == 1 for r in per_key)


def test_expire_touches_only_current_versions_of_updated_keys(spark):
    raw = _raw(spark, "raw_students")
    drop = scd2.change_drops(raw)[1]
    prev = scd2.rebuild(raw, scd2.STUDENTS, before=drop)
    out = scd2.expire(prev, raw, scd2.STUDENTS, drop)
    updated = {int(r[0]) for r in raw.where((F.col("ingest_date") == drop) & (F.col("change_type") == "UPDATE"))
               .select("student_id").collect()}
    clock = dt.datetime(drop.year, drop.month, drop.day, 1)
    expected = []
    for r in prev.collect():
        d = r.asDict()
        if d["is_current"] and d["student_id"] in updated:
            d["is_current"], d["effective_end_ts"] = False, clock
        expected.append(tuple(d.values()))
    assert spark_rows(out) == spark_rows(spark.createDataFrame(expected, prev.schema))


def _brute_integrity(rows, key, sk):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    pairs = 0
    for versions in by_key.values():
        for a, b in itertools.combinations(versions, 2):
            if max(a["effective_start_ts"], b["effective_start_ts"]) < min(a["effective_end_ts"], b["effective_end_ts"]):
                pairs += 1
    currents = [sum(1 for v in vs if v["is_current"]) for vs in by_key.values()]
    sk_counts = {}
    for r in rows:
        sk_counts[r[sk]] = sk_counts.get(r[sk], 0) + 1
    return (len(rows), len(by_key), sum(currents), sum(1 for c in currents if c == 0),
            sum(1 for c in currents if c >= 2), pairs, sum(1 for c in sk_counts.values() if c > 1))


def test_integrity_counts_match_brute_force(spark):
    # Made-up versions for the test: key 1 has overlapping, touching and zero-length intervals.
    def t(h):
        return dt.datetime(2026, 1, 1, h)

    rows = [(1, 1, t(0), t(5), False), (2, 1, t(3), t(8), True), (3, 1, t(5), t(9), True), (4, 1, t(6), t(6), False),
            (5, 2, t(0), t(2), False), (5, 2, t(2), t(4), False), (6, 3, t(1), t(4), True), (7, 3, t(1), t(4), False)]
    schema = "tutor_sk int, tutor_id int, effective_start_ts timestamp_ntz, effective_end_ts timestamp_ntz, is_current boolean"
    dim = spark.createDataFrame(rows, schema)
    got = scd2.integrity(dim, scd2.TUTORS).first()
    expected = _brute_integrity([r.asDict() for r in dim.collect()], "tutor_id", "tutor_sk")
    assert tuple(got)[1:] == expected
    real = scd2.rebuild(_raw(spark, "raw_students"), scd2.STUDENTS)
    got = scd2.integrity(real, scd2.STUDENTS).first()
    assert tuple(got)[1:] == _brute_integrity([r.asDict() for r in real.collect()], "student_id", "student_sk")


def test_rebuilt_dimensions_keep_the_laws_when_keys_are_inserted_once(spark):
    from tutorstar import runs
    for row in runs.dimension_integrity_check(spark, data_dir("sf0.01")).collect():
        assert row["current_versions"] == row["natural_keys"]
        assert (row["keys_without_current"], row["keys_with_many_current"], row["overlapping_pairs"],
                row["repeated_sks"]) == (0, 0, 0, 0)


def test_rate_history_has_every_tutor_version(spark):
    history = runs.tutor_rate_history(spark, data_dir("sf0.001"))
    versions = runs.rebuild_tutor_dimension_history(spark, data_dir("sf0.001")).select(history.columns)
    assert spark_rows(history) == spark_rows(versions) and history.count() > 0


def test_roster_matches_the_snapshot_of_every_drop(spark):
    raw = _raw(spark, "raw_students")
    got = {r["ingest_date"]: tuple(r)[1:] for r in reports.active_roster_by_drop(raw).collect()}
    first = scd2.init_versions(raw, scd2.STUDENTS).withColumn("snapshot_date", F.lit(settings.MIGRATION_DATE))
    drops = scd2.change_drops(raw)
    later = scd2.advance(first.drop("snapshot_date"), raw, scd2.STUDENTS, drops, snapshots=True)
    known, active = {}, {}
    for r in first.unionByName(later).select("snapshot_date", "student_id", "status", "is_current").collect():
        known.setdefault(r[0], set()).add(r[1])
        if r[2] == "Active" and r[3]:
            active.setdefault(r[0], set()).add(r[1])
    expected, had, were = {}, set(), set()
    for day in [settings.MIGRATION_DATE, *drops]:
        now = active.get(day, set())
        expected[day] = (len(now), len(now - had), len((now & had) - were), len(were - now))
        had, were = known[day], now
    assert got == expected
