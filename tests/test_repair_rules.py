"""Repair rules against a plain Python model, on generated raw values."""

import datetime as dt
from hypothesis import strategies as st

from tutorstar.operators import emissions
from tutorstar.operators.emissions import PRECEDENCE, kept_emissions, ranked_emissions

CODES = [None, "", "0", "1", "2", "2.0", "0.0", "1.0", "12", "12.0", "7.0"]
DURATIONS = [None, "", "1", "1.0", "1.5", "2.0", "45", "59.9", "60", "60.0", "90.0", "120.0", "0.5"]
SUBJECTS = [None, "", "0", "1", "6"]
STAMPS = [None, dt.datetime(2026, 1, 1, 9), dt.datetime(2026, 1, 2, 0, 59), dt.datetime(2026, 1, 2, 1, 0),
          dt.datetime(2026, 1, 2, 1, 0, 1), dt.datetime(2026, 2, 1, 14)]

row = st.tuples(st.integers(1, 50).map(str), st.integers(1, 9).map(str), st.sampled_from(CODES),
                st.sampled_from(SUBJECTS), st.sampled_from(STAMPS), st.sampled_from(DURATIONS),
                st.sampled_from(CODES), st.sampled_from([None, "dl-20260102"]),
                st.sampled_from([None, dt.datetime(2026, 1, 2, 0, 0, 0, 300000)]))


def model(r):
    sid, student, tutor, subject, stamp, duration, status, batch, ingest_ts = r
    clock = dt.datetime(2026, 1, 2, 1)

    def code(v):
        return 0 if v in (None, "") else int(float(v) + 0.5)

    d = 1.0 if duration in (None, "") else float(duration)
    d = d / 60 if d >= 60 else d
    ts = clock if stamp is None or stamp > clock else stamp
    return (int(sid), int(student), code(tutor), None if subject in (None, "") else int(subject), ts, ts.date(),
            round(d, 9), code(status), batch or "migration", ingest_ts or clock, clock, dt.date(2026, 1, 2))


def test_emissions_are_dealt_out_before_they_are_sorted(spark):
    raw = spark.createDataFrame([("1",) * 10], ["session_id", *PRECEDENCE])
    for chosen in (kept_emissions(raw, ["session_id"]), ranked_emissions(raw, ["session_id"])):
        steps = chosen._jdf.queryExecution().sparkPlan().toString()
        assert "monotonically_increasing_id" in steps and "Exchange" in steps


def test_tasks_that_choose_emissions_get_no_more_rows_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(emissions, "PIECE_ROWS", 50)
    for rows in (500, 2000):
        # Made-up emissions; each session has four, one of them is the latest.
        raw = spark.range(rows).selectExpr("cast(id div 4 as string) session_id", *[f"cast(id as string) {c}" for c in PRECEDENCE])
        for chosen in (kept_emissions(raw, ["session_id"]), ranked_emissions(raw, ["session_id"]).where("_kept")):
            assert chosen.count() == rows // 4
            assert chosen.rdd.getNumPartitions() == rows // 50
