"""Daily extract: rendering, change capture, fault and copy injection, and text drop round trips."""

import datetime as dt
from tests.conftest import data_dir
from tutorstar.plans import facts as fact_plans
from tutorstar.sources.tables import read_table


def test_reconciliation_law_holds(spark):
    raw = read_table(spark, data_dir("odd"), "raw_sessions")
    for r in fact_plans.load_reconciliation(raw).collect():
        assert r["raw_rows"] == r["null_key_rows"] + r["facts"] + r["duplicates"]
