"""Delimited raw drops: escapes, blanks against absent fields, short migration rows, headers."""

import datetime as dt
import os


def test_lookups_hold_the_seven_subjects_and_three_statuses(spark):
    from tutorstar.operators.lookups import seed_statuses, seed_subjects
    assert {r[0]: r[1] for r in seed_subjects(spark).collect()} == {
        0: "Other", 1: "SAT/ACT/PSAT+", 2: "Math", 3: "Science", 4: "Foreign Language", 5: "Language Arts", 6: "Social Studies"}
    assert {r[0]: r[1] for r in seed_statuses(spark).collect()} == {0: "Completed", 1: "No-Show", 2: "Cancelled"}
