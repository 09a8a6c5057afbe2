"""Fixed business settings shared by the jobs."""

import datetime as dt

# The migration drop: every business day before it arrives in this one folder, without lineage.
MIGRATION_DATE = dt.date(2025, 12, 31)
# Clock of the migration load: 01:00 on the migration drop date.
MIGRATION_CLOCK = dt.datetime(2025, 12, 31, 1, 0, 0)
# End stamp of an open (current) dimension version.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
# Hour of day at which a drop's load runs; the load clock is this hour on the drop date.
LOAD_HOUR = 1

# Subject lookup: subject_id and name.
SUBJECTS = [
    (1, "SAT/ACT/PSAT+"),
    (2, "Math"),
    (3, "Science"),
    (4, "Foreign Language"),
    (5, "Language Arts"),
    (6, "Social Studies"),
    (0, "Other"),
]
# Appointment status lookup: status code and name.
STATUSES = [
    (0, "Completed"),
    (1, "No-Show"),
    (2, "Cancelled"),
]
# Stamp the lookup rows carry as their load time.
LOOKUP_STAMP = dt.datetime(2026, 12, 31, 1, 0, 0)

# Status code of a cancelled session; every other code is billable.
CANCELLED = 2
# Test-prep subject, the default for a missing subject when imputation is on.
TEST_PREP_SUBJECT = 1

# Change tags of the dimension change logs.
INSERT = "INSERT"
UPDATE = "UPDATE"

# Error reasons of the session error log, in the order the checks apply.
DUPLICATE_EMISSION = "DUPLICATE_EMISSION"
ERR_INVALID_DESCRIPTOR = "ERR_INVALID_DESCRIPTOR"
ERR_UNITS_RANGE = "ERR_UNITS_RANGE"
ERR_INVALID_STAMP = "ERR_INVALID_STAMP"

# Durations at or above this value are minutes and are converted to hours.
MINUTES_FROM = 60.0
# Durations above this value are logged as unit errors.
UNITS_ERROR_ABOVE = 60.0

# Tutor capacity in students.
TUTOR_CAP = 30
# Gap in days that starts a new activity period.
PERIOD_GAP_DAYS = 7
