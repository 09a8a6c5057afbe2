"""Calendar expressions for reports and lifecycle rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tutorstar import settings


def month_label(d: Column) -> Column:
    """Full English month name and four-digit year, as 'January 2026'."""
    return F.date_format(d, "MMMM yyyy")


def eomonth(d: Column) -> Column:
    return F.last_day(d)


def season(d: Column) -> Column:
    """'fall' for September to November, 'summer' for June to August, otherwise 'spring'."""
    m = F.month(d)
    return (F.when(m.between(9, 11), F.lit("fall"))
            .when(m.between(6, 8), F.lit("summer"))
            .otherwise(F.lit("spring")))


def rate_tier(years: Column) -> Column:
    """Hourly rate of a sign-up by whole calendar years since opening: 80, 100, then 120."""
    return (F.when(years < 2, F.lit(80))
            .when(years < 3, F.lit(100))
            .otherwise(F.lit(120)))


def subject_name(subject_id: Column) -> Column:
    """Subject name from the lookup, NULL for codes outside it."""
    m = F.create_map(*[x for k, v in settings.SUBJECTS for x in (F.lit(k), F.lit(v))])
    return F.when(subject_id.isNotNull(), F.element_at(m, subject_id))


def status_name(status: Column) -> Column:
    m = F.create_map(*[x for k, v in settings.STATUSES for x in (F.lit(k), F.lit(v))])
    return F.when(status.isNotNull(), F.element_at(m, status))


def contractor_name(last_name: Column, first_name: Column) -> Column:
    """'last, first' exactly as stored; NULL when either part is NULL."""
    return F.concat(last_name, F.lit(", "), first_name)
