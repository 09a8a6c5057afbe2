"""Repair rules for raw session fields, and the load clock.

Raw fields are text; an empty string means the field was emitted empty, NULL means it was absent.
Ids are strict: one that is not numeric text fails the load instead of being lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tutorstar import settings


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def load_clock(drop_date: str | Column) -> Column:
    """Clock of the load of a drop: 01:00 on the drop date, as timestamp_ntz."""
    return col(drop_date).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(settings.LOAD_HOUR))


def clock_of(day: dt.date) -> dt.datetime:
    """Python value of the load clock for a drop date."""
    return dt.datetime(day.year, day.month, day.day, settings.LOAD_HOUR)


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def blank_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(""))


def strict_int(c: str | Column) -> Column:
    """Numeric text as an integer; fails on anything else, whether or not the session casts strictly."""
    number = col(c).try_cast("int")
    return F.when(col(c).isNull() | number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit("malformed id: "), col(c).cast("string"))).cast("int"))


def repaired_code(c: str | Column, default: int = 0) -> Column:
    """Tutor and status codes: '2.0' becomes 2, blank or NULL becomes the default."""
    return F.coalesce(F.round(blank_to_null(c).cast("double")).cast("int"), F.lit(default))


def optional_int(c: str | Column) -> Column:
    """Blank or NULL becomes NULL, anything else an integer."""
    return blank_to_null(c).cast("int")


def duration_hours(c: str | Column, minutes_from: float = settings.MINUTES_FROM) -> Column:
    """Hours from raw duration text: blank or NULL is 1.0; values at or above `minutes_from`
    are minutes and are divided by 60."""
    d = blank_to_null(c).cast("double")
    return F.coalesce(F.when(d >= minutes_from, d / 60.0).otherwise(d), F.lit(1.0))


def clamped_stamp(stamp: str | Column, clock: Column) -> Column:
    """Session time: the stamp, or the clock when the stamp is NULL or after the clock."""
    s = col(stamp)
    return F.when(s.isNull() | (s > clock), clock).otherwise(s)


def error_reason(raw_tutor: Column, raw_subject: Column, raw_duration: Column, raw_status: Column,
                 raw_stamp: Column, clock: Column,
                 units_above: float = settings.UNITS_ERROR_ABOVE) -> Column:
    """First reason that applies to a kept emission, or NULL: blank descriptor, duration units
    out of range, stamp after the clock. NULL fields and early stamps are not errors."""
    blank = (raw_tutor == "") | (raw_subject == "") | (raw_duration == "") | (raw_status == "")
    units = blank_to_null(raw_duration).cast("double") > units_above
    return (F.when(blank, F.lit(settings.ERR_INVALID_DESCRIPTOR))
            .when(units, F.lit(settings.ERR_UNITS_RANGE))
            .when(raw_stamp > clock, F.lit(settings.ERR_INVALID_STAMP)))
