"""Distinct students of any range of dates, from one small stored summary per day.

A summary holds the day's exact number of sessions and a HyperLogLog sketch of its students. Sketches can be
merged, so a range is answered from those of its days and no session is read. A long range doesn't merge all
of its days each time: days are first merged in blocks of 2, 4, 8 and so on, and a range then takes the few
largest blocks that fit into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^14 registers estimate within 1% or so; 5% is six times that.
SKETCH_BITS = 14
#: Blocks of up to 2^9 days.
_LEVELS = 10


def day_summaries(facts: DataFrame, *part: str) -> DataFrame:
    """(session_date, sessions, students) of each day with sessions that weren't cancelled, or of each `part` of a day."""
    return (facts.where("status in (0, 1)").groupBy("session_date", *part)
            .agg(F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("student_id", F.lit(SKETCH_BITS)).alias("students")))


def merged_summaries(parts: DataFrame) -> DataFrame:
    """One summary per day from those of its parts."""
    return parts.groupBy("session_date").agg(F.sum("sessions").alias("sessions"), F.hll_union_agg("students").alias("students"))


def students_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every row of `ranges` (first, last, ...), both days included, with the estimated number of `students`."""
    day = F.unix_date("session_date")
    blocks = (summaries.select("students", F.explode(F.transform(F.sequence(F.lit(0), F.lit(_LEVELS - 1)), lambda level: F.struct(
        level.alias("level"), F.floor(day / F.pow(F.lit(2), level)).cast("int").alias("block")))).alias("of"))
        .groupBy("of.level", "of.block").agg(F.hll_union_agg("students").alias("students")))

    def fitting(level: int) -> tuple[Column, Column]:
        """The first block of a level that fits into the range, and the first one that no longer does."""
        return (F.ceil(F.unix_date("first") / 2 ** level).cast("int"), F.floor((F.unix_date("last") + 1) / 2 ** level).cast("int"))

    def taken(level: int) -> Column:
        """Blocks of a level within the range that no larger block within it covers."""
        start, end = fitting(level)
        inside = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))
        if level + 1 < _LEVELS:
            larger_start, larger_end = (2 * edge for edge in fitting(level + 1))
            inside = F.filter(inside, lambda b: (larger_start >= larger_end) | (b < larger_start) | (b >= larger_end))
        return F.transform(inside, lambda b: F.struct(F.lit(level).alias("level"), b.alias("block")))

    keys = ranges.columns
    return (ranges.select(*keys, F.explode(F.concat(*map(taken, range(_LEVELS)))).alias("of")).select(*keys, "of.*").join(blocks, ["level", "block"])
            .groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("students")).cast("double").alias("students")))


def students_between(summaries: DataFrame, first: dt.date, last: dt.date) -> float:
    """Estimated distinct students from `first` to `last`, both included."""
    asked = summaries.sparkSession.createDataFrame([(first, last)], "first date, last date")
    found = students_in_ranges(summaries, asked).first()
    return found["students"] if found else 0.0


def trailing_students(summaries: DataFrame, lengths: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Per day with sessions: their number, and the students of the `lengths` days that end with it."""
    asked = summaries.select(F.col("session_date").alias("last"), F.explode(F.array(*map(F.lit, lengths))).alias("length"))
    found = students_in_ranges(summaries, asked.select(F.date_sub("last", F.col("length") - 1).alias("first"), "last", "length"))
    wide = found.groupBy(F.col("last").alias("session_date")).agg(
        *[F.max(F.when(F.col("length") == n, F.col("students"))).alias(f"students_{n}") for n in lengths])
    return summaries.select("session_date", "sessions").join(wide, "session_date")
