"""Choosing the kept emission of a session and labelling the others.

A session may be emitted several times in one drop. The kept emission has the latest raw
stamp, then the latest ingest_ts, then the greatest raw tutor_id, subject_id, duration and
status text, NULL lowest; the remaining raw fields only make the choice total. Both operators
are aggregations, so a session emitted very many times is combined in pieces instead of being
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Raw fields in the order that decides the kept emission.
PRECEDENCE = ["stamp", "ingest_ts", "tutor_id", "subject_id", "duration", "status",
              "student_id", "source_batch_id", "ingest_date"]


#: Rows that a task sorts at once, and those that are worth a task of their own.
PIECE_ROWS, LEAST_ROWS = 500_000, 20_000


def _fields(group_cols: list[str]) -> list[str]:
    return [c for c in PRECEDENCE if c not in group_cols]


def _pieces(rows: int, cores: int) -> int:
    """How many pieces to work on `rows` in: one for each core if that is worth it, and more so that none gets large."""
    return max(1, -(-rows // PIECE_ROWS), min(cores, rows // LEAST_ROWS))


def _dealt_out(raw: DataFrame) -> tuple[DataFrame, int]:
    """The same rows in pieces of even, moderate size, and how many these are. Rows have a `_piece`; no two tasks share one.

    An aggregation that compares text sorts all rows of a task first. A file that compresses well holds very many
    rows for its size, and a fixed number of tasks gets more rows each as tables grow, so both would need memory for
    all of these at once, or write them to disk again and again."""
    pieces = _pieces(raw.count(), raw.sparkSession.sparkContext.defaultParallelism)
    dealt = F.pmod(F.monotonically_increasing_id(), F.lit(16 * pieces))  # Several for each task even out.
    return raw.withColumn("_piece", dealt).repartition(pieces, "_piece"), pieces


def kept_emissions(raw: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group (e.g. drop and session_id): the raw values of its kept emission."""
    fields = _fields(group_cols)
    rows, pieces = _dealt_out(raw.select(*group_cols, *fields))
    # Rows are sorted by these columns; the last one, the session, tells most of them apart at once.
    order = group_cols[::-1]
    best = rows.groupBy(*order, "_piece").agg(F.max(F.struct(*fields)).alias("_k"))
    best = best.drop("_piece").repartition(pieces, *order).groupBy(*order).agg(F.max("_k").alias("_k"))
    return best.select(*group_cols, *[F.col("_k")[f].alias(f) for f in fields])


def ranked_emissions(raw: DataFrame, group_cols: list[str]) -> DataFrame:
    """Distinct raw emissions with `_copies` (how often each was emitted) and `_kept` (whether
    it is the kept value of its group). Exact copies are first collapsed by aggregation, so the
    per-group window only sees distinct variants."""
    fields = _fields(group_cols)
    rows, pieces = _dealt_out(raw.select(*group_cols, *fields))
    variants = rows.groupBy("_piece", *group_cols, *fields).agg(F.count(F.lit(1)).alias("_copies"))
    variants = (variants.drop("_piece").repartition(pieces, *group_cols).groupBy(*group_cols, *fields)
                .agg(F.sum("_copies").alias("_copies")))
    w = Window.partitionBy(*group_cols[::-1])
    me = F.struct(*fields)
    return variants.withColumn("_kept", me == F.max(me).over(w))


def replicate(df: DataFrame, n: Column, chunk: int = 100_000) -> DataFrame:
    """Each row repeated `n` times (0 drops it), in bounded-size arrays so that a row with a
    very large count never materialises one huge array."""
    parts = df.withColumn("_n", n).where(F.col("_n") > 0)
    parts = parts.withColumn("_c", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / chunk))))
    parts = parts.withColumn("_m", F.least(F.lit(chunk), F.col("_n") - F.col("_c") * chunk))
    return parts.withColumn("_r", F.explode(F.sequence(F.lit(1), F.col("_m")))).drop("_n", "_c", "_m", "_r")
