"""Dense, repeatable row numbers over a global order without a single-task window.

`Window.orderBy(...)` with no partition moves every row into one task. Instead the rows are
range-partitioned and sorted (Spark's `orderBy`) and tagged with `monotonically_increasing_id`
(partition index in the upper bits, position within the partition in the lower 33 bits).
Per-partition row counts, one small row per partition, give each partition's offset; the index
is offset + position + 1.

The tagged rows are written once as a reliable checkpoint in the shared checkpoint folder, so
the numbering is computed by one sort, every consumer of the result sees the same numbers, and
a lost executor re-reads the checkpoint instead of re-sorting. Rows that tie on the whole order
may take either number, which is why the order should cover every column that distinguishes
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorstar.sources.tables import shared_dir


_LOCAL_BITS = 33


def dense_index(df: DataFrame, order: list[Column], start: int | Column = 0, name: str = "_idx") -> DataFrame:
    """`df` with a column `name` numbering its rows start+1, start+2, ... in `order`.

    Rows that tie on every ordering column may take their numbers in either order; give the
    full row as the order when the numbering must be repeatable. `start` may be a scalar
    subquery column, so the offset is computed inside the same plan.
    """
    start = start if isinstance(start, Column) else F.lit(start)
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per non-empty partition: the number of partitions bounds this table.
    sizes = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = (tagged.withColumn("_pid", pid).withColumn("_pos", pos)
           .join(F.broadcast(offsets), "_pid")
           .withColumn(name, (start + F.col("_off") + F.col("_pos") + F.lit(1)).cast("long")))
    return out.drop("_mid", "_pid", "_pos", "_off")
