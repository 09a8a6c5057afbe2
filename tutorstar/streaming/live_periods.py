"""Activity periods of students, kept up to date while sessions arrive in any order.

Each micro-batch is reduced to one row per student and day, which is kept in a folder named after the batch.
A batch that is repeated after a stop replaces its own folder, so no session counts twice. Students are
spread over buckets, and the periods of those buckets that got sessions are worked out anew from their kept
days. A late session can so extend a period, stand between two, or join them.

Whether a period has ended depends on the latest session of all students. It is decided on reading, from the
kept days: a period that a late session reopens is open again, and nothing has to be taken back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorstar import settings
from tutorstar.operators.periods import day_totals, merged_days, periods_of

BUCKETS = 64
_SESSION = "session_id long, student_id long, tutor_id long, subject_id int, stamp timestamp_ntz, duration double, status int"


class LivePeriods:
    """Kept days and current periods below one root folder."""

    def __init__(self, spark: SparkSession, root: str, gap: int = settings.PERIOD_GAP_DAYS, buckets: int = BUCKETS):
        self.spark, self.root, self.gap, self.buckets = spark, root.rstrip("/"), gap, buckets

    def take(self, sessions: DataFrame, batch: int) -> None:
        """Take in one batch of sessions; taking it again changes nothing."""
        bucket = F.pmod(F.xxhash64("student_id"), F.lit(self.buckets)).cast("int")
        (day_totals(sessions).withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{self.root}/days/batch={batch}"))
        days = self.spark.read.parquet(f"{self.root}/days")
        touched = [r[0] for r in days.where(F.col("batch") == batch).select("bucket").distinct().collect()]
        periods = periods_of(merged_days(days.where(F.col("bucket").isin(touched))), self.gap).withColumn("bucket", bucket)
        (periods.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(f"{self.root}/periods"))

    def current(self) -> DataFrame:
        """Every period so far, and whether it is still open."""
        latest = self.spark.read.parquet(f"{self.root}/days").agg(F.max("_day")).scalar()
        periods = self.spark.read.parquet(f"{self.root}/periods").drop("bucket")
        return periods.withColumn("is_open", F.datediff(latest, F.to_date("end_ts")) <= self.gap)


def follow_sessions(spark: SparkSession, sessions: str, live: LivePeriods, checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Take in every session that has landed at `sessions` since the last run; return the current periods.

    `checkpoint` holds what has been consumed and belongs to the folder of `live`."""
    def on_batch(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            live.take(batch, number)

    query = (spark.readStream.schema(_SESSION).option("maxFilesPerTrigger", max_files).parquet(sessions).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return live.current()
