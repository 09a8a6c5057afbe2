"""Structured Streaming ingestion of landed text lines.

Lines arrive in groups that need not match drops: one drop may come in several groups, and an older drop
after a newer one. Each micro-batch first keeps its records, parsed, in a folder named after the batch. A
batch that is repeated after a stop has the same number and the same lines, so it replaces its own folder
and nothing is kept twice. The drops it touched are then loaded whole from all records kept so far, and
both reports are refreshed. Nothing is ever too late, as no watermark is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tutorstar.plans import facts
from tutorstar.plans.jobs import RawDrops, SilverStore, refresh_reports
from tutorstar.sources.drops import text_records
from tutorstar.sources.tables import RAW_TABLES
from tutorstar.streaming.daily_stream import handle_notices

LINE_SCHEMA = "line_id long, raw_table string, ingest_date date, file_name string, line_no int, line string"


def keep_records(lines: DataFrame, records: str, batch: int) -> None:
    """Store the records of one batch of lines under `records`, replacing what an earlier try of it left."""
    for table in RAW_TABLES:
        (text_records(lines, table).hint("rebalance", "ingest_date").write.mode("overwrite")
         .partitionBy("ingest_date").parquet(f"{records}/{table}/batch={batch}"))


def stream_text_lines(spark: SparkSession, lines: str, records: str, store: SilverStore, checkpoint: str,
                      max_files: int = 1000) -> DataFrame:
    """Take in every line that has landed at `lines` since the last run; return the fact table.

    `lines` is a Parquet table of lines, `records` the folder that keeps their records. `checkpoint` holds
    what has been consumed; it belongs to `records` and `store`, and all three go on where they stopped.
    """
    def on_batch(batch: DataFrame, number: int) -> None:
        batch.persist()
        keep_records(batch, records, number)
        dates = sorted(r[0] for r in batch.where("line_no > 1").select("ingest_date").distinct().collect())
        batch.unpersist()
        if dates:
            handle_notices(RawDrops(spark, records, layout="batches"), store, dates)
            refresh_reports(store)

    query = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(lines).writeStream
             .option("checkpointLocation", checkpoint).foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.facts().select(*facts.FACT_COLUMNS)
