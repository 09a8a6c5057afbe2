"""Intermediate tables that cut lineage: written once to the shared folder, then read back."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tutorstar.sources.tables import scratch_dir


def drop_at_exit(spark: SparkSession, folder: str) -> None:
    """Have Hadoop remove `folder`, which this run has just written, when the application ends."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)


# Folders of the tables that `stage` returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


#: Options that write numbers as differences, which takes least space where they are sorted, and compress the rest well.
COMPACT = {"parquet.writer.version": "v2", "compression": "zstd"}


def stage(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """`df`, written once as Parquet with `options` below `spark.checkpoint.dir` and read back.

    Every consumer sees the same rows and a lost executor rereads files instead of recomputing.
    The new folder is removed when the application ends.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, purpose)
    df.write.options(**options).parquet(folder)
    drop_at_exit(spark, folder)
    staged = spark.read.schema(df.schema).parquet(folder)
    _folders[staged] = folder
    return staged


def replace_staged(df: DataFrame, purpose: str, *used: DataFrame, **options: str) -> DataFrame:
    """`df` as `stage` returns it. The staged tables `used`, which nothing else may still need, make room.

    Shuffle files of finished jobs go when the JVM collects garbage, which can be long after; here it is asked to.
    """
    spark = df.sparkSession
    staged = stage(df, purpose, **options)
    for table in used:
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    spark._jvm.System.gc()
    return staged
