"""Reading the landed tables and managing scratch and checkpoint locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("raw_sessions", "raw_students", "raw_tutors")
BOOK_TABLES = ("book_sessions", "book_students", "book_tutors", "student_calendar")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, stored as `<root>/<name>.parquet` or as a folder of that name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir` or the context.

    Jobs that must cut lineage or stage intermediate tables write below this folder, which
    every executor can reach.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    # The context's folder is <dir>/<uuid>; its parent is the configured folder.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the shared folder for one run's intermediate tables."""
    return f"{shared_dir(spark)}/tutorstar-{purpose}-{uuid.uuid4().hex[:12]}"

