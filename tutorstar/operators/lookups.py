"""The static lookup dimensions: subjects and appointment statuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tutorstar import settings


def seed_subjects(spark: SparkSession, stamp: dt.datetime = settings.LOOKUP_STAMP) -> DataFrame:
    return spark.createDataFrame([(k, v, stamp) for k, v in settings.SUBJECTS],
                                 "subject_id int, subject_name string, slv_ingest_ts timestamp_ntz")


def seed_statuses(spark: SparkSession, stamp: dt.datetime = settings.LOOKUP_STAMP) -> DataFrame:
    return spark.createDataFrame([(k, v, stamp) for k, v in settings.STATUSES],
                                 "appt_status_id int, appt_status_name string, slv_ingest_ts timestamp_ntz")
