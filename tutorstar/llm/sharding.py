"""Shuffling a corpus into shards in two passes, each of which fits in memory.

The first pass scatters the rows over buckets by a seeded hash of the whole row, as many buckets as the
text needs to fit in memory one at a time. Equal rows that would fill a bucket by themselves are counted,
numbered and scattered by their number as well. The second pass reads one bucket at a time, puts its rows
in a random order (Spark's `shuffle` is a Fisher-Yates shuffle) and deals them out to the shards in
turn. The shards' row counts therefore differ by one at most, and the order within a shard is that
of one random shuffle of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20
#: What a row takes besides its text.
_ROW_BYTES = 64
#: Equal rows are numbered in runs of this length, so that no long list of numbers is made.
_RUN = 10_000


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` with a running number `copy` among equal ones, which are never gathered."""
    counted = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias("_n"))
    runs = counted.select("*", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(_RUN))).alias("_run"))
    last = F.least(F.col("_run") + (_RUN - 1), F.col("_n") - 1)
    return runs.select("*", F.explode(F.sequence("_run", last)).alias("copy")).drop("_n", "_run")


def shuffled(docs: DataFrame, shards: int = 8, seed: int = 42, bucket_bytes: int = BUCKET_BYTES,
             text_col: str = "text") -> DataFrame:
    """(shard, slot, record) of every row: `record` holds the row's own columns, `slot` its place from 0.

    Repeated rows and rows without an id get places of their own. The result is the same for the same
    rows, seed and bucket size. An empty table gives no rows.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + _ROW_BYTES
    # Maps have no hash.
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()])
    equal = docs.select(key.alias("key"), size.alias("size")).groupBy("key").agg(F.sum("size").alias("size"))
    total, large = equal.agg(F.sum("size"), F.collect_list(F.when(F.col("size") > bucket_bytes, F.col("key")))).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")
    dealt = docs.where(~key.isin(large)).select(key.alias("key"), record) if large else docs.select(key.alias("key"), record)
    if large:
        dealt = dealt.unionByName(_numbered(docs.where(key.isin(large))).select(F.xxhash64(key, "copy").alias("key"), record))
    bucket = F.pmod("key", F.lit(buckets)).alias("bucket")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each bucket, so this window is short. It travels with the bucket's own rows.
    counts = dealt.select(bucket).groupBy("bucket").count()
    firsts = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    rows = dealt.select(bucket, "key", "record").unionByName(firsts, allowMissingColumns=True)
    # Rows arrive in any order, so they are sorted first: only then does the seed decide alone.
    filled = (rows.repartition(buckets, "bucket").sortWithinPartitions("bucket", "key").groupBy("bucket")
              .agg(F.collect_list("record").alias("records"), F.max("first").alias("first")))
    mixed = filled.select("first", F.shuffle("records", seed).alias("records"))
    place = F.col("first") + F.col("at")
    return (mixed.select("first", F.posexplode("records").alias("at", "record"))
            .select((place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"), "record"))


def write_shards(docs: DataFrame, folder: str, **settings) -> None:
    """Write the shuffled rows below `folder`, a folder `shard=K` for each shard, the rows in order of `slot`."""
    shuffled(docs, **settings).write.partitionBy("shard").option("compression", "zstd").parquet(folder)
