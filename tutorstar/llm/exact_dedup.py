"""Exact duplicates by naming blocks, without trusting a hash.

Texts are cut into blocks of a fixed number of bytes. The different blocks are sorted and each gets
an integer name. Adjacent names are then named in pairs, and those pairs again, until one integer is
left of each text. Two texts end with the same integer exactly if they are equal.

Names are first given to the ends of the texts, with their length. A text whose ends no other text
of its length shares already has its identity, so only the rest is cut up and shuffled as a whole.
Copies meet as rows of an aggregation that combines before the shuffle, and names are brought back
by joins that adaptive execution can split. No task needs all copies of one text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.staging import stage

BLOCK_BYTES = 4096
_END_BYTES = 32


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z, and only those, in lower case."""
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The `parts` whose `keys` occur more than once, with an integer `name` for each different key.

    The keys are sorted within their partitions and numbered from there on. The numbers are written
    down before use, so a recomputed task can't number them anew.
    """
    shared = parts.groupBy(*keys).count().where("count > 1").drop("count")
    names = stage(shared.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), "names")
    return parts.join(names, keys)


def _identities(blocks: DataFrame) -> DataFrame:
    """(row, size, name) of the texts that have copies, from their `blocks` (row, size, parts, at, block)."""
    most = blocks.agg(F.max("parts")).first()[0] or 0
    named = _named(blocks, ["block"]).select("row", "size", "parts", "at", "name")
    done = named.where("parts = 1")
    while most > 1:
        # A text with a block of its own has lost that part here, and never gets a name for the whole.
        left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = (named.where("parts > 1").groupBy("row", "size", "parts", F.floor(F.col("at") / 2).alias("pair"))
                 .agg(left.alias("left"), right.alias("right"))
                 .where("left is not null and (right is not null or 2 * pair + 1 = parts)")
                 .select("row", "size", F.ceil(F.col("parts") / 2).alias("parts"), F.col("pair").alias("at"), "left",
                         F.coalesce("right", F.lit(-1)).alias("right")))
        named = stage(_named(pairs, ["left", "right"]).drop("left", "right"), "named-pairs")
        done = done.unionByName(named.where("parts = 1"))
        most = -(-most // 2)
    return done.select("row", "size", "name").distinct()


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty one. Of equal
    texts the row with the largest id stays, and a row without an id only where no other has one.
    Repeated rows count as members of their group and are all marked as their id is.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.coalesce(text_col, F.lit(""))).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    # Tells rows apart, also where an id is repeated or null; texts are never compared by it.
    texts = texts.withColumn("row", F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), "text_sha256"))
    raw, size = F.col("text").cast("binary"), F.octet_length("text")
    ends = stage(texts.select("doc_id", "text_sha256", "row", size.alias("size"), F.substring(raw, 1, _END_BYTES).alias("head"),
                              F.substring(raw, -_END_BYTES, _END_BYTES).alias("tail")), "text-ends")

    open_rows = _named(ends, ["size", "head", "tail"]).select("row").distinct()
    last = F.greatest(F.floor((size - 1) / block_bytes), F.lit(0)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
    blocks = stage(texts.select("row", "text").join(open_rows.hint("rebalance"), "row")
                   .select("row", size.alias("size"), (last + 1).alias("parts"), F.posexplode(cut).alias("at", "block")), "blocks")

    members = ends.select("doc_id", "text_sha256", "row").join(_identities(blocks).hint("rebalance"), "row", "left")
    groups = (members.where("name is not null").groupBy("size", "name")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    marked = members.join(groups.hint("rebalance"), ["size", "name"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return marked.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
