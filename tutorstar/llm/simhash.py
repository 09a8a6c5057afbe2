"""Near-duplicate documents by SimHash fingerprints and a byte-position index.

A fingerprint has 64 bits; a bit is set where it is set in over half of the hashes of the text's
word shingles. Two fingerprints that differ in at most `max_bits` bits differ in at most that many
of their 8 bytes, so they share at least `8 - max_bits` bytes at the same positions. The index
therefore posts every distinct fingerprint under each choice of that many positions, with the bytes
there. Fingerprints that meet in a posting are paired once, their shared positional bytes are
tallied, pairs below the guaranteed minimum are dropped, and the differing bits of the rest are
counted.

Exact copies have one fingerprint and are posted once, however many there are. Under one posting
only the remaining bytes vary, so it stays short even among thousands of near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.components import connected_components
from tutorstar.llm.staging import stage

HASH_SEED = 42
_BYTES = 8
#: Hashes turned into bit counts at a time, which bounds the memory that one long text takes.
_BLOCK = 1 << 17
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_LANES = np.arange(_BYTES) * 256


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned fingerprint of a text; 0 if it has no words.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased. A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - shingle_words + 1
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros((_BYTES, 8), np.int64)
    for at in range(0, n, _BLOCK):
        to = min(at + _BLOCK, n)
        spans = zip(starts[at:to].tolist(), ends[at + shingle_words - 1:to + shingle_words - 1].tolist())
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, to - at)
        lanes = hashes.view(np.uint8).reshape(-1, _BYTES) + _LANES
        set_bits += np.bincount(lanes.ravel(), minlength=_BYTES * 256).reshape(_BYTES, 256) @ _BITS_OF_BYTE
    majority = (set_bits * 2 > n).reshape(-1)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint's 64 bits held in a signed long."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of_text(F.col(text_col)).alias("fingerprint"))


def _byte(value, position: int):
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def near_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the distinct values of `fingerprint` that differ in 1 to `max_bits` bits."""
    least_shared = _BYTES - max_bits
    own = F.col("fingerprint")
    postings = []
    for number, positions in enumerate(combinations(range(_BYTES), least_shared)):
        mask = sum(255 << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        postings.append(F.struct(F.lit(number).alias("positions"), own.bitwiseAND(F.lit(signed)).alias("bytes")))
    index = (prints.where(own.isNotNull()).select("fingerprint").distinct()
             .select("fingerprint", F.explode(F.array(*postings)).alias("posting")))
    lists = (index.groupBy("posting").agg(F.sort_array(F.collect_list("fingerprint")).alias("met"))
             .where(F.size("met") > 1))
    # Each member meets those after it, inside its own posting only.
    pairs = (lists.select(F.posexplode("met").alias("at", "a"), "met")
             .select("a", F.explode(F.slice("met", F.col("at") + 2, F.size("met"))).alias("b")))
    shared = sum((_byte(F.col("a"), p) == _byte(F.col("b"), p)).cast("int") for p in range(_BYTES))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where((shared >= least_shared) & (differing <= max_bits)).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    `component_id` is the smallest id that can be reached over links between fingerprints of at
    most `max_bits` differing bits, the row's own id included. Null texts count as empty; texts
    without words share fingerprint 0, which links like any other. Rows without an id keep their
    fingerprint and take their group's id; repeated rows are returned as often as they come.
    """
    prints = fingerprints(docs, shingle_words, id_col, text_col)
    prints = stage(prints, "fingerprints")
    roots = connected_components(near_pairs(prints, max_bits))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    grouped = (first.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(least, "root").select("fingerprint", "component_id")
    return (prints.join(members.hint("rebalance"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def as_hex(fingerprint):
    """16 lower-case hexadecimal digits of a fingerprint column."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
