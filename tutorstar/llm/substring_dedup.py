"""Removing passages that stand in an earlier document already.

A passage is repeated if each of its windows of `window` words starts in a document with a smaller id.
Windows are found level by level. Shorter ones, of half that length, come first, and only places whose
shorter windows are repeated are extended to the double length. Most text drops out at the first level,
so few windows of the full length are ever shuffled.

The first level needs only some of the short windows: each long window chooses the one within it that has
the smallest hash, which neighbours mostly agree on. Equal long windows choose equal short ones, so a long
window can only be repeated if its choice is. The hash of a window is put together from those of its two
halves, by doubling. Long windows are compared by 128 bits.

Windows meet in aggregations that combine before the shuffle, and places are brought back to their
documents by joins that adaptive execution can split, so a passage may stand in any share of all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.staging import replace_staged, stage

# Two odd multipliers for each of the two halves of a 128-bit hash.
_MIX = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], [0xD6E8FEB86659FD93, 0xA0761D6478BD642F]], np.uint64)
#: Rows that a task puts together before it sends them on.
_BLOCK = 500_000
#: Turns in which long windows are compared. Each makes room for the next, so their shuffles never lie on disk all together.
_TURNS = 3


class WordHashes(dict):
    """128-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> bytes:
        digest = self[word] = xxhash.xxh3_128_digest(word)
        return digest


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, split at ASCII white space: that is what `split` means for bytes."""
    return text.encode("utf-8", "surrogatepass").split()


def _joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Hashes (two lanes) of sequences made up of two others; their order counts."""
    mixed = first * _MIX[0][:, None] + (then ^ (then >> np.uint64(32))) * _MIX[1][:, None]
    return mixed ^ (mixed >> np.uint64(29))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` words, from the hashes of single words, in lanes x places."""
    hashes, reach = words, 1
    while reach < length:
        step = min(reach, length - reach)  # The last doubling overlaps if the length is no power of two.
        hashes, reach = _joined(hashes[:, :hashes.shape[1] - step], hashes[:, step:]), reach + step
    return hashes


def choices(hashes: np.ndarray, among: int) -> np.ndarray:
    """For each place, where the smallest of the `among` hashes from there on stands."""
    least = sliding_window_view(hashes, among).argmin(axis=1)
    return least + np.arange(len(least))


def _hashed(text: str, known: WordHashes) -> np.ndarray:
    digests = b"".join(map(known.__getitem__, words_of(text)))
    return np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2).T)


def _short_windows(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short windows of a text, and which of them each window of `window` words chooses."""
    half = (window + 1) // 2
    short = window_hashes(words, half)
    return short, choices(short[0], window - half + 1)


def _places(texts: DataFrame, find: Callable[..., tuple[np.ndarray, np.ndarray]], window: int) -> DataFrame:
    """(doc_id, version, at, high, low): windows that `find` names in each row of `texts` (doc_id, version, text, ...).

    `find` gets the word hashes of a text, and further columns, and returns places and their hashes. Texts of
    less than `window` words are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, rows, found, size = WordHashes(), [], [], 0
            more = [batch.column(i) for i in range(3, batch.num_columns)]
            for row, text in enumerate(batch["text"]):
                words = _hashed(text.as_py(), known)
                if words.shape[1] >= window:
                    rows.append(row)
                    found.append(find(words, *(column[row].values.to_numpy() for column in more)))
                    size += len(found[-1][0])
                if found and (size >= _BLOCK or row == batch.num_rows - 1):
                    yield block(batch, rows, found)
                    rows, found, size = [], [], 0
            if found:
                yield block(batch, rows, found)

    def block(batch: pa.RecordBatch, rows: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        of = pa.array(np.repeat(rows, [len(places) for places, _ in found]))
        high, low = np.concatenate([hashes for _, hashes in found], axis=1).view(np.int64)  # Spark's long is signed.
        return pa.record_batch({"doc_id": batch["doc_id"].take(of), "version": batch["version"].take(of),
                                "at": pa.array(np.concatenate([places for places, _ in found]), pa.int32()),
                                "high": pa.array(high), "low": pa.array(low)})

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, version int, at int, high long, low long")


def _by_document(places: DataFrame) -> DataFrame:
    """(doc_id, version, places): no more of them than the document has words."""
    return places.groupBy("doc_id", "version").agg(F.collect_list("at").alias("places"))


def later_copies(texts: DataFrame) -> DataFrame:
    """(doc_id, version) of texts that a document with a smaller id has as a whole."""
    digests = stage(texts.select("doc_id", "version", F.sha2("text", 256).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(first.drop("last").hint("rebalance"), "digest").where("doc_id > first").select("doc_id", "version").distinct()


def repeated_windows(texts: DataFrame, copies: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, places): where in `texts` (doc_id, version, text) windows start that an earlier document has.

    The `copies` (doc_id, version) are left out: whatever they repeat, the text that they copy has as well.
    """
    def short(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, chosen = _short_windows(words, window)
        places = np.unique(chosen)
        return places, hashes[:, places]

    def full(words: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.isin(_short_windows(words, window)[1], repeated))
        return starts, window_hashes(words, window)[:, starts]

    # One half of the hash will do here: a wrong match only has windows compared that differ.
    short_windows = stage(_places(texts, short, window).drop("low"), "short-windows")
    # Those that occur again are stored by themselves, so that the shuffle that counts makes room for the one that joins.
    common = replace_staged(short_windows.groupBy("high").count().where("count > 1").select("high"), "common-windows")
    candidates = _by_document(short_windows.join(common.hint("rebalance"), "high")).join(copies, ["doc_id", "version"], "left_anti")
    candidates = replace_staged(candidates, "candidates", short_windows, common)

    extended = texts.join(candidates, ["doc_id", "version"]).select("doc_id", "version", "text", "places")
    long_windows = replace_staged(_places(extended, full, window), "long-windows", candidates)
    turn = F.pmod(F.col("high"), F.lit(_TURNS))
    found = []
    for at in range(_TURNS):
        windows = long_windows.where(turn == at)
        first = (windows.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                 .where("first < last").drop("last"))
        first = replace_staged(first, "first-windows")
        repeated = windows.join(first.hint("rebalance"), ["high", "low"]).where("doc_id > first")
        found.append(replace_staged(_by_document(repeated), "repeated-windows", first, *([long_windows] if at == _TURNS - 1 else [])))
    places = F.flatten(F.collect_list("places")).alias("places")
    return replace_staged(reduce(DataFrame.unionByName, found).groupBy("doc_id", "version").agg(places), "repeated-places", *found)


def without_windows(text: str, starts: np.ndarray | None, copy: bool, window: int) -> tuple[str, int, int]:
    """The words of `text` that no window from `starts` covers, joined by spaces; how many words it had and lost.

    A `copy` of an earlier text has only repeated windows."""
    words = words_of(text)
    kept = [] if copy and len(words) >= window else words
    if starts is not None and len(starts):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, np.asarray(starts) + window, -1)
        kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
    return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)


def drop_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                           words_col: str = "n_words", removed_col: str = "n_removed") -> DataFrame:
    """Every row with its own columns, its text without repeated passages, and how many words it had and lost.

    A word goes if a window of `window` words that covers it also starts in a document with a smaller id.
    Windows are judged on the texts as they came, so what is left of a text never counts. Words are split
    at ASCII white space and stay as they are; those that are left are joined by single spaces. Null texts
    have no words and stay null; texts shorter than a window lose nothing. Of equal texts, the one with the
    smallest id stays. Repetition within one document is no reason to remove anything. Rows without an id
    are neither compared nor changed beyond their white space, and rows that repeat an id count as one
    document. Own columns named like the two counts are replaced. An empty table gives an empty one.
    """
    own = [f"own_{i}" for i in range(len(docs.columns))]
    place = dict(zip(docs.columns, own))
    id_own, text_own = place[id_col], place[text_col]
    # Rows are told apart by their text as well, as an id may be repeated.
    rows = docs.toDF(*own).withColumn("version", F.hash(text_own))
    texts = rows.where(F.col(id_own).isNotNull() & F.col(text_own).isNotNull()).select(
        F.col(id_own).alias("doc_id"), "version", F.col(text_own).alias("text"))
    copies = stage(later_copies(texts), "copies")
    repeated = repeated_windows(texts, copies, window).withColumn("copy", F.lit(False))
    found = repeated.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    found = found.withColumnRenamed("doc_id", id_own)

    @F.pandas_udf("text string, words long, removed long")
    def cut(text: pd.Series, places: pd.Series, copy: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_windows(t or "", p, bool(c), window) for t, p, c in zip(text, places, copy)],
                            columns=["text", "words", "removed"])

    done = rows.join(found.hint("rebalance"), [id_own, "version"], "left").withColumn("cut", cut(text_own, "places", "copy"))
    text = F.when(F.col(text_own).isNotNull(), F.col("cut.text"))
    return done.select(*[(text if name == text_col else F.col(at)).alias(name) for name, at in place.items()
                         if name not in (words_col, removed_col)],
                       F.col("cut.words").alias(words_col), F.col("cut.removed").alias(removed_col))
