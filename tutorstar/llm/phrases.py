"""Phrases whose words stand together more often than chance would have it.

Texts are put into shards that fit into memory, their words numbered. No part of a frequent phrase can be rare, so
only frequent words count, and each of them begins a window: the words up to the longest phrase that can start there.

Windows are counted in a counting quotient filter that is spread over the cluster. The numbers of a window's first
two words are packed into 64 bits without loss, and an invertible permutation spreads these evenly. The upper half is
the quotient, which says in what slot the window is counted. So all phrases that begin with the same two words meet in
one slot, and one shuffle of the windows counts phrases of every length. A slot keeps exact, sorted counters, first of
two words, then of each frequent phrase with the word that follows it.

Two very common words may begin more windows than a slot should hold. Those are dealt out by their third word too, and
the counts that their slots have of the pair are added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorstar.llm.staging import COMPACT, replace_staged, stage
from tutorstar.operators.indexing import dense_index

#: Phrases don't reach across these characters.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Words that a task puts into one shard.
SHARD_WORDS = 1_000_000
#: Windows that a slot holds on average, and the uses of a word from which on it counts as very common.
SLOT_WINDOWS = 500_000
#: Entries of shards are looked up in so many turns; the shuffles of each make room for the next.
TURNS = 3
# A byte that UTF-8 never uses stands for the end of a piece.
_END = b"\xff"
_TO_END = bytes.maketrans(PIECE_ENDS, _END * len(PIECE_ENDS))
_ODD = 0x9E3779B97F4A7C15
_HALF = np.uint64(32)


def permuted(packed: np.ndarray, multiplier: int = _ODD) -> np.ndarray:
    """64-bit numbers, each turned into another one; `restored` undoes it."""
    mixed = (packed ^ (packed >> _HALF)) * np.uint64(multiplier)
    return mixed ^ (mixed >> _HALF)


def restored(mixed: np.ndarray) -> np.ndarray:
    return permuted(mixed, pow(_ODD, -1, 1 << 64))


class _Shard:
    """Numbered words of one language; 0 stands between pieces."""

    def __init__(self):
        self.numbers, self.parts = defaultdict(count().__next__), []
        self.numbers[_END]

    def add(self, text: bytes) -> int:
        words = text.lower().translate(_TO_END).replace(_END, b" " + _END + b" ").split()
        words.append(_END)
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        return len(words)


def _rows(shard: int, lang: str, codes: np.ndarray, entries: dict[str, pa.Array]) -> Iterator[pa.RecordBatch]:
    """A row with the codes of a shard, then a row for each of its entries, numbered by `at`.

    Readers take thousands of rows at a time, so entries in lists would have them hold many shards at once."""
    size = len(entries["uses"])
    yield pa.record_batch({"shard": pa.array([shard]), "lang": pa.array([lang]), "codes": pa.array([codes.tobytes()]), "at": pa.nulls(1, pa.int32()),
                           **{name: pa.nulls(1, column.type) for name, column in entries.items()}})
    yield pa.record_batch({"shard": pa.repeat(shard, size), "lang": pa.repeat(lang, size), "codes": pa.nulls(size, pa.binary()),
                           "at": pa.array(np.arange(size, dtype=np.int32)), **entries})


def word_shards(texts: DataFrame) -> DataFrame:
    """(shard, lang, codes, at, phrase, uses): texts as numbers, then the words that they stand for: n + 1 for the one at n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Shards are numbered from the place of their partition on, so a repeated task numbers them alike.
        numbers, shards, size = count(TaskContext.get().partitionId() << 33), defaultdict(_Shard), 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                size += shards[lang].add(text)
                if size >= SHARD_WORDS:
                    for of, shard in shards.items():
                        yield from rows(next(numbers), of, shard)
                    shards, size = defaultdict(_Shard), 0
        for of, shard in shards.items():
            yield from rows(next(numbers), of, shard)

    def rows(number: int, lang: str, shard: _Shard) -> Iterator[pa.RecordBatch]:
        codes, words = np.concatenate(shard.parts), list(shard.numbers)[1:]
        return _rows(number, lang, codes, {"phrase": pa.array(words, pa.binary()).cast(pa.string()),
                                           "uses": pa.array(np.bincount(codes, minlength=len(words) + 1)[1:])})

    return texts.mapInArrow(run, "shard long, lang string, codes binary, at int, phrase string, uses long")


def phrase_windows(shards: DataFrame, max_words: int, slots: int, common: int) -> DataFrame:
    """(slot, windows, uses): where frequent words begin phrases, from (codes, found) of each shard, with copies counted.

    `found` numbers the frequent words among those that `codes` names by place; it has the place in the upper half
    and the number in the lower one. Words numbered up to `common` are the very common ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, found in zip(batch["codes"], batch["found"]):
                codes, found = np.frombuffer(codes.as_py(), np.int32), found.values.to_numpy().view(np.uint64)
                table = np.zeros(codes.max() + 1, np.int32)
                table[(found >> _HALF).astype(np.int64) + 1] = found.astype(np.uint32)
                yield from dealt_out(np.append(table[codes], np.zeros(max_words - 1, np.int32)))

    def dealt_out(words: np.ndarray) -> Iterator[pa.RecordBatch]:
        windows = np.lib.stride_tricks.sliding_window_view(words, max_words).T
        windows = windows[:, (windows[0] != 0) & (windows[1] != 0)]
        for before, word in zip(windows[1:], windows[2:]):
            word[before == 0] = 0  # Nothing counts beyond a gap.
        if not windows.size:
            return
        mixed = permuted(_packed(windows[0], windows[1]))
        if max_words > 2:
            mixed = np.where(_both_common(windows, common), permuted(mixed ^ windows[2].astype(np.uint64)), mixed)
        quotient, rest = mixed >> _HALF, mixed
        for word in windows[2:]:
            rest = permuted(rest ^ word.astype(np.uint64))
        # Copies of a window come to stand together, and so do the windows of a slot.
        order = np.argsort(quotient << _HALF | rest >> _HALF)
        windows, slot = windows[:, order], (quotient[order] * np.uint64(slots) >> _HALF).astype(np.int32)
        first = np.flatnonzero(np.append(True, (windows[:, 1:] != windows[:, :-1]).any(axis=0)))
        uses = np.diff(np.append(first, len(slot))).astype(np.int32)
        windows, slot = windows[:, first], slot[first]
        edges = [0, *(np.flatnonzero(np.diff(slot)) + 1), len(slot)]
        parts = list(zip(edges, edges[1:]))
        yield pa.record_batch({"slot": pa.array(slot[edges[:-1]]), "windows": pa.array([_compact(windows[:, a:z]) for a, z in parts], pa.binary()),
                               "uses": pa.array([uses[a:z].tobytes() for a, z in parts], pa.binary())})

    return shards.select("codes", "found").mapInArrow(run, "slot int, windows binary, uses binary")


def _packed(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return upper.astype(np.uint64) << _HALF | lower.astype(np.uint64)


def _compact(numbers: np.ndarray) -> bytes:
    """Numbers compressed with their first bytes together, then their second ones and so on; `_numbers` reads them."""
    return pa.compress(np.frombuffer(numbers.tobytes(), np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _numbers(compact: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(compact, 4 * size, "zstd", asbytes=True), np.uint8)
    return np.frombuffer(planes.reshape(4, -1).T.tobytes(), np.int32)


def _both_common(words: np.ndarray, common: int) -> np.ndarray:
    return (words[0] <= common) & (words[1] <= common)


def counted_windows(windows: DataFrame, max_words: int, least: int, common: int) -> DataFrame:
    """(words, uses): phrases of two and more words that occur at least `least` times, as the numbers of their words."""
    def run(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(u, np.int32) for u in table["uses"].to_pylist()]
        here = np.concatenate([_numbers(w, max_words * len(u)).reshape(max_words, -1) for w, u in zip(table["windows"].to_pylist(), each)], axis=1)
        uses = np.concatenate(each)
        shorter, words, found = here[0], None, []
        for last in range(1, max_words):
            keys, places = np.unique(permuted(_packed(shorter, here[last])), return_inverse=True)
            counts, packed = np.bincount(places, uses, len(keys)).astype(np.int64), restored(keys)
            start, end = (packed >> _HALF).astype(np.int64), packed.astype(np.uint32).astype(np.int32)
            words = np.vstack([start.astype(np.int32) if words is None else words[:, start], end])
            frequent = counts >= least
            # Other slots may hold more of a very common pair.
            kept = frequent | _both_common(words, common) if last == 1 else frequent
            found.append(pa.table({"words": pa.ListArray.from_arrays(np.arange(kept.sum() + 1, dtype=np.int32) * (last + 1), words[:, kept].T.ravel()),
                                   "uses": counts[kept]}))
            if last + 1 < max_words:
                longer = frequent[places] & (here[last + 1] != 0)
                here, uses, shorter = here[:, longer], uses[longer], places[longer]
        return pa.concat_tables(found)

    counts = windows.groupBy("slot").applyInArrow(run, "words array<int>, uses long")
    return counts.groupBy("words").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def _entries(shards: DataFrame) -> DataFrame:
    return shards.where("codes is null").drop("codes")


def _frequent_places(shards: DataFrame, frequent: DataFrame, key: list[str]) -> list[DataFrame]:
    """(shard, found) for each entry that is frequent: its place in the upper half, its number in the lower one."""
    places, number = [], F.shiftleft(F.col("at").cast("long"), 32).bitwiseOR(F.col("id")).alias("found")
    for turn in range(TURNS):
        own, known = (df.where(F.pmod(F.xxhash64(*key), F.lit(TURNS)) == turn) for df in (_entries(shards), frequent))
        places.append(replace_staged(own.select("shard", "at", *key).join(known.select(*key, "id").hint("rebalance"), key)
                                     .select("shard", number), "frequent-places", **COMPACT))
    return places


def _with_numbers(shards: DataFrame, places: list[DataFrame]) -> DataFrame:
    """Shards with the numbers of those of their entries that are frequent; shards without any drop out."""
    found = reduce(DataFrame.unionByName, places).groupBy("shard").agg(F.collect_list("found").alias("found"))
    return shards.where("codes is not null").select("shard", "lang", "codes").join(found, "shard")


def phrase_counts(texts: DataFrame, max_words: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Words by language (lang, n), and every phrase of up to `max_words` words that occurs at least `least` times.

    Phrases are (lang, phrase, words, uses); `words` are the numbers of their words, which differ between languages.
    """
    shards = stage(word_shards(texts), "word-shards", **COMPACT)
    words = replace_staged(_entries(shards).groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")), "words")
    totals = stage(words.groupBy("lang").agg(F.sum("uses").alias("n")), "totals")
    # The most frequent words have the lowest numbers.
    order = [F.desc("uses"), F.col("lang"), F.col("phrase")]
    frequent = replace_staged(dense_index(words.where(F.col("uses") >= least), order, name="id").select("lang", "id", "phrase", "uses"), "phrases", words)
    common = frequent.where(F.col("uses") >= SLOT_WINDOWS).count()
    slots = -(-(totals.agg(F.sum("n")).first()[0] or 1) // SLOT_WINDOWS)

    places = _frequent_places(shards, frequent, ["lang", "phrase"])
    windows = phrase_windows(_with_numbers(shards, places), max_words, slots, common)
    longer = replace_staged(counted_windows(windows, max_words, least, common), "phrases", *places)
    named = (longer.select("words", "uses", F.posexplode("words").alias("at", "id")).join(frequent.select("id", "lang", "phrase"), "id")
             .groupBy("words", "uses").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "phrase"))).alias("named")))
    single = frequent.select("lang", "phrase", F.array(F.col("id").cast("int")).alias("words"), "uses")
    return totals, single.unionByName(named.select("lang", F.array_join("named.phrase", " ").alias("phrase"), "words", "uses"))


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def collocations(docs: DataFrame, max_words: int = 5, least: int = 100, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of 2 to `max_words` words by score.

    A phrase occurs `a` times, `least` or more. Cut in two, its parts occur `l` and `r` times among `n` words,
    and it scores floor(1000 * a * n / (l * r)), the least of all cuts; of equal ones the first. Phrases that
    only occur as part of one longer phrase are left out. Words are split at spaces and tabs, with A-Z in lower
    case; phrases don't reach across punctuation or line breaks. Overlapping occurrences all count. Null texts
    are empty, and a null language is `und`. Repeated rows count as often as they come. Ties go to the more
    frequent phrase, then to the order of their bytes. An empty table gives an empty one.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    totals, phrases = phrase_counts(texts, max_words, least)
    phrases = stage(phrases, "phrase-counts")

    size = F.size("words")
    parts = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    always = phrases.where(size > 2).select(parts.alias("words"), "uses").distinct()
    alone = phrases.where(size > 1).join(always, ["words", "uses"], "left_anti")

    cuts = (alone.select("lang", "phrase", F.col("uses").alias("a"), F.split("phrase", " ").alias("words"),
                         F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right")))
    for part, uses in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(part), F.col("uses").alias(uses)), ["lang", part])
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (_exact(F.col("a")) * _exact(F.col("n"))), _exact(F.col("l")) * _exact(F.col("r")))
    scored = cuts.join(totals, "lang").withColumn("score", score)
    least_cut = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return (least_cut.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "least.l", "least.r", "n", "least.score"))
