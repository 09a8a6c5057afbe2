"""Removing lines that repeat earlier ones, also when a short piece of the line was changed.

The parts of a line are what punctuation separates. Two lines are copies if one piece inserted, dropped or
replaced turns one into the other: a part that holds a fifth of the line's words at most, or a single word if
the line has longer parts. A piece that was moved counts as two edits. Lines are posted under the hash of
their whole and under that of what each such deletion leaves (their deletion neighbourhood), and copies meet
under a common hash. The edit distance between them is checked all the same.

Two lines with one edit between them share their first or their last half. Only lines that share a half with
another one are therefore posted without each piece, and these are few.

A hash combines the hashes of the pieces with their places, so their order counts. Dropping a piece
moves the later ones up by one place. Running hashes up to each piece give the hash of what is left in
one step, however long the line is.

All lines of one hash are compared with the earliest of them alone. It is found by an aggregation
that combines before the shuffle, and joined back in a join that can be split. Most lines have no
copy, and their text is never moved for a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.staging import stage

_PARTS = r"[.,;:!?|]+ +"
_WORDS = r"\s+"


def _placed(hashed: Column, shift: int = 0) -> Column:
    """Hash of each piece with its place, `shift` places further on."""
    return F.transform(hashed, lambda h, i: F.xxhash64(h, i + shift))


def _combined(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))


def _running(hashes: Column) -> Column:
    """All hashes up to and including each one combined, in as many passes as the length has binary digits."""
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(hashes))).cast("int")), lambda k: F.call_function("shiftleft", F.lit(1), k))
    return F.aggregate(steps, hashes, lambda sums, step: F.transform(
        sums, lambda x, i: F.when(i >= step, x.bitwiseXOR(F.get(sums, i - step))).otherwise(x)))


def _without_each(pieces: str) -> Column:
    """Hash of what is left of the array of hashes `pieces` without each of them."""
    here, moved = _placed(F.col(pieces)), _placed(F.col(pieces), -1)
    changes = F.zip_with(here, moved, lambda x, y: x.bitwiseXOR(y))
    # Up to a piece the places stay; after it they are one less.
    return F.zip_with(_running(changes), here, lambda x, y: x.bitwiseXOR(y).bitwiseXOR(F.col(f"{pieces}_moved")))


def _lines(docs: DataFrame, least_chars: int) -> DataFrame:
    return (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.length("line") >= least_chars))


def _halves(pieces: str) -> list[Column]:
    """Hashes of the first and last half of the array `pieces`, as they are against one of equal or next length."""
    size = F.size(pieces)
    lengths = [F.greatest(F.floor(x / 2).cast("int"), F.lit(1)) for x in (size, size - 1)]
    return ([F.xxhash64(F.lit("first"), F.slice(pieces, F.lit(1), n)) for n in lengths]
            + [F.xxhash64(F.lit("last"), F.slice(pieces, -n, n)) for n in lengths])


def _related(docs: DataFrame, least_chars: int) -> DataFrame:
    """(line_hash) of the lines that share a half of their words or parts with a different line."""
    lines = _lines(docs, least_chars).select(F.xxhash64("line").alias("line_hash"), F.split("line", _WORDS).alias("words"), _parts(F.col("line")).alias("parts"))
    # Lines of one part have no other part to share.
    keys = F.array_distinct(F.when(F.size("parts") > 1, F.array(*_halves("words"), *_halves("parts"))).otherwise(
        F.array(*_halves("words"), F.xxhash64(F.lit("first"), "parts"))))
    halves = stage(lines.select("line_hash", F.explode(keys).alias("half")), "line-halves")
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a < b").select("half")
    return halves.join(shared.hint("rebalance"), "half").select("line_hash").distinct()


def _postings(docs: DataFrame, least_chars: int, least_parts: int) -> DataFrame:
    """(key, place, whole): each line under its whole, and the related ones under every hash of their neighbourhood."""
    every = _lines(docs, least_chars).withColumn("line_hash", F.xxhash64("line"))
    lines = every.join(stage(_related(docs, least_chars), "related-lines"), "line_hash")
    place = F.struct("doc_id", "at").alias("place")
    alike = every.select(F.xxhash64(F.lit("line"), F.col("line_hash")).alias("key"), place, F.lit(True).alias("whole"))
    return stage(alike.unionByName(_neighbourhoods(lines, least_parts)), "line-postings")


def _neighbourhoods(lines: DataFrame, least_parts: int) -> DataFrame:
    hashed = lines.select("doc_id", "at", F.transform(F.split("line", _WORDS), lambda w: F.xxhash64(w)).alias("words"),
                          _parts(F.col("line")).alias("texts"))
    split = hashed.select("doc_id", "at", "words", F.transform("texts", lambda p: F.xxhash64(p)).alias("parts"), F.transform(
        "texts", lambda p: F.size(F.split(p, _WORDS)) * least_parts <= F.size("words")).alias("short"))
    totals = split.select("*", _combined(_placed(F.col("parts"), -1)).alias("parts_moved"), _combined(_placed(F.col("words"), -1)).alias("words_moved"))
    none = F.array().cast("array<bigint>")
    short_parts = F.filter(F.zip_with(_without_each("parts"), "short", lambda k, short: F.when(short, k)), lambda k: k.isNotNull())
    by_part = F.when(F.exists("short", lambda short: short), short_parts).otherwise(none)
    by_word = F.when(F.exists("short", lambda short: ~short) & (F.size("words") >= least_parts), _without_each("words")).otherwise(none)

    def sized(keys: Column, pieces: str, dropped: int) -> Column:
        return F.transform(keys, lambda k: F.xxhash64(k, F.size(pieces) - dropped))

    keys = F.concat(sized(F.array(_combined(_placed(F.col("parts")))), "parts", 0), sized(F.array(_combined(_placed(F.col("words")))), "words", 0),
                    sized(by_part, "parts", 1), sized(by_word, "words", 1))
    return (totals.select("doc_id", "at", F.posexplode(keys).alias("dropped", "key"))
            .select("key", F.struct("doc_id", "at").alias("place"), (F.col("dropped") == 0).alias("whole")))


def _parts(line: Column) -> Column:
    return F.split(line, _PARTS)


def _as_symbols(line: Column, separator: str) -> Column:
    """The pieces of `line` as a string with one character for each, drawn from its hash."""
    code = F.transform(F.split(line, separator), lambda p: F.lpad(F.hex(F.pmod(F.xxhash64(p), F.lit(50_000)) + 32), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def _near(line: Column, original: Column) -> Column:
    """Whether adding, dropping or replacing one part or one word at most turns one line into the other."""
    by_part, by_word = (F.levenshtein(_as_symbols(line, x), _as_symbols(original, x), 1) >= 0 for x in (_PARTS, _WORDS))
    return by_part | by_word


def repeated_lines(docs: DataFrame, least_chars: int, least_parts: int) -> DataFrame:
    """(doc_id, at, first, exact): lines that share a hash with an earlier one, and where the earliest stands."""
    postings = _postings(docs, least_chars, least_parts)
    shared = (postings.groupBy("key").agg(F.min("place").alias("first"), F.max("place").alias("last"),
                                          F.min(F.when(F.col("whole"), F.col("place"))).alias("first_whole"))
              .where("first < last").drop("last"))
    found = postings.join(shared.hint("rebalance"), "key").where("place > first")
    # Lines with all of their parts in common need no comparison of what differs.
    exact = F.min(F.when(F.col("whole") & (F.col("first_whole") < F.col("place")), F.col("first_whole")))
    links = found.groupBy("place").agg(F.min("first").alias("first"), exact.alias("exact"))
    return links.select("place.*", F.coalesce("exact", "first").alias("first"), F.col("exact").isNotNull().alias("exact"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_parts: int = 5, id_col: str = "doc_id",
                        text_col: str = "text", dropped_col: str = "dropped_lines") -> DataFrame:
    """Every row with its own columns, its text without repeated lines, and in `dropped_col` how many it lost.

    Lines of fewer than `least_chars` characters repeat by chance and stay. What differs between copies
    is one part or word, and the line has at least `least_parts` times as many words. Null texts stay
    null and lose nothing. Rows without an id are neither compared nor changed; rows that repeat an id count as one
    document, and all of them lose its repeated lines. A text can lose all of its lines.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    links = stage(repeated_lines(texts, least_chars, least_parts), "line-links")

    # The texts of the earliest lines, for the copies that differ in a part.
    near = links.where("not exact").select("doc_id", "at", "first")
    wanted = near.select("first.*").distinct().groupBy("doc_id").agg(F.collect_list("at").alias("wanted"))
    line = F.transform("wanted", lambda at: F.struct(at.alias("at"), F.get("lines", at).alias("line")))
    originals = (texts.join(wanted.hint("rebalance"), "doc_id").select("doc_id", F.split("text", "\n").alias("lines"), "wanted")
                 .select("doc_id", F.explode(line).alias("found"))
                 .select(F.struct("doc_id", "found.at").alias("first"), F.col("found.line").alias("original")).dropDuplicates(["first"]))
    compared = near.join(originals.hint("rebalance"), "first").select("doc_id", "at", "original")
    exact = links.where("exact").select("doc_id", "at", F.lit(None).cast("string").alias("original"))
    repeated = (exact.unionByName(compared).groupBy(F.col("doc_id").alias("_id"))
                .agg(F.map_from_entries(F.collect_list(F.struct("at", "original"))).alias("_repeated")))

    lines = F.split(text_col, "\n")

    def stays(line: Column, at: Column) -> Column:
        original = F.col("_repeated")[at]
        return ~F.map_contains_key("_repeated", at) | (original.isNotNull() & ~_near(line, original))

    kept = F.when(F.col("_repeated").isNotNull(), F.filter(lines, stays))
    cut = docs.join(repeated.hint("rebalance"), F.col(id_col) == F.col("_id"), "left").select(*docs.columns, kept.alias("_kept"))
    text = F.when(F.col("_kept").isNull(), F.col(text_col)).otherwise(F.array_join("_kept", "\n"))
    return cut.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns],
                      F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias(dropped_col))
