"""How the wording of each source differs from the other sources of its language.

Texts are factored into chunks, which white space separates, and each document's chunks are counted. Each
different chunk of a language is then split into its terms once, however often it occurs, and the terms are
joined back to the counts.

A language keeps the terms that enough of its documents hold. A document may hold a term in several chunks
("word" and "word,"), so the number of documents can't always be read from the chunks. It mostly can: a
term is in no fewer documents than its most frequent chunk, and in no more than all its chunks together.
Only where the limit lies in between are documents counted one by one.

Shares are smoothed and given in parts per billion, in exact integers. A term's distance is the difference
of its shares in two sources.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorstar.llm.staging import replace_staged, stage

#: A term is a run of letters and of characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_GROUP = ["lang", "source"]
#: Terms compared at a time; bounds the memory of a task.
_BLOCK = 1 << 12
#: Chunks of documents that a task counts before it sends them on.
_HELD_CHUNKS = 3_000_000
#: Turns in which counts are shuffled to their terms. Each makes room for the next, so all together never lie on disk.
_TURNS = 3


def _texts(docs: DataFrame, text_col: str, lang_col: str, source_col: str) -> DataFrame:
    def filled(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(""))
    return docs.select(filled(lang_col).alias("lang"), filled(source_col).alias("source"), filled(text_col).alias("text"))


class _Tally:
    """Chunks counted by document, as sorted arrays of 32-bit numbers."""

    def __init__(self, first_doc: int):
        self.numbers, self.groups = defaultdict(count().__next__), defaultdict(count().__next__)
        self.first_doc, self.docs, self.parts, self.size = first_doc, 0, [], 0

    def add(self, group: tuple[str, str], text: bytes) -> None:
        chunks = text.split()  # Of bytes, this splits at ASCII white space alone.
        found, uses = np.unique(np.fromiter(map(self.numbers.__getitem__, chunks), np.int32, len(chunks)), return_counts=True)
        self.parts.append((found, uses.astype(np.int32), np.full(len(found), self.groups[group], np.int32), np.full(len(found), self.docs, np.int32)))
        self.docs, self.size = self.docs + 1, self.size + len(found)

    def batches(self, least_docs: int) -> Iterator[pa.RecordBatch]:
        """A batch for each language. The tally is used up."""
        counts, self.parts = [np.concatenate(column) for column in zip(*self.parts)], []
        names = pa.array(self.numbers, pa.binary())
        self.numbers.clear()
        for lang in {of for of, _ in self.groups}:
            yield self._rows(lang, least_docs, names, *counts)

    def _rows(self, lang: str, least_docs: int, names: pa.Array, chunks: np.ndarray, uses: np.ndarray, groups: np.ndarray,
              docs: np.ndarray) -> pa.RecordBatch:
        """One row for each chunk of a language, with its documents where they are few."""
        sources = [source if of == lang else None for of, source in self.groups]
        own = np.flatnonzero(np.array([source is not None for source in sources])[groups])
        own = own[np.lexsort((groups[own], chunks[own]))]
        chunks, uses, groups, docs = chunks[own], uses[own], groups[own], docs[own]
        none = np.int32(-1)
        another = np.diff(chunks, prepend=none) != 0
        starts = np.flatnonzero(another)
        held = np.diff(starts, append=len(chunks))
        by_source = np.flatnonzero(another | (np.diff(groups, prepend=none) != 0))
        few = np.repeat(held < least_docs, held)
        ends = np.append(np.searchsorted(by_source, starts), len(by_source))
        totals = pa.StructArray.from_arrays(
            [pa.array(sources, pa.string()).take(pa.array(groups[by_source])),
             pa.array(np.add.reduceat(uses, by_source, dtype=np.int64) if len(own) else uses.astype(np.int64))], ["source", "uses"])
        return pa.record_batch({
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(starts)), "chunk": names.take(pa.array(chunks[starts])).cast(pa.string()), "docs": pa.array(held),
            "few": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.where(held < least_docs, held, 0))), pa.int32()),
                                            pa.array(docs[few].astype(np.int64) + self.first_doc)),
            "sources": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), totals)})


def chunk_counts(texts: DataFrame, least_docs: int) -> DataFrame:
    """(lang, chunk, docs, few, sources): in how many documents of a language a chunk occurs, and how often by source.

    A chunk has a row for each part of the texts that was counted as one. `few` names its documents there if
    they are less than `least_docs`.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents are numbered from the place of their partition on, so a repeated task numbers them alike.
        tally = _Tally(TaskContext.get().partitionId() << 33)
        for batch in batches:
            langs, sources, texts = (column.to_pylist() for column in [batch["lang"], batch["source"], batch["text"].cast(pa.binary())])
            for lang, source, text in zip(langs, sources, texts):
                tally.add((lang, source), text)
                if tally.size >= _HELD_CHUNKS:
                    yield from tally.batches(least_docs)
                    tally = _Tally(tally.first_doc + tally.docs)
        if tally.size:
            yield from tally.batches(least_docs)

    return texts.mapInArrow(counted, "lang string, chunk string, docs long, few array<long>, sources array<struct<source: string, uses: long>>")


def chunk_terms(counts: DataFrame) -> DataFrame:
    """(lang, chunk, docs, terms) of each different chunk, its terms with A-Z in lower case."""
    lower = F.translate("chunk", string.ascii_uppercase, string.ascii_lowercase)
    return (counts.groupBy("lang", "chunk").agg(F.sum("docs").alias("docs"))
            .withColumn("terms", F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))))


def term_uses(texts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """The terms (lang, term) that at least `least_docs` documents of a language hold, and their uses (lang, source, term, count)."""
    counts = stage(chunk_counts(texts, least_docs), "chunk-counts")
    terms = replace_staged(chunk_terms(counts), "chunk-terms")
    held = terms.select("lang", F.explode(F.array_distinct("terms")).alias("term"), "docs")
    bounds = held.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most"))
    bounds = stage(bounds.where(f"most >= {least_docs}").select("lang", "term", "least"), "term-bounds")
    found = terms.select("lang", "chunk", F.explode("terms").alias("term")).join(bounds, ["lang", "term"])
    found = replace_staged(found, "chunk-finds", terms)
    turn = F.pmod(F.hash("chunk"), F.lit(_TURNS))
    turns = [replace_staged(counts.where(turn == at).join(found.where(turn == at).hint("shuffle_hash"), ["lang", "chunk"])
                            .select("lang", "term", "least", "few", "sources"), "term-counts", *([counts, found] if at == _TURNS - 1 else []))
             for at in range(_TURNS)]
    back = reduce(DataFrame.unionByName, turns)

    counted = (back.where(f"least < {least_docs}").select("lang", "term", F.explode("few").alias("doc")).distinct()
               .groupBy("lang", "term").count().where(f"count >= {least_docs}"))
    kept = stage(bounds.where(f"least >= {least_docs}").select("lang", "term").unionByName(counted.select("lang", "term")), "kept-terms")
    uses = (back.join(kept, ["lang", "term"]).select("lang", "term", F.explode("sources").alias("by"))
            .groupBy("lang", "by.source", "term").agg(F.sum("by.uses").alias("count")))
    return kept, stage(uses, "term-uses")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)), exactly."""
    whole = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 5).cast("decimal(19,0)")
    return F.call_function("div", whole, (total + 5 * terms).cast("decimal(19,0)")) + 1


def shares(texts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Shares of the kept terms: (lang, source, at, total, terms, unused) for each group, and (lang, source,
    at, term, share, lang_share) for the terms that it uses.

    `unused` is the share of a term that a group never uses; `at` numbers the groups of a language from 0.
    """
    kept, uses = term_uses(texts, least_docs)
    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = uses.groupBy(*_GROUP).agg(F.sum("count").alias("total"))
    groups = texts.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    unused = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = stage(groups.select(*_GROUP, number.alias("at"), "total", "terms", unused.alias("unused")), "groups")

    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.max("terms").alias("terms"))
    whole = (uses.groupBy("lang", "term").agg(F.sum("count").alias("count")).join(langs, "lang")
             .select("lang", "term", _share(F.col("count"), F.col("lang_total"), F.col("terms")).alias("lang_share")))
    used = uses.join(whole, ["lang", "term"]).join(groups, _GROUP)
    return groups, stage(used.select(*_GROUP, "at", "term", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"), "lang_share"), "shares")


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distances of all groups of a language over the terms of one task, from (lang, ats, shares, unused)."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            unused = np.asarray(rows["unused"].iloc[0], np.int64)
            total = sums.setdefault(lang, np.zeros((len(unused), len(unused)), np.int64))
            for start in range(0, len(rows), _BLOCK):
                block = rows.iloc[start:start + _BLOCK]
                table = np.repeat(unused[None, :], len(block), axis=0)
                lengths = block["ats"].map(len)
                table[np.repeat(np.arange(len(block)), lengths), np.concatenate(block["ats"].to_list())] = np.concatenate(block["shares"].to_list())
                for at in range(len(unused)):
                    total[at] += np.abs(table - table[:, at:at + 1]).sum(axis=0)
    for lang, total in sums.items():
        one, other = np.nonzero(~np.eye(len(total), dtype=bool))
        yield pd.DataFrame({"lang": lang, "at": one, "other": other, "value": total[one, other]})


def divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50, text_col: str = "text", lang_col: str = "lang",
               source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source apart within its language.

    Part `pair` has every other source of the language, with the distance of all kept terms summed; part
    `term` the `top_terms` terms that the source uses more than the language does, with their distance. Ranks
    start at 1 and go by value, then by item. Null texts, languages and sources count as empty. Every row is a
    document of its own, also a repeated one. A language of one source has no pairs; one without kept terms
    has pairs of distance 0. An empty table gives an empty one.
    """
    texts = _texts(docs, text_col, lang_col, source_col)
    groups, used = shares(texts, least_docs)

    # One row for each term of a language; no longer than the language has sources.
    by_term = used.groupBy("lang", "term").agg(F.collect_list("at").alias("ats"), F.collect_list("share").alias("shares"))
    unused = groups.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "unused"))), lambda g: g["unused"]).alias("unused"))
    sums = (by_term.join(unused, "lang").select("lang", "ats", "shares", "unused")
            .mapInPandas(_pair_sums, "lang string, at int, other int, value long")
            .groupBy("lang", "at", "other").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("at").alias("other"), F.col("source").alias("item"))
    pairs = (groups.select(*_GROUP, "at").join(others, "lang").where("at <> other").join(sums, ["lang", "at", "other"], "left")
             .select(*_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ahead = used.where("share > lang_share").select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"),
                                                    (F.col("share") - F.col("lang_share")).alias("value"))
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        ahead.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return ranked.select(*_GROUP, "part", "item", F.col("value").cast("long"), F.col("rank").cast("int"))
