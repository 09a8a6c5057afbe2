"""From raw documents to token ids: a corpus is filtered, freed of copies and leaks, and encoded.

Each stage takes (spark, documents, folder of tables) and returns what is left of the documents, with
all of their columns; the last one returns token ids. `run` applies them in order and writes what each
returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorstar.llm import decontamination, language_id, line_dedup, pieces, simhash
from tutorstar.llm.queries import piece_model
from tutorstar.llm.staging import stage
from tutorstar.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach; all of them if none is labelled."""
    labelled = docs.where("lang is not null and text is not null")
    return language_id.keep_identified(docs, language_id.fit(labelled)) if not labelled.isEmpty() else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those made up of such lines alone go."""
    cut = line_dedup.drop_repeated_lines(docs, dropped_col="_dropped")
    return (cut.where("_dropped = 0 or text <> ''").drop("_dropped")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; documents without an id stay."""
    copies = simhash.near_duplicates(docs, shingle_words=3, max_bits=2).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sampled segmentation of each document into SentencePiece ids."""
    return pieces.encode(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
