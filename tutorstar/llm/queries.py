"""The text operations applied to whole tables: each function takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorstar.llm import (decontamination, exact_dedup, language_id, license_scan, line_dedup, personal_data, phrases, pieces, sharding,
                           simhash, source_audit, substring_dedup, url_filter)
from tutorstar.llm.staging import drop_at_exit
from tutorstar.sources.tables import read_table, scratch_dir

#: Sites that are judged by rule, ahead of the vocabulary: (verdict, host, start of the path).
SITE_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how many of each fixed format, their digest, and all spans found."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(certain), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones, and how many lines it lost."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers and names."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written to 8 shuffled shards of equal row counts, and where each of them went."""
    shards = scratch_dir(spark, "shards")
    sharding.write_shards(read_table(spark, folder, "documents"), shards)
    drop_at_exit(spark, shards)
    text = F.coalesce("record.text", F.lit(""))
    return spark.read.parquet(shards).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and the digest of the text that decoding it gives back."""
    encoded = pieces.encode(read_table(spark, folder, "documents"), piece_model())
    return (pieces.decode(encoded, piece_model(), text_col="restored")
            .select("doc_id", "piece_ids", F.sha2("restored", 256).alias("restored_sha256")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    models = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group that near copies link it to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", simhash.as_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their places."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page address, by site rule or else by its terms."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages that earlier ones hold, and the digest of what is left."""
    cut = substring_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their wording, and the terms that set each apart."""
    return source_audit.divergence(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most often for their frequency."""
    return phrases.collocations(read_table(spark, folder, "documents"))
