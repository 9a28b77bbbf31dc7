"""The corpus operations applied to the tables of a folder, each to all rows.

Each function takes a session and the folder with ``documents``, ``pages`` and
``embeddings`` (``<name>.parquet``) and reports results by row id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.catalog import read_table
from quotelake.llm import (benchmark_overlap, language, mixing, near_duplicates, neighbours, packing, phrases, private_data, quality, secret_scan,
                           substrings, warc)
from quotelake.llm.tables import text_digest

TOKENIZER = "byte_bpe_50k.tiktoken"


def archived_page_records(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's payload and record type."""
    return warc.archived_pages(read_table(spark, root, "pages"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.packed_documents(read_table(spark, root, "documents"), os.path.join(folder, TOKENIZER))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of word pairs are 80 % alike or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), shingle_words=2)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    schedule = mixing.mixed_schedule(read_table(spark, root, "documents"))
    return (schedule.groupBy("row_id", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken")).select("doc_id", "size", "source_size", "target", "taken", "source"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data or words that reveal it."""
    found = private_data.sanitised(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", text_digest("base_spans").alias("base_sha256"), "spans")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the rest (``held_out``) measure accuracy."""
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = language.identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), documents.where(~held_out))
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    found = secret_scan.without_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", text_digest("base_spans").alias("base_sha256"), "spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, root, "documents").select("doc_id", "text", "lang")).drop("text", "lang")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    found = substrings.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", text_digest("kept_text").alias("kept_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language among all documents."""
    return phrases.collocations(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = benchmark_overlap.benchmark_overlaps(read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark"))
    return found.withColumn("item_ids", F.array_join("items", ",")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), text_digest("item_ids").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "hit_spans")
