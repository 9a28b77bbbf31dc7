"""Documents made ready for training: rules, near duplicates, personal data, mix, sequences.

Each stage is written as Parquet in the shared work folder and read again by the
next, so that a lost executor costs no more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import mixing, near_duplicates, packing, private_data, quality
from quotelake.llm.queries import TOKENIZER
from quotelake.llm.tables import stored


def keep_prose(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.quality_verdicts(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each set of repeated rows.

    Documents without an id stay.
    """
    copies = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null and not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data and words that reveal it."""
    return private_data.sanitised(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources approach their target weights.

    A document is taken once for each pass of the mix that holds its first word,
    and the rows are in the order of the schedule. Equal rows share the passes of
    them all.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "source", "text"))
    taken = mixing.mixed_schedule(keyed.select(F.col("row_key").alias("doc_id"), "source", "text")).where("start = 0 and words > 0")
    mixed = keyed.dropDuplicates(["row_key"]).join(taken.select(F.col("doc_id").alias("row_key"), "position"), "row_key")
    return mixed.repartitionByRange("position", "row_key").sortWithinPartitions("position", "row_key").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents with their place in training sequences."""
    return packing.packed_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
