"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.benchmark_leaks import without_leaks
from tidewatch.llm.near_text import keep_first_of_near_duplicates
from tidewatch.llm.packing import pack
from tidewatch.llm.personal_data import mask_personal_data
from tidewatch.llm.storage import corpus_table, materialize
from tidewatch.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model trained on the table ``labels`` doesn't reject as toxic."""
    return without_toxic(docs, corpus_table(spark, tables, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints of three-word shingles differ in at most two bits."""
    return keep_first_of_near_duplicates(spark, docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without items of the table ``benchmark``."""
    return without_leaks(spark, docs, corpus_table(spark, tables, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with personal data replaced by their kind, and the new length."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of the documents and their places in sequences of 2048 tokens."""
    return pack(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take ``documents`` through all stages; each works on what the one before it has written."""
    docs = corpus_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
