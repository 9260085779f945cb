"""Shared plumbing of the corpus operators: reading tables, keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import configure_session, read_table
from ..plans.common import materialize

__all__ = ["corpus_table", "fold", "materialize", "text_key"]


def corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name``, with Python workers fed in batches small enough for very long texts."""
    configure_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return read_table(spark, tables, name)


def fold(column: str, folds: int = 5) -> Column:
    """A row's fold, from the checksum of its id written as text; a null id is in fold -1."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def text_key(*columns: str) -> Column:
    """A key for joining results back to rows, so that repeated and missing ids do no harm."""
    return F.xxhash64(*columns)
