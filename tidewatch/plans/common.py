"""Shared plumbing for the jobs: reading landed tables and the report time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..context import configure_session, stream_table, table_path
from ..sources.schemas import LANDED

# Time the reports are evaluated at unless a caller passes ``now``.
REPORT_TIME = "2025-07-01 00:00:00"


def landed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema.

    Spark merges small shuffle partitions only up to 16 MB from here on, since
    log rows take many times that room once a task sorts them.
    """
    configure_session(spark)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    return spark.read.schema(LANDED[name]).parquet(table_path(tables, name))


def landed_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Stream read of a landed table with its declared schema."""
    configure_session(spark)
    return stream_table(spark, tables, name, LANDED[name])


def ingest(
    spark: SparkSession,
    tables: str,
    source: str,
    transform,
    job: str,
    *,
    run_dir: str | None = None,
) -> DataFrame:
    """Stream landed table ``source`` through ``transform`` into a table and read it back.

    The table and its checkpoint live under ``run_dir`` (a fresh folder under
    the shared state root by default); running again with the same
    ``run_dir`` processes only newly landed files.
    """
    from ..context import new_run_dir
    from ..streaming.runner import append_available, read_sink

    run = run_dir or new_run_dir(spark, job)
    stream = transform(landed_stream(spark, tables, source))
    append_available(stream, f"{run}/table", f"{run}/checkpoint")
    return read_sink(spark, f"{run}/table", stream.schema)


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table under the shared state root and read it back.

    Used where one result feeds several branches of a job: the branches
    scan the written table instead of recomputing (and re-planning) its
    lineage, and a lost executor does not send the job back to the sources.
    """
    from ..context import new_run_dir

    path = f"{new_run_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
