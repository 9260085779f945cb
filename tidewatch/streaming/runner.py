"""Run a file stream to completion over what has landed (``availableNow``).

A checkpoint per job records which source files were processed, so a rerun
(or a restart after a failure) resumes where the last one stopped, with no
duplicates or gaps.  The file sink commits each micro-batch atomically
through its metadata log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def append_available(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Append everything available in ``stream`` to ``path`` and wait for it to finish."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def foreach_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Hand each available micro-batch to ``handler(batch, batch_id)`` and wait.

    A batch is replayed with the same id after a failure, so handlers write
    output named by ``batch_id`` once (see :mod:`tidewatch.streaming.versions`).
    """
    (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Batch read of a file-sink folder (only committed files, via its metadata log)."""
    return spark.read.schema(schema).parquet(path)
