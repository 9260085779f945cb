"""Write-once folders: every write goes to a new folder, readers pick a committed one.

Jobs never delete or overwrite what an earlier run wrote.  A logical table
(a partition, a batch's output, an upserted state) is a folder of versions;
each write creates ``<stamp>-<uuid>`` and is committed once Spark writes its
``_SUCCESS`` marker.  Readers take the newest committed version (or, for a
micro-batch, the first committed attempt), so a half-written attempt after a
lost executor or a crash is never read, and a replayed batch that already
committed is not written twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_children(spark: SparkSession, root: str) -> list[str]:
    """Sorted names of the committed version folders under ``root``."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")) and fs.exists(
            jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        ):
            names.append(name)
    return sorted(names)


def new_version(root: str) -> str:
    return f"{root.rstrip('/')}/{time.strftime('%Y%m%d%H%M%S', time.gmtime())}{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version under ``root``; returns its folder."""
    path = new_version(root)
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    names = committed_children(spark, root)
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed version under ``root`` (empty with ``schema`` when none)."""
    path = latest_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's output unless an attempt for ``batch_id`` already committed."""
    batch_root = f"{root.rstrip('/')}/batch={batch_id}"
    if committed_children(df.sparkSession, batch_root):
        return
    write_version(df, batch_root)


def batch_paths(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt per micro-batch under ``root`` (the first one written)."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch="):
            attempts = committed_children(spark, f"{root.rstrip('/')}/{name}")
            if attempts:
                out.append(f"{root.rstrip('/')}/{name}/{attempts[0]}")
    return sorted(out)
