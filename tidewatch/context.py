"""Session-level helpers: where jobs keep their state, how tables are found.

Jobs that persist state (stream checkpoints, landed tables, upserted tables)
write under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a cluster.  Only a ``local`` session without
the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def configure_session(spark: SparkSession) -> SparkSession:
    """Session settings every job relies on: UTC times, AQE, skew handling.

    Times are written as microseconds, since Parquet keeps no statistics to
    skip files by for Spark's older default.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for job state"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="tidewatch-state-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOT[key])
    return _LOCAL_ROOT[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared state root."""
    return f"{state_root(spark)}/tidewatch/{job}/{uuid.uuid4().hex}"


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` in the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def stream_table(spark: SparkSession, tables: str, name: str, schema) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a folder is streamed directly; a table stored as one
    Parquet file is streamed from its parent folder filtered to that file,
    since a file stream source needs a folder.
    """
    path = table_path(tables, name)
    reader = spark.readStream.schema(schema)
    if _is_local_file(path):
        parent, base = os.path.split(path)
        return reader.option("pathGlobFilter", base).parquet(parent)
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a storage fault is raised, not taken for absence."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes stored under ``paths``."""
    total = 0
    for path in paths:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += fs.getContentSummary(target).getLength()
    return total
